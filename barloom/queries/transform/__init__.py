"""Queries that transform raw documents into typed bars and load them into the bar store."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barloom.operators.documents import documents
from barloom.operators.flatten import flatten
from barloom.plans.maintenance import compact_raw_files, expire_documents
from barloom.plans.transform import backfill, catch_up, transform_day
from barloom.providers import ALPHA, FINNHUB, YAHOO, Provider
from barloom.queries.stores import (
    create_bucketed_store,
    estimate_bucket_count,
    create_empty_bucketed_store,
    create_per_symbol_store,
)
from barloom.schemas import DOCUMENT_KEY, VALUE_COLUMNS
from barloom.session import make_temp_path
from barloom.sources.inputs import InputTables

FETCH_DAY = date(2024, 2, 7)
RUN_TIME = datetime(2024, 2, 7, 18)
BACKFILL_TIME = datetime(2024, 2, 24, 18)

_BAR_FIELDS = ("timestamp", "source", *VALUE_COLUMNS)


def scan_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone's provider documents, with the source, fetch date and symbol parsed from their paths."""
    return documents(InputTables(spark, data_dir).raw_writes).select(
        "path", *DOCUMENT_KEY, "write_id", "payload"
    )


def bars_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed bars from Alpha Vantage's date-keyed documents."""
    return _read_provider_bars(spark, data_dir, ALPHA).select(
        "symbol", "fetch_date", col("time").alias("date_key"), *_BAR_FIELDS
    )


def bars_yahoo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed bars from the parallel arrays in Yahoo's chart documents."""
    return _read_provider_bars(spark, data_dir, YAHOO).select(
        "symbol", "fetch_date", "result_pos", "bar_pos", *_BAR_FIELDS
    )


def bars_finnhub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed bars from the parallel arrays in Finnhub's candle documents with status ``ok``."""
    return _read_provider_bars(spark, data_dir, FINNHUB).select(
        "symbol", "fetch_date", "bar_pos", *_BAR_FIELDS
    )


def daily_bars_job(
    spark: SparkSession,
    data_dir: str,
    day: date = FETCH_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load one fetch date's documents into an empty bar store, and read the store back."""
    store = create_per_symbol_store(spark)
    transform_day(InputTables(spark, data_dir).raw_writes, store, day, run_time)
    return store.read()


def daily_transform_report(
    spark: SparkSession,
    data_dir: str,
    day: date = FETCH_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load one fetch date, and return the job report: the first five bars written and the total bar count."""
    load_result = transform_day(
        InputTables(spark, data_dir).raw_writes,
        create_per_symbol_store(spark),
        day,
        run_time,
    )
    return load_result.preview.withColumn(
        "total_bars", lit(load_result.bars).cast("bigint")
    )


def backfill_bars_job(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Rebuild the bar store from the documents of every fetch date, and read it back."""
    writes_df = InputTables(spark, data_dir).raw_writes
    store = create_empty_bucketed_store(spark, estimate_bucket_count(writes_df))
    backfill(writes_df, store, run_time)
    return store.read()


def catch_up_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every missed daily transform to the existing store, and read it back."""
    inputs = InputTables(spark, data_dir)
    store = create_bucketed_store(spark, inputs.stored_bars)
    catch_up(inputs.raw_writes, store)
    return store.read()


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw documents and dead letters into one table, and read it back."""
    return compact_raw_files(
        InputTables(spark, data_dir).raw_writes, make_temp_path(spark, "compacted")
    ).read()


def expire_raw_documents_job(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 17)
) -> DataFrame:
    """Copy the raw zone without old documents fully covered by later ones, and return each retention decision."""
    return expire_documents(
        InputTables(spark, data_dir).raw_writes, make_temp_path(spark, "expiry"), cutoff
    )


def _read_provider_bars(
    spark: SparkSession, data_dir: str, provider: Provider
) -> DataFrame:
    return flatten(
        documents(InputTables(spark, data_dir).raw_writes, [provider.source])
    )
