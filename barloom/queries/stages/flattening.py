"""Queries that expose each stage of transforming raw files into write-ready bars."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
)

from barloom.functions.json import json_type, with_json
from barloom.functions.paths import ERRORS, RAW
from barloom.functions.prices import parse_ohlcv
from barloom.functions.times import timestamp_literal
from barloom.operators.bars import (
    extract_latest_bars,
    with_ingestion_time,
    with_year_month,
)
from barloom.operators.documents import (
    get_current_files,
    documents,
    build_file_index,
    parse_write_paths,
)
from barloom.operators.flatten import (
    QUOTE_FIELDS,
    extract_text_blocks,
    flatten,
    extract_typed_blocks,
    zip_quotes,
)
from barloom.providers import ALPHA, FINNHUB, PROVIDERS, SOURCES, YAHOO, Provider
from barloom.queries.transform import BACKFILL_TIME, FETCH_DAY
from barloom.schemas import BAR_KEY, DOCUMENT_KEY, FILE_KEY, VALUE_COLUMNS
from barloom.sources.inputs import InputTables

_DOCUMENT_COLUMNS = ("symbol", "fetch_date")


def symbol_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone, source, fetch date and symbol from the path of each write."""
    return parse_write_paths(
        InputTables(spark, data_dir).raw_writes, [RAW, ERRORS]
    ).select("write_id", "path", *FILE_KEY)


def latest_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest write per storage key in the raw and error zones, deduplicating reruns."""
    writes_df = parse_write_paths(
        InputTables(spark, data_dir).raw_writes, [RAW, ERRORS]
    )
    return get_current_files(writes_df).select(
        *FILE_KEY, "write_id", "written_at", "payload"
    )


def scan_raw_day(
    spark: SparkSession, data_dir: str, day: date = FETCH_DAY
) -> DataFrame:
    """Return the documents that the daily transform reads for one fetch date."""
    documents_df = documents(
        InputTables(spark, data_dir).raw_writes, first_day=day, last_day=day
    )
    return documents_df.select("path", *DOCUMENT_KEY, "write_id", "payload")


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level JSON type of each document, or null if it is not valid JSON."""
    parsed_df = with_json(
        _read_documents(spark, data_dir, *PROVIDERS), "payload", "document"
    )
    return parsed_df.select(
        *DOCUMENT_KEY, json_type(col("document")).alias("json_type")
    )


def scan_empty_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per fetch date and provider, reporting zero for providers with none."""
    counts = [
        struct(
            lit(source).alias("source"),
            count_if(col("source") == source).alias("document_count"),
        )
        for source in SOURCES
    ]
    grouped_by_date = build_file_index(
        InputTables(spark, data_dir).raw_writes, [RAW]
    ).groupBy("fetch_date")
    return grouped_by_date.agg(array(*counts).alias("counts")).select(
        "fetch_date", inline("counts")
    )


def alpha_series_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and the min and max date key of each Alpha Vantage document that has bars."""
    key_stats = [
        size("time").alias("bars"),
        array_min("time").alias("first_key"),
        array_max("time").alias("last_key"),
    ]
    return (
        _read_blocks(spark, data_dir, ALPHA)
        .select(*_DOCUMENT_COLUMNS, *key_stats)
        .where(col("bars") > 0)
    )


def alpha_explode_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each Alpha Vantage document into one OHLCV row per date key."""
    return flatten(_read_documents(spark, data_dir, ALPHA)).select(
        *_DOCUMENT_COLUMNS, col("time").alias("date_key"), *VALUE_COLUMNS
    )


def alpha_project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Alpha Vantage's numbered fields into typed OHLCV columns, counting failures in ``unreadable``."""
    bars_df = _with_unreadable_count(_read_documents(spark, data_dir, ALPHA))
    return bars_df.select(
        *_DOCUMENT_COLUMNS, col("time").alias("date_key"), *VALUE_COLUMNS, "unreadable"
    )


def yahoo_explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each Yahoo document into one row per chart result, with its timestamp count."""
    return _read_blocks(spark, data_dir, YAHOO).select(
        *_DOCUMENT_COLUMNS, "result_pos", array_size("time").alias("times")
    )


def yahoo_first_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and OHLCV array lengths of each Yahoo result to expose ragged or missing arrays."""
    return _read_blocks(spark, data_dir, YAHOO).select(
        *_DOCUMENT_COLUMNS, "result_pos", *_array_lengths()
    )


def yahoo_zip_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each Yahoo result's parallel arrays into one OHLCV row per position."""
    bars_df = flatten(_read_documents(spark, data_dir, YAHOO))
    return bars_df.select(
        *_DOCUMENT_COLUMNS,
        "result_pos",
        "bar_pos",
        col("time").alias("epoch"),
        *VALUE_COLUMNS,
    )


def filter_finnhub_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Finnhub documents with status ``ok``, with their timestamp and OHLCV array lengths."""
    return _read_blocks(spark, data_dir, FINNHUB).select(
        *_DOCUMENT_COLUMNS, *_array_lengths()
    )


def finnhub_zip_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each Finnhub document's parallel arrays into one OHLCV row per position."""
    bars_df = flatten(_read_documents(spark, data_dir, FINNHUB))
    return bars_df.select(
        *_DOCUMENT_COLUMNS, "bar_pos", col("time").alias("epoch"), *VALUE_COLUMNS
    )


def finnhub_cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Finnhub's one-letter fields into typed OHLCV columns, counting failures in ``unreadable``."""
    bars_df = _with_unreadable_count(_read_documents(spark, data_dir, FINNHUB))
    return bars_df.select(*_DOCUMENT_COLUMNS, "bar_pos", *VALUE_COLUMNS, "unreadable")


def parse_bar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Alpha Vantage date key with its parsed timestamp and bar count."""
    bars_df = flatten(_read_documents(spark, data_dir, ALPHA))
    return bars_df.groupBy(col("time").alias("date_key"), "timestamp").agg(
        count("*").alias("bars")
    )


def parse_bar_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Yahoo and Finnhub epoch value with its parsed timestamp and bar count."""
    bars_df = flatten(_read_documents(spark, data_dir, YAHOO, FINNHUB))
    return bars_df.groupBy("source", col("time").alias("epoch"), "timestamp").agg(
        count("*").alias("bars")
    )


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flattened bars per symbol and provider."""
    return (
        flatten(_read_documents(spark, data_dir, *PROVIDERS))
        .groupBy("symbol", "source")
        .agg(count("*").alias("bars"))
    )


def union_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars from all providers and fetch dates in a common schema, before deduplication."""
    return flatten(_read_documents(spark, data_dir, *PROVIDERS)).select(
        *BAR_KEY, *VALUE_COLUMNS, "fetch_date"
    )


def scan_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar with its source file path."""
    bars_df = extract_latest_bars(
        _read_documents(spark, data_dir, *PROVIDERS), ["fetch_date", "path"]
    )
    return bars_df.select(*BAR_KEY, *VALUE_COLUMNS, "path")


def stamp_ingestion_time(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Return the deduplicated bars from all fetch dates, with ``run_time`` as their ingestion time."""
    return with_ingestion_time(
        extract_latest_bars(_read_documents(spark, data_dir, *PROVIDERS)),
        timestamp_literal(run_time),
    )


def derive_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year and month partition columns to the stored bars."""
    return with_year_month(InputTables(spark, data_dir).stored_bars)


def count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars in the raw zone after deduplication."""
    return extract_latest_bars(_read_documents(spark, data_dir, *PROVIDERS)).agg(
        count("*").alias("bars")
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *providers: Provider
) -> DataFrame:
    return documents(
        InputTables(spark, data_dir).raw_writes,
        [provider.source for provider in providers],
    )


def _read_blocks(spark: SparkSession, data_dir: str, provider: Provider) -> DataFrame:
    return extract_typed_blocks(_read_documents(spark, data_dir, provider))


def _with_unreadable_count(documents_df: DataFrame) -> DataFrame:
    typed_df = (
        zip_quotes(extract_text_blocks(documents_df))
        .withColumn("sent", _value_count())
        .withColumns(parse_ohlcv())
    )
    return typed_df.withColumn("unreadable", col("sent") - _value_count())


def _array_lengths() -> list[Column]:
    return [array_size(name).alias(f"{name}_count") for name in QUOTE_FIELDS]


def _value_count() -> Column:
    return sum(col(name).isNotNull().cast("int") for name in VALUE_COLUMNS).alias(
        "value_count"
    )
