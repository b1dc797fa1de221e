"""Queries that deduplicate, write, merge and read the bar store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from barloom.operators.bars import deduplicate, get_latest_staged_bars, preview
from barloom.operators.revisions import (
    build_change_feed,
    get_bars_as_of,
    build_revision_history,
    compute_revision_rates,
)
from barloom.plans.maintenance import (
    merge_staged,
    migrate_legacy,
    overwrite_with_staged,
    validate_staged,
)
from barloom.plans.publish import load_and_refresh, publish_daily_bars
from barloom.queries.stores import (
    create_bucketed_store,
    create_empty_bucketed_store,
    create_per_symbol_store,
)
from barloom.schemas import BAR_KEY, BAR_PARTITION_COLUMNS, VALUE_COLUMNS
from barloom.session import checkpoint_rows, make_temp_path
from barloom.sources.bar_store import buckets_for
from barloom.sources.inputs import InputTables


def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged bars, adding partition columns and a version count."""
    return deduplicate(InputTables(spark, data_dir).staged_bars)


def preview_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bars of the staged batch and its bar count after deduplication."""
    return preview(get_latest_staged_bars(InputTables(spark, data_dir).staged_bars))


def sink_bars_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store partitioned by symbol, year and month, and return per-partition statistics."""
    partitions = (
        create_per_symbol_store(spark, InputTables(spark, data_dir).stored_bars)
        .read()
        .groupBy(*BAR_PARTITION_COLUMNS)
    )
    return partitions.agg(
        count("*").alias("bars"),
        count_distinct("source").cast("int").alias("sources"),
        count_if(col("close").isNull()).alias("null_closes"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max("ingestion_time").alias("last_ingestion_time"),
    )


def sink_dynamic_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the symbol/year/month partitions present in the staged batch, and read the store back."""
    inputs = InputTables(spark, data_dir)
    store = create_per_symbol_store(spark, inputs.stored_bars)
    overwrite_with_staged(inputs.staged_bars, store)
    return store.read()


def merge_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged bars into the store, and read it back."""
    inputs = InputTables(spark, data_dir)
    store = create_bucketed_store(spark, inputs.stored_bars)
    merge_staged(inputs.staged_bars, store)
    return store.read()


def refresh_daily_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge the staged batch, refresh the published daily table, and label its rows by change type."""
    inputs = InputTables(spark, data_dir)
    root = make_temp_path(spark, "refresh")
    daily_table = publish_daily_bars(inputs.stored_bars, f"{root}/daily")
    values = struct("source", *VALUE_COLUMNS, "providers")
    before_df = checkpoint_rows(
        daily_table.read().select("symbol", "day", values.alias("before"))
    )
    load_and_refresh(
        inputs.staged_bars,
        create_bucketed_store(spark, inputs.stored_bars),
        daily_table,
        root,
    )
    change_type = (
        when(col("before").isNull(), "insert")
        .when(col("before") == values, "unchanged")
        .otherwise("update")
    )
    diff_df = (
        daily_table.read()
        .join(before_df, ["symbol", "day"], "left")
        .withColumn("change", change_type)
    )
    return diff_df.drop("year", "month", "before")


def migrate_legacy_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy store's string columns to a typed store, and read it back."""
    legacy_df = InputTables(spark, data_dir).legacy_bars
    store = create_empty_bucketed_store(spark, buckets_for(legacy_df.count()))
    migrate_legacy(legacy_df, store, make_temp_path(spark, "rejects"))
    return store.read()


def read_watchlist_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 12, 15),
    end: datetime = datetime(2024, 1, 10),
) -> DataFrame:
    """Read the watch list's bars in ``[start, end)`` from the partitioned store."""
    inputs = InputTables(spark, data_dir)
    return create_bucketed_store(spark, inputs.stored_bars).read_range(
        inputs.watch_list, start, end
    )


def bar_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged batch's inserts and updates with old and new values, excluding no-op updates."""
    inputs = InputTables(spark, data_dir)
    return build_change_feed(inputs.stored_bars, inputs.staged_bars)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each staged bar with its validity interval."""
    return build_revision_history(InputTables(spark, data_dir).staged_bars)


def bar_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's revision rate by bar age in days."""
    return compute_revision_rates(InputTables(spark, data_dir).staged_bars)


def bars_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 1, 26)
) -> DataFrame:
    """Return a point-in-time snapshot of the bars as of ``moment``."""
    inputs = InputTables(spark, data_dir)
    return get_bars_as_of(inputs.stored_bars, inputs.staged_bars, moment)


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged rows into clean and quarantine tables, and return the quarantined rows."""
    root = make_temp_path(spark, "screened")
    _, quarantine_table = validate_staged(
        InputTables(spark, data_dir).staged_bars, f"{root}/clean", f"{root}/quarantine"
    )
    return quarantine_table.read().select("row_id", *BAR_KEY, *VALUE_COLUMNS, "reasons")
