"""Downstream tables derived from the bar store: daily bars and instrument histories across symbol changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from barloom.analytics.aliases import find_alias_groups, stitch_bars
from barloom.analytics.resample import consolidate_bars
from barloom.functions.prices import violated_rules
from barloom.functions.times import utc_day
from barloom.operators.bars import with_year_month
from barloom.operators.skew import filter_by_keys
from barloom.plans.maintenance import merge_staged, validate_staged
from barloom.schemas import CANDLE_SCHEMA
from barloom.session import checkpoint_rows
from barloom.sources.bar_store import BarStore
from barloom.sources.file_table import FileTable

_DAILY_SCHEMA = f"symbol STRING, day DATE, source STRING, {CANDLE_SCHEMA}, providers INT, year INT, month INT"
_HISTORY_SCHEMA = f"""
    current_symbol STRING, timestamp TIMESTAMP, source STRING, original_symbol STRING, {CANDLE_SCHEMA}, candidates BIGINT,
    year INT, month INT
"""


@dataclass(frozen=True)
class RefreshReport:
    """The number of ``bars`` merged into the store and of published ``days`` recomputed for a batch."""

    bars: int
    days: int


def get_daily_table(spark: SparkSession, root: str) -> FileTable:
    """Return the published table with one daily bar per symbol."""
    return FileTable(spark, root, _DAILY_SCHEMA, ["year", "month"], ["symbol", "day"])


def publish_daily_bars(bars: DataFrame, root: str) -> FileTable:
    """Publish one daily bar per symbol. Month partitions are overwritten, so ``bars`` must contain complete months."""
    table = get_daily_table(bars.sparkSession, root)
    table.replace_partitions(_with_year_month(consolidate_bars(bars)))
    return table


def load_and_refresh(
    staged: DataFrame, store: BarStore, daily_table: FileTable, validation_root: str
) -> RefreshReport:
    """Quarantine a batch's invalid rows, upsert the rest, and republish only the affected symbol-days.

    Affected days are derived from the batch, not from the rows the merge changed, so a rerun completes an interrupted refresh.
    """
    validate_staged(staged, f"{validation_root}/clean", f"{validation_root}/quarantine")
    valid_bars = staged.where(violated_rules() == "")
    merged_count = merge_staged(valid_bars, store)
    affected_days = checkpoint_rows(
        valid_bars.select("symbol", utc_day("timestamp").alias("day")).distinct()
    )
    candidate_bars = store.read_near(_with_year_month(affected_days)).withColumn(
        "day", utc_day("timestamp")
    )
    refreshed_bars = _with_year_month(
        consolidate_bars(filter_by_keys(candidate_bars, affected_days))
    )
    return RefreshReport(
        merged_count, daily_table.upsert(refreshed_bars, ["symbol", "day"])
    )


def publish_histories(bars: DataFrame, root: str) -> FileTable:
    """Publish one continuous history per instrument under its current symbol. ``bars`` must contain the entire store."""
    table = FileTable(
        bars.sparkSession,
        root,
        _HISTORY_SCHEMA,
        ["year", "month"],
        ["current_symbol", "source", "timestamp"],
    )
    table.replace_partitions(
        with_year_month(stitch_bars(bars, find_alias_groups(bars)))
    )
    return table


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": year("day"), "month": month("day")})
