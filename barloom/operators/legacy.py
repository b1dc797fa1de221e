"""Read the legacy append-only store, where timestamps and values are strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from barloom.functions.prices import parse_ohlcv
from barloom.functions.times import parse_any_time
from barloom.operators.versions import get_latest_per_key
from barloom.schemas import BAR_KEY


def get_rejected_rows(legacy_bars: DataFrame) -> DataFrame:
    """Return the rows that cannot be migrated to the typed store, unchanged, with a rejection ``reason``."""
    return legacy_bars.withColumn("reason", _rejection_reason()).where(
        col("reason").isNotNull()
    )


def convert_legacy_bars(legacy_bars: DataFrame) -> DataFrame:
    """Return one typed row per bar from its latest load. Rows in a load are unordered, so the greatest values break ties."""
    valid_bars = legacy_bars.where(_rejection_reason().isNull())
    typed_bars = valid_bars.withColumns(
        {"timestamp": parse_any_time(col("timestamp")), **parse_ohlcv()}
    )
    return get_latest_per_key(
        typed_bars,
        BAR_KEY,
        ["ingestion_time", "volume", "close", "open", "high", "low"],
    )


def _rejection_reason() -> Column:
    return (
        when(col("symbol") == "", "no_symbol")
        .when(col("timestamp").isNull(), "no_time")
        .when(parse_any_time(col("timestamp")).isNull(), "unreadable_time")
    )
