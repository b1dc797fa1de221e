"""Track bar revisions across loads: change feed, revision history and point-in-time queries."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    max_by,
    min_by,
    struct,
    when,
)

from barloom.functions.prices import ohlcv_equal
from barloom.functions.times import timestamp_literal, utc_day
from barloom.operators.bars import DELIVERY_ORDER, get_latest_staged_bars
from barloom.operators.series import Series
from barloom.operators.skew import join_null_safe, split_near
from barloom.operators.versions import get_latest_per_key
from barloom.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS


def build_change_feed(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the bars that merging ``staged`` would insert or update, with their old values. Excludes no-op updates."""
    candidates, _ = _split_store(stored, staged)
    existing = candidates.select(
        *BAR_KEY,
        *(
            col(name).alias(f"old_{name}")
            for name in (*VALUE_COLUMNS, "ingestion_time")
        ),
    )
    old_ingestion_time = col("old_ingestion_time")
    is_update = (old_ingestion_time <= col("ingestion_time")) & ~ohlcv_equal("old_")
    change_type = when(old_ingestion_time.isNull(), "insert").when(is_update, "update")
    return (
        join_null_safe(get_latest_staged_bars(staged), existing, BAR_KEY, "left")
        .select(
            *BAR_COLUMNS,
            change_type.alias("change"),
            *(f"old_{name}" for name in VALUE_COLUMNS),
        )
        .where(col("change").isNotNull())
    )


def build_revision_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per bar version, valid from its first delivery until its values change.

    Reverting to earlier values starts a new version. ``deliveries`` counts the loads that contained the version.
    """
    return reduce(
        DataFrame.unionByName, map(_build_versions, _build_load_sequences(staged))
    )


def compute_revision_rates(staged: DataFrame) -> DataFrame:
    """Compute the fraction of redeliveries that revise a bar, by provider and bar age in days.

    The age at which the rate levels off indicates the lookback window a load needs and when a bar is stable.
    """
    age_days = datediff(utc_day("ingestion_time"), utc_day("timestamp")).alias(
        "age_days"
    )
    return (
        reduce(
            DataFrame.unionByName,
            (
                loads.rows.select(*BAR_COLUMNS, "before")
                for loads in _build_load_sequences(staged)
            ),
        )
        .where(col("before").isNotNull())
        .groupBy("source", age_days)
        .agg(
            count("*").alias("redeliveries"),
            count_if(~ohlcv_equal("before.")).alias("revisions"),
        )
        .withColumn("revision_rate", col("revisions") / col("redeliveries"))
    )


def get_bars_as_of(stored: DataFrame, staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return the bars as known at ``as_of``, excluding later revisions. ``origin`` identifies the source table."""
    is_loaded = col("ingestion_time") <= timestamp_literal(as_of)
    candidates, unaffected = _split_store(
        stored.where(is_loaded).select(*BAR_COLUMNS), staged.where(is_loaded)
    )
    # Stored bars have no row_id, so staged rows take precedence when ingestion times are equal.
    versions = staged.where(is_loaded).unionByName(candidates, allowMissingColumns=True)
    snapshot = get_latest_per_key(versions, BAR_KEY, DELIVERY_ORDER).unionByName(
        unaffected, allowMissingColumns=True
    )
    origin = when(col("row_id").isNull(), "stored").otherwise("staged")
    return snapshot.select(*BAR_COLUMNS, origin.alias("origin"))


def _split_store(stored: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored bars into possible matches for ``staged`` and the much larger remainder, which needs no shuffle."""
    return split_near(stored, staged, ["symbol", utc_day("timestamp")])


def _build_load_sequences(staged: DataFrame) -> list[Series]:
    """Deduplicate timestamped bars per load, adding the previous values (``before``) and ``next_load`` time."""
    timestamped = staged.where(col("timestamp").isNotNull())
    return [
        loads.with_neighbours(
            {"before": struct(*VALUE_COLUMNS)}, {"next_load": col("ingestion_time")}
        )
        for loads in Series.of(timestamped, BAR_KEY, ["ingestion_time"]).deduplicated(
            ["row_id"]
        )
    ]


def _build_versions(loads: Series) -> DataFrame:
    is_new_version = col("before").isNull() | ~ohlcv_equal("before.")
    versioned = loads.with_running_sums(version=is_new_version.cast("int"))
    return (
        versioned.rows.groupBy(*BAR_KEY, col("version").cast("int").alias("version"))
        .agg(
            *(min_by(name, "ingestion_time").alias(name) for name in VALUE_COLUMNS),
            F.min("ingestion_time").alias("valid_from"),
            max_by("next_load", "ingestion_time").alias("valid_to"),
            count("*").alias("deliveries"),
        )
        .select(
            *BAR_KEY, *VALUE_COLUMNS, "version", "valid_from", "valid_to", "deliveries"
        )
    )
