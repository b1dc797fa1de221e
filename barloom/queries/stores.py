"""Helpers that create temporary bar stores, so queries can write without modifying their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.bars import with_year_month
from barloom.session import make_temp_path
from barloom.sources.bar_store import BarStore, buckets_for


def create_per_symbol_store(
    spark: SparkSession, bars_df: DataFrame | None = None
) -> BarStore:
    """Create a store partitioned by symbol, year and month, optionally populated with ``bars_df``."""
    return _create_store(spark, None, bars_df)


def create_bucketed_store(spark: SparkSession, bars_df: DataFrame) -> BarStore:
    """Create a store populated with ``bars_df``, with the bucket count sized for the largest month."""
    monthly_counts_df = with_year_month(bars_df).groupBy("year", "month").count()
    return _create_store(
        spark,
        buckets_for(monthly_counts_df.agg(F.max("count")).first()[0] or 0),
        bars_df,
    )


def create_empty_bucketed_store(spark: SparkSession, buckets: int) -> BarStore:
    """Create an empty bucketed store, whose file count does not grow with the number of symbols."""
    return _create_store(spark, buckets, None)


def estimate_bucket_count(writes_df: DataFrame) -> int:
    """Estimate the bucket count, assuming every document adds a full month of new daily bars."""
    return buckets_for(31 * writes_df.count())


def _create_store(
    spark: SparkSession, buckets: int | None, bars_df: DataFrame | None
) -> BarStore:
    store = BarStore(spark, make_temp_path(spark, "bars"), buckets)
    if bars_df is not None:
        store.replace(bars_df)
    return store
