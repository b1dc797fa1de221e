"""Queries that run a streaming job until all available input is processed, and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.queries.stores import estimate_bucket_count
from barloom.session import make_temp_path
from barloom.sources.inputs import InputTables
from barloom.streaming.bars import (
    HourlyCandlesJob,
    LatestBarsJob,
    ProviderMatchJob,
    RawToBarsJob,
)
from barloom.streaming.responses import (
    ErrorRatesJob,
    RouteResponsesJob,
    RunProgressJob,
    ThrottleBurstsJob,
)


def stream_raw_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each raw document's bars as it arrives, and return the bar store's contents."""
    inputs = InputTables(spark, data_dir)
    job = RawToBarsJob(
        spark,
        make_temp_path(spark, "raw-to-bars"),
        estimate_bucket_count(inputs.table("raw_files")),
    )
    return job.drain(inputs.stream("raw_files"))


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar per series, handling late-arriving data and revisions."""
    inputs = InputTables(spark, data_dir)
    job = LatestBarsJob(
        spark,
        make_temp_path(spark, "latest-bars"),
        LatestBarsJob.buckets_for(inputs.staged_bars),
    )
    return job.drain(inputs.stream("staged_bars"))


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the staged bars into hourly candles, applying every revision."""
    job = HourlyCandlesJob(spark, make_temp_path(spark, "hourly-candles"))
    return job.drain(InputTables(spark, data_dir).stream("staged_bars"))


def stream_provider_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Alpha Vantage and Finnhub close prices for the same bars, including unmatched rows."""
    job = ProviderMatchJob(spark, make_temp_path(spark, "provider-match"))
    return job.drain(InputTables(spark, data_dir).stream("staged_bars"))


def stream_route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each response exactly once, skipping dry runs, and return the raw and dead-letter records."""
    inputs = InputTables(spark, data_dir)
    job = RouteResponsesJob(spark, make_temp_path(spark, "routed"), lambda: inputs.runs)
    return job.drain(inputs.stream("responses"))


def stream_provider_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's error and throttle rates over sliding windows."""
    job = ErrorRatesJob(spark, make_temp_path(spark, "error-rates"))
    return job.drain(InputTables(spark, data_dir).stream("responses"))


def stream_throttle_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each provider's throttled requests into bursts."""
    job = ThrottleBurstsJob(spark, make_temp_path(spark, "throttle-bursts"))
    return job.drain(InputTables(spark, data_dir).stream("responses"))


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed versus planned requests for each run."""
    inputs = InputTables(spark, data_dir)
    job = RunProgressJob(
        spark, make_temp_path(spark, "run-progress"), inputs.runs, inputs.watch_list
    )
    return job.drain(inputs.stream("responses"))
