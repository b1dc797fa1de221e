"""Live runs: record new runs in the data directory, call the providers, and ingest or load the responses."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from barloom.functions.times import as_utc, timestamp_literal
from barloom.operators.summaries import build_outcome_report
from barloom.plans.fetch import fetch
from barloom.plans.ingest import ingest
from barloom.plans.scheduled import DayReport, RetryPolicy, run_day
from barloom.providers import PROVIDERS, SOURCES
from barloom.schemas import WATCH_LIST_SCHEMA
from barloom.session import checkpoint_rows
from barloom.sources.bar_store import BarStore
from barloom.sources.inputs import InputTables
from barloom.sources.landing import LandingStore
from barloom.sources.provider_api import ProviderAccess
from barloom.sources.run_log import RunLog

# Initial watch list for a new data directory.
DEFAULT_WATCH_LIST = ("AAPL", "MSFT", "GOOGL", "AMZN", "TSLA")

_SYMBOLS_PER_RESTART = 1_000


@dataclass(frozen=True)
class RunOptions:
    """Run settings. ``symbols`` is comma-separated (default: watch list); ``only`` limits sources (default: all)."""

    started_at: datetime
    symbols: str | None = None
    only: Collection[str] = ()
    dry_run: bool = False
    save_summary: bool = True

    def __post_init__(self) -> None:
        if unknown := set(self.only) - set(SOURCES):
            raise ValueError(f"Unknown sources: {sorted(unknown)}")


def create_run(spark: SparkSession, options: RunOptions) -> DataFrame:
    """Create a single run row. Its id is a hash of its options and start time, so recreating a run resumes it."""
    source_flags = {source: lit(source in options.only) for source in SOURCES}
    return _build_runs(
        spark.range(1, numPartitions=1),
        lit(options.symbols).cast("string"),
        source_flags,
        options,
    )


def create_restart_runs(work_list: DataFrame, started_at: datetime) -> DataFrame:
    """Create runs that request each pending provider and symbol pair once, with several hundred symbols per run."""
    pending = work_list.select("source", "symbol").distinct()
    bucket = pmod(F.hash("symbol"), lit(pending.count() // _SYMBOLS_PER_RESTART + 1))
    symbol_lists = pending.groupBy("source", bucket).agg(
        sort_array(collect_list("symbol")).alias("symbols")
    )
    source_flags = {source: col("source") == source for source in SOURCES}
    return _build_runs(
        symbol_lists, array_join("symbols", ","), source_flags, RunOptions(started_at)
    )


def fetch_and_ingest(
    inputs: InputTables, runs: DataFrame, access: ProviderAccess, landing: LandingStore
) -> DataFrame:
    """Record, fetch and ingest new runs, and report each symbol's outcome.

    Dry runs are recorded, fetched and validated as usual, but write no payloads, dead letters or summaries.
    """
    runs = checkpoint_rows(runs)
    _record_and_fetch(inputs, runs, access)
    all_dry_runs = runs.where(~col("dry_run")).isEmpty()
    return build_outcome_report(
        runs,
        ingest(
            runs, inputs.watch_list, inputs.responses_of(runs), landing, all_dry_runs
        ),
    )


def fetch_and_run_day(
    inputs: InputTables,
    options: RunOptions,
    access: ProviderAccess,
    landing: LandingStore,
    store: BarStore,
    merge: bool = False,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DayReport:
    """Run the scheduled nightly job: check credentials, fetch a new run, and load that day's data into the store.

    Fails fast on missing credentials, before any API quota is used.
    """
    RetryPolicy(times=0).run("check", access.require_credentials)
    retry_policy.run(
        "fetch",
        lambda: _record_and_fetch(inputs, create_run(inputs.spark, options), access),
    )
    run_date = as_utc(options.started_at).date()
    return run_day(
        inputs.runs,
        inputs.watch_list,
        inputs.responses_of,
        landing,
        store,
        run_date,
        merge,
        retry_policy,
    )


def _build_runs(
    rows: DataFrame,
    symbols: Column,
    source_flags: Mapping[str, Column],
    options: RunOptions,
) -> DataFrame:
    runs = rows.select(
        timestamp_literal(options.started_at).alias("run_ts"),
        symbols.alias("symbol_list"),
        *(
            source_flags[provider.source].alias(f"only_{provider.short_name}")
            for provider in PROVIDERS
        ),
        lit(options.dry_run).alias("dry_run"),
        lit(options.save_summary).alias("save_checkpoint"),
    )
    return runs.select(xxhash64(*runs.columns).alias("run_id"), "*")


def _record_and_fetch(
    inputs: InputTables, runs: DataFrame, access: ProviderAccess
) -> None:
    """Record new runs in the data directory, then fetch and log their responses.

    Also writes the default watch list if the directory does not have one yet.
    """
    default_symbols = inputs.spark.createDataFrame(
        enumerate(DEFAULT_WATCH_LIST), WATCH_LIST_SCHEMA
    ).coalesce(1)
    default_symbols.write.mode("ignore").parquet(inputs.path("default_symbols"))
    runs.write.mode("ignore").parquet(inputs.path("fetch_runs"))
    new_runs = runs.join(inputs.runs, "run_id", "left_anti")
    if not new_runs.isEmpty():
        new_runs.write.mode("append").parquet(inputs.path("fetch_runs"))
    fetch(
        runs, inputs.watch_list, RunLog(inputs.spark, inputs.path("responses")), access
    )
