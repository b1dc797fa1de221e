"""The ingest job: validate captured responses and write raw payloads, dead letters and run summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from barloom.functions.paths import ERRORS, RAW
from barloom.functions.times import as_utc
from barloom.operators.requests import plan_requests
from barloom.operators.statuses import (
    pivot_entry_statuses,
    open_requests,
    resolve_request_statuses,
)
from barloom.operators.summaries import (
    COUNT_COLUMNS,
    build_run_summaries,
    compute_run_totals,
)
from barloom.session import checkpoint_rows
from barloom.sources.file_table import FileTable
from barloom.sources.landing import LandingStore

_WORK_LIST_SCHEMA = """
    run_date DATE, symbol STRING, source STRING, requests BIGINT, unanswered BIGINT,
    last_tried_at TIMESTAMP, last_run_id BIGINT, listed_at STRING
"""


def ingest(
    runs: DataFrame,
    watch_list: DataFrame,
    responses: DataFrame,
    landing: LandingStore,
    dry_run: bool = False,
) -> DataFrame:
    """Validate the runs' responses, store the results, and return each entry's per-provider statuses.

    Valid payloads go to the raw zone and failures to the dead-letter zone, so one provider's failure never affects
    another's data. Summaries are written last, so a stored summary means its run's records are complete. Nothing
    is written for runs marked ``dry_run``, or for any run if the ``dry_run`` argument is set. The job is
    idempotent and fails if any write fails.
    """
    statuses = resolve_request_statuses(
        plan_requests(runs, watch_list, "dry_run"), responses
    )
    if dry_run:
        return pivot_entry_statuses(statuses)
    statuses = checkpoint_rows(statuses)
    should_store = ~col("dry_run")
    entries = pivot_entry_statuses(statuses)
    landing.store_payloads(statuses.where(should_store), responses)
    landing.store_dead_letters(statuses.where(should_store))
    landing.store_summaries(
        build_run_summaries(runs.where(should_store & col("save_checkpoint")), entries)
    )
    return entries


def build_ingest_report(
    runs: DataFrame, entries: DataFrame, landing: LandingStore
) -> DataFrame:
    """Report each run's totals alongside what was written, read back from the raw, dead-letter and summary outputs."""
    written_counts = (
        landing.records()
        .groupBy("run_id")
        .agg(
            count_if(col("zone") == RAW).alias("raw_written"),
            count_if(col("zone") == ERRORS).alias("dead_written"),
        )
    )
    runs_with_summary = landing.summaries.read().select(
        "run_id", lit(True).alias("summarised")
    )
    return (
        compute_run_totals(runs, entries)
        .join(written_counts, "run_id", "left")
        .join(runs_with_summary, "run_id", "left")
        .select(
            "run_id",
            *COUNT_COLUMNS,
            zeroifnull("raw_written").alias("raw_written"),
            zeroifnull("dead_written").alias("dead_written"),
            col("summarised").isNotNull().alias("summary_written"),
        )
    )


def plan_restart(
    runs: DataFrame,
    watch_list: DataFrame,
    responses: DataFrame,
    root: str,
    listed_at: datetime,
) -> DataFrame:
    """Write pending requests, excluding dry runs, as a restart work list and return the stored list.

    Work lists are partitioned by ``listed_at``, which keeps a new list separate from stale ones.
    """
    statuses = resolve_request_statuses(
        plan_requests(runs.where(~col("dry_run")), watch_list), responses
    )
    partition_value = f"{as_utc(listed_at):%Y%m%dT%H%M%SZ}"
    work_lists = FileTable(
        runs.sparkSession,
        root,
        _WORK_LIST_SCHEMA,
        ["listed_at"],
        ["run_date", "source", "symbol"],
    )
    work_lists.replace_partitions(
        open_requests(statuses).withColumn("listed_at", lit(partition_value))
    )
    return work_lists.read({"listed_at": [partition_value]}).drop("listed_at")
