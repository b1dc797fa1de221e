"""Ingest queries that turn runs and captured responses into raw documents, dead letters and run summaries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.operators.pacing import schedule_requests
from barloom.operators.requests import (
    expand_symbols,
    plan_requests,
    get_selected_requests,
    with_targets,
)
from barloom.operators.responses import get_classified_attempts, get_throttled_calls
from barloom.operators.statuses import (
    OUTCOME_COLUMNS,
    pivot_entry_statuses,
    resolve_request_statuses,
    get_latest_records,
)
from barloom.operators.summaries import (
    build_outcome_report,
    build_run_summaries,
    flatten_summaries,
)
from barloom.plans.ingest import ingest, build_ingest_report, plan_restart
from barloom.plans.scheduled import run_day
from barloom.schemas import REQUEST_KEY
from barloom.session import checkpoint_rows, make_temp_path
from barloom.sources.bar_store import BarStore
from barloom.sources.inputs import InputTables
from barloom.sources.landing import LandingStore


def symbols_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each run's symbol list into ordered entries, falling back to the watch list."""
    inputs = InputTables(spark, data_dir)
    return expand_symbols(inputs.runs, inputs.watch_list).select(
        "run_id", "position", "symbol"
    )


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one request per symbol entry and provider, with its selection flag and its target without credentials."""
    inputs = InputTables(spark, data_dir)
    return with_targets(plan_requests(inputs.runs, inputs.watch_list)).drop("url")


def schedule_provider_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selected request's earliest send time under the shared rate limit, flagging those past the timeout."""
    inputs = InputTables(spark, data_dir)
    scheduled_requests = schedule_requests(
        get_selected_requests(inputs.runs, inputs.watch_list)
    )
    return scheduled_requests.select(
        *REQUEST_KEY, "symbol", "send_at", "wait_seconds", "held", "over_timeout"
    )


def response_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON body or an error envelope for each captured response."""
    return get_classified_attempts(
        InputTables(spark, data_dir).responses, "source", "payload"
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each captured response against its provider's rule, returning the status and any failure reason."""
    return get_classified_attempts(
        InputTables(spark, data_dir).responses, "symbol", "source", "status", "reason"
    )


def response_throttled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throttled Yahoo calls with their earliest retry times."""
    return get_throttled_calls(InputTables(spark, data_dir).responses)


def fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status and error payload of each planned request."""
    inputs = InputTables(spark, data_dir)
    statuses = resolve_request_statuses(
        plan_requests(inputs.runs, inputs.watch_list), inputs.responses
    )
    error = col("payload").alias("error")
    return statuses.select(
        *REQUEST_KEY, "symbol", "status", "response_id", "fetched_at", error
    )


def route_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payloads and dead letters, excluding dry runs, and return the latest record for each storage key."""
    inputs = InputTables(spark, data_dir)
    landing = LandingStore.under(spark, make_temp_path(spark, "landing"))
    requests = plan_requests(inputs.runs.where(~col("dry_run")), inputs.watch_list)
    statuses = checkpoint_rows(resolve_request_statuses(requests, inputs.responses))
    landing.store_payloads(statuses, inputs.responses)
    landing.store_dead_letters(statuses)
    return get_latest_records(landing.records()).drop("response_id")


def sink_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON summary for each run with ``save_checkpoint`` set, excluding dry runs, and read the summaries back."""
    inputs = InputTables(spark, data_dir)
    landing = LandingStore.under(spark, make_temp_path(spark, "landing"))
    runs = inputs.runs.where(col("save_checkpoint") & ~col("dry_run"))
    entries = pivot_entry_statuses(
        resolve_request_statuses(
            plan_requests(runs, inputs.watch_list), inputs.responses
        )
    )
    landing.store_summaries(build_run_summaries(runs, entries))
    return flatten_summaries(landing.summaries.read())


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs, and report each run's counts alongside its stored output."""
    inputs = InputTables(spark, data_dir)
    landing = LandingStore.under(spark, make_temp_path(spark, "landing"))
    entries = ingest(inputs.runs, inputs.watch_list, inputs.responses, landing)
    return build_ingest_report(inputs.runs, entries, landing)


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest without writing anything, and return the three provider statuses for each symbol entry."""
    inputs = InputTables(spark, data_dir)
    landing = LandingStore.under(spark, make_temp_path(spark, "landing"))
    return ingest(
        inputs.runs, inputs.watch_list, inputs.responses, landing, dry_run=True
    ).drop("fetched_at", *OUTCOME_COLUMNS)


def run_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs, and report each run's totals and each symbol entry's outcome per provider."""
    inputs = InputTables(spark, data_dir)
    landing = LandingStore.under(spark, make_temp_path(spark, "landing"))
    report = build_outcome_report(
        inputs.runs, ingest(inputs.runs, inputs.watch_list, inputs.responses, landing)
    )
    return report.select(
        "run_id",
        "position",
        "symbol",
        "dry_run",
        "total",
        "fetched",
        "errors",
        *OUTCOME_COLUMNS,
    )


def resume_ingest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a work list of outstanding fetches from interrupted or partially failed runs, and read it back."""
    inputs = InputTables(spark, data_dir)
    root = make_temp_path(spark, "work-lists")
    return plan_restart(
        inputs.runs,
        inputs.watch_list,
        inputs.responses,
        root,
        datetime.now(timezone.utc),
    )


def scheduled_run_job(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 5)
) -> DataFrame:
    """Run the daily pipeline end to end against an empty bar store, and read the store back."""
    inputs = InputTables(spark, data_dir)
    root = make_temp_path(spark, "scheduled")
    store = BarStore(spark, f"{root}/bars")
    run_day(
        inputs.runs,
        inputs.watch_list,
        inputs.responses_of,
        LandingStore.under(spark, root),
        store,
        day,
    )
    return store.read()
