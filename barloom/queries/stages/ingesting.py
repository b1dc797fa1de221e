"""Queries that expose each ingestion stage, from planned request to stored record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.functions.paths import ERRORS, RAW
from barloom.operators.requests import (
    plan_requests,
    get_selected_requests,
    with_targets,
)
from barloom.operators.responses import get_classified_attempts
from barloom.operators.statuses import (
    OUTCOME_COLUMNS,
    pivot_entry_statuses,
    resolve_request_statuses,
    route_outcomes,
)
from barloom.operators.summaries import compute_run_totals
from barloom.providers import ALPHA, FINNHUB, YAHOO, Provider
from barloom.schemas import REQUEST_KEY
from barloom.session import make_temp_path
from barloom.sources.inputs import InputTables
from barloom.sources.landing import LandingStore


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full URL of each selected request, without credentials."""
    inputs = InputTables(spark, data_dir)
    return with_targets(get_selected_requests(inputs.runs, inputs.watch_list)).select(
        *REQUEST_KEY, "symbol", "url"
    )


def response_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Alpha Vantage response with its HTTP status and the payload to store."""
    return _classify_provider_responses(
        spark, data_dir, ALPHA, "http_status", "payload"
    )


def response_yahoo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Yahoo response with its HTTP status and the payload to store."""
    return _classify_provider_responses(
        spark, data_dir, YAHOO, "http_status", "payload"
    )


def response_finnhub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Finnhub response with its HTTP status and the payload to store."""
    return _classify_provider_responses(
        spark, data_dir, FINNHUB, "http_status", "payload"
    )


def validate_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Alpha Vantage response contains a daily series, and report any failure reason."""
    return _classify_provider_responses(spark, data_dir, ALPHA, "status", "reason")


def validate_yahoo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Yahoo response contains a chart result, and report any failure reason."""
    return _classify_provider_responses(spark, data_dir, YAHOO, "status", "reason")


def validate_finnhub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Finnhub response has status ``ok``, and report any failure reason."""
    return _classify_provider_responses(spark, data_dir, FINNHUB, "status", "reason")


def derive_storage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the target zone and storage key for each selected request's outcome."""
    routed_df = route_outcomes(_get_request_statuses(InputTables(spark, data_dir)))
    return routed_df.select(*REQUEST_KEY, "symbol", "zone", "fetch_date", "storage_key")


def symbol_status_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per symbol list entry, with per-provider statuses and errors and the last response time."""
    return pivot_entry_statuses(
        _get_request_statuses(InputTables(spark, data_dir))
    ).drop(*OUTCOME_COLUMNS)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and summary storage key of every run, including runs that do not store a summary."""
    inputs = InputTables(spark, data_dir)
    return compute_run_totals(
        inputs.runs, pivot_entry_statuses(_get_request_statuses(inputs))
    )


def sink_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid payloads to the raw zone, skipping dry runs, and read every record back."""
    inputs = InputTables(spark, data_dir)
    landing = LandingStore.under(spark, make_temp_path(spark, "landing"))
    landing.store_payloads(
        _get_request_statuses(inputs).where(~col("dry_run")), inputs.responses
    )
    return landing.zones[RAW].read()


def sink_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failures to the dead-letter zone, skipping dry runs, and read every record back."""
    landing = LandingStore.under(spark, make_temp_path(spark, "landing"))
    landing.store_dead_letters(
        _get_request_statuses(InputTables(spark, data_dir)).where(~col("dry_run"))
    )
    return landing.zones[ERRORS].read()


def _classify_provider_responses(
    spark: SparkSession, data_dir: str, provider: Provider, *columns: str
) -> DataFrame:
    responses_df = InputTables(spark, data_dir).responses.where(
        col("source") == provider.source
    )
    return get_classified_attempts(responses_df, "symbol", *columns)


def _get_request_statuses(inputs: InputTables) -> DataFrame:
    return resolve_request_statuses(
        plan_requests(inputs.runs, inputs.watch_list, "dry_run"), inputs.responses
    )
