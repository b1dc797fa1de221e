"""Monitoring queries for providers, runs, dead letters, raw documents and the bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.monitoring import estimates, health, raw_zone, runs, store
from barloom.monitoring.dead_letters import (
    get_recovery_status,
    recover_dead_letter_bars,
    classify_dead_letters,
)
from barloom.operators.bars import extract_latest_bars
from barloom.operators.documents import get_dead_letters, documents
from barloom.operators.requests import get_selected_requests
from barloom.sources.inputs import InputTables


def provider_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's daily calls, failures by reason, success rate and wasted calls."""
    return health.compute_daily_health(InputTables(spark, data_dir).responses)


def provider_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outage windows in which most calls to a provider failed."""
    return health.find_outage_windows(InputTables(spark, data_dir).responses)


def failing_symbol_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with failures on consecutive days for a provider."""
    return health.find_failure_streaks(InputTables(spark, data_dir).responses)


def run_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against the ingest timeout and the rate limit of one call per second per provider."""
    inputs = InputTables(spark, data_dir)
    return runs.compute_run_timings(inputs.runs, inputs.responses)


def response_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the response log for missing, unplanned, misaddressed, retried and duplicate calls."""
    inputs = InputTables(spark, data_dir)
    return runs.audit_response_log(
        get_selected_requests(inputs.runs, inputs.watch_list), inputs.responses
    )


def checkpoint_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with unresolved failures for each provider, based on the stored run summaries."""
    return runs.find_unresolved_failures(InputTables(spark, data_dir).raw_writes)


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dead letter by cause."""
    return classify_dead_letters(
        get_dead_letters(InputTables(spark, data_dir).raw_writes)
    )


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dead letter's day is otherwise covered and when the next valid document arrived."""
    return get_recovery_status(InputTables(spark, data_dir).raw_writes)


def salvage_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover bars from dead letters for days without a valid document."""
    return recover_dead_letter_bars(InputTables(spark, data_dir).raw_writes)


def document_yield_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw document's bar count, malformed bar count and quality status."""
    return raw_zone.compute_document_quality(
        documents(InputTables(spark, data_dir).raw_writes)
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift in each provider's top-level JSON keys and types across fetch days."""
    return raw_zone.detect_schema_drift(
        documents(InputTables(spark, data_dir).raw_writes)
    )


def stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive fetch days on which a provider returned an identical payload for a symbol."""
    return raw_zone.find_stale_periods(InputTables(spark, data_dir).raw_writes)


def overwrite_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that would be lost by overwriting partitions with the staged batch."""
    inputs = InputTables(spark, data_dir)
    return store.find_overwrite_losses(inputs.stored_bars, inputs.staged_bars)


def raw_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each series in the bar store against the raw zone."""
    inputs = InputTables(spark, data_dir)
    return store.reconcile(
        extract_latest_bars(documents(inputs.raw_writes)), inputs.stored_bars
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each stored series as date ranges to backfill."""
    return store.find_trading_day_gaps(InputTables(spark, data_dir).stored_bars)


def gap_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of bars to refetch for each series that has gaps or is stale."""
    return store.build_backfill_plan(InputTables(spark, data_dir).stored_bars)


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's coverage per provider and its lag behind the latest data in the store."""
    return store.compute_freshness(InputTables(spark, data_dir).stored_bars)


def price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps and classify them as single-bar spikes or level shifts."""
    return store.detect_price_jumps(InputTables(spark, data_dir).stored_bars)


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bar and symbol counts per load day, for sizing a merge."""
    return estimates.estimate_load_sizes(InputTables(spark, data_dir).staged_bars)


def approx_fetch_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from run start to response for each provider."""
    inputs = InputTables(spark, data_dir)
    return estimates.estimate_fetch_delays(inputs.runs, inputs.responses)


def approx_frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that consume the largest share of each provider's API quota."""
    return estimates.find_frequent_symbols(InputTables(spark, data_dir).responses)
