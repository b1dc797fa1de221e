"""Checks on ingest runs: timing, response log completeness and unresolved failures in run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from barloom.functions.json import get_json_field, with_json
from barloom.functions.paths import is_summary_key
from barloom.functions.times import MINUTE, seconds_between
from barloom.operators.responses import ERROR, OK
from barloom.operators.skew import join_salted
from barloom.providers import PROVIDERS
from barloom.schemas import REQUEST_KEY, SERIES_KEY
from barloom.session import checkpoint_rows

INGEST_TIMEOUT = 30 * MINUTE

_SUMMARY_ENTRIES_SCHEMA = "array<struct<symbol: string, alpha_status: string, yahoo_status: string, finnhub_status: string>>"


def compute_run_timings(
    runs: DataFrame, responses: DataFrame, timeout: float = INGEST_TIMEOUT
) -> DataFrame:
    """Compute each run's calls, retries, duration and ``fast_calls`` (calls under a second after the previous one).

    Within one clock second, every call to a provider after the first is fast. Calls are therefore pre-aggregated
    by second, so the window only has to sort the per-second buckets.
    """
    calls = responses.select("response_id", *REQUEST_KEY, "fetched_at").distinct()
    calls_per_second = calls.groupBy(
        "run_id", "source", unix_seconds("fetched_at").alias("second")
    ).agg(
        count("*").alias("calls"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    prev_call_at = lag("last_at").over(
        Window.partitionBy("run_id", "source").orderBy("second")
    )
    call_stats = (
        calls_per_second.withColumn(
            "first_is_fast", seconds_between(prev_call_at, "first_at") < 1
        )
        .groupBy("run_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.max("last_at").alias("finished_at"),
            (F.sum(col("calls") - 1) + count_if("first_is_fast")).alias("fast_calls"),
        )
    )
    request_counts = responses.groupBy("run_id").agg(
        count_distinct("position", "source").alias("requests")
    )
    duration = seconds_between("run_ts", "finished_at")
    return runs.join(
        call_stats.join(request_counts, "run_id"), "run_id", "left"
    ).select(
        "run_id",
        zeroifnull("calls").alias("calls"),
        zeroifnull(col("calls") - col("requests")).alias("retries"),
        "finished_at",
        duration.alias("duration_seconds"),
        coalesce(duration > timeout, lit(False)).alias("over_timeout"),
        zeroifnull("fast_calls").alias("fast_calls"),
    )


def audit_response_log(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the response log with the selected ``requests`` and return the most severe finding per mismatched key."""
    log_stats = responses.groupBy(*REQUEST_KEY).agg(
        count_distinct("response_id").alias("attempts"),
        count("*").alias("log_rows"),
        F.min("symbol").alias("least_sent"),
        F.max("symbol").alias("greatest_sent"),
    )
    planned_symbol = col("symbol")
    finding = (
        when(col("log_rows").isNull(), "missing")
        .when(planned_symbol.isNull(), "unplanned")
        .when(
            (col("least_sent") != planned_symbol)
            | (col("greatest_sent") != planned_symbol),
            "wrong_symbol",
        )
        .when(col("attempts") > 1, "retried")
        .when(col("log_rows") > col("attempts"), "redelivered")
    )
    count_cols = [zeroifnull(name).alias(name) for name in ("attempts", "log_rows")]
    audited = requests.join(log_stats, list(REQUEST_KEY), "full").select(
        *REQUEST_KEY, finding.alias("finding"), *count_cols
    )
    return audited.where(col("finding").isNotNull())


def find_unresolved_failures(writes: DataFrame) -> DataFrame:
    """Find the symbol and provider pairs whose latest status across all stored run summaries is an error."""
    statuses = checkpoint_rows(_extract_summary_statuses(writes))
    is_error = col("status") == ERROR
    unresolved = (
        statuses.groupBy(*SERIES_KEY)
        .agg(
            F.max("report").alias("last"),
            F.max(when(~is_error, col("report"))).alias("last_ok"),
        )
        .where(~col("last").eqNullSafe(col("last_ok")))
    )
    is_after_last_ok = col("last_ok").isNull() | (col("report") > col("last_ok"))
    return (
        join_salted(
            statuses.where(is_error), unresolved, SERIES_KEY, condition=is_after_last_ok
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("failures"),
            F.min("report.written_at").alias("failing_since"),
            F.max("last_ok.written_at").alias("last_ok_at"),
            F.max("last.path").alias("last_path"),
        )
    )


def _extract_summary_statuses(writes: DataFrame) -> DataFrame:
    """Extract the ok and error statuses from well-formed summaries. ``report`` is a chronological sort key."""
    summaries = with_json(
        writes.where(is_summary_key(col("path"))), "payload", "summary"
    )
    entries = posexplode(
        get_json_field("summary", "per_symbol", schema=_SUMMARY_ENTRIES_SCHEMA)
    ).alias("place", "entry")
    statuses = [
        struct(
            lit(provider.source).alias("source"),
            col(f"entry.{provider.short_name}_status").alias("status"),
        )
        for provider in PROVIDERS
    ]
    sort_key = struct("written_at", "write_id", "place", "path").alias("report")
    return (
        summaries.select("written_at", "write_id", "path", entries)
        .select("entry.symbol", sort_key, inline(array(*statuses)))
        .where(col("symbol").isNotNull() & col("status").isin(OK, ERROR))
    )
