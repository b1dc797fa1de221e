"""Provider health metrics from the response log. Every attempt is counted exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc

from barloom.functions.times import HOUR, add_seconds, period_start, utc_day
from barloom.operators.responses import FAILURE_REASONS, get_classified_attempts
from barloom.schemas import SERIES_KEY


def compute_daily_health(responses: DataFrame) -> DataFrame:
    """Count calls, failures by reason and repeated successful calls for a symbol, per provider and UTC day."""
    attempts = get_classified_attempts(
        responses,
        "source",
        utc_day("fetched_at").alias("fetch_date"),
        "symbol",
        "reason",
    )
    per_symbol = attempts.groupBy("source", "fetch_date", "symbol").agg(
        count("*").alias("calls"),
        count_if(col("reason").isNull()).alias("ok_calls"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in FAILURE_REASONS
        ),
    )
    return per_symbol.groupBy("source", "fetch_date").agg(
        *(F.sum(name).alias(name) for name in ("calls", "ok_calls", *FAILURE_REASONS)),
        (F.sum("ok_calls") / F.sum("calls")).alias("ok_rate"),
        count("*").alias("symbols"),
        (F.sum("ok_calls") - count_if(col("ok_calls") > 0)).alias("redundant_calls"),
    )


def find_outage_windows(responses: DataFrame, min_calls: int = 5) -> DataFrame:
    """Find ranges of clock hours in which more than half of a provider's calls failed.

    Only a healthy hour ends an outage; hours with fewer than ``min_calls`` calls are ignored. Calls with a missing
    credential are excluded because they are client-side errors.
    """
    attempts = get_classified_attempts(
        responses, "source", period_start("fetched_at", HOUR).alias("hour"), "reason"
    )
    hourly_counts = (
        attempts.where(~col("reason").eqNullSafe("no_credential"))
        .groupBy("source", "hour")
        .agg(count("*").alias("calls"), count("reason").alias("errors"))
        .where(col("calls") >= min_calls)
    )
    is_unhealthy = col("errors") * 2 > col("calls")
    return (
        hourly_counts.withColumn(
            "outage",
            count_if(~is_unhealthy).over(Window.partitionBy("source").orderBy("hour")),
        )
        .where(is_unhealthy)
        .groupBy("source", "outage")
        .agg(
            F.min("hour").alias("started_at"),
            add_seconds(F.max("hour"), HOUR).alias("ended_at"),
            count("*").alias("bad_hours"),
            F.sum("calls").alias("calls"),
            F.sum("errors").alias("errors"),
        )
        .drop("outage")
    )


def find_failure_streaks(responses: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` days on which all calls for a series failed, ignoring days without calls."""
    attempts = get_classified_attempts(
        responses, *SERIES_KEY, utc_day("fetched_at").alias("day"), "reason"
    )
    daily_status = attempts.groupBy(*SERIES_KEY, "day").agg(
        count("*").alias("calls"), bool_or(col("reason").isNull()).alias("succeeded")
    )
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("day"))
    return (
        daily_status.withColumn(
            "later_successes", count_if("succeeded").over(newest_first)
        )
        .where(~col("succeeded"))
        .groupBy(*SERIES_KEY, "later_successes")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("failed_days"),
            F.sum("calls").alias("calls"),
        )
        .where(col("failed_days") >= min_days)
        .withColumn("ongoing", col("later_successes") == 0)
        .drop("later_successes")
    )
