"""Compute the earliest send times for planned requests under per-provider rate limits shared by all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, timestamp_micros, unix_micros

from barloom.functions.times import MINUTE, seconds_between
from barloom.operators.series import Series
from barloom.operators.skew import join_lookup
from barloom.session import checkpoint_rows

_MICROS_PER_SECOND = 1_000_000


def schedule_requests(requests: DataFrame, timeout: int = 30 * MINUTE) -> DataFrame:
    """Add ``send_at``, limited to one call per second per provider, and ``wait_seconds`` since the run started.

    A request is ``held`` if other runs delayed it, and ``over_timeout`` if its wait exceeds the ingest ``timeout``.
    Runs are queued by start time without interleaving. A running maximum replaces queue simulation: a run's first
    call is sent at the maximum, over this and all earlier runs, of the start time plus the time for the calls between.
    """
    run_durations = checkpoint_rows(
        requests.groupBy("source", "run_ts", "run_id").agg(
            (count("*") * _MICROS_PER_SECOND).alias("length")
        )
    )
    queue_offset = col("end") - col("length")
    queue = (
        Series.of(run_durations, ["source"], ["run_ts", "run_id"])
        .with_running_sums(end=col("length"))
        .with_columns(origin=unix_micros("run_ts") - queue_offset)
        .with_earlier_maxima(earlier_origin=col("origin"))
    )
    start_times = queue.rows.select(
        "source",
        "run_id",
        (greatest("origin", "earlier_origin") + queue_offset).alias("start"),
    )
    send_at = timestamp_micros(
        col("start") + col("position").cast("bigint") * _MICROS_PER_SECOND
    )
    wait_seconds = seconds_between("run_ts", send_at)
    timing_cols = dict(
        send_at=send_at,
        wait_seconds=wait_seconds,
        held=wait_seconds > col("position"),
        over_timeout=wait_seconds > timeout,
    )
    return (
        join_lookup(requests, checkpoint_rows(start_times), ["source", "run_id"])
        .withColumns(timing_cols)
        .drop("start")
    )
