"""Run summaries: per-run counts and nested per-symbol statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    floor,
    sort_array,
    struct,
    zeroifnull,
)

from barloom.functions.logic import all_of, any_of
from barloom.functions.paths import summary_key
from barloom.functions.times import utc_day
from barloom.operators.responses import ERROR, OK
from barloom.operators.skew import get_skew_threshold, join_lookup
from barloom.operators.statuses import OUTCOME_COLUMNS
from barloom.providers import PROVIDERS
from barloom.session import checkpoint_rows

COUNT_COLUMNS = ("total", "fetched", "errors", "fetched_selected")

_STATUS_COLUMNS = [f"{provider.short_name}_status" for provider in PROVIDERS]
_ERROR_COLUMNS = [f"{provider.short_name}_error" for provider in PROVIDERS]


def compute_run_totals(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per run, with its counts and the storage key of its summary.

    An entry counts as ``fetched`` only when all three providers are ok, so one with a skipped provider counts
    under ``errors``. ``fetched_selected`` is less strict: it counts entries for which no selected provider failed.
    """
    all_ok = all_of(col(status) == OK for status in _STATUS_COLUMNS)
    run_counts = entries.groupBy("run_id").agg(
        count("*").alias("total"),
        count_if(all_ok).alias("fetched"),
        count_if(~all_ok).alias("errors"),
        count_if(all_of(col(status) != ERROR for status in _STATUS_COLUMNS)).alias(
            "fetched_selected"
        ),
        F.max("fetched_at").alias("ended_at"),
    )
    return runs.join(run_counts, "run_id", "left").select(
        "run_id",
        utc_day("run_ts").alias("run_date"),
        summary_key(coalesce("ended_at", "run_ts")).alias("storage_key"),
        *(zeroifnull(name).alias(name) for name in COUNT_COLUMNS),
    )


def build_run_summaries(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Build one summary per run, with its totals and a ``per_symbol`` array of entries ordered by position.

    Long lists are sorted in chunks across tasks, leaving only the final concatenation to a single task.
    """
    entry = struct("position", "symbol", *_STATUS_COLUMNS, *_ERROR_COLUMNS)
    chunk_id = floor(col("position") / get_skew_threshold(runs.sparkSession)).alias(
        "stretch"
    )
    chunks = entries.groupBy("run_id", chunk_id).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    sorted_entries = flatten(
        sort_array(collect_list(struct("stretch", "entries")))["entries"]
    )
    entries_by_run = chunks.groupBy("run_id").agg(sorted_entries.alias("per_symbol"))
    summaries = compute_run_totals(runs, entries).join(entries_by_run, "run_id", "left")
    return summaries.withColumn("per_symbol", coalesce("per_symbol", array()))


def flatten_summaries(summaries: DataFrame) -> DataFrame:
    """Flatten each summary into a row with its counts and comma-separated ``symbols`` and ``failed_symbols``."""
    failed = F.filter(
        "per_symbol",
        lambda entry: any_of(entry[status] == ERROR for status in _STATUS_COLUMNS),
    )
    return summaries.select(
        "run_id",
        "storage_key",
        *COUNT_COLUMNS,
        array_join("per_symbol.symbol", ",").alias("symbols"),
        array_join(failed["symbol"], ",").alias("failed_symbols"),
    )


def build_outcome_report(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each entry's per-provider outcomes and errors, joined with its run's totals.

    A run with no entries produces a single row containing only its totals.
    """
    totals = compute_run_totals(runs, entries).join(
        runs.select("run_id", "dry_run"), "run_id"
    )
    totals = checkpoint_rows(totals.select("run_id", "dry_run", *COUNT_COLUMNS))
    report = join_lookup(
        entries.select(
            "run_id", "position", "symbol", *OUTCOME_COLUMNS, *_ERROR_COLUMNS
        ),
        totals,
        ["run_id"],
    )
    return report.unionByName(totals.where(col("total") == 0), allowMissingColumns=True)
