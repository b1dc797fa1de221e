"""Approximate metrics from mergeable sketches: single pass, fixed memory per group, and only sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from barloom.functions.times import seconds_between, utc_day
from barloom.operators.skew import join_salted
from barloom.schemas import BAR_KEY

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a symbol's count is below 0.1% of the total row count.
_MAX_TRACKED_SYMBOLS = 6_000


def estimate_load_sizes(staged: DataFrame) -> DataFrame:
    """Count rows and estimate distinct bars and symbols per provider and load date, per provider, and overall.

    Totals merge the daily sketches, so a bar delivered on several days counts as one distinct bar.
    """
    key_hashes = {
        "distinct_bars": xxhash64(*BAR_KEY),
        "distinct_symbols": xxhash64("symbol"),
    }
    daily_sketches = staged.groupBy(
        "source", utc_day("ingestion_time").alias("load_date")
    ).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(key_hash, _HLL_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    merge_aggs = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_hashes),
    ]
    by_source = daily_sketches.groupingSets(
        [["source", "load_date"], ["source"]], "source", "load_date"
    ).agg(*merge_aggs)
    # A rollup would omit the grand total row for empty input.
    return by_source.unionByName(
        daily_sketches.agg(*merge_aggs), allowMissingColumns=True
    )


def estimate_fetch_delays(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay in seconds from run start to response, per provider and run date."""
    calls = responses.select("response_id", "run_id", "source", "fetched_at").distinct()
    delay = seconds_between("run_ts", "fetched_at")
    quantiles = percentile_approx(delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        join_salted(calls, runs.select("run_id", "run_ts"), ["run_id"])
        .groupBy("source", utc_day("run_ts").alias("run_date"))
        .agg(
            count("*").alias("calls"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_symbols(responses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the symbols that account for at least ``min_share`` of a provider's logged calls.

    The threshold is lowered to 75% of ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    top_k = call_function(
        "approx_top_k", col("symbol"), lit(k), lit(max(_MAX_TRACKED_SYMBOLS, 40 * k))
    )
    return (
        responses.groupBy("source")
        .agg(top_k.alias("top"), count("*").alias("source_rows"))
        .select(
            "source", inline("top").alias("symbol", "estimated_rows"), "source_rows"
        )
        .where(col("estimated_rows") >= threshold * col("source_rows"))
    )
