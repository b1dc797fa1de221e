"""Compare closing prices across providers and estimate each provider's reliability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    avg,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from barloom.analytics.resample import daily_closes
from barloom.operators.skew import join_lookup
from barloom.providers import PROVIDERS, SOURCES
from barloom.session import checkpoint_rows

_MIN_LOSS = 1e-9


def compare_closes(bars: DataFrame) -> DataFrame:
    """Pivot closes to one column per provider for each symbol and day, with their median and relative spread."""
    close_columns = [f"{provider.short_name}_close" for provider in PROVIDERS]
    close_aggs = [
        F.max(when(col("source") == source, col("close"))) for source in SOURCES
    ]
    pivoted = (
        daily_closes(bars.where(col("source").isin(*SOURCES)))
        .groupBy("symbol", "day")
        .agg(*(close.alias(name) for close, name in zip(close_aggs, close_columns)))
    )
    closes = sort_array(array_compact(array(*close_columns)))
    count = size(closes)
    lower, upper = (get(closes, (n / 2).cast("int")) for n in (count - 1, count))
    return pivoted.withColumns(
        {
            "providers": count,
            "median_close": lower / 2 + upper / 2,
            "spread": when(
                count > 1, greatest(*close_columns) / least(*close_columns) - 1
            ),
        }
    )


def estimate_source_weights(bars: DataFrame, iterations: int = 10) -> DataFrame:
    """Iteratively estimate each source's weight from its deviation from the weighted mean of log closes.

    Implements truth discovery based on Li et al., "Resolving Conflicts in Heterogeneous Data by Truth Discovery and
    Source Reliability Estimation" (2014). Symbol-days with closes from two or more sources are checkpointed once, one
    row each. Each iteration joins the weights on ``panel`` (the row's list of sources) and yields one row per source.
    """
    source_closes = sort_array(collect_list(struct("source", log("close").alias("x"))))
    multi_source_days = (
        daily_closes(bars)
        .groupBy("symbol", "day")
        .agg(source_closes.alias("offers"))
        .where(size("offers") > 1)
    )
    observations = checkpoint_rows(
        multi_source_days.select(col("offers.source").alias("panel"), "offers.x")
    )
    panel_sources = checkpoint_rows(
        observations.select("panel")
        .distinct()
        .select("panel", explode("panel").alias("source"))
    )

    weights = _update_weights(
        observations.withColumn("weights", array_repeat(lit(1.0), size("x")))
    )
    for _ in range(iterations - 1):
        ordered_weights = sort_array(collect_list(struct("source", "weight")))["weight"]
        panel_weights = (
            panel_sources.join(weights, "source")
            .groupBy("panel")
            .agg(ordered_weights.alias("weights"))
        )
        weights = _update_weights(join_lookup(observations, panel_weights, ["panel"]))
    return weights.withColumn(
        "weight", col("weight") / weights.agg(F.sum("weight")).first()[0]
    )


def _update_weights(observations: DataFrame) -> DataFrame:
    """Run one weight update. Weights are not normalised, since scaling does not affect the weighted mean."""

    def array_sum(values: Column | str) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    consensus = array_sum(
        zip_with("x", "weights", lambda x, weight: x * weight)
    ) / array_sum("weights")
    source_closes = observations.withColumn("consensus", consensus).select(
        "consensus", inline(arrays_zip("panel", "x"))
    )
    loss = avg(F.abs(col("x") - col("consensus"))) + _MIN_LOSS
    by_source = source_closes.groupBy(col("panel").alias("source"))
    losses = checkpoint_rows(
        by_source.agg(F.count("*").alias("cases"), loss.alias("loss"))
    )
    return losses.withColumn(
        "weight", log(lit(losses.agg(F.sum("loss")).first()[0]) / col("loss"))
    )
