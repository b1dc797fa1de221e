"""Anomaly scoring of stored bars against a per-series baseline, to detect provider errors.

Baselines use medians and quartiles, which are robust to the outliers themselves. A price far from the centered
rolling median is flagged as suspect. A persistent level shift, such as a stock split, is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    log,
    nullif,
    percentile_approx,
    size,
    sort_array,
    when,
)

from barloom.functions.logic import matching_condition_names
from barloom.functions.prices import violated_rules, is_valid_bar
from barloom.operators.series import Series
from barloom.operators.skew import join_lookup
from barloom.schemas import BAR_KEY, PRICE_COLUMNS, SERIES_KEY
from barloom.session import checkpoint_rows

# Lower bounds on a series' typical price move and volume spread, both on a log scale. Without them, any change
# would be an outlier in a thinly traded series.
_MIN_MOVE = 0.002
_MIN_VOLUME_SPREAD = 0.25
_ACCURACY = 200
# Bars on each side of the rolling median window, and therefore the longest detectable run of bad bars.
_REACH = 4


def score_ticks(bars: DataFrame, tolerance: float = 12.0) -> DataFrame:
    """Return one row per bar, with an anomaly ``score`` from 0 to 1, a ``suspect`` flag and the ``reasons``.

    Each bar has three metrics, scaled by the typical value for its series: close price spike, price range and
    volume deviation. It scores 0.5 when the largest metric equals ``tolerance``, and is suspect above that.
    A bar that violates a validation rule scores 1.
    """
    validated = bars.withColumn("broken", violated_rules())
    has_valid_prices = coalesce(is_valid_bar(*PRICE_COLUMNS), lit(False))
    metrics = checkpoint_rows(_compute_bar_metrics(validated.where(has_valid_prices)))
    baselines = metrics.groupBy(*SERIES_KEY).agg(
        percentile_approx("move", 0.5, _ACCURACY).alias("usual_move"),
        percentile_approx("range", 0.5, _ACCURACY).alias("usual_range"),
        percentile_approx("log_volume", [0.25, 0.5, 0.75], _ACCURACY).alias("volumes"),
    )
    volume_quartiles = col("volumes")
    volume_spread = greatest(
        (volume_quartiles[2] - volume_quartiles[0]) / 2, lit(_MIN_VOLUME_SPREAD)
    )
    deviations = {
        "price_spike": col("spike") / greatest("usual_move", lit(_MIN_MOVE)),
        "wide_range": col("range")
        / greatest("usual_range", "usual_move", lit(_MIN_MOVE)),
        "odd_volume": F.abs(col("log_volume") - volume_quartiles[1]) / volume_spread,
    }
    max_deviation = greatest(*deviations.values())
    anomalies = matching_condition_names(
        {name: deviation > tolerance for name, deviation in deviations.items()}
    )
    reasons = concat_ws(
        ",", *(nullif(names, lit("")) for names in (col("broken"), anomalies))
    )
    return (
        join_lookup(metrics, checkpoint_rows(baselines), SERIES_KEY)
        .unionByName(
            validated.where(~has_valid_prices).select(*BAR_KEY, "close", "broken"),
            allowMissingColumns=True,
        )
        .select(
            *BAR_KEY,
            "close",
            when(col("broken") != "", 1.0)
            .otherwise(max_deviation / (max_deviation + tolerance))
            .alias("score"),
            (reasons != "").alias("suspect"),
            reasons.alias("reasons"),
        )
    )


def _compute_bar_metrics(bars: DataFrame) -> DataFrame:
    """Compute each bar's absolute close-to-close return, spike, price range and volume, all on a log scale."""
    base_metrics = bars.select(
        *BAR_KEY,
        "close",
        "broken",
        (log(greatest(*PRICE_COLUMNS)) - log(least(*PRICE_COLUMNS))).alias("range"),
        log("volume").alias("log_volume"),
    )
    offsets = {
        f"close_{_REACH + offset}": offset
        for offset in range(-_REACH, _REACH + 1)
        if offset
    }
    windowed = Series.of(base_metrics, SERIES_KEY, ["timestamp"]).where_neighbours(
        "close", offsets, lit(True)
    )
    windowed = windowed.withColumn(
        "around", sort_array(array_compact(array("close", *offsets)))
    )
    log_close = log("close")
    count = size("around")
    median_low, median_high = (
        log(get("around", (n / 2).cast("int"))) for n in (count - 1, count)
    )
    # The latest bars after a level shift count as spikes until enough later bars confirm the new level.
    spike = greatest(log_close - median_high, median_low - log_close, lit(0.0))
    abs_return = F.abs(log_close - log(f"close_{_REACH - 1}"))
    return windowed.select(
        *base_metrics.columns, abs_return.alias("move"), spike.alias("spike")
    )
