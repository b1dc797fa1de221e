"""Detect stock splits in unadjusted prices and back-adjust earlier bars.

No provider reports splits, so they must be distinguished from crashes and bad ticks using only the bars. A split
changes the price overnight by an integer (usually round) factor, persists, and appears in several providers' data
on the same day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log10,
    max_by,
    median,
    min_by,
    product,
    rint,
    signum,
    struct,
    when,
)

from barloom.analytics.resample import daily_series_window
from barloom.functions.logic import all_of
from barloom.functions.prices import is_valid_price, is_valid_bar
from barloom.functions.times import utc_day
from barloom.operators.skew import join_lookup
from barloom.schemas import BAR_KEY, PRICE_COLUMNS, SERIES_KEY
from barloom.session import checkpoint_rows

# Common split factors below ten, then the two leading digits of larger ones, which scale by any power of ten.
_SMALL_FACTORS = (2, 3, 4, 5, 6, 7, 8)
_ROUND_FACTORS = (10, 12, 15, 20, 25, 30, 40, 50, 60, 80, 100)
# Absolute tolerance for matching the price ratio to any other integer factor.
_UNUSUAL_TOLERANCE = 0.05
# Tolerances in multiples of a series' median overnight move.
_WIDE_MOVES = 6
_NARROW_MOVES = 2
_VOLUME_DAYS = 5
# Minimum excess of log volume over the surrounding days that indicates panic trading.
_PANIC_VOLUME_THRESHOLD = 1.0


def find_splits(
    bars: DataFrame, tolerance: float = 0.06, min_providers: int = 2
) -> DataFrame:
    """Return each split's ex-date, its ``old_shares`` and ``new_shares``, and the number of agreeing ``providers``.

    The close-to-open gap is matched to the nearest common split factor, within ``tolerance`` in log space. A sustained
    volume shift in the opposite direction widens the tolerance according to the series' volatility, while a temporary
    volume spike, as in a crash, tightens it sharply. A price change counts as persistent if the closes one day further
    out on each side are still nearer to the price level on their own side of the gap.
    """
    log_close = log("close")
    series_window = daily_series_window()
    daily_changes = _daily_levels(bars).withColumns(
        {
            "step": log_close - lag(log_close).over(series_window),
            "gap": log("open") - lag(log_close).over(series_window),
            "volume_before": avg("log_volume").over(
                series_window.rowsBetween(-_VOLUME_DAYS, -1)
            ),
            "volume_after": avg("log_volume").over(
                series_window.rowsBetween(1, _VOLUME_DAYS)
            ),
        }
    )
    gap_size = F.abs("gap")
    is_gap_down = col("gap") < 0
    adjacent_moves = (
        lag("step").over(series_window),
        col("step") - col("gap"),
        lead("step").over(series_window),
    )
    is_persistent = all_of(F.abs(move) < gap_size / 2 for move in adjacent_moves)
    daily_changes = daily_changes.withColumns(
        {
            "lasting": is_persistent,
            "usual_move": median(gap_size).over(Window.partitionBy(*SERIES_KEY)),
        }
    )

    is_volume_confirmed = (col("volume_before") - col("volume_after")) * signum(
        "gap"
    ) >= gap_size / 2
    is_volume_spike = (
        col("log_volume") - greatest("volume_before", "volume_after")
        >= _PANIC_VOLUME_THRESHOLD
    )
    effective_tolerance = (
        when(
            is_volume_confirmed,
            greatest(lit(tolerance), _WIDE_MOVES * col("usual_move")),
        )
        .when(is_volume_spike, least(lit(tolerance), _NARROW_MOVES * col("usual_move")))
        .otherwise(tolerance)
    )
    factor = col("factor")
    return (
        daily_changes.where(col("lasting") & (exp(gap_size) >= 1.5))
        .withColumn("factor", _match_split_factor(gap_size, effective_tolerance))
        .where(factor.isNotNull())
        .groupBy(
            "symbol",
            "day",
            when(is_gap_down, 1).otherwise(factor).alias("old_shares"),
            when(is_gap_down, factor).otherwise(1).alias("new_shares"),
        )
        .agg(count("*").cast("int").alias("providers"))
        .where(col("providers") >= min_providers)
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust prices and volume by ``split_factor``, the cumulative new-to-old share ratio of all later splits.

    ``splits`` may come from :func:`find_splits` or from a list of corporate actions with the same columns.
    """
    newest_first = Window.partitionBy("symbol").orderBy(desc("day"))
    adjustment_periods = splits.select(
        "symbol",
        lead("day").over(newest_first).alias("since"),
        col("day").alias("until"),
        product(col("new_shares") / col("old_shares"))
        .over(newest_first)
        .alias("split_factor"),
    )
    day = utc_day("timestamp")
    volume = col("volume")
    factor = coalesce("split_factor", lit(1.0))
    in_period = (day < col("until")) & (col("since").isNull() | (day >= col("since")))
    return join_lookup(
        bars, checkpoint_rows(adjustment_periods), ["symbol"], "left", in_period
    ).select(
        *BAR_KEY,
        *((col(name) / factor).alias(name) for name in PRICE_COLUMNS),
        when(factor == 1, volume)
        .otherwise(F.round(volume * factor).try_cast("bigint"))
        .alias("volume"),
        factor.alias("split_factor"),
    )


def _daily_levels(bars: DataFrame) -> DataFrame:
    """Return the first price, last close and log volume for each series and UTC day."""
    by_day = bars.where(is_valid_bar("close")).groupBy(
        *SERIES_KEY, utc_day("timestamp").alias("day")
    )
    return by_day.agg(
        min_by(
            when(is_valid_price("open"), col("open")).otherwise(col("close")),
            "timestamp",
        ).alias("open"),
        max_by("close", "timestamp").alias("close"),
        log(F.sum(greatest("volume", lit(0.0)))).alias("log_volume"),
    )


def _match_split_factor(gap_size: Column, tolerance: Column) -> Column:
    """Match a log gap to the nearest common factor within ``tolerance``, else a near-exact integer, else null."""
    ratio = exp(gap_size)
    scale = F.pow(lit(10), greatest(floor(log10(ratio)) - 1, lit(0)))
    common_factors = [
        *(lit(float(factor)) for factor in _SMALL_FACTORS),
        *(factor * scale for factor in _ROUND_FACTORS),
    ]
    nearest = least(
        *(
            struct(F.abs(gap_size - log(factor)).alias("miss"), factor.alias("factor"))
            for factor in common_factors
        )
    )
    integer_factor = when(F.abs(ratio - rint(ratio)) <= _UNUSUAL_TOLERANCE, rint(ratio))
    return (
        when(nearest["miss"] <= tolerance, nearest["factor"])
        .otherwise(integer_factor)
        .try_cast("int")
    )
