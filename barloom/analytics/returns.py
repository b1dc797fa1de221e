"""Daily returns and derived statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    first,
    lag,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    stddev_samp,
    when,
)

from barloom.analytics.resample import daily_series_window, daily_closes
from barloom.providers import PRIMARY
from barloom.schemas import SERIES_KEY

# An absolute daily log return above this is treated as an unadjusted split or a bad tick.
MAX_PLAUSIBLE_RETURN = 0.4
MIN_OBSERVATIONS = 20


def returns(bars: DataFrame) -> DataFrame:
    """Compute daily close-to-close returns for each series, and cumulative ``growth`` since its first close."""
    series_window = daily_series_window()
    ratio = col("close") / lag("close").over(series_window)
    return daily_closes(bars).withColumns(
        {
            "prev_day": lag("day").over(series_window),
            "simple_return": ratio - 1,
            "log_return": log(ratio),
            "growth": col("close") / first("close").over(series_window),
        }
    )


def plausible_returns(bars: DataFrame) -> DataFrame:
    """Return the primary provider's daily log returns by symbol, excluding likely splits and bad ticks."""
    primary_returns = returns(bars.where(col("source") == PRIMARY.source))
    return primary_returns.where(F.abs("log_return") <= MAX_PLAUSIBLE_RETURN).select(
        *SERIES_KEY, "day", "log_return"
    )


def rolling_stats(bars: DataFrame, days: int = 20) -> DataFrame:
    """Compute each series' rolling mean, min and max close and return volatility over ``days`` observations.

    Each statistic is null until the window is full. Missing days are skipped, and volatility is not annualised.
    """
    rolling_window = daily_series_window().rowsBetween(1 - days, 0)
    close_count = count("close").over(rolling_window)
    return_count = count("log_return").over(rolling_window)
    return returns(bars).select(
        *SERIES_KEY,
        "day",
        "close",
        when(close_count == days, avg("close").over(rolling_window)).alias(
            f"mean_{days}"
        ),
        when(close_count == days, F.min("close").over(rolling_window)).alias(
            f"min_{days}"
        ),
        when(close_count == days, F.max("close").over(rolling_window)).alias(
            f"max_{days}"
        ),
        when(
            return_count == days, stddev_samp("log_return").over(rolling_window)
        ).alias(f"volatility_{days}"),
    )


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, based on the primary provider's closes.

    Spark applies the rank limit within each task before the shuffle, which avoids a full sort of each day.
    """
    ratio = col("ratio")
    rank_window = Window.partitionBy("day", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    return (
        daily_closes(bars.where(col("source") == PRIMARY.source))
        .withColumn("ratio", col("close") / lag("close").over(daily_series_window()))
        .where(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n)
        .select(
            "day", "side", "rank", "symbol", "close", (ratio - 1).alias("simple_return")
        )
    )


def market_betas(bars: DataFrame) -> DataFrame:
    """Fit an OLS regression of each symbol's daily returns on the market return (the equal-weighted mean)."""
    symbol_returns = plausible_returns(bars)
    # One row per calendar day regardless of the number of symbols, so it is safe to broadcast.
    market_returns = symbol_returns.groupBy("day").agg(
        avg("log_return").alias("market")
    )
    market_has_variance = F.min("market") < F.max("market")
    symbol_has_variance = F.min("log_return") < F.max("log_return")
    return (
        symbol_returns.join(broadcast(market_returns), "day")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("observations"),
            when(market_has_variance, regr_slope("log_return", "market")).alias("beta"),
            when(market_has_variance, regr_intercept("log_return", "market")).alias(
                "intercept"
            ),
            when(
                market_has_variance & symbol_has_variance,
                regr_r2("log_return", "market"),
            ).alias("r_squared"),
        )
        .where(col("observations") >= MIN_OBSERVATIONS)
        .drop("source")
    )
