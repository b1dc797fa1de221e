"""Resample provider bars of mixed granularity to common calendar periods.

Every transformation first reduces bars to one row per series and day using map-side aggregation. Subsequent
windows therefore process at most one row per calendar day, regardless of how often a symbol trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    weekday,
)

from barloom.functions.prices import ohlcv_aggregates, is_valid_bar
from barloom.functions.times import utc_day
from barloom.operators.versions import get_latest_per_key
from barloom.providers import SOURCES
from barloom.schemas import PRICE_COLUMNS, SERIES_KEY, VALUE_COLUMNS


def daily_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by day."""
    return Window.partitionBy(*SERIES_KEY).orderBy("day")


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last valid close for each series and UTC day."""
    by_day = bars.where(is_valid_bar("close")).groupBy(
        *SERIES_KEY, utc_day("timestamp").alias("day")
    )
    return by_day.agg(max_by("close", "timestamp").alias("close"))


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate ``bars`` that have a timestamp and valid OHLC prices to one bar per series and UTC day."""
    by_day = bars.where(is_valid_bar(*PRICE_COLUMNS)).groupBy(
        *SERIES_KEY, utc_day("timestamp").alias("day")
    )
    return by_day.agg(*ohlcv_aggregates("timestamp"), count("*").alias("bars"))


def period_bars(bars: DataFrame) -> DataFrame:
    """Aggregate each series to weekly (Monday to Sunday) and monthly bars, labelled by ``period``."""
    period_starts = {
        "week": date_sub("day", weekday("day")),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    return (
        daily_bars(bars)
        .select("*", inline(array(*periods)))
        .groupBy(*SERIES_KEY, "period", "period_start")
        .agg(*ohlcv_aggregates("day"), count("*").cast("int").alias("days_traded"))
    )


def consolidate_bars(bars: DataFrame) -> DataFrame:
    """Select the highest-priority provider's entire bar per symbol and day, and count the available ``providers``."""
    candidates = daily_bars(bars.where(col("source").isin(*SOURCES))).select(
        "symbol", "day", "source", *VALUE_COLUMNS
    )
    source_priority = -array_position(lit(list(SOURCES)), col("source"))
    return get_latest_per_key(
        candidates,
        ["symbol", "day"],
        [source_priority],
        providers=count("*").cast("int"),
    )


def forward_fill_weekday_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill closes to every weekday in each series' date range. ``close_day`` is the close's original date."""
    valid_until = coalesce(date_sub(lead("day").over(daily_series_window()), 1), "day")
    return (
        daily_closes(bars)
        .withColumns({"close_day": col("day"), "valid_until": valid_until})
        .withColumn("day", explode(sequence("close_day", "valid_until")))
        .where(weekday("day") < 5)
        .select(
            *SERIES_KEY,
            "day",
            "close",
            "close_day",
            (col("close_day") < col("day")).alias("filled"),
        )
    )
