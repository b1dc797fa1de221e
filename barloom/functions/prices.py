"""Predicates and aggregates over the columns of a price bar."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, max_by, min_by, try_sum, when

from barloom.functions.logic import all_of, any_of, matching_condition_names
from barloom.functions.numbers import parse_finite, parse_long
from barloom.schemas import PRICE_COLUMNS, VALUE_COLUMNS


def is_valid_price(name: str) -> Column:
    """Check whether a column is finite and positive. Spark sorts NaN above infinity, so NaN fails too."""
    return (col(name) > 0) & (col(name) < math.inf)


def is_valid_bar(*price_cols: str) -> Column:
    """Check whether a bar has a timestamp and a finite, positive value in each of ``price_cols``."""
    return all_of([col("timestamp").isNotNull(), *map(is_valid_price, price_cols)])


def parse_ohlcv() -> dict[str, Column]:
    """Return expressions that parse the OHLCV string columns as numbers, keyed by column name."""
    return {
        **{name: parse_finite(col(name)) for name in PRICE_COLUMNS},
        "volume": parse_long(col("volume")),
    }


def ohlcv_equal(prefix: str) -> Column:
    """Compare the OHLCV columns to their counterparts with ``prefix``, using null-safe equality."""
    return all_of(col(name).eqNullSafe(col(prefix + name)) for name in VALUE_COLUMNS)


def ohlcv_aggregates(time_col: str) -> list[Column]:
    """Return aggregates that roll up bars, ordered by ``time_col``, into one bar. Negative volumes are ignored."""
    return [
        min_by("open", time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_col).alias("close"),
        try_sum(when(col("volume") >= 0, col("volume"))).alias("volume"),
    ]


def violated_rules() -> Column:
    """Return the comma-separated data quality rules that a bar violates, or an empty string for a valid bar."""
    out_of_range = (col("high") < greatest(*PRICE_COLUMNS)) | (
        col("low") > least(*PRICE_COLUMNS)
    )
    return matching_condition_names(
        {
            "no_time": col("timestamp").isNull(),
            "future_time": col("timestamp") > col("ingestion_time"),
            "missing_price": any_of(col(name).isNull() for name in PRICE_COLUMNS),
            "bad_price": any_of(~is_valid_price(name) for name in PRICE_COLUMNS),
            "bad_range": all_of(map(is_valid_price, PRICE_COLUMNS)) & out_of_range,
            "bad_volume": col("volume").isNull() | (col("volume") < 0),
        }
    )
