"""Forecast each symbol's daily volume, as a reference for detecting incomplete or inflated bars.

Volume is mean-reverting. A single linear model over all symbols predicts the deviation of a day's log volume from
the symbol's trailing mean (``level``), using the deviations of the previous day, week and month as features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, exp, lag, lit, log, max_by, row_number

from barloom.functions.times import utc_day
from barloom.models.evaluation import HoldoutResult
from barloom.providers import PRIMARY
from barloom.session import checkpoint_rows

_MIN_HISTORY = 5
_BASELINE_WINDOW_DAYS = 60
_FEATURE_WINDOW_DAYS = {"last_day": 1, "last_week": 5, "last_month": 20}


def forecast_volumes(bars: DataFrame, cutoff: date) -> HoldoutResult:
    """Train on the days before ``cutoff``, and make a one-step-ahead forecast for each remaining day.

    Errors are measured on a log scale, and the baseline predicts the previous day's volume.
    """
    daily_features = checkpoint_rows(_build_daily_features(bars))
    deviation = _fit(daily_features.where(col("day") < cutoff))
    predicted = exp(col("level") + deviation).alias("predicted_volume")
    predictions = daily_features.where(col("day") >= cutoff).select(
        "symbol", "day", "volume", "prev_volume", predicted
    )
    return HoldoutResult.score(
        "Daily volume",
        predictions,
        log("volume"),
        log("predicted_volume"),
        log("prev_volume"),
    )


def _build_daily_features(bars: DataFrame) -> DataFrame:
    traded_bars = bars.where(
        (col("source") == PRIMARY.source)
        & col("timestamp").isNotNull()
        & (col("volume") > 0)
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")

    def trailing_mean(days: int) -> Column:
        return avg("log_volume").over(symbol_window.rowsBetween(-days, -1))

    return (
        traded_bars.groupBy("symbol", utc_day("timestamp").alias("day"))
        .agg(max_by("volume", "timestamp").alias("volume"))
        .withColumn("log_volume", log("volume"))
        .withColumns(
            {
                "earlier_days": row_number().over(symbol_window) - 1,
                "prev_volume": lag("volume").over(symbol_window),
                "level": trailing_mean(_BASELINE_WINDOW_DAYS),
                **{
                    name: trailing_mean(days)
                    for name, days in _FEATURE_WINDOW_DAYS.items()
                },
            }
        )
        .where(col("earlier_days") >= _MIN_HISTORY)
        .withColumns({name: col(name) - col("level") for name in _FEATURE_WINDOW_DAYS})
        .withColumn("label", col("log_volume") - col("level"))
    )


def _fit(training: DataFrame) -> Column:
    """Fit the regression, and return the predicted deviation from ``level``, or zero if ``training`` is empty."""
    if training.isEmpty():
        return lit(0.0)
    vectors = VectorAssembler(
        inputCols=list(_FEATURE_WINDOW_DAYS), outputCol="features"
    ).transform(training)
    model = LinearRegression(solver="normal", regParam=0.01).fit(vectors)
    return model.intercept + sum(
        float(weight) * col(name)
        for weight, name in zip(model.coefficients, _FEATURE_WINDOW_DAYS)
    )
