"""Predict which provider calls will fail, using only features available before the call.

Symbol cardinality is too high for direct use as a feature, so symbols are target-encoded by historical failure rate.
A logistic regression combines those rates with the provider and list position; missing credentials override it.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, log, log1p, when

from barloom.functions.times import timestamp_literal, utc_day
from barloom.models.evaluation import HoldoutResult
from barloom.operators.responses import ERROR, get_classified_attempts
from barloom.operators.skew import join_salted
from barloom.providers import SOURCES, YAHOO
from barloom.schemas import SERIES_KEY
from barloom.session import checkpoint_rows

# Smoothing pseudo-count, in days, that shrinks rates with little history toward the base rate.
_PRIOR_DAYS = 2.0
_HISTORY_COLUMNS = ("pair_days", "pair_failures", "symbol_days", "symbol_failures")


def predict_failures(responses: DataFrame, cutoff: datetime) -> HoldoutResult:
    """Train on the calls before ``cutoff``, and predict the failure ``probability`` of each remaining call.

    The baseline always predicts the training period's failure rate.
    """
    failed = (col("status") == ERROR).alias("failed")
    # A call missing a required API key always fails, so it carries no signal about its symbol.
    missing_credential = (
        ~col("has_credential") & (col("source") != YAHOO.source)
    ).alias("doomed")
    in_training = (col("fetched_at") < timestamp_literal(cutoff)).alias("in_training")
    day = utc_day("fetched_at").alias("day")
    calls = checkpoint_rows(
        get_classified_attempts(
            responses,
            *SERIES_KEY,
            "position",
            day,
            failed,
            missing_credential,
            in_training,
        )
    )

    label = col("failed").cast("double")
    rates = (
        calls.where("in_training")
        .agg(avg(label), avg(when(~col("doomed"), label)))
        .first()
    )
    overall_rate, base_rate = (0.5 if rate is None else rate for rate in rates)
    holdout = calls.where(~col("in_training"))
    probability = lit(base_rate)
    has_both_classes = rates[1] is not None and 0 < base_rate < 1
    if has_both_classes:
        training = calls.where(col("in_training") & ~col("doomed"))
        leave_one_out_history, full_history = _compute_failure_histories(training)
        features = _build_features(base_rate)
        probability = _fit(
            join_salted(training, leave_one_out_history, [*SERIES_KEY, "day"]),
            features,
            label,
        )
        holdout = _with_history(holdout, full_history)

    probability = when(col("doomed"), 1.0).otherwise(probability).alias("probability")
    predictions = checkpoint_rows(holdout.select("response_id", "failed", probability))
    return HoldoutResult.score(
        "Fetch failures", predictions, label, col("probability"), lit(overall_rate)
    )


def _compute_failure_histories(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count attempted and failed days: leave-one-day-out per series and per symbol, and in total per series.

    Each day counts once regardless of retries. Training rows use the history of the *other* days, because
    failures cluster in outages and including a call's own day would cause target leakage.
    """
    daily_rates = checkpoint_rows(
        training.groupBy(*SERIES_KEY, "day").agg(
            avg(col("failed").cast("double")).alias("share")
        )
    )
    leave_one_out_cols = {}
    for scope, keys in (("symbol", ["symbol"]), ("pair", SERIES_KEY)):
        window = Window.partitionBy(*keys)
        leave_one_out_cols[f"{scope}_days"] = count("*").over(window) - 1
        leave_one_out_cols[f"{scope}_failures"] = F.sum("share").over(window) - col(
            "share"
        )
    series_totals = daily_rates.groupBy(*SERIES_KEY).agg(
        count("*").alias("pair_days"), F.sum("share").alias("pair_failures")
    )
    return daily_rates.withColumns(leave_one_out_cols).drop("share"), series_totals


def _with_history(calls: DataFrame, series_totals: DataFrame) -> DataFrame:
    symbol_totals = series_totals.groupBy("symbol").agg(
        F.sum("pair_days").alias("symbol_days"),
        F.sum("pair_failures").alias("symbol_failures"),
    )
    keys = calls.select(*SERIES_KEY).distinct()
    history = (
        keys.join(series_totals, list(SERIES_KEY), "left")
        .join(symbol_totals, "symbol", "left")
        .fillna(0, _HISTORY_COLUMNS)
    )
    return join_salted(calls, history, SERIES_KEY)


def _build_features(base_rate: float) -> dict[str, Column]:
    def log_odds_ratio(scope: str) -> Column:
        rate = (col(f"{scope}_failures") + _PRIOR_DAYS * base_rate) / (
            col(f"{scope}_days") + _PRIOR_DAYS
        )
        return log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))

    return {
        "pair_odds": log_odds_ratio("pair"),
        "symbol_odds": log_odds_ratio("symbol"),
        # Hinge feature: occasional failures are mostly noise, but near-daily ones mean a delisted or unsupported symbol.
        "pair_excess": greatest(log_odds_ratio("pair") - 1, lit(0.0)),
        "unseen": (col("pair_days") == 0).cast("double"),
        "depth": log1p(greatest("position", lit(0))),
        **{
            f"from_{source}": (col("source") == source).cast("double")
            for source in SOURCES[1:]
        },
    }


def _fit(training: DataFrame, features: dict[str, Column], label: Column) -> Column:
    """Fit the logistic regression, and return its predicted probability as a column expression over ``features``."""
    feature_df = training.select(
        label.alias("label"), *(value.alias(name) for name, value in features.items())
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        checkpoint_rows(feature_df)
    )
    model = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-4).fit(vectors)
    logit = model.intercept + sum(
        float(weight) * value
        for weight, value in zip(model.coefficients, features.values())
    )
    return 1 / (1 + exp(-logit))
