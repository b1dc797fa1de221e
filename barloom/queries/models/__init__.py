"""Queries that train a model on the input tables and apply it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.models.bad_ticks import score_ticks
from barloom.models.fetch_failure import predict_failures
from barloom.models.templates import mine_templates
from barloom.models.volume import forecast_volumes
from barloom.operators.documents import get_dead_letters
from barloom.sources.inputs import InputTables


def predict_fetch_failure(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Predict the failure probability of each call from ``cutoff`` onward, training on earlier calls."""
    return predict_failures(InputTables(spark, data_dir).responses, cutoff).predictions


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Forecast each symbol's daily volume from ``cutoff`` onward, training on earlier days."""
    return forecast_volumes(
        InputTables(spark, data_dir).stored_bars, cutoff
    ).predictions


def detect_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stored bar to detect provider errors."""
    return score_ticks(InputTables(spark, data_dir).stored_bars)


def dead_letter_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract error message templates from the dead letters, flagging new templates."""
    return mine_templates(get_dead_letters(InputTables(spark, data_dir).raw_writes))
