"""Model evaluation on a holdout period."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutResult:
    """Holdout predictions, with the mean squared error (MSE) of the model and of a naive baseline."""

    predictions: DataFrame
    rows: int
    error: float | None
    baseline_error: float | None

    @classmethod
    def score(
        cls,
        name: str,
        predictions: DataFrame,
        actual: Column,
        predicted: Column,
        baseline: Column,
    ) -> HoldoutResult:
        """Compute and log the model and baseline MSE in one pass. Both are None if the holdout set is empty."""
        mse_exprs = [
            avg((estimate - actual) ** 2) for estimate in (predicted, baseline)
        ]
        row_count, error, baseline_error = predictions.agg(
            count("*"), *mse_exprs
        ).first()
        log.info(
            "%s: held-out error %s on %d rows, baseline %s",
            name,
            error,
            row_count,
            baseline_error,
        )
        return cls(predictions, row_count, error, baseline_error)
