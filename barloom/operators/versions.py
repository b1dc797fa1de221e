"""Deduplicate rows by keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the full row with the highest ``order_by`` value for each key; nulls sort lowest.

    Null keys are grouped together. ``aggregates`` are additional columns computed over all rows of each key.
    This uses an aggregation rather than a window, so each task shuffles only one row per key, regardless of
    how many versions or duplicates the key has.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(*keys, "_winner.*", *aggregates).select(
        *rows.columns, *aggregates
    )
