"""Helpers for combining conditions and avoiding repeated expression evaluation."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, explode, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def null_safe_isin(column: Column, values: Collection) -> Column:
    """Like ``isin``, but also match nulls when ``values`` contains None."""
    is_match = column.isin([value for value in values if value is not None])
    return is_match | column.isNull() if None in values else is_match


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projection's expressions, but cannot push
    a filter below a generator that it depends on.
    """
    return explode(array(expr))
