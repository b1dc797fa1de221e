"""Text column expressions, and helpers for passing input columns through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column, delimited by ASCII whitespace."""
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("bigint")


def deterministic_sum(values: Column) -> Column:
    """Sum as decimals with scale 12 so that, unlike a floating-point sum, the result is independent of row order."""
    return F.sum(values.cast("decimal(38,12)")).cast("double")


def pack_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the columns of ``rows`` in the struct ``row`` to avoid name collisions with ``temp_cols``."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_columns(rows: DataFrame, **output_cols: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_columns`, adding or replacing ``output_cols`` by name."""
    row = col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
