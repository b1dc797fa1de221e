"""Strict parsing of numeric strings.

A plain cast is too lenient for prices: it accepts ``NaN``, ``Infinity``, ``1.5f`` and hexadecimal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, when

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d*+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation to the nearest double, which may be infinite; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_finite(text: Column) -> Column:
    """Parse decimal or scientific notation to the nearest double; null if invalid or not finite."""
    return finite_or_null(parse_decimal(text))


def parse_long(text: Column) -> Column:
    """Parse a decimal to a long with full 64-bit precision, truncating toward zero; null if invalid or out of range."""
    magnitude = F.abs(parse_decimal(text))
    return (
        when(
            text.rlike(_PLAIN_DECIMAL_PATTERN),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(magnitude < 0.5, lit(0))
        .when(magnitude < 1e19, text.try_cast("decimal(38, 18)").try_cast("bigint"))
    )
