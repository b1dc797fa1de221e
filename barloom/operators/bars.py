"""Deduplicate flattened or staged rows to one row per bar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, count, month, year

from barloom.functions.times import utc_day
from barloom.operators.flatten import BAR_POSITION_COLUMNS, flatten
from barloom.operators.versions import get_latest_per_key
from barloom.schemas import BAR_COLUMNS, BAR_KEY, FILE_KEY, VALUE_COLUMNS

DELIVERY_ORDER = ("ingestion_time", "row_id")


def with_year_month(bars: DataFrame) -> DataFrame:
    """Add the store's ``year`` and ``month`` partition columns, derived from each bar's timestamp in UTC."""
    day = utc_day("timestamp")
    return bars.withColumns({"year": year(day), "month": month(day)})


def extract_document_bars(documents: DataFrame) -> DataFrame:
    """Flatten current documents and deduplicate each one's bars by timestamp, keeping the last occurrence.

    A series has one document per day, so a single day needs no further deduplication. Current documents are
    already partitioned by their key, so no additional shuffle is needed.
    """
    versions = flatten(documents).select(
        *FILE_KEY, "timestamp", *VALUE_COLUMNS, *BAR_POSITION_COLUMNS
    )
    return get_latest_per_key(
        versions, [*FILE_KEY, "timestamp"], BAR_POSITION_COLUMNS
    ).drop(*BAR_POSITION_COLUMNS)


def extract_latest_bars(
    documents: DataFrame, recency_cols: Sequence[str] = ("fetch_date",)
) -> DataFrame:
    """Flatten documents and return the latest version of each bar, with its document's ``recency_cols``.

    Keeps the last occurrence in the most recent document. Bars from different providers are never merged.
    """
    order_cols = [*recency_cols, *BAR_POSITION_COLUMNS]
    versions = flatten(documents).select(*BAR_KEY, *VALUE_COLUMNS, *order_cols)
    return get_latest_per_key(versions, BAR_KEY, order_cols).drop(*BAR_POSITION_COLUMNS)


def with_ingestion_time(bars: DataFrame, ingestion_time: Column) -> DataFrame:
    """Add ``ingestion_time`` and select only the store's columns."""
    return bars.withColumn("ingestion_time", ingestion_time).select(*BAR_COLUMNS)


def get_latest_staged_bars(staged: DataFrame) -> DataFrame:
    """Return the most recently delivered version of each staged bar."""
    return get_latest_per_key(staged, BAR_KEY, DELIVERY_ORDER)


def deduplicate(staged: DataFrame) -> DataFrame:
    """Return the latest version of each staged bar, with its partition columns and a ``versions`` count."""
    bars = get_latest_per_key(
        staged.distinct(), BAR_KEY, DELIVERY_ORDER, versions=count("*")
    )
    return with_year_month(bars).select(*BAR_COLUMNS, "year", "month", "versions")


def preview_bars(bars: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` bars, sorted by key for a deterministic result."""
    return bars.orderBy("symbol", asc_nulls_last("timestamp"), "source").limit(num_rows)


def preview(bars: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` bars, with the total row count in ``total_bars``."""
    return preview_bars(bars, num_rows).select(
        *BAR_COLUMNS, bars.agg(count("*")).scalar().alias("total_bars")
    )
