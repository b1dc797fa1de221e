"""Extract documents and dead letters from the raw folder's write log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, sha2, when

from barloom.functions.logic import any_of
from barloom.functions.paths import ERRORS, RAW, ZONE_FOLDERS, parse_storage_key
from barloom.operators.versions import get_latest_per_key
from barloom.providers import SOURCES
from barloom.schemas import FILE_KEY


def parse_write_paths(
    writes: DataFrame,
    zones: Sequence[str] = (RAW,),
    sources: Sequence[str] = SOURCES,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Select writes to valid storage keys and parse the zone, source, fetch date and symbol from their paths.

    Summaries and unrecognised files are dropped. The filter is expressed as path ranges so that predicate
    pushdown can skip data for other days and providers.
    """
    folders = [f"{ZONE_FOLDERS[zone]}{source}/" for zone in zones for source in sources]
    date_bounds = (first_day or date.min, last_day or date.max)
    path_filter = any_of(
        _path_in_date_range(folder, *date_bounds) for folder in folders
    )
    if "landed" in writes.columns:
        zone, source, day = (
            col("landed")[name] for name in ("zone", "source", "fetch_date")
        )
        in_range = day.between(
            *(lit(bound.isoformat()).cast("date") for bound in date_bounds)
        )
        writes = writes.where(
            zone.isin(*zones) & source.isin(*sources) & in_range
        ).drop("landed")
    parsed_writes = writes.where(path_filter).withColumns(
        parse_storage_key(col("path"))
    )
    return parsed_writes.where(col("fetch_date").isNotNull())


def get_current_files(parsed_writes: DataFrame) -> DataFrame:
    """Return the latest write for each storage key, dropping keys whose latest payload is empty."""
    return get_latest_per_key(
        parsed_writes, FILE_KEY, _get_write_order(parsed_writes)
    ).where(col("payload") != "")


def documents(
    writes: DataFrame,
    sources: Sequence[str] = SOURCES,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the current provider documents, optionally limited to an inclusive range of fetch dates."""
    return get_current_files(
        parse_write_paths(writes, [RAW], sources, first_day, last_day)
    )


def get_dead_letters(writes: DataFrame) -> DataFrame:
    """Return the current version of each dead letter."""
    return get_current_files(parse_write_paths(writes, [ERRORS]))


def build_file_index(
    writes: DataFrame, zones: Sequence[str] = (RAW, ERRORS)
) -> DataFrame:
    """Return the key and write time of each current file without shuffling payloads."""
    order_cols = _get_write_order(writes)
    metadata = parse_write_paths(writes, zones).select(
        *FILE_KEY, *order_cols, (col("payload") != "").alias("filled")
    )
    return (
        get_latest_per_key(metadata, FILE_KEY, order_cols)
        .where("filled")
        .drop("filled")
    )


def hash_payloads(writes: DataFrame) -> DataFrame:
    """Replace each payload with its SHA-256 hash for equality comparisons. Empty payloads stay empty."""
    payload = col("payload")
    return writes.withColumn(
        "payload", when(payload == "", payload).otherwise(sha2(payload, 256))
    )


def compact_writes(writes: DataFrame) -> DataFrame:
    """Return each current document and dead letter, with the ``writes`` and ``versions`` counts for its path."""
    parsed_writes = parse_write_paths(writes, [RAW, ERRORS]).drop("path")
    write_stats = (
        hash_payloads(parsed_writes)
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("writes"), count_distinct("payload").alias("versions"))
    )
    return get_current_files(parsed_writes).join(write_stats, list(FILE_KEY))


def _get_write_order(writes: DataFrame) -> list[str]:
    return ["written_at", "tie_order" if "tie_order" in writes.columns else "write_id"]


def _path_in_date_range(folder: str, first_day: date, last_day: date) -> Column:
    first_prefix, last_prefix = (
        folder + day.isoformat().replace("-", "/") for day in (first_day, last_day)
    )
    # "0" sorts immediately after "/", so the exclusive upper bound covers every path in the last day's folder.
    return (col("path") >= f"{first_prefix}/") & (col("path") < f"{last_prefix}0")
