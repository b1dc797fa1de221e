"""Classify dead letters, track their recovery status and recover usable bars from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, unix_micros, when

from barloom.functions.json import (
    as_integer,
    as_string,
    json_type,
    get_json_field,
    with_json,
)
from barloom.functions.logic import any_of
from barloom.functions.paths import RAW
from barloom.functions.times import seconds_between
from barloom.operators.bars import extract_document_bars
from barloom.operators.documents import get_dead_letters, build_file_index
from barloom.providers import HTTP_NOT_FOUND, HTTP_THROTTLED
from barloom.schemas import BAR_KEY, DOCUMENT_KEY, VALUE_COLUMNS


def classify_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return the ``cause`` of each dead letter and its HTTP status, if present. Accepts any JSON structure."""

    def has_any_field(*names: str) -> Column:
        return any_of(get_json_field("letter", name).isNotNull() for name in names)

    error = get_json_field("letter", "error")
    message = as_string(error)
    status = as_integer(get_json_field("letter", "error", "status"))
    no_data = get_json_field("letter", "s", schema="string") == "no_data"
    cause = (
        when(~json_type(col("letter")).eqNullSafe("object"), "not_object")
        .when(message.startswith("missing "), "no_credential")
        .when(
            message.startswith("Yahoo 429")
            | (status == HTTP_THROTTLED)
            | has_any_field("Note", "Information"),
            "throttled",
        )
        .when(
            has_any_field("Error Message") | no_data | (status == HTTP_NOT_FOUND),
            "unknown_symbol",
        )
        .when(json_type(error) == "object", "http")
        .when(message.isNotNull(), "message")
        .otherwise("shape")
    )
    parsed = with_json(dead_letters, "payload", "letter")
    return parsed.select(
        *DOCUMENT_KEY, cause.alias("cause"), status.alias("http_status")
    )


def get_recovery_status(writes: DataFrame) -> DataFrame:
    """For each dead letter, return whether a document exists for that day and when the next document was written.

    Dead letters and documents share one window partition per provider and symbol. It holds only the current file
    versions, at most two per day, so a window function can replace a range join.
    """
    files = build_file_index(writes)
    is_document = col("zone") == RAW
    newest_first = Window.partitionBy("source", "symbol").orderBy(
        -unix_micros("written_at")
    )
    later_writes_window = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    return (
        files.withColumn(
            "recovered_at",
            F.min(when(is_document, col("written_at"))).over(later_writes_window),
        )
        .withColumn(
            "day_covered", bool_or(is_document).over(Window.partitionBy(*DOCUMENT_KEY))
        )
        .where(~is_document)
        .select(
            *DOCUMENT_KEY,
            col("written_at").alias("failed_at"),
            "day_covered",
            "recovered_at",
            seconds_between("written_at", "recovered_at").alias("recovery_seconds"),
        )
    )


def recover_dead_letter_bars(writes: DataFrame) -> DataFrame:
    """Extract bars from dead letters that contain a complete price document, for days with no raw document.

    A gateway sometimes returns a valid body with an error status. Ingestion correctly rejects it, but if no valid
    response arrived for that day, these bars can be backfilled without another API call.
    """
    dead_letters = with_json(get_dead_letters(writes), "payload", "letter")
    bodies = dead_letters.withColumn(
        "payload", as_string(get_json_field("letter", "error", "text"))
    ).drop("letter")
    existing_keys = build_file_index(writes, [RAW]).select(*DOCUMENT_KEY)
    bars = extract_document_bars(bodies.where(col("payload").contains("{")))
    return bars.join(existing_keys, list(DOCUMENT_KEY), "left_anti").select(
        *BAR_KEY, *VALUE_COLUMNS, "fetch_date"
    )
