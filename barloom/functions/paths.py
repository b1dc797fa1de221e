"""Helpers for building and parsing raw folder storage keys, and for URL encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    replace,
    substring,
    substring_index,
    try_to_timestamp,
    url_decode,
    url_encode,
    when,
)

from barloom.functions.times import format_compact_utc
from barloom.providers import SOURCES

RAW = "raw"
ERRORS = "errors"
ZONE_FOLDERS = {RAW: "", ERRORS: "errors/"}

_SUMMARY_PREFIX = "checkpoints/checkpoint_"
_SUFFIX = ".json"
_STORAGE_KEY_PATTERN = rf"\A(?:errors/)?(?:{'|'.join(SOURCES)})/(?!0000)\d{{4}}/\d\d/\d\d/[^/._][^/]*\.json\z"


def storage_key(
    zone: Column, source: Column, fetch_date: Column, symbol: Column
) -> Column:
    """Build the key ``[errors/]<source>/YYYY/MM/DD/<symbol>.json``. The symbol is not escaped."""
    zone_prefix = when(zone == ERRORS, lit(ERRORS))
    date_path = replace(fetch_date.cast("string"), lit("-"), lit("/"))
    return concat_ws("/", zone_prefix, source, date_path, concat(symbol, lit(_SUFFIX)))


def parse_storage_key(path: Column) -> dict[str, Column]:
    """Extract the zone, source, fetch date and symbol from a path. The date is null for an invalid storage key."""
    date_str = replace(
        substring(substring_index(path, "/", -4), 1, len("YYYY/MM/DD")),
        lit("/"),
        lit("-"),
    )
    filename = substring_index(path, "/", -1)
    return {
        "zone": when(path.startswith(ZONE_FOLDERS[ERRORS]), ERRORS).otherwise(RAW),
        "source": substring_index(substring_index(path, "/", -5), "/", 1),
        "fetch_date": when(path.rlike(_STORAGE_KEY_PATTERN), date_str.try_cast("date")),
        "symbol": left(filename, length(filename) - len(_SUFFIX)),
    }


def summary_key(ended_at: Column) -> Column:
    """Build a run summary's storage key from the run's end time."""
    return concat(lit(_SUMMARY_PREFIX), format_compact_utc(ended_at), lit(_SUFFIX))


def parse_summary_time(key: Column) -> Column:
    """Extract the timestamp from a run summary's storage key."""
    return try_to_timestamp(
        key, lit(f"'{_SUMMARY_PREFIX}'yyyyMMdd'T'HHmmssX'{_SUFFIX}'")
    )


def is_summary_key(path: Column) -> Column:
    """Check whether a path is a run summary's storage key."""
    return path.startswith(_SUMMARY_PREFIX) & path.endswith(_SUFFIX)


def percent_encode(text: Column) -> Column:
    """Escape all but the unreserved characters of RFC 3986. ``url_encode`` alone follows HTML form rules."""
    encoded = url_encode(text)
    for form_style, uri_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_style), lit(uri_style))
    return encoded


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
