"""Flatten the three providers' JSON documents into typed bars, in one pass and without a shuffle.

Each provider's format is first normalised to a *block*: six parallel arrays holding the time and the OHLCV values.
The remaining steps are shared by all providers. Each step passes through the columns it does not consume, which
preserves a bar's lineage.

Nearly all documents match their provider's expected schema and are parsed directly into it. The rest, such as those
with a number sent as a string or an invalid array element, fall back to string parsing, which isolates bad values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    from_json,
    get,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from barloom.functions.json import (
    get_json_field,
    quote_long_exponents,
    with_json,
    with_typed_json,
)
from barloom.functions.logic import prevent_filter_pushdown
from barloom.functions.numbers import finite_or_null, parse_decimal, parse_long
from barloom.functions.times import from_epoch, parse_day, utc_time
from barloom.providers import ALPHA, ALPHA_SERIES, FINNHUB, FINNHUB_OK, YAHOO
from barloom.schemas import PRICE_COLUMNS, VALUE_COLUMNS

QUOTE_FIELDS = ("time", *VALUE_COLUMNS)
BAR_POSITION_COLUMNS = ("result_pos", "bar_pos")

# Provider field names for open, high, low, close and volume; Finnhub's list starts with the time field.
_ALPHA_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
_FINNHUB_FIELDS = ("t", "o", "h", "l", "c", "v")


def _build_fields_ddl(names: Iterable[str], data_types: Iterable[str]) -> str:
    return ", ".join(
        f"`{name}`: {data_type}"
        for name, data_type in zip(names, data_types, strict=True)
    )


def _build_document_ddl(price_type: str, integer_type: str) -> str:
    """Build the DDL for all providers' bar fields, using the given element types for numeric arrays."""
    time_type = f"array<{integer_type}>"
    value_types = [f"array<{price_type}>"] * len(PRICE_COLUMNS) + [
        f"array<{integer_type}>"
    ]
    result_type = f"struct<timestamp: {time_type}, indicators: struct<quote: array<struct<{_build_fields_ddl(VALUE_COLUMNS, value_types)}>>>>"
    alpha_ddl = f"`{ALPHA_SERIES}`: map<string, struct<{_build_fields_ddl(_ALPHA_FIELDS, ['string'] * len(VALUE_COLUMNS))}>>"
    yahoo_ddl = f"chart: struct<result: array<{result_type}>>"
    finnhub_ddl = (
        f"s: string, {_build_fields_ddl(_FINNHUB_FIELDS, [time_type, *value_types])}"
    )
    return f"{alpha_ddl}, {yahoo_ddl}, {finnhub_ddl}"


_TYPED_FIELDS_DDL = _build_document_ddl("double", "bigint")
_TEXT_SCHEMA = f"struct<{_build_document_ddl('string', 'string')}>"


def flatten(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse each document's ``payload`` according to its ``source`` and return one typed row per bar.

    Unparseable values become null, and ``time`` keeps the provider's original string for ``timestamp``. Bars are not
    deduplicated; ``result_pos`` and ``bar_pos`` record their order in the document. A document without bars yields
    no rows, or a row of nulls if ``keep_empty`` is set, where ``is_json`` indicates whether it was valid JSON.
    """
    quotes = zip_quotes(extract_typed_blocks(documents, keep_empty), keep_empty)
    raw_time = col("time")
    midnight_epoch = unix_seconds(utc_time(parse_day(raw_time)))
    epoch_seconds = when(col("source") == ALPHA.source, midnight_epoch).otherwise(
        parse_long(raw_time)
    )
    typed_cols = {
        "timestamp": from_epoch(col("timestamp")),
        **{name: finite_or_null(col(name)) for name in PRICE_COLUMNS},
    }
    return quotes.withColumn(
        "timestamp", prevent_filter_pushdown(epoch_seconds)
    ).withColumns(typed_cols)


def extract_typed_blocks(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per block with numeric values, indexed by ``result_pos``. Only Yahoo sends multiple blocks."""
    typed_doc = col("_usual")
    text_doc = col("_odd")
    parsed = _parse_payloads(documents).withColumn(
        "is_json", typed_doc.isNotNull() | col("_variant").isNotNull()
    )
    alpha_series = when(typed_doc.isNotNull(), typed_doc[ALPHA_SERIES]).otherwise(
        _sort_undated_last(text_doc[ALPHA_SERIES])
    )
    blocks = coalesce(
        _build_array_blocks(typed_doc),
        transform(_build_text_blocks(alpha_series, text_doc), _parse_block_values),
    )
    return _unnest(
        parsed,
        blocks,
        "result_pos",
        ["payload", "_usual", "_variant", "_odd"],
        keep_empty,
    )


def extract_text_blocks(documents: DataFrame) -> DataFrame:
    """Return one row per block with string values, so unparseable values can be distinguished from missing ones."""
    text_doc = col("_odd")
    parsed = with_json(documents, "payload", "_odd").withColumn(
        "_odd", get_json_field(text_doc, schema=_TEXT_SCHEMA)
    )
    blocks = _build_text_blocks(_sort_undated_last(text_doc[ALPHA_SERIES]), text_doc)
    return _unnest(parsed, blocks, "result_pos", ["payload", "_odd"], keep_empty=False)


def zip_quotes(blocks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Zip and explode each block's arrays into one row per position, indexed by ``bar_pos``.

    Shorter arrays are padded with nulls. A block with a missing array yields no rows, or one row of nulls if
    ``keep_empty`` is set.
    """
    return _unnest(
        blocks, arrays_zip(*QUOTE_FIELDS), "bar_pos", QUOTE_FIELDS, keep_empty
    )


def _parse_payloads(documents: DataFrame) -> DataFrame:
    """Parse each payload into ``_usual`` with the typed schema, falling back to ``_variant`` and string-typed ``_odd``."""
    dates = map_keys(col("_usual")[ALPHA_SERIES])
    # Only the fallback parser resolves duplicate date keys.
    has_unique_dates = array_distinct(dates).eqNullSafe(dates)
    parsed = with_typed_json(documents, "payload", "_usual", _TYPED_FIELDS_DDL)
    parsed = parsed.withColumn("_usual", when(has_unique_dates, col("_usual")))
    with_fallback = with_json(
        parsed,
        when(col("_usual").isNull(), quote_long_exponents(col("payload"))),
        "_variant",
    )
    return with_fallback.withColumn(
        "_odd", get_json_field("_variant", schema=_TEXT_SCHEMA)
    )


def _unnest(
    df: DataFrame,
    array_col: Column,
    index_col: str,
    drop_cols: Iterable[str],
    keep_empty: bool,
) -> DataFrame:
    passthrough_cols = [name for name in df.columns if name not in drop_cols]
    explode = posexplode_outer if keep_empty else posexplode
    return df.select(
        *passthrough_cols, explode(array_col).alias(index_col, "_item")
    ).select(*passthrough_cols, index_col, "_item.*")


def _build_block(times: Column, *values: Column) -> Column:
    arrays = [times.cast("array<string>"), *values]
    return struct(
        *(array.alias(name) for name, array in zip(QUOTE_FIELDS, arrays, strict=True))
    )


def _build_array_blocks(document: Column) -> Column:
    """Build blocks for Yahoo and Finnhub, which send parallel arrays. Returns null for any other document."""

    def build_yahoo_block(result: Column) -> Column:
        first_quote = get(result["indicators"]["quote"], 0)
        return _build_block(
            result["timestamp"], *(first_quote[name] for name in VALUE_COLUMNS)
        )

    source = col("source")
    yahoo_blocks = transform(document["chart"]["result"], build_yahoo_block)
    finnhub_blocks = F.array(
        _build_block(*(document[name] for name in _FINNHUB_FIELDS))
    )
    is_finnhub_ok = (source == FINNHUB.source) & (document["s"] == FINNHUB_OK)
    return when(source == YAHOO.source, yahoo_blocks).when(
        is_finnhub_ok, finnhub_blocks
    )


def _build_text_blocks(alpha_series: Column, document: Column) -> Column:
    def build_alpha_block(series: Column) -> Column:
        return _build_block(
            map_keys(series),
            *(map_values(series).getField(name) for name in _ALPHA_FIELDS),
        )

    # Bind the map to a lambda variable so the filter is evaluated once, not once for each of the six arrays.
    alpha_blocks = transform(
        F.array(map_filter(alpha_series, lambda _, bar: bar.isNotNull())),
        build_alpha_block,
    )
    return when(col("source") == ALPHA.source, alpha_blocks).otherwise(
        _build_array_blocks(document)
    )


def _parse_block_values(block: Column) -> Column:
    prices = (transform(block[name], parse_decimal) for name in PRICE_COLUMNS)
    return _build_block(block["time"], *prices, transform(block["volume"], parse_long))


def _sort_undated_last(series: Column) -> Column:
    """Move map entries whose keys are not valid dates to the end, in document order.

    A variant sorts fields by key. This only affects deduplication when several undated bars share the null
    timestamp, so only those rare documents are parsed again to recover the original order.
    """
    undated_keys = F.filter(map_keys(series), lambda key: parse_day(key).isNull())
    original_keys = map_keys(
        from_json("payload", f"struct<`{ALPHA_SERIES}`: map<string, string>>")[
            ALPHA_SERIES
        ]
    )
    ordered_undated_keys = reverse(
        array_intersect(reverse(original_keys), undated_keys)
    )
    reordered = map_concat(
        map_filter(series, lambda key, _: parse_day(key).isNotNull()),
        map_from_arrays(
            ordered_undated_keys,
            transform(ordered_undated_keys, lambda key: series[key]),
        ),
    )
    return when(size(undated_keys) > 1, reordered).otherwise(series)
