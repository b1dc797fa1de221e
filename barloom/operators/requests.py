"""Request planning: expand runs and their symbol lists into provider requests."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    when,
)

from barloom.functions.logic import any_of
from barloom.functions.paths import percent_encode
from barloom.operators.numbering import with_row_index
from barloom.operators.skew import get_skew_threshold, join_salted
from barloom.providers import PROVIDERS, Provider

_SYMBOLS_PER_PAGE = 1_000

# Matches one comma-separated entry, excluding leading and trailing Unicode whitespace.
_ENTRY_PATTERN = r"[^,\p{IsWhite_Space}](?:[^,]*[^,\p{IsWhite_Space}])?"


def expand_symbols(runs: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Explode each run's comma-separated symbol list into rows with the run's columns and a zero-based ``position``.

    Blank entries are dropped; order, case and duplicates are preserved. A null or empty string falls back to the
    watch list, while a string of only commas yields no symbols. The watch list can be any size: it is inlined as
    a literal if it fits in one page, and otherwise joined in pages to the runs that use it.
    """
    has_list = coalesce(col("symbol_list") != "", lit(False))
    parsed_symbols = regexp_extract_all("symbol_list", lit(_ENTRY_PATTERN), 0)
    page_size = min(_SYMBOLS_PER_PAGE, get_skew_threshold(runs.sparkSession))
    head = [
        row.symbol
        for row in watch_list.orderBy("position").select("symbol").take(page_size + 1)
    ]
    can_inline = len(head) <= page_size
    symbols = when(has_list, parsed_symbols).otherwise(
        from_json(lit(json.dumps(head if can_inline else [])), "array<string>")
    )
    entries = runs.select("*", posexplode(symbols).alias("position", "symbol"))
    if not can_inline:
        entries = entries.unionByName(
            _expand_watch_list(runs.where(~has_list), watch_list, page_size)
        )
    return entries.drop("symbol_list")


def plan_requests(
    runs: DataFrame, watch_list: DataFrame, *run_columns: str
) -> DataFrame:
    """Build one request per symbol entry and provider, with a ``selected`` flag.

    A run selects the providers whose ``only_*`` flag is set, or all providers if none is set. Each request
    includes its run's id and start time, plus any additional ``run_columns``.
    """
    flags = {
        provider.source: col(f"only_{provider.short_name}") for provider in PROVIDERS
    }
    selects_all = ~any_of(flags.values())
    selections = [
        struct(lit(source).alias("source"), (flag | selects_all).alias("selected"))
        for source, flag in flags.items()
    ]
    entries = expand_symbols(runs, watch_list)
    return entries.select(
        "run_id",
        "run_ts",
        *run_columns,
        "position",
        "symbol",
        inline(array(*selections)),
    )


def get_selected_requests(runs: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the planned requests for each run's selected providers."""
    return plan_requests(runs, watch_list).where("selected").drop("selected")


def with_targets(
    requests: DataFrame, resolution: str = "D", count: int = 100
) -> DataFrame:
    """Add each request's ``target`` (path and query) and full ``url``. Neither contains credentials.

    ``resolution`` and ``count`` set the bar interval and number of bars for providers that support them.
    """
    symbol = percent_encode(col("symbol"))

    def build_target(provider: Provider) -> Column:
        template = provider.target.format(
            symbol="{symbol}", resolution=resolution, count=count
        )
        prefix, suffix = template.split("{symbol}")
        return concat(lit(prefix), symbol, lit(suffix))

    source = col("source")
    target = coalesce(
        *(
            when(source == provider.source, build_target(provider))
            for provider in PROVIDERS
        )
    )
    origin = coalesce(
        *(when(source == provider.source, provider.origin) for provider in PROVIDERS)
    )
    return requests.withColumn("target", target).withColumn(
        "url", concat(origin, "target")
    )


def _expand_watch_list(
    runs: DataFrame, watch_list: DataFrame, page_size: int
) -> DataFrame:
    indexed = with_row_index(watch_list, ["position"], "place")
    entry = struct(col("place").cast("int").alias("position"), "symbol")
    page = floor(col("place") / page_size).alias("_page")
    pages = indexed.groupBy(page).agg(collect_list(entry).alias("_entries"))
    page_numbers = explode(
        sequence(lit(0), lit((watch_list.count() - 1) // page_size).cast("bigint"))
    )
    joined = join_salted(
        runs.withColumn("_page", page_numbers), pages, ["_page"], part_rows=page_size
    )
    return joined.select(*runs.columns, inline("_entries"))
