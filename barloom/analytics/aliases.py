"""Group symbols that refer to the same instrument, based on the identical bars they share.

Comparing all pairs of symbols that share a bar would be quadratic. Instead, each is compared only with the bar's
*anchor* (its minimum symbol), which is linear and finds nearly every link. Any missed link can only involve bars whose
symbols are still in different groups. Two more linear passes repeat on those bars until they find no new links.
Pairwise comparison is then limited to the symbols that remain outside a bar's largest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from barloom.functions.prices import is_valid_bar
from barloom.functions.times import utc_day
from barloom.operators.components import find_connected_components
from barloom.operators.skew import drop_matching, join_lookup, join_salted, split_near
from barloom.schemas import PRICE_COLUMNS, VALUE_COLUMNS
from barloom.session import checkpoint_rows

_CONTENT_COLUMNS = ["timestamp", "source", *VALUE_COLUMNS]
# A symbol has one bar per timestamp and source, so these two columns plus the anchor uniquely identify a shared bar.
_SHARED_BAR_KEY = ["timestamp", "source", "anchor"]
_PAIRING_ROWS = 256


def find_alias_groups(bars: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return every symbol with its alias group's minimum symbol and size.

    Two symbols are linked if they share at least ``min_shared`` identical, valid bars with positive volume.
    Groups are the connected components of those links.
    """
    shared_bars = checkpoint_rows(_find_shared_bars(bars))
    anchor_links = (
        shared_bars.groupBy("anchor", "symbol")
        .count()
        .where(col("count") >= min_shared)
    )
    roots = find_connected_components(anchor_links.drop("count"))
    while not (
        shared_bars := checkpoint_rows(
            _find_cross_group_bars(shared_bars, roots, min_shared)
        )
    ).isEmpty():
        links = checkpoint_rows(
            _link_by_common_bars(shared_bars, min_shared).union(
                _link_by_hub(shared_bars, min_shared)
            )
        )
        if links.isEmpty():
            roots = find_connected_components(
                roots.union(_find_cross_group_links(shared_bars, min_shared))
            )
            break
        roots = find_connected_components(roots.union(links))

    members = (
        bars.select("symbol")
        .distinct()
        .join(roots, col("symbol") == col("node"), "left")
    )
    members = checkpoint_rows(
        members.select("symbol", coalesce("root", "symbol").alias("group_symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return join_salted(members, group_sizes, ["group_symbol"])


def stitch_bars(bars: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge each alias group's timestamped bars under ``current_symbol``, the minimum symbol active on its last day.

    The ``candidates`` for each timestamp and source are deduplicated, preferring valid prices and then the most
    recently active symbol, which is kept as ``original_symbol``. Symbols without an alias skip deduplication.
    """
    timestamped_bars = bars.where(col("timestamp").isNotNull()).select(
        "symbol", *_CONTENT_COLUMNS
    )
    last_days = timestamped_bars.groupBy("symbol").agg(
        F.max(unix_date(utc_day("timestamp"))).alias("last_day")
    )
    recency_order = struct(-col("last_day"), "symbol")
    members = checkpoint_rows(
        groups.where(col("group_size") > 1).join(last_days, "symbol")
    )
    current_symbols = members.groupBy("group_symbol").agg(
        min_by("symbol", recency_order).alias("current_symbol")
    )
    aliases = checkpoint_rows(
        join_salted(members, current_symbols, ["group_symbol"]).select(
            "symbol", "last_day", "current_symbol"
        )
    )

    best_bar = min_by(
        struct("symbol", *VALUE_COLUMNS),
        struct(~is_valid_bar(*PRICE_COLUMNS).eqNullSafe(True), recency_order),
    )
    candidates = join_lookup(timestamped_bars, aliases, ["symbol"]).groupBy(
        "current_symbol", "timestamp", "source"
    )
    deduplicated = (
        candidates.agg(best_bar.alias("best"), count("*").alias("candidates"))
        .select("*", "best.*")
        .drop("best")
    )
    unaliased = drop_matching(timestamped_bars, aliases.select("symbol"))
    unaliased = unaliased.withColumns(
        {"current_symbol": col("symbol"), "candidates": lit(1)}
    )
    return deduplicated.unionByName(unaliased).withColumnRenamed(
        "symbol", "original_symbol"
    )


def _find_shared_bars(bars: DataFrame) -> DataFrame:
    """Return one row per symbol and shared bar, with the number of symbols sharing the bar as ``holders``."""
    traded_bars = bars.where(is_valid_bar(*PRICE_COLUMNS) & (col("volume") > 0)).select(
        "symbol", *_CONTENT_COLUMNS
    )
    # Nearly all bars are unique, so shuffle only their hashes to find the few possible duplicates.
    traded_bars = traded_bars.withColumn("digest", xxhash64(*_CONTENT_COLUMNS))
    duplicate_digests = traded_bars.groupBy("digest").count().where(col("count") > 1)
    candidates = checkpoint_rows(
        split_near(traded_bars, duplicate_digests, ["digest"])[0].drop("digest")
    )
    distinct_bars = candidates.groupBy(*_CONTENT_COLUMNS).agg(
        F.min("symbol").alias("anchor"), count("*").alias("holders")
    )
    shared_bars = distinct_bars.where(col("holders") > 1)
    return join_salted(candidates, shared_bars, _CONTENT_COLUMNS).select(
        *_SHARED_BAR_KEY, "holders", "symbol"
    )


def _find_cross_group_bars(
    holdings: DataFrame, roots: DataFrame, min_shared: int
) -> DataFrame:
    """Return the rows for bars that span multiple groups, keeping symbols with at least ``min_shared`` such bars.

    Each row includes the symbol's ``group``, its ``company`` (the sum of ``holders`` over these bars) and the bar's
    ``rank`` within the symbol, most widely shared first.
    """
    shared_bars = holdings.select(*_SHARED_BAR_KEY, "holders", "symbol")
    with_root = join_salted(
        shared_bars, roots.withColumnRenamed("node", "symbol"), ["symbol"], "left"
    )
    with_group = with_root.withColumn("group", coalesce("root", "symbol")).drop("root")
    cross_group_flags = with_group.groupBy(*_SHARED_BAR_KEY).agg(
        (F.min("group") < F.max("group")).alias("spans_groups")
    )
    cross_group_bars = join_salted(
        with_group,
        cross_group_flags.where("spans_groups"),
        _SHARED_BAR_KEY,
        "left_semi",
    )
    symbol_window = Window.partitionBy("symbol")
    metrics = {
        "rank": row_number().over(
            symbol_window.orderBy(desc("holders"), *_SHARED_BAR_KEY)
        ),
        "company": F.sum("holders").over(symbol_window),
        "bars": count("*").over(symbol_window),
    }
    return cross_group_bars.withColumns(metrics).where(col("bars") >= min_shared)


def _link_by_common_bars(cross_group_bars: DataFrame, min_shared: int) -> DataFrame:
    """Link the groups of symbols that have the same ``min_shared`` most widely shared bars."""
    top_bars = cross_group_bars.where(col("rank") <= min_shared).groupBy(
        "symbol", "group"
    )
    signatures = top_bars.agg(
        sort_array(collect_list(struct(*_SHARED_BAR_KEY))).alias("commonest")
    )
    min_groups = signatures.groupBy("commonest").agg(F.min("group").alias("first"))
    return (
        join_salted(signatures, min_groups, ["commonest"])
        .where(col("group") != col("first"))
        .select("group", "first")
    )


def _link_by_hub(cross_group_bars: DataFrame, min_shared: int) -> DataFrame:
    """Link groups by comparing each of a bar's symbols with its hub, the symbol with the highest ``company``."""
    hubs = cross_group_bars.groupBy(*_SHARED_BAR_KEY).agg(
        F.max(struct("company", "symbol", "group")).alias("hub")
    )
    outside_hub_group = join_salted(cross_group_bars, hubs, _SHARED_BAR_KEY).where(
        col("group") != col("hub.group")
    )
    hub_links = (
        outside_hub_group.groupBy("symbol", "group", "hub")
        .count()
        .where(col("count") >= min_shared)
    )
    return hub_links.select("group", col("hub.group").alias("hub_group"))


def _pairs_across_groups(holdings: DataFrame) -> DataFrame:
    """Return cross-group symbol pairs that share any of the given bars, with the shared count as ``rare_bars``."""
    group_sizes = (
        holdings.groupBy(*_SHARED_BAR_KEY, "group").count().groupBy(*_SHARED_BAR_KEY)
    )
    largest_groups = group_sizes.agg(
        max_by("group", struct("count", "group")).alias("largest")
    )
    outside_largest_group = checkpoint_rows(
        join_salted(holdings, largest_groups, _SHARED_BAR_KEY).where(
            col("group") != col("largest")
        )
    )
    other_side = holdings.withColumnsRenamed(
        {"symbol": "other", "group": "other_group"}
    )
    is_canonical_pair = (col("other_group") == col("largest")) | (
        col("group") < col("other_group")
    )
    matches = join_salted(
        other_side,
        outside_largest_group,
        _SHARED_BAR_KEY,
        condition=is_canonical_pair,
        part_rows=_PAIRING_ROWS,
    )
    pair_key = (
        least("symbol", "other").alias("symbol"),
        greatest("symbol", "other").alias("other"),
    )
    return matches.groupBy(*pair_key).agg(count("*").alias("rare_bars"))


def _find_cross_group_links(cross_group_bars: DataFrame, min_shared: int) -> DataFrame:
    """Find all links between symbols in different groups using prefix filtering.

    Symbols that share ``min_shared`` bars still share at least one after each excludes its ``min_shared - 1`` most
    widely shared bars. A placeholder bar that a provider returned for every symbol therefore generates no candidates.
    """
    flagged_bars = cross_group_bars.select(
        *_SHARED_BAR_KEY, "symbol", "group", (col("rank") < min_shared).alias("aside")
    )
    pairs = checkpoint_rows(
        _pairs_across_groups(flagged_bars.where(~col("aside")).drop("aside"))
    )

    # Any other bar a pair shares is among the few excluded for one of its symbols, so probe in both directions.
    directions = array(array("symbol", "other"), array("other", "symbol"))
    probes = pairs.select("symbol", "other", explode(directions).alias("ends"))
    probes = probes.select(
        "symbol",
        "other",
        col("ends")[0].alias("owner"),
        col("ends")[1].alias("partner"),
    )
    excluded_bars = join_salted(
        probes,
        flagged_bars.where("aside").select(
            col("symbol").alias("owner"), *_SHARED_BAR_KEY
        ),
        ["owner"],
    )
    partner_bars = flagged_bars.select(col("symbol").alias("partner"), *_SHARED_BAR_KEY)
    matched_bars = join_salted(
        excluded_bars, partner_bars, ["partner", *_SHARED_BAR_KEY], "left_semi"
    )
    common_counts = matched_bars.groupBy("symbol", "other").agg(
        count_distinct(*_SHARED_BAR_KEY).alias("common_bars")
    )
    shared_count = col("rare_bars") + zeroifnull("common_bars")
    return (
        pairs.join(common_counts, ["symbol", "other"], "left")
        .where(shared_count >= min_shared)
        .select("symbol", "other")
    )
