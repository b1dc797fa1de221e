"""Cluster free-text dead-letter errors into templates, to detect new failure types.

Known variable fields (symbol, numbers, dates, URLs) are masked first, which reduces the messages to far fewer
distinct patterns. Other variable fields are inferred: when enough patterns differ only at one token position, they
are merged with a wildcard there. Patterns are grouped by a hash of their other tokens to avoid pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from barloom.functions.json import as_string, get_json_field, with_json
from barloom.functions.logic import prevent_filter_pushdown
from barloom.operators.responses import has_provider_shape
from barloom.operators.skew import join_salted
from barloom.operators.versions import get_latest_per_key
from barloom.session import checkpoint_rows

WILDCARD = "<*>"

# JSON paths of the error message in provider responses and in our own envelopes.
_MESSAGE_FIELD_PATHS = (
    ("error",),
    ("error", "text"),
    ("Error Message",),
    ("Note",),
    ("Information",),
)

# (regex, placeholder) pairs for variable fields, applied in this order.
_MASKS = (
    (r"https?://[^\s\"]++", "<url>"),
    (r"\b[A-Z][a-z]{2}, \d\d? [A-Z][a-z]{2} \d{4} [\d:]{8} GMT", "<date>"),
    (r"\b(?=[a-f-]*+\d)[0-9a-f][0-9a-f-]{15,}+", "<id>"),
    (r"(?:(?<!\w)-)?\d++(?:\.\d++)?", "<n>"),
)


def mine_templates(
    dead_letters: DataFrame, min_variants: int = 3, new_days: int = 3
) -> DataFrame:
    """Return dead-letter and symbol counts, first and last seen dates and an ``example`` per provider and ``template``.

    A token position becomes a wildcard once it has ``min_variants`` distinct values, and merging repeats until
    convergence. A template ``is_new`` if it first appeared in the last ``new_days`` days of the input. Dead letters
    with no message are excluded.
    """
    # Pre-aggregate so that even a heavily skewed pattern is a single row per symbol downstream.
    pattern_stats = checkpoint_rows(
        _extract_patterns(dead_letters)
        .groupBy("pattern", "source", "symbol")
        .agg(
            count("*").alias("letters"),
            F.min("fetch_date").alias("first_seen"),
            F.max("fetch_date").alias("last_seen"),
            F.min("message").alias("example"),
        )
    )
    templates = pattern_stats.select(
        "pattern", col("pattern").alias("template")
    ).distinct()
    while not (
        merges := checkpoint_rows(
            _find_template_merges(templates, min_variants).where("merged != template")
        )
    ).isEmpty():
        merged = join_salted(templates, merges, ["template"], "left")
        templates = checkpoint_rows(
            merged.select("pattern", coalesce("merged", "template").alias("template"))
        )

    latest_date = pattern_stats.agg(F.max("last_seen")).scalar()
    return (
        join_salted(pattern_stats, templates, ["pattern"])
        .groupBy("source", "template")
        .agg(
            F.sum("letters").alias("letters"),
            count_distinct("symbol").alias("symbols"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
        .withColumn("is_new", datediff(latest_date, "first_seen") < new_days)
    )


def _extract_patterns(dead_letters: DataFrame) -> DataFrame:
    """Add each dead letter's ``message`` and masked ``pattern``. Price documents and truncated JSON get fixed patterns."""
    raw_message = coalesce(
        *(as_string(get_json_field("letter", *path)) for path in _MESSAGE_FIELD_PATHS),
        as_string(col("letter")),
    )
    messages = with_json(dead_letters, "payload", "letter").withColumn(
        "message", prevent_filter_pushdown(raw_message)
    )
    message = col("message")
    pattern = (
        when(
            has_provider_shape(col("source"), "body") & ~message.contains('"error":{'),
            "<price document>",
        )
        .when(col("body").isNull() & message.rlike(r'\A\s*\{\s*"'), "<cut-off JSON>")
        .otherwise(_mask_message(message, col("symbol")))
    )
    return with_json(messages.where(message.isNotNull()), "message", "body").withColumn(
        "pattern", pattern
    )


def _mask_message(message: Column, symbol: Column) -> Column:
    text = regexp_replace(message, r"</?[a-zA-Z][^<>]*+>", " ")
    symbol_regex = concat(
        lit(r"(?<!\w)"), regexp_replace(symbol, r"\p{Punct}", r"\\$0"), lit(r"(?!\w)")
    )
    # The regex varies per row, so only compile it for messages that contain the symbol.
    text = when(
        message.contains(symbol), regexp_replace(text, symbol_regex, lit("<symbol>"))
    ).otherwise(text)
    for pattern, placeholder in _MASKS:
        text = regexp_replace(text, pattern, placeholder)
    # Deduplicate lines so that error pages differing only in how often a line repeats share a pattern.
    lines = array_distinct(transform(split(text, r"\R"), lambda line: trim(line)))
    return trim(regexp_replace(array_join(lines, " "), r"\s+", " "))


def _find_template_merges(templates: DataFrame, min_variants: int) -> DataFrame:
    """Map each template in a cluster of at least ``min_variants`` to the ``merged`` form of its largest cluster."""
    tokens = split("template", " ")
    token_hashes = transform(tokens, lambda token, pos: xxhash64(token, pos))
    combined_hash = aggregate(
        "marks",
        lit(0).cast("bigint"),
        lambda acc, token_hash: acc.bitwiseXOR(token_hash),
    )
    distinct_templates = (
        templates.select("template")
        .distinct()
        .withColumn("digest", sha2("template", 256))
    )
    cluster_keys = (
        distinct_templates.select("digest", token_hashes.alias("marks"))
        .where(size("marks") > 2)
        .withColumn("whole", combined_hash)
        .select("digest", "whole", posexplode("marks").alias("place", "mark"))
        .select(
            "digest", "place", col("whole").bitwiseXOR(col("mark")).alias("other_words")
        )
    )
    clusters = (
        cluster_keys.groupBy("place", "other_words")
        .count()
        .where(col("count") >= min_variants)
    )
    largest_clusters = get_latest_per_key(
        join_salted(cluster_keys, clusters, ["place", "other_words"]),
        ["digest"],
        ["count", "place"],
    )
    merged_tokens = transform(
        tokens, lambda token, pos: when(pos == col("place"), WILDCARD).otherwise(token)
    )
    return distinct_templates.join(largest_clusters, "digest").select(
        "template", array_join(merged_tokens, " ").alias("merged")
    )
