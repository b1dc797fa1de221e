"""Join strategies that handle data skew and minimize shuffles.

Strategies are chosen from measured data sizes. They affect how work is distributed across tasks, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from barloom.functions.logic import all_of, null_safe_isin

GROUP_ROWS_SETTING = "spark.barloom.groupRows"
BROADCAST_ROWS_SETTING = "spark.barloom.broadcastRows"

NUM_SALTS_COLUMN = "_parts"

# Maximum number of literal values in a single-column IN filter.
MAX_LISTED_VALUES = 5_000

# A key outside the top 10,000 has less than 1/10,000 of the rows, so it won't cause a straggler if left unsalted.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 16_384
# Rows sampled per salt bucket, which gives size estimates accurate to about 1/8.
_SAMPLES_PER_SALT = 64
# Bloom filter size in 64-bit words: 8 MiB, enough for about ten million keys.
_BLOOM_FILTER_WORDS = 2**20
BLOOM_FILTER_CAPACITY = 10 * _BLOOM_FILTER_WORDS


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "20000"))


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if they exceed the broadcast row limit."""
    max_rows = int(rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "100000"))
    head = rows.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    part_rows: int | None = None,
    **measures: Column,
) -> DataFrame | None:
    """Return the hot keys and the number of salt buckets for each, or None if no key needs salting.

    Key sizes and any additional aggregates in ``measures`` are estimated from a small sample, which costs one
    narrow scan and a minimal shuffle. The result is bounded in size, so it is safe to broadcast. It is
    materialized once, so every plan branch and retried task uses the same bucket counts.
    """
    spark = rows.sparkSession
    part_rows = min(part_rows or get_skew_threshold(spark), get_skew_threshold(spark))
    samples_per_salt = min(_SAMPLES_PER_SALT, part_rows)
    top_keys = (
        rows.sample(samples_per_salt / part_rows, seed=0)
        .groupBy(*keys)
        .agg(
            ceil(count("*") / samples_per_salt).alias(NUM_SALTS_COLUMN),
            *(value.alias(name) for name, value in measures.items()),
        )
        .where(col(NUM_SALTS_COLUMN) > 1)
        .orderBy(desc(NUM_SALTS_COLUMN))
        .limit(_MAX_HOT_KEYS)
        .withColumn(NUM_SALTS_COLUMN, least(NUM_SALTS_COLUMN, lit(_MAX_SALTS)))
    )
    collected = top_keys.toArrow()
    return (
        spark.createDataFrame(collected, top_keys.schema)
        if collected.num_rows
        else None
    )


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` and an optional ``condition``. Null keys match."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    part_rows: int | None = None,
) -> DataFrame:
    """Join like :func:`join_null_safe`, salting the hot keys of ``rows`` to spread them across tasks.

    The salt is a hash of the row's content, so it is deterministic across task retries. Only rows of ``other``
    that match a hot key are replicated to each of its salt buckets. Pass a small ``part_rows`` for joins with
    high fan-out.
    """
    salt_counts = hot_keys(rows, keys, part_rows)
    if salt_counts is None:
        return join_null_safe(rows, other, keys, how, condition)
    num_salts = coalesce(col(NUM_SALTS_COLUMN), lit(1))
    hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salted = join_null_safe(rows, broadcast(salt_counts), keys, "left").select(
        *rows.columns, pmod(xxhash64(*hashable_columns), num_salts).alias("_salt")
    )
    replicated = join_null_safe(other, broadcast(salt_counts), keys, "left").select(
        *other.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], how, condition).drop(
        "_salt"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Broadcast join a small ``lookup`` to avoid shuffling ``rows``, falling back to :func:`join_salted`.

    ``lookup`` must have narrow rows. A large lookup is evaluated twice, so checkpoint it if it is expensive.
    """
    collected = collect_if_small(lookup)
    if collected is None:
        return join_salted(rows, lookup, keys, how, condition)
    return join_null_safe(rows, _broadcast(collected, lookup), keys, how, condition)


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, semi or anti :func:`join_lookup`, optimized for when most ``rows`` have no match.

    If ``lookup`` is too large to broadcast, a Bloom filter limits the shuffle to possible matches. The ``keys``
    must have the same types on both sides.
    """
    collected = collect_if_small(lookup)
    if collected is not None:
        return join_null_safe(rows, _broadcast(collected, lookup), keys, how)
    candidates, unmatched = split_near(rows, lookup, keys)
    joined = join_salted(candidates, lookup, keys, how)
    return unmatched.unionByName(joined) if how.endswith("anti") else joined


def filter_by_keys(rows: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Keep rows matching ``included_keys``, using a filter or broadcast for few keys and a salted join otherwise."""
    keys = included_keys.distinct()
    collected = collect_if_small(keys)
    if collected is None:
        return join_salted(rows, keys, keys.columns, "left_semi")
    if collected.num_columns == 1 and collected.num_rows <= MAX_LISTED_VALUES:
        # Unlike a join, a filter is pushed down to the scan, enabling partition pruning and row group skipping.
        return rows.where(
            null_safe_isin(col(keys.columns[0]), collected[0].to_pylist())
        )
    return join_null_safe(rows, _broadcast(collected, keys), keys.columns, "left_semi")


def drop_matching(
    rows: DataFrame,
    excluded_keys: DataFrame,
    rebalance_by: Sequence[str] = (),
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Drop rows matching ``excluded_keys``; the complement of :func:`filter_by_keys`.

    Rows are shuffled only if the keys are too many to broadcast and a Bloom filter cannot rule out a match. These
    candidates are rebalanced on ``rebalance_by`` after the join. They are read twice, for hot key detection and for
    the join, so a ``materialize`` callback that writes them and reads them back saves a full scan of ``rows``.
    """
    # Align the key types, since equal values of different types can hash differently.
    excluded_keys = excluded_keys.to(
        rows.select(*excluded_keys.columns).schema.toNullable()
    )
    keys = excluded_keys.distinct()
    collected = collect_if_small(keys)
    if collected is not None:
        return join_null_safe(
            rows, _broadcast(collected, keys), keys.columns, "left_anti"
        )
    candidates, unmatched = split_near(rows, excluded_keys, keys.columns)
    false_positives = join_salted(
        materialize(candidates) if materialize else candidates,
        keys,
        keys.columns,
        "left_anti",
    )
    return unmatched.unionByName(
        false_positives.hint("rebalance", *rebalance_by)
        if rebalance_by
        else false_positives
    )


def split_near(
    rows: DataFrame, batch: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``batch`` on ``keys`` and non-matches.

    Uses a fixed-size Bloom filter of the batch's keys, which is safe to broadcast. The false positive rate grows
    with the number of keys, but there are no false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bloom_filter), is_set, "left_semi"), rows.join(
        broadcast(bloom_filter), is_set, "left_anti"
    )


def _broadcast(fetched: pa.Table, origin: DataFrame) -> DataFrame:
    return broadcast(origin.sparkSession.createDataFrame(fetched, origin.schema))
