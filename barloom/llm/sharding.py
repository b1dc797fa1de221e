"""Stable sharding with jump consistent hashing, implemented in pure Spark SQL expressions.

The hash is from Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). It needs no hash ring
or lookup table, and going from n to n + 1 shards moves 1 / (n + 1) of the keys, all to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from barloom.llm.columns import pack_columns, unpack_columns

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key takes about ln(num_shards) jumps. The probability that any 64-bit key exceeds this limit is below 1e-30.
_MAX_JUMPS = 128
# Approximate total number of hash buckets (cells) for slot assignment. Bounds per-task work for any shard count.
_CELLS = 2**14


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit ``key`` to a shard in ``[0, num_shards)``, exactly matching the published algorithm."""
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def make_acc(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        state = _next_state(acc["state"])
        jump_factor = lit(2.0**31) / (shiftrightunsigned(state, 33) + 1)
        next_acc = make_acc(
            state, acc["target"], floor((acc["target"] + 1) * jump_factor)
        )
        return when(acc["target"] < num_shards, next_acc).otherwise(acc)

    initial_acc = make_acc(
        key.cast("bigint"), lit(-1).cast("bigint"), lit(0).cast("bigint")
    )
    return aggregate(
        array_repeat(lit(0), min(num_shards, _MAX_JUMPS)), initial_acc, jump
    )["shard"].cast("int")


def shard_of(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null keys are hashed like any other value."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, a consecutive 0-based index within the shard.

    Slots are ordered by a hash of ``row_id``, giving each shard a deterministic pseudorandom order. Rows with
    duplicate or null ids each get their own slot. Rows are numbered in parallel within hash buckets (cells) and offset
    by the counts of preceding buckets, so no single task has to sort a large shard or a hot key.
    """
    bucket = pmod(xxhash64(row_id, lit("slot")), lit(max(16, _CELLS // num_shards)))
    sharded_df = pack_columns(
        df, shard=shard_of(key, num_shards), cell=bucket, row_id=col(row_id)
    )
    shard_window = Window.partitionBy("shard").orderBy("cell")
    counts_df = df.groupBy(
        shard_of(key, num_shards).alias("shard"), bucket.alias("cell")
    ).count()
    offsets_df = counts_df.select(
        "shard",
        "cell",
        (F.sum("count").over(shard_window) - col("count")).alias("first_slot"),
    )
    content_hash = xxhash64(
        *(col("row")[name] for name, dtype in df.dtypes if "map<" not in dtype)
    )
    bucket_window = Window.partitionBy("shard", "cell").orderBy("row_id", content_hash)
    slot = col("first_slot") + row_number().over(bucket_window) - 1
    numbered_df = sharded_df.join(offsets_df, ["shard", "cell"], "left").withColumn(
        "slot", slot
    )
    return unpack_columns(numbered_df, shard=col("shard"), slot=col("slot"))


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that change shard on resharding, with ``shard`` and ``new_shard`` columns."""
    sharded_df = df.withColumns(
        {"shard": shard_of(key, num_shards), "new_shard": shard_of(key, new_num_shards)}
    )
    return sharded_df.where(col("shard") != col("new_shard"))


def _next_state(state: Column) -> Column:
    """Compute ``state * multiplier + 1`` modulo 2^64 from 32-bit halves to avoid arithmetic overflow errors."""
    mask = 2**32 - 1
    # Treating the low half as negative keeps both halves of the multiplier below 2^31 in magnitude.
    mult_hi = (_MULTIPLIER >> 32) + 1
    mult_lo = (_MULTIPLIER & mask) - 2**32
    state_hi = shiftrightunsigned(state, 32)
    state_lo = state.bitwiseAND(mask)
    next_lo = state_lo * mult_lo + 1
    next_hi = (
        shiftright(next_lo, 32)
        + (state_hi * mult_lo).bitwiseAND(mask)
        + (state_lo * mult_hi).bitwiseAND(mask)
    )
    return shiftleft(next_hi, 32).bitwiseOR(next_lo.bitwiseAND(mask))
