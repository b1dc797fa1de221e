"""Find symbols with highly correlated daily returns without comparing all pairs.

Candidates come from random-hyperplane locality-sensitive hashing (LSH; Charikar, "Similarity Estimation Techniques
from Rounding Algorithms", 2002): two return vectors at angle t fall on the same side of a hyperplane with probability
1 - t/pi. Symbols collide only when they match on every bit of a band. Because returns share a market factor, bucket
collisions are measured first, and the band width and count are increased until collisions per symbol are bounded.
Every candidate is then verified with the exact similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    bit_count,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    posexplode,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    unix_date,
)

from barloom.analytics.returns import MIN_OBSERVATIONS, plausible_returns
from barloom.operators.skew import join_salted
from barloom.schemas import SERIES_KEY
from barloom.session import checkpoint_rows

_SKETCH_WORDS = 8
_WIDTHS = range(8, 42, 2)
_COLLISIONS_PER_VECTOR = 32
# Size limit, in elements, for one matrix product of vectors and hyperplanes.
_PRODUCT_SIZE = 2**22
# Row count at which a key is salted in high-fan-out joins.
_PAIRING_ROWS = 256


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: ``bands`` bands of ``width`` bits, and the maximum Hamming distance between sketches."""

    width: int
    bands: int
    max_distance: int

    @classmethod
    def plan(
        cls,
        num_vectors: int,
        collisions: Mapping[int, float],
        threshold: float,
        miss_rate: float,
    ) -> LshBanding:
        """Choose the smallest band width that keeps collisions linear, with enough bands to meet ``miss_rate``.

        ``collisions`` maps each width to the number of pairs sharing a bucket in one band. The search stops early
        once wider bands no longer reduce collisions, because the remaining pairs are then true matches.
        """
        mismatch_prob = math.acos(threshold) / math.pi
        required_bands = {
            width: math.ceil(-math.log(miss_rate) / (1 - mismatch_prob) ** width)
            for width in _WIDTHS
        }
        total_collisions = {
            width: required_bands[width] * collisions.get(width, 0) for width in _WIDTHS
        }
        width = _WIDTHS[0]
        for next_width in _WIDTHS[1:]:
            if (
                total_collisions[width] <= _COLLISIONS_PER_VECTOR * num_vectors
                or total_collisions[next_width] > 0.9 * total_collisions[width]
            ):
                break
            width = next_width
        bits = 64 * _SKETCH_WORDS
        return cls(
            width,
            required_bands[width],
            math.ceil(
                bits * mismatch_prob
                + 4 * math.sqrt(bits * mismatch_prob * (1 - mismatch_prob))
            ),
        )


def find_correlated_pairs(
    bars: DataFrame, threshold: float = 0.9, miss_rate: float = 0.002
) -> DataFrame:
    """Return symbol pairs whose daily returns have a cosine ``similarity`` of at least ``threshold``.

    Reported values are exact. A pair at the threshold is missed with probability about ``miss_rate``, and more
    similar pairs far less often. Identical return vectors are deduplicated before the search.
    """
    symbol_vectors = checkpoint_rows(_build_return_vectors(bars))
    vectors = checkpoint_rows(symbol_vectors.drop("symbol").dropDuplicates(["vector"]))
    candidates = _find_candidate_pairs(
        vectors,
        LshBanding.plan(
            vectors.count(), _estimate_collisions(vectors), threshold, miss_rate
        ),
    )
    duplicate_vectors = symbol_vectors.groupBy("vector").count().where(col("count") > 1)
    candidates = checkpoint_rows(
        candidates.union(duplicate_vectors.select("vector", "vector"))
    )

    with_a = join_salted(candidates, _suffix_columns(vectors, "a"), ["vector_a"])
    with_both = join_salted(with_a, _suffix_columns(vectors, "b"), ["vector_b"])
    products = array_compact(
        map_values(map_zip_with("returns_a", "returns_b", lambda _, a, b: a * b))
    )
    scored_pairs = with_both.withColumn("products", products).select(
        "vector_a",
        "vector_b",
        (_array_sum(col("products")) / (col("norm_a") * col("norm_b"))).alias(
            "similarity"
        ),
        size("products").alias("shared_days"),
    )
    return _expand_to_symbol_pairs(
        checkpoint_rows(scored_pairs.where(col("similarity") >= threshold)),
        symbol_vectors.select("vector", "symbol"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _build_return_vectors(bars: DataFrame) -> DataFrame:
    """Build each symbol's map of returns by epoch day (at most one entry per calendar day), with its hash and norm."""
    entries = sort_array(collect_list(struct(unix_date("day"), "log_return")))
    return (
        plausible_returns(bars)
        .groupBy(*SERIES_KEY)
        .agg(map_from_entries(entries).alias("returns"))
        .withColumn(
            "norm",
            sqrt(
                _array_sum(
                    transform(map_values("returns"), lambda value: value * value)
                )
            ),
        )
        .where((size("returns") >= MIN_OBSERVATIONS) & (col("norm") > 0))
        .select(
            "symbol",
            unhex(sha2(to_json("returns"), 256)).alias("vector"),
            "returns",
            "norm",
        )
    )


def _estimate_collisions(vectors: DataFrame) -> dict[int, float]:
    """Estimate the number of colliding pairs per band for each width, using the sketch words as trial bands."""
    words = _compute_signatures(vectors, width=1, bands=1).select(
        posexplode("sketch").alias("trial", "bits")
    )
    trials = words.withColumn("width", explode(lit(list(_WIDTHS))))
    bucket_sizes = trials.groupBy(
        "trial", "width", call_function("shiftright", "bits", 64 - col("width"))
    ).count()
    pair_counts = bucket_sizes.groupBy("width").agg(
        F.sum(col("count") / 2 * (col("count") - 1)) / _SKETCH_WORDS
    )
    return dict(pair_counts.collect())


def _compute_signatures(vectors: DataFrame, width: int, bands: int) -> DataFrame:
    """Compute each vector's LSH bucket in every band, plus a bit sketch for estimating angles between vectors."""
    sketch_bits = 64 * _SKETCH_WORDS
    chunk_rows = _PRODUCT_SIZE // (sketch_bits + bands * width) + 1

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = np.unique(batch["days"].flatten().to_numpy())
            # Seeding by day gives every task the same hyperplanes without sharing any state.
            rngs = (np.random.default_rng(int(day) % 2**32) for day in days)
            hyperplanes = np.array(
                [
                    rng.standard_normal(sketch_bits + bands * width, np.float32)
                    for rng in rngs
                ]
            )
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                row_indices = np.repeat(
                    np.arange(chunk.num_rows), chunk["days"].value_lengths().to_numpy()
                )
                dense = np.zeros((chunk.num_rows, len(days)), np.float32)
                dense[row_indices, np.searchsorted(days, chunk["days"].flatten())] = (
                    chunk["values"].flatten()
                )
                sign_bits = dense @ hyperplanes > 0
                sketches = np.packbits(sign_bits[:, :sketch_bits], axis=1).view(
                    np.int64
                )
                band_hashes = sign_bits[:, sketch_bits:].reshape(-1, bands, width) @ (
                    1 << np.arange(width)
                )
                buckets = band_hashes + (np.arange(bands) << width)
                yield pa.record_batch(
                    {
                        "vector": chunk["vector"],
                        "sketch": list(sketches),
                        "buckets": list(buckets),
                    }
                )

    sparse = vectors.select(
        "vector",
        map_keys("returns").alias("days"),
        map_values("returns").alias("values"),
    )
    return sparse.mapInArrow(
        hash_batches, "vector BINARY, sketch ARRAY<BIGINT>, buckets ARRAY<BIGINT>"
    )


def _find_candidate_pairs(vectors: DataFrame, banding: LshBanding) -> DataFrame:
    """Return vector pairs that share a bucket, filtering on sketch Hamming distance within the join."""
    signatures = checkpoint_rows(
        _compute_signatures(vectors, banding.width, banding.bands)
    )
    bucketed = signatures.select("vector", "sketch", explode("buckets").alias("bucket"))
    a, b = (
        _suffix_columns(bucketed, suffix).withColumnRenamed(
            f"bucket_{suffix}", "bucket"
        )
        for suffix in "ab"
    )
    xor_words = (
        col("sketch_a")[i].bitwiseXOR(col("sketch_b")[i]) for i in range(_SKETCH_WORDS)
    )
    is_candidate = (col("vector_a") < col("vector_b")) & (
        sum(map(bit_count, xor_words)) <= banding.max_distance
    )
    matches = join_salted(
        a, b, ["bucket"], condition=is_candidate, part_rows=_PAIRING_ROWS
    )
    return matches.select("vector_a", "vector_b").distinct()


def _expand_to_symbol_pairs(
    vector_pairs: DataFrame, symbol_vectors: DataFrame
) -> DataFrame:
    """Expand vector pairs into the corresponding symbol pairs."""
    with_a = join_salted(
        _suffix_columns(symbol_vectors, "a"),
        vector_pairs,
        ["vector_a"],
        part_rows=_PAIRING_ROWS,
    )
    is_canonical_pair = (col("vector_a") != col("vector_b")) | (
        col("symbol_a") < col("symbol_b")
    )
    with_both = join_salted(
        with_a,
        _suffix_columns(symbol_vectors, "b"),
        ["vector_b"],
        condition=is_canonical_pair,
        part_rows=_PAIRING_ROWS,
    )
    symbol_columns = ("symbol_a", "symbol_b")
    return with_both.select(
        least(*symbol_columns).alias("symbol_a"),
        greatest(*symbol_columns).alias("symbol_b"),
        "similarity",
        "shared_days",
    )
