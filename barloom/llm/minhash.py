"""Word shingles and their circulant MinHash signatures.

The signature is from Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). An initial
permutation maps set elements to ring positions. A second, circularly shifted once per signature value, ranks them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.slabs import ASCII_WHITESPACE, TextSplitter, byte_mask

_WORD_SPLITTER = TextSplitter.of_words(~byte_mask(ASCII_WHITESPACE))
# 2^64 divided by the golden ratio, an odd multiplier that mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sized so that the ranks for one batch of shingles fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 1_024
_MAX_ROWS = 5


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and one with no words yields an empty set.
    """
    words = _WORD_SPLITTER.cut(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.codes]
    shingles = _hash_rows(sliding_window_view(np.pad(word_hashes, (0, width)), width))
    for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if 0 < stop - start < width:
            yield _hash_rows(word_hashes[None, start:stop])
        else:
            sorted_hashes = np.sort(shingles[start : max(start, stop - width + 1)])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * rows`` from two permutations of size ``ring``."""

    bands: int
    rows: int
    ring: int = 2**20
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, false_negative_rate: float = 1e-7
    ) -> CirculantMinHash:
        """Choose LSH bands and rows that meet ``false_negative_rate`` for pairs at the similarity ``threshold``."""
        # Use the most rows per band that keep the per-band collision probability at 10% or more.
        rows = next(
            (rows for rows in range(_MAX_ROWS, 1, -1) if threshold**rows >= 0.1), 1
        )
        return cls(
            (
                1
                if threshold == 1
                else math.ceil(
                    math.log(false_negative_rate) / math.log1p(-(threshold**rows))
                )
            ),
            rows,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle rank under each shift of the second permutation."""
        initial_permutation, shifted_ranks = _permutations(self)
        positions = initial_permutation[shingles % self.ring]
        min_ranks = np.full(self.bands * self.rows, self.ring, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            min_ranks = np.minimum(
                min_ranks,
                shifted_ranks[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
            )
        return min_ranks

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket for each set and band, a hash of the band's id and signature values."""
        bands = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        ).reshape(-1, self.rows)
        band_ids = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), len(sets))
        return _hash_rows(np.column_stack([band_ids, bands])).reshape(-1, self.bands)


@lru_cache(1)
def _permutations(hashing: CirculantMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and, per position, a contiguous row of ranks under each shift of the second."""
    # RandomState's stream is stable across NumPy versions, so all executors generate the same permutations.
    rng = np.random.RandomState(hashing.seed)
    initial_permutation, ranks = (
        rng.permutation(hashing.ring).astype(np.int32) for _ in range(2)
    )
    num_shifts = hashing.bands * hashing.rows
    return initial_permutation, sliding_window_view(
        np.pad(ranks, (0, num_shifts), "wrap"), num_shifts
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each row of integers."""
    state = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        state ^= column
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state.view(np.int64)
