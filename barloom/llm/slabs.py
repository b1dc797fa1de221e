"""Vectorized byte-level text processing within a task, on Arrow slices of about 1 MB."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from barloom.llm.columns import sanitized_text

ASCII_WHITESPACE = b" \t\n\v\f\r"

_SLICE_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured.

    Spark's default batches use several times 64 MB of off-heap memory per task, in both the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _SLICE_BYTES)


def with_text_metrics(
    documents: DataFrame, schema: str, compute_metrics: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema``. ``compute_metrics`` maps a batch of full texts to one array per column."""
    struct_type = StructType.fromDDL(schema)

    @arrow_udf(struct_type)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_releasing_memory(batches):
            for rows in slice_by_bytes(texts):
                yield pa.StructArray.from_arrays(
                    compute_metrics(texts[rows]), struct_type.names
                )

    metrics = metrics_udf(sanitized_text())
    return documents.withColumns({name: metrics[name] for name in struct_type.names})


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``_SLICE_BYTES`` bytes. An oversized text gets its own slice."""
    _, offsets = utf8_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices bounded by the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in _iter_releasing_memory(batches)
        for rows in slice_by_bytes(batch["text"])
    )


def _iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield each batch, then release unused Arrow memory that an idle worker would otherwise retain."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded text segments. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spelled(self) -> list[bytes]:
        """Return the distinct segments as bytes."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct segment."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled()), np.uint64, len(self.distinct)
        )


@dataclass(frozen=True)
class TextSplitter:
    """Splits between bytes ``a`` and ``b`` unless ``joins[a, b]``, keeping segments where ``keeps[first_byte]``."""

    joins: np.ndarray
    keeps: np.ndarray

    @classmethod
    def of_words(cls, word_mask: np.ndarray) -> TextSplitter:
        """Create a splitter that extracts maximal runs of the bytes marked in ``word_mask``."""
        return cls(np.outer(word_mask, word_mask), word_mask)

    def cut(self, texts: pa.Array) -> TextSegments:
        data, offsets = utf8_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        mask = self.keeps[data[bounds[:-1]]]
        segments = (
            pa.Array.from_buffers(pa.large_binary(), len(mask), buffers)
            .filter(mask)
            .dictionary_encode()
        )
        return TextSegments(
            segments.dictionary,
            segments.indices.to_numpy(),
            np.searchsorted(bounds[:-1][mask], offsets),
        )


def byte_pair_mask(strings: Iterable[str]) -> np.ndarray:
    """Build a 256x256 boolean lookup table marking byte pairs that are adjacent in any of ``strings``."""
    table = np.zeros((256, 256), bool)
    for pair in {
        pair for data in map(str.encode, strings) for pair in zip(data, data[1:])
    }:
        table[pair] = True
    return table


class SegmentEncoder:
    """Tokenizes texts segment by segment. Tokens must never span a segment boundary.

    Segments repeat, so most are cache hits. A worker caches about ``cache_size`` of them, at roughly 170 bytes each.
    """

    def __init__(
        self,
        splitter: TextSplitter,
        encode: Callable[[str], list[int]],
        cache_size: int,
    ) -> None:
        self.remembered = cache_size
        self._cutter = splitter
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments = self._cutter.cut(texts)
        packed, offsets = utf8_buffers(
            pa.array(self._packed_ids(segments.spelled()), pa.large_binary())
        )
        ids_by_segment = pa.ListArray.from_arrays(
            offsets // 4, packed.view(np.int32)
        ).take(segments.codes)
        return pa.ListArray.from_arrays(
            ids_by_segment.offsets.take(segments.offsets), ids_by_segment.values
        )

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        # Evict in LIFO order, because the most recently added segments tend to be the rarest.
        if len(self._known) > self.remembered:
            for _ in range(len(self._known) - self.remembered * 4 // 5):
                self._known.popitem()
        return [
            self._learn(seg) if ids is None else ids
            for seg, ids in zip(segments, map(self._known.get, segments))
        ]

    def _learn(self, segment: bytes) -> bytes:
        ids = self._known[segment] = array(
            "i", self._encode(segment.decode())
        ).tobytes()
        return ids


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append ``end_id`` to each list of token ids."""
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    values = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), values)
