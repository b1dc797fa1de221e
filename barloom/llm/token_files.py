"""Store a corpus as a single stream of token ids, in compressed byte or bit planes with a chunk index.

The stream is split into chunks with a fixed number of ids. Each chunk is transposed into planes, one per byte or bit
of an id, and each plane is compressed separately with zstandard, so the nearly constant high-order planes are not
interleaved with the low-order ones. The output directory holds two tables. Parquet serves only as a container, so
that Spark's commit protocol handles task failures and any file system is supported:

``chunks``  part, chunk, n_ids, planes, and the documents that overlap the chunk
``index``   part, chunk, its ``start`` offset in the stream, n_ids, its ``file`` and its compressed ``n_bytes``

A part is the range partition written by one task, and its last chunk may be partial. The index is written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.columns import sanitized_text
from barloom.llm.slabs import split_batches
from barloom.llm.word_tokens import TextEncoder
from barloom.sources.files import StoragePath

ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = """part INT, chunk INT, offset BIGINT, n_ids INT, n_bytes INT, planes ARRAY<BINARY>,
    documents ARRAY<STRUCT<doc_id: BIGINT, offset: BIGINT, n_tokens: BIGINT>>"""
_INDEX_SCHEMA = "part INT, chunk INT, start BIGINT, n_ids INT, file STRING, n_bytes INT"
_FRAGMENT_SCHEMA = (
    "part INT, chunk INT, doc_id BIGINT, offset BIGINT, n_tokens BIGINT, ids BINARY"
)
# The planes are already compressed, and small row groups keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
}


def pack_planes(
    ids: np.ndarray, bit_planes: bool = False, level: int = 3
) -> list[bytes]:
    """Compress a chunk into 4 byte planes or 32 bit planes, least significant first."""
    planes = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    if bit_planes:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack_planes(packed: list[bytes], n_ids: int) -> np.ndarray:
    """Decompress a chunk's planes into token ids. A corrupt plane fails checksum verification."""
    planes = np.array(
        [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in packed]
    )
    if len(planes) > ID_TYPE.itemsize:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view(ID_TYPE).ravel()


class TokenFiles:
    """Reads and writes the token stream in ``folder``, which must be on storage shared by all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._chunks, self._index = (
            StoragePath(spark, str(folder)) / name for name in ("chunks", "index")
        )

    def write(
        self,
        documents: DataFrame,
        encode: TextEncoder,
        chunk_ids: int = 2**16,
        bit_planes: bool = False,
    ) -> None:
        """Write each full text's token ids in ascending ``doc_id`` order. The folder must not contain a stream yet.

        Null texts are encoded as empty strings. Null doc ids sort first; rows with duplicate doc ids are all written,
        ordered by text hash. The texts are shuffled once and encoded by the task that writes them.
        """
        schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for chunk, (ids, chunk_docs) in enumerate(
                _iter_token_chunks(batches, encode, chunk_ids)
            ):
                planes = pack_planes(ids, bit_planes)
                row = (
                    partition_id,
                    chunk,
                    chunk * chunk_ids,
                    len(ids),
                    sum(map(len, planes)),
                    planes,
                    chunk_docs,
                )
                yield pa.record_batch([[value] for value in row], schema=schema)

        texts = documents.select(
            col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        sort_keys = ("doc_id", xxhash64("text"))
        chunks = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode_partition, _CHUNK_SCHEMA)
        )
        chunks.write.options(**_PARQUET_OPTIONS).parquet(self._chunks.path)

        stored_chunks = self._read_chunks().select(
            "*", col("_metadata.file_name").alias("file")
        )
        part_sizes = stored_chunks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
        part_start = F.sum("ids").over(
            Window.partitionBy(lit(0)).orderBy("part")
        ) - col("ids")
        # Small enough to broadcast: one row per write task.
        part_offsets = broadcast(
            part_sizes.select("part", part_start.alias("part_start"))
        )
        index = stored_chunks.join(part_offsets, "part").withColumn(
            "start", col("part_start") + col("offset")
        )
        index.select(*StructType.fromDDL(_INDEX_SCHEMA).names).orderBy(
            "start"
        ).write.parquet(self._index.path)

    def index(self) -> DataFrame:
        """Read the index, which has one row per chunk."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self._index.pattern)

    def read_documents(self) -> DataFrame:
        """Read each document's doc_id, stream offset ``start``, ``n_tokens`` and ``ids`` as little-endian uint32.

        Only documents that span a chunk boundary are shuffled for reassembly.
        """
        complete_docs, fragments = (
            self._read_pieces(whole_documents) for whole_documents in (True, False)
        )
        sorted_fragments = sort_array(collect_list(struct("chunk", "ids")))["ids"]
        merged_ids = aggregate(
            sorted_fragments, lit(b""), lambda acc, fragment: concat(acc, fragment)
        )
        reassembled_docs = fragments.groupBy(
            "part", "doc_id", "offset", "n_tokens"
        ).agg(merged_ids.alias("ids"))
        part_offsets = broadcast(
            self.index().where("chunk = 0").select("part", "start")
        )
        documents = (
            complete_docs.drop("chunk")
            .unionByName(reassembled_docs)
            .join(part_offsets, "part")
        )
        return documents.select(
            "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read tokens in ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only the overlapping chunks."""
        index_entries = self.index().where(
            (col("start") < stop) & (col("start") + col("n_ids") > start)
        )
        min_part, max_part = index_entries.agg(F.min("part"), F.max("part")).first()
        chunks = self._read_chunks().where(
            col("part").between(lit(min_part), lit(max_part))
        )

        @arrow_udf("binary")
        def unpack_udf(planes: pa.Array, n_ids: pa.Array) -> pa.Array:
            ids = map(unpack_planes, planes.to_pylist(), n_ids.to_pylist())
            return pa.array([chunk.tobytes() for chunk in ids], pa.binary())

        begin = greatest("start", lit(start))
        end = least(col("start") + col("n_ids"), lit(stop))
        byte_offset, byte_length = (
            (n * ID_TYPE.itemsize).cast("int")
            for n in (begin - col("start"), end - begin)
        )
        ids = substring(unpack_udf("planes", "n_ids"), byte_offset + 1, byte_length)
        matched_chunks = chunks.join(
            index_entries.select("part", "chunk", "start"), ["part", "chunk"]
        )
        return matched_chunks.select(begin.alias("start"), ids.alias("ids"))

    def _read_chunks(self) -> DataFrame:
        return self.spark.read.schema(_CHUNK_SCHEMA).parquet(self._chunks.pattern)

    def _read_pieces(self, whole_documents: bool) -> DataFrame:
        """Read single-chunk documents if ``whole_documents``, otherwise the fragments of multi-chunk documents."""
        schema = to_arrow_schema(StructType.fromDDL(_FRAGMENT_SCHEMA))

        def extract_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                ids = unpack_planes(row["planes"], row["n_ids"])
                fragments = []
                for doc in row["documents"]:
                    start = doc["offset"] - row["offset"]
                    fragment = ids[max(start, 0) : start + doc["n_tokens"]]
                    if (len(fragment) == doc["n_tokens"]) == whole_documents:
                        fragments.append(
                            {
                                "part": row["part"],
                                "chunk": row["chunk"],
                                **doc,
                                "ids": fragment.tobytes(),
                            }
                        )
                yield pa.RecordBatch.from_pylist(fragments, schema)

        return self._read_chunks().mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], encode: TextEncoder, chunk_ids: int
) -> Iterator[tuple[np.ndarray, list[dict]]]:
    """Yield a partition's token ids in chunks, each with metadata for the documents that overlap it."""
    buffer, documents, num_written, num_encoded = np.zeros(0, np.int32), [], 0, 0
    for batch in split_batches(batches):
        ids = encode(batch["text"])
        buffer = np.concatenate([buffer, ids.flatten().to_numpy()])
        for doc_id, n_tokens in zip(
            batch["doc_id"].to_pylist(), ids.value_lengths().to_pylist()
        ):
            documents.append(
                {"doc_id": doc_id, "offset": num_encoded, "n_tokens": n_tokens}
            )
            num_encoded += n_tokens
            while num_encoded - num_written > chunk_ids:
                num_written += chunk_ids
                yield buffer[:chunk_ids], [
                    doc for doc in documents if doc["offset"] < num_written
                ]
                buffer, documents = buffer[chunk_ids:], documents[-1:]
    if documents:
        yield buffer, documents
