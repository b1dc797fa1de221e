"""Exact top-k search by inner product, with one KD-tree per shard of the vectors."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from barloom.session import checkpoint_rows

# (score, -id), so that the better hit compares greater and ties go to the smaller id.
Hit = tuple[int, int]

_SENTINEL_HIT = (-math.inf, 0)
_INT64_LIMITS = np.iinfo(np.int64)
_HIT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as query_id, 1-based rank, vec_id and score.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and a query never matches the
    vector with its own id. Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping
    the greatest vector. Shorter vectors are zero-padded. Scores are clipped to the int64 range.

    A task searches one shard of about ``shard_rows`` vectors for one block of about ``block_rows`` queries. Each
    query first searches a single shard, then uses its kth score as a lower bound to prune the remaining shards.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors, queries = _prepare_vectors(vectors), _prepare_vectors(
        queries
    ).withColumnRenamed("vec_id", "query_id")
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    vectors = vectors.withColumn(
        "shard", _hash_partition_id(num_shards, "vec_id")
    ).withColumn("block", _explode_partition_ids(num_blocks))
    queries = queries.withColumn("block", _hash_partition_id(num_blocks, "query_id"))
    is_initial_shard = col("shard") == col("block") % num_shards

    def search(query_df: DataFrame, condition: Column) -> DataFrame:
        grouped = (
            query_df.withColumn("shard", _explode_partition_ids(num_shards))
            .where(condition)
            .groupBy("block", "shard")
        )
        cogrouped = grouped.cogroup(vectors.where(condition).groupBy("block", "shard"))
        schema = "query_id BIGINT, vec_id BIGINT, score BIGINT"
        return cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), schema
        )

    hit = struct("score", "vec_id")
    unbounded_df = queries.withColumn(
        "kth", lit(None).cast("STRUCT<score: BIGINT, vec_id: BIGINT>")
    )
    initial_hits_df = checkpoint_rows(
        _rank_hits(search(unbounded_df, is_initial_shard), k)
    )
    bounded_df = queries.join(
        initial_hits_df.where(col("rank") == k).select("query_id", hit.alias("kth")),
        "query_id",
        "left",
    )
    return _rank_hits(
        initial_hits_df.drop("rank").unionByName(search(bounded_df, ~is_initial_shard)),
        k,
    )


class KdTree:
    """KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = 128
    ) -> None:
        node_rows = [np.arange(len(ids))]
        self._children = {}
        self._leaves = {}
        lows = []
        highs = []
        # Appending to the list during iteration builds the tree breadth-first.
        for node, rows in enumerate(node_rows):
            node_points = points[rows]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            if len(rows) <= leaf_rows:
                self._leaves[node] = ids[rows], node_points
            else:
                sorted_rows = rows[
                    np.lexsort(
                        (
                            ids[rows],
                            node_points[:, np.argmax(highs[-1] - lows[-1])].astype(
                                np.int64
                            ),
                        )
                    )
                ]
                self._children[node] = len(node_rows), len(node_rows) + 1
                node_rows.extend(np.array_split(sorted_rows, 2))
        self._lows = np.array(lows)
        self._highs = np.array(highs)
        self._least_ids = [int(ids[rows].min()) for rows in node_rows]
        self.leaves_scanned = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        own_id: int | None = None,
        kth: Hit = _SENTINEL_HIT,
    ) -> list[Hit]:
        """Return the top ``k`` hits that beat ``kth``, using best-first branch-and-bound search."""
        # A node's scores are bounded above by the corner of its bounding box furthest along the query direction.
        corner_scores = self._highs @ np.maximum(query, 0) + self._lows @ np.minimum(
            query, 0
        )
        upper_bounds = _clip_to_int64(corner_scores).tolist()
        hits = []
        frontier = [(-upper_bounds[0], self._least_ids[0], 0)]
        while frontier:
            _, min_id, node = heapq.heappop(frontier)
            if (upper_bounds[node], -min_id) <= kth:
                break
            if node in self._children:
                for child in self._children[node]:
                    heapq.heappush(
                        frontier, (-upper_bounds[child], self._least_ids[child], child)
                    )
                continue
            self.leaves_scanned += 1
            ids, points = self._leaves[node]
            scores = _clip_to_int64(points @ query)
            for idx in (scores >= kth[0]).nonzero()[0].tolist():
                if (
                    ids[idx] != own_id
                    and (hit := (int(scores[idx]), -int(ids[idx]))) > kth
                ):
                    (heapq.heappush if len(hits) < k else heapq.heapreplace)(hits, hit)
                    kth = hits[0] if len(hits) == k else kth
        return hits


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (len(block) and len(shard)):
        return _HIT_SCHEMA.empty_table()
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        ),
    )
    queries, points = _pad_vectors(block["vector"], dim), _pad_vectors(
        shard["vector"], dim
    )
    if (
        np.abs(queries, dtype=float).max() * np.abs(points, dtype=float).max() * dim
        >= 2.0**62
    ):
        # Fall back to Python integers, which are slow but cannot overflow.
        queries, points = queries.astype(object), points.astype(object)
    tree = KdTree(shard["vec_id"].to_numpy(), points)
    hits = [
        {"query_id": query_id, "vec_id": -negated_id, "score": score}
        for query_id, query, kth in zip(
            block["query_id"].to_pylist(), queries, block["kth"].to_pylist()
        )
        for score, negated_id in tree.search(
            query, k, query_id, (kth["score"], -kth["vec_id"]) if kth else _SENTINEL_HIT
        )
    ]
    return pa.Table.from_pylist(hits, _HIT_SCHEMA)


def _pad_vectors(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    by_id = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return checkpoint_rows(
        by_id.agg(F.max(col("vector").cast("array<bigint>")).alias("vector"))
    )


def _hash_partition_id(num_partitions: int, key: str) -> Column:
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
