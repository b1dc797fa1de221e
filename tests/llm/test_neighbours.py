"""Tests that check KD-tree search against brute force."""

import math

import numpy as np
import pytest

from barloom.llm.definitions import NEAREST_EMBEDDINGS_SQL
from barloom.llm.neighbours import KdTree, top_k
from barloom.llm.queries import nearest_embeddings
from tests.llm.support import run_duckdb_query, with_conflicting_columns, write_corpus
from tests.support import assert_tables_equal, make_dataframe, rows

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_knn(queries: dict, vectors: dict, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        neighbours += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def test_report_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        nearest_embeddings(spark, data_dir),
        run_duckdb_query(NEAREST_EMBEDDINGS_SQL, data_dir),
    )


@pytest.mark.parametrize("shard_rows", [3, 400])
def test_handles_ties_and_duplicate_vectors_across_shards_and_blocks(shard_rows):
    points = np.random.default_rng(0).integers(-2, 3, (3 * max(shard_rows, 20), 4))
    points[::3] = 2
    vectors = dict(enumerate(points.tolist(), -20))
    queries = dict(list(vectors.items())[:40:2])
    result_df = top_k(
        make_dataframe(VECTOR_SCHEMA, queries.items()),
        make_dataframe(VECTOR_SCHEMA, vectors.items()),
        7,
        shard_rows,
        block_rows=8,
    )
    assert rows(result_df) == brute_force_knn(queries, vectors, 7)


def test_bounding_boxes_and_kth_score_prune_most_leaves():
    points = np.random.default_rng(1).integers(-1_000, 1_000, (20_000, 3))
    tree = KdTree(np.arange(len(points)), points, leaf_rows=32)
    query = np.array([3, -5, 2])
    hits = sorted(tree.search(query, 5), reverse=True)
    assert (
        hits
        == sorted(
            zip((points @ query).tolist(), range(0, -len(points), -1)), reverse=True
        )[:5]
    )
    assert (baseline_leaves := tree.leaves_scanned) < 15
    assert tree.search(query, 5, kth=hits[1]) == hits[:1]
    assert tree.leaves_scanned - baseline_leaves < baseline_leaves


def test_identical_vectors_do_not_require_full_scan():
    tree = KdTree(np.arange(5_000)[::-1], np.ones((5_000, 8), np.int64))
    assert sorted(tree.search(np.ones(8, np.int64), 2, own_id=0)) == [(8, -2), (8, -1)]
    assert tree.leaves_scanned == 1


def test_excludes_invalid_embeddings(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [None, 1.0]),
        (2, [math.nan, 1.0]),
        (3, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    corpus_dir = write_corpus(
        tmp_path, embeddings=[(0, [1.0, -0.001]), (1, [0.5, 1.0]), *invalid_rows]
    )
    assert rows(nearest_embeddings(spark, corpus_dir)) == [(0, 1, 1, 256 * 128 - 256)]


def test_handles_ragged_vectors_duplicate_ids_and_overflow():
    input_rows = [
        (1, [2**40, 1]),
        (2, [2**20]),
        (2, [2**20]),
        (2, [3]),
        (3, []),
        (4, [2**40, 0, 5]),
        (5, [2**22, 1]),
    ]
    vectors = with_conflicting_columns(
        make_dataframe(VECTOR_SCHEMA, input_rows), "score", "shard", "query_id"
    )
    expected = [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 5, 2**62 + 1),
        (1, 3, 2, 2**60),
        (1, 4, 3, 0),
    ]
    assert rows(top_k(vectors.where("vec_id = 1"), vectors)) == expected
