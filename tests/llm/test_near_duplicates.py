"""Tests that check near-duplicate groups against brute force and MinHash estimates against Jaccard similarity."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from barloom.llm import near_duplicates
from barloom.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from barloom.llm.minhash import CirculantMinHash
from barloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from barloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_tables_equal, make_dataframe, rows


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the number of shingle sets that each search passes to the tiled comparison."""
    row_counts = []
    original_tile_links = near_duplicates._tile_links

    def tile_links_spy(tiles, similarity):
        row_counts.append(tiles.count())
        return original_tile_links(tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_tile_links", tile_links_spy)
    return row_counts


@pytest.mark.parametrize("shared", [200, 1_000, 1_700])
def test_minhash_estimates_jaccard_similarity(shared):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 2_000)
    num_exclusive = (2_000 - shared) // 2
    left, right = map(
        CirculantMinHash(bands=400, rows=5).signature,
        (hashes[num_exclusive:], hashes[:-num_exclusive]),
    )
    assert (left == right).mean() == pytest.approx(shared / 2_000, abs=0.04)


def test_report_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        near_duplicate_groups(spark, data_dir),
        run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, data_dir),
    )


def test_groups_clusters_chains_and_edge_cases_with_small_tiles_and_tasks(
    tmp_path, tiled_rows, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 60)
    cluster = [
        apply_random_edits(generate_text(0, 150), 1 + seed % 4, seed)
        for seed in range(200)
    ]
    chain = [
        make_numbered_words(1_000 + 6 * step, 1_100 + 6 * step) for step in range(20)
    ]
    # The first pair shares exactly 85 of 100 shingles; the second pair shares 84.
    borderline = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 89),
        make_numbered_words(200, 304),
        make_numbered_words(200, 288),
    ]
    short_texts = [
        "One",
        "a b c d",
        "A\tb c\nD",
        "a b c",
        "É b",
        "é b",
        "x x x x x",
        "x x x x x x x",
    ]
    texts = [
        *cluster,
        *chain,
        *borderline,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *cluster[:5],
    ]
    random.Random(0).shuffle(texts)
    groups = group_near_duplicates(
        documents(texts), SimilarityConfig(0.85), block_shingles=8_000
    )
    assert_tables_equal(
        groups,
        run_duckdb_query(
            NEAR_DUPLICATE_GROUPS_SQL,
            write_corpus(tmp_path, documents=enumerate(texts)),
        ),
    )
    assert tiled_rows[0] > 0


def test_heavy_duplication_and_shared_boilerplate_skip_tiling(tiled_rows):
    original = generate_text(1, 300)
    boilerplate = generate_text(2, 120)
    texts = [original] * 300 + [
        apply_random_edits(original, 2, seed) for seed in range(600)
    ]
    texts += [
        f"{boilerplate} {make_numbered_words(100 * n, 100 * n + 60)}"
        for n in range(600)
    ]
    groups = rows(group_near_duplicates(documents(texts)), "doc_id", "component_id")
    assert groups == [
        (doc_id, 0 if doc_id < 900 else doc_id) for doc_id in range(1_500)
    ]
    assert tiled_rows == [0]


def test_skewed_bucket_stays_evenly_partitioned(spark):
    sketches = spark.range(1, 801, numPartitions=8).selectExpr(
        "id AS doc_id", "array(0, id) AS buckets"
    )
    members = near_duplicates._find_shared_buckets(sketches)
    assert rows(members.groupBy(spark_partition_id()).count(), "count") == [(100,)] * 8


def test_many_variants_just_below_threshold_skip_tiling(tiled_rows):
    def make_variant(variant_id: int) -> str:
        edit_positions = {variant_id % 10 + offset for offset in (10, 40, 70, 100)}
        return " ".join(
            f"own{variant_id}" if position in edit_positions else f"w{position}"
            for position in range(150)
        )

    groups = group_near_duplicates(
        documents([make_numbered_words(0, 150), *map(make_variant, range(500))]),
        SimilarityConfig(0.85),
    )
    assert groups.where("kept").count() == 501 and tiled_rows == [0]


def test_keeps_one_row_per_group_without_broadcast(tiny_tasks):
    long_text = generate_text(3, 100_000)
    input_rows = [
        (9, long_text),
        (4, apply_random_edits(long_text, 50, 0)),
        (5, "a b"),
        (5, "a b"),
        (5, "other"),
        (6, "A B"),
        (None, "a b"),
    ]
    input_df = with_conflicting_columns(
        make_dataframe(
            "doc_id BIGINT, text STRING", [*input_rows, (7, None), (8, None)]
        ),
        "kept",
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [
        (None, "a b"),
        (4, apply_random_edits(long_text, 50, 0)),
        (5, "a b"),
        (5, "other"),
        (7, None),
        (8, None),
    ]
    assert rows(deduplicated_df, "doc_id", "text") == expected


def test_shuffles_only_candidate_texts_when_ids_exceed_broadcast_threshold(
    shuffled_texts,
):
    texts = [make_numbered_words(100 * n, 100 * n + 100) for n in range(60)]
    deduplicated_df = drop_near_duplicates(
        documents([*texts, *(f"{text} more" for text in texts[:3])])
    )
    assert rows(deduplicated_df, "doc_id") == [(n,) for n in range(60)]
    assert shuffled_texts == [6, 3]
