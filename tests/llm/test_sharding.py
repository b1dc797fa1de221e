"""Tests for jump consistent hashing against the published algorithm, and for slot assignment within shards."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, greatest, lit

from barloom.llm.queries import shard_assignments
from barloom.llm.sharding import assign_shards, jump_hash, rows_to_move
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_dataframe, records, rows


def reference_jump_hash(key: int, shards: int) -> int:
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 24, 1_000, 2**31 - 1])
def test_jump_hash_matches_reference(shards):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    hashed_df = make_dataframe("key BIGINT", zip(keys)).select(
        "key", jump_hash(col("key"), shards).alias("shard")
    )
    assert rows(hashed_df) == sorted(
        (key, reference_jump_hash(key, shards)) for key in keys
    )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    moved_rows = rows(
        rows_to_move(spark.range(25_000).toDF("doc_id"), 24, 25), "new_shard"
    )
    assert set(moved_rows) == {(24,)}
    assert 900 < len(moved_rows) < 1_100


def test_slots_are_contiguous_under_skew_and_independent_of_partitioning(spark):
    hosts_df = spark.range(3_000).select(
        col("id").alias("doc_id"), greatest("id", lit(1_000)).alias("host")
    )
    sharded_df = assign_shards(hosts_df, 5, key="host")
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert len(set(rows(sharded_df.where("host = 1000"), "shard"))) == 1
    assert rows(assign_shards(hosts_df.repartition(7), 5, key="host")) == rows(
        sharded_df
    )


def test_assigns_slots_to_null_and_duplicate_ids_and_preserves_other_columns():
    input_df = with_conflicting_columns(
        make_dataframe("doc_id BIGINT", zip([None, None, 7, 7, 7, 8])),
        "slot",
        "first_slot",
    )
    sharded_df = assign_shards(input_df, 3)
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert sharded_df.columns == [*input_df.columns, "shard"]
    assert rows(sharded_df, "cell", "first_slot") == [("mine", "mine")] * 6


def test_report_computes_byte_sizes_without_python_udfs(spark, tmp_path):
    report = shard_assignments(
        spark, write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
    )
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert rows(report, "doc_id", "size", "text_crc32") == [
        (i, len(b) + 8, zlib.crc32(b)) for i, b in enumerate(encoded_texts)
    ]
    assert all(
        row["grown_shard"] in (row["shard"], 24) and row["law"] == "key"
        for row in records(report)
    )
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(report))
