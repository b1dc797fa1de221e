"""Test that skew-handling operators match plain window, join and search results and distribute the work."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, count, desc, lit, nullif, zeroifnull

from barloom.operators.components import find_connected_components
from barloom.operators.numbering import with_row_index
from barloom.operators.skew import (
    drop_matching,
    hot_keys,
    join_lookup,
    join_null_safe,
    join_salted,
    join_sparse,
    filter_by_keys,
    split_near,
)
from barloom.operators.versions import get_latest_per_key
from barloom.session import override_settings
from tests.support import parse_utc, make_dataframe, rows

POINT_SCHEMA = "key STRING, time TIMESTAMP, id INT, value INT"


def make_skewed_points():
    """Build rows for two small keys and one hot key with a burst, tied timestamps, nulls and an outlier date."""
    rng = random.Random(1)
    start = parse_utc("2024-01-01")
    offsets = (
        [rng.randrange(10**7) for _ in range(300)]
        + [rng.randrange(40) for _ in range(300)]
        + [10**11]
    )
    key_offsets = [("hot", offset) for offset in offsets] + [
        ("cold", 5),
        ("cold", 6),
        ("alone", 0),
    ]
    return [
        (key, start + timedelta(seconds=offset), index, rng.choice([None, *range(50)]))
        for index, (key, offset) in enumerate(key_offsets)
    ]


def test_latest_per_key_returns_entire_row_and_groups_null_keys():
    versions = make_dataframe(
        "key STRING, turn INT, value INT",
        [("a", 1, 5), ("a", 2, None), (None, None, 1), (None, 0, 2)],
    )
    assert rows(get_latest_per_key(versions, ["key"], ["turn"], seen=count("*"))) == [
        (None, 0, 2, 2),
        ("a", 2, None, 2),
    ]


def test_hot_keys_returns_none_below_threshold():
    assert hot_keys(make_dataframe(POINT_SCHEMA, make_skewed_points()), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_null_safe_join(tiny_tasks, how):
    left = make_dataframe(
        "key STRING, id INT",
        [(key, index) for index, key in enumerate(["hot", None, "lost"] * 20 + ["a"])],
    )
    right = make_dataframe(
        "key STRING, limit INT",
        [("hot", 30), ("hot", 9), (None, 12), ("a", 99), ("unused", 1)],
    )
    condition = col("id") < col("limit")
    assert rows(join_salted(left, right, ["key"], how, condition)) == rows(
        join_null_safe(left, right, ["key"], how, condition)
    )


def test_key_filters_do_not_duplicate_rows(both_paths):
    keys_df = make_dataframe(
        "key STRING", [("hot",), ("hot",), ("alone",), (None,), ("unused",)]
    )
    points = make_dataframe(POINT_SCHEMA, [*make_skewed_points(), (None, None, -1, 0)])
    matched_df = filter_by_keys(points, keys_df)
    assert Counter(key for key, in rows(matched_df, "key")) == {
        "hot": 601,
        "alone": 1,
        None: 1,
    }
    assert rows(drop_matching(points, keys_df), "key") == [("cold",), ("cold",)]


def test_lookup_is_broadcast_only_when_small(spark, tiny_tasks, capsys):
    points = make_dataframe(POINT_SCHEMA, make_skewed_points())
    for keys, is_small in ((["hot", "cold"], True), (["hot", "cold", "unused"], False)):
        with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            joined = join_lookup(
                points, make_dataframe("key STRING", [(key,) for key in keys]), ["key"]
            )
            joined.explain()
        assert (
            "SortMergeJoin" not in capsys.readouterr().out
        ) == is_small and joined.count() == 603


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_sparse_join_matches_null_safe_join(both_paths, how):
    large_df = make_dataframe(
        "key INT, value INT",
        [(None, 0), *((number % 20, number) for number in range(100))],
    )
    lookup_df = make_dataframe(
        "key INT, label STRING", [(None, "a"), (1, "b"), (1, "c"), (2, "d"), (99, "e")]
    )
    assert rows(join_sparse(large_df, lookup_df, ["key"], how)) == rows(
        join_null_safe(large_df, lookup_df, ["key"], how)
    )


def test_bloom_filter_splits_all_rows_without_false_negatives(spark):
    df = spark.range(50_000).select(nullif("id", lit(0)).alias("key"))
    batch = df.where(zeroifnull("key") % 10 == 0)
    candidates, unmatched = (
        set(rows(split_df)) for split_df in split_near(df, batch, ["key"])
    )
    assert set(rows(batch)) <= candidates and len(candidates) < 5_100
    assert candidates | unmatched == set(rows(df)) and not candidates & unmatched


def test_row_index_is_contiguous_across_range_partitions(spark):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_row_index(spark.range(1_000), [desc("id")], "place")
    assert rows(indexed_df) == [(number, 999 - number) for number in range(1_000)]


def test_connected_components_handle_long_chains_hubs_and_cycles(both_paths):
    chain = random.Random(2).sample(range(60), 60)
    hub_edges = [(190, spoke) for spoke in range(100, 140)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 140), 190]
    ]
    assert rows(find_connected_components(make_dataframe("a INT, b INT", edges))) == [
        *expected,
        (201, 200),
        (202, 200),
    ]
