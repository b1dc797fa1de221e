"""Tests that check mix targets against exact fractions and Pareto sampling against its inclusion probabilities."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from barloom.llm.mixing import named_weights, plan_mix, materialize_mix
from barloom.llm.queries import source_mix
from tests.llm.support import (
    SCHEMAS,
    generate_text,
    sample,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import make_dataframe, records, rows


def compute_exact_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while capped := [
        source
        for source in weights
        if budget * weights[source] > 2 * sizes[source] * sum(weights.values())
    ]:
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(report: list[dict], docs: list[dict]) -> None:
    source_by_doc_id = {row["doc_id"]: row["source"] for row in docs}
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in docs
    )
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[source_by_doc_id[row["doc_id"]]].append(row)
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        group = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(float(target)))
            for row in group
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in group)
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1
            for row in group
            if row["size"]
        )
        assert (
            abs(sum(row["taken"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )


def test_each_source_is_within_half_a_document_of_target(spark, data_dir, tmp_path):
    report = source_mix(spark, data_dir)
    assert_meets_targets(records(report), sample(data_dir))
    assert rows(
        source_mix(spark, write_corpus(tmp_path, documents=sample(data_dir)[::-1]))
    ) == rows(report)


def test_handles_null_empty_and_skewed_sources_without_broadcast(
    spark, tmp_path, tiny_tasks
):
    sources = ["hot", "hot", "hot", None, "", "Z", "é", "￿", "😀"]
    docs = [
        dict(doc_id=n, text=generate_text(n, 1 + n % 40), source=sources[n % 9])
        for n in range(200)
    ]
    docs += [
        dict(doc_id=200, text=None, source="void"),
        dict(doc_id=201, text=" ", source="hot"),
    ]
    docs += [dict(doc_id=None, text=generate_text(0, 50_000), source="long"), docs[0]]
    assert_meets_targets(
        records(source_mix(spark, write_corpus(tmp_path, documents=docs))), docs
    )


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    preference = get(lit([1, 2, 5, 100]), (col("id") % 4).cast("int")).alias("liking")
    input_df = spark.range(8_000).select(
        col("id").alias("doc_id"), lit("a").alias("text"), preference
    )
    options = dict(total_share=1.45, size=lit(1), preference=col("liking"))
    plan = plan_mix(
        input_df.withColumn("source", lit("web")), named_weights({"web": 1}), **options
    )
    extra_copies = dict(rows(plan.groupBy("liking").agg(F.sum(col("copies") - 1))))
    assert sum(extra_copies.values()) == 3_600 and extra_copies[100] == 2_000
    assert [extra_copies[1], extra_copies[2], extra_copies[5]] == pytest.approx(
        [200, 400, 1_000], abs=50
    )


def test_mix_upsamples_rows_and_preserves_columns():
    input_rows = [
        (1, "a b", "en", "books"),
        (2, "c d e f", None, "spam"),
        (3, "", "en", "books"),
    ]
    input_df = with_conflicting_columns(
        make_dataframe(SCHEMAS["documents"], input_rows),
        "size",
        "copies",
        "level",
        "rank",
    )
    mixed_df = materialize_mix(
        plan_mix(input_df, named_weights({"books": 1}), total_share=5, max_copies=3)
    )
    assert rows(mixed_df, "doc_id", "copy", "target", "level") == [
        (1, copy, 6.0, "mine") for copy in range(3)
    ]
