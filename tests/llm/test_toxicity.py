"""Tests for positive-unlabelled (PU) learning, evaluated by held-out accuracy. The insults are synthetic."""

import random
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from barloom.llm import toxicity
from barloom.llm.queries import read_table, toxicity_scores
from barloom.llm.toxicity import (
    SparseMatrix,
    fit_non_negative_risk,
    train,
    train_from_labels,
)
from barloom.operators.skew import BROADCAST_ROWS_SETTING
from barloom.session import override_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    generate_text,
    sample,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_dataframe, records, rows


def make_toxic_text(seed: int, n_words: int, endings=("a", "ish", "o", "ster")) -> str:
    rng = random.Random(seed)
    insults = [
        rng.choice(["grumbl", "Zwäck"]) + rng.choice(endings)
        for _ in range(2 + n_words // 50)
    ]
    return f"{generate_text(seed, n_words)} {', '.join(insults)}!"


def test_detects_unlabelled_toxic_texts_from_few_positives():
    texts = [
        (
            make_toxic_text(n, 20 + n % 200)
            if n % 8 == 0
            else generate_text(n, 20 + n % 200)
        )
        for n in range(1_200)
    ]
    model = train(
        documents(texts[::16]),
        documents(texts),
        prior=1 / 8,
        max_positives=60,
        bag_rows=500,
    )
    toxic = [
        make_toxic_text(n, n_words, endings=["ton"])
        for n, n_words in enumerate([3, 100, 60_000], 5_000)
    ]
    clean = [
        *(
            generate_text(n, n_words)
            for n, n_words in enumerate([3, 100, 60_000], 6_000)
        ),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = model.score(
        with_conflicting_columns(
            documents([*texts, *toxic, *clean]), "score", "predicted"
        )
    )
    expected = (
        [n % 8 == 0 for n in range(1_200)] + [True] * len(toxic) + [False] * len(clean)
    )
    assert rows(scored_df, "doc_id", "predicted") == list(enumerate(expected))


@pytest.mark.parametrize(
    "copies, ending",
    [(25, ""), (600, ""), (600, " post{}")],
    ids=["2%", "third", "near third"],
)
def test_duplicated_toxic_text_is_still_flagged(copies, ending):
    texts = [
        make_toxic_text(n, 60) if n % 8 == 0 else generate_text(n, 60)
        for n in range(1_200)
    ]
    texts[:64:8] = [
        f"{generate_text(n, 60)} vlork, vlork, vlork!" for n in range(0, 64, 8)
    ]
    corpus = documents([*texts, *(texts[0] + ending.format(n) for n in range(copies))])
    model = train_from_labels(
        corpus,
        make_dataframe(SCHEMAS["labels"], [(n, int(n % 8 == 0)) for n in range(1_000)]),
    )
    expected = [n % 8 == 0 for n in range(1_200)] + [True] * copies
    assert rows(model.score(corpus), "doc_id", "predicted") == list(enumerate(expected))


def test_labelled_duplicates_do_not_change_model():
    def fit_parameters(seeds: list[int]) -> tuple:
        corpus = documents(
            [
                make_toxic_text(n, 60) if n % 8 == 0 else generate_text(n, 60)
                for n in seeds
            ]
        )
        model = train_from_labels(
            corpus,
            make_dataframe(
                SCHEMAS["labels"], enumerate(int(n % 8 == 0) for n in seeds)
            ),
        )
        return model.features.tolist(), model.weights.tolist(), model.bias

    assert fit_parameters([*range(400), *[0] * 200]) == fit_parameters([*range(400)])


def test_shuffle_join_matches_broadcast_and_shuffles_only_positives_and_duplicates(
    spark, shuffled_texts
):
    seeds = [*range(400), 1, 2, 3]
    corpus = documents(
        [make_toxic_text(n, 60) if n % 8 == 0 else generate_text(n, 60) for n in seeds]
    )
    labels = make_dataframe(
        SCHEMAS["labels"], enumerate(int(n % 8 == 0) for n in seeds)
    )
    model = train_from_labels(corpus, labels)
    # Duplicates are joined twice: once to exclude them and once to keep one row per text.
    assert sorted(shuffled_texts) == [6, 6, 50]
    with override_settings(spark, {BROADCAST_ROWS_SETTING: "100000"}):
        expected = train_from_labels(corpus, labels)
    assert len(model.features) and model.features.tolist() == expected.features.tolist()
    assert (model.weights.tolist(), model.bias) == (
        expected.weights.tolist(),
        expected.bias,
    )


def test_aggregation_skips_features_not_shared_by_positives_and_groups_phrases_once(
    monkeypatch,
):
    rng = random.Random(0)
    noise = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(40))
        for _ in range(100)
    ]
    corpus = documents([text + " vlork" * 3 * (n < 10) for n, text in enumerate(noise)])
    group_counts = {"feature": [], "phrase": []}
    original_group_by = type(corpus).groupBy

    def spy_group_by(df, *keys):
        for key in group_counts.keys() & map(str, keys):
            group_counts[key].append(df.select(key).distinct().count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(corpus), "groupBy", spy_group_by)
    model = train_from_labels(
        corpus,
        make_dataframe(SCHEMAS["labels"], [(n, int(n < 10)) for n in range(100)]),
    )
    n_positive_features, n_corpus_features = group_counts["feature"]
    assert 0 < len(model.features) <= n_corpus_features < n_positive_features / 10
    assert sum(group_counts["phrase"]) < 1.1 * max(group_counts["phrase"])


def test_only_labelled_duplicates_exclude_text_from_class_prior(
    monkeypatch, both_paths
):
    toxic = make_toxic_text(0, 200)
    clean = generate_text(1, 200)
    texts = [
        (0, toxic),
        (0, toxic),
        (1, clean),
        (2, f"{clean} too"),
        (3, None),
        (4, ""),
        (4, generate_text(2, 200)),
    ]
    texts += [
        (None, generate_text(3, 200)),
        *((n, f"{toxic} post{n}") for n in range(5, 50)),
    ]
    labels = [(0, 1), (0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, None), (None, 1)]
    monkeypatch.setattr(
        toxicity,
        "_train",
        lambda positives, _, prior: (rows(positives.hash_sample(9)), prior),
    )
    training_inputs = train_from_labels(
        make_dataframe("doc_id BIGINT, text STRING", texts),
        make_dataframe(SCHEMAS["labels"], labels),
    )
    assert training_inputs == ([(toxic,)], 1 / 4)


def test_feature_selection_prefers_rare_insult_over_common_words():
    texts = [generate_text(n, 200) + " qz" * 4 * (n < 6) for n in range(400)]
    model = train(documents(texts[:50]), documents(texts), prior=1 / 8, max_features=1)
    (_, toxic_score), (_, clean_score) = rows(
        model.score(documents(["qz qz", "other words"])), "doc_id", "score"
    )
    assert len(model.features) == 1 and toxic_score > 0.5 > clean_score


def test_all_discriminative_features_are_selected():
    insults = [f"{n:04}x" for n in range(3_000)]
    toxic = [" ".join(random.Random(n).sample(insults, len(insults))) for n in range(8)]
    model = train(
        documents(toxic),
        documents([*toxic, *(generate_text(n, 60) for n in range(92))]),
        prior=0.08,
    )
    assert len(model.features) >= 3 * len(insults)


def test_high_support_insult_is_selected_despite_unlabelled_paraphrases():
    texts = [generate_text(n, 60) + " qz" * 4 * (n < 200) for n in range(600)]
    model = train(documents(texts[:50]), documents(texts), prior=0.1)
    baseline_model = train(
        documents(texts[:50]),
        documents([*texts[:50], *texts[200:]]),
        prior=0.1,
        max_features=1,
    )
    assert baseline_model.features[0] in model.features


def test_high_capacity_model_does_not_overfit_positives():
    # Each text has a unique feature, and toxic texts also share the last feature. Half of the toxic texts are labelled.
    def build_matrix(doc_ids: range) -> SparseMatrix:
        coordinates = [
            (row, column)
            for row, doc_id in enumerate(doc_ids)
            for column in ([doc_id, 200] if doc_id < 40 else [doc_id])
        ]
        return SparseMatrix(
            *np.array(coordinates).T, np.ones(len(coordinates)), (len(doc_ids), 201)
        )

    coefficients = fit_non_negative_risk(
        build_matrix(range(20)), build_matrix(range(200)), prior=0.2
    )
    assert (
        build_matrix(range(200)).times(coefficients[:-1]) + coefficients[-1] > 0
    ).tolist() == [True] * 40 + [False] * 160


def test_held_out_precision_and_recall(spark, data_dir):
    corpus_dir = str(Path(data_dir).with_name("sf0.1"))
    predictions = dict(
        rows(
            toxicity_scores(spark, corpus_dir).where("held_out"), "doc_id", "predicted"
        )
    )
    confusion_matrix = Counter(
        (row["toxic"], predictions.get(row["doc_id"]))
        for row in sample(corpus_dir, "labels")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_model_trained_on_about_fifty_positives_generalises_to_another_corpus(
    spark, data_dir
):
    tables = ("documents", "labels")
    train_docs, train_labels = (read_table(spark, data_dir, name) for name in tables)
    eval_docs, eval_labels = (
        read_table(spark, Path(data_dir).with_name("sf0.1"), name) for name in tables
    )
    scored_df = train_from_labels(train_docs, train_labels).score(
        eval_docs.join(train_docs, "text", "anti").join(eval_labels, "doc_id")
    )
    confusion_matrix = Counter(rows(scored_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1]
        >= 0.65 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_scores_are_independent_of_held_out_labels_metadata_and_row_order(
    spark, data_dir, tmp_path
):
    report = {row["doc_id"]: row for row in records(toxicity_scores(spark, data_dir))}
    labels = sample(data_dir, "labels")
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if report[row["doc_id"]]["held_out"] else row
        for row in labels
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None} for row in sample(data_dir)[::-1]
    ]
    rescored_df = toxicity_scores(
        spark,
        write_corpus(tmp_path, documents=docs_without_metadata, labels=flipped_labels),
    )
    assert {row["doc_id"]: row for row in records(rescored_df)} == report


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (None, 1)], [(4, 1), (4, 0), (5, 0), (99, 1)]]
)
def test_scores_are_zero_without_usable_training_data(labels):
    model = train_from_labels(
        documents(EDGE_CASE_TEXTS), make_dataframe(SCHEMAS["labels"], labels)
    )
    assert rows(model.score(documents(EDGE_CASE_TEXTS)), "score", "predicted") == [
        (0.0, 0)
    ] * len(EDGE_CASE_TEXTS)
