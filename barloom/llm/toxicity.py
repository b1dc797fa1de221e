"""Toxicity classifier trained with positive-unlabelled (PU) learning, so no negative examples are needed.

The risk estimator is that of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
The negative-class risk is the unlabelled risk minus the prior-weighted contribution of the positives, clamped at
zero. Features are whole words and their stems, so the model generalises to inflections absent from the positives.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    xxhash64,
)

from barloom.llm.columns import deterministic_sum, sanitized_text
from barloom.llm.slabs import (
    TextSplitter,
    TextSegments,
    byte_mask,
    split_batches,
    lengths_to_offsets,
    utf8_buffers,
    with_text_metrics,
)
from barloom.operators.skew import join_lookup, join_sparse, split_near
from barloom.session import checkpoint_rows

THRESHOLD = 0.5

_WORD_SPLITTER = TextSplitter.of_words(
    byte_mask([*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)])
)
_STEM_BYTES = np.arange(3, 9)
_STEM_MASKS = np.array([256 ** int(length) - 1 for length in _STEM_BYTES], np.uint64)
_NO_FEATURE = 0
# Added to each text's word count so that a single word cannot dominate the score of a very short text.
_LENGTH_SMOOTHING = 100

_MAX_POSITIVES = 20_000
_BAG_ROWS = 100_000

_MIN_POSITIVES = 2
# Purity is a feature's estimated precision, rescaled so that the prior is 0 and perfect precision is 1. Evidence is
# its log-likelihood ratio against chance. The thresholds are low enough to select a stem seen in three positives.
_MIN_PURITY = 0.3
_MIN_EVIDENCE = 3.0
# Paraphrases of a toxic text lower the purity of its words, so a feature is also selected if it meets both of
# these lift and evidence thresholds.
_STRONG_LIFT = 2.0
_STRONG_EVIDENCE = 15.0

# Sketches use one-permutation MinHash: the minimum shingle hash in each bin.
_SHINGLE_WORDS = 3
_SKETCH_BINS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Fractions of its sketch that a near-duplicate must share with lower-digest texts: in total, and with a single one.
_MIN_TOTAL_OVERLAP = 0.75
_MIN_PAIRWISE_OVERLAP = 0.5

_STEPS = 300
_LEARNING_RATE = 0.1
_SHRINKAGE = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: one weight for each of ``features``, and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a document-level ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

        Null and empty texts score the same as any text with no known features. Does not shuffle.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                _sigmoid(
                    _vectorize_words(_tokenize(texts), pd.Index(self.features)).times(
                        self.weights
                    )
                    + self.bias
                )
            ]

        scored = with_text_metrics(documents, "score DOUBLE", score_batch)
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def train_from_labels(
    documents: DataFrame, labels: DataFrame, **limits: int
) -> ToxicityModel:
    """Train with all ``documents`` as the unlabelled set, and those marked 1 in ``labels`` (doc_id, toxic) as positives.

    Labels of 0 are used only to estimate the class prior, after exact and near-duplicate removal. Null labels and
    ids are ignored, and a text with several labels is toxic if any is 1. Labels are joined to text digests, so the
    join never shuffles the texts, regardless of the number of labels.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max((col("toxic").cast("int") == 1).cast("int")).alias("toxic")
    )
    digests = documents.select("doc_id", xxhash64(sanitized_text()).alias("digest"))
    digest_labels = (
        join_lookup(digests, doc_labels, ["doc_id"])
        .groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
    )
    corpus = _Corpus.of(documents, digest_labels)
    labelled = corpus.where("toxic IS NOT NULL")
    prior = _drop_near_duplicates(labelled).agg(avg("toxic")).first()[0] or 0.0
    return _train(labelled.where("toxic = 1"), corpus, prior, **limits)


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = _MAX_POSITIVES,
    max_features: int | None = None,
    bag_rows: int = _BAG_ROWS,
) -> ToxicityModel:
    """Train on ``positives`` and ``unlabelled`` texts, where ``prior`` is the toxic fraction of the unlabelled set.

    At most ``max_positives`` distinct positives are sampled by hash. The unlabelled rows are partitioned into bags
    of about ``bag_rows``; a task fits one classifier per bag, and their weights are averaged. Without usable
    training data (for example, no positives), every text scores 0.

    Exact and near-duplicates are removed before feature selection and fitting, so repeating a text cannot make its
    words look non-toxic. ``prior`` refers to the deduplicated texts.

    Every word and stem in at least two positives is a candidate feature, and all that indicate toxicity are
    selected. Set ``max_features`` to cap the model size, keeping the features with the strongest evidence.
    """
    positive_corpus = _Corpus.of(checkpoint_rows(positives.select("text")))
    return _train(
        positive_corpus,
        _Corpus.of(unlabelled),
        prior,
        max_positives,
        max_features,
        bag_rows,
    )


def _train(
    positives: _Corpus,
    unlabelled: _Corpus,
    prior: float,
    max_positives: int = _MAX_POSITIVES,
    max_features: int | None = None,
    bag_rows: int = _BAG_ROWS,
) -> ToxicityModel:
    texts = unlabelled.originals()
    positive_sample = positives.hash_sample(max_positives)
    text_count = texts.count()
    features = _select_features(positive_sample, texts, text_count, prior, max_features)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), -math.inf)

    # Safe to collect: at most max_positives rows, with entries for the selected features only.
    positive_matrix = _as_matrix(
        _vectorize_texts(positive_sample, features).toArrow(), len(features)
    )
    broadcast_positives = texts.sparkSession.sparkContext.broadcast(positive_matrix)

    def fit_bag(bag: pa.Table) -> pa.Table:
        params = fit_non_negative_risk(
            broadcast_positives.value, _as_matrix(bag, len(features)), prior
        )
        return pa.table({"place": np.arange(len(params)), "weight": params})

    bags = _vectorize_texts(texts, features).groupBy(
        pmod("digest", lit(math.ceil(text_count / bag_rows)))
    )
    mean_weight = (deterministic_sum(col("weight")) / count("*")).alias("weight")
    averaged = (
        bags.applyInArrow(fit_bag, "place BIGINT, weight DOUBLE")
        .groupBy("place")
        .agg(mean_weight)
        .toArrow()
    )
    weights = averaged.sort_by("place")["weight"].to_numpy()
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_non_negative_risk(
    positives: SparseMatrix, unlabelled: SparseMatrix, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam, and return the weights followed by the bias.

    The sigmoid loss is ``score`` for a negative example and ``1 - score`` for a positive one. With mean scores P
    and U for the positive and unlabelled samples, the risk is ``prior * (1 - P) + max(0, U - prior * P)``.
    """
    params = np.zeros(positives.shape[1] + 1)
    params[-1] = math.log(prior / (1 - prior))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)

    def compute_mean_and_gradient(texts: SparseMatrix) -> tuple[float, np.ndarray]:
        """Return the mean score of ``texts`` and its gradient."""
        scores = _sigmoid(texts.times(params[:-1]) + params[-1])
        logit_grads = scores * (1 - scores) / len(scores)
        return scores.mean(), np.append(
            texts.transposed_times(logit_grads), logit_grads.sum()
        )

    for step in range(1, _STEPS + 1):
        (p_mean, p_grad), (u_mean, u_grad) = compute_mean_and_gradient(
            positives
        ), compute_mean_and_gradient(unlabelled)
        non_toxic_risk = u_mean - prior * p_mean
        non_toxic_grad = u_grad - prior * p_grad
        # A risk below zero indicates overfitting, so take a gradient ascent step on that term instead.
        grad = (
            non_toxic_grad - prior * p_grad if non_toxic_risk >= 0 else -non_toxic_grad
        )
        grad[:-1] += _SHRINKAGE * prior / positives.shape[0]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        # Keep weights non-negative: every feature indicates toxicity, and padding a text must not evade detection.
        params[:-1] = params[:-1].clip(min=0)
    return params


@dataclass(frozen=True)
class _Corpus:
    """``texts`` with their digests, plus MinHash ``sketches`` of the distinct texts, used to filter them in place.

    ``origins`` maps each shingle (``phrase``) found in multiple sketches to their lowest digest (``origin``).
    """

    texts: DataFrame
    sketches: DataFrame
    origins: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, labels: DataFrame | None = None) -> _Corpus:
        """Build a corpus. Optional ``labels``, one row per digest, are joined without reshuffling the sketches."""
        texts = documents.select(sanitized_text().alias("text")).withColumn(
            "digest", xxhash64("text")
        )
        sketched = with_text_metrics(texts, "sketch ARRAY<BIGINT>", _compute_sketches)
        distinct = sketched.groupBy("digest").agg(
            F.min("sketch").alias("sketch"), count("*").alias("rows")
        )
        sketches = checkpoint_rows(
            distinct if labels is None else distinct.join(labels, "digest", "left")
        )
        return cls(texts, sketches, _find_shingle_origins(_explode_shingles(sketches)))

    def where(self, condition: str) -> _Corpus:
        """Filter the sketches by a label ``condition``. Only shingles shared before filtering can still be shared."""
        sketches = self.sketches.where(condition)
        shared_shingles, _ = split_near(
            _explode_shingles(sketches), self.origins, ["phrase"]
        )
        return _Corpus(self.texts, sketches, _find_shingle_origins(shared_shingles))

    def originals(self) -> DataFrame:
        """Return each distinct ``text``, excluding near-duplicates. Texts with no duplicates are not shuffled."""
        duplicates = _find_duplicates(self)
        unique_texts = join_sparse(
            self.texts, duplicates.select("digest"), ["digest"], "anti"
        )
        return unique_texts.select("text").unionByName(
            self._once(duplicates.where("NOT near").select("digest"))
        )

    def hash_sample(self, size: int) -> DataFrame:
        """Return the ``size`` sketched texts with the lowest digests, excluding near-duplicates."""
        return self._once(
            checkpoint_rows(
                _drop_near_duplicates(self)
                .select("digest")
                .orderBy("digest")
                .limit(size)
            )
        )

    def _once(self, digests: DataFrame) -> DataFrame:
        return checkpoint_rows(
            join_sparse(self.texts, digests, ["digest"], "semi")
            .select("text")
            .distinct()
        )


def _explode_shingles(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "digest", F.size("sketch").alias("size"), explode("sketch").alias("phrase")
    )


def _find_shingle_origins(shingles: DataFrame) -> DataFrame:
    origins = shingles.groupBy("phrase").agg(
        F.min("digest").alias("origin"), count("*").alias("texts")
    )
    return checkpoint_rows(origins.where("texts > 1").drop("texts"))


def _find_duplicate_candidates(corpus: _Corpus) -> DataFrame:
    """Return sketches that may share enough shingles to be near-duplicates. Most share only a few common ones."""
    shared_shingles, _ = split_near(
        _explode_shingles(corpus.sketches), corpus.origins, ["phrase"]
    )
    candidates = (
        shared_shingles.groupBy("digest", "size")
        .count()
        .where(col("count") >= _MIN_TOTAL_OVERLAP * col("size"))
    )
    return checkpoint_rows(
        join_sparse(
            corpus.sketches,
            checkpoint_rows(candidates.select("digest")),
            ["digest"],
            "semi",
        )
    )


def _drop_near_duplicates(corpus: _Corpus) -> DataFrame:
    return corpus.sketches.join(
        _find_duplicates(corpus).where("near"), "digest", "left_anti"
    )


def _find_duplicates(corpus: _Corpus) -> DataFrame:
    """Return the ``digest`` of each text that has exact duplicates or is a ``near`` duplicate of a lower-digest text."""
    with_origins = join_lookup(
        _explode_shingles(_find_duplicate_candidates(corpus)),
        corpus.origins,
        ["phrase"],
    )
    pair_overlaps = (
        with_origins.where("origin != digest").groupBy("digest", "origin").count()
    )
    overlaps = pair_overlaps.groupBy("digest").agg(
        F.sum("count").alias("to_all"), F.max("count").alias("to_one")
    )
    sketch_stats = corpus.sketches.select(
        "digest", "rows", F.size("sketch").alias("size")
    ).join(overlaps, "digest", "left")
    size = col("size")
    is_near_duplicate = (col("to_all") >= _MIN_TOTAL_OVERLAP * size) & (
        col("to_one") >= _MIN_PAIRWISE_OVERLAP * size
    )
    flagged = sketch_stats.withColumn("near", coalesce(is_near_duplicate, lit(False)))
    return checkpoint_rows(flagged.where("near OR rows > 1").select("digest", "near"))


def _compute_sketches(texts: pa.Array) -> list[pa.Array]:
    """Compute a MinHash sketch of each text's word shingles. Similar texts share most sketch values."""
    words = _tokenize(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    word_hashes = words.hashes()[words.codes]
    shingles = word_hashes * _HASH_MULTIPLIER
    for offset in range(1, _SHINGLE_WORDS):
        shingles[:-offset] += word_hashes[offset:] * (
            text_indices[:-offset] == text_indices[offset:]
        )
        shingles *= _HASH_MULTIPLIER
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full((len(texts), _SKETCH_BINS), sentinel, np.uint64)
    np.minimum.at(
        min_hashes.ravel(),
        text_indices * _SKETCH_BINS + shingles.view(np.int64) % _SKETCH_BINS,
        shingles,
    )
    is_filled = min_hashes != sentinel
    return [
        pa.ListArray.from_arrays(
            lengths_to_offsets(is_filled.sum(axis=1)),
            min_hashes[is_filled].view(np.int64),
        )
    ]


def _select_features(
    positives: DataFrame,
    texts: DataFrame,
    text_count: int,
    prior: float,
    limit: int | None,
) -> np.ndarray:
    """Select features that are far more frequent in ``positives`` than in all ``texts``, strongest evidence first."""
    positive_count = positives.count()
    if not (positive_count and text_count and 0 < prior < 1):
        return np.zeros(0, np.int64)
    candidates = checkpoint_rows(
        _document_frequencies(positives).where(col("texts") >= _MIN_POSITIVES)
    )
    counts = candidates.withColumnRenamed("texts", "seen").join(
        _document_frequencies(texts, candidates), "feature", "left"
    )

    observed = col("seen")
    expected = (coalesce("texts", lit(0)) + 1) * positive_count / text_count
    lift = observed / expected
    evidence = observed * log(lift) - (observed - expected)
    is_pure = ((lift - 1) * prior / (1 - prior) >= _MIN_PURITY) & (
        evidence >= _MIN_EVIDENCE
    )
    is_strong = (lift >= _STRONG_LIFT) & (evidence >= _STRONG_EVIDENCE)
    # Checkpoint first: a global sort reads its input twice, once to sample the range partition bounds.
    ranked = (
        checkpoint_rows(counts.where(is_pure | is_strong))
        .orderBy(evidence.desc(), "feature")
        .select("feature")
    )
    return (
        (ranked if limit is None else ranked.limit(limit))
        .toArrow()["feature"]
        .to_numpy()
    )


def _document_frequencies(
    texts: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Count the ``texts`` containing each ``feature``, pruning nearly all outside ``candidates`` before the shuffle."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _tokenize(batch["text"])
            word_features = _word_features(words)
            vocabulary = pd.Index(
                pd.unique(word_features[word_features != _NO_FEATURE])
            )
            yield pa.record_batch(
                {
                    "feature": vocabulary,
                    "texts": np.bincount(_vectorize_words(words, vocabulary).columns),
                }
            )

    partial_counts = texts.mapInArrow(count_features, "feature BIGINT, texts BIGINT")
    if candidates is not None:
        partial_counts, _ = split_near(partial_counts, candidates, ["feature"])
    return partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts"))


def _vectorize_texts(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Return the ``digest`` and sparse feature vector of each of the already deduplicated ``texts``."""

    def vectorize_batch(batch: pa.Array) -> list[pa.Array]:
        matrix = _vectorize_words(_tokenize(batch), pd.Index(features))
        offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=len(batch)))
        return [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (matrix.columns, matrix.values)
        ]

    vectors = with_text_metrics(
        texts, "columns ARRAY<BIGINT>, values ARRAY<DOUBLE>", vectorize_batch
    )
    return vectors.select(xxhash64("text").alias("digest"), "columns", "values")


def _as_matrix(vectors: pa.Table, width: int) -> SparseMatrix:
    """Build a sparse matrix with rows sorted by digest, so that the fit does not depend on input order."""
    sorted_vectors = vectors.sort_by("digest")
    columns, values = (
        sorted_vectors[name].combine_chunks() for name in ("columns", "values")
    )
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), (len(sorted_vectors), width)
    )


def _tokenize(texts: pa.Array) -> TextSegments:
    return _WORD_SPLITTER.cut(pc.utf8_lower(texts))


def _word_features(words: TextSegments) -> np.ndarray:
    """Return each distinct word's hash and stems. A stem is a byte prefix packed into a 64-bit integer."""
    data, offsets = utf8_buffers(words.distinct)
    prefixes = sliding_window_view(np.pad(data, (0, 8)), 8)[offsets[:-1]].view("<u8")
    stems = np.where(
        np.diff(offsets)[:, None] >= _STEM_BYTES,
        prefixes & _STEM_MASKS,
        np.uint64(_NO_FEATURE),
    )
    return np.column_stack([words.hashes(), stems]).view(np.int64)


def _vectorize_words(words: TextSegments, features: pd.Index) -> SparseMatrix:
    """Build a document-term matrix holding the square root of each feature's smoothed frequency per 100 words."""
    lengths = np.diff(words.offsets)
    word_features = _word_features(words)
    indices = features.get_indexer(word_features.ravel()).reshape(word_features.shape)
    indices_by_word = pa.LargeListArray.from_arrays(
        lengths_to_offsets((indices >= 0).sum(axis=1)), indices[indices >= 0]
    )
    matches = indices_by_word.take(words.codes)
    match_rows = np.repeat(
        np.arange(len(lengths)), np.diff(matches.offsets.to_numpy()[words.offsets])
    )
    packed_coords, counts = np.unique(
        match_rows << 32 | matches.values.to_numpy(), return_counts=True
    )
    rows = packed_coords >> 32
    columns = packed_coords & 0xFFFFFFFF
    frequencies = 100 * counts / (lengths[rows] + _LENGTH_SMOOTHING)
    return SparseMatrix(
        rows, columns, np.sqrt(frequencies), (len(lengths), len(features))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
