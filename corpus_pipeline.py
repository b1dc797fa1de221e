"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and returns the ``documents``
schema; the last returns token ids instead. ``sf_dir`` is the corpus directory, holding ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from barloom.llm import toxicity
from barloom.llm.columns import pack_columns, unpack_columns
from barloom.llm.credentials import redact_secrets
from barloom.llm.mixing import materialize_mix
from barloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from barloom.llm.pieces import encode_pieces
from barloom.llm.queries import (
    PIECE_MODEL,
    read_table,
    plan_standard_mix,
    tokenizer_file,
)
from barloom.session import make_temp_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic labels. With no such labels, keep all."""
    model = toxicity.train_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return unpack_columns(
        model.score(pack_columns(docs, text=col("text"))).where("predicted = 0")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts without words are never duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, width=5))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for changed texts. No documents are dropped."""
    redacted = redact_secrets(
        pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    return unpack_columns(redacted, text=col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample to match the source weights, dropping empty documents. Repeated rows keep their id."""
    required_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    return unpack_columns(
        materialize_mix(plan_standard_mix(pack_columns(docs, **required_columns)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and flag whether it round-trips. Null text is treated as empty."""
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL), round_trip=True)
    lossless = (col("decoded") == coalesce("text", lit(""))).alias("lossless")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        lossless,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared temp directory."""
    output_dir = make_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs
