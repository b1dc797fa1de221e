"""Named queries over a corpus directory. Each applies one operator to a full table and hashes large outputs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from barloom.llm import toxicity
from barloom.llm.credentials import STRONG_KINDS, scan_secrets
from barloom.llm.mixing import cyclic_weights, plan_mix
from barloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from barloom.llm.neighbours import quantize, top_k
from barloom.llm.pieces import encode_pieces
from barloom.llm.quality import assess_quality
from barloom.llm.sharding import assign_shards, shard_of
from barloom.llm.slabs import use_small_batches
from barloom.llm.token_files import TokenFiles
from barloom.llm.word_tokens import load_text_encoder
from barloom.session import make_temp_path
from barloom.sources.files import StoragePath

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SHARDS = 24
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. As a side effect, configure the session's Arrow batch size for text processing."""
    use_small_batches(spark)
    return spark.read.parquet(
        (StoragePath(spark, str(data_dir)) / f"{name}.parquet").pattern
    )


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder) / name


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus, with cyclic source weights 5, 2, 1 and at most two copies per document."""
    return plan_mix(documents, cyclic_weights([5, 2, 1]), total_share=1.5, max_copies=2)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th id, with embeddings quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 hashes of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_pieces(
        documents, tokenizer_file(PIECE_MODEL, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the labels and texts of a 20% holdout set from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = toxicity.train_from_labels(
        documents.where(~held_out), labels.where(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression band and quality filter result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = ("base_failed", "kept", "compression_ratio", "outlying_share", "band")
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *count_cols, *result_cols
    )


def token_file_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as a token stream, then read back each document's offset, token count and checksum."""
    files = TokenFiles(spark, make_temp_path(spark, "tokens"))
    encode = load_text_encoder(
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir), WORD_END_ID
    )
    files.write(read_table(spark, data_dir, "documents"), encode)
    return files.read_documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a hash of high-confidence matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after resharding to 25."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    # The stored size is the text plus an 8-byte length field.
    size = (length(text_bytes).cast("bigint") + 8).alias("size")
    stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id", size, crc32(text_bytes).alias("text_crc32")
    )
    new_shard = shard_of("doc_id", SHARDS + 1).alias("grown_shard")
    return assign_shards(stats_df, SHARDS).select(
        *stats_df.columns, lit("key").alias("law"), "shard", "slot", new_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, counting all copies."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_standard_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85, width=5),
    )
