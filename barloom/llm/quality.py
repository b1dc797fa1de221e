"""Quality filtering by word statistics, plus compression ratios to detect repetitive and incompressible text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from zstandard import ZstdCompressor

from barloom.llm.slabs import (
    ASCII_WHITESPACE,
    TextSplitter,
    TextSegments,
    byte_mask,
    with_text_metrics,
)

# Ratios of compressed to raw size accepted as prose: (length in bytes, minimum, ASCII maximum, non-ASCII maximum).
# Short texts barely compress, and short Chinese texts compress no better than random ASCII. The minimums allow for
# scripts that use two or three bytes per character.
PROSE_BANDS = (
    (16, 0.50, 2.00, 2.00),
    (64, 0.45, 1.25, 1.25),
    (256, 0.30, 0.94, 1.12),
    (512, 0.27, 0.81, 0.98),
    (1_024, 0.24, 0.73, 0.87),
    (4_096, 0.19, 0.68, 0.70),
    (16_384, 0.16, 0.63, 0.63),
    (65_536, 0.14, 0.60, 0.60),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_SPLITTER = TextSplitter.of_words(~byte_mask(ASCII_WHITESPACE))
_SYMBOLS = b"#*$%&|<>"
_ASCII = bytes(range(0x80))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """n_words BIGINT, n_repeat_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
    compression_ratio DOUBLE, outlying_share DOUBLE, band STRING"""


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ranges of zstandard compression ratios, interpolated from ``limits`` by log text length.

    A text fails if its overall ratio is out of range, or if more than ``max_outlying_share`` of its bytes are in
    out-of-range chunks. The per-chunk check catches texts whose repetitive and random parts cancel out. The two upper
    limits are weighted by the fraction of ASCII bytes.
    """

    limits: Sequence[tuple[int, float, float, float]] = PROSE_BANDS
    chunk_bytes: int = 2_048
    max_outlying_share: float = 0.3
    level: int = 3

    def judge(
        self, text: bytes, compressor: ZstdCompressor
    ) -> tuple[float | None, float, str]:
        """Return the text's compression ratio, fraction of bytes in outlier chunks, and band label."""
        if not text:
            return None, 0.0, "empty"
        chunks = [
            text[start : start + self.chunk_bytes]
            for start in range(0, len(text), self.chunk_bytes)
        ]
        samples = chunks if len(chunks) == 1 else [*chunks, text]
        sizes = np.array([len(sample) for sample in samples])
        ratios = (
            np.array([len(compressor.compress(sample)) for sample in samples]) / sizes
        )
        non_ascii_share = (
            np.array([len(sample.translate(None, _ASCII)) for sample in samples])
            / sizes
        )
        lengths, *limits = zip(*self.limits)
        min_ratio, max_ascii, max_non_ascii = (
            np.interp(np.log(sizes), np.log(lengths), limit) for limit in limits
        )
        too_low = ratios < min_ratio
        too_high = ratios > max_ascii + non_ascii_share * (max_non_ascii - max_ascii)
        repetitive_share, random_share = (
            (sizes * mask)[: len(chunks)].sum() / len(text)
            for mask in (too_low, too_high)
        )
        if too_low[-1] or too_high[-1]:
            band = "repetitive" if too_low[-1] else "incompressible"
        elif repetitive_share + random_share > self.max_outlying_share:
            band = (
                "repetitive" if repetitive_share >= random_share else "incompressible"
            )
        else:
            band = "prose"
        return ratios[-1], repetitive_share + random_share, band


def assess_quality(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each full text, without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags texts with fewer than 50 words, or with
    over half of them repeated. ``compression_ratio``, ``outlying_share`` and ``band`` come from ``bands``. A text is
    kept if it passes the base rules and its band is ``prose``. A null or empty text has zero counts, a null ratio
    and the band ``empty``, and is not kept.
    """

    def compute_metrics(texts: pa.Array) -> list:
        words = _WORD_SPLITTER.cut(texts)
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        compressor = ZstdCompressor(bands.level)
        ratios, outlying_shares, band_labels = zip(
            *(bands.judge(text, compressor) for text in raw_texts)
        )
        counts = [
            np.diff(words.offsets),
            _count_repeated_words(words),
            *zip(*map(_compute_text_counts, raw_texts)),
        ]
        return [*counts, pa.array(ratios, pa.float64()), outlying_shares, band_labels]

    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    metrics_df = with_text_metrics(documents, _METRICS_SCHEMA, compute_metrics)
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("band") == "prose")}
    )


def _compute_text_counts(text: bytes) -> tuple[int, int, int]:
    """Count non-whitespace code points, symbols and duplicate lines."""
    lines = [line for line in text.split(b"\n") if line.strip(ASCII_WHITESPACE)]
    word_chars = len(text.translate(None, ASCII_WHITESPACE + _CONTINUATION_BYTES))
    return (
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: TextSegments) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    lengths = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Dictionary-encode (text, n-gram prefix) one word at a time, dropping unique prefixes after each step.
    ngram_ids = text_indices[starts]
    for position in range(3):
        keys = (
            ngram_ids.astype(np.int64) * len(words.distinct)
            + words.codes[starts + position]
        )
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(text_indices), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[covered], minlength=len(lengths))
