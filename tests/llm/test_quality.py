"""Tests for word statistics against a Python reference, and for compression bands on synthetic texts."""

import base64
import random
from collections import Counter

import pytest
from zstandard import ZstdCompressor

from barloom.llm.quality import CompressionBands, assess_quality
from barloom.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    sample,
    with_conflicting_columns,
    split_words,
)
from tests.support import records, rows

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_random_text(n_words: int) -> str:
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def test_statistics_match_python_reference(small_data_dir):
    synthetic_texts = [
        "a a a a",
        "a b c",
        "c a b",
        "a b c x a b c",
        "x\n\nx\n \n \nx \nx\r\nx",
        "#a* <é>|",
        generate_text(0, 400_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *synthetic_texts,
        *synthetic_texts[:2],
        *(row["text"] for row in sample(small_data_dir)),
    ]
    actual = rows(
        assess_quality(documents(texts).coalesce(2)), "doc_id", *STATISTIC_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_expected_statistics(text))
        for doc_id, text in enumerate(texts)
    ]


def test_compression_bands_reject_low_quality_texts_that_pass_word_rules():
    repetitive_text = " ".join(
        f"subscribe-to-our-newsletter-today-{i}" for i in range(300)
    )
    texts = [
        generate_text(1, 60),
        generate_text(2, 600),
        generate_text(3, 30_000),
        repetitive_text,
        make_random_text(200),
        f"{repetitive_text} {make_random_text(500)}",
        None,
    ]
    assert rows(
        assess_quality(documents(texts)), "doc_id", "base_failed", "band", "kept"
    ) == [
        (0, False, "prose", True),
        (1, False, "prose", True),
        (2, False, "prose", True),
        (3, False, "repetitive", False),
        (4, False, "incompressible", False),
        (5, False, "repetitive", False),
        (6, True, "empty", False),
    ]


@pytest.mark.parametrize("size", [540, 1_000, 3_000, 20_000])
def test_compression_bands_accept_cjk_text_and_reject_base64_noise(size):
    rng = random.Random(0)

    def sample_zipf(choices: list[str], count: int) -> list[str]:
        return rng.choices(
            choices, [1 / rank for rank in range(3, len(choices) + 3)], k=count
        )

    ideographs = [
        chr(code_point) for code_point in rng.sample(range(0x4E00, 0xA000), 2_000)
    ]
    words = [
        first + second
        for first, second in zip(
            sample_zipf(ideographs, 3_000), sample_zipf(ideographs, 3_000)
        )
    ]
    cjk_bytes = "".join(sample_zipf(words, size // 6)).encode()
    base64_noise = base64.b64encode(rng.randbytes(size * 3 // 4))
    bands = [
        CompressionBands().judge(text, ZstdCompressor())[2]
        for text in (cjk_bytes, base64_noise)
    ]
    assert bands == ["prose", "incompressible"]


def test_chunk_ratios_detect_noisy_suffix_missed_by_overall_ratio():
    (result,) = records(
        assess_quality(
            documents([f"{generate_text(4, 3_000)} {make_random_text(600)}"])
        )
    )
    assert 0.3 < result["compression_ratio"] < 0.6
    assert result["outlying_share"] > 0.3 and not result["kept"]


def test_high_quality_documents_pass_compression_bands(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in sample(data_dir, "labels") if row["quality"] == 1
    }
    report = quality_verdicts(spark, data_dir)
    assert all(
        row["kept"]
        for row in records(report)
        if row["doc_id"] in high_quality_ids and not row["base_failed"]
    )
    assert "Exchange" not in get_physical_plan(report)


def test_overwrites_output_columns_and_preserves_others():
    assessed_df = assess_quality(
        with_conflicting_columns(documents(["a b"]), "kept", "n_words")
    )
    assert rows(assessed_df, "n_words", "kept", "row") == [(2, False, "mine")]
