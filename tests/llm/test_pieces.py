"""Tests for the backtracking encoder, using sentencepiece as the reference."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barloom.llm.pieces import BacktrackingEncoder, decode_pieces, encode_pieces
from barloom.llm.queries import PIECE_MODEL, piece_round_trips, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    sample,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_dataframe, rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))


@pytest.fixture(scope="module")
def encoder(library):
    return BacktrackingEncoder(library)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("  ▁aeinrst.-=*\n", max_size=120), max_size=6))
def test_encoding_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_backtracking_matches_bpe_merge_when_greedy_match_differs(encoder, library):
    def find_longest_prefix(word: str) -> str:
        return next(
            word[:n]
            for n in range(len(word), 0, -1)
            if library.piece_to_id(word[:n]) != library.unk_id()
        )

    words = generate_text(0, 2_000).split()
    assert all(encoder.backtrack(word) == encoder.merge(word) for word in words)
    assert (
        sum(encoder.backtrack(word)[0] != find_longest_prefix(word) for word in words)
        > 100
    )


def test_tied_pieces_in_space_runs_merge_left_to_right(encoder, library):
    texts = [" " * count + suffix for count in range(70) for suffix in ("", "a")]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_cache_eviction_does_not_change_encoding(encoder, library, monkeypatch):
    monkeypatch.setattr(encoder._runs, "remembered", 20)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_report_hashes_match_sentencepiece(spark, library, small_data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        generate_text(1, 400_000),
        *(row["text"] for row in sample(small_data_dir)),
    ]
    input_rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    report = piece_round_trips(spark, write_corpus(tmp_path, documents=input_rows))
    encoded = [
        (doc_id, [*library.encode(text or ""), library.eos_id()])
        for doc_id, text in input_rows
    ]
    expected = [
        (i, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for i, ids in encoded
    ]
    assert rows(report) == sorted(
        expected, key=lambda row: -1 if row[0] is None else row[0]
    )
    assert "Exchange" not in get_physical_plan(report)


def test_invalid_token_ids_decode_to_null(library):
    hello_ids = library.encode("Hello é")
    ids_df = make_dataframe(
        "n INT, ids ARRAY<INT>",
        enumerate([hello_ids, [], None, [None], [32_000], [-1]]),
    )
    decoded = rows(decode_pieces(ids_df, tokenizer_file(PIECE_MODEL)), "n", "decoded")
    assert decoded == list(enumerate(["Hello é", "", None, None, None, None]))


def test_overwrites_output_columns_and_preserves_others(library):
    encoded_df = encode_pieces(
        with_conflicting_columns(documents([None]), "ids", "decoded"),
        tokenizer_file(PIECE_MODEL),
    )
    assert rows(encoded_df, "ids", "decoded") == [([library.eos_id()], "mine")]
