"""Tests for token streams: lossless round trips, the chunk index, and ID parity with the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from barloom import session
from barloom.llm.queries import WORD_TOKENIZER, token_file_checksums, tokenizer_file
from barloom.llm.token_files import TokenFiles, pack_planes, unpack_planes
from barloom.llm.word_tokens import load_text_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    sample,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_dataframe, records, rows

FRAGMENTS = [
    *"aZéßÀµª.,'<|>= \n9̸́\xa0",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encode():
    return load_text_encoder(tokenizer_file(WORD_TOKENIZER), 1)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, library_ids, texts):
    assert encode(pa.array(texts, pa.string())).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    text = "two  spaces,\n\nand lines "
    expected = [
        *Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids,
        7,
    ]
    assert load_text_encoder(tokenizer_path, 7)(pa.array([text])).to_pylist() == [
        expected
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.booleans())
def test_pack_and_unpack_planes_round_trip(ids, bit_planes):
    planes = pack_planes(np.array(ids), bit_planes)
    assert len(planes) == (32 if bit_planes else 4)
    assert unpack_planes(planes, len(ids)).tolist() == ids


def test_corrupted_plane_raises_error():
    first, *rest = pack_planes(np.arange(200))
    with pytest.raises(zstandard.ZstdError):
        unpack_planes([first[:50] + b"?" + first[51:], *rest], 200)


def test_report_checksums_match_reference_tokenizer(
    spark, library_ids, small_data_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(row["text"] for row in sample(small_data_dir)),
    ]
    expected, offset = [], 0
    for i, ids in enumerate(map(library_ids, texts)):
        expected.append((i - 5, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts, -5))[::-1])
    assert rows(token_file_checksums(spark, corpus_dir)) == expected


@pytest.mark.parametrize("bit_planes", [False, True])
def test_small_chunks_round_trip_across_partitions(
    spark, encode, library_ids, tmp_path, bit_planes
):
    input_rows = [
        (None, "no id"),
        *((n // 2, generate_text(n // 2, n // 2 % 9) or None) for n in range(60)),
    ]
    stream = [token_id for _, text in input_rows for token_id in library_ids(text)]
    input_df = with_conflicting_columns(
        make_dataframe("doc_id BIGINT, text STRING", input_rows[::-1]), "ids", "part"
    )
    files = TokenFiles(spark, tmp_path / "tokens")
    with session.override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files.write(input_df, encode, chunk_ids=8, bit_planes=bit_planes)

    actual = rows(files.read_documents(), "start", "doc_id", "ids")
    assert [(doc_id, ids) for _, doc_id, ids in actual] == [
        (i, pack_token_ids(library_ids(text))) for i, text in input_rows
    ]
    index = sorted(records(files.index()), key=lambda chunk: chunk["start"])
    end_offsets = [chunk["start"] + chunk["n_ids"] for chunk in index]
    assert end_offsets == [*(chunk["start"] for chunk in index[1:]), len(stream)]
    assert (
        sum(chunk["n_ids"] != 8 for chunk in index)
        <= len({chunk["part"] for chunk in index})
        == 4
    )
    assert b"".join(
        ids for _, ids in rows(files.read_range(13, 301))
    ) == pack_token_ids(stream[13:301])
    assert rows(files.read_range(len(stream), len(stream) + 5)) == []
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(input_df, encode)
