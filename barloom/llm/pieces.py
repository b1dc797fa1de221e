"""Backtracking encoder for SentencePiece BPE models, and the corresponding decoding.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair re-encodes to the same two
pieces. The encoder therefore picks the longest piece compatible with the previous one, and backtracks when there
is none. Each prefix has only one valid encoding, so a failed position never needs to be retried, which keeps the
running time linear in the length of the text.
"""

from __future__ import annotations

import math
import sys
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, forall, when
from sentencepiece import SentencePieceProcessor

from barloom.llm.slabs import (
    TextSplitter,
    SegmentEncoder,
    byte_mask,
    byte_pair_mask,
    append_end_id,
    with_text_metrics,
)

# SentencePiece's marker for a space in pieces and normalized text.
_SPACE_MARK = "▁"
_CONTINUATION_BYTES = range(0x80, 0xC0)
_RUN_CACHE_SIZE = 200_000
_PAIR_CACHE_SIZE = 100_000


def encode_pieces(
    documents: DataFrame, model_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``: the token ids of each full text, matching the sentencepiece library, followed by the EOS id.

    With ``round_trip``, also add ``decoded``, the text decoded from those ids. A null or empty text encodes to just
    the EOS id and decodes to an empty string. No shuffle is needed. ``model_file`` is read on the driver and sent to
    the tasks; models that are not pure BPE are rejected.
    """
    model = Path(model_file).read_bytes()
    _load_encoder(model).check_merge_type()

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder = _load_encoder(model)
        ids = append_end_id(encoder.encode(texts), encoder.model.eos_id())
        return [ids, _decode(encoder.model, ids)] if round_trip else [ids]

    return with_text_metrics(
        documents, "ids ARRAY<INT>" + (", decoded STRING" if round_trip else ""), encode
    )


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is null if ``ids`` is null or contains a null or unknown id."""
    model = Path(model_file).read_bytes()
    max_id = _load_processor(model).get_piece_size() - 1

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode(_load_processor(model), ids)

    all_ids_valid = forall("ids", lambda piece_id: piece_id.between(0, max_id))
    return df.withColumn("decoded", decode_udf(when(all_ids_valid, col("ids"))))


class BacktrackingEncoder:
    """Backtracking BPE encoder. Encoding relies on sentencepiece only to read the model and normalize text."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            idx
            for idx in range(model.get_piece_size())
            if not any(check(idx) for check in special_checks)
        ]
        self._ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): (piece_id,)
            for piece_id in regular_ids
        }
        self._scores = {
            piece: model.get_score(piece_id) for piece, (piece_id,) in self._ids.items()
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right]
        )

        reachable = {
            piece
            for piece in self._ids
            if len(piece) > 1 and self.merge(piece) == [piece]
        }
        self._matcher = Automaton()
        self._next_shorter = {}
        for piece in reachable:
            self._matcher.add_word(piece, piece)
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._next_shorter[piece] = next(
                filter(reachable.__contains__, prefixes), piece[0]
            )
        self._matcher.make_automaton()

        # Splitting is safe between two bytes that are never adjacent in a piece, because no merge can span them.
        splitter = TextSplitter(
            byte_pair_mask(self._ids) | byte_mask(_CONTINUATION_BYTES),
            np.ones(256, bool),
        )
        self._runs = SegmentEncoder(splitter, self._encode_run, _RUN_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        normalized = pa.array(
            map(self.model.normalize, texts.to_pylist()), pa.large_string()
        )
        return self._runs.encode(pc.replace_substring(normalized, _SPACE_MARK, " "))

    def check_merge_type(self) -> None:
        """Raise ValueError if this encoder and sentencepiece disagree on a probe built from the vocabulary."""
        pieces = list(self._ids)
        # User-defined symbols come first in a vocabulary, and the highest code point always needs byte fallback.
        probe = "".join(pieces[:1_000] + pieces[1_000::50]) + chr(sys.maxunicode)
        if self.encode(pa.array([probe]))[0].as_py() != self.model.encode(probe):
            raise ValueError(
                "The model must be BPE with byte fallback and without user-defined symbols."
            )

    def merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no BPE merge applies."""
        pieces = list(text)
        while len(pieces) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(pieces, pieces[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            idx = scores.index(best_score)
            pieces[idx] += pieces.pop(idx + 1)
        return pieces

    def backtrack(self, text: str) -> list[str]:
        """Return the same pieces as :meth:`merge` in linear time. ``text`` must not be empty."""
        longest_matches = list(text)
        for last_idx, piece in self._matcher.iter(text):
            longest_matches[last_idx + 1 - len(piece)] = piece
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, start, piece = [], 0, longest_matches[0]
        while True:
            end = start + len(piece)
            if not failed_bitset[end >> 3] & 1 << (end & 7) and (
                not pieces or self._compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                if end == len(text):
                    return pieces
                start, piece = end, longest_matches[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)

    def _encode_run(self, segment: str) -> list[int]:
        return [
            piece_id
            for piece in self.backtrack(segment)
            for piece_id in self._ids.get(piece) or self._bytes(piece)
        ]

    def _bytes(self, character: str) -> list[int]:
        return [
            self.model.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()
        ]


@lru_cache(1)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(1)
def _load_encoder(model: bytes) -> BacktrackingEncoder:
    return BacktrackingEncoder(_load_processor(model))


def _decode(model: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    texts = [
        model.decode(row.values.to_numpy().tolist()) if row.is_valid else None
        for row in ids
    ]
    return pa.array(texts, pa.string())
