"""Encode texts with a Hugging Face tokenizer file, caching token ids per word when that gives identical output."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barloom.llm.slabs import (
    ASCII_WHITESPACE,
    TextSplitter,
    SegmentEncoder,
    byte_mask,
    byte_pair_mask,
    append_end_id,
)

TextEncoder = Callable[[pa.Array], pa.ListArray]

# Config of a tokenizer that drops whitespace and splits letters from punctuation before any vocabulary lookup.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# The steps above map these letters independently and never split them, so words made of them can go straight to the model.
_PLAIN_LETTERS = frozenset(filter(str.isalpha, map(chr, range(256))))
_TAG = re.compile(r"<\S+>")
_WORD_CACHE_SIZE = 500_000


def load_text_encoder(tokenizer_file: str | Path, end_id: int) -> TextEncoder:
    """Return an executor-side function that encodes each text without special tokens and appends ``end_id``.

    The file is read on the driver and serialized in the closure. Its truncation and padding settings are ignored.
    """
    definition = Path(tokenizer_file).read_bytes()
    return lambda texts: append_end_id(_load(definition)(texts), end_id)


@lru_cache(1)
def _load(definition: bytes) -> TextEncoder:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        # Encode one text at a time: batch encoding starts its own threads, which would oversubscribe the executor's cores.
        return tokenizer.encode(text, add_special_tokens=False).ids

    splitter = _build_word_splitter(json.loads(definition))
    if splitter is None:
        return lambda texts: pa.array(
            map(encode, texts.to_pylist()), pa.list_(pa.int32())
        )

    model = tokenizer.model
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenizer = tokenizer.pre_tokenizer
    translation_table = {
        ord(letter): pre_tokenizer.pre_tokenize_str(normalize(letter))[0][0]
        for letter in _PLAIN_LETTERS
    }

    def encode_word(word: str) -> list[int]:
        if _PLAIN_LETTERS.issuperset(word):
            return [
                token.id for token in model.tokenize(word.translate(translation_table))
            ]
        return encode(word)

    return SegmentEncoder(splitter, encode_word, _WORD_CACHE_SIZE).encode


def _build_word_splitter(config: dict) -> TextSplitter | None:
    """Build a splitter that splits only at this tokenizer's own boundaries, or return None if they are unknown."""
    added_tokens = config["added_tokens"]
    tags_only = all(
        _TAG.fullmatch(tag["content"]) and not (tag["single_word"] or tag["normalized"])
        for tag in added_tokens
    )
    if not tags_only or any(config[name] != step for name, step in _WORD_STEPS.items()):
        return None
    non_space = ~byte_mask(ASCII_WHITESPACE)
    word_ends = np.outer(
        byte_mask(string.ascii_letters.encode()), byte_mask(string.punctuation.encode())
    )
    return TextSplitter(
        np.outer(non_space, non_space) & ~word_ends
        | byte_pair_mask(tag["content"] for tag in added_tokens),
        non_space,
    )
