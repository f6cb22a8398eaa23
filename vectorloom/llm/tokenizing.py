"""Batch-encode texts into token ids and character spans using a `tokenizers` vocabulary."""

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vectorloom.llm.batches import (
    lengths_to_offsets,
    slices_by_size,
    flat_bytes,
    concat_ranges,
)
from vectorloom.llm.words import WordTable

# Bytes of text to encode per call.
PORTION_BYTES = 1 << 20

# Capacity of each worker's cache of encoded words.
REMEMBERED_WORDS = 1_500_000
REMEMBERED_TOKENS = 8_000_000

_ENCODE_BATCH_BYTES = 32 << 10

# Normalizers and pre-tokenizers known to process each word independently, as serialized in a tokenizer file.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
_WORDWISE_PRE_TOKENIZERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": _WORD_SPLIT_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]


@dataclass(frozen=True)
class Tokens:
    """Concatenated tokens of a batch of texts. `starts` and `ends` are code point offsets across all the texts."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def ended_with(self, end_id: int) -> "Tokens":
        """Return the token ids with `end_id` appended to each text."""
        return Tokens(
            np.insert(self.ids, self.bounds[1:], end_id),
            self.bounds + np.arange(len(self.bounds)),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` file. Serialized with each task, so executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load the file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def id_type(self, *extra_ids: int) -> np.dtype:
        """Return a little-endian dtype: uint16 if all vocabulary ids and `extra_ids` fit, otherwise uint32."""
        max_id = max(
            *Tokenizer.from_str(self.definition).get_vocab().values(), *extra_ids
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array, spans: bool = False) -> Tokens:
        """Encode each full text as `tokenizers` would, without added special tokens, truncation or padding."""
        return _get_encoder(self.definition, spans).encode(texts)


def with_valid_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes in `text` with U+FFFD, since tokenizers require valid UTF-8."""
    return docs.withColumn("text", F.make_valid_utf8("text"))


class _CachingEncoder:
    """Encodes each distinct word once and caches the result, which is several times faster than encoding full texts.

    Texts are split into words only where the pre-tokenizer is guaranteed to split them too. Texts are not split
    if the tokenizer configuration is unrecognized.
    """

    def __init__(self, definition: str, spans: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _supports_wordwise_encoding(json.loads(definition))
        self._spans = spans
        self._known = WordTable(REMEMBERED_WORDS)
        # Token ids and, optionally, their spans within the word. Each word's tokens are stored contiguously.
        self._tokens = np.empty(
            (3 if spans else 1, REMEMBERED_TOKENS + 2 * PORTION_BYTES), np.uint32
        )
        self._filled = 0

    def encode(self, texts: pa.Array) -> Tokens:
        data, text_offsets = flat_bytes(texts)
        is_boundary = (
            _word_starts(data) if self._wordwise else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        token_starts, counts = self._look_up(words).T
        ids, *spans = self._tokens.take(concat_ranges(token_starts, counts), axis=1)
        if spans:
            spans = spans + lengths_to_offsets(pc.utf8_length(words).to_numpy())[
                :-1
            ].repeat(counts)
        return Tokens(
            ids,
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
            *spans,
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's offset in `_tokens` and its token count, encoding any cache misses."""
        keys = WordTable.keys_of(words)
        entries, misses = self._known.find(keys)
        dict_encoded = words.take(misses).dictionary_encode()
        new_words = dict_encoded.dictionary
        end = self._filled
        counts = [np.empty(0, np.int64)]
        for batch_start, batch_end in slices_by_size(
            flat_bytes(new_words)[1], _ENCODE_BATCH_BYTES
        ):
            counts.append(self._ask(new_words[batch_start:batch_end], end))
            end += counts[-1].sum()
        counts = np.concatenate(counts)
        word_indices = dict_encoded.indices.to_numpy()
        entries[misses] = np.column_stack(
            [self._filled + lengths_to_offsets(counts)[:-1], counts]
        )[word_indices]
        # Frequent words tend to appear first, so the cache stops growing when full instead of evicting them.
        if end <= REMEMBERED_TOKENS:
            unique_misses = misses[np.unique(word_indices, return_index=True)[1]]
            self._known.add(keys[unique_misses], entries[unique_misses])
            self._filled = end
        return entries

    def _ask(self, words: pa.Array, at: int) -> np.ndarray:
        """Tokenize `words`, store the result in `_tokens` at offset `at`, and return the token count per word."""
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        if (end := at + len(encoding)) > self._tokens.shape[1]:
            self._tokens = np.pad(self._tokens, [(0, 0), (0, end)])
        self._tokens[0, at:end] = encoding.ids
        if self._spans:
            self._tokens[1:, at:end] = np.array(encoding.offsets).reshape(-1, 2).T
        return np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _supports_wordwise_encoding(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        in _WORDWISE_PRE_TOKENIZERS
        and all(_is_simple_special_token(token) for token in definition["added_tokens"])
        and definition["post_processor"] is None
        and not definition["model"].get("dropout")
    )


def _is_simple_special_token(token: dict) -> bool:
    """Check that an added token has the form `<|name|>` and matches regardless of context, so word splits are safe."""
    content = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        content[:2] == "<|"
        and content[-2:] == "|>"
        and content[2:-2].isalnum()
        and not is_context_sensitive
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end offset, marking guaranteed pre-token boundaries.

    Boundaries occur before a space that precedes a letter, between an ASCII letter and a comma or period, and between
    a single newline and a letter.
    """
    is_ascii_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    # No UTF-8 whitespace character starts with one of these bytes.
    is_non_whitespace = (
        is_ascii_letter | (data > 0xE3) | ((data > 0xC2) & (data < 0xE1))
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace[1:]
    mask[1:-1] |= is_ascii_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    mask[2:-1] |= (
        (data[:-2] > ord(" "))
        & (data[:-2] < 0x7F)
        & (data[1:-1] == ord("\n"))
        & is_ascii_letter[2:]
    )
    return mask
