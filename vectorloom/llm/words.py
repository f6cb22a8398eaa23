"""Vectorised word hashing and lookup for batches of texts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa

from vectorloom.llm.batches import (
    lengths_to_offsets,
    flat_bytes,
    odd_constants,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = b" \t\n\v\f\r"

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE))
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_STEP = odd_constants(1, seed=1)[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in the texts delimited by `offsets`, and each text's offsets into the hashes."""
    padded = np.insert(
        data, np.concatenate([offsets, offsets[-1:].repeat(8)]), ord(" ")
    )
    in_word = _IS_WORD_BYTE[padded]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    if not len(starts):
        return np.empty(0, np.uint64), word_offsets

    # Read each word in 8-byte chunks and hash each chunk with its distance from the end of the word.
    num_chunks = (ends - starts + 7) // 8
    chunk_starts = starts.repeat(num_chunks) + 8 * concat_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    remaining = ends.repeat(num_chunks) - chunk_starts
    values = _read_uint64(padded, chunk_starts, np.minimum(remaining, 8))
    return (
        np.add.reduceat(
            splitmix64(values + remaining.astype(np.uint64) * _STEP),
            lengths_to_offsets(num_chunks)[:-1],
        ),
        word_offsets,
    )


def window_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-sensitive hash of each sliding window of `width` words, and each text's offsets into the hashes.

    A text shorter than `width` produces one window with all its words. A text with no words produces no windows.
    """
    word_counts = np.diff(offsets)
    window_counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    padded = np.insert(words, offsets[1:].repeat(width), 0)
    size = len(padded) - width + 1
    sums = sum(
        padded[shift : shift + size] * weight
        for shift, weight in enumerate(odd_constants(width, seed=2))
    )
    return splitmix64(
        sums[
            concat_ranges(
                offsets[:-1] + width * np.arange(len(word_counts)), window_counts
            )
        ]
    ), lengths_to_offsets(window_counts)


class WordTable:
    """A vectorised hash table that maps words of up to 15 bytes to pairs of integers.

    Keys store the raw bytes, so lookups have no false positives. An insert is skipped if the word is too long, the
    table has reached `capacity`, or both candidate slots are occupied.
    """

    def __init__(self, capacity: int):
        self._bits = (2 * capacity).bit_length()
        self._slots = np.zeros(1 << self._bits, np.int32)
        # Each entry holds a key and its value pair. Entry 0 is the sentinel for an empty slot.
        self._entries = np.zeros((capacity + 1, 3), np.uint64)
        self._count = 1

    @staticmethod
    def keys_of(words: pa.Array) -> np.ndarray:
        """Pack each non-empty word into two uint64 values: its first 15 bytes, followed by a length byte."""
        data, offsets = flat_bytes(words)
        padded = np.pad(data, (0, 16))
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        high_bits = (
            _read_uint64(padded, starts + 8, np.clip(lengths - 8, 0, 7))
            | np.minimum(lengths, 16).astype(np.uint64) << 56
        )
        return np.column_stack(
            [_read_uint64(padded, starts, np.minimum(lengths, 8)), high_bits]
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value pair for each key and the indices of missing keys, whose pairs must be ignored."""
        entries = self._entries.take(self._slots[self._slot(keys, 0)], axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0]) | (entries[:, 1] != keys[:, 1])
        )
        entries[misses] = self._entries[self._slots[self._slot(keys[misses], 1)]]
        return (
            entries[:, 2:].copy().view(np.int32),
            misses[(entries[misses, :2] != keys[misses]).any(axis=1)],
        )

    def add(self, keys: np.ndarray, pairs: np.ndarray) -> None:
        entries = np.hstack([keys, pairs.view(np.uint64)])[keys[:, 1] >> 56 < 16][
            : len(self._entries) - self._count
        ]
        entry_ids = np.arange(self._count, self._count + len(entries))
        self._entries[entry_ids] = entries
        self._count += len(entries)
        for probe in (0, 1):
            slots = self._slot(self._entries[entry_ids], probe)
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entry_ids[is_free]
            entry_ids = entry_ids[self._slots[slots] != entry_ids]

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        low_multiplier, high_multiplier = odd_constants(2, seed=8 + probe)
        return (
            (keys[:, 0] * low_multiplier + keys[:, 1] * high_multiplier)
            >> (64 - self._bits)
        ).view(np.int64)


def _read_uint64(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to 8 bytes at each start offset as a uint64. `padded` must have at least 8 bytes from every offset."""
    return (
        np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[starts]
        & _PREFIX_MASKS[lengths]
    )
