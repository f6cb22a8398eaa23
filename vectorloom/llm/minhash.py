"""Text shingling, MinHash signatures and Jaccard similarity checks."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vectorloom.llm import batches, words

PARITY_BITS = 2048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. With the defaults, a pair exactly at the threshold shares no band with probability 5e-6, and its
    signature agreement falls `deviations` standard deviations below the mean with probability 1e-6. At 80% similarity
    both probabilities are below 1e-7.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    deviations: float = 5.25

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def profile_type(self) -> np.dtype:
        """The dtype of a set's profile: its size, one byte per MinHash value, and the count parity of each hash bin."""
        return np.dtype(
            [
                ("size", "<i8"),
                ("minima", "u1", self.hashes),
                ("parity", "<u8", PARITY_BITS // 64),
            ]
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, after lowercasing A-Z."""
        data, offsets = batches.flat_bytes(texts)
        lowercased = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
        shingles, shingle_offsets = words.window_hashes(
            *words.word_hashes(lowercased, offsets), self.shingle_words
        )
        sorted_shingles = map(np.sort, np.split(shingles, shingle_offsets[1:-1]))
        return [hashes[batches.run_start_mask(hashes)] for hashes in sorted_shingles]

    def sign(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's profile and its LSH bucket in each band. All sets must be non-empty."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        starts = batches.lengths_to_offsets(sizes)[:-1]
        # Multiply-add-shift (Dietzfelbinger, 1996) is strongly universal on 32-bit keys.
        keys = shingles >> 32
        hash_values = np.empty_like(shingles)
        minima = np.empty((self.hashes, len(shingle_sets)), np.uint64)
        for row, (multiplier, increment) in zip(
            minima,
            batches.odd_constants(2 * self.hashes, 6).reshape(-1, 2),
            strict=True,
        ):
            np.multiply(keys, multiplier, out=hash_values)
            hash_values += increment
            np.minimum.reduceat(hash_values, starts, out=row)
        minima = minima.T >> 32

        mixed_hashes = batches.splitmix64(
            minima + batches.odd_constants(self.hashes, seed=7)
        )
        buckets = (
            mixed_hashes.reshape(len(shingle_sets), self.bands, self.band_rows)
            .sum(axis=2)
            .astype(np.int64)
        )
        bins = (np.arange(len(shingle_sets)) * PARITY_BITS).repeat(sizes) + (
            shingles % PARITY_BITS
        ).astype(np.int64)
        counts = np.zeros(len(shingle_sets) * PARITY_BITS, np.uint8)
        np.add.at(counts, bins, np.uint8(1))
        profiles = np.empty(len(shingle_sets), self.profile_type)
        profiles["size"], profiles["minima"] = sizes, minima & 0xFF
        profiles["parity"] = (
            np.packbits(counts & 1).view("<u8").reshape(len(shingle_sets), -1)
        )
        return profiles, buckets

    def promise(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count matching MinHash values for each pair of profiles, returning zero for pairs ruled out as dissimilar.

        In addition to the signature check, this prunes with two exact lower bounds on the number of differing
        shingles: the difference in set sizes and the Hamming distance between the parity bits.
        """
        threshold = self.percent / 100
        min_matches = self.hashes * threshold - self.deviations * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )
        n_matches = np.count_nonzero(left["minima"] == right["minima"], axis=-1)
        parity_distance = np.bitwise_count(left["parity"] ^ right["parity"]).sum(
            axis=-1, dtype=np.int64
        )
        min_difference = np.maximum(parity_distance, abs(left["size"] - right["size"]))
        can_meet_threshold = min_difference * (100 + self.percent) <= (
            left["size"] + right["size"]
        ) * (100 - self.percent)
        return n_matches * (can_meet_threshold & (n_matches >= min_matches))

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )
