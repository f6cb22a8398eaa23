"""Text embedding encoders. Vectors from different encoders must never be mixed."""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

DEFAULT_MODEL = "all-MiniLM-L6-v2"
DEFAULT_DIMENSION = 384

# Matches one or more Unicode letters or numbers.
WORD = re.compile(r"[^\W_]+")


class Encoder(ABC):
    """A lightweight, picklable model specification. The model is loaded lazily in the process that uses it."""

    name: str
    dimension: int

    def load(self) -> None:
        """Load the model in this process. Errors here fail the job; errors in `encode` fail only the affected rows."""

    @abstractmethod
    def encode(self, texts: Sequence[str]) -> Sequence[Sequence[float]]:
        """Return one vector per text."""

    def encode_again(
        self, texts: Sequence[str], attempt: int
    ) -> Sequence[Sequence[float]]:
        """Retry texts that failed to encode. Override to customize retries, e.g. with a longer timeout."""
        return self.encode(texts)


@dataclass(frozen=True)
class SentenceModel(Encoder):
    """A pretrained sentence-transformers model, specified by name or path and loaded once per Python worker."""

    name: str = DEFAULT_MODEL
    dimension: int = DEFAULT_DIMENSION

    def load(self) -> None:
        actual_dimension = _load_pretrained_model(
            self.name
        ).get_sentence_embedding_dimension()
        if actual_dimension != self.dimension:
            raise ValueError(
                f"model {self.name} has {actual_dimension} dimensions, not {self.dimension}"
            )

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        return _load_pretrained_model(self.name).encode(
            list(texts), batch_size=len(texts), show_progress_bar=False
        )


@cache
def _load_pretrained_model(name: str):
    try:
        from sentence_transformers import SentenceTransformer
    except ImportError as error:
        raise ImportError(
            f"model {name} needs the sentence-transformers package on every node"
        ) from error
    return SentenceTransformer(name)


@dataclass(frozen=True)
class HashingEncoder(Encoder):
    """Signed feature hashing of words (Weinberger et al., 2009) with L2 normalization.

    Requires no model files and is deterministic, but captures word overlap rather than semantic similarity. Input
    is truncated to `max_words` words, analogous to a sentence model's context window.
    """

    dimension: int = DEFAULT_DIMENSION
    max_words = 256

    @property
    def name(self) -> str:
        return f"hash-{self.dimension}"

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        packed_hashes = [_word_hashes(text, self.max_words) for text in texts]
        hashes = np.frombuffer(b"".join(packed_hashes), ">u4").astype(np.int64)
        row_offsets = np.repeat(
            np.arange(len(texts)) * self.dimension,
            [len(packed) // 4 for packed in packed_hashes],
        )
        signs = np.where(hashes < 2**31, 1.0, -1.0)
        counts = np.bincount(
            row_offsets + hashes % self.dimension, signs, len(texts) * self.dimension
        )
        counts = counts.reshape(len(texts), self.dimension)
        norms = np.sqrt(np.einsum("ij,ij->i", counts, counts))
        return (counts / np.maximum(norms, 1.0)[:, None]).astype(np.float32)


class _WordHashCache(dict):
    """Map a UTF-8 token to the first four MD5 bytes of each word it contains. Only short tokens are cached."""

    MAX_ENTRIES = 500_000
    MAX_PIECE_BYTES = 64

    def __missing__(self, token: bytes) -> bytes:
        digests = (
            hashlib.md5(word.encode(), usedforsecurity=False)
            for word in WORD.findall(token.decode())
        )
        hashes = b"".join(digest.digest()[:4] for digest in digests)
        if len(token) <= self.MAX_PIECE_BYTES and len(self) < self.MAX_ENTRIES:
            self[token] = hashes
        return hashes


_word_hash_cache = _WordHashCache()

# Translation table that maps non-alphanumeric ASCII characters to spaces.
_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


def _word_hashes(text: str, max_words: int) -> bytes:
    """Return 4-byte hashes of the first `max_words` words. Splitting on spaces is much faster than matching `WORD`."""
    remaining = text.lower().encode().translate(_SEPARATORS)
    hashes = b""
    while remaining and len(hashes) < 4 * max_words:
        tokens = remaining.split(None, max_words)
        remaining = tokens.pop() if len(tokens) > max_words else b""
        hashes += b"".join(map(_word_hash_cache.__getitem__, tokens))
    return hashes[: 4 * max_words]


def get_encoder(name: str, dimension: int = DEFAULT_DIMENSION) -> Encoder:
    """Return a `HashingEncoder` if `name` is ``hash-<dimension>``, otherwise a pretrained `SentenceModel`."""
    hash_match = re.fullmatch(r"hash-(\d+)", name)
    return (
        HashingEncoder(int(hash_match[1]))
        if hash_match
        else SentenceModel(name, dimension)
    )
