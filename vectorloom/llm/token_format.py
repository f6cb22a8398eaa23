"""File format for token ids: a shard of documents, each compressed independently with a shared dictionary.

    header   magic, SHA-256 of the dictionary, bytes per token id, number of documents
    index    one entry per document, in ascending id order: document id, frame end offset, token end offset
    frames   one zstandard frame per document, containing its little-endian token ids

All numbers are little-endian. Reading a document requires the index, one seek and one small frame. The dictionary
makes such small frames compressible. It is stored in the same folder as the shards and named after its hash.
"""

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import zstandard
from pyarrow import fs

MAGIC = b"TOKZSTD1"
INDEX_ENTRY = np.dtype([("doc", "<i8"), ("frame_end", "<u8"), ("token_end", "<u8")])

_HEADER = struct.Struct("<8s32sIQ")


def dictionary_name(digest: bytes) -> str:
    return f"dictionary-{digest.hex()[:16]}.zdict"


def train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary of at most `size` bytes. Returns empty bytes if there are too few samples."""
    try:
        return zstandard.train_dictionary(size, list(samples), k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b""


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True, write_dict_id=False
    )


def write_shard(
    path: str,
    dictionary_hash: bytes,
    id_type: np.dtype,
    index: np.ndarray,
    frames: np.ndarray,
) -> None:
    """Write to a hidden temporary file and rename it, so that a failed task never leaves a partial shard."""
    filesystem, target = _resolve_filesystem(path)
    folder, _, name = target.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        for section in (
            _HEADER.pack(MAGIC, dictionary_hash, id_type.itemsize, len(index)),
            index.tobytes(),
            frames,
        ):
            file.write(section)
    filesystem.move(temp_path, target)


class Shard:
    """Context manager for reading a shard. Raises `ValueError` if the dictionary in its folder does not match."""

    def __init__(self, path: str):
        self._path = path

    def __enter__(self) -> "Shard":
        filesystem, target = _resolve_filesystem(self._path)
        self._file = filesystem.open_input_file(target)
        magic, digest, id_bytes, num_docs = _HEADER.unpack(
            self._file.read(_HEADER.size).ljust(_HEADER.size)
        )
        if magic != MAGIC:
            raise ValueError(f"{self._path} is not a shard of token ids")
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._decompressor = zstandard.ZstdDecompressor(
            _load_dictionary(self._path.rpartition("/")[0] or ".", digest)
        )
        index = np.frombuffer(
            self._file.read(num_docs * INDEX_ENTRY.itemsize), INDEX_ENTRY
        )
        self.doc_ids = index["doc"]
        self.token_bounds = np.append(0, index["token_end"].astype(np.int64))
        self._frame_bounds = (
            np.append(0, index["frame_end"].astype(np.int64)) + self._file.tell()
        ).tolist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self._ids_at, range(len(self.doc_ids)))

    def __getitem__(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        position = int(np.searchsorted(self.doc_ids, doc_id))
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self._ids_at(position)

    def _ids_at(self, position: int) -> np.ndarray:
        start, end = self._frame_bounds[position : position + 2]
        return np.frombuffer(
            self._decompressor.decompress(self._file.read_at(end - start, start)),
            self._id_type,
        )


@lru_cache(maxsize=4)
def _load_dictionary(folder: str, digest: bytes) -> zstandard.ZstdCompressionDict:
    filesystem, path = _resolve_filesystem(f"{folder}/{dictionary_name(digest)}")
    with filesystem.open_input_file(path) as file:
        content = file.read()
    if hashlib.sha256(content).digest() != digest:
        raise ValueError(
            f"{path} is not the dictionary that the shard was written with"
        )
    return zstandard.ZstdCompressionDict(content)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
