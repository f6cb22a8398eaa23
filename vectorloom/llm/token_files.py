"""Read and write a corpus as compressed token ids, in the format defined by `token_format`.

The output folder contains the compression dictionary, the shards, and `manifest`, a Parquet table with one row per
shard. The manifest is written last, and shards it does not list are ignored.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.llm import batches, documents, token_format
from vectorloom.llm.batches import Batches, Columns
from vectorloom.llm.documents import KEY_COLUMN_NAMES, KEY_SCHEMA
from vectorloom.llm.token_format import Shard
from vectorloom.llm.tokenizing import PORTION_BYTES, Vocabulary, with_valid_utf8
from vectorloom.operators.staging import stage
from vectorloom.sources import folders

_SHARD_SCHEMA = "part int, file string, first_doc long, last_doc long, n_documents long, n_tokens long"


@dataclass(frozen=True)
class TokenFileConfig:
    """Compression and sharding options. None of them affect the token ids that are read back.

    The dictionary improves compression of short documents. It is trained on at most `sample_documents` documents with
    up to `short_bytes` of text, sampled by hash from the whole corpus. Each task writes about `task_documents`
    documents, in shards of about `shard_bytes`.
    """

    dictionary_bytes: int = 110 << 10
    sample_documents: int = 2_000
    short_bytes: int = 8_000
    level: int = 3
    task_documents: int = 20_000
    shard_bytes: int = 32 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    config: TokenFileConfig = TokenFileConfig(),
) -> DataFrame:
    """Tokenize each document, append `end_id`, write to a new folder in ascending id order, and return the manifest.

    Null or empty text produces only `end_id`. Every row is written, including duplicates. Rows with the same id are
    adjacent and deterministically ordered, and null ids come first. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type(end_id)
    if folders.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    encode = partial(_encode, vocabulary=vocabulary, end_id=end_id, id_type=id_type)
    doc_ids = documents.with_document_key(docs).select("doc")
    num_docs = doc_ids.count()
    dictionary = token_format.train_dictionary(
        _sample_for_dictionary(docs, num_docs, encode, config), config.dictionary_bytes
    )
    digest = hashlib.sha256(dictionary).digest()
    dict_path = folders.write_bytes(
        spark, f"{folder}/{token_format.dictionary_name(digest)}", dictionary
    )

    # Compute range bounds from the doc ids alone. Range partitioning would tokenize everything twice due to sampling.
    num_partitions = max(
        -(-num_docs // config.task_documents), spark.sparkContext.defaultParallelism
    )
    quantiles = F.from_json(
        F.lit(str([i / num_partitions for i in range(1, num_partitions + 1)])),
        "array<double>",
    )
    range_bounds = (
        doc_ids.agg(
            F.percentile_approx("doc", quantiles, F.lit(10 * num_partitions))
        ).first()[0]
        or []
    )[:-1]
    compress = partial(
        _compress,
        dictionary=dictionary,
        level=config.level,
        limits=np.array(range_bounds, np.int64),
    )
    texts = with_valid_utf8(documents.with_key_repartitioned(docs))
    schema = f"part int, {KEY_SCHEMA}, n_tokens long, frame binary"
    compressed_df = batches.map_batches(
        texts, lambda stream: compress(encode(stream)), schema
    )
    sorted_df = compressed_df.repartitionById(
        num_partitions, "part"
    ).sortWithinPartitions(*KEY_COLUMN_NAMES)
    write = partial(
        _write,
        folder=dict_path.rpartition("/")[0],
        digest=digest,
        id_type=id_type,
        size=config.shard_bytes,
    )
    shards = stage(batches.map_batches(sorted_df, write, _SHARD_SCHEMA)).frame

    # An unpartitioned window is safe here: there is only one small row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part", "file")) - F.col(
        "n_tokens"
    )
    shards.withColumn("start", start_offset).drop("part").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document in `folder` as `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.select("file", "start").repartition(max(manifest.count(), 1))
    read = partial(_read_shards, folder=_qualified_uri(spark, folder))
    docs = batches.map_batches(
        shards, read, "doc_id long, start long, n_tokens long, ids binary"
    )
    return docs.withColumn(
        "doc_id", F.nullif("doc_id", F.lit(documents.NULL_ID_SENTINEL))
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """Read one document's token ids without decompressing any others. Raises `KeyError` for an unknown `doc_id`."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    (file,) = (
        manifest.filter(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))
        .agg(F.min("file"))
        .first()
    )
    if file is None:
        raise KeyError(doc_id)
    with Shard(f"{_qualified_uri(spark, folder)}/{file}") as shard:
        return shard[doc_id]


def _qualified_uri(spark: SparkSession, folder: str) -> str:
    filesystem, location = folders.resolve_path(spark, folder)
    return filesystem.makeQualified(location).toUri().toString()


def _sample_for_dictionary(
    docs: DataFrame, num_docs: int, encode: Callable, config: TokenFileConfig
) -> list[bytes]:
    """Sample short documents and return their serialized token ids for dictionary training."""
    modulus = max(num_docs // config.sample_documents, 1)
    sample_df = documents.with_document_key(docs).filter(
        F.pmod(F.xxhash64("doc"), modulus) == 0
    )
    sample_df = sample_df.filter(F.octet_length("text") <= config.short_bytes)
    sample_df = with_valid_utf8(
        sample_df.orderBy(F.xxhash64(*KEY_COLUMN_NAMES)).limit(config.sample_documents)
    )
    ids_df = batches.map_batches(
        sample_df,
        lambda stream: ({"ids": batch["ids"]} for batch in encode(stream)),
        "ids binary",
    )
    return [bytes(row.ids) for row in ids_df.collect()]


def _encode(
    stream: Batches, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> Iterator[Columns]:
    for batch in batches.split_by_bytes(stream, PORTION_BYTES):
        tokens = vocabulary.encode(batch["text"]).ended_with(end_id)
        ids = batches.to_binary_array(tokens.ids.astype(id_type), tokens.bounds)
        yield {name: batch[name] for name in KEY_COLUMN_NAMES} | {
            "n_tokens": np.diff(tokens.bounds),
            "ids": ids,
        }


def _compress(
    encoded: Iterator[Columns], dictionary: bytes, level: int, limits: np.ndarray
) -> Iterator[Columns]:
    compressor = token_format.create_compressor(dictionary, level)
    for columns in encoded:
        frames = [compressor.compress(ids) for ids in columns.pop("ids").to_pylist()]
        yield columns | {
            "part": np.searchsorted(limits, columns["doc"].to_numpy()),
            "frame": frames,
        }


def _write(
    stream: Batches, folder: str, digest: bytes, id_type: np.dtype, size: int
) -> Iterator[Columns]:
    """Write the shards of one partition. Idempotent: a retried task rewrites the same files."""
    for shard_id, shard in enumerate(batches.rebatch_by_bytes(stream, size, "frame")):
        frames, offsets = batches.flat_bytes(shard["frame"])
        part, doc, n_tokens = (
            shard[name].to_numpy() for name in ("part", "doc", "n_tokens")
        )
        index = np.rec.fromarrays(
            [doc, offsets[1:], n_tokens.cumsum()], token_format.INDEX_ENTRY
        )
        file = f"part-{part[0]:07}-{shard_id:05}.tokens"
        token_format.write_shard(f"{folder}/{file}", digest, id_type, index, frames)
        counts = {"n_documents": [len(doc)], "n_tokens": [n_tokens.sum()]}
        yield {
            "part": part[:1],
            "file": [file],
            "first_doc": doc[:1],
            "last_doc": doc[-1:],
        } | counts


def _read_shards(stream: Batches, folder: str) -> Iterator[Columns]:
    for row in (row for batch in stream for row in batch.to_pylist()):
        with Shard(f"{folder}/{row['file']}") as shard:
            decoded = iter(shard)
            for start, end in batches.slices_by_size(shard.token_bounds, PORTION_BYTES):
                ids = list(islice(decoded, end - start))
                lengths = [len(doc_tokens) for doc_tokens in ids]
                yield {
                    "doc_id": shard.doc_ids[start:end].copy(),
                    "start": row["start"] + shard.token_bounds[start:end],
                    "n_tokens": lengths,
                    "ids": batches.to_binary_array(
                        np.concatenate(ids, dtype="<u4"),
                        batches.lengths_to_offsets(lengths),
                    ),
                }
