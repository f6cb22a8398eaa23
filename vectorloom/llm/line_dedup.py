"""Deduplicate lines shared by many documents, such as menus, notices and licenses.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, which avoids skew
by spreading very frequent lines across many partitions. Each partition is processed in a single pass: a line is kept in
the first document for its hash and dropped from the rest. The output is a compressed bitmap per document, not its text.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import batches, documents
from vectorloom.llm.batches import Batches, Columns, run_start_mask
from vectorloom.llm.documents import KEY_COLUMN_NAMES, KEY_SCHEMA
from vectorloom.llm.scratch import Scratch
from vectorloom.operators.staging import stage
from vectorloom.session import ship_package

_BATCH_BYTES = 4 << 20
_HASH_COLUMNS = ["hash_high", "hash_low"]
_LINE_SCHEMA = f"hash_high long, hash_low long, {KEY_SCHEMA}, position int, n_lines int"


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return the key, `n_lines`, `n_dropped` and `keep` (see `decode_bitmap`) of each document with lines to drop.

    Lines are split on `\\n` and compared by 128-bit hash after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least `min_chars` code points that appears in at least `min_documents` documents is kept only in the
    document with the largest id, which retains all its occurrences.

    Null or empty text counts as one empty line. Rows with the same id and text count as one document, and a null id is
    treated as the smallest. Empty input returns no rows.
    """
    texts = documents.with_key_repartitioned(docs).select(
        *KEY_COLUMN_NAMES, F.col("text").cast("binary")
    )
    sort_keys = [*_HASH_COLUMNS, F.desc("doc"), F.desc("variant")]
    find_duplicates = partial(_find_lines_to_drop, min_documents=min_documents)
    schema = f"{_LINE_SCHEMA}, decided boolean"
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.save(
            batches.map_batches(
                texts, partial(_hash_lines, min_chars=min_chars), _LINE_SCHEMA
            )
        )
        sorted_lines = lines.frame.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "position"
        )
        first_pass = scratch.save(
            batches.map_batches(
                sorted_lines, partial(find_duplicates, whole=False), schema
            )
        ).frame

        # A hash may span a partition boundary. Only its first few documents in each partition need a second pass.
        unresolved_lines = first_pass.filter("NOT decided").drop("decided")
        colocated_lines = unresolved_lines.repartition(
            *_HASH_COLUMNS
        ).sortWithinPartitions(*sort_keys, "position")
        dropped_lines = first_pass.filter("decided").unionByName(
            batches.map_batches(
                colocated_lines, partial(find_duplicates, whole=True), schema
            )
        )
        dropped_positions = dropped_lines.groupBy(*KEY_COLUMN_NAMES, "n_lines").agg(
            F.collect_set("position").alias("dropped")
        )
        schema = f"{KEY_SCHEMA}, n_lines long, n_dropped long, keep binary"
        return stage(
            batches.map_batches(dropped_positions, _encode_bitmaps, schema)
        ).frame


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, *extra_columns: str
) -> DataFrame:
    """Remove dropped lines from `text` and append `extra_columns` from `bitmaps` (null for rows without a bitmap).

    All rows and other columns are preserved, and null text stays null.
    """
    ship_package(docs.sparkSession)
    joined = docs.join(bitmaps, documents.key_join_condition(docs, bitmaps), "left")
    # Avoid sending texts with no dropped lines to the Python UDF.
    affected_text = F.when(bitmaps["keep"].isNotNull(), docs["text"].cast("binary"))
    filtered_text = F.arrow_udf(_filter_lines, "binary")(
        affected_text, bitmaps["keep"]
    ).cast("string")
    text_index = [name.lower() for name in docs.columns].index("text")
    output_names = [*docs.columns, *extra_columns]
    temp_names = [f"_{index}" for index in range(len(output_names))]
    projected = joined.select(
        docs["*"],
        *(bitmaps[name] for name in extra_columns),
        F.coalesce(filtered_text, docs["text"]),
    )
    return (
        projected.toDF(*temp_names, "kept")
        .select(*temp_names[:text_index], "kept", *temp_names[text_index + 1 :])
        .toDF(*output_names)
    )


def remove_common_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps`. If all lines are removed, the text becomes empty."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a bitmap (raw DEFLATE, one bit per line, most significant bit first) into a mask of lines to keep."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, wbits=-15), np.uint8), count=n_lines
    ).astype(bool)


def _hash_lines(stream: Batches, min_chars: int) -> Iterator[Columns]:
    for batch in batches.split_by_bytes(stream, _BATCH_BYTES):
        locations, digests = [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            lines = text.lower().split(b"\n")
            for position, line in enumerate(map(bytes.strip, lines)):
                if (
                    len(line) >= 4 * min_chars
                    or len(line.decode(errors="replace")) >= min_chars
                ):
                    locations.append((row, position, len(lines)))
                    digests.append(xxhash.xxh3_128_digest(line))
        rows, positions, n_lines = np.array(locations, np.int32).reshape(-1, 3).T
        hashes = dict(
            zip(
                _HASH_COLUMNS,
                np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T,
                strict=True,
            )
        )
        yield hashes | {name: batch[name].take(rows) for name in KEY_COLUMN_NAMES} | {
            "position": positions,
            "n_lines": n_lines,
        }


def _find_lines_to_drop(
    stream: Batches, min_documents: int, whole: bool
) -> Iterator[Columns]:
    """Yield the lines to drop from a sorted partition, plus any left unresolved at its boundaries.

    `whole` means that no hash spans partitions, so every line can be resolved. Once a hash reaches `min_documents`,
    later documents drop the line immediately, so only lines from the current hash's first few documents are buffered.
    """

    def with_decided_flag(lines: pa.RecordBatch, decided: bool) -> Columns:
        return batches.batch_to_columns(lines) | {
            "decided": np.full(len(lines), decided)
        }

    buffered_lines, first_hash = None, None
    for batch, is_last_batch in _with_last_flag(stream):
        lines = (
            batch
            if buffered_lines is None
            else pa.concat_batches([buffered_lines, batch])
        )
        hash_high, hash_low, doc, variant = (
            lines[name].to_numpy() for name in (*_HASH_COLUMNS, *KEY_COLUMN_NAMES)
        )
        first_hash = first_hash or (hash_high[0], hash_low[0])
        is_run_start = run_start_mask(hash_high, hash_low)
        run_ids = np.cumsum(is_run_start) - 1
        cumulative_docs = np.cumsum(run_start_mask(hash_high, hash_low, doc, variant))
        doc_rank = cumulative_docs - cumulative_docs[is_run_start][run_ids]
        doc_frequency = doc_rank[np.roll(is_run_start, -1)][run_ids] + 1

        is_leading = doc_rank < max(min_documents, 1)
        in_last_run = run_ids == run_ids[-1]
        should_buffer = is_leading & in_last_run & (not is_last_batch)
        at_boundary = in_last_run | (
            (hash_high == first_hash[0]) & (hash_low == first_hash[1])
        )
        is_unresolved = is_leading & at_boundary & ~should_buffer & (not whole)
        yield with_decided_flag(
            lines.filter(
                (doc_rank > 0)
                & (doc_frequency >= min_documents)
                & ~should_buffer
                & ~is_unresolved
            ),
            True,
        )
        yield with_decided_flag(lines.filter(is_unresolved), False)
        buffered_lines = lines.filter(should_buffer)


def _with_last_flag(stream: Batches) -> Iterator[tuple[pa.RecordBatch, bool]]:
    previous = None
    for batch in stream:
        if previous is not None:
            yield previous, False
        previous = batch
    if previous is not None:
        yield previous, True


def _encode_bitmaps(stream: Batches) -> Iterator[Columns]:
    def encode_bitmap(n_lines: int, dropped_positions: list[int]) -> bytes:
        keep_mask = np.ones(n_lines, bool)
        keep_mask[dropped_positions] = False
        return zlib.compress(np.packbits(keep_mask).tobytes(), wbits=-15)

    for batch in stream:
        bitmaps = list(
            map(
                encode_bitmap,
                batch["n_lines"].to_pylist(),
                batch["dropped"].to_pylist(),
            )
        )
        counts = {
            "n_lines": batch["n_lines"],
            "n_dropped": batch["dropped"].value_lengths(),
        }
        yield {name: batch[name] for name in KEY_COLUMN_NAMES} | counts | {
            "keep": bitmaps
        }


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: bytes | None, bitmap: bytes | None) -> bytes | None:
        if text is None:
            return None
        lines = text.split(b"\n")
        return b"\n".join(compress(lines, decode_bitmap(bitmap, len(lines))))

    return pa.array(
        list(map(filter_text, texts.to_pylist(), bitmaps.to_pylist())), pa.binary()
    )
