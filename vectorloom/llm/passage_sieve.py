"""Prefilter text for suffix array deduplication, and group it so that identical substrings are co-located.

A window is a substring of the minimum duplicate length. Its anchor (minimizer) is the shorter substring in it with the
lowest hash, so identical windows have identical anchors. A window whose anchor is unique in the corpus cannot be a
duplicate. All other windows are kept and assigned a grouping key, `family`, that depends only on the anchor. Hash
collisions only produce extra candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import batches, documents
from vectorloom.llm.batches import Batches, Columns, run_start_mask
from vectorloom.llm.documents import KEY_COLUMN_NAMES, KEY_SCHEMA
from vectorloom.llm.scratch import MaterializedTable, Scratch
from vectorloom.operators.joins import skew_aware_join

# Maximum number of windows per passage.
PASSAGE_WINDOWS = 4096

_SCAN_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20
_WEIGHTS = batches.odd_constants(64, seed=3)
_BYTE_HASHES = batches.splitmix64(batches.odd_constants(256, seed=4))


def find_candidate_passages(
    docs: DataFrame, window: int, scratch: Scratch
) -> MaterializedTable:
    """Return passages (`family`, document key, `start`, `text`) that cover each possibly duplicated window once."""
    text = F.col("text").cast("binary").alias("text")
    schema = f"anchor long, {KEY_SCHEMA}, start int, windows int, occurrences int"
    keyed_texts = documents.with_key_repartitioned(docs).select(*KEY_COLUMN_NAMES, text)
    anchor_runs = scratch.save(
        batches.map_batches(
            keyed_texts, partial(_find_anchor_runs, window=window), schema
        )
    ).frame

    # The family id is one location where the anchor occurs. Consecutive anchors in duplicated text resolve to the
    # same location, so duplicates are shuffled as long passages rather than as overlapping windows.
    location = F.shiftleft(F.xxhash64(*KEY_COLUMN_NAMES), 20) + F.floor(
        F.col("start") / PASSAGE_WINDOWS
    )
    anchors = anchor_runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("count"), F.min(location).alias("family")
    )
    shared_anchors = scratch.save(anchors.filter("count > 1"))
    candidates = skew_aware_join(
        anchor_runs,
        shared_anchors,
        ["anchor"],
        spread_by="doc",
        counts=shared_anchors.frame,
    )
    candidates = scratch.save(
        candidates.select(*KEY_COLUMN_NAMES, "start", "windows", "family")
    ).frame

    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "windows", "family")))
    by_document = (
        candidates.repartition(*KEY_COLUMN_NAMES)
        .groupBy(*KEY_COLUMN_NAMES)
        .agg(sorted_runs.alias("suspects"))
    )
    texts = (
        documents.with_document_key(docs)
        .select(*KEY_COLUMN_NAMES, text)
        .repartition(*KEY_COLUMN_NAMES)
    )
    candidate_docs = texts.join(by_document, KEY_COLUMN_NAMES).sortWithinPartitions(
        *KEY_COLUMN_NAMES
    )
    schema = f"family long, {KEY_SCHEMA}, start int, text binary"
    return scratch.save(
        batches.map_batches(
            candidate_docs, partial(_extract_passages, window=window), schema
        )
    )


def _find_anchor_runs(stream: Batches, window: int) -> Iterator[Columns]:
    """Emit one row per run of consecutive windows with the same anchor."""
    for batch in batches.split_by_bytes(stream, _BATCH_BYTES):
        data, offsets = batches.flat_bytes(batch["text"])
        chunk_runs = [
            _scan(data, offsets, chunk_start, window)
            for chunk_start in range(0, len(data) - window + 1, _SCAN_BYTES)
        ]
        if chunk_runs:
            rows, anchors, starts, window_counts, occurrences = map(
                np.concatenate, zip(*chunk_runs, strict=True)
            )
            columns = {
                "anchor": anchors,
                "start": starts,
                "windows": window_counts,
                "occurrences": occurrences,
            }
            yield columns | {name: batch[name].take(rows) for name in KEY_COLUMN_NAMES}


def _scan(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, window: int
) -> tuple[np.ndarray, ...]:
    """Find anchor runs in the `_SCAN_BYTES` windows from `chunk_start`, skipping windows that cross a text boundary."""
    anchor_width = max(1, 3 * window // 5)
    hashes = _BYTE_HASHES[data[chunk_start : chunk_start + _SCAN_BYTES + window - 1]]
    for step, weight in zip(_doubling_steps(anchor_width), _WEIGHTS, strict=False):
        hashes = hashes[:-step] * weight + (hashes[step:] ^ (hashes[step:] >> 29))
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minimizers = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window - anchor_width + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_run_start = run_start_mask(minimizers)
    is_run_start[
        offsets[(offsets >= chunk_start) & (offsets < chunk_start + len(is_run_start))]
        - chunk_start
    ] = True
    starts = np.flatnonzero(is_run_start) + chunk_start
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], chunk_start + len(is_run_start)),
        offsets[rows + 1] - window + 1,
    )
    rows, starts, ends = (column[ends > starts] for column in (rows, starts, ends))
    anchors = hashes[minimizers[starts - chunk_start] & index_mask].view(np.int64)

    # Periodic text repeats the same anchor. Collapse consecutive repeats into one row with an occurrence count.
    first_indices = np.flatnonzero(run_start_mask(rows, anchors))
    occurrences = np.diff(first_indices, append=len(rows))
    window_counts = ends[first_indices + occurrences - 1] - starts[first_indices]
    return (
        rows[first_indices],
        anchors[first_indices],
        starts[first_indices] - offsets[rows[first_indices]],
        window_counts,
        occurrences,
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that extend a per-position value to a sliding aggregate over `width` positions."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _extract_passages(stream: Batches, window: int) -> Iterator[Columns]:
    """Merge adjacent runs of the same family and extract their bytes, using only the first row per document key."""
    last_key = None
    for batch in batches.split_by_bytes(stream, _BATCH_BYTES):
        doc, variant = (batch[name].to_numpy() for name in KEY_COLUMN_NAMES)
        is_new_key = run_start_mask(doc, variant)
        is_new_key[0], last_key = (doc[0], variant[0]) != last_key, (
            doc[-1],
            variant[-1],
        )

        rows = batch["suspects"].value_parent_indices().to_numpy()
        starts, window_counts, families = (
            field.to_numpy() for field in batch["suspects"].flatten().flatten()
        )
        first_indices = np.flatnonzero(
            run_start_mask(
                rows, families, starts - batches.lengths_to_offsets(window_counts)[:-1]
            )
        )
        ends = starts[first_indices] + np.add.reduceat(window_counts, first_indices)
        passage_counts = (
            -((starts[first_indices] - ends) // PASSAGE_WINDOWS)
            * is_new_key[rows[first_indices]]
        )
        first_indices = first_indices.repeat(passage_counts)
        ends = ends.repeat(passage_counts)
        starts = starts[first_indices] + PASSAGE_WINDOWS * batches.concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(ends, starts + PASSAGE_WINDOWS) + window - 1

        data, offsets = batches.flat_bytes(batch["text"])
        rows = rows[first_indices]
        spans = zip(
            (offsets[rows] + starts).tolist(),
            (offsets[rows] + ends).tolist(),
            strict=True,
        )
        texts = pa.array(
            [data[start:end].tobytes() for start, end in spans], pa.binary()
        )
        yield {
            "family": families[first_indices],
            "doc": doc[rows],
            "variant": variant[rows],
            "start": starts,
            "text": texts,
        }
