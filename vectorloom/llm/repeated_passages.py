"""Exact substring deduplication: remove every long passage that occurs more than once, using suffix arrays.

1. `passage_sieve` filters out text that cannot be duplicated and groups the rest into families of likely duplicates.
2. The passages are sorted by family and split into equally sized shards. A very large family spans many shards.
3. A suffix array is built for each shard. Adjacent suffixes with a common prefix of a full window are duplicates.
4. A family at a shard boundary may continue in other shards, so the shard emits that family's distinct suffixes as
   a sorted run. Runs are merged by binary search to find cross-shard duplicates.

Every removal is based on an exact byte comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import batches, documents, suffix_arrays
from vectorloom.llm.batches import Batches, Columns
from vectorloom.llm.documents import KEY_COLUMN_NAMES, KEY_SCHEMA
from vectorloom.llm.passage_sieve import PASSAGE_WINDOWS, find_candidate_passages
from vectorloom.llm.scratch import Scratch
from vectorloom.operators.staging import stage

# Target input size per task, in bytes of passages or of suffixes to merge.
TASK_BYTES = 16 << 20

_RUN_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that also occurs at another position.

    All occurrences are removed, including the first. They may overlap or share a document, but never span documents.
    Returns `doc_id`, `n_bytes`, the maximal removed `spans` as byte ranges `(start, end)`, and the `kept` bytes, which
    are binary because a span can end mid-character. `shard_bytes` controls task memory and does not affect the result.

    Null text is treated as empty, and short text is kept in full. Rows with the same id and text count as one document,
    so duplicate rows do not match each other. A null id is treated like any other id. Empty input returns no rows.
    """
    spans = find_repeated_spans(docs, min_bytes, shard_bytes)
    joined = (
        documents.with_document_key(docs)
        .join(spans, KEY_COLUMN_NAMES, "left")
        .select("doc_id", F.col("text").cast("binary"), "spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return batches.map_batches(joined, _remove_spans, schema)


def find_repeated_spans(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return the key and the sorted, possibly overlapping duplicate `spans` of each document that has any."""
    if (
        window < 1
        or not 0
        < shard_bytes
        <= suffix_arrays.MAX_SYMBOLS // 2 - PASSAGE_WINDOWS - window
    ):
        raise ValueError(
            "the window must be positive, and a shard and a window must stay below 1 MB together"
        )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    with Scratch(docs.sparkSession) as scratch:
        passages = find_candidate_passages(docs, window, scratch)
        num_tasks = 1 + max(
            passages.size_in_bytes // TASK_BYTES,
            min(cores - 1, passages.size_in_bytes // shard_bytes),
        )
        sort_cols = ["family", *KEY_COLUMN_NAMES, "start"]
        sorted_passages = passages.frame.repartitionByRange(
            num_tasks, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        search = partial(_search_shards, window=window, shard_bytes=shard_bytes)
        results_df = batches.map_batches(
            sorted_passages, search, f"{_SPAN_SCHEMA}, run binary, run_bytes long"
        )
        results = scratch.save(results_df, run_bytes=F.sum("run_bytes"))

        merges = 1 + (results.metrics["run_bytes"] or 0) // TASK_BYTES
        runs = results.frame.filter("run IS NOT NULL").select("run")
        runs = batches.map_batches(
            runs,
            partial(_partition_runs, window=window, merges=merges),
            "merge long, run binary",
        )
        runs = runs.repartition(merges, "merge").sortWithinPartitions("merge")
        cross_shard_spans = batches.map_batches(
            runs, partial(_merge_runs, window=window), _SPAN_SCHEMA
        )
        spans = (
            results.frame.filter("doc IS NOT NULL")
            .select(cross_shard_spans.columns)
            .unionByName(cross_shard_spans)
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        return stage(
            spans.groupBy(*KEY_COLUMN_NAMES).agg(sorted_spans.alias("spans"))
        ).frame


def _suffix_dtype(window: int) -> np.dtype:
    """Return the suffix record dtype: first `window` bytes, position, and whether its shard flagged it as a duplicate."""
    return np.dtype(
        [
            ("prefix", f"S{window}"),
            ("doc", "<i8"),
            ("variant", "<i4"),
            ("start", "<i4"),
            ("known", "?"),
        ]
    )


def _search_shards(stream: Batches, window: int, shard_bytes: int) -> Iterator[Columns]:
    """Yield the duplicate spans within each shard, and sorted runs of suffixes that may occur in other shards."""
    for shard in batches.rebatch_by_bytes(stream, shard_bytes, "text"):
        data, offsets = batches.flat_bytes(shard["text"])
        family, doc, variant, start = (
            shard[name].to_numpy() for name in ("family", *KEY_COLUMN_NAMES, "start")
        )
        # Terminate each passage with a unique sentinel so that no match extends into the next passage.
        row_indices = np.arange(len(shard))
        symbols = np.insert(data.astype(np.int32), offsets[1:], 256 + row_indices)
        symbol_rows = row_indices.repeat(np.diff(offsets) + 1)
        shift = start - offsets[:-1] - row_indices

        suffix_array = suffix_arrays.build_suffix_array(symbols)
        matches_previous = (
            suffix_arrays.build_lcp_array(symbols, suffix_array, window) >= window
        )
        is_duplicate = np.zeros(len(symbols), bool)
        is_duplicate[suffix_array] = matches_previous | np.roll(matches_previous, -1)
        match_starts, match_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        rows = symbol_rows[match_starts]
        span = {
            "start": match_starts + shift[rows],
            "end": match_ends + shift[rows] + window - 1,
        }
        yield {"doc": doc[rows], "variant": variant[rows]} | span

        at_boundary = (family == family[0]) | (family == family[-1])
        last_start = np.where(at_boundary, offsets[1:] + row_indices - window, -1)
        distinct_suffixes = suffix_array[~matches_previous]
        boundary_suffixes = distinct_suffixes[
            distinct_suffixes <= last_start[symbol_rows[distinct_suffixes]]
        ]
        for positions in np.array_split(
            boundary_suffixes, 1 + len(boundary_suffixes) * window // _RUN_BYTES
        ):
            rows = symbol_rows[positions]
            run = np.empty(len(positions), _suffix_dtype(window))
            run["prefix"] = (
                sliding_window_view(data, window)[positions - rows]
                .view(f"S{window}")
                .ravel()
            )
            run["doc"], run["variant"] = doc[rows], variant[rows]
            run["start"], run["known"] = (
                positions + shift[rows],
                is_duplicate[positions],
            )
            yield {
                "run": [zstandard.compress(run.tobytes(), 1)],
                "run_bytes": [run.nbytes],
            }


def _decompress_run(run: bytes, window: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), _suffix_dtype(window))


def _partition_runs(stream: Batches, window: int, merges: int) -> Iterator[Columns]:
    """Hash-partition each run by suffix into `merges` partitions, which avoids skew. Each part stays sorted."""
    weights = batches.odd_constants(window, seed=5)
    compressor = zstandard.ZstdCompressor(1)
    for batch in stream:
        for compressed_run in batch["run"]:
            run = _decompress_run(compressed_run.as_py(), window)
            prefixes = run.view(np.uint8).reshape(-1, run.itemsize)[:, :window]
            merge_ids = (
                batches.splitmix64(np.einsum("ij,j->i", prefixes, weights)) % merges
            ).astype(np.int64)
            order = np.argsort(merge_ids, kind="stable")
            starts = np.flatnonzero(batches.run_start_mask(merge_ids[order]))
            parts = np.split(run[order], starts)[1:]
            yield {
                "merge": merge_ids[order][starts],
                "run": [compressor.compress(part.tobytes()) for part in parts],
            }


def _merge_runs(stream: Batches, window: int) -> Iterator[Columns]:
    rows = (row for batch in stream for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter("merge")):
        for matches in suffix_arrays.find_shared_prefixes(
            _decompress_run(row["run"], window) for row in group
        ):
            new = matches[~matches["known"]]
            yield {name: new[name].copy() for name in (*KEY_COLUMN_NAMES, "start")} | {
                "end": new["start"] + window
            }


def _remove_spans(stream: Batches) -> Iterator[Columns]:
    """Merge adjacent or overlapping spans and remove their bytes from each text."""
    for batch in batches.split_by_bytes(stream, _BATCH_BYTES):
        data, offsets = batches.flat_bytes(batch["text"])
        rows = batch["spans"].value_parent_indices().to_numpy()
        starts, ends = (
            field.to_numpy() + offsets[rows]
            for field in batch["spans"].flatten().flatten()
        )
        max_ends = np.maximum.accumulate(ends)
        is_span_start = batches.run_start_mask(rows) | (starts > np.roll(max_ends, 1))
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        fields = [
            pa.array(positions - offsets[rows], pa.int32())
            for positions in (starts, ends)
        ]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": batches.to_list_array(
                pa.StructArray.from_arrays(fields, ["start", "end"]), span_offsets
            ),
            "kept": batches.to_binary_array(
                kept_bytes,
                offsets - batches.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
