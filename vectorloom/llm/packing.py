"""Pack documents into fixed-length training sequences with little padding and few splits.

Documents are tokenized once and split into pieces no longer than a sequence. A packing plan is computed from the
histogram of piece lengths (see `packing_plan`). Each piece is ranked among those of its size, and the plan maps each
rank to a sequence. Only the histogram is collected to the driver, no single task has to process all pieces of a size,
and token ids are shuffled once.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.llm import batches, documents
from vectorloom.llm.batches import Batches, Columns
from vectorloom.llm.packing_plan import Plan, plan_packing
from vectorloom.llm.tokenizing import PORTION_BYTES, Vocabulary, with_valid_utf8
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.staging import stage
from vectorloom.session import create_local_df

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, task int, size int, rank long"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequences of `window` tokens, using `sizes` length buckets and patterns of up to `depth` pieces.

    Some length distributions pack poorly, such as when all pieces are just over half a window. If the plan's padding
    ratio exceeds `max_padding`, the pieces of its least-filled patterns are concatenated and split instead.
    """

    window: int = 2048
    sizes: int = 256
    depth: int = 3
    max_padding: float = 0.005

    def __post_init__(self):
        if self.window % self.sizes:
            raise ValueError("the window must be a multiple of the number of sizes")


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and assign each token to exactly one sequence.

    Each sequence has a zero-based `sequence_id`, `n_tokens`, and `input_ids`: little-endian unsigned integers of
    `id_bytes` bytes each, to be padded by the reader. `pieces` lists the source of the tokens, in order and without
    gaps: `doc_id`, the `start` offset in that document, `length`, and `doc_tokens`.

    A null or empty text encodes to just `end_id`. Every row is packed, including duplicates and rows with a null id.
    Pieces of equal size are assigned in read order. Empty input returns no sequences.
    """
    id_type = vocabulary.id_type(end_id)
    split_fn = partial(
        _split_into_pieces,
        vocabulary=vocabulary,
        end_id=end_id,
        id_type=id_type,
        packing=packing,
    )
    texts = with_valid_utf8(documents.with_key_repartitioned(docs)).select(
        "doc_id", "text"
    )
    pieces = stage(batches.map_batches(texts, split_fn, _PIECE_SCHEMA)).frame

    counts = pieces.groupBy("task", "size").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("task")
    ) - F.col("count")
    counts = stage(counts.withColumn("earlier", rank_offset))
    histogram = np.zeros(packing.sizes + 1, np.int64)
    for size, count in counts.frame.groupBy("size").agg(F.sum("count")).collect():
        histogram[size] = count

    ranked = skew_aware_join(
        pieces, counts, ["task", "size"], spread_by="rank", counts=counts.frame
    )
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("earlier"))
    assigned = _assign_to_sequences(
        ranked,
        _compute_slots(plan_packing(histogram, packing.depth), packing),
        packing,
        id_type.itemsize,
    )

    piece_struct = F.struct("seat", "doc_id", "start", "length", "doc_tokens", "ids")
    sequences = (
        assigned.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.collect_list(piece_struct).alias("pieces"))
    )
    return sequences.withColumn("pieces", F.sort_array("pieces")).select(
        "sequence_id",
        F.aggregate(
            "pieces.length", F.lit(0).cast("long"), lambda acc, length: acc + length
        ).alias("n_tokens"),
        F.transform("pieces", lambda piece: piece.dropFields("seat", "ids")).alias(
            "pieces"
        ),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("input_ids"),
        F.lit(id_type.itemsize).alias("id_bytes"),
    )


def _split_into_pieces(
    stream: Batches,
    vocabulary: Vocabulary,
    end_id: int,
    id_type: np.dtype,
    packing: PackingConfig,
) -> Iterator[Columns]:
    """Split documents into full windows and a remainder, each with its `rank` within this partition and `size`."""
    running_counts = np.zeros(packing.sizes + 1, np.int64)
    for batch in batches.split_by_bytes(stream, PORTION_BYTES):
        tokens = vocabulary.encode(batch["text"]).ended_with(end_id)
        doc_tokens = np.diff(tokens.bounds)
        piece_counts = -(-doc_tokens // packing.window)
        rows = np.arange(len(piece_counts)).repeat(piece_counts)
        starts = packing.window * batches.concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        lengths = np.minimum(doc_tokens[rows] - starts, packing.window)
        sizes = -(-lengths * packing.sizes // packing.window)
        batch_counts = np.bincount(sizes, minlength=len(running_counts))
        ranks = np.empty_like(sizes)
        ranks[np.argsort(sizes, kind="stable")] = batches.concat_ranges(
            running_counts, batch_counts
        )
        running_counts += batch_counts
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[rows],
            "ids": batches.to_binary_array(
                tokens.ids.astype(id_type), batches.lengths_to_offsets(lengths)
            ),
            "task": np.full(len(rows), TaskContext.get().partitionId()),
            "size": sizes,
            "rank": ranks,
        }


def _compute_slots(
    plan: Plan, packing: PackingConfig
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Compute the slots for each piece size, as offsets in size units into the concatenation of all sequences.

    An entry `(rank, offset, multiplicity, stride)` applies to pieces from that rank on: `multiplicity` consecutive
    pieces start at `offset`, and each following group starts `stride` later. The stride is a full sequence, except in
    patterns that exceed the padding budget. Those are stored contiguously, so some of their pieces span two sequences.
    """
    slots = defaultdict(list)
    ranks = Counter()
    offset = 0
    padding_budget = packing.max_padding * sum(
        sum(pattern) * count for pattern, count in plan.items()
    )
    for pattern, count in sorted(
        plan.items(), key=lambda entry: (-sum(entry[0]), entry[0])
    ):
        padding_budget -= (packing.sizes - sum(pattern)) * count
        stride = packing.sizes if padding_budget >= 0 else sum(pattern)
        offset_in_pattern = 0
        for size, multiplicity in Counter(pattern).items():
            slots[size].append(
                (ranks[size], offset + offset_in_pattern, multiplicity, stride)
            )
            ranks[size] += multiplicity * count
            offset_in_pattern += multiplicity * size
        offset += stride * count
    return slots


def _assign_to_sequences(
    pieces: DataFrame, slots: dict, packing: PackingConfig, id_bytes: int
) -> DataFrame:
    """Assign each piece a `sequence_id` and a global token offset (`seat`), splitting it if it spans two sequences."""
    schema = "size int, entries array<struct<rank: long, seat: long, together: long, stride: long>>"
    # Safe to broadcast: the plan has at most a few patterns per size.
    joined = pieces.join(
        F.broadcast(create_local_df(pieces.sparkSession, slots.items(), schema)), "size"
    )
    eligible_entries = F.filter("entries", lambda entry: entry["rank"] <= F.col("rank"))
    joined = joined.withColumn("entry", F.element_at(eligible_entries, -1))
    relative_rank = "(rank - entry.rank)"
    slot_offset = F.expr(
        f"entry.seat + {relative_rank} DIV entry.together * entry.stride + {relative_rank} % entry.together * size"
    )
    with_offsets = joined.withColumn(
        "seat", slot_offset * (packing.window // packing.sizes)
    )

    def build_part(offset: Column, length: Column) -> Column:
        return F.struct(
            offset.cast("long").alias("skipped"), length.alias("part_length")
        )

    head_length = F.least("length", packing.window - F.col("seat") % packing.window)
    parts = with_offsets.select(
        "*",
        F.inline(
            F.array(
                build_part(F.lit(0), head_length),
                build_part(head_length, F.col("length") - head_length),
            )
        ),
    )
    return parts.filter("part_length > 0").select(
        F.expr(f"(seat + skipped) DIV {packing.window}").alias("sequence_id"),
        (F.col("seat") + F.col("skipped")).alias("seat"),
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("part_length").alias("length"),
        "doc_tokens",
        F.expr(
            f"substring(ids, int(skipped * {id_bytes} + 1), int(part_length * {id_bytes}))"
        ).alias("ids"),
    )
