"""Count the tokens in each field or section of a document.

Tokens can span part boundaries, so encoding parts separately would not give the tokens the model sees. Instead, the
whole document is encoded once, and each token's character span is matched to the parts with an interval join.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import batches
from vectorloom.llm.batches import Batches, Columns
from vectorloom.llm.documents import text_or_empty
from vectorloom.llm.tokenizing import PORTION_BYTES, Vocabulary
from vectorloom.operators.staging import repartition_if_small

AttributionRule = Literal["majority", "first", "last"]


def split_sentences(text: Column | str = "text") -> Column:
    """Split text after each newline and after each space that follows `.`, `!` or `?`, preserving delimiters."""
    return F.split(text_or_empty(text), r"(?<=\n|[.!?] )(?!\z)")


def count_tokens(
    docs: DataFrame,
    parts: Column,
    vocabulary: Vocabulary,
    separator: str = "",
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Join each row's `parts` (an array of fields or sections) with `separator`, tokenize, and count tokens per part.

    Returns `doc_id`, `n_tokens`, `part_tokens` (one count per part), `separator_tokens` (tokens overlapping no part)
    and `n_crossing` (tokens overlapping multiple parts). `rule` assigns each crossing token to one part: the `first`,
    the `last`, or the one with the `majority` of its characters, with ties going to the earlier part. The part and
    separator counts therefore always sum to `n_tokens`.

    A null part is treated as empty and gets no tokens, and a null array has no parts. Rows are processed independently,
    so duplicate rows and null ids need no special handling. Empty input returns no rows.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"the rule must be one of {get_args(AttributionRule)}")
    parts = F.transform(
        F.coalesce(parts, F.array()),
        lambda part: F.make_valid_utf8(text_or_empty(part)),
    )
    parts_df = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), parts.alias("parts")), "doc_id"
    )
    schema = "doc_id long, n_tokens long, part_tokens array<int>, separator_tokens long, n_crossing long"
    return batches.map_batches(
        parts_df,
        partial(_count, vocabulary=vocabulary, separator=separator, rule=rule),
        schema,
    )


def attribute_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    part_starts: np.ndarray,
    part_ends: np.ndarray,
    rule: AttributionRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's assigned part (or -1) and overlap count. Parts must be sorted, disjoint and non-empty."""
    first_part = np.searchsorted(part_ends, starts, side="right")
    n_overlaps = np.searchsorted(part_starts, np.maximum(ends, starts + 1)) - first_part
    assigned = first_part + n_overlaps - 1 if rule == "last" else first_part
    crossing = np.flatnonzero(n_overlaps > 1)
    if rule == "majority" and len(crossing):
        span = crossing.repeat(n_overlaps[crossing])
        part = batches.concat_ranges(first_part[crossing], n_overlaps[crossing])
        overlap_len = np.minimum(ends[span], part_ends[part]) - np.maximum(
            starts[span], part_starts[part]
        )
        assigned[crossing] = part[np.lexsort((part, -overlap_len, span))][
            batches.run_start_mask(span)
        ]
    return np.where(n_overlaps > 0, assigned, -1), n_overlaps


def _count(
    stream: Batches, vocabulary: Vocabulary, separator: str, rule: AttributionRule
) -> Iterator[Columns]:
    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = batch["parts"]
        return batch.append_column(
            "text", pc.binary_join(parts, pa.scalar(separator, parts.type.value_type))
        )

    for batch in batches.split_by_bytes(map(with_text, stream), PORTION_BYTES):
        tokens = vocabulary.encode(batch["text"], spans=True)
        part_counts = batch["parts"].value_lengths().to_numpy()
        lengths = pc.utf8_length(batch["parts"].flatten()).to_numpy()
        has_leading_separator = (
            batches.concat_ranges(np.zeros_like(part_counts), part_counts) > 0
        )
        ends = np.cumsum(lengths + len(separator) * has_leading_separator)
        nonempty = np.flatnonzero(lengths)
        assigned, n_overlaps = attribute_spans(
            tokens.starts, tokens.ends, (ends - lengths)[nonempty], ends[nonempty], rule
        )
        part_tokens = np.bincount(
            nonempty[assigned[assigned >= 0]], minlength=len(lengths)
        ).astype(np.int32)
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(tokens.bounds),
            "part_tokens": batches.to_list_array(
                part_tokens, batches.lengths_to_offsets(part_counts)
            ),
            "separator_tokens": batches.count_per_segment(
                n_overlaps == 0, tokens.bounds
            ),
            "n_crossing": batches.count_per_segment(n_overlaps > 1, tokens.bounds),
        }
