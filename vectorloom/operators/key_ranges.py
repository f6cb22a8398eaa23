"""Key range partitioning, for partitioning a table or splitting a long job into batches."""

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.operators.sampling import sample

SAMPLED_KEYS_PER_RANGE = 100


def compute_range_bounds(
    keys_df: DataFrame, num_ranges: int, row_count: int = 0, least_rows: int = 1
) -> list:
    """Return ascending bounds that split a column into up to `num_ranges` even ranges of at least `least_rows` rows.

    Passing `row_count` makes sampling cheaper for large inputs.
    """
    sampled_df = sample(
        keys_df.toDF("id").dropna(), row_count, num_ranges * SAMPLED_KEYS_PER_RANGE
    )
    values = sorted(row.id for row in sampled_df.collect())
    num_ranges = min(num_ranges, len(values) // least_rows)
    return sorted({values[len(values) * i // num_ranges] for i in range(1, num_ranges)})


def range_filters(df: DataFrame, key: str, row_count: int, size: int) -> list[Column]:
    """Return predicates on `key` that split `df` into ranges of about `size` rows and allow data skipping."""
    if row_count <= size:
        return [F.lit(True)] if row_count else []
    bounds = [
        None,
        *compute_range_bounds(df.select(key), -(-row_count // size), row_count),
        None,
    ]
    return [
        (F.lit(True) if low is None else F.col(key) >= low)
        & (F.lit(True) if high is None else F.col(key) < high)
        for low, high in pairwise(bounds)
    ]


def range_index(value: Column, bounds: Sequence[int] | Sequence[str]) -> Column:
    """Count the ascending `bounds` that are at most `value`, using binary search. Returns 0 for null."""
    if not bounds:
        return F.lit(0)
    bounds_col = F.from_json(
        F.lit(json.dumps(bounds)),
        f"array<{'string' if isinstance(bounds[0], str) else 'bigint'}>",
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_col, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
