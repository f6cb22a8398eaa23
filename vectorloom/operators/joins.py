"""Join helpers that broadcast only inputs known to be small and salt hot keys to handle skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from vectorloom import limits
from vectorloom.operators.staging import (
    Staged,
    is_estimated_small,
    stage,
    ensure_staged,
)

_BYTES_PER_NUMBER = 16


def broadcast_if_small(keys: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if the upper bound `max_rows` guarantees that `keys` is small. Needs fixed-width columns."""
    return F.broadcast(keys) if can_broadcast(keys, max_rows) else keys


def can_broadcast(keys: DataFrame, max_rows: int | None) -> bool:
    """Return whether `keys`, with at most `max_rows` rows, is guaranteed to fit within the broadcast limit."""
    if max_rows is None or not all(
        isinstance(field.dataType, NumericType) for field in keys.schema
    ):
        return False
    return max_rows * len(
        keys.columns
    ) * _BYTES_PER_NUMBER <= limits.BROADCAST_BYTES.of(keys.sparkSession)


def filter_by_keys(df: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Semi-join `df` to `keys`, which has at most `max_keys` rows. Small key sets are broadcast to avoid a shuffle."""
    return df.join(
        F.broadcast(keys) if can_broadcast(keys, max_keys) else keys.distinct(),
        keys.columns,
        "left_semi",
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame | Staged,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table that has few rows per key.

    A small lookup table is broadcast. Otherwise, hot keys are salted with a hash of the `spread_by` column, and
    only the lookup rows for those keys are replicated. Adaptive query execution (AQE) is not sufficient: it skips
    skew handling when the join shares its partitioning with an aggregation. If the row `count` per key is already
    known, pass it as `counts` to avoid an extra scan of `df`.
    """
    if _is_small_join(df, lookup):
        return df.join(lookup, list(on), how)
    on, lookup = list(on), ensure_staged(lookup)
    if lookup.is_small:
        return df.join(lookup.join_side, on, how)

    counts = df.groupBy(*on).count() if counts is None else counts
    required_salts = F.ceil(F.col("count") / limits.ROWS_PER_KEY.of(df.sparkSession))
    hot_keys = stage(
        counts.select(*on, required_salts.alias("_shares")).filter("_shares > 1")
    )
    if not hot_keys.rows:
        return df.join(lookup.join_side, on, how)
    num_salts = F.coalesce("_shares", F.lit(1))
    left = df.join(hot_keys.join_side, on, "left").withColumn(
        "_share", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    right = lookup.frame.join(hot_keys.join_side, on, "left")
    right = right.withColumn("_share", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        left.drop("_shares")
        .join(right.drop("_shares").hint("merge"), [*on, "_share"], how)
        .drop("_share")
    )


def _is_small_join(df: DataFrame, lookup: DataFrame | Staged) -> bool:
    """Return whether the join is so cheap under any plan that measuring `lookup` would cost more than it saves."""
    is_flat_dataframe = not isinstance(lookup, Staged) and all(
        isinstance(field.dataType, AtomicType) for field in lookup.schema
    )
    return is_flat_dataframe and is_estimated_small(lookup) and is_estimated_small(df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
