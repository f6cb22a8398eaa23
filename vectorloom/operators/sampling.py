"""Deterministic sampling for seeding, calibration and planning, based on a hash of `id` rather than row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 62


def downsample(df: DataFrame, row_count: int, size: float, seed: int = 0) -> DataFrame:
    """Sample approximately `size` rows, or return all rows if `row_count` is at most `size`."""
    return (
        df
        if row_count <= size
        else df.filter(_hash_bucket(seed) < int(_HASH_BUCKETS * size / row_count))
    )


def sample(df: DataFrame, row_count: int, size: int, seed: int = 0) -> DataFrame:
    """Sample at most `size` rows in pseudorandom order. Downsampling first keeps the per-task sort small."""
    return (
        downsample(df, row_count, 1.2 * size + 64, seed)
        .orderBy(_hash_bucket(seed), "id")
        .limit(size)
    )


def uniform_hash(seed: int) -> Column:
    """Hash each row's `id` to a uniformly distributed value in [0, 1)."""
    return F.shiftright(_hash_bucket(seed), 10) / float(_HASH_BUCKETS >> 10)


def _hash_bucket(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(_HASH_BUCKETS))
