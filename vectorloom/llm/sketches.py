"""Mergeable quantile sketches of non-negative numbers, stored as DataFrames (DDSketch; Masson et al., 2019).

A sketch counts values in logarithmically spaced buckets, so every quantile estimate is accurate to within
`RELATIVE_ERROR`. Merging sums the counts. It is lossless and order-independent, so merging across partitions, days or
groups gives exactly the sketch of the combined values. A sketch has a few hundred buckets regardless of row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Values at or below this threshold are treated as zero.
MIN_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], column: str = "value"
) -> DataFrame:
    """Build one sketch per group, returning `group_cols`, `bucket` and `count`. Nulls are ignored."""
    log_index = F.log(F.greatest(F.col(column) / MIN_VALUE, F.lit(1.0))) / math.log(
        _GAMMA
    )
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols, F.ceil(log_index).cast("int").alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values in `group_cols`."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's `count` and estimated quantiles. `quantiles` maps output column names to probabilities."""
    window = Window.partitionBy(*group_cols)
    cumulative_df = sketches.withColumns(
        {
            "_so_far": F.sum("count").over(window.orderBy("bucket")),
            "_all": F.sum("count").over(window),
        }
    )
    estimate = F.when(
        F.col("bucket") > 0,
        MIN_VALUE * 2 / (1 + _GAMMA) * F.pow(F.lit(_GAMMA), "bucket"),
    ).otherwise(0.0)
    rank_conditions = {
        name: F.col("_so_far") >= quantile * F.col("_all")
        for name, quantile in quantiles.items()
    }
    quantile_cols = [
        F.min(F.when(condition, estimate)).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
