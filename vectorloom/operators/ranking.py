"""Global and per-group top-k selection without a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.functions.vectors import quantize_score


def ranking_order(score: str = "similarity", key: str = "id") -> list[Column]:
    """Return the sort order for hits: score descending (to nine decimals, nulls last), then key ascending."""
    return [quantize_score(score).desc_nulls_last(), F.col(key)]


def top_k(
    df: DataFrame, k: int, score: str = "similarity", key: str = "id"
) -> DataFrame:
    """Return the top `k` rows by `ranking_order`, with a 1-based `rank` column."""
    sort_struct = F.struct(
        F.isnull(score), -quantize_score(score), key, F.struct(*df.columns).alias("row")
    )
    top_df = df.orderBy(*ranking_order(score, key)).limit(k)
    return (
        top_df.agg(F.sort_array(F.collect_list(sort_struct)).alias("places"))
        .select(F.posexplode("places"))
        .select((F.col("pos") + 1).alias("rank"), "col.row.*")
    )


def first_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row that sorts highest on the `order_by` columns."""
    return first_per_group(
        df, key, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")
