"""Upserts and deletes expressed as a query, for table formats that do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.operators.joins import broadcast_if_small

# When true, the change deletes its key. If the column is absent, all changes are upserts.
DELETE_FLAG_COLUMN = "_removed"


def build_change_set(upserts_df: DataFrame, delete_keys_df: DataFrame) -> DataFrame:
    """Combine rows to upsert and a disjoint set of keys to delete into one change set."""
    deletes_df = delete_keys_df.withColumn(DELETE_FLAG_COLUMN, F.lit(True))
    return upserts_df.withColumn(DELETE_FLAG_COLUMN, F.lit(False)).unionByName(
        deletes_df, allowMissingColumns=True
    )


def merge_rows(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    key_count: int | None = None,
    replaced_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Merge `changes_df`, which must have at most one row per key, into `target_df`. The merge is idempotent.

    If `key_count` is given and small, the changed keys are broadcast to avoid shuffling `target_df`. Callers that know
    which of those keys can exist in `target_df` may pass them as `replaced_keys_df`, with their count as `key_count`.
    """
    replaced_keys_df = (
        changes_df.select(*key) if replaced_keys_df is None else replaced_keys_df
    )
    unchanged_df = target_df.join(
        broadcast_if_small(replaced_keys_df, key_count), list(key), "left_anti"
    )
    if DELETE_FLAG_COLUMN in changes_df.columns:
        changes_df = changes_df.filter(~F.col(DELETE_FLAG_COLUMN)).drop(
            DELETE_FLAG_COLUMN
        )
    return unchanged_df.select(*target_df.columns).unionByName(
        changes_df, allowMissingColumns=True
    )
