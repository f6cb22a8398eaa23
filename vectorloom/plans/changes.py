"""Incremental processing of comment changes, entity text changes and embedding model switches."""

import re
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.encoders import Encoder
from vectorloom.entities import COMMENTS, Entity
from vectorloom.functions.vectors import cosine_distance
from vectorloom.operators.embedding import (
    EncodingError,
    split_failures,
    stage_encoded_or_raise,
    stage_encoded,
)
from vectorloom.operators.flags import PENDING_FLAG_COLUMN, ensure_flag, pending
from vectorloom.operators.joins import filter_by_keys
from vectorloom.operators.key_ranges import range_filters
from vectorloom.operators.merge import DELETE_FLAG_COLUMN
from vectorloom.operators.ranking import latest_per_key
from vectorloom.operators.relations import get_source_fields
from vectorloom.operators.staging import stage
from vectorloom.plans.refresh import encode_rows, log_failed_rows
from vectorloom.plans.texts import with_texts
from vectorloom.plans.views import read_searchable_vectors, read_stored_vectors
from vectorloom.sources import schemas
from vectorloom.sources.store import Store, TableStore, VectorSpace
from vectorloom.sources.tables import Table

# Changes to a comment are ordered by these columns, regardless of arrival order. The greatest is the latest.
CHANGE_ORDER = ["changed_at", "change_id"]

_FINGERPRINT_SCHEMA = "fingerprint binary"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each comment, with `DELETE_FLAG_COLUMN` true for deletes."""
    return latest_per_key(changes, ["comment_id"], CHANGE_ORDER).withColumn(
        DELETE_FLAG_COLUMN, F.col("change_type") == "delete"
    )


def apply_comment_changes(store: TableStore, changes: DataFrame) -> None:
    """Merge a change feed of inserts, updates and deletes into the comments table."""
    comment_id = F.col("comment_id").alias("id")
    updated_at = F.col("changed_at").alias("updated_at")
    rows = get_latest_changes(changes).select(
        comment_id,
        *get_source_fields(COMMENTS),
        "course_id",
        updated_at,
        DELETE_FLAG_COLUMN,
    )
    merge_source_rows(store, COMMENTS, rows)


def merge_source_rows(store: TableStore, entity: Entity, rows: DataFrame) -> None:
    """Upsert source `rows`, one per key, and delete those with `DELETE_FLAG_COLUMN` true.

    A row is marked pending only if it is new or one of its text fields changed, so the merge is idempotent.
    Columns missing from `rows` keep their stored values, and unchanged rows are not written.
    """
    table = store.entity_table(entity)
    key = entity.key
    update_columns = [
        name
        for name in rows.columns
        if name not in (key, PENDING_FLAG_COLUMN, DELETE_FLAG_COLUMN)
    ]
    delete_flag = (
        F.col(DELETE_FLAG_COLUMN)
        if DELETE_FLAG_COLUMN in rows.columns
        else F.lit(False).alias(DELETE_FLAG_COLUMN)
    )
    incoming = stage(
        rows.select(
            key,
            delete_flag,
            *(F.col(name).alias(f"_new_{name}") for name in update_columns),
        )
    )

    existing = ensure_flag(table.holding(incoming.frame.select(key), incoming.rows))
    new_values = {name: F.col(f"_new_{name}") for name in update_columns}

    def is_unchanged(columns: list[str]) -> Column:
        old_values = {
            name: F.col(name) if name in existing.columns else F.lit(None)
            for name in columns
            if name in new_values
        }
        return reduce(
            and_,
            (old.eqNullSafe(new_values[name]) for name, old in old_values.items()),
            F.isnotnull("_known"),
        )

    pending_flag = F.when(
        is_unchanged(get_source_fields(entity)), F.col(PENDING_FLAG_COLUMN)
    ).otherwise(True)
    joined = incoming.frame.join(
        existing.withColumn("_known", F.lit(True)), key, "left"
    )
    changed = joined.filter(
        F.when(F.col(DELETE_FLAG_COLUMN), F.isnotnull("_known")).otherwise(
            ~is_unchanged(update_columns)
        )
    )
    columns = dict.fromkeys(existing.columns + update_columns)
    change_set = stage(
        changed.withColumns(new_values | {PENDING_FLAG_COLUMN: pending_flag}).select(
            *columns, DELETE_FLAG_COLUMN
        )
    )
    table.merge(change_set.frame, change_set.rows)


def refresh_by_content(store: TableStore, entity: Entity) -> DataFrame:
    """Sync the vectors with the source rows by content hash, ignoring pending flags.

    Each vector is stored with a `fingerprint` of its text and encoder. Only rows whose fingerprint differs are encoded,
    and orphaned vectors are deleted. Returns each key with its `outcome`: 'new', 'changed', 'kept' or 'removed'.
    Results are saved in batches. If any texts fail to encode, `EncodingError` is raised after all others are saved,
    so a rerun after a failure or interruption processes only the remaining rows.
    """
    return _sync_vectors_by_fingerprint(
        store,
        entity,
        store.encoder_for(entity),
        store.vector_table(entity, _FINGERPRINT_SCHEMA),
    )


def _sync_vectors_by_fingerprint(
    store: TableStore, entity: Entity, encoder: Encoder, table: Table
) -> DataFrame:
    key, rows = entity.key, store.source(entity.table)

    def build_fingerprinted_texts(df: DataFrame) -> DataFrame:
        fingerprint = F.unhex(
            F.sha2(F.concat(F.lit(f"{encoder.name}/{encoder.dimension}/"), "text"), 256)
        )
        return with_texts(store, entity, df).select(
            key, "text", fingerprint.alias("fingerprint")
        )

    stored = (
        table.read()
        .select(entity.vector_key, "fingerprint", F.lit(True))
        .toDF(key, "before", "stored")
    )
    outcome = (
        F.when(F.isnull("stored"), "new")
        .when(F.isnull("fingerprint"), "removed")
        .when(F.col("fingerprint") == F.col("before"), "kept")
        .otherwise("changed")
    )
    is_stale = F.col("outcome").isin("new", "changed")
    is_removed = F.col("outcome") == "removed"
    diff = (
        build_fingerprinted_texts(rows)
        .drop("text")
        .join(stored, key, "full")
        .select(key, outcome.alias("outcome"))
    )
    outcomes = stage(diff, stale=F.count_if(is_stale), gone=F.count_if(is_removed))
    result = outcomes.frame.withColumnRenamed(key, entity.vector_key)
    table.merge(
        result.filter(is_removed).select(
            entity.vector_key, F.lit(True).alias(DELETE_FLAG_COLUMN)
        ),
        outcomes.metrics["gone"],
    )

    stale_keys = outcomes.frame.filter(is_stale).select(key)
    stale_count = outcomes.metrics["stale"]
    failed_count = 0
    key_ranges = range_filters(
        stale_keys, key, stale_count, store.settings.rows_per_save
    )
    for key_range in key_ranges:
        texts = build_fingerprinted_texts(
            filter_by_keys(
                rows.filter(key_range), stale_keys.filter(key_range), stale_count
            )
        )
        encoded = encode_rows(
            store, entity, texts, encoder, ceil(stale_count / len(key_ranges))
        )
        encoded = stage_encoded(encoded.withColumnRenamed(key, entity.vector_key))
        new_vectors = split_failures(encoded.frame)[0].withColumn(
            "created_at", F.lit(store.settings.now())
        )
        table.merge(new_vectors, encoded.rows - encoded.metrics["failed"])
        failed_count += log_failed_rows(store, entity, encoded)
    if failed_count:
        raise EncodingError(
            f"{failed_count} texts could not be encoded; their errors are in the failure log"
        )
    return result


def measure_vector_drift(store: Store, entity: Entity) -> DataFrame:
    """Return the cosine `distance` between each pending row's stored and re-encoded vectors, as a dry run.

    Text edits cause large drift in a few vectors. Drift in all of them means a different encoder populated the table.
    """
    rows = pending(store.source(entity.table))
    rows = rows.join(
        read_stored_vectors(store, entity).select(F.col("id").alias(entity.key)),
        entity.key,
        "left_semi",
    )
    texts = with_texts(store, entity, rows).select(entity.key, "text")
    encoded = stage_encoded_or_raise(
        encode_rows(store, entity, texts, store.encoder_for(entity), rows.count())
    )
    joined = read_searchable_vectors(store, entity).join(
        encoded.join_side.select(entity.key, "embedding").toDF("id", "fresh"), "id"
    )
    return joined.select("id", cosine_distance("embedding", "fresh").alias("distance"))


def switch_model(store: TableStore, entity: Entity, encoder: Encoder) -> None:
    """Backfill a new vector table for the entity using `encoder`, then make it the active table.

    Searches use the old table until the backfill completes, and the old table is left unchanged. If any row fails or
    the job is interrupted, no switch happens and the next call encodes only the missing rows. After the switch, all
    jobs use `encoder` for this entity. Other entities are unaffected.
    """
    suffix = re.sub(r"[^a-z0-9]+", "_", f"{encoder.name}_{encoder.dimension}".lower())
    table_name = f"{store.settings.table_name(entity.vector_table)}_{suffix}"
    table = store.result_table(
        table_name,
        [entity.vector_key],
        f"{schemas.vectors(entity)}, {_FINGERPRINT_SCHEMA}",
    )
    _sync_vectors_by_fingerprint(store, entity, encoder, table)
    store.set_vector_space(
        entity, VectorSpace(encoder.name, encoder.dimension, table_name)
    )
