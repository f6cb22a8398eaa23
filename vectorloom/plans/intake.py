"""Ingestion of full source exports into the store, marking only the affected rows as pending."""

import logging
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.entities import Entity
from vectorloom.operators.flags import PENDING_FLAG_COLUMN, mark_pending
from vectorloom.operators.joins import filter_by_keys, union_all
from vectorloom.operators.merge import build_change_set
from vectorloom.operators.relations import get_source_fields, with_related_list
from vectorloom.operators.staging import Staged, stage
from vectorloom.plans.changes import merge_source_rows
from vectorloom.session import run_concurrently
from vectorloom.sources import schemas
from vectorloom.sources.files import FileStore
from vectorloom.sources.store import TableStore

log = logging.getLogger(__name__)


def reload_export(store: TableStore, export: Mapping[str, DataFrame]) -> DataFrame:
    """Sync the source tables named in `export` to its contents, ignoring its pending flags and deduplicating rows.

    Returns each `entity` and `id` in either version with its `outcome`: 'new', 'removed', 'edited' (a text field
    changed), 'relinked' (its list of related rows changed) or 'kept'. New, edited and relinked rows are marked pending.
    All schemas are validated before any table is written. Nothing is encoded, and the reload is idempotent.
    """
    for name, rows in export.items():
        schemas.check_columns(name, rows.schema, store.source(name).schema)
    export = {name: rows.drop(PENDING_FLAG_COLUMN) for name, rows in export.items()}
    entities = [
        entity
        for entity in store.settings.entities
        if export.keys() & set(entity.source_tables)
    ]
    diffs = dict(
        zip(
            entities,
            run_concurrently(
                store.spark,
                lambda entity: _diff_export(store, entity, export),
                entities,
            ),
        )
    )

    # Replacing a table loses the old related lists, so mark relinked rows pending first in case the job is interrupted.
    def queue_relinked(entity: Entity) -> None:
        keys = diffs[entity].frame.filter("outcome = 'relinked'").select(entity.key)
        count = diffs[entity].metrics["relinked"]
        store.entity_table(entity).update(
            keys, count, lambda rows, keys: mark_pending(rows, keys, entity.key)
        )

    def merge_changes(entity: Entity) -> None:
        changed = diffs[entity].frame.filter("differs")
        count = diffs[entity].metrics["differing"]
        if count:
            rows = filter_by_keys(
                export[entity.table], changed.select(entity.key), count
            ).dropDuplicates([entity.key])
            merge_source_rows(
                store,
                entity,
                build_change_set(
                    rows, changed.filter("outcome = 'removed'").select(entity.key)
                ),
            )

    for step in (queue_relinked, merge_changes):
        run_concurrently(store.spark, step, entities)
    for name in export.keys() - {entity.table for entity in entities}:
        table, rows = store.source_table(name), export[name].distinct()
        stored = table.read_whole().drop(PENDING_FLAG_COLUMN)
        if set(stored.columns) != set(rows.columns) or not _have_same_rows(
            stored, rows
        ):
            table.replace(rows)
    return union_all(
        diff.frame.select(
            F.lit(entity.name).alias("entity"), F.col(entity.key).alias("id"), "outcome"
        )
        for entity, diff in diffs.items()
    )


def ingest_changed_inputs(store: FileStore) -> list[str]:
    """Reload the source tables whose input files changed since the last ingestion, and return their names."""
    tables = {
        name: store.source_table(name)
        for entity in store.settings.entities
        for name in entity.source_tables
    }
    input_versions = {
        name: version
        for name, table in tables.items()
        if (version := table.newer_input())
    }
    if input_versions:
        log.info("taking in newer input for %s", ", ".join(input_versions))
        reload_export(
            store,
            {
                name: tables[name].initial.read(store.spark, tables[name].schema)
                for name in input_versions
            },
        )
        for name, version in input_versions.items():
            tables[name].note_input(version)
    return list(input_versions)


def snapshot_related_tables(store: FileStore, entity: Entity) -> None:
    """Snapshot the entity's link and related tables into the store, so later exports can be diffed against them."""
    for table in map(store.source_table, entity.source_tables[1:]):
        if not table.version():
            table.replace(table.read_whole())


def _diff_export(
    store: TableStore, entity: Entity, export: Mapping[str, DataFrame]
) -> Staged:
    """Return each key's `outcome` and a `differs` flag that is true if any column changed."""

    def build_snapshot(tables: Mapping[str, DataFrame], alias: str) -> DataFrame:
        rows, *related = (
            tables[table] if table in tables else store.source(table)
            for table in entity.source_tables
        )
        if entity.relation:
            rows = with_related_list(rows, entity.key, entity.relation, *related)
        return rows.select(entity.key, F.struct("*").alias(alias))

    def any_changed(columns: list[str]) -> Column:
        return reduce(
            or_,
            (~F.col("old")[name].eqNullSafe(F.col("new")[name]) for name in columns),
            F.lit(False),
        )

    stored_columns = store.source(entity.table).drop(PENDING_FLAG_COLUMN).columns
    has_new_columns = entity.table in export and not set(
        export[entity.table].columns
    ) <= set(stored_columns)
    outcome = (
        F.when(F.isnull("old"), "new")
        .when(F.isnull("new"), "removed")
        .when(any_changed(get_source_fields(entity)), "edited")
        .when(
            any_changed([entity.relation.field] if entity.relation else []), "relinked"
        )
        .otherwise("kept")
    )
    joined = build_snapshot({}, "old").join(
        build_snapshot(export, "new"), entity.key, "full"
    )
    outcomes = joined.select(
        entity.key,
        outcome.alias("outcome"),
        (any_changed(stored_columns) | has_new_columns).alias("differs"),
    )
    relinked_count = F.count_if(F.col("outcome") == "relinked")
    return stage(
        outcomes.distinct(), relinked=relinked_count, differing=F.count_if("differs")
    )


def _have_same_rows(stored: DataFrame, incoming: DataFrame) -> bool:
    combined = stored.withColumn("_side", F.lit(1)).unionByName(
        incoming.withColumn("_side", F.lit(-1))
    )
    return (
        combined.groupBy(*stored.columns)
        .agg(F.sum("_side").alias("_surplus"))
        .filter("_surplus != 0")
        .isEmpty()
    )
