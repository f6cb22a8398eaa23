"""Pipeline entry point: optionally schedule a rebuild, refresh the selected entities, and build the search report."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.vectors import checksum
from vectorloom.operators.flags import pending
from vectorloom.operators.joins import broadcast_if_small, union_all
from vectorloom.plans import intake
from vectorloom.plans.refresh import Refresh
from vectorloom.plans.report import Report, build_search_report
from vectorloom.session import (
    run_concurrently,
    run_with_ordered_commits,
    create_local_df,
)
from vectorloom.sources.files import FileStore
from vectorloom.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """A `Refresh` for every entity (selected or not), errors by entity name, and the search report if one was built."""

    refreshes: list[Refresh]
    errors: dict[str, Exception]
    report: Report | None

    @property
    def processed(self) -> int:
        return sum(job.processed for job in self.refreshes)


class RunError(RuntimeError):
    """Raised when some entities fail to refresh. The others still complete, and `result` covers all of them."""

    def __init__(self, result: RunResult):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in result.errors.items())
        )
        self.result = result


def run(
    store: Store,
    only: Collection[str] = (),
    rebuild: bool = False,
    report_only: bool = False,
) -> RunResult:
    """Refresh the entities named in `only` (all by default) in their configured order.

    Input files that changed since the last run are ingested first, as full snapshots of their tables.
    `rebuild` then marks every row of every entity as pending, regardless of `only`, without deleting anything.
    `report_only` skips ingestion and embedding. Otherwise the search report is built only if rows were processed.
    """
    entities = store.settings.entities
    if unknown := set(only) - {entity.name for entity in entities}:
        raise ValueError(f"unknown entities: {', '.join(sorted(unknown))}")
    if store.settings.encoder is not None:
        store.settings.encoder.load()
    if isinstance(store, FileStore) and not report_only:
        intake.ingest_changed_inputs(store)
    if rebuild:
        schedule_rebuild(store)

    refreshes = [Refresh(store, entity) for entity in entities]
    selected_jobs = [job for job in refreshes if not only or job.entity.name in only]
    errors = {} if report_only else _run_refreshes(store, selected_jobs)
    refreshed_entities = [job.entity for job in selected_jobs if job.processed]
    if isinstance(store, FileStore):
        for entity in refreshed_entities:
            intake.snapshot_related_tables(store, entity)
    result = RunResult(
        refreshes,
        errors,
        build_search_report(store) if report_only or refreshed_entities else None,
    )
    log.info("processed %d rows in all", result.processed)
    if errors:
        raise RunError(result) from next(iter(errors.values()))
    return result


def schedule_rebuild(store: Store) -> None:
    """Mark every row of every entity as pending. Idempotent; raises if a table cannot be updated."""
    run_concurrently(store.spark, store.mark_all_pending, store.settings.entities)


def _run_refreshes(store: Store, refreshes: list[Refresh]) -> dict[str, Exception]:
    """Run refreshes concurrently and commit their writes in order. A failure in one does not stop the others."""

    def try_refresh(job: Refresh) -> Exception | None:
        try:
            job.finish()
        except Exception as error:
            log.error("%s could not be refreshed: %s", job.entity.name, error)
            return error
        return None

    outcomes = zip(
        refreshes,
        run_with_ordered_commits(store.spark, try_refresh, refreshes),
        strict=True,
    )
    return {job.entity.name: error for job, error in outcomes if error is not None}


def summarise(store: Store, result: RunResult) -> DataFrame:
    """Return one row per entity with the run's counters and the current table statistics.

    `vectors` and `pending` are row counts, and `checksum` covers the vectors stored by this run. `pending` is null
    for an entity whose `status` is 'failed', as its source may be unreadable.
    """
    errors = {name: str(error) for name, error in result.errors.items()}
    run_counts = create_local_df(
        store.spark,
        [
            (job.entity.name, job.found, job.processed, errors.get(job.entity.name))
            for job in result.refreshes
        ],
        "entity string, found bigint, processed bigint, error string",
    )
    summary_inputs = union_all(
        df
        for job in result.refreshes
        for df in _build_summary_inputs(store, job, job.entity.name in errors)
    )
    table_stats = summary_inputs.groupBy("entity").agg(
        F.expr("count_if(kind = 'vector') AS vectors"),
        F.expr("count_if(kind = 'pending') AS pending"),
        F.expr("sum(checksum) AS checksum"),
    )
    return run_counts.join(table_stats, "entity", "left").selectExpr(
        "entity",
        "IF(error IS NULL, 'ok', 'failed') AS status",
        "found",
        "processed",
        "coalesce(vectors, 0) AS vectors",
        "IF(error IS NULL, coalesce(pending, 0), NULL) AS pending",
        "coalesce(checksum, 0) AS checksum",
        "error",
    )


def _build_summary_inputs(store: Store, job: Refresh, failed: bool) -> list[DataFrame]:
    """Build one row per pending source row and one per vector, with a checksum for vectors stored by this run."""
    entity = job.entity
    vectors = store.vectors(job.entity)

    def to_summary_input(df: DataFrame, kind: str, row_checksum: Column) -> DataFrame:
        return df.select(F.lit(entity.name), F.lit(kind), row_checksum).toDF(
            "entity", "kind", "checksum"
        )

    row_checksum = F.lit(0.0)
    if job.stored:
        stored_keys = union_all(job.stored).toDF("key").withColumn("stored", F.lit(1))
        checksums = vectors.select(
            entity.vector_key,
            checksum("embedding", store.vector_space(entity).dimension),
        )
        vectors = checksums.toDF("key", "sum").join(
            broadcast_if_small(stored_keys, job.processed), "key", "left"
        )
        row_checksum = F.col("sum") * F.col("stored")
    pending_inputs = (
        []
        if failed
        else [
            to_summary_input(pending(store.source(entity.table)), "pending", F.lit(0.0))
        ]
    )
    return [to_summary_input(vectors, "vector", row_checksum), *pending_inputs]
