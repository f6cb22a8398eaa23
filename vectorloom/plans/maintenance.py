"""Consistency checks and repairs for sources, flags and vectors. They shuffle keys, never vectors or texts."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.entities import (
    ASSIGNMENTS_TABLE,
    COMMENTS,
    COURSE_LABEL,
    COURSES,
    INSTRUCTORS,
    RATINGS,
    Entity,
)
from vectorloom.functions.text import render_template_or_null
from vectorloom.functions.vectors import is_valid_vector
from vectorloom.operators.flags import (
    PENDING_FLAG_COLUMN,
    is_pending,
    mark_pending,
    pending,
)
from vectorloom.operators.joins import skew_aware_join, union_all
from vectorloom.operators.merge import DELETE_FLAG_COLUMN
from vectorloom.operators.staging import Staged, stage
from vectorloom.plans.views import read_entity_rows, read_stored_vectors
from vectorloom.session import as_struct, run_concurrently
from vectorloom.sources import schemas
from vectorloom.sources.store import Store, TableStore


def validate_sources(store: Store) -> DataFrame:
    """Count the violations of each data quality rule. Raises if a declared column is missing or has the wrong type."""

    def read_validated(name: str) -> DataFrame:
        rows = store.source(name)
        schemas.check_columns(
            name, rows.schema, as_struct(schemas.SOURCE_SCHEMAS[name])
        )
        return rows

    table_names = [
        COMMENTS.table,
        RATINGS.table,
        INSTRUCTORS.table,
        COURSES.table,
        ASSIGNMENTS_TABLE,
    ]
    comments, ratings, instructors, courses, links = run_concurrently(
        store.spark, read_validated, table_names
    )
    known_courses = courses.select(
        F.col("id").alias("course_id"), F.lit(True).alias("has_course")
    )
    known_instructors = instructors.select(
        F.col("id").alias("instructor_id"), F.lit(True).alias("has_instructor")
    )

    def is_null_or_empty(name: str) -> Column:
        return F.isnull(name) | (F.col(name) == "")

    def count_unmatched(match_column: str) -> Column:
        return F.sum(F.when(F.isnull(match_column), F.col("count")))

    link_counts = links.groupBy("course_id", "instructor_id").count()
    link_counts = skew_aware_join(
        link_counts, known_courses, ["course_id"], "left", spread_by="instructor_id"
    )
    per_course = comments.groupBy("course_id").agg(
        F.count("*").alias("count"),
        F.count_if(is_null_or_empty("comment_text")).alias("blank"),
    )
    return union_all(
        [
            _count_violations(
                skew_aware_join(
                    link_counts,
                    known_instructors,
                    ["instructor_id"],
                    "left",
                    spread_by="course_id",
                ),
                repeated_link=F.sum(F.col("count") - 1),
                link_without_course=count_unmatched("has_course"),
                link_without_instructor=count_unmatched("has_instructor"),
            ),
            _count_violations(
                per_course.join(known_courses, "course_id", "left"),
                comment_without_text=F.sum("blank"),
                comment_without_course=count_unmatched("has_course"),
            ),
            _count_violations(
                ratings,
                rating_without_score=F.count_if(F.isnull("course_mean")),
                score_out_of_range=F.count_if(~F.col("course_mean").between(0, 5)),
            ),
            _count_violations(
                instructors,
                instructor_without_name=F.count_if(is_null_or_empty("name")),
            ),
            _count_violations(
                courses,
                course_without_label=F.count_if(
                    render_template_or_null(COURSE_LABEL).isNull()
                ),
            ),
        ]
    )


def _count_violations(rows: DataFrame, **rules: Column) -> DataFrame:
    counts = rows.agg(
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in rules.items())
    )
    return counts.unpivot([], list(rules), "rule_name", "violations")


def audit_coverage(store: Store) -> DataFrame:
    """Reconcile each entity's source rows with its vectors.

    `outdated` rows are pending but have a vector. `lost` rows are marked processed but have no vector, so refreshes
    skip them. Vectors are classified as `orphans`, `searchable` or `unusable`.
    """

    def audit(entity: Entity) -> DataFrame:
        is_valid = is_valid_vector("embedding", store.vector_space(entity).dimension)
        vectors = read_stored_vectors(store, entity).select(
            "id", is_valid.alias("usable")
        )
        rows = read_entity_rows(store, entity, is_pending().alias("waiting"))
        counts = rows.join(vectors, "id", "full").selectExpr(
            "count(waiting) AS source_rows",
            "count_if(waiting) AS pending",
            "count(usable) AS vectors",
            "count_if(waiting IS NULL) AS orphans",
            "count_if(waiting IS NOT NULL AND usable) AS searchable",
            "count_if(waiting IS NOT NULL AND NOT usable) AS unusable",
            "count_if(waiting AND usable IS NOT NULL) AS outdated",
            "count_if(NOT waiting AND usable IS NULL) AS lost",
        )
        return counts.select(F.lit(entity.name).alias("entity"), "*")

    return union_all(map(audit, store.settings.entities))


def requeue_stale(
    store: TableStore, entity: Entity, edited_at: str | None = None
) -> DataFrame:
    """Requeue processed rows whose vector is 'missing' or 'unusable', or that were 'edited' after encoding.

    `edited_at` names the last-modified timestamp column. Returns the `id` and `reason` of each requeued row.
    """
    last_edit = F.col(edited_at) if edited_at else F.lit(None).cast("timestamp")
    processed = read_entity_rows(
        store, entity, PENDING_FLAG_COLUMN, last_edit.alias("last_edit")
    ).filter(~F.col(PENDING_FLAG_COLUMN))
    is_valid = is_valid_vector("embedding", store.vector_space(entity).dimension)
    vectors = store.vectors(entity).select(
        F.col(entity.vector_key).alias("id"), is_valid.alias("usable"), "created_at"
    )
    reason = (
        F.when(F.isnull("usable"), "missing")
        .when(~F.col("usable"), "unusable")
        .when(F.col("last_edit") > F.col("created_at"), "edited")
    )
    stale = stage(
        processed.join(vectors, "id", "left")
        .select("id", reason.alias("reason"))
        .dropna()
    )
    _requeue(store, entity, stale)
    return stale.frame


def propagate_flags(store: TableStore) -> DataFrame:
    """Requeue processed rows whose text lists pending related rows, and return the count of those as `causes`.

    All flags are read before any is written, so they propagate only one hop.
    """
    entities = [entity for entity in store.settings.entities if entity.relation]

    def find_affected_rows(entity: Entity) -> Staged:
        relation = entity.relation
        links = store.source(relation.link_table).select(
            relation.own_column, relation.related_column
        )
        pending_keys = pending(store.source(relation.related_table)).select(
            F.col(relation.related_key).alias("related")
        )
        links = skew_aware_join(
            links.toDF("id", "related").distinct(), pending_keys, ["related"]
        )
        pending_counts = links.groupBy("id").agg(F.count("*").alias("causes"))
        return stage(
            pending_counts.join(
                read_entity_rows(store, entity, PENDING_FLAG_COLUMN).filter(
                    ~F.col(PENDING_FLAG_COLUMN)
                ),
                "id",
                "left_semi",
            )
        )

    affected = dict(
        zip(entities, run_concurrently(store.spark, find_affected_rows, entities))
    )
    run_concurrently(
        store.spark, lambda entity: _requeue(store, entity, affected[entity]), entities
    )
    return union_all(
        rows.frame.select(F.lit(entity.name).alias("entity"), "*")
        for entity, rows in affected.items()
    )


def _requeue(store: TableStore, entity: Entity, staged: Staged) -> None:
    if staged.rows:
        keys = staged.frame.select(F.col("id").alias(entity.key))
        store.entity_table(entity).update(
            keys, staged.rows, partial(mark_pending, key=entity.key)
        )


def purge_orphans(store: TableStore) -> DataFrame:
    """Delete vectors with no matching source row. Raises on an unreadable source without deleting its vectors."""

    def purge(entity: Entity) -> DataFrame:
        table = store.vector_table(entity)
        source_keys = store.source(entity.table).select(
            F.col(entity.key).alias(entity.vector_key)
        )
        orphans = stage(
            table.read()
            .select(entity.vector_key)
            .join(source_keys, entity.vector_key, "left_anti")
        )
        if orphans.rows:
            table.merge(
                orphans.frame.withColumn(DELETE_FLAG_COLUMN, F.lit(True)), orphans.rows
            )
        return table.read().select(
            F.lit(entity.name).alias("entity"),
            F.lit(orphans.rows).cast("bigint").alias("removed"),
            F.count("*").alias("kept"),
            F.min("created_at").alias("oldest_kept"),
        )

    return union_all(run_concurrently(store.spark, purge, store.settings.entities))
