"""Data quality checks and table maintenance queries."""

from pyspark.sql import DataFrame, SparkSession

from vectorloom.entities import COMMENTS
from vectorloom.operators.flags import PENDING_FLAG_COLUMN
from vectorloom.plans import changes, maintenance
from vectorloom.plans.views import read_entity_rows
from vectorloom.queries import sql_parts as sql
from vectorloom.queries.common import create_working_store


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source data quality violations that would degrade the embedding texts or drop related rows."""
    return maintenance.validate_sources(create_working_store(spark, data_dir))


_VIOLATION_SQL_BY_RULE = {
    "repeated_link": "(FROM course_instructors EXCEPT ALL SELECT DISTINCT * FROM course_instructors)",
    "link_without_course": "course_instructors l ANTI JOIN courses c ON c.id = l.course_id",
    "link_without_instructor": "course_instructors l ANTI JOIN instructors i ON i.id = l.instructor_id",
    "comment_without_text": "survey_comments WHERE coalesce(comment_text, '') = ''",
    "comment_without_course": "survey_comments m ANTI JOIN courses c ON c.id = m.course_id",
    "rating_without_score": "survey_ratings WHERE course_mean IS NULL",
    "score_out_of_range": "survey_ratings WHERE isnan(course_mean) OR course_mean < 0 OR course_mean > 5",
    "instructor_without_name": "instructors WHERE coalesce(name, '') = ''",
    "course_without_label": "courses WHERE (course_id || course_name || semester || year) IS NULL",
}

SOURCE_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, count(*) AS violations FROM {relation}"
    for rule, relation in _VIOLATION_SQL_BY_RULE.items()
)


def vector_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each entity with its vector table, counting pending rows and orphaned, missing and searchable vectors."""
    return maintenance.audit_coverage(create_working_store(spark, data_dir))


VECTOR_COVERAGE_SQL = sql.for_each_entity(lambda entity, table, vector_table, key: f"""
        SELECT '{entity}' AS entity,
               (SELECT count(*) FROM {table}) AS source_rows,
               (SELECT count(*) FROM {table} WHERE {sql.PENDING}) AS pending,
               (SELECT count(*) FROM {vector_table}) AS vectors,
               (SELECT count(*) FROM {vector_table} v ANTI JOIN {table} s ON s.id = v.{key}) AS orphans,
               (SELECT count(*) FROM {sql.searchable(entity)}) AS searchable,
               (SELECT count(*) FROM {sql.with_vectors(entity)} WHERE embedding IS NULL) AS unusable,
               (SELECT count(*) FROM {sql.with_vectors(entity)} WHERE {sql.PENDING}) AS outdated,
               (SELECT count(*) FROM {table} s ANTI JOIN {vector_table} v ON s.id = v.{key}
                WHERE NOT embedding_needed) AS lost""")


def flag_stale_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue processed comments whose vector is missing, unusable or older than their last edit."""
    store = create_working_store(spark, data_dir)
    stale_df = maintenance.requeue_stale(store, COMMENTS, edited_at="updated_at")
    return stale_df.join(read_entity_rows(store, COMMENTS, PENDING_FLAG_COLUMN), "id")


STALE_COMMENTS_SQL = f"""
    SELECT id,
           CASE WHEN comment_id IS NULL THEN 'missing'
                WHEN NOT {sql.is_usable_vector()} THEN 'unusable'
                WHEN updated_at > created_at THEN 'edited' END AS reason,
           true AS embedding_needed
    FROM survey_comments s LEFT JOIN comment_embeddings ON comment_id = id
    WHERE NOT s.embedding_needed AND reason IS NOT NULL"""


def propagate_pending_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the instructors and courses whose text is stale because a linked row is pending."""
    return maintenance.propagate_flags(create_working_store(spark, data_dir))


PROPAGATED_FLAGS_SQL = f"""
    WITH linked AS (
        SELECT i.id AS instructor, i.{sql.PENDING} AS instructor_waits, c.id AS course, c.{sql.PENDING} AS course_waits
        FROM course_instructors l JOIN instructors i ON i.id = l.instructor_id JOIN courses c ON c.id = l.course_id)
    SELECT 'instructors' AS entity, instructor AS id, count(DISTINCT course) AS causes
    FROM linked WHERE course_waits AND NOT instructor_waits GROUP BY instructor
    UNION ALL
    SELECT 'courses', course, count(DISTINCT instructor)
    FROM linked WHERE instructor_waits AND NOT course_waits GROUP BY course"""


def purge_orphan_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete vectors that have no source row and return the removed and retained counts."""
    return maintenance.purge_orphans(create_working_store(spark, data_dir))


PURGE_COUNTS_SQL = sql.for_each_entity(lambda entity, table, vector_table, key: f"""
        SELECT '{entity}' AS entity, count(*) - count(s.id) AS removed, count(s.id) AS kept,
               min(created_at) FILTER (s.id IS NOT NULL) AS oldest_kept
        FROM {vector_table} v LEFT JOIN {table} s ON s.id = v.{key}""")


def apply_comment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CDC feed of inserts, updates and deletes into the comments and return the updated table."""
    store = create_working_store(spark, data_dir)
    changes.apply_comment_changes(store, store.source("comment_changes"))
    return store.source(COMMENTS.table)


CHANGED_COMMENTS_SQL = f"""
    SELECT c.comment_id AS id, c.question_text, c.comment_text, c.category,
           IF(s.id IS NULL OR c.question_text IS DISTINCT FROM s.question_text
                           OR c.comment_text IS DISTINCT FROM s.comment_text
                           OR c.category IS DISTINCT FROM s.category, true, s.embedding_needed) AS embedding_needed,
           c.course_id, c.changed_at AS updated_at
    FROM {sql.LATEST_CHANGES} c LEFT JOIN survey_comments s ON s.id = c.comment_id
    WHERE change_type <> 'delete'
    UNION ALL BY NAME
    SELECT * FROM survey_comments WHERE id NOT IN (SELECT comment_id FROM comment_changes)"""
