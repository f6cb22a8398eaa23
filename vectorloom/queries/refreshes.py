"""Single-table refresh queries. Each query reads its result back from the tables it wrote."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.encoders import HashingEncoder
from vectorloom.entities import COMMENTS, COURSES, INSTRUCTORS, RATINGS, Entity
from vectorloom.operators.joins import union_all
from vectorloom.operators.staging import stage
from vectorloom.plans import changes, transfer
from vectorloom.plans.refresh import Refresh, refresh, refresh_distinct_texts
from vectorloom.queries import sql_parts as sql
from vectorloom.queries.common import (
    reopen_next_day,
    vectors_with_flags,
    create_working_store,
)
from vectorloom.queries.transfer import LATEST_VALID_IMPORTS_SQL

log = logging.getLogger(__name__)

DOCUMENTS = Entity(
    name="documents",
    table="documents",
    key="doc_id",
    template="Source: {source}. Language: {lang}. Text: {text}",
    vector_table="document_embeddings",
    vector_key="doc_id",
)


def _refresh_and_read_vectors(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    store = create_working_store(spark, data_dir)
    refresh(store, entity)
    return vectors_with_flags(store, entity)


def refresh_comment_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the pending comments, upsert their vectors and clear their flags."""
    return _refresh_and_read_vectors(spark, data_dir, COMMENTS)


REFRESHED_COMMENT_VECTORS_SQL = sql.vectors_with_flags(
    "comments", sql.pending_texts("comments")
)


def refresh_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the pending ratings, upsert their vectors and clear their flags."""
    return _refresh_and_read_vectors(spark, data_dir, RATINGS)


REFRESHED_RATING_VECTORS_SQL = sql.vectors_with_flags(
    "ratings", sql.pending_texts("ratings")
)


def refresh_instructor_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the pending instructors with the courses they teach, upsert their vectors and clear their flags."""
    return _refresh_and_read_vectors(spark, data_dir, INSTRUCTORS)


REFRESHED_INSTRUCTOR_VECTORS_SQL = sql.vectors_with_flags(
    "instructors", sql.pending_texts("instructors")
)


def refresh_course_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the pending courses with their instructors' names, upsert their vectors and clear their flags."""
    return _refresh_and_read_vectors(spark, data_dir, COURSES)


REFRESHED_COURSE_VECTORS_SQL = sql.vectors_with_flags(
    "courses", sql.pending_texts("courses")
)


def refresh_custom_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a user-defined entity that has no pending flag column or vector table yet."""
    return _refresh_and_read_vectors(spark, data_dir, DOCUMENTS)


_DOCUMENT_TEXTS_SQL = """(
    SELECT doc_id, 'Source: ' || coalesce(source, 'None') || '. Language: ' || coalesce(lang, 'None')
                   || '. Text: ' || coalesce(documents.text, 'None') AS text
    FROM documents)"""

REFRESHED_DOCUMENT_VECTORS_SQL = f"""
    SELECT doc_id, embedding, {sql.RUN_TIME} AS created_at, false AS embedding_needed
    FROM {sql.with_embedding(_DOCUMENT_TEXTS_SQL)}"""


def encode_distinct_rating_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ratings and return each distinct encoded text with its rating count."""
    encoded_df = refresh_distinct_texts(create_working_store(spark, data_dir), RATINGS)
    return encoded_df.toDF("text", "ratings", "first_id", "embedding")


DISTINCT_RATING_TEXTS_SQL = "SELECT * FROM " + sql.with_embedding(
    f"(SELECT text, count(*) AS ratings, min(id) AS first_id FROM {sql.pending_texts('ratings')} GROUP BY text)"
)


def pending_vector_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine distance between each pending comment's stored and recomputed vectors."""
    return changes.measure_vector_drift(create_working_store(spark, data_dir), COMMENTS)


VECTOR_DRIFT_SQL = f"""
    SELECT id, 1 - {sql.cosine("stored.embedding", "fresh.embedding")} AS distance
    FROM {sql.searchable("comments")} stored JOIN {sql.with_embedding(sql.pending_texts("comments"))} fresh USING (id)"""


def switch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the comments to a 128-dimension encoder and report which ones previously had a vector."""
    store = create_working_store(spark, data_dir)
    previous_df = store.vectors(COMMENTS).select(
        "comment_id", F.lit(True).alias("had_vector")
    )
    changes.switch_model(store, COMMENTS, HashingEncoder(128))
    model_col = F.lit(store.vector_space(COMMENTS).model).alias("model")
    current_df = store.vectors(COMMENTS).select("comment_id", model_col, "embedding")
    return current_df.join(previous_df, "comment_id", "left").fillna(False)


SWITCHED_COMMENT_VECTORS_SQL = f"""
    SELECT id AS comment_id, 'hash-128' AS model, embedding,
           id IN (SELECT comment_id FROM comment_embeddings) AS had_vector
    FROM {sql.with_embedding(sql.TEXTS["comments"], dimension=128)}"""


def small_refresh_of_large_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the comments, then load and refresh one day of late-arriving rows, rewriting only their key ranges."""
    store = create_working_store(spark, data_dir)
    refresh(store, COMMENTS)
    store = reopen_next_day(store)
    changes.merge_source_rows(store, COMMENTS, store.source("late_comments").distinct())
    result = refresh(store, COMMENTS)
    untouched_count = store.vectors(COMMENTS).count() - result.written
    log.info(
        "encoded %d vectors, wrote %d and left %d in place",
        result.processed,
        result.written,
        untouched_count,
    )
    return vectors_with_flags(store, COMMENTS)


_QUEUED_LATE_COMMENTS_SQL = f"""(
    SELECT DISTINCT id, {sql.COMMENT_TEXT} AS text FROM (
        SELECT id, question_text, comment_text, category FROM late_comments
        EXCEPT SELECT id, question_text, comment_text, category FROM survey_comments))"""

VECTORS_AFTER_LATE_COMMENTS_SQL = f"""
    SELECT id AS comment_id, embedding, {sql.NEXT_DAY} AS created_at, false AS embedding_needed
    FROM {sql.with_embedding(_QUEUED_LATE_COMMENTS_SQL)}
    UNION ALL
    SELECT * FROM ({REFRESHED_COMMENT_VECTORS_SQL}) WHERE comment_id NOT IN (SELECT id FROM {_QUEUED_LATE_COMMENTS_SQL})"""


def upsert_beside_another_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge imports between the encode and write steps of a comment refresh and report each vector's writers."""
    import_store = create_working_store(spark, data_dir)
    refresh_job = Refresh(reopen_next_day(import_store), COMMENTS)
    refresh_job.get_ahead()
    imported_keys_df = transfer.merge_imports(
        import_store, import_store.source("vector_imports")
    )
    refresh_job.finish()

    writes = [
        ("import", imported_keys_df),
        *(("refresh", keys_df) for keys_df in refresh_job.stored),
    ]
    writers = union_all(
        keys_df.withColumn("writer", F.lit(name)) for name, keys_df in writes
    ).groupBy("comment_id")
    writers = writers.agg(
        F.when(F.count("*") > 1, "both").otherwise(F.max("writer")).alias("written_by")
    )
    vectors_df = vectors_with_flags(refresh_job.store, COMMENTS)
    joined_df = vectors_df.join(stage(writers).hash_side, "comment_id", "left").fillna(
        "neither", ["written_by"]
    )
    return joined_df.select("comment_id", "written_by", *vectors_df.columns[1:])


VECTORS_AFTER_CONCURRENT_WRITES_SQL = f"""
    WITH imported AS ({LATEST_VALID_IMPORTS_SQL}), writes AS (
        SELECT comment_id, 0 AS turn, embedding, created_at FROM comment_embeddings
        UNION ALL SELECT comment_id, 1, embedding, {sql.RUN_TIME} FROM imported
        UNION ALL SELECT id, 2, embedding, {sql.NEXT_DAY} FROM {sql.with_embedding(sql.pending_texts("comments"))})
    SELECT comment_id,
           ['neither', 'import', 'refresh', 'both'][1 + CAST(sum(turn) OVER same_key AS INTEGER)] AS written_by,
           embedding, created_at, IF(id IS NULL, NULL, false) AS embedding_needed
    FROM writes LEFT JOIN survey_comments ON id = comment_id
    WINDOW same_key AS (PARTITION BY comment_id) QUALIFY turn = max(turn) OVER same_key"""
