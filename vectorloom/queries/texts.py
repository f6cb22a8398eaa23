"""Dry-run queries that preview the texts a refresh would send to the encoder."""

from pyspark.sql import DataFrame, SparkSession

from vectorloom.entities import COMMENTS, COURSES, INSTRUCTORS, RATINGS
from vectorloom.plans.texts import estimate_work, pending_texts
from vectorloom.queries import sql_parts as sql
from vectorloom.queries.common import create_working_store


def comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding text for each pending comment."""
    return pending_texts(create_working_store(spark, data_dir), COMMENTS)


COMMENT_TEXTS_SQL = f"SELECT id, text FROM {sql.pending_texts('comments')}"


def rating_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding text, including the score, for each pending rating."""
    return pending_texts(create_working_store(spark, data_dir), RATINGS)


RATING_TEXTS_SQL = f"SELECT id, text FROM {sql.pending_texts('ratings')}"


def instructor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course list and embedding text for each pending instructor."""
    return pending_texts(create_working_store(spark, data_dir), INSTRUCTORS)


INSTRUCTOR_TEXTS_SQL = (
    f"SELECT id, course_list, text FROM {sql.pending_texts('instructors')}"
)


def course_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instructor list and embedding text for each pending course."""
    return pending_texts(create_working_store(spark, data_dir), COURSES)


COURSE_TEXTS_SQL = (
    f"SELECT id, instructor_list, text FROM {sql.pending_texts('courses')}"
)


def estimate_encoding_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the next run's workload: pending text count, approximate distinct count and text length statistics."""
    return estimate_work(create_working_store(spark, data_dir))
