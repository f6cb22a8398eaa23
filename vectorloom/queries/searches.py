"""Similarity searches for a single phrase or seed record."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vectorloom.entities import COMMENTS, COURSES, INSTRUCTORS, RATINGS
from vectorloom.plans import search
from vectorloom.plans.refresh import refresh
from vectorloom.plans.report import COURSE_PHRASE, INSTRUCTOR_PHRASE
from vectorloom.queries import sql_parts as sql
from vectorloom.queries.common import create_working_store

GENERAL_PHRASE = "computer science lab equipment"
WORKLOAD_PHRASE = "crushing homework workload"
EQUIPMENT_PHRASE = "broken lab equipment"


def _scored_sql(relation: str, phrase: str) -> str:
    return f"SELECT *, {sql.cosine('embedding', sql.phrase_vector(phrase))} AS similarity FROM {relation}"


def hits_by_phrase_sql(entity: str, phrase: str, display_cols: str) -> str:
    return f"SELECT rank, id, {display_cols}, similarity FROM {sql.top_k(_scored_sql(sql.with_vectors(entity), phrase), 3)}"


def hits_by_example_sql(entity: str, display_cols: str) -> str:
    scored_sql = f"""
        SELECT seed.id AS seed_id, other.*, {sql.cosine("seed.embedding", "other.embedding")} AS similarity
        FROM (SELECT * FROM {sql.searchable(entity)} ORDER BY id LIMIT 1) seed
        JOIN {sql.with_vectors(entity)} other ON other.id <> seed.id"""
    return f"SELECT rank, seed_id, id, {display_cols}, similarity FROM {sql.top_k(scored_sql, 3)}"


def similar_comments(
    spark: SparkSession, data_dir: str, seed_id: int | None = None
) -> DataFrame:
    """Return the three comments most similar to the seed, which defaults to the first with a usable vector."""
    return search.search_by_example(
        create_working_store(spark, data_dir), COMMENTS, seed_id
    )


SIMILAR_COMMENTS_SQL = hits_by_example_sql(
    "comments", "question_text, comment_text, category"
)


def similar_ratings(
    spark: SparkSession, data_dir: str, seed_id: int | None = None
) -> DataFrame:
    """Return the three ratings most similar to the seed, which defaults to the first with a usable vector."""
    return search.search_by_example(
        create_working_store(spark, data_dir), RATINGS, seed_id
    )


SIMILAR_RATINGS_SQL = hits_by_example_sql(
    "ratings", "question_text, category, course_mean"
)


def search_instructors(
    spark: SparkSession, data_dir: str, phrase: str = INSTRUCTOR_PHRASE
) -> DataFrame:
    """Return the three instructors that best match a phrase."""
    return search.search_by_phrase(
        create_working_store(spark, data_dir), INSTRUCTORS, phrase
    )


INSTRUCTOR_HITS_SQL = hits_by_phrase_sql("instructors", INSTRUCTOR_PHRASE, "name")


def search_courses(
    spark: SparkSession, data_dir: str, phrase: str = COURSE_PHRASE
) -> DataFrame:
    """Return the three courses that best match a phrase."""
    return search.search_by_phrase(
        create_working_store(spark, data_dir), COURSES, phrase
    )


COURSE_HITS_SQL = hits_by_phrase_sql(
    "courses", COURSE_PHRASE, "course_id, course_name, subject"
)


def embed_and_search_courses(
    spark: SparkSession, data_dir: str, phrase: str = COURSE_PHRASE
) -> DataFrame:
    """Embed the pending courses from the source tables into a new vector table, then search it."""
    store = create_working_store(spark, data_dir)
    course_entity = replace(COURSES, vector_table="new_course_embeddings")
    refresh(store, course_entity)
    return search.search_by_phrase(store, course_entity, phrase)


FRESH_COURSE_HITS_SQL = f"""
    SELECT rank, id, course_id, course_name, subject, similarity
    FROM {sql.top_k(_scored_sql(sql.with_embedding(sql.pending_texts("courses")), COURSE_PHRASE), 3)}"""


def search_all_entities(
    spark: SparkSession, data_dir: str, phrase: str = GENERAL_PHRASE
) -> DataFrame:
    """Return the top three matches for a phrase from each of comments, ratings, instructors and courses."""
    return search.across_entities(create_working_store(spark, data_dir), phrase)


_TITLE_COLUMNS = {
    "comments": "comment_text",
    "ratings": "question_text",
    "instructors": "name",
    "courses": "course_name",
}

ALL_ENTITY_HITS_SQL = sql.for_each_entity(
    lambda entity, *_: f"""
        SELECT '{entity}' AS entity, *
        FROM ({hits_by_phrase_sql(entity, GENERAL_PHRASE, _TITLE_COLUMNS[entity] + " AS shown")})"""
)


def comments_matching_phrase(
    spark: SparkSession,
    data_dir: str,
    phrase: str = WORKLOAD_PHRASE,
    threshold: float = 0.3,
) -> DataFrame:
    """Return all comments whose similarity to a phrase is at least `threshold`, flagging keyword matches."""
    return search.find_all_matches(
        create_working_store(spark, data_dir), COMMENTS, phrase, threshold, "course_id"
    )


def _shared_words_sql(phrase: str) -> str:
    return f"coalesce(len(list_intersect({sql.words('comment_text')}, {phrase.split()})), 0)"


MATCHING_COMMENTS_SQL = f"""
    SELECT id, course_id, similarity, {_shared_words_sql(WORKLOAD_PHRASE)} > 0 AS has_keyword
    FROM ({_scored_sql(sql.searchable("comments"), WORKLOAD_PHRASE)})
    WHERE round(similarity, 9) >= 0.3"""


def hybrid_comment_search(
    spark: SparkSession, data_dir: str, phrase: str = EQUIPMENT_PHRASE
) -> DataFrame:
    """Return the top ten comments for a phrase using reciprocal rank fusion of vector and keyword search."""
    return search.hybrid_search(create_working_store(spark, data_dir), COMMENTS, phrase)


_KEYWORD_COUNTS_SQL = f"SELECT id, {_shared_words_sql(EQUIPMENT_PHRASE)} AS shared FROM survey_comments WHERE shared > 0"
_FUSED_RANKS_SQL = f"""
    SELECT id, v.rank AS vector_rank, k.rank AS keyword_rank,
           coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + k.rank), 0) AS score
    FROM {sql.top_k(_scored_sql(sql.searchable("comments"), EQUIPMENT_PHRASE), 100)} v
    FULL JOIN {sql.top_k(_KEYWORD_COUNTS_SQL, 100, score="shared")} k USING (id)"""

HYBRID_COMMENT_HITS_SQL = (
    f"SELECT * FROM {sql.top_k(_FUSED_RANKS_SQL, 10, score='score')}"
)
