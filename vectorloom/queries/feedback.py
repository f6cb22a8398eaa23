"""Batch feedback analytics over comment embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vectorloom.entities import COMMENTS
from vectorloom.plans import feedback, predictions, topics
from vectorloom.queries import sql_parts as sql
from vectorloom.queries.common import create_working_store

THEMES = (
    "homework workload",
    "lecture pace",
    "exam difficulty",
    "grading feedback",
    "lab equipment",
    "reading materials",
    "office hours",
    "group projects",
    "online tools",
    "classroom comfort",
)
GRADING_PHRASE = "harsh grading feedback"


def _centres_sql(members_sql: str, group_keys: str) -> str:
    """Build the CTEs `members`, with each row's unit vector `direction`, and `centres`, with each group's `centroid`."""
    return f"""
        members AS (
            SELECT *, [x / norm FOR x IN CAST(embedding AS DOUBLE[])] AS direction
            FROM (SELECT *, sqrt(list_sum([x * x FOR x IN CAST(embedding AS DOUBLE[])])) AS norm FROM ({members_sql}))),
        centres AS (
            SELECT {group_keys}, any_value(n) AS comment_count, list(mean ORDER BY axis) AS centroid
            FROM (
                SELECT {group_keys}, axis, count(*) AS n, avg(x) AS mean
                FROM (SELECT {group_keys}, unnest(range(384)) AS axis, unnest(direction) AS x FROM members) GROUP BY ALL)
            GROUP BY ALL)"""


def course_feedback_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's comment centroid, agreement score and most representative comment."""
    return feedback.build_course_profiles(create_working_store(spark, data_dir))


_COURSE_COMMENTS_SQL = f"SELECT * FROM {sql.searchable('comments')} WHERE course_id IN (SELECT id FROM courses)"

COURSE_PROFILES_SQL = f"""
    WITH {_centres_sql(_COURSE_COMMENTS_SQL, "course_id")}
    SELECT course_id AS id, comment_count, centroid, sqrt(list_dot_product(centroid, centroid)) AS agreement,
           members.id AS typical_comment_id
    FROM members JOIN centres USING (course_id)
    QUALIFY row_number() OVER (
        PARTITION BY course_id ORDER BY round(list_dot_product(direction, centroid), 9) DESC, members.id) = 1"""


def unusual_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten outliers per question: the answers least similar to that question's centroid."""
    return feedback.find_outlier_comments(create_working_store(spark, data_dir))


_QUESTION_COMMENTS_SQL = f"SELECT *, lower(trim(question_text, ' ')) AS question FROM {sql.searchable('comments')}"
_CENTROID_SIMILARITY_SQL = f"""
    SELECT question, id, {sql.cosine("direction", "centroid")} AS similarity
    FROM members JOIN centres USING (question) WHERE {sql.is_usable_vector("centroid")}"""

OUTLIER_COMMENTS_SQL = f"""
    WITH {_centres_sql(_QUESTION_COMMENTS_SQL, "question")}
    SELECT question, rank, id AS comment_id, similarity
    FROM {sql.top_k(_CENTROID_SIMILARITY_SQL, 10, "question", "-similarity")}"""


def tag_comment_themes(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = THEMES
) -> DataFrame:
    """Tag each comment with the most similar of `themes`, given as plain-text phrases."""
    return feedback.tag_themes(create_working_store(spark, data_dir), themes)


_THEME_VECTORS_SQL = sql.with_embedding(
    f"(SELECT unnest({list(THEMES)}) AS text, unnest(range({len(THEMES)})) AS listed)"
)
_THEME_SCORES_SQL = f"""
    SELECT id, text, listed, {sql.cosine("c.embedding", "t.embedding")} AS similarity
    FROM {sql.searchable("comments")} c, {_THEME_VECTORS_SQL} t"""

COMMENT_THEMES_SQL = f"""
    SELECT id AS comment_id, IF(round(similarity, 9) >= 0.2, text, NULL) AS theme, similarity
    FROM survey_comments LEFT JOIN {sql.top_k(_THEME_SCORES_SQL, 1, "id", key="listed")} USING (id)"""


def instructor_theme_share(
    spark: SparkSession, data_dir: str, phrase: str = GRADING_PHRASE
) -> DataFrame:
    """Compute the share of comments on each instructor's courses that match `phrase`."""
    return feedback.compute_theme_share(create_working_store(spark, data_dir), phrase)


INSTRUCTOR_THEME_SHARE_SQL = f"""
    SELECT i.id AS instructor_id, count(similarity) AS comment_count,
           count(*) FILTER (round(similarity, 9) >= 0.3) AS matching,
           matching / nullif(comment_count, 0) AS matching_share, avg(similarity) AS mean_similarity
    FROM instructors i
    LEFT JOIN (SELECT DISTINCT * FROM course_instructors) l ON l.instructor_id = i.id
    LEFT JOIN (
        SELECT course_id, {sql.cosine("embedding", sql.phrase_vector(GRADING_PHRASE))} AS similarity
        FROM {sql.searchable("comments")}) USING (course_id)
    GROUP BY i.id"""


def subject_feedback_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year drift of each subject's feedback centroid."""
    return feedback.compute_subject_drift(create_working_store(spark, data_dir))


_SUBJECT_COMMENTS_SQL = f"""
    SELECT lower(trim(subject, ' ')) AS subject, year, embedding
    FROM {sql.searchable("comments")} m JOIN courses c ON c.id = m.course_id
    WHERE c.subject IS NOT NULL AND year IS NOT NULL"""

SUBJECT_DRIFT_SQL = f"""
    WITH {_centres_sql(_SUBJECT_COMMENTS_SQL, "subject, year")}
    SELECT subject, year, comment_count, lag(year) OVER earlier AS previous_year,
           {sql.cosine("centre", "lag(centre) OVER earlier")} AS similarity
    FROM (SELECT *, IF({sql.is_usable_vector("centroid")}, centroid, NULL) AS centre FROM centres)
    WINDOW earlier AS (PARTITION BY subject ORDER BY year)"""


def similar_comment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group semantically similar comments within each course."""
    return feedback.group_similar_comments(create_working_store(spark, data_dir))


COMMENT_GROUPS_SQL = f"""
    WITH RECURSIVE members AS (SELECT * FROM {sql.searchable("comments")} WHERE course_id IS NOT NULL),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM members a JOIN members b USING (course_id)
        WHERE round({sql.cosine("a.embedding", "b.embedding")}, 9) >= 0.8),
    reach(id, start) AS (
        SELECT id, id FROM members
        UNION
        SELECT other, start FROM reach JOIN links USING (id) WHERE other > start),
    grouped AS (SELECT id, min(start) AS group_id FROM reach GROUP BY id)
    SELECT id AS comment_id, course_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM members JOIN grouped USING (id)"""


def cluster_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the comments into ten topics and save the centroids."""
    store = create_working_store(spark, data_dir)
    return topics.discover_topics(
        store, COMMENTS, store.folder("topics")
    ).withColumnRenamed("id", "comment_id")


def name_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the comments into ten topics and return a name, keywords and example comments for each."""
    store = create_working_store(spark, data_dir)
    return topics.describe_topics(
        store, COMMENTS, topics.discover_topics(store, COMMENTS, store.folder("topics"))
    )


def reduce_vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the comment vectors onto their top 32 principal components and save the PCA model."""
    store = create_working_store(spark, data_dir)
    return topics.fit_pca(
        store, COMMENTS, store.folder("directions")
    ).withColumnRenamed("id", "comment_id")


def predict_comment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment's category from its vector, to impute missing labels and validate existing ones."""
    store = create_working_store(spark, data_dir)
    return predictions.train_category_model(
        store, store.folder("categories")
    ).frame.withColumnRenamed("id", "comment_id")


def predict_course_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each course's mean rating from its comments, whether or not it has ratings."""
    store = create_working_store(spark, data_dir)
    return predictions.train_course_score_model(
        store, store.folder("course_scores")
    ).frame
