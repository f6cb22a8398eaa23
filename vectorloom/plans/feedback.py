"""Analysis of comment embeddings by course, question, instructor and subject."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorloom import limits
from vectorloom.entities import ASSIGNMENTS_TABLE, COMMENTS, COURSES, INSTRUCTORS
from vectorloom.functions import matrices
from vectorloom.functions.text import normalize_label
from vectorloom.functions.vectors import (
    quantize_score,
    find_nearest_vector,
    cosine_similarity,
    meets_threshold,
    similarity_between,
)
from vectorloom.operators import blocks
from vectorloom.operators.blocks import Block
from vectorloom.operators.components import find_similarity_components
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.ranking import ranking_order, first_per_group
from vectorloom.operators.staging import Staged, stage
from vectorloom.operators.sums import centroids
from vectorloom.plans.search import encode_phrases, score_by_phrase
from vectorloom.plans.views import (
    read_entity_rows,
    read_searchable_vectors,
    read_stored_vectors,
)
from vectorloom.sources.store import Store

# A mean of unit vectors with a norm below this is rounding error from vectors cancelling out, and has no direction.
NORM_EPSILON = 1e-12


def join_comments_to_courses(store: Store, *columns: Column | str) -> DataFrame:
    """Inner join searchable comments to their course's `columns`, dropping courses with a null in any of them."""
    courses = (
        read_entity_rows(store, COURSES, *columns)
        .dropna()
        .withColumnRenamed("id", "course_id")
    )
    return skew_aware_join(
        read_searchable_vectors(store, COMMENTS, "course_id"), courses, ["course_id"]
    )


def build_course_profiles(store: Store) -> DataFrame:
    """Return the centroid, agreement (centroid norm) and most representative comment for each course with comments."""
    comments = stage(
        _repartition_by_course(store, join_comments_to_courses(store))
    ).frame
    profiles = stage(centroids(comments, ["course_id"]))
    scored = _with_centroid_similarity(
        store, _filter_representative_candidates(comments), profiles, "course_id"
    )
    scored = scored.select(
        "course_id", "id", F.expr("coalesce(similarity * length, 0) AS dot")
    )
    representatives = stage(
        first_per_group(scored, ["course_id"], ranking_order("dot"), 1).select(
            "course_id", "id"
        )
    )
    return profiles.frame.join(representatives.join_side, "course_id").select(
        F.col("course_id").alias("id"),
        F.col("count").alias("comment_count"),
        "centroid",
        F.col("length").alias("agreement"),
        F.col("id").alias("typical_comment_id"),
    )


def _repartition_by_course(store: Store, comments: DataFrame) -> DataFrame:
    """Repartition by course to avoid shuffling a partial sum, twice the size of a vector, for nearly every comment.

    Courses too large for one task are salted into `shares` buckets. `shares` is null for all other courses.
    """
    num_buckets = F.ceil(F.count("*") / limits.ROWS_PER_KEY.of(store.spark)).alias(
        "shares"
    )
    skewed_courses = stage(
        read_entity_rows(store, COMMENTS, "course_id")
        .groupBy("course_id")
        .agg(num_buckets)
        .filter("shares > 1")
    )
    salted = comments.join(skewed_courses.join_side, "course_id", "left").withColumn(
        "share", F.pmod(F.xxhash64("id"), "shares")
    )
    return salted.repartition("course_id", "share").drop("share")


def _filter_representative_candidates(comments: DataFrame) -> DataFrame:
    """Keep all comments of salted courses, and only those nearest the centroid for other courses.

    `comments` must be partitioned by `_repartition_by_course`.
    """

    def select_candidates(partition: Iterator[Block]) -> Iterator[Block]:
        for course in blocks.regroup_by_key(partition, ["course_id"]):
            unit_vectors = matrices.l2_normalize(course["embedding"])
            dot_products = unit_vectors @ unit_vectors.mean(axis=0)
            yield blocks.take(
                course, dot_products >= dot_products.max() - 2 / matrices.SCORE_SCALE
            )

    unsalted = (
        comments.filter("shares IS NULL")
        .drop("shares")
        .sortWithinPartitions("course_id")
    )
    salted = comments.filter("shares IS NOT NULL").drop("shares")
    return blocks.map_partitions(
        unsalted, select_candidates, unsalted.schema
    ).unionByName(salted)


def find_outlier_comments(store: Store, k: int = 10) -> DataFrame:
    """Return the `k` comments farthest from each question's centroid, ranked farthest first."""
    comments = read_searchable_vectors(
        store, COMMENTS, normalize_label("question_text").alias("question")
    ).dropna(subset="question")
    comments = stage(comments).frame
    question_centroids = stage(
        centroids(comments, ["question"]).filter(_has_nonzero_norm())
    )
    scored = _with_centroid_similarity(
        store, comments, question_centroids, "question"
    ).select("question", "id", "similarity")
    outliers = first_per_group(
        scored, ["question"], [quantize_score("similarity"), "id"], k
    )
    return outliers.select(
        "question", "rank", F.col("id").alias("comment_id"), "similarity"
    )


def tag_themes(
    store: Store, themes: Sequence[str], threshold: float = 0.2
) -> DataFrame:
    """Return each comment's similarity to the nearest of a few `themes`, and that `theme` if it meets `threshold`."""
    nearest_theme = find_nearest_vector(
        "embedding", encode_phrases(store, COMMENTS, themes)
    )
    scored = (
        read_stored_vectors(store, COMMENTS)
        .select("id", nearest_theme.alias("closest"))
        .select("id", "closest.*")
    )
    theme = F.when(
        meets_threshold("similarity", threshold), F.get(F.lit(list(themes)), "position")
    )
    tagged = read_entity_rows(store, COMMENTS).join(scored, "id", "left")
    return tagged.select(
        F.col("id").alias("comment_id"), theme.alias("theme"), "similarity"
    )


def compute_theme_share(store: Store, phrase: str, threshold: float = 0.3) -> DataFrame:
    """Return the count and share of comments matching `phrase` across each instructor's courses.

    Comments are pre-aggregated by course. Joining them directly to the link table would fan out a large course's
    comments across its many instructors.
    """
    scored = score_by_phrase(store, COMMENTS, phrase).join(
        read_entity_rows(store, COMMENTS, "course_id"), "id"
    )
    per_course = scored.groupBy("course_id").agg(
        F.count("similarity").alias("comments"),
        F.count_if(meets_threshold("similarity", threshold)).alias("matches"),
        F.sum("similarity").alias("similarities"),
    )
    links = (
        store.source(ASSIGNMENTS_TABLE).select("course_id", "instructor_id").distinct()
    )
    instructor_courses = skew_aware_join(
        links, per_course, ["course_id"], spread_by="instructor_id"
    )
    per_instructor = instructor_courses.groupBy("instructor_id").agg(
        F.sum("comments").alias("comment_count"),
        F.sum("matches").alias("matching"),
        F.try_divide(F.sum("matches"), F.sum("comments")).alias("matching_share"),
        F.try_divide(F.sum("similarities"), F.sum("comments")).alias("mean_similarity"),
    )
    instructors = read_entity_rows(store, INSTRUCTORS).toDF("instructor_id")
    return instructors.join(per_instructor, "instructor_id", "left").fillna(
        0, ["comment_count", "matching"]
    )


def compute_subject_drift(store: Store) -> DataFrame:
    """Return the similarity of each subject's yearly comment centroid to that of its previous year with comments."""
    comments = join_comments_to_courses(
        store, normalize_label("subject").alias("subject"), "year"
    )
    yearly_centroids = centroids(comments, ["subject", "year"]).withColumn(
        "centroid", F.when(_has_nonzero_norm(), F.col("centroid"))
    )
    window = Window.partitionBy("subject").orderBy("year")
    yearly_centroids = yearly_centroids.withColumns(
        {f"previous_{name}": F.lag(name).over(window) for name in ("year", "centroid")}
    )
    return yearly_centroids.select(
        "subject",
        "year",
        F.col("count").alias("comment_count"),
        "previous_year",
        cosine_similarity("centroid", "previous_centroid").alias("similarity"),
    )


def group_similar_comments(store: Store, threshold: float = 0.8) -> DataFrame:
    """Group each course's comments into connected components, linking pairs whose similarity meets `threshold`.

    The `group_id` is the lowest comment id in the group.
    """
    comments = read_searchable_vectors(store, COMMENTS, "course_id").dropna(
        subset="course_id"
    )
    grouped = stage(
        find_similarity_components(comments, threshold, "course_id").withColumnRenamed(
            "root", "group_id"
        )
    ).frame
    group_sizes = (
        grouped.groupBy("group_id")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    with_sizes = skew_aware_join(grouped, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )
    return with_sizes.select(
        F.col("id").alias("comment_id"), "course_id", "group_id", "group_size"
    )


def _has_nonzero_norm() -> Column:
    return F.col("length") > NORM_EPSILON


def _with_centroid_similarity(
    store: Store, comments: DataFrame, group_centroids: Staged, key: str
) -> DataFrame:
    similarity = similarity_between(
        "embedding", "centroid", store.vector_space(COMMENTS).dimension
    )
    return skew_aware_join(
        comments, group_centroids, [key], counts=group_centroids.frame
    ).withColumn("similarity", similarity)
