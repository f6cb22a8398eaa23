"""Models that predict comment categories and course ratings from comment embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.entities import COMMENTS, RATINGS
from vectorloom.functions.text import normalize_label
from vectorloom.operators import blocks, discriminants, linear_models, sums
from vectorloom.operators.blocks import Block
from vectorloom.operators.linear_models import NUM_FOLDS, CrossFit
from vectorloom.operators.staging import Staged, repartition_if_small, stage
from vectorloom.plans.feedback import join_comments_to_courses
from vectorloom.plans.views import read_searchable_vectors
from vectorloom.sources.files import FileTable
from vectorloom.sources.models import load_arrays, report_evaluation, save_arrays
from vectorloom.sources.store import Store

LOWEST_SCORE, HIGHEST_SCORE = 0.0, 5.0

# Pseudo-count: a course's centroid is shrunk towards the global mean as if it had this many extra average comments.
PRIOR_COMMENTS = 5


def train_category_model(store: Store, model_folder: str) -> Staged:
    """Train and save a category classifier, and make an out-of-fold prediction for each comment.

    Returns `id`, `known_category`, `predicted` and `confidence`, with the metric `held_out_accuracy`.
    """
    label = F.nullif(normalize_label("category"), F.lit("")).alias("label")
    comments = stage(
        repartition_if_small(read_searchable_vectors(store, COMMENTS, label), "id")
    )
    weights, comments_to_score = discriminants.fit(
        comments, store.vector_space(COMMENTS).dimension
    )
    _category_weights_table(store.spark, model_folder).replace(
        weights.frame.filter(F.col("model") == NUM_FOLDS)
    )

    predictions = discriminants.classify(
        comments_to_score.withColumnRenamed("label", "known_category"),
        weights,
        ["known_category"],
    )
    result = stage(
        predictions,
        held_out_accuracy=F.avg(
            (F.col("predicted") == F.col("known_category")).cast("int")
        ),
    )
    report_evaluation(store.spark, model_folder, result.metrics)
    return result


def predict_categories(vectors: DataFrame, model_folder: str) -> DataFrame:
    """Predict categories for new, valid `(id, embedding)` rows using the model saved by `train_category_model`."""
    weights = _category_weights_table(vectors.sparkSession, model_folder).read()
    return discriminants.classify(
        vectors.withColumn("model", F.lit(NUM_FOLDS)), weights
    )


def _category_weights_table(spark: SparkSession, model_folder: str) -> FileTable:
    return FileTable(
        spark, model_folder, ["label"], discriminants.WEIGHTS_SCHEMA, required=True
    )


def train_course_score_model(store: Store, model_folder: str) -> Staged:
    """Train and save a regression of mean course rating on comment embeddings, and make out-of-fold predictions.

    Returns `id`, `comment_count`, `actual` and `predicted`. The metrics are `held_out_error` (RMSE) and `spread`
    (the standard deviation of the ratings, which equals the RMSE of always predicting their mean).
    """
    dimension = store.vector_space(COMMENTS).dimension
    ratings = store.source(RATINGS.table).filter(
        F.col("course_mean").between(LOWEST_SCORE, HIGHEST_SCORE)
    )
    labels = ratings.groupBy(F.col("course_id").alias("id")).agg(
        F.avg("course_mean").cast("double").alias("label")
    )
    courses = stage(
        _course_centroids(store).join(labels, "id", "left"), comments=F.sum("count")
    )
    vector_sum = sums.total(
        courses, lambda block: block["count"] @ block["centroid"], (dimension,)
    )
    global_mean = vector_sum / (courses.metrics["comments"] or 1)

    features = courses.view(lambda rows: _build_score_features(rows, global_mean))
    model = linear_models.fit_regression(features, dimension)
    weights = {} if model.final is None else {"weights": model.final}
    save_arrays(store.spark, model_folder, weights | {"overall": global_mean})

    predictions = _predict_scores(features.frame, model).withColumnRenamed(
        "label", "actual"
    )
    rmse = F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2))
    result = stage(predictions, held_out_error=rmse, spread=F.stddev_pop("actual"))
    report_evaluation(store.spark, model_folder, result.metrics)
    return result


def score_courses(store: Store, model_folder: str) -> DataFrame:
    """Predict the rating of each course with comments using the model saved by `train_course_score_model`."""
    model_arrays = load_arrays(store.spark, model_folder)
    courses = _course_centroids(store).withColumn("label", F.lit(None).cast("double"))
    return _predict_scores(
        _build_score_features(courses, model_arrays["overall"]),
        CrossFit.of_saved(model_arrays.get("weights")),
    ).drop("label")


def _course_centroids(store: Store) -> DataFrame:
    return (
        sums.centroids(join_comments_to_courses(store), ["course_id"])
        .withColumnRenamed("course_id", "id")
        .drop("length")
    )


def _build_score_features(courses: DataFrame, global_mean: np.ndarray) -> DataFrame:
    def apply_shrinkage(block: Block) -> Block:
        shrinkage_factor = block["count"] / (block["count"] + PRIOR_COMMENTS)
        return block | {
            "embedding": (block["centroid"] - global_mean) * shrinkage_factor[:, None]
        }

    schema = blocks.extend_schema(
        courses, ["id", "count", "label"], "embedding array<double>"
    )
    return blocks.map_blocks(courses, apply_shrinkage, schema)


def _predict_scores(features: DataFrame, model: CrossFit) -> DataFrame:
    estimates = linear_models.predict_regression(
        features, model, F.isnotnull("label"), ["count", "label"]
    )
    clipped = F.greatest(F.least("estimate", F.lit(HIGHEST_SCORE)), F.lit(LOWEST_SCORE))
    predicted = F.when(F.isnotnull("estimate"), clipped).alias("predicted")
    return estimates.select(
        "id", F.col("count").alias("comment_count"), "label", predicted
    )
