"""Linear discriminant analysis (LDA) on L2-normalised vectors, for any number of classes.

Per-class statistics stay in a DataFrame; only the shared covariance is collected to the driver. As in
`linear_models`, one model is trained per held-out fold, followed by a final model trained on all rows.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions import matrices
from vectorloom.operators import blocks, sums, tiles
from vectorloom.operators.blocks import Block
from vectorloom.operators.linear_models import (
    NUM_FOLDS,
    assign_fold,
    compute_out_of_fold_sums,
)
from vectorloom.operators.staging import Staged, stage

# One row per model and class seen in training. The last element of `weights` is the intercept.
WEIGHTS_SCHEMA = "model int, label string, weights array<double>"


def fit(samples: Staged, dimension: int) -> tuple[Staged, DataFrame]:
    """Fit LDA models on `(id, embedding)` rows with a nullable `label`.

    Returns the weights (see `WEIGHTS_SCHEMA`) and the input rows with a `model` column that identifies the model to
    score each row with. That model was not trained on the row's label.
    """
    for seed in count():
        labelled = replace(
            samples,
            frame=samples.frame.filter(F.isnotnull("label")).withColumn(
                "fold", assign_fold("id", seed)
            ),
        )
        means = stage(
            sums.centroids(labelled.frame, ["label", "fold"]),
            folds=F.collect_set("fold"),
            rows=F.sum("count"),
        )
        # A small labelled set can fall entirely in one fold, leaving no out-of-fold training data. If so, reseed.
        if len(means.metrics["folds"]) != 1 or means.metrics["rows"] == 1:
            break
    classes = stage(_compute_class_stats(means.frame))
    scatter = np.stack(
        compute_out_of_fold_sums(_compute_gram_matrices(labelled, dimension))
    ) - _compute_between_class_scatter(classes, dimension)
    train_sizes = np.zeros(NUM_FOLDS + 1)
    for model, size in classes.frame.groupBy("model").sum("count").collect():
        train_sizes[model] = size

    # Shrink the covariance with one isotropic pseudo-observation per dimension to avoid overfitting small samples.
    total_variances = np.maximum(
        np.trace(scatter, axis1=1, axis2=2) / np.maximum(train_sizes, 1), 1e-6
    )
    prior_scatter = total_variances[:, None, None] * np.eye(dimension)
    precisions = np.linalg.inv(
        (scatter + prior_scatter) / (train_sizes + dimension)[:, None, None]
    )

    def compute_weights(block: Block) -> Block:
        coefficients = np.zeros_like(block["mean"])
        for model, precision in enumerate(precisions):
            coefficients[block["model"] == model] = (
                block["mean"][block["model"] == model] @ precision
            )
        intercepts = (
            np.log(block["count"] / train_sizes[block["model"]])
            - matrices.rowwise_dot(coefficients, block["mean"]) / 2
        )
        return block | {"weights": np.column_stack([coefficients, intercepts])}

    model = F.when(F.isnotnull("label"), assign_fold("id", seed)).otherwise(NUM_FOLDS)
    return stage(
        blocks.map_blocks(classes.frame, compute_weights, WEIGHTS_SCHEMA)
    ), samples.frame.withColumn("model", model)


def classify(
    df: DataFrame, weights: DataFrame | Staged, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Score each row with its `model`, returning `id`, `passthrough_columns`, `predicted` and `confidence`.

    `predicted` and `confidence` are null if the model had no training data.
    """

    def predict_tile(classes: Block, samples: Block) -> Block:
        classes = blocks.sort_by(classes, ["label"])
        results = []
        coefficients = classes["weights"][:, :-1]
        intercepts = classes["weights"][:, -1]
        for chunk in matrices.chunk_slices(blocks.length(samples)):
            scores = (
                matrices.l2_normalize(samples["embedding"][chunk]) @ coefficients.T
                + intercepts
            )
            max_scores = scores.max(axis=1)
            labels = classes["label"][scores.argmax(axis=1)]
            sum_exp = np.exp(scores - max_scores[:, None]).sum(axis=1)
            results.append(
                {
                    "id": samples["id"][chunk],
                    "score": max_scores,
                    "label": labels,
                    "odds": sum_exp,
                }
            )
        return blocks.concatenate(results)

    schema = blocks.extend_schema(df, ["id"], "score double, label string, odds double")
    tile_results = tiles.compare(
        weights,
        df.select("id", "model", "embedding"),
        predict_tile,
        schema,
        within="model",
    )
    # Each row has one partial result per tile of classes.
    results_by_id = tile_results.groupBy("id").agg(
        F.collect_list(F.struct("score", "label", "odds")).alias("parts")
    )
    best = F.array_max("parts")
    rescaled = F.transform(
        "parts", lambda part: part["odds"] * F.exp(part["score"] - best["score"])
    )
    sum_exp = F.aggregate(rescaled, F.lit(0.0), lambda acc, x: acc + x)
    predictions = results_by_id.select(
        "id", best["label"].alias("predicted"), (1 / sum_exp).alias("confidence")
    )
    return df.select("id", *passthrough_columns).join(predictions, "id", "left")


def _compute_class_stats(means: DataFrame) -> DataFrame:
    """Aggregate `(label, fold)` centroids into the `count` and `mean` of each label for each `model`."""

    def combine_folds(folds: Block) -> Block:
        counts = (np.arange(NUM_FOLDS + 1)[:, None] != folds["fold"]) * folds["count"]
        models = np.flatnonzero(counts.any(axis=1))
        sizes = counts[models].sum(axis=1)
        mean = counts[models] @ folds["centroid"] / sizes[:, None]
        return {
            "model": models,
            "label": folds["label"][:1].repeat(len(models)),
            "count": sizes,
            "mean": mean,
        }

    sorted_means = means.repartition("label").sortWithinPartitions("label", "fold")
    schema = "model int, label string, count bigint, mean array<double>"
    return blocks.map_partitions(
        sorted_means,
        lambda partition: map(
            combine_folds, blocks.regroup_by_key(partition, ["label"])
        ),
        schema,
    )


def _compute_gram_matrices(samples: Staged, dimension: int) -> np.ndarray:
    """Sum the outer products of the L2-normalised embeddings in each fold."""

    def compute_partial_sum(block: Block) -> np.ndarray:
        return _sum_outer_products(
            matrices.l2_normalize(block["embedding"]), block["fold"], NUM_FOLDS
        )

    fold_embeddings = samples.view(lambda df: df.select("fold", "embedding"))
    return sums.total(
        fold_embeddings, compute_partial_sum, (NUM_FOLDS, dimension, dimension)
    )


def _compute_between_class_scatter(classes: Staged, dimension: int) -> np.ndarray:
    """Compute the part of each model's Gram matrix that is explained by its class means."""

    def compute_partial_sum(block: Block) -> np.ndarray:
        return _sum_outer_products(
            block["mean"] * np.sqrt(block["count"])[:, None],
            block["model"],
            NUM_FOLDS + 1,
        )

    return sums.total(
        classes, compute_partial_sum, (NUM_FOLDS + 1, dimension, dimension)
    )


def _sum_outer_products(
    vectors: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [
            vectors[groups == group].T @ vectors[groups == group]
            for group in range(num_groups)
        ]
    )
