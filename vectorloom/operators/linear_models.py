"""Linear models solved from sufficient statistics, so a single pass over the data trains every fold.

Rows are assigned to folds by a hash of `id`, and each is scored by the model trained on the other folds. A row's
label never leaks into its own prediction, so the predictions also measure out-of-sample performance.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.operators import blocks, sums
from vectorloom.operators.blocks import Block
from vectorloom.operators.staging import Staged

NUM_FOLDS = 5


def assign_fold(key: str, seed: int = 0) -> Column:
    """Assign each row to a fold by hashing `key`. A different `seed` gives a different assignment."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(NUM_FOLDS)).cast("int")


def compute_out_of_fold_sums(fold_sums: np.ndarray) -> list[np.ndarray]:
    """Return the sum over the other folds for each fold, followed by the sum over all folds."""
    return [
        fold_sums[np.arange(NUM_FOLDS) != fold].sum(axis=0)
        for fold in range(NUM_FOLDS + 1)
    ]


@dataclass(frozen=True)
class CrossFit:
    """Model weights for each fold, then for the full dataset. An entry is None if it had no training data."""

    weights: list[np.ndarray | None]
    deal: int = 0

    @classmethod
    def of_saved(cls, weights: np.ndarray | None) -> "CrossFit":
        """Use the same weights for every fold, for scoring rows outside the training set."""
        return cls([weights] * (NUM_FOLDS + 1))

    @property
    def final(self) -> np.ndarray | None:
        return self.weights[-1]

    def predict(
        self,
        df: DataFrame,
        is_labelled: Column,
        carry: Sequence[str],
        predict_fn: Callable,
        num_outputs: int,
    ) -> DataFrame:
        """Return `id`, the `carry` columns and `output`: `num_outputs` values from `predict_fn(embeddings, weights)`.

        Outputs are NaN if no model is available. Unlabelled rows fall back to the final model if their fold has none.
        """
        broadcast_weights = df.sparkSession.sparkContext.broadcast(self.weights)
        passthrough_cols = ["id", *carry]

        def predict_block(block: Block) -> Block:
            result = np.full((blocks.length(block), num_outputs), np.nan)
            for fold, weights in enumerate(broadcast_weights.value[:-1]):
                mask = block["fold"] == fold
                if weights is None:
                    weights = broadcast_weights.value[-1]
                    mask = mask & ~block["labelled"]
                if weights is not None and mask.any():
                    result[mask] = predict_fn(block["embedding"][mask], weights)
            return {name: block[name] for name in passthrough_cols} | {"output": result}

        input_df = df.select(
            *passthrough_cols,
            "embedding",
            assign_fold("id", self.deal).alias("fold"),
            is_labelled.alias("labelled")
        )
        return blocks.map_blocks(
            input_df,
            predict_block,
            blocks.extend_schema(df, passthrough_cols, "output array<double>"),
        )


def _cross_fit(
    staged: Staged,
    compute_stats: Callable[[Block], np.ndarray],
    shape: tuple[int, int],
    solve: Callable,
) -> CrossFit:
    def compute_fold_stats(block: Block) -> np.ndarray:
        return np.stack(
            [
                compute_stats(blocks.take(block, block["fold"] == fold))
                for fold in range(NUM_FOLDS)
            ]
        )

    labelled = staged.view(lambda df: df.filter(F.isnotnull("label")))
    for seed in count():
        with_folds = labelled.view(
            lambda df: df.select(
                "embedding", "label", assign_fold("id", seed).alias("fold")
            )
        )
        totals = sums.total(with_folds, compute_fold_stats, (NUM_FOLDS, *shape))
        # A few labelled rows can all hash to one fold, leaving it no training data. If so, retry with the next seed.
        if totals.any(axis=(1, 2)).sum() != 1 or labelled.frame.count() == 1:
            return CrossFit(
                [
                    solve(stats) if stats.any() else None
                    for stats in compute_out_of_fold_sums(totals)
                ],
                seed,
            )


def fit_regression(staged: Staged, dimension: int, penalty: float = 4.0) -> CrossFit:
    """Fit a ridge regression of the nullable numeric `label` on `embedding`. The last weight is the intercept.

    `penalty` is scaled by the rows' mean squared distance from the mean, so it is independent of the input scale.
    """

    def compute_stats(block: Block) -> np.ndarray:
        features = _add_intercept(block["embedding"])
        return np.vstack([features.T @ features, block["label"] @ features])

    def solve(totals: np.ndarray) -> np.ndarray:
        row_count = totals[dimension, -1]
        mean = totals[dimension, :-1] / row_count
        mean_label = totals[-1, -1] / row_count
        scatter = totals[:dimension, :-1] - row_count * np.outer(mean, mean)
        ridge = max(penalty * np.trace(scatter) / row_count, 1e-9) * np.eye(dimension)
        coefficients = np.linalg.solve(
            scatter + ridge, totals[-1, :-1] - row_count * mean * mean_label
        )
        return np.append(coefficients, mean_label - coefficients @ mean)

    return _cross_fit(staged, compute_stats, (dimension + 2, dimension + 1), solve)


def predict_regression(
    df: DataFrame, model: CrossFit, is_labelled: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `id`, `carry` columns and `estimate`, which is null if no model is available."""
    predictions_df = model.predict(
        df,
        is_labelled,
        carry,
        lambda x, weights: _add_intercept(x) @ weights[:, None],
        1,
    )
    return predictions_df.select("id", *carry, _output_or_null(0).alias("estimate"))


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _output_or_null(index: int) -> Column:
    return F.nanvl(F.col("output")[index], F.lit(None))
