"""Column expressions on vectors, which are arrays of floats.

A vector is *usable* if it has the expected number of finite elements, not all zero. Only usable vectors have a
direction, so every similarity with another kind is null.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions import matrices
from vectorloom.session import ship_package


def is_finite(vector: str) -> Column:
    """Whether the named column is free of NaN and infinities. A null element makes the answer null."""
    return F.expr(f"forall(`{vector}`, x -> abs(x) < float('inf'))")


def is_valid_vector(vector: str, dimension: int) -> Column:
    """Whether the named column holds a usable vector. The answer is never null."""
    has_direction = F.expr(
        f"size(`{vector}`) = {dimension} AND exists(`{vector}`, x -> x <> 0)"
    )
    return F.coalesce(has_direction & is_finite(vector), F.lit(False))


def to_vector(numbers: Column, dimension: int) -> Column:
    """An array of numbers as a vector. Any other length fails the job; null stays null."""
    complaint = F.format_string(
        f"expected {dimension} dimensions, not %d", F.size(numbers)
    )
    misfit = numbers.isNotNull() & (F.size(numbers) != dimension)
    return F.when(misfit, F.raise_error(complaint)).otherwise(
        numbers.cast("array<float>")
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """The dot product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """The cosine, from -1 to 1, without leaving the JVM. Vectors of unequal lengths fail the job.

    On many rows `similarity_to` and `similarity_between` are about three times as fast.
    """
    cosine = F.nanvl(
        F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right))),
        F.lit(None),
    )
    clamped = F.transform(
        F.array(cosine), lambda c: F.when(c > 1, 1.0).when(c < -1, -1.0).otherwise(c)
    )[0]
    unequal = F.array_size(left) != F.array_size(right)
    return F.when(
        unequal, F.raise_error("cannot compare vectors of different dimensions")
    ).otherwise(clamped)


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """One minus the cosine, from 0 to 2."""
    return 1 - cosine_similarity(left, right)


def quantize_score(score: Column | str) -> Column:
    """The value by which scores are ordered and compared, so that floating-point noise decides nothing."""
    return F.rint(
        (F.col(score) if isinstance(score, str) else score) * matrices.SCORE_SCALE
    )


def meets_threshold(score: Column | str, threshold: float) -> Column:
    """Whether a score is at least `threshold` at nine decimals."""
    return quantize_score(score) >= float(matrices.quantize_scores(threshold))


def similarity_to(vector: Column | str, query: Sequence[float]) -> Column:
    """The cosine between each vector and one query vector."""
    return find_nearest_vector(vector, [query])["similarity"]


def find_nearest_vector(
    vector: Column | str, choices: Sequence[Sequence[float]]
) -> Column:
    """A struct of the `position` of the nearest of a few fixed vectors, the first on ties, and its `similarity`."""
    choices = np.asarray(choices, np.float64)
    positions = np.flatnonzero(np.isfinite(choices).all(axis=1) & choices.any(axis=1))
    result_type = "struct<position: int, similarity: double>"
    if not len(positions):
        return F.lit(None).cast(result_type)
    directions = matrices.l2_normalize(choices[positions])

    def closest(column: pa.Array) -> pa.Array:
        matrix, usable = matrices.to_matrix_with_mask(column, directions.shape[1])
        cosines = matrices.l2_normalize(matrix) @ directions.T
        best = matrices.quantize_scores(cosines).argmax(axis=1)
        fields = [
            pa.array(positions[best], pa.int32(), mask=~usable),
            _to_cosine_array(cosines.max(axis=1), usable),
        ]
        return pa.StructArray.from_arrays(fields, ["position", "similarity"])

    return _make_arrow_udf(closest, result_type)(vector)


def similarity_between(
    left: Column | str, right: Column | str, dimension: int
) -> Column:
    """The cosine between two vector columns."""

    def cosine(first: pa.Array, second: pa.Array) -> pa.Array:
        (a, a_usable), (b, b_usable) = (
            matrices.to_matrix_with_mask(column, dimension)
            for column in (first, second)
        )
        return _to_cosine_array(
            matrices.rowwise_dot(matrices.l2_normalize(a), matrices.l2_normalize(b)),
            a_usable & b_usable,
        )

    return _make_arrow_udf(cosine, "double")(left, right)


def checksum(vector: Column | str, dimension: int) -> Column:
    """Each element's size times its one-based position, summed: one number by which two runs can be compared."""

    def weighted_sum(column: pa.Array) -> pa.Array:
        return pa.array(
            np.abs(matrices.to_matrix_with_mask(column, dimension)[0])
            @ np.arange(1.0, dimension + 1)
        )

    return _make_arrow_udf(weighted_sum, "double")(vector)


def _to_cosine_array(values: np.ndarray, defined: np.ndarray) -> pa.Array:
    return pa.array(np.clip(values, -1.0, 1.0), mask=~defined)


def _make_arrow_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A vectorised column function that gives `function` a few rows at a time, so that they stay in cache."""

    def in_strips(*columns: pa.Array) -> pa.Array:
        parts = matrices.chunk_slices(len(columns[0]), 2 * matrices.CHUNK_ROWS)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    in_strips.__name__ = function.__name__
    ship_package(SparkSession.active())
    # Otherwise Catalyst copies the call into any filter on its result, and the vectors cross to Python twice.
    return F.arrow_udf(in_strips, result_type).asNondeterministic()
