import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from vectorloom import sql
from vectorloom.functions import text, vectors
from vectorloom.session import create_local_df

INVALID_VECTORS = [
    None,
    [0, 0],
    [-0.0, 0],
    [1, None],
    [1, math.nan],
    [math.inf, 1],
    [1, -math.inf],
]


def evaluate_expression(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def test_templates_render_null_as_none_or_propagate_null(spark):
    rows = [("a", 1), (None, 1), ("", None)]
    assert evaluate_expression(
        spark, text.render_template("{x}: {{{y}}}"), "x string, y int", rows
    ) == ["a: {1}", "None: {1}", ": {None}"]
    assert evaluate_expression(
        spark, text.render_template_or_null("{x}: {y}"), "x string, y int", rows
    ) == ["a: 1", None, None]


def test_templates_format_scores_by_data_type(spark):
    scores = spark.sql(
        "SELECT 4.7D AS a, 4.7F AS b, 4.70BD AS c, 4D AS d, 82D / 21 AS e"
    )
    assert (
        scores.select(text.render_template("{a} {b} {c} {d} {e}")).first()[0]
        == f"4.7 4.7 4.70 4.0 {82 / 21}"
    )


@pytest.mark.parametrize("template", ["{}", "{score:.2f}", "{name!r}"])
def test_templates_accept_only_column_names(spark, template):
    with pytest.raises(ValueError):
        text.render_template(template)


def test_display_helpers(spark):
    assert evaluate_expression(
        spark, text.placeholder_if_empty("x"), "x string", ["a", " ", "", None]
    ) == ["a", " ", "None", "None"]
    assert evaluate_expression(
        spark, text.preview("x", 2), "x string", ["🙂bc", "a", None]
    ) == ["🙂b...", "a...", None]
    assert evaluate_expression(
        spark, text.format_score("x"), "x double", [1.0, -0.03125, None]
    ) == ["1.0000", "-0.0313", None]


def test_shared_word_count_matches_whole_words_only(spark):
    texts = ["LAB, lab_work!", "labs homework", "élab", None]
    assert evaluate_expression(
        spark, text.shared_word_count("x", "Lab work lab"), "x string", texts
    ) == [2, 0, 0, 0]
    assert evaluate_expression(
        spark, text.shared_word_count("x", "?!"), "x string", texts
    ) == [0, 0, 0, 0]


def test_is_valid_vector(spark):
    valid = [[1, 0], [-1, -2], [0, 1e-45], [3e38, -3e38]]
    invalid = [*INVALID_VECTORS, [], [1], [1, 2, 3]]
    assert evaluate_expression(
        spark, vectors.is_valid_vector("v", 2), "v array<float>", valid + invalid
    ) == [True] * 4 + [False] * len(invalid)


def test_dimension_mismatch_raises(spark):
    with pytest.raises(SparkRuntimeException, match="different dimensions"):
        evaluate_expression(
            spark,
            vectors.cosine_similarity("v", F.lit([1.0])),
            "v array<float>",
            [[1, 2]],
        )
    with pytest.raises(SparkRuntimeException, match="expected 3 dimensions, not 2"):
        evaluate_expression(
            spark, vectors.to_vector(F.col("v"), 3), "v array<double>", [[1, 2]]
        )
    assert evaluate_expression(
        spark, vectors.to_vector(F.col("v"), 2), "v array<int>", [[1, 2], None]
    ) == [[1.0, 2.0], None]


def test_find_nearest_vector_returns_first_on_ties_and_skips_zero_vectors(spark):
    nearest_index = vectors.find_nearest_vector("v", [[0, 0], [1, 0], [0, 1], [2, 0]])[
        "position"
    ]
    assert evaluate_expression(
        spark, nearest_index, "v array<float>", [[1, 1], [-1, -2], [0, 5], [1], None]
    ) == [1, 1, 2, None, None]
