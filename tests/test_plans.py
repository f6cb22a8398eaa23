"""Tests for the physical plan properties that determine whether a job scales."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import create_vector_df
from tests.datasets import collect_sorted_rows
from vectorloom import limits
from vectorloom.operators import tiles
from vectorloom.operators.embedding import repartition_for_encoding
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.key_ranges import range_filters
from vectorloom.operators.neighbours import find_nearest_neighbours
from vectorloom.operators.staging import stage
from vectorloom.plans import search
from vectorloom.plans.texts import pending_texts
from vectorloom.plans.views import read_searchable_vectors


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan):
    """Return the input columns of each shuffle exchange in a formatted plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def partition_sizes(df):
    return [
        row[1]
        for row in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]


def test_broadcast_decision_uses_actual_vector_size(spark, plan_of, configure):
    configure({limits.BROADCAST_BYTES.key: 100_000})
    staged = stage(
        spark.range(100).select("id", F.array_repeat(F.col("id").cast("float"), 384))
    )
    assert staged.size_in_bytes > 100 * 384 * 4
    assert "Broadcast" not in plan_of(
        skew_aware_join(spark.range(10**5), staged, ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_splits_hot_key_without_losing_rows(
    spark, as_if_huge, configure, how
):
    configure({"spark.sql.adaptive.enabled": False, limits.ROWS_PER_KEY.key: 20})
    skewed_df = spark.range(3000).withColumn(
        "key", F.expr("CASE WHEN id < 1500 THEN 0 WHEN id < 2990 THEN id END")
    )
    lookup_df = spark.range(2900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(partition_sizes(joined_df)) < 700


def test_encoding_uses_all_cores_after_small_shuffle(spark):
    texts = (
        spark.range(5000).select(F.col("id").cast("string").alias("text")).distinct()
    )
    assert (
        len(partition_sizes(repartition_for_encoding(texts, "text")))
        == spark.sparkContext.defaultParallelism
    )


def test_stage_writes_to_shared_checkpoint_dir(spark):
    staged = stage(spark.range(10), total=F.sum("id"))
    assert (staged.rows, staged.metrics) == (10, {"total": 45})
    checkpoint_path = (
        staged.frame._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    assert checkpoint_path.startswith(spark.sparkContext.getCheckpointDir())


def test_range_filters_produce_batches_of_requested_size(spark):
    df = spark.range(3000)
    filters = range_filters(df, "id", 3000, 20)
    assert len(filters) == 150 and set(df.agg(*map(F.count_if, filters)).first()) == {
        20
    }


def test_task_emits_at_most_k_rows_per_query(spark, configure):
    def compare_and_check_count(*args):
        hits = tiles.compare(*args)
        assert hits.count() == 5 * 3
        return hits

    configure({limits.BLOCK_ROWS.key: 10})
    candidates = create_vector_df(
        spark, np.random.default_rng(0).normal(size=(200, 4))
    ).coalesce(1)
    queries = candidates.filter("id < 5").toDF("asker", "embedding")
    assert (
        find_nearest_neighbours(
            queries, candidates, 3, ["asker"], compare=compare_and_check_count
        )
        .filter("rank = 1 AND id = asker")
        .count()
        == 5
    )
