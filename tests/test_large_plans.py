"""Check that large-table plans return the same rows as small-table plans."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from vectorloom import limits
from vectorloom.operators.staging import stage
from vectorloom.queries import refreshes


def test_tagging_rows_by_writer_does_not_shuffle_vectors(spark, awkward_dir, configure):
    configure(
        {limits.SMALL_TABLE_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    upserted_df = refreshes.upsert_beside_another_writer(spark, awkward_dir)
    assert (
        "hashpartitioning"
        not in upserted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_uses_shuffled_hash_join_when_keys_exceed_broadcast_limit(spark, configure):
    configure(
        {limits.BROADCAST_BYTES.key: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    joined_df = spark.range(200).join(
        stage(spark.range(100).withColumn("seen", F.lit(True))).hash_side, "id", "left"
    )
    assert (
        "ShuffledHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert dict(joined_df.collect()) == {key: key < 100 or None for key in range(200)}
