import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import directions, validated_recall_at_k, create_vector_df
from tests.datasets import collect_sorted_rows
from vectorloom import limits
from vectorloom.indexes.codes import CodeIndex
from vectorloom.plans.views import read_searchable_vectors
from vectorloom.queries import sql_parts
from vectorloom.queries.common import create_working_store
from vectorloom.queries.transfer import PARSED_IMPORTS_SQL

VECTORS_AFTER_FEEDS_SQL = f"""
    SELECT id, coalesce(imported.embedding, stored.embedding) AS embedding
    FROM {sql_parts.searchable("comments")} stored FULL JOIN (
        SELECT comment_id AS id, embedding FROM vector_imports JOIN ({PARSED_IMPORTS_SQL}) USING (import_id)
        WHERE {sql_parts.is_usable_vector()} AND comment_id IN (SELECT id FROM survey_comments)
        QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY created_at DESC, import_id DESC) = 1
    ) imported USING (id)
    WHERE id NOT IN (SELECT comment_id FROM {sql_parts.LATEST_CHANGES} WHERE change_type = 'delete')"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_requests_answered(spark, data_dir, results_df, vectors):
    requests = collect_sorted_rows(
        create_working_store(spark, data_dir)
        .source("search_requests")
        .select("request_id", "example_comment_id")
    )
    example_ids = {
        request_id: example_id
        for request_id, example_id in requests
        if example_id in vectors
    }
    rows = collect_sorted_rows(
        results_df.select("request_id", "rank", "comment_id", "similarity")
    )
    assert [row[:2] for row in rows] == [
        (request_id, rank) for request_id in example_ids for rank in (1, 2, 3)
    ]
    assert (
        validated_recall_at_k(
            [(example_ids[request_id], *hit) for request_id, *hit in rows], vectors
        )
        >= 0.9
    )


def test_quantization_compresses_vectors_16x(spark, tmp_path):
    index = CodeIndex.build(
        create_vector_df(spark, np.random.default_rng(0).normal(size=(5, 384))),
        str(tmp_path),
        384,
    )
    assert collect_sorted_rows(
        index.codes.read().select(F.length("code")).distinct()
    ) == [(96,)]


def test_code_index_shortlist_grows_with_target_recall(spark, tmp_path, configure):
    vectors = create_vector_df(spark, np.random.default_rng(0).normal(size=(1500, 8)))
    index = CodeIndex.build(vectors, str(tmp_path), 8)
    assert (
        3
        < index.short_list(3, 0.6)
        < index.short_list(3, 0.98)
        < index.short_list(3, 1)
        == 1500
    )
    configure({limits.BROADCAST_BYTES.key: 100_000})
    hits = index.search(
        vectors.filter("id < 300").toDF("asker", "embedding"),
        vectors,
        "asker",
        3,
        0.95,
        own_id=True,
    )
    assert (
        validated_recall_at_k(
            collect_sorted_rows(hits.drop("code_bytes")), directions(vectors)
        )
        >= 0.93
    )
