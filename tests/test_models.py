"""Model quality tests for the training jobs. Predictive models are evaluated on held-out rows."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import directions, rank_by_cosine, create_vector_df
from tests.datasets import collect_as_dict, collect_sorted_rows
from vectorloom import COMMENTS, COURSES, RATINGS, HashingEncoder, limits
from vectorloom.functions.matrices import l2_normalize
from vectorloom.operators import discriminants
from vectorloom.operators.linear_models import NUM_FOLDS
from vectorloom.operators.staging import stage
from vectorloom.plans import course_ranking, predictions, topics
from vectorloom.plans.views import read_searchable_vectors
from vectorloom.queries import feedback
from vectorloom.queries.common import create_working_store
from vectorloom.session import create_local_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables(request, spark):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_huge")
    return create_working_store(spark, request.getfixturevalue(request.param))


def converged_mean_similarity(matrix, k, seed):
    centroids, labels = (
        matrix[np.random.default_rng(seed).choice(len(matrix), k, replace=False)],
        None,
    )
    while not np.array_equal(
        labels, labels := np.round(matrix @ centroids.T, 9).argmax(axis=1)
    ):
        centroids = l2_normalize(
            [matrix[labels == topic].sum(axis=0) for topic in range(k)]
        )
    return (matrix @ centroids.T).max(axis=1).mean()


def test_topic_clustering_converges_and_matches_kmeans_quality(tables, tmp_path):
    comments = read_searchable_vectors(tables, COMMENTS)
    rows = collect_sorted_rows(topics.discover_topics(tables, COMMENTS, str(tmp_path)))
    vectors = directions(comments)
    keys, labels, similarities = map(np.array, zip(*rows))
    assert keys.tolist() == sorted(vectors) and set(labels) == set(range(10))

    matrix = np.stack([vectors[key] for key in keys])
    cosines = (
        matrix
        @ l2_normalize([matrix[labels == topic].mean(axis=0) for topic in range(10)]).T
    )
    np.testing.assert_allclose(
        similarities, cosines[np.arange(len(keys)), labels], atol=1e-9
    )
    assert np.mean(cosines.max(axis=1) <= similarities + 1e-6) >= 0.98
    assert similarities.mean() >= 0.95 * max(
        converged_mean_similarity(matrix, 10, seed) for seed in range(10)
    )
    assert collect_as_dict(
        topics.assign_topics(comments, str(tmp_path)), "id", "topic"
    ) == dict(zip(keys, labels))


def test_classifier_separates_thousands_of_classes(spark, configure):
    configure({limits.BROADCAST_BYTES.key: 100_000, limits.BLOCK_ROWS.key: 300})
    matrix = np.tile(np.random.default_rng(0).normal(size=(2001, 12)), (4, 1))
    staged = stage(
        create_vector_df(spark, matrix).withColumn(
            "label", (F.col("id") % 2001).cast("string")
        )
    )
    weights, eval_data = discriminants.fit(staged, 12)
    predictions_df = discriminants.classify(eval_data, weights, ["label"])
    correct_df = predictions_df.filter(
        "predicted = label AND confidence BETWEEN 0.5 AND 1"
    )
    assert (
        weights.frame.filter(F.col("model") == NUM_FOLDS).count() == 2001
        and correct_df.count() > 0.97 * staged.rows
    )


def test_ranking_signal_moments_are_computed_over_all_courses(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(700, 6, 2)).astype(np.float32)
    query_vectors = rng.normal(size=(2, 3, 2))
    rows = [
        (course[:5].ravel().tolist(), course[5].tolist(), float(course[0, 0] > 0))
        for course in features
    ]
    courses = create_local_df(
        spark,
        rows,
        "phrase_sides array<float>, subject_side array<float>, popularity double",
    )
    moments = course_ranking.compute_course_moments(stage(courses), 2)
    queries = {"phrase": query_vectors[0], "wanted_subject": query_vectors[1]}
    means, covariances = course_ranking.compute_signal_moments(queries, *moments)
    signals = np.column_stack(
        [
            features[:, :5] @ query_vectors[0, 1],
            features[:, 5] @ query_vectors[1, 1],
            features[:, 0, 0] > 0,
        ]
    )
    np.testing.assert_allclose(means[1], signals.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(covariances[1], np.cov(signals.T, bias=True), atol=1e-9)


def test_sample_topics_have_distinct_names(spark, sample_dir):
    topic_rows = feedback.name_comment_topics(spark, sample_dir).collect()
    assert len({row.name for row in topic_rows}) == 10 and all(
        len(set(row.examples)) == 3 for row in topic_rows
    )


def test_pca_matches_numpy_svd(tables, tmp_path):
    comments = read_searchable_vectors(tables, COMMENTS)
    rows = collect_sorted_rows(topics.fit_pca(tables, COMMENTS, str(tmp_path)))
    vectors = directions(comments)
    keys, coordinates, residuals = map(np.array, zip(*rows))
    centred = np.stack([vectors[key] for key in keys]) - np.mean(
        list(vectors.values()), axis=0
    )
    u, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    np.testing.assert_allclose(
        np.abs(coordinates), np.abs(u * singular_values)[:, :32], atol=1e-7
    )
    np.testing.assert_allclose(
        residuals, np.linalg.norm((u * singular_values)[:, 32:], axis=1), atol=1e-7
    )
    saved_model_coordinates = [
        row[1] for row in collect_sorted_rows(topics.apply_pca(comments, str(tmp_path)))
    ]
    np.testing.assert_allclose(saved_model_coordinates, coordinates, atol=1e-12)


def test_course_score_model_beats_mean_baseline(spark, sample_dir, tmp_path):
    store = create_working_store(spark, sample_dir)
    result = predictions.train_course_score_model(store, str(tmp_path))
    actual, predicted = np.array(
        collect_sorted_rows(result.frame.select("actual", "predicted").dropna())
    ).T
    assert result.metrics["held_out_error"] == pytest.approx(
        np.sqrt(np.mean((actual - predicted) ** 2))
    )
    assert result.metrics["held_out_error"] <= 0.95 * actual.std()
    assert (
        predictions.score_courses(store, str(tmp_path))
        .filter("predicted BETWEEN 0 AND 5")
        .count()
        == result.rows
    )


def test_course_prediction_has_no_leakage_from_own_ratings(
    spark, awkward_dir, tmp_path
):
    store = create_working_store(spark, awkward_dir)
    before = {
        row.id: row
        for row in predictions.train_course_score_model(
            store, str(tmp_path)
        ).frame.collect()
    }
    course_id = next(key for key, row in before.items() if row.actual)
    ratings = store.entity_table(RATINGS)
    ratings.replace(
        ratings.read().withColumn(
            "course_mean", F.expr(f"IF(course_id = {course_id}, 0, course_mean)")
        )
    )
    after = collect_as_dict(
        predictions.train_course_score_model(store, str(tmp_path)).frame,
        "id",
        "predicted",
    )
    changed_ids = {
        key for key, row in before.items() if abs(after[key] - row.predicted) > 1e-9
    }
    assert changed_ids and course_id not in changed_ids


def test_ranker_beats_cosine_baseline_on_held_out_requests(spark, sample_dir, tmp_path):
    store = create_working_store(spark, str(Path(sample_dir).with_name("sf0.1")))
    requests_df = store.source("search_requests")
    result = course_ranking.train_ranker(store, requests_df, str(tmp_path))
    hits = set(collect_sorted_rows(result.hits.select("request_id", "id")))

    clicks = requests_df.filter("entity = 'courses'").select(
        "request_id", "query_text", "opened_course_id"
    )
    clicks, courses = collect_sorted_rows(clicks.dropna().distinct()), directions(
        read_searchable_vectors(store, COURSES)
    )
    query_vectors = l2_normalize(
        HashingEncoder().encode([text for _, text, _ in clicks])
    )
    cosine_hit_count = sum(
        query.any() and course_id in dict(rank_by_cosine(query, courses)[:3])
        for query, (_, _, course_id) in zip(query_vectors, clicks)
    )
    model_hit_count = sum(
        (request_id, course_id) in hits for request_id, _, course_id in clicks
    )
    assert model_hit_count >= 1.15 * cosine_hit_count
    assert result.learned_success == pytest.approx(model_hit_count / len(clicks))
    assert result.cosine_success == pytest.approx(cosine_hit_count / len(clicks))
    assert course_ranking.rank_courses(
        store, requests_df.drop("opened_course_id"), str(tmp_path)
    ).count() == len(hits)


def test_request_ranking_has_no_leakage_from_own_click(
    spark, awkward_dir, tmp_path, request
):
    store = create_working_store(spark, awkward_dir)
    requests_df = store.source("search_requests")
    before = collect_sorted_rows(
        course_ranking.train_ranker(store, requests_df, str(tmp_path)).hits
    )
    request_id, course_id = before[0][0], before[2][2]

    request.getfixturevalue("as_if_huge")
    modified_df = requests_df.withColumn(
        "opened_course_id",
        F.expr(f"IF(request_id = {request_id}, {course_id}, opened_course_id)"),
    )
    after = collect_sorted_rows(
        course_ranking.train_ranker(store, modified_df, str(tmp_path)).hits
    )
    changed_ids = {
        old[0]
        for old, new in zip(before, after, strict=True)
        if abs(old[3] - new[3]) > 1e-6
    }
    assert changed_ids and request_id not in changed_ids
