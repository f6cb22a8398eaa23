import tracemalloc
import weakref

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import directions, rank_by_cosine, create_vector_df
from tests.datasets import collect_sorted_rows
from vectorloom import limits
from vectorloom.functions import matrices
from vectorloom.operators import blocks, components, tiles
from vectorloom.operators.neighbours import find_nearest_neighbours, knn_self_join
from vectorloom.session import as_struct, create_local_df


@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    width=st.sampled_from([1, 2, 9, 300, 700]),
    k=st.sampled_from([1, 3, 40]),
    distinct_labels=st.sampled_from([0, 2, 999]),
)
def test_top_k_matches_agree_with_full_sort(seed, width, k, distinct_labels):
    rng = np.random.default_rng(seed)
    # A narrow integer range yields duplicate, collinear and zero vectors. The noise is below float32 precision.
    queries, candidates = (
        matrices.l2_normalize(rng.integers(-1, 3, (num_rows, 3)))
        for num_rows in (270, width)
    )
    candidates[::2] += rng.integers(0, 3, (len(candidates[::2]), 1)) * 1.234e-8
    labels = distinct_labels and (
        rng.integers(0, distinct_labels, 270),
        rng.integers(0, distinct_labels, width),
    )

    rows, columns, _ = matrices.top_k_matches(queries, candidates, k, labels or None)
    for row in range(0, 270, 13):
        order = np.argsort(-np.round(candidates @ queries[row], 9), kind="stable")
        eligible = order[labels[1][order] != labels[0][row]] if labels else order
        assert columns[rows == row].tolist() == eligible[:k].tolist()


@pytest.fixture(params=["bigint", "string"])
def vectors(request, spark):
    """Return skewed test vectors with one dominant group, many duplicates and one single-row group."""
    rng = np.random.default_rng(1)
    teams = rng.choice(list("aaaabc"), 90)
    labels = rng.choice(["x", "y", None], 90)
    rows = [
        (
            row_id,
            [1, 2, 3] if row_id % 3 else (rng.integers(-3, 4, 3) + 0.5).tolist(),
            team,
            label,
        )
        for row_id, (team, label) in enumerate(zip(teams, labels))
    ]
    rows.append((90, [1, 0, 0], "d", None))
    df = create_local_df(
        spark, rows, "id bigint, embedding array<float>, team string, label string"
    )
    return df.withColumn("id", F.col("id").cast(request.param))


def assert_hits(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in sorted(expected)]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in sorted(expected)], abs=1e-12
    )


@pytest.mark.parametrize(("within", "unless_same"), [("team", None), (None, "label")])
def test_knn_self_join_matches_brute_force(vectors, either_plan, within, unless_same):
    unit_vectors = directions(vectors)
    rows = vectors.collect()

    def is_eligible(a, b):
        return a.id != b.id and (
            a.team == b.team if within else a.label is None or a.label != b.label
        )

    expected = [
        (a.id, rank, *hit)
        for a in rows
        for rank, hit in enumerate(
            rank_by_cosine(
                unit_vectors[a.id],
                {b.id: unit_vectors[b.id] for b in rows if is_eligible(a, b)},
            )[:3],
            1,
        )
    ]
    hits = knn_self_join(
        vectors.select("id", "embedding", within or unless_same), 3, within, unless_same
    )
    assert_hits(collect_sorted_rows(hits.drop("team")), expected)


def test_zero_vector_ranks_last(spark):
    hits = knn_self_join(create_vector_df(spark, [[1, 0], [0, 0], [-1, 0]]), 2)
    assert collect_sorted_rows(hits.filter("id = 0")) == [
        (0, 1, 2, -1.0),
        (0, 2, 1, None),
    ]


def test_query_can_search_multiple_groups(spark, vectors, either_plan):
    team_filters = [["a"], ["b", "d"], ["d"], ["z"], []] * 3
    query_rows = [
        (query_id, [1, query_id - 5, 2], teams)
        for query_id, teams in enumerate(team_filters)
    ]
    queries = create_local_df(
        spark, query_rows, "number int, embedding array<float>, team array<string>"
    )
    unit_vectors = directions(vectors)
    rows = vectors.collect()
    expected = []
    for query_id, vector, teams in query_rows:
        top_k = rank_by_cosine(
            matrices.l2_normalize([vector])[0],
            {row.id: unit_vectors[row.id] for row in rows if row.team in teams},
        )[:4]
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    assert_hits(
        collect_sorted_rows(
            find_nearest_neighbours(queries, vectors, 4, ["number"], within="team")
        ),
        expected,
    )


def test_each_pair_is_compared_once_and_tile_size_is_bounded(vectors, as_if_huge):
    def measure(queries, candidates):
        return {
            "queries": np.array([blocks.length(queries)]),
            "candidates": np.array([blocks.length(candidates)]),
        }

    schema = as_struct("queries bigint, candidates bigint")
    expected_pairs = sum(
        row["count"] ** 2 for row in vectors.groupBy("team").count().collect()
    )
    two_sided_df = tiles.compare(vectors, vectors, measure, schema, "team")
    for sizes_df in two_sided_df, tiles.compare_within(
        vectors, measure, schema, "team"
    ):
        num_pairs, max_rows = sizes_df.selectExpr(
            "sum(queries * candidates)", "max(greatest(queries, candidates))"
        ).first()
        assert num_pairs == expected_pairs and max_rows <= 2 * limits.BLOCK_ROWS.of(
            vectors.sparkSession
        )


def test_candidates_spanning_many_tiles_are_shuffled_once(spark, as_if_huge):
    def emit_candidate_ids(queries, candidates):
        return {"id": candidates["id"]}

    num_candidates = tiles.max_rows_per_side(spark) * max(
        16, spark.sparkContext.defaultParallelism
    )
    candidates = create_vector_df(spark, np.ones((num_candidates, 2)))
    compared_df = tiles.compare(
        candidates.filter("id < 12"),
        candidates,
        emit_candidate_ids,
        as_struct("id bigint"),
    )
    assert compared_df.count() == num_candidates


def measure_largest_block(compare, *dfs, **options):
    """Return the number of pairs compared, and the maximum rows and bytes of any block passed to the kernel."""

    def measure(*block_pair):
        row_counts = [blocks.length(block) for block in block_pair]
        byte_sizes = [block["embedding"].nbytes for block in block_pair]
        return {
            "pairs": np.array([row_counts[0] * row_counts[1]]),
            "rows": np.array([max(row_counts)]),
            "bytes": np.array([max(byte_sizes)]),
        }

    metrics_df = compare(
        *dfs, measure, as_struct("pairs bigint, rows bigint, bytes bigint"), **options
    )
    return metrics_df.agg(F.sum("pairs"), F.max("rows"), F.max("bytes")).first()


def test_full_tiles_are_compared_block_by_block(spark, as_if_huge):
    num_pairs, max_rows, _ = measure_largest_block(
        tiles.compare_within, create_vector_df(spark, np.ones((300, 2)))
    )
    assert (num_pairs, max_rows) == (300**2, limits.BLOCK_ROWS.of(spark))


def test_blocks_of_wide_rows_stay_within_byte_limit(spark):
    wide_df = spark.range(600, numPartitions=1).withColumn(
        "embedding", F.array_repeat(F.col("id").cast("float"), 8192)
    )
    num_pairs, _, max_bytes = measure_largest_block(
        tiles.compare, wide_df.filter("id < 2"), wide_df
    )
    assert num_pairs == 1200 and max_bytes <= blocks.BLOCK_BYTES


def test_comparison_memory_does_not_grow_with_tile_size(spark):
    vectors = spark.range(60_000).withColumn(
        "embedding", F.array(F.col("id").cast("float"))
    )
    num_pairs, max_rows, _ = measure_largest_block(tiles.compare_within, vectors)
    assert num_pairs == 60_000**2 and max_rows <= blocks.PRODUCT_ROWS


def test_tile_emits_one_edge_per_row_regardless_of_block_count(
    spark, configure, monkeypatch
):
    configure({limits.BLOCK_ROWS.key: 16})
    angles = np.arange(250) / 1000
    max_edge_counts = []
    original_connected_roots = components.connected_roots

    def connected_roots_spy(edges, within):
        max_edge_counts.append(
            edges.groupBy("id").count().agg(F.max("count")).first()[0]
        )
        return original_connected_roots(edges, within)

    monkeypatch.setattr(components, "connected_roots", connected_roots_spy)
    similar_df = create_vector_df(
        spark, np.column_stack([np.cos(angles), np.sin(angles)])
    ).withColumn("team", F.lit(1))
    assert collect_sorted_rows(
        components.find_similarity_components(similar_df, 0.8, "team")
    ) == [(key, 1, 0) for key in range(250)]
    assert max_edge_counts[0] <= max(
        tiles.TARGET_PARALLEL_SPLITS, spark.sparkContext.defaultParallelism**0.5
    )


def test_skewed_group_is_compared_in_blocks(spark, as_if_huge):
    vectors = create_vector_df(spark, np.ones((230, 2))).withColumn(
        "team", F.expr("greatest(id div 10, 19)")
    )
    num_pairs, max_rows, _ = measure_largest_block(
        tiles.compare_within, vectors, within="team"
    )
    assert (num_pairs, max_rows) == (200**2 + 3 * 10**2, limits.BLOCK_ROWS.of(spark))


def test_shuffled_queries_are_passed_to_kernel_in_blocks(spark, as_if_huge):
    vectors = create_vector_df(spark, np.ones((200, 2)))
    num_pairs, max_rows, _ = measure_largest_block(
        tiles.compare, vectors, vectors.filter("id < 90")
    )
    assert (num_pairs, max_rows) == (200 * 90, limits.BLOCK_ROWS.of(spark))


@pytest.mark.parametrize("width", [3, 500, 5000])
def test_top_k_lower_bound_is_valid_and_usually_tight(width):
    scores = np.random.default_rng(0).random((200, width), np.float32)
    lower_bound = matrices.top_k_lower_bound(scores, 3)
    kth_score = np.sort(scores)[:, -3]
    assert (lower_bound <= kth_score).all() and (lower_bound == kth_score).mean() > 0.9


def test_knn_is_exact_with_multiple_query_and_candidate_blocks(
    spark, as_if_huge, monkeypatch
):
    def normalize_single_block(block):
        if blocks.length(block) > 16:
            raise MemoryError("more than one block was widened to double precision")
        return matrices.l2_normalize(block["embedding"])

    monkeypatch.setattr(
        "vectorloom.operators.neighbours.directions", normalize_single_block
    )
    vectors = create_vector_df(spark, np.random.default_rng(0).normal(size=(200, 4)))
    unit_vectors, expected = directions(vectors), []
    for key in unit_vectors:
        top_k = rank_by_cosine(
            unit_vectors[key],
            {other: unit_vectors[other] for other in unit_vectors if other != key},
        )[:3]
        expected += [(key, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    assert_hits(collect_sorted_rows(knn_self_join(vectors, 3)), expected)


@pytest.mark.parametrize("within", [None, "team"])
def test_broadcast_queries_are_passed_to_kernel_in_blocks(spark, configure, within):
    configure({limits.BLOCK_ROWS.key: 16})
    vectors = create_vector_df(spark, np.ones((100, 2))).withColumn("team", F.lit("a"))
    num_pairs, max_rows, _ = measure_largest_block(
        tiles.compare, vectors, vectors, within=within
    )
    assert (num_pairs, max_rows) == (100**2, 16)


def measure_retained_blocks(compare, *dfs, **options):
    """Return the number of pairs compared and the peak number of compared blocks a task retains in memory."""
    block_refs = []

    def measure(*block_pair):
        block_refs.extend(weakref.ref(block["embedding"]) for block in block_pair)
        live_ids = {id(ref()) for ref in block_refs if ref() is not None}
        return {
            "pairs": np.array(
                [blocks.length(block_pair[0]) * blocks.length(block_pair[1])]
            ),
            "alive": np.array([len(live_ids)]),
        }

    metrics_df = compare(
        *dfs, measure, as_struct("pairs bigint, alive bigint"), **options
    )
    return metrics_df.agg(F.sum("pairs"), F.max("alive")).first()


def test_large_group_retains_at_most_three_blocks_in_memory(spark, as_if_huge):
    vectors = create_vector_df(spark, np.ones((330, 2))).withColumn(
        "team", F.expr("greatest(id div 10, 29)")
    )
    num_pairs, peak_blocks = measure_retained_blocks(
        tiles.compare_within, vectors, within="team"
    )
    assert num_pairs == 300**2 + 3 * 10**2 and peak_blocks <= 3


def test_shuffled_queries_retain_at_most_three_blocks_in_memory(spark, as_if_huge):
    vectors = create_vector_df(spark, np.ones((300, 2)))
    num_pairs, peak_blocks = measure_retained_blocks(
        tiles.compare, vectors, vectors.filter("id < 90")
    )
    assert num_pairs == 300 * 90 and peak_blocks <= 3


def test_count_higher_ranked_matches_full_sort_rank():
    rng = np.random.default_rng(0)
    queries = rng.integers(1, 4, (300, 3))
    candidates = matrices.l2_normalize(rng.integers(1, 4, (200, 3)))
    scores = matrices.l2_normalize(queries) @ candidates.T
    targets = rng.integers(0, 200, 300)
    ranks = np.argsort(-np.round(scores, 9), kind="stable").argsort()[
        np.arange(300), targets
    ]
    assert (
        matrices.count_higher_ranked(
            queries, candidates, scores[np.arange(300), targets], targets, targets + 1
        )
        == ranks
    ).all()


def test_top_k_breaks_many_ties_in_bounded_memory():
    angles = np.arange(5000) / 1000
    candidates = matrices.l2_normalize(
        np.column_stack([np.ones(5000), np.cos(angles), np.sin(angles)])
    )
    tracemalloc.start()
    try:
        _, columns, _ = matrices.top_k_matches(
            np.tile([1.0, 0, 0], (256, 1)), candidates, 3
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert columns.tolist() == [0, 1, 2] * 256 and peak_bytes < blocks.BLOCK_BYTES
