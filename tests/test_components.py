import numpy as np
import pytest

from tests.datasets import collect_as_dict
from vectorloom.operators.components import connected_roots, find_similarity_components
from vectorloom.session import create_local_df


def test_finds_components_in_chain_and_star_graphs(spark, either_plan):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [(max(pair), min(pair), "long") for pair in zip(chain, chain[1:])]
    edges += [(199, leaf, "long") for leaf in range(100, 130)] + [
        (301, 300, "short"),
        (302, 301, "short"),
    ] * 2
    edges_df = create_local_df(spark, edges, "id bigint, root bigint, team string")
    roots = collect_as_dict(connected_roots(edges_df, "team"), "id", "root")
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 130), 199], 100
    ) | {301: 300, 302: 300}


def test_components_are_transitive_and_scoped_to_grouping_key(spark, either_plan):
    # Adjacent vectors on the arc are 30 degrees apart and share an edge; the endpoints point in opposite directions.
    angles = dict(zip([5, 3, 6, 0, 4, 1, 2], np.arange(7) * np.pi / 6))
    arc = [(key, [np.cos(angle), np.sin(angle), 0], 1) for key, angle in angles.items()]
    duplicates = [(key, [0, 0, 1], 1 if key < 50 else 2) for key in range(10, 52)]
    vectors = create_local_df(
        spark,
        [*arc, *duplicates, (60, [1, 0, 0], 2)],
        "id bigint, embedding array<float>, team int",
    )
    expected = (
        dict.fromkeys(range(7), 0)
        | dict.fromkeys(range(10, 50), 10)
        | {50: 50, 51: 50, 60: 60}
    )
    assert (
        collect_as_dict(find_similarity_components(vectors, 0.8, "team"), "id", "root")
        == expected
    )


@pytest.mark.parametrize(("threshold", "root"), [(0.8, 1), (0.800000001, 2)])
def test_threshold_is_compared_at_nine_decimal_places(spark, threshold, root):
    vectors = create_local_df(
        spark,
        [(1, [1, 0], 0), (2, [4, 3], 0)],
        "id bigint, embedding array<float>, team int",
    )
    assert collect_as_dict(
        find_similarity_components(vectors, threshold, "team"), "id", "root"
    ) == {1: 1, 2: root}
