"""Find connected components in a vector similarity graph."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom import limits
from vectorloom.functions import matrices
from vectorloom.operators import blocks, tiles
from vectorloom.operators.blocks import Block
from vectorloom.operators.copies import without_crowds
from vectorloom.operators.joins import skew_aware_join
from vectorloom.operators.staging import Staged, deal, stage

# Edge rows are so small that size-based partitioning would give each task millions of them, across many small groups.
EDGES_PER_TASK = 50_000


def find_similarity_components(
    vectors: DataFrame, threshold: float, within: str
) -> DataFrame:
    """Label each `(id, embedding)` row with the minimum id in its component, returning `id`, `within` and `root`.

    Two rows are linked if they have the same `within` value and their cosine similarity is at least `threshold`.
    Instead of emitting every link, each tile emits one edge per row, to the minimum id connected to it in that tile.
    """

    def compute_spanning_edges(left_block: Block, right_block: Block) -> Block:
        ids = (
            left_block["id"]
            if left_block is right_block
            else np.concatenate([left_block["id"], right_block["id"]])
        )
        nodes, positions = np.unique(ids, return_inverse=True)
        left = matrices.l2_normalize(left_block["embedding"])
        right = (
            left
            if left_block is right_block
            else matrices.l2_normalize(right_block["embedding"])
        )
        roots = _find_component_roots(
            left, right, positions[: len(left)], positions[-len(right) :], threshold
        )
        return _build_root_edges(nodes, roots, within, left_block[within])

    def merge_forests(results: Iterable[Block]) -> Iterator[Block | None]:
        forest = None
        for edges in results:
            forest = (
                edges
                if forest is None
                else _contract_local_edges(blocks.concatenate([forest, edges]), within)
            )
        yield forest

    def label_components(deduplicated: Staged) -> DataFrame:
        schema = deduplicated.frame.select(
            "id", within, F.col("id").alias("root")
        ).schema
        edges = tiles.compare_within(
            deduplicated,
            compute_spanning_edges,
            schema,
            within,
            merge_forests,
            both_ways=False,
        )
        labelled = deduplicated.frame.select("id", within).join(
            connected_roots(edges, within), "id", "left"
        )
        return labelled.withColumn("root", F.coalesce("root", "id"))

    return without_crowds(vectors, 1, label_components, alike=[within])


def _find_component_roots(
    left: np.ndarray,
    right: np.ndarray,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the minimum node in each node's component. Only scores near the threshold are recomputed in float64."""
    roots = np.arange(max(left_nodes.max(), right_nodes.max()) + 1)
    margin = matrices.float32_error_bound(left.shape[1]) + 1 / matrices.SCORE_SCALE
    right_float32 = right.astype(np.float32)
    for left_slice in matrices.chunk_slices(len(left)):
        right_slice = slice(left_slice.stop if left is right else None)
        approx_scores = (
            left[left_slice].astype(np.float32) @ right_float32[right_slice].T
        )
        is_candidate = (approx_scores >= threshold - margin) & (
            roots[left_nodes[left_slice], None] != roots[right_nodes[right_slice]]
        )
        rows, columns = np.nonzero(is_candidate)
        is_linked = approx_scores[rows, columns] > threshold + margin
        if not is_linked.all():
            borderline_columns, inverse = np.unique(
                columns[~is_linked], return_inverse=True
            )
            exact_scores = (left[left_slice] @ right[borderline_columns].T)[
                rows[~is_linked], inverse
            ]
            is_linked[~is_linked] = matrices.quantize_scores(
                exact_scores
            ) >= matrices.quantize_scores(threshold)
        roots = matrices.union_sets(
            roots,
            left_nodes[left_slice][rows[is_linked]],
            right_nodes[columns[is_linked]],
        )
    return roots


def _build_root_edges(
    nodes: np.ndarray, roots: np.ndarray, within: str, group: np.ndarray
) -> Block:
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {
        "id": nodes[non_roots],
        "root": nodes[roots[non_roots]],
        within: group[:1].repeat(len(non_roots)),
    }


def connected_roots(edges: DataFrame, within: str) -> DataFrame:
    """Resolve `(id, root)` edges so that `root` is the minimum id in each component. Root nodes get no output row.

    Edges must not cross the groups defined by the `within` column. Groups with a small edge count are each resolved
    in a single task, and larger groups by an iterative distributed algorithm.
    """
    edges, max_edges = stage(edges), limits.EDGES_PER_GROUP.of(edges.sparkSession)
    num_tasks = 1 + edges.rows // EDGES_PER_TASK
    if edges.rows <= max_edges:
        return _contract_edges_by_group(edges.frame, within, num_tasks)
    edges = stage(edges.frame.distinct()).frame
    large_groups = stage(
        edges.groupBy(within).count().filter(F.col("count") > max_edges).drop("count")
    )
    local_roots = _contract_edges_by_group(
        edges.join(large_groups.join_side, within, "left_anti"), within, num_tasks
    )
    if not large_groups.rows:
        return local_roots
    return local_roots.unionByName(
        _contract_to_stars(
            edges.join(large_groups.join_side, within, "left_semi").select("id", "root")
        )
    )


def _contract_local_edges(edges: Block, within: str) -> Block:
    """Replace one group's edges with a single edge from each non-root id to the minimum id in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["id"], edges["root"]]), return_inverse=True
    )
    return _build_root_edges(
        nodes,
        matrices.union_sets(np.arange(len(nodes)), *np.split(endpoints, 2)),
        within,
        edges[within],
    )


def _contract_edges_by_group(
    edges: DataFrame, within: str, num_tasks: int
) -> DataFrame:
    def contract_group(group: Block) -> Block:
        return _contract_local_edges(group, within)

    sorted_edges = deal(
        edges, min(num_tasks, tiles.MAX_TASKS), within
    ).sortWithinPartitions(within)
    schema = edges.select("id", "root").schema
    return blocks.map_partitions(
        sorted_edges,
        lambda partition: map(
            contract_group, blocks.regroup_by_key(partition, [within])
        ),
        schema,
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate the large-star and small-star steps of Kiveris et al. (2014) until convergence.

    The number of iterations grows logarithmically with graph size, regardless of diameter, and no step increases
    the edge count.
    """
    previous_signature = None
    while True:
        bidirectional = edges.union(edges.select("root", "id"))
        larger_neighbours = _with_min_neighbour(bidirectional).filter("root > id")
        edges = stage(
            larger_neighbours.selectExpr(
                "root AS id", "least(id, lowest) AS root"
            ).distinct()
        ).frame

        smaller_neighbours = _with_min_neighbour(edges)
        contracted = smaller_neighbours.selectExpr(
            "IF(root = lowest, id, root) AS id", "lowest AS root"
        ).distinct()
        staged = stage(contracted, digest=F.bit_xor(F.xxhash64("id", "root")))
        if previous_signature == (staged.rows, staged.metrics):
            return staged.frame
        edges = staged.frame
        previous_signature = (staged.rows, staged.metrics)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return skew_aware_join(
        edges,
        edges.groupBy("id").agg(F.min("root").alias("lowest")),
        ["id"],
        spread_by="root",
    )
