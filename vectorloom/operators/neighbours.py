"""Exact k-nearest-neighbour search by cosine similarity, for a table of queries or as a self-join."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vectorloom.functions import matrices
from vectorloom.operators import blocks, tiles
from vectorloom.operators.blocks import Block
from vectorloom.operators.copies import without_crowds
from vectorloom.operators.ranking import ranking_order, first_per_group
from vectorloom.operators.staging import Staged


def directions(block: Block) -> np.ndarray:
    """Return the block's L2-normalized `embedding` vectors."""
    return matrices.l2_normalize(block["embedding"])


def find_nearest_neighbours(
    queries: DataFrame | Staged,
    candidates: DataFrame | Staged,
    k: int,
    query_keys: Sequence[str],
    within: str | None = None,
    unless: tuple[str, str] | None = None,
    carry: Sequence[str] = (),
    decode: Callable[[Block], np.ndarray] = directions,
    compare: Callable = tiles.compare,
) -> DataFrame:
    """Return the `k` nearest candidates per query, with columns `query_keys`, `rank`, `id`, `carry` and `similarity`.

    Both sides need a valid `embedding`. Queries are identified by `query_keys` and candidates by `id`. `within` names
    a column that must match, and `unless` a (query, candidate) pair of columns that must differ. Candidates stored
    in a form other than `embedding` need a `decode` function that returns their unit vectors.
    """
    query_cols = {name: name for name in query_keys}
    candidate_cols = {name: name for name in ["id", *carry]}
    schema = _hit_schema((queries, query_cols), (candidates, candidate_cols))
    kernel = _make_top_k_kernel(k, query_cols, candidate_cols, unless, decode)
    hits_df = compare(
        queries, candidates, kernel, schema, within, make_top_k_reducer(k, query_keys)
    )
    return first_per_group(hits_df, query_keys, ranking_order(), k).select(
        *query_keys, "rank", "id", *carry, "similarity"
    )


def knn_self_join(
    vectors: DataFrame | Staged,
    k: int,
    within: str | None = None,
    exclusion_col: str | None = None,
) -> DataFrame:
    """Return the `k` nearest other rows for each `(id, embedding)` row: `id`, `rank`, `neighbour_id` and `similarity`.

    Neighbours must match on the `within` column, which is also returned, and must not share a non-null value in
    `exclusion_col`. Zero vectors rank last as neighbours, with a null similarity.
    """
    group_cols = [within] if within else []

    def search(deduplicated: Staged) -> DataFrame:
        label_col = "id"
        if exclusion_col:
            label_col = "_label"
            label_expr = F.coalesce(
                F.concat(F.lit("="), exclusion_col), F.concat(F.lit("#"), "id")
            )
            deduplicated = deduplicated.view(
                lambda df: df.withColumn(label_col, label_expr).drop(exclusion_col)
            )
        query_cols = {name: name for name in ["id", *group_cols]}
        candidate_cols = {"neighbour_id": "id"}
        kernel = _make_top_k_kernel(
            k, query_cols, candidate_cols, (label_col, label_col), directions
        )
        schema = _hit_schema((deduplicated, query_cols), (deduplicated, candidate_cols))
        hits_df = tiles.compare_within(
            deduplicated,
            kernel,
            schema,
            within,
            make_top_k_reducer(k, ["id"], key="neighbour_id"),
        )
        ranked_df = first_per_group(
            hits_df, ["id"], ranking_order(key="neighbour_id"), k
        )
        return ranked_df.select("id", "rank", *group_cols, "neighbour_id", "similarity")

    return without_crowds(
        vectors,
        k + 1,
        search,
        alike=group_cols + ([exclusion_col] if exclusion_col else []),
    )


def make_top_k_reducer(
    k: int, query_keys: Sequence[str], score: str = "similarity", key: str = "id"
) -> tiles.Reducer:
    """Build a reducer that keeps a running top `k` per query, ordered as in `ranking_order`, to bound task output."""

    def reduce_hits(results: Iterable[Block | None]) -> Iterator[Block]:
        buffer, remaining_capacity = [], 0
        for hits in filter(None, results):
            buffer.append(hits)
            if (remaining_capacity := remaining_capacity - blocks.length(hits)) < 0:
                buffer = [merge_top_k(buffer)]
                remaining_capacity = blocks.length(buffer[0])
        if buffer:
            yield merge_top_k(buffer)

    def merge_top_k(buffer: list[Block]) -> Block:
        hits = blocks.concatenate(buffer)
        if len(buffer) == 1 or not blocks.length(hits):
            return hits
        query_codes = {name: pd.factorize(hits[name])[0] for name in query_keys}
        order = np.lexsort(
            [hits[key], -matrices.quantize_scores(hits[score]), *query_codes.values()]
        )
        starts = blocks.run_starts(blocks.take(query_codes, order), query_keys)
        return blocks.take(
            hits,
            order[
                np.arange(len(order))
                - starts.repeat(np.diff(starts, append=len(order)))
                < k
            ],
        )

    return reduce_hits


def compute_target_ranks(
    queries: DataFrame,
    candidates: DataFrame,
    query_keys: Sequence[str],
    target_col: str,
    decode: Callable = directions,
) -> DataFrame:
    """Compute the `rank` of each query's target among all candidates, with no top-k cutoff.

    Each query holds its target's ID in `target_col`, along with its `similarity`. Each tile only counts the
    higher-ranked candidates, which avoids sorting by score.
    """

    def count_higher_ranked(query_block: Block, candidate_block: Block) -> Block:
        target_bounds = [
            np.searchsorted(candidate_block["id"], query_block[target_col], side)
            for side in ("left", "right")
        ]
        counts = matrices.count_higher_ranked(
            query_block["embedding"],
            decode(candidate_block),
            query_block["similarity"],
            *target_bounds,
        )
        return {name: query_block[name] for name in query_keys} | {"ahead": counts}

    counts_df = tiles.compare(
        queries,
        candidates,
        count_higher_ranked,
        blocks.extend_schema(queries, query_keys, "ahead bigint"),
    )
    return counts_df.groupBy(*query_keys).agg((F.sum("ahead") + 1).alias("rank"))


def _make_top_k_kernel(
    k: int,
    query_cols: dict[str, str],
    candidate_cols: dict[str, str],
    unless: tuple[str, str] | None,
    decode: Callable,
) -> tiles.Kernel:
    def find_top_k(queries: Block, candidates: Block) -> Block:
        query_vecs = directions(queries)
        candidate_vecs = query_vecs if candidates is queries else decode(candidates)
        labels = unless and _factorize_keys(queries[unless[0]], candidates[unless[1]])
        if (is_zero := ~candidate_vecs.any(axis=1)).any():
            # Add a dimension that gives zero vectors a dot product of -2, below any cosine similarity.
            query_vecs = np.column_stack([query_vecs, np.ones(len(query_vecs))])
            candidate_vecs = np.column_stack([candidate_vecs, -2.0 * is_zero])
        query_idx, candidate_idx, cosines = matrices.top_k_matches(
            query_vecs, candidate_vecs, k, labels
        )
        return (
            {name: queries[source][query_idx] for name, source in query_cols.items()}
            | {
                name: candidates[source][candidate_idx]
                for name, source in candidate_cols.items()
            }
            | {
                "similarity": np.where(
                    is_zero[candidate_idx], np.nan, np.clip(cosines, -1.0, 1.0)
                )
            }
        )

    return find_top_k


def _factorize_keys(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if left.dtype.kind == "i":
        return left, right
    codes = np.unique(np.concatenate([left, right]), return_inverse=True)[1]
    return codes[: len(left)], codes[len(left) :]


def _hit_schema(*sides: tuple[DataFrame | Staged, dict[str, str]]) -> StructType:
    """Build the schema for hits: the aliased columns from each side, followed by `similarity`."""
    schema = StructType()
    for df, column_mapping in sides:
        for name, source in column_mapping.items():
            schema.add(name, df.schema[source].dataType)
    return schema.add("similarity", "double")
