"""Brute-force reference implementations of the vector operators."""

import numpy as np

from vectorloom.session import create_local_df


def directions(vectors_df) -> dict:
    """Map the id of each `(id, embedding)` row to its L2-normalized vector."""
    table = vectors_df.select("id", "embedding").toArrow()
    arrays = (np.asarray(vector.values, np.float64) for vector in table["embedding"])
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in zip(table["id"].to_pylist(), arrays)
    }


def rank_by_cosine(query: np.ndarray, candidates: dict) -> list[tuple]:
    """Return `(id, cosine similarity)` for every candidate, most similar first."""
    scored = [(key, float(query @ vector)) for key, vector in candidates.items()]
    return sorted(scored, key=lambda hit: (-round(hit[1], 9), hit[0]))


def validated_recall_at_k(hits: list[tuple], vectors: dict, k: int = 3) -> float:
    """Validate approximate `(query_id, rank, id, similarity)` hits and return recall@k.

    A hit counts as correct if it is at least as similar as the exact k-th nearest neighbour.
    """
    keys = list(vectors)
    matrix = np.stack(list(vectors.values()))
    hits_by_query = {}
    for query_id, *hit in sorted(set(hits)):
        hits_by_query.setdefault(query_id, []).append(hit)
    in_top_k = []
    for query_id, query_hits in hits_by_query.items():
        ranks, ids, similarities = zip(*query_hits)
        effective_k = min(k, len(keys) - 1)
        assert (
            ranks == tuple(range(1, effective_k + 1))
            and len({query_id, *ids}) == effective_k + 1
        )
        np.testing.assert_allclose(
            similarities, [vectors[query_id] @ vectors[key] for key in ids], atol=1e-12
        )
        assert (np.diff(similarities) < 1e-9).all()
        kth_similarity = np.sort(
            np.delete(matrix @ vectors[query_id], keys.index(query_id))
        )[-effective_k]
        in_top_k += [similarity >= kth_similarity - 1e-6 for similarity in similarities]
    return np.mean(in_top_k)


def create_vector_df(spark, matrix):
    return create_local_df(
        spark,
        enumerate(np.asarray(matrix, np.float32).tolist()),
        "id bigint, embedding array<float>",
    )
