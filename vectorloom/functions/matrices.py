"""NumPy arithmetic on the bounded blocks of vectors that a task holds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores are compared at nine decimals, so that the order of additions cannot decide a tie.
SCORE_SCALE = 1e9

# Query rows multiplied at once: enough for a fast product, few enough for the scores to stay in cache.
CHUNK_ROWS = 256

# Queries with a mass of ties are settled in double precision, this many at a time.
TIED_ROWS = 64

# So wide a folded row of scores seldom has two of its best in one entry.
FOLDED_ENTRIES_PER_RANK = 96


def quantize_scores(scores):
    """Scores as whole numbers that are equal when the scores agree to nine decimals."""
    return np.rint(scores * SCORE_SCALE)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of each row with its counterpart. Unlike in a matrix product, equal rows give equal bits."""
    return np.einsum("ij,ij->i", left, right)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision. Zero rows stay zero."""
    scaled = np.array(vectors, np.float64)
    lengths = np.sqrt(rowwise_dot(scaled, scaled))
    lengths[lengths == 0] = 1.0
    scaled /= lengths[:, None]
    return scaled


def to_matrix_with_mask(
    column: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """A column of vectors as a matrix in which unusable rows are zero, and which rows are usable."""
    sized = (
        pc.equal(pc.list_value_length(column), dimension)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if sized.all():
        matrix = (
            column.flatten()
            .to_numpy(zero_copy_only=False, writable=True)
            .reshape(-1, dimension)
        )
    else:
        values = column.filter(sized).flatten().to_numpy(zero_copy_only=False)
        matrix = np.zeros((len(column), dimension), values.dtype)
        matrix[sized] = values.reshape(-1, dimension)
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return matrix, matrix.any(axis=1)


def chunk_slices(rows: int, size: int = CHUNK_ROWS) -> Iterator[slice]:
    """Consecutive slices of up to `size` that cover `rows`."""
    return (slice(start, min(start + size, rows)) for start in range(0, rows, size))


def float32_error_bound(dimension: int) -> float:
    """A bound on how far a dot product of unit vectors is off when computed in single precision."""
    return (dimension + 4) * 2.0**-24


def top_k_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    labels: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `k` largest dot products of each query, as query rows, candidate rows and products.

    Ties at nine decimals go to the earlier candidate. `labels` holds an integer for each query and for each
    candidate; a pair with equal labels is never matched.
    """
    positions = _prune_duplicate_candidates(candidates, k, labels and labels[1])
    if len(positions) < len(candidates):
        candidates, labels = candidates[positions], labels and (
            labels[0],
            labels[1][positions],
        )
    longest = np.sqrt(
        rowwise_dot(queries, queries).max() * rowwise_dot(candidates, candidates).max()
    )
    margin = np.float32(
        2 * longest * float32_error_bound(candidates.shape[1]) + 1 / SCORE_SCALE
    )
    rough_candidates = candidates.astype(np.float32)
    k = min(k, len(candidates))

    if labels:
        by_label = np.argsort(labels[1], kind="stable")
        first, last = (
            np.searchsorted(labels[1][by_label], labels[0], side)
            for side in ("left", "right")
        )

    found = []
    scores = np.empty((min(len(queries), CHUNK_ROWS), len(candidates)), np.float32)
    for strip in chunk_slices(len(queries)):
        # Single precision is twice as fast, and rules out all pairs but those within its error of a place.
        rough = np.matmul(
            queries[strip].astype(np.float32),
            rough_candidates.T,
            out=scores[: strip.stop - strip.start],
        )
        if labels:
            counts = last[strip] - first[strip]
            barred = np.arange(counts.sum()) + (last[strip] - counts.cumsum()).repeat(
                counts
            )
            rough[np.arange(len(rough)).repeat(counts), by_label[barred]] = -np.inf
        contending = rough > top_k_lower_bound(rough, k)[:, None] - margin
        rows, columns, products = _rerank_exact(
            queries[strip], candidates, contending, k
        )
        found.append((rows + strip.start, positions[columns], products))
    return (
        found[0]
        if len(found) == 1
        else tuple(np.concatenate(part) for part in zip(*found))
    )


def count_higher_ranked(
    queries: np.ndarray,
    candidates: np.ndarray,
    cosines: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """For each query, how many unit `candidates` come before one with which it has the given cosine.

    That one takes up the rows from `starts` to `stops`, which may be none. Ties at nine decimals go to earlier rows.
    """
    bars = quantize_scores(cosines)
    ahead = np.zeros(len(queries), np.int64)
    room = np.empty((min(len(queries), CHUNK_ROWS), len(candidates)))
    for strip in chunk_slices(len(queries)):
        scores = np.matmul(
            l2_normalize(queries[strip]),
            candidates.T,
            out=room[: strip.stop - strip.start],
        )
        for row, line in enumerate(scores, strip.start):
            line, bar = quantize_scores(line), bars[row]
            ahead[row] = np.count_nonzero(
                line[: starts[row]] >= bar
            ) + np.count_nonzero(line[stops[row] :] > bar)
    return ahead


def top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row, a score that `k` of its entries reach: nearly always the `k`-th largest, and never more.

    Each entry of a row that is folded on itself is the largest of a different set, and few are left to select from.
    """
    width = FOLDED_ENTRIES_PER_RANK * k
    if (folds := scores.shape[1] // width) > 1:
        folded = (
            scores[:, : folds * width].reshape(len(scores), folds, width).max(axis=1)
        )
        scores = np.hstack([folded, scores[:, folds * width :]])
    return np.partition(scores, -k, axis=1)[:, -k]


def _rerank_exact(
    queries: np.ndarray, candidates: np.ndarray, contending: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Each query's `k` best among its `contending` candidates, in double precision."""
    width = len(candidates)
    if np.count_nonzero(contending) > 4 * k * len(queries):
        # Where a query has a mass of ties, a full product is cheaper than gathering its pairs.
        tied = np.flatnonzero(
            np.count_nonzero(contending, axis=1) > max(4 * k, width // 64)
        )
        for some in (tied[strip] for strip in chunk_slices(len(tied), TIED_ROWS)):
            for row, exact in zip(some, queries[some] @ candidates.T):
                rivals = np.flatnonzero(contending[row])
                contending[
                    row,
                    rivals[
                        np.argsort(-quantize_scores(exact[rivals]), kind="stable")[k:]
                    ],
                ] = False
    rows, columns = np.divmod(np.flatnonzero(contending), width)
    products = np.zeros(len(rows))
    for strip in chunk_slices(len(rows)):
        products[strip] = rowwise_dot(queries[rows[strip]], candidates[columns[strip]])
    order = np.lexsort((-quantize_scores(products), rows))
    best = order[_cumcount(rows) < k]
    return rows[best], columns[best], products[best]


def _prune_duplicate_candidates(
    candidates: np.ndarray, k: int, labels: np.ndarray | None
) -> np.ndarray:
    """The rows that can take a place, given that among identical ones the earlier win.

    A query bars one label. So of each set of copies, `k` per label and twice `k` in all are enough.
    """
    positions = np.arange(len(candidates))
    if len(candidates) < CHUNK_ROWS:
        return positions
    signatures = np.einsum(
        "ij,j->i", candidates, np.sin(np.arange(1.0, candidates.shape[1] + 1))
    )
    _, firsts, kinds, sizes = np.unique(
        signatures, return_index=True, return_inverse=True, return_counts=True
    )
    copies = np.flatnonzero(sizes[kinds] > 2 * k)
    confirmed = np.zeros(len(copies), bool)
    for strip in chunk_slices(len(copies)):
        confirmed[strip] = (
            candidates[copies[strip]] == candidates[firsts[kinds[copies[strip]]]]
        ).all(axis=1)
    needed = copies = copies[confirmed]
    if labels is not None:
        label_codes = np.unique(labels[copies], return_inverse=True)[1]
        needed = copies[_cumcount(kinds[copies] * len(candidates) + label_codes) < k]
    needed = needed[_cumcount(kinds[needed]) < 2 * k]
    return np.delete(positions, np.setdiff1d(copies, needed))


def _cumcount(groups: np.ndarray) -> np.ndarray:
    """For each element, how many earlier ones are equal to it."""
    order = np.argsort(groups, kind="stable")
    places = np.empty(len(groups), np.intp)
    places[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return places


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the sets of linked positions. `roots` gives the lowest position in each one's set, before and after."""
    while True:
        left, right = roots[left], roots[right]
        apart = left != right
        if not apart.any():
            return roots
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((higher := roots[roots]) != roots).any():
            roots = higher
