"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Lengths are expressed as sizes from 1 to the sequence capacity. The cost of planning depends only on that capacity, not
on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# A pattern lists the item sizes in one sequence. A plan counts the sequences that use each pattern.
type Pattern = tuple[int, ...]
type Plan = Counter[Pattern]


def plan_packing(histogram: np.ndarray, depth: int = 3) -> Plan:
    """Build a plan with exactly one slot per item, where `histogram[size]` counts the items of that size.

    Every pattern that fills a sequence exactly with at most `depth` items is a candidate. Their repeat counts are
    fitted to the histogram and rounded, and the remaining items are packed greedily.
    """
    capacity = len(histogram) - 1
    patterns = list(exact_fit_patterns(capacity, depth, capacity))
    size_counts = np.array(
        [np.bincount(pattern, minlength=capacity + 1) for pattern in patterns]
    )
    # Weight by size: a leftover long item causes more padding than a short one, which fits anywhere.
    weights = np.sqrt(np.arange(capacity + 1) / capacity)
    repeat_counts = non_negative_least_squares(
        (size_counts * weights).T, histogram * weights
    )

    plan = Counter()
    remaining = histogram.astype(np.int64)
    for index in np.argsort(-repeat_counts, kind="stable")[
        : np.count_nonzero(repeat_counts)
    ]:
        sizes = np.flatnonzero(size_counts[index])
        if count := min(
            round(repeat_counts[index]),
            int((remaining[sizes] // size_counts[index, sizes]).min()),
        ):
            plan[patterns[index]] = count
            remaining -= count * size_counts[index]
    return plan + pack_greedily(remaining)


def exact_fit_patterns(capacity: int, depth: int, max_size: int) -> Iterator[Pattern]:
    """Yield all non-increasing tuples of at most `depth` sizes, each at most `max_size`, that sum to `capacity`."""
    if not capacity:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            yield from (
                (size, *rest)
                for rest in exact_fit_patterns(capacity - size, depth - 1, size)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes `||matrix @ x - target||`, using the Lawson-Hanson active-set method.

    The solution has at most `len(target)` non-zero elements, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    error = np.inf
    while True:
        residual = target - matrix[:, passive_set] @ solution[passive_set]
        gradient = residual @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance or residual @ residual >= error:
            return solution
        passive_set = np.append(passive_set, gradient.argmax())
        error = residual @ residual
        while len(passive_set):
            columns = matrix[:, passive_set]
            trial = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(passive_set)), target @ columns
            )
            if (trial > 0).all():
                solution[passive_set] = trial
                break
            # Step towards the trial solution until a variable reaches zero, then remove it from the passive set.
            current = solution[passive_set]
            non_positive = trial <= 0
            step = (
                current[non_positive]
                / np.maximum(current[non_positive] - trial[non_positive], 1e-300)
            ).min()
            updated = current + step * (trial - current)
            solution[passive_set] = np.where(
                non_positive & (updated <= tolerance), 0, updated
            )
            passive_set = passive_set[~non_positive | (updated > tolerance)]


def pack_greedily(histogram: np.ndarray) -> Plan:
    """Repeatedly build a pattern from the largest items that fit, using it as often as the remaining items allow."""
    plan, remaining = Counter(), histogram.copy()
    while remaining.any():
        size_counts = np.zeros_like(remaining)
        free_capacity = len(remaining) - 1
        for size in np.flatnonzero(remaining)[::-1]:
            size_counts[size] = min(remaining[size], free_capacity // size)
            free_capacity -= size * size_counts[size]
        count = int((remaining[size_counts > 0] // size_counts[size_counts > 0]).min())
        plan[
            tuple(np.arange(len(size_counts)).repeat(size_counts)[::-1].tolist())
        ] += count
        remaining -= count * size_counts
    return plan
