"""Build suffix arrays and longest common prefix (LCP) arrays for a shard of text, and merge sorted runs."""

from collections.abc import Iterable, Iterator

import numpy as np

_BITS = 21

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 1 << _BITS

_LANE = 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first `depth` symbols form a group, ranked by its first slot. Sorting a group by the ranks
    at offset `depth` doubles the depth, and singleton groups are skipped in later passes. The last symbol must be
    unique, and both the symbol values and the length must be less than `MAX_SYMBOLS`.
    """
    rank = symbols.astype(np.int32)
    slots = suffixes = np.arange(len(symbols))
    groups, depth = symbols.astype(np.int64), 1
    while len(slots):
        keys = (
            groups << _BITS | rank.take(suffixes + depth, mode="clip")
        ) << _BITS | suffixes
        keys.sort()
        suffixes = keys & (MAX_SYMBOLS - 1)
        keys >>= _BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        groups = np.maximum.accumulate(slots * is_group_start[:-1])
        rank[suffixes] = groups
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        groups = groups[unsorted]
        depth = 2 * depth
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[rank] = np.arange(len(symbols))
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp` (Kasai et al., 2001).

    In text order the LCP decreases by at most one per suffix, so each comparison resumes where the previous one
    stopped. The text is split into lanes that are scanned in parallel, which vectorizes each step.
    """
    size = len(symbols)
    text = np.append(symbols, -1).astype(np.int32)
    predecessor = np.empty(size, np.int32)
    predecessor[suffix_array] = np.concatenate([[size], suffix_array[:-1]])
    lcp = np.zeros(size, np.int32)
    suffix = np.arange(0, size, _LANE)
    lane_end = np.minimum(suffix + _LANE, size)
    match_len = np.zeros_like(suffix)
    while len(suffix):
        lcp[suffix] = match_len
        can_extend = (match_len < max_lcp) & (
            text[suffix + match_len] == text[predecessor[suffix] + match_len]
        )
        match_len = np.maximum(match_len + 2 * can_extend - 1, 0)
        suffix = suffix + ~can_extend
        if not (is_active := suffix < lane_end).all():
            suffix = suffix[is_active]
            lane_end = lane_end[is_active]
            match_len = match_len[is_active]
    return lcp[suffix_array]


def find_shared_prefixes(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the records whose `prefix` occurs in multiple runs. A record may be yielded more than once.

    Each run must be sorted and unique by `prefix`. Similarly sized runs are merged by binary search as they arrive,
    and prefixes are deduplicated, so memory scales with the number of distinct prefixes.
    """
    stack: list[np.ndarray] = []

    def merge_top_runs() -> np.ndarray:
        newer, older = stack.pop(), stack.pop()
        positions = np.searchsorted(older["prefix"], newer["prefix"])
        candidates = older[np.minimum(positions, len(older) - 1)]
        is_match = candidates["prefix"] == newer["prefix"]
        stack.append(np.insert(older, positions[~is_match], newer[~is_match]))
        return np.concatenate([candidates[is_match], newer[is_match]])

    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
            yield merge_top_runs()
    while len(stack) > 1:
        yield merge_top_runs()
