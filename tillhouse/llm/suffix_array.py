"""Suffix array construction over a shard's word IDs, and vectorized binary search for many patterns at once."""

import numpy as np


def build_suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes of a sequence of non-negative integers, in lexicographic suffix order.

    Uses prefix doubling: once suffixes are ranked by their first h words, the ranks at positions i and i + h order them
    by their first 2h words. Only suffixes that are still tied are re-sorted, so most are resolved in one or two passes,
    and duplicate texts and repeated passages need a number of passes logarithmic in their length.

    See Larsson and Sadakane, "Faster suffix sorting", Theoretical Computer Science 387, 2007.
    """
    n_words = len(word_ids)
    suffix_array = np.arange(n_words)
    tied_indices = np.arange(n_words)
    # Append a sentinel with rank 0, which sorts before every word.
    rank = np.append(word_ids.astype(np.int64) + 1, 0)
    radix = max(n_words, int(rank.max())) + 1
    prefix_length = 1
    while tied_indices.size:
        starts = suffix_array[tied_indices]
        keys = rank[starts] * radix + rank[np.minimum(starts + prefix_length, n_words)]
        sort_order = np.argsort(keys)
        suffix_array[tied_indices] = starts = starts[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        rank[starts] = np.maximum.accumulate(tied_indices * is_group_start) + 1
        tied_indices = tied_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        prefix_length *= 2
    return suffix_array


def narrow_suffix_ranges(
    word_ids: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    prefix_length: int,
    target_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Narrow each range of suffixes sharing ``prefix_length`` words to those whose next word is that range's target."""
    new_low = _lower_bound(word_ids, suffix_array, low, high, prefix_length, target_ids)
    return new_low, _lower_bound(
        word_ids, suffix_array, new_low, high, prefix_length, target_ids + 1
    )


def _lower_bound(
    word_ids: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    prefix_length: int,
    target_ids: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while active.size:
        mid = (low[active] + high[active]) // 2
        is_below_target = (
            word_ids[suffix_array[mid] + prefix_length] < target_ids[active]
        )
        low[active[is_below_target]] = mid[is_below_target] + 1
        high[active[~is_below_target]] = mid[~is_below_target]
        active = active[low[active] < high[active]]
    return low
