"""Suffix arrays over a single task's token stream."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens.

    Returns the start offsets in sorted order and the rank of each offset. Suffixes with the same first ``depth`` tokens
    share a rank. Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane,
    "Faster Suffix Sorting", 2007).
    """
    n_tokens = len(tokens)
    suffix_array = np.argsort(tokens)
    keys = tokens[suffix_array]
    active_idx = np.arange(n_tokens)
    prefix_len = 1
    rank = np.full(n_tokens + 1, -1)
    while len(active_idx):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[active_idx]] = np.maximum.accumulate(
            active_idx * is_group_start[:-1]
        )
        if prefix_len >= depth:
            break
        active_idx = active_idx[~(is_group_start[:-1] & is_group_start[1:])]
        step = min(prefix_len, depth - prefix_len)
        tied_suffixes = suffix_array[active_idx]
        keys = (
            rank[tied_suffixes] * (n_tokens + 1)
            + rank[np.minimum(tied_suffixes + step, n_tokens)]
        )
        key_order = np.argsort(keys)
        suffix_array[active_idx], keys, prefix_len = (
            tied_suffixes[key_order],
            keys[key_order],
            prefix_len + step,
        )
    return suffix_array, rank[:n_tokens]


def narrow_intervals(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search over multiple suffix array intervals.

    The suffixes in each interval must share their first ``depth`` tokens and have at least one more. Returns the
    bounds of the suffixes whose next token equals the interval's entry in ``targets``.
    """
    low = np.tile(low, 2)
    high = np.tile(high, 2)
    search_keys = np.concatenate([targets, targets + 1])
    active_idx = np.flatnonzero(low < high)
    while len(active_idx):
        middle = (low[active_idx] + high[active_idx]) >> 1
        is_below = tokens[suffix_array[middle] + depth] < search_keys[active_idx]
        low[active_idx[is_below]] = middle[is_below] + 1
        high[active_idx[~is_below]] = middle[~is_below]
        active_idx = active_idx[low[active_idx] < high[active_idx]]
    return low[: len(targets)], low[len(targets) :]
