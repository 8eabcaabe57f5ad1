"""Build suffix arrays and longest common prefix (LCP) arrays for a shard of bytes, and merge sorted runs."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gaugeline.llm.arrays import mark_run_starts

# A suffix's rank, the rank at the current depth past it, and its position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_FIRST_DEPTH, _SYMBOL_BITS = 4, 9
_STRIP, _STRIDE = 32, 16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first h bytes form a group, ranked by its first slot. Sorting a group by the ranks
    h bytes ahead orders it by the first 2h bytes. Singleton groups are fully sorted and skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes")
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(_FIRST_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_FIRST_DEPTH):
        keys = keys << _SYMBOL_BITS | symbols[shift : shift + size]
    # Rank 0 is reserved for the empty suffix.
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = np.arange(size)
    starts = np.arange(size)
    depth = _FIRST_DEPTH
    while len(slots):
        keys = np.sort(keys << _POSITION_BITS | starts)
        suffix_array[slots] = starts = keys & MAX_SHARD_BYTES
        is_group_start = mark_run_starts(keys >> _POSITION_BITS)
        ranks[starts] = new_ranks = np.maximum.accumulate(is_group_start * slots) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots, starts = slots[unsorted], starts[unsorted]
        keys = new_ranks[unsorted] << _POSITION_BITS | ranks[starts + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``limit`` (Kasai et al., 2001).

    In text order, the LCP drops by at most one from one suffix to the next, so comparison resumes from that length.
    The text is split into fixed-size blocks that are scanned in lockstep to vectorize the loop.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(_STRIDE + 1, np.uint8)]), _STRIDE + 1
    )
    lcp_by_position = np.empty(size, np.int64)
    prev_lcp = np.zeros(-(-size // _STRIP), np.int64)
    for step in range(min(_STRIP, size)):
        starts = np.arange(step, size, _STRIP)
        pred_starts = predecessors[step::_STRIP]
        max_lcp = np.minimum(size - np.maximum(starts, pred_starts), limit)
        lcp = np.clip(prev_lcp[: len(starts)] - 1, 0, max_lcp)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            mismatches = (
                windows[starts[active] + lcp[active]]
                != windows[pred_starts[active] + lcp[active]]
            )
            mismatches[:, _STRIDE] = True
            matched_bytes = mismatches.argmax(axis=1)
            lcp[active] += matched_bytes
            active = active[
                (matched_bytes == _STRIDE) & (lcp[active] < max_lcp[active])
            ]
        lcp_by_position[step::_STRIP] = prev_lcp = np.minimum(lcp, max_lcp)
    return lcp_by_position[suffix_array]


def merge_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Recursively merge record arrays sorted by ``key``, inserting one half into the other by binary search."""
    if len(runs) == 1:
        return runs[0]
    left = merge_runs(runs[: len(runs) // 2])
    right = merge_runs(runs[len(runs) // 2 :])
    return np.insert(left, np.searchsorted(left["key"], right["key"]), right)
