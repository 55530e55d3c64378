"""Galloping search of short sorted lists in longer ones, vectorized over many pairs of lists.

Each search resumes from the previous result, using exponential search followed by binary search
(Bentley and Yao, 1976). Finding ``m`` values among ``n`` takes ``m log(n / m)`` steps.
"""

from typing import NamedTuple

import numpy as np

from tallyard.llm.words import concat_ranges

# Each list is split into lanes of this many values. All lanes advance in lockstep, so one very long
# list takes no more Python iterations than many short ones.
LANE_SIZE = 64


class SortedLists(NamedTuple):
    """Strictly ascending slices of a shared array."""

    starts: np.ndarray
    sizes: np.ndarray


def galloping_search(
    values: np.ndarray, queries: SortedLists, searched: SortedLists
) -> np.ndarray:
    """For each query value, return the index of its lower bound in the paired ``searched`` list.

    The last value of a query list must not exceed the last value of its paired list.
    """
    lane_counts = -(-queries.sizes // LANE_SIZE)
    lane_offsets = concat_ranges(np.zeros_like(lane_counts), lane_counts) * LANE_SIZE
    lane_lengths = np.minimum(
        np.repeat(queries.sizes, lane_counts) - lane_offsets, LANE_SIZE
    )
    longest_first = np.argsort(-lane_lengths, kind="stable")
    list_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)[longest_first]
    lane_offsets = lane_offsets[longest_first]
    lane_lengths = lane_lengths[longest_first]

    read_offsets = queries.starts[list_ids] + lane_offsets
    write_offsets = (np.cumsum(queries.sizes) - queries.sizes)[list_ids] + lane_offsets
    low = searched.starts[list_ids]
    last = (searched.starts + searched.sizes - 1)[list_ids]
    positions = np.empty(queries.sizes.sum(), np.int64)
    for step in range(lane_lengths.max(initial=0)):
        num_active = np.count_nonzero(lane_lengths > step)
        targets = values[read_offsets[:num_active] + step]
        low = _lower_bound(values, targets, low[:num_active], last[:num_active])
        positions[write_offsets[:num_active] + step] = low
        low += values[low] == targets
    return positions


def _lower_bound(
    values: np.ndarray, targets: np.ndarray, start: np.ndarray, last: np.ndarray
) -> np.ndarray:
    low, high, stride = start.copy(), start.copy(), 1
    galloping = np.flatnonzero(values[high] < targets)
    while len(galloping):
        low[galloping] = high[galloping] + 1
        high[galloping] = new_high = np.minimum(
            high[galloping] + stride, last[galloping]
        )
        galloping = galloping[values[new_high] < targets[galloping]]
        stride = 2 * stride

    pending = np.flatnonzero(low < high)
    while len(pending):
        middle = (low[pending] + high[pending]) >> 1
        too_low = values[middle] < targets[pending]
        low[pending[too_low]], high[pending[~too_low]] = (
            middle[too_low] + 1,
            middle[~too_low],
        )
        pending = pending[low[pending] < high[pending]]
    return low
