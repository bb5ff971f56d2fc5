"""Two-stage suffix array construction for one shard of text.

Based on Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (1999).
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# An ascending byte pair appended to each segment, so that every descending run ends there.
_TERMINATOR = b"\x00\x01"
_PAIR_BATCH_SIZE = 1024


class SuffixArrayShard:
    """A suffix array that groups the identical `depth`-byte substrings of a list of segments.

    Both public methods merge substrings at consecutive offsets into spans, and return the segment
    index, start and end of each span.
    """

    def __init__(self, segments: Sequence[bytes], depth: int):
        lengths = np.array([len(segment) for segment in segments])
        text = np.frombuffer(_TERMINATOR.join([*segments, bytes(depth)]), np.uint8)
        self._depth, self._size = depth, len(text)
        self._offsets = (
            np.cumsum(lengths + len(_TERMINATOR)) - lengths - len(_TERMINATOR)
        )
        self._order = sort_suffixes(
            text, self._offsets, self._offsets + lengths - depth, depth
        )
        self._equals_next = compute_lcp_array(text, self._order, depth) == depth

    def repeated(self) -> tuple[np.ndarray, ...]:
        """Return the spans of substrings that occur more than once."""
        is_duplicate = np.append(self._equals_next, False) | np.append(
            False, self._equals_next
        )
        return self._stretches(self._order[is_duplicate])

    def distinct(self) -> tuple[np.ndarray, ...]:
        """Return the spans that cover the first occurrence of each substring."""
        group_starts = np.flatnonzero(np.append(True, ~self._equals_next))
        return self._stretches(np.minimum.reduceat(self._order, group_starts))

    def _stretches(self, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        is_start = np.zeros(self._size, bool)
        is_start[starts] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_start, prepend=False)).reshape(-1, 2).T
        )
        segment_ids = np.searchsorted(self._offsets, run_starts, side="right") - 1
        offsets = self._offsets[segment_ids]
        return segment_ids, run_starts - offsets, run_ends - 1 + self._depth - offsets


def sort_suffixes(
    text: np.ndarray, first: np.ndarray, last: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes starting in the inclusive ranges `first` to `last` by `depth` bytes.

    Only S-type suffixes (smaller than their successor) are compared directly. The order of L-type
    suffixes is induced from their successors, so each range is extended to the next S-type suffix.
    """
    change_points = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.zeros(len(text), bool)
    is_ascending = text[change_points] < text[change_points + 1]
    is_s_type[: change_points[-1] + 1] = np.repeat(
        is_ascending, np.diff(change_points, prepend=-1)
    )
    s_positions = np.flatnonzero(is_s_type)
    is_needed = _range_mask(
        first, s_positions[np.searchsorted(s_positions, last)], len(text)
    )

    s_suffixes = s_positions[is_needed[s_positions]]
    prefixes = sliding_window_view(text, depth)[s_suffixes].view(f"S{depth}").ravel()
    suffix_array = _induced_sort(
        text, s_suffixes[np.argsort(prefixes, kind="stable")], is_needed & ~is_s_type
    )
    return suffix_array[_range_mask(first, last, len(text))[suffix_array]]


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each adjacent suffix pair, capped at `depth`."""
    windows = sliding_window_view(text, depth)
    lcp = np.empty(len(suffix_array) - 1, np.int64)
    for start in range(0, len(lcp), _PAIR_BATCH_SIZE):
        prefixes = windows[suffix_array[start : start + _PAIR_BATCH_SIZE + 1]]
        differs = prefixes[1:] != prefixes[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start : start + _PAIR_BATCH_SIZE] = np.where(
            (first_diff > 0) | differs[:, 0], first_diff, depth
        )
    return lcp


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes from the sorted S-type suffixes.

    Scans the first-byte buckets in ascending order and queues each suffix's predecessor in the
    predecessor's bucket. Within a bucket, induced suffixes precede the directly sorted ones.
    """
    s_buckets = _group_by_first_byte(text, s_suffixes)
    queued = defaultdict(list)
    empty = s_suffixes[:0]
    sorted_buckets = []
    for byte in range(256):
        if byte not in queued and byte not in s_buckets:
            continue
        batches = [np.concatenate([empty, *queued.pop(byte, [])])]
        while len(predecessors := batches[-1] - 1):
            batches.append(
                predecessors[is_induced[predecessors] & (text[predecessors] == byte)]
            )
        sorted_buckets.append(np.concatenate([*batches, s_buckets.get(byte, empty)]))
        predecessors = sorted_buckets[-1] - 1
        deferred = predecessors[is_induced[predecessors] & (text[predecessors] > byte)]
        for first_byte, suffixes in _group_by_first_byte(text, deferred).items():
            queued[first_byte].append(suffixes)
    return np.concatenate(sorted_buckets)


def _group_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray
) -> dict[int, np.ndarray]:
    first_bytes = text[suffixes]
    grouped = suffixes[np.argsort(first_bytes, kind="stable")]
    bucket_sizes = np.bincount(first_bytes)
    bounds = [0, *np.cumsum(bucket_sizes).tolist()]
    present_bytes = np.flatnonzero(bucket_sizes).tolist()
    return {byte: grouped[bounds[byte] : bounds[byte + 1]] for byte in present_bytes}


def _range_mask(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    bounds = np.column_stack([first, last + 1]).ravel()
    lengths = np.diff(bounds, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
