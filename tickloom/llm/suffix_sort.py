"""Task-local suffix operations: assign leading radix digits and radix-sort the suffixes within a bucket.

Only the first ``depth`` bytes of a suffix, called its *window*, are ever examined.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tickloom.llm.words import (
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique,
)

_MULTIPLIERS = mix64(np.arange(1, 66, dtype=np.uint64)) | np.uint64(1)
_CACHED_WINDOWS = 16 * 1024


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: text index, start, exclusive end and anchor hash."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digit: np.ndarray


def find_anchor_runs(
    texts: Sequence[bytes], depth: int, anchor_bytes: int
) -> AnchorRuns:
    """Group each text's windows into runs that share an anchor.

    A window's anchor is its minimizer: the leftmost ``anchor_bytes``-byte substring with the lowest hash.
    Identical windows have the same anchor at the same offset, so they get the same digit and never
    fall in the same run. Adjacent windows usually share an anchor, so there are few runs.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    if len(data) < depth:
        return AnchorRuns(*np.zeros((4, 0), np.int64))
    change_positions, digits = _find_anchor_changes(data, depth, anchor_bytes)
    starts = sorted_unique(np.concatenate((change_positions, offsets)))
    starts, ends = starts[:-1], starts[1:]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(ends, offsets[text_idx + 1] - depth + 1)
    is_nonempty = starts < ends
    text_idx = text_idx[is_nonempty]
    starts = starts[is_nonempty]
    ends = ends[is_nonempty]
    run_digits = digits[np.searchsorted(change_positions, starts, "right") - 1].view(
        np.int64
    )
    return AnchorRuns(
        text_idx, starts - offsets[text_idx], ends - offsets[text_idx], run_digits
    )


def _find_anchor_changes(
    data: np.ndarray, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchor hashes of windows whose anchor differs from the previous window's."""
    positions, digits = [], []
    for offset in range(0, len(data) - depth + 1, _CACHED_WINDOWS):
        chunk = (
            data[offset : offset + _CACHED_WINDOWS + depth].astype(np.uint64)
            * _MULTIPLIERS[0]
        )
        hashes = _sliding_reduce(
            chunk,
            anchor_bytes,
            lambda left, right, level: left * _MULTIPLIERS[level] + right,
        )
        min_hashes = _sliding_reduce(
            hashes,
            depth - anchor_bytes + 1,
            lambda left, right, level: np.minimum(left, right),
        )
        leaves_window = hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        change_idx = np.flatnonzero(
            np.concatenate(
                ([offset == 0], leaves_window | (min_hashes[1:] != min_hashes[:-1]))
            )
        )
        positions.append(offset + change_idx)
        digits.append(min_hashes[change_idx])
    return np.concatenate(positions), np.concatenate(digits)


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each level."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span.bit_length())
        span += step
    return values


def find_unique_windows(
    segments: Sequence[bytes], bucket_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return ranges of windows that are unique within their bucket, as (segment index, start, end) arrays.

    ``bucket_ids`` gives each segment's bucket. Ids must be ascending and less than the number of segments.
    """
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    window_counts = np.diff(offsets) - depth + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    is_unique = np.zeros(offsets[-1], bool)
    is_unique[suffixes] = True
    is_unique[
        find_tied_suffixes(
            b"".join(segments), suffixes, np.repeat(bucket_ids, window_counts), depth
        )
    ] = False
    boundaries = sorted_unique(
        np.concatenate((np.flatnonzero(is_unique[1:] != is_unique[:-1]) + 1, offsets))
    )
    is_unique_range = is_unique[boundaries[:-1]]
    starts = boundaries[:-1][is_unique_range]
    ends = boundaries[1:][is_unique_range]
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    return segment_idx, starts - offsets[segment_idx], ends - offsets[segment_idx]


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Run an MSD radix sort on each group of suffixes and return those still tied after ``depth`` bytes.

    Each pass packs a suffix's group id and as many of its next bytes as fit into a 64-bit sort key, then splits
    the groups on that key. Suffixes in singleton groups are fully sorted and are excluded from later passes.
    """
    packed_bytes = sliding_uint64(data, ">").astype(np.uint64)
    group_ids = group_ids.astype(np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(suffixes):
        width = min(
            (64 - max(int(group_ids[-1]).bit_length(), 1)) // 8, depth - sorted_depth
        )
        keys = (
            group_ids << 8 * width
            | packed_bytes[sorted_depth:].take(suffixes) >> 64 - 8 * width
        )
        if (keys[1:] < keys[:-1]).any():
            # Keys are nearly sorted after the first passes, which the stable merge sort exploits.
            order = np.argsort(keys, kind="stable" if sorted_depth else "quicksort")
            keys = keys.take(order)
            suffixes = suffixes.take(order)
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        suffixes = suffixes[is_tied]
        group_ids = np.cumsum(is_group_start[:-1][is_tied], dtype=np.uint64)
        sorted_depth += width
    return suffixes
