"""NumPy helpers for runs, ranges, sliding windows and compact serialization for shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD = np.uint64(32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to roughly ``target_size``."""
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // target_size)):
        yield slice(int(start), int(start + length))


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(changes(values[order])) - 1
    return ranks


def min_in_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each row. Group ids must be small non-negative integers."""
    minima = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, np.ascontiguousarray(values))
    return minima[group_ids]


def any_in_group(group_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return, for each row, whether ``mask`` is true for any row in its group."""
    group_mask = np.zeros(group_ids.max(initial=0) + 1, bool)
    group_mask[group_ids[mask]] = True
    return group_mask[group_ids]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Convert sorted, disjoint spans to a boolean mask of size ``length``."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [length]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> _HALF_WORD
    mixed *= _GOLDEN_RATIO
    return mixed


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given window hashes of ``current_width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = mix_bits(hashes[:-step] + np.uint64(current_width))
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return mix_bits(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and segment index of each window of ``width`` contained in one segment."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ranges(offsets[:-1], counts), segment_ids(counts)


def pack_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress non-negative integers, using the byte width of the largest."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<i8").ravel()
