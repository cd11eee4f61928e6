"""NumPy helpers for hashing, log-odds and ragged arrays stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. `first` must already contain hashes."""
    return mix64(first * GOLDEN_RATIO_64 + second.astype(np.uint64, copy=False))


def random_table(size: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit values, reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_RATIO_64
    )


def sliding_reduce(values: np.ndarray, width: int, reducer=combine) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) passes. Subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for all (start, size) pairs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with `reducer` (sum by default). Empty segments return 0."""
    result = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.diff(offsets) > 0
    result[non_empty] = reducer.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each key's value by binary search, returning 0 for keys not in `sorted_keys`."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], 0)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Hash-based `np.unique` is several times slower on random integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
