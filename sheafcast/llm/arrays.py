"""NumPy helpers for hashing and for ragged arrays, stored as one flat array of values plus list offsets."""

import numpy as np
import pyarrow as pa

# Constants from the public-domain SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: the start of each list, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements that start a list or differ from the previous element."""
    mask = np.ones(len(values) + 1, bool)
    mask[1:-1] = values[1:] != values[:-1]
    mask[offsets] = True
    return mask[:-1]


def sorted_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets. Reorders ``values`` in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(values, offsets))
    return values[run_starts], np.searchsorted(run_starts, offsets)


def isin_sorted(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur in a sorted array."""
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set.take(np.searchsorted(sorted_set, values), mode="clip") == values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array. uint64 hashes are reinterpreted as int64, since Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
