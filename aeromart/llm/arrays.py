"""NumPy views of Arrow batches and array utilities shared by several operators.

A ragged array is stored as flat values plus offsets: row i is `values[offsets[i] : offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Process text in slices of this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts as a ragged array. Nulls become empty rows."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of whole texts. A slice exceeds `max_bytes` only if a single text does."""
    _, offsets = to_utf8_bytes(texts)
    start = 0
    while True:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:end]
        if end >= len(texts):
            return
        start = end


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map each flat position in a ragged array to its row index."""
    return np.searchsorted(offsets, positions, "right") - 1


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SortedHashes:
    """Sorted 64-bit hashes with a bitmap prefilter that rejects most misses without a binary search."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._mask = (1 << min(24, len(values).bit_length() + 6)) - 1
        self._present = np.zeros(self._mask + 1, bool)
        self._present[values.view(np.int64) & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and the index of each one's first occurrence in `values`."""
        candidates = np.flatnonzero(self._present[probes.view(np.int64) & self._mask])
        starts = np.searchsorted(self.values, probes[candidates])
        found = (
            self.values[np.minimum(starts, len(self.values) - 1)] == probes[candidates]
        )
        return candidates[found], starts[found]

    def occurrences(self, probes: np.ndarray) -> np.ndarray:
        """Return the indices of all entries in `values` that match a probe."""
        starts = np.searchsorted(self.values, probes)
        return ranges(starts, np.searchsorted(self.values, probes, "right") - starts)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find on the edges, updating `roots` in place to map each node to its set's lowest node."""
    while True:
        left, right = roots[left], roots[right]
        needs_union = left != right
        if not needs_union.any():
            return
        left = left[needs_union]
        right = right[needs_union]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
