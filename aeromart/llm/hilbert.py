"""Hilbert curve indexing in any number of dimensions."""

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, using `bits` bits per coordinate (Skilling 2004).

    Consecutive indices map to adjacent cells, so any contiguous index range has a compact bounding box.
    """
    axes = cells.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            # Within the sub-cube that this bit selects, the first axis is either reflected or swapped with this one.
            is_reflected = axis >> level & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits of the axes now form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
