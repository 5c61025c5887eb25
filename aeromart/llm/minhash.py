"""Executor-side logic for near-duplicate detection: MinHash signatures and the per-tile similarity join."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from aeromart.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    to_list_array,
    to_matrix,
    ranges,
    iter_text_slices,
)
from aeromart.llm.words import (
    SHINGLE_WORDS,
    distinct,
    odd_factors,
    shingles,
    split_on_whitespace,
)

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for finding near-duplicate texts.

    Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard index of at least `similarity`. The
    false negative rate is at most `miss_rate` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.min_collisions < 1:
            raise ValueError(
                "The similarity must be at most 1 and high enough for the number of coordinates"
            )

    @cached_property
    def min_collisions(self) -> int:
        """Minimum collisions for a candidate pair. The collision probability per coordinate equals the similarity."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return odd_factors(self.coordinates)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for text_slice in iter_text_slices(texts):
            hashes, offsets = shingles(
                split_on_whitespace(text_slice), self.shingle_words
            )
            yield from (distinct(hashes[start:end]) for start, end in pairwise(offsets))

    def signature(self, shingle_set: np.ndarray) -> np.ndarray:
        """Compute the minimum hash per permutation, adjusted so that `value % coordinates` is the coordinate index.

        Each integer therefore encodes a (coordinate, value) pair. An empty set has an empty signature.
        """
        if not len(shingle_set):
            return shingle_set
        batches = (
            shingle_set[i : i + _SHINGLE_BATCH_SIZE]
            for i in range(0, len(shingle_set), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = np.min(
            [
                np.multiply.outer(self._permutations, batch).min(axis=1)
                for batch in batches
            ],
            axis=0,
        )
        return (
            min_hashes
            - min_hashes % np.uint64(self.coordinates)
            + np.arange(self.coordinates, dtype=np.uint64)
        )

    def sketch(
        self, batches: Iterable[pa.RecordBatch], with_sets: bool
    ) -> Iterator[pa.RecordBatch]:
        """Map (`id`, `text`) to `id`, `fingerprint`, `n_shingles` and `signature`, plus `shingles` if `with_sets`."""
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                sets = list(self.shingle_sets(texts))
                columns = {
                    "id": batch["id"].slice(offset, len(sets)),
                    "fingerprint": fingerprints(sets),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "signature": _to_signed_list_array(list(map(self.signature, sets))),
                }
                yield pa.record_batch(
                    columns
                    | ({"shingles": _to_signed_list_array(sets)} if with_sets else {})
                )
                offset += len(sets)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges (`a`, `b`) that connect all near duplicates between the tile's `low` and `high` blocks.

        For each document, only the posting lists of its `prefix` are merged to find candidates and count collisions.
        The long posting lists are skipped; their collisions are counted by comparing the candidates' signatures.
        Pairs that reach `min_collisions` are verified on their full shingle sets. Documents already in the same
        connected component are never compared, and only edges that merge two components are returned.
        """
        blocks = tile["block"].to_numpy()
        roots = tile["root"].to_numpy().copy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        signatures = to_matrix(tile["signature"])
        high_rows = np.flatnonzero(blocks == high)
        order = np.argsort(signatures[high_rows], axis=None)
        index = SortedHashes(signatures[high_rows].ravel()[order])
        postings = high_rows[order // self.coordinates]
        sets = _TileSets(tile["shingles"], Fraction(str(self.similarity)))
        edges = []
        for row in np.flatnonzero(blocks == low):
            prefix = tile["prefix"][row].values.to_numpy()
            collisions = np.bincount(
                postings[index.occurrences(prefix)], minlength=len(tile)
            )
            candidates = np.flatnonzero((collisions > 0) & (roots != roots[row]))
            candidates = candidates[candidates > row] if low == high else candidates
            if not len(candidates):
                continue
            not_in_prefix = (signatures[row][:, None] != prefix).all(axis=1)
            total = collisions[candidates] + (
                (signatures[candidates] == signatures[row]) & not_in_prefix
            ).sum(axis=1)
            matched_roots = np.unique(
                roots[sets.similar(row, candidates[total >= self.min_collisions])]
            )
            edges += [(roots[row], root) for root in matched_roots]
            roots[np.isin(roots, matched_roots)] = roots[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def fingerprints(sets: Iterable[np.ndarray]) -> pa.Array:
    """Return a 128-bit hash of each shingle set, or null for an empty set."""
    return pa.array(
        [xxhash.xxh3_128_hexdigest(hashes) if len(hashes) else None for hashes in sets],
        pa.string(),
    )


def _to_signed_list_array(rows: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.empty(0, np.uint64), *rows]).view(np.int64)
    return to_list_array(lengths_to_offsets([len(row) for row in rows]), values)


class _TileSets:
    """Exact Jaccard similarity checks within a tile.

    Each set is stored as its symmetric difference with the smallest set. This preserves the symmetric difference
    between any two sets and reduces near duplicates to a few shingles.
    """

    def __init__(self, column: pa.ChunkedArray, similarity: Fraction):
        sets = [row.values.to_numpy() for row in column]
        smallest = min(sets, key=len)
        deltas = [np.setxor1d(hashes, smallest, assume_unique=True) for hashes in sets]
        unique_hashes, self._codes = np.unique(
            np.concatenate(deltas), return_inverse=True
        )
        self._marks = np.zeros(len(unique_hashes), bool)
        self._sizes, self._lengths = np.array(
            [[len(hashes), len(delta)] for hashes, delta in zip(sets, deltas)]
        ).T
        self._bounds = lengths_to_offsets(self._lengths)
        self._similarity = similarity

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_codes = self._codes[self._bounds[row] : self._bounds[row + 1]]
        lengths = self._lengths[candidates]
        self._marks[row_codes] = True
        shared_idx = np.flatnonzero(
            self._marks[self._codes[ranges(self._bounds[candidates], lengths)]]
        )
        self._marks[row_codes] = False
        n_differing = (
            len(row_codes)
            + lengths
            - 2 * np.diff(np.searchsorted(shared_idx, lengths_to_offsets(lengths)))
        )
        n_common = (self._sizes[row] + self._sizes[candidates] - n_differing) // 2
        threshold = self._similarity.limit_denominator()
        return candidates[
            n_common * threshold.denominator
            >= (n_common + n_differing) * threshold.numerator
        ]
