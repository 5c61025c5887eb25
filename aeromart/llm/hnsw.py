"""Hierarchical navigable small-world (HNSW) index (Malkov and Yashunin 2018) over the unit vectors of one shard.

Searches and inserts are vectorized over batches so that the inner loops run in numpy. The vectors must be in random
order: each layer is a prefix of the layer below, which is only a random sample if the input is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# A new node selects up to NEIGHBOURS links and can grow to MAX_LINKS. NEIGHBOURS is also the layer size ratio.
NEIGHBOURS = 16
MAX_LINKS = 2 * NEIGHBOURS
BUILD_BEAM = 48
FIRST_BEAM = 32

_UPPER_BEAM = 4
_BATCH_SIZE = 128
_NO_NODE = -1


@dataclass(frozen=True)
class Graph:
    """HNSW graph over float32 unit `vectors`. `layers` holds the adjacency lists, top layer first, padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the index top down. Each layer starts as a copy of the one above, which provides its entry points."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > 1:
            layer_sizes.insert(0, -(-layer_sizes[0] // NEIGHBOURS))
        graph = cls(vectors, [np.full((1, MAX_LINKS), _NO_NODE, np.int32)])
        for size in layer_sizes[1:]:
            n_inserted = len(graph.layers[-1])
            graph.layers.append(
                np.pad(
                    graph.layers[-1],
                    ((0, size - n_inserted), (0, 0)),
                    constant_values=_NO_NODE,
                )
            )
            while n_inserted < size:
                batch = np.arange(
                    n_inserted, min(size, n_inserted + min(n_inserted, _BATCH_SIZE))
                )
                graph._insert(batch)
                n_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, hints: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `beam` nodes found per query and their cosines, best first. `hints` are extra entry points."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[1:-1]:
            entry_points, _ = self._search_layer(
                links, queries, entry_points, _UPPER_BEAM
            )
        if hints is not None:
            entry_points = np.column_stack([entry_points, hints])
        return self._search_layer(self.layers[-1], queries, entry_points, beam)

    def within(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam: int = FIRST_BEAM,
        hints: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, node) pairs found with a similarity of at least `min_cosine`, in bounded batches.

        A query whose beam is saturated with matches may have more, so it is retried with twice the beam width. Once
        a widened beam would follow more links than there are nodes, the search falls back to a brute-force scan.
        """
        pending = np.arange(len(queries))
        while len(pending):
            to_retry = [pending[:0]]
            for batch in np.split(
                pending, range(_BATCH_SIZE, len(pending), _BATCH_SIZE)
            ):
                if beam > FIRST_BEAM and beam * MAX_LINKS >= len(self.vectors):
                    rows, matches = np.nonzero(
                        queries[batch] @ self.vectors.T >= min_cosine
                    )
                    yield batch[rows], matches
                    continue
                nodes, cosines = self.search(
                    queries[batch], beam, None if hints is None else hints[batch]
                )
                is_saturated = cosines[:, -1] >= min_cosine
                rows, cols = np.nonzero(
                    (cosines >= min_cosine) & ~is_saturated[:, None]
                )
                yield batch[rows], nodes[rows, cols]
                to_retry.append(batch[is_saturated])
            pending, beam = np.concatenate(to_retry), 2 * beam

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer. Each step expands the top eighth of the beam, so wider beams need no extra steps."""
        nodes = np.full((len(queries), beam), _NO_NODE)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(links) + 1), bool)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            candidates = np.sort(candidates, axis=1)
            candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = _NO_NODE
            candidates[visited[active[:, None], candidates]] = _NO_NODE
            visited[active[:, None], candidates] = True
            cosines[active], nodes[active], unexpanded[active] = _top_k(
                beam,
                np.hstack(
                    [cosines[active], self._cosines(queries[active], candidates)]
                ),
                np.hstack([nodes[active], candidates]),
                np.hstack([unexpanded[active], candidates != _NO_NODE]),
            )
            active = active[unexpanded[active].any(axis=1)]
            to_expand = (
                active[:, None],
                np.argsort(~unexpanded[active], axis=1, kind="stable")[
                    :, : max(2, beam // 8)
                ],
            )
            candidates = np.where(
                unexpanded[to_expand][..., None], links[nodes[to_expand]], _NO_NODE
            )
            candidates = candidates.reshape(
                len(active), candidates.shape[1] * MAX_LINKS
            )
            unexpanded[to_expand] = False
        return nodes, cosines

    def _insert(self, batch: np.ndarray) -> None:
        """Insert a batch into the bottom layer. Its nodes are not yet reachable, so they are also compared pairwise."""
        vectors = self.vectors[batch]
        links = self.layers[-1]
        nearest, cosines = self.search(vectors, BUILD_BEAM)
        is_earlier = np.tri(len(batch), k=-1, dtype=bool)
        cosines, candidates = _top_k(
            BUILD_BEAM,
            np.hstack([cosines, np.where(is_earlier, vectors @ vectors.T, -np.inf)]),
            np.hstack([nearest, np.where(is_earlier, batch, _NO_NODE)]),
        )
        neighbours = links[batch, :NEIGHBOURS] = self._diverse(
            candidates, cosines, NEIGHBOURS
        )

        rows, cols = np.nonzero(neighbours != _NO_NODE)
        targets, target_idx = np.unique(neighbours[rows, cols], return_inverse=True)
        order = np.lexsort(
            (-self._cosines(vectors, neighbours)[rows, cols], target_idx)
        )
        rows, target_idx = rows[order], target_idx[order]
        rank = np.arange(len(rows)) - np.searchsorted(target_idx, target_idx)
        reverse_links = np.full((len(targets), NEIGHBOURS), _NO_NODE)
        in_top_k = rank < NEIGHBOURS
        reverse_links[target_idx[in_top_k], rank[in_top_k]] = batch[rows[in_top_k]]
        self._add_links(targets, reverse_links)

    def _add_links(self, nodes: np.ndarray, new_links: np.ndarray) -> None:
        links = self.layers[-1]
        merged = -np.sort(-np.hstack([links[nodes], new_links]), axis=1)
        links[nodes] = merged[:, :MAX_LINKS]
        overflow_rows = np.flatnonzero(merged[:, MAX_LINKS] != _NO_NODE)
        for rows in np.split(overflow_rows, range(0, len(overflow_rows), _BATCH_SIZE))[
            1:
        ]:
            cosines = self._cosines(self.vectors[nodes[rows]], merged[rows])
            cosines, candidates = _top_k(merged.shape[1], cosines, merged[rows])
            links[nodes[rows]] = self._diverse(candidates, cosines, MAX_LINKS)

    def _diverse(
        self, candidates: np.ndarray, cosines: np.ndarray, k: int
    ) -> np.ndarray:
        """Select up to `k` candidates (sorted best first), pruning any closer to a selected one than to the node."""
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        selected = candidates != _NO_NODE
        for col in range(candidates.shape[1] - 1):
            selected[:, col + 1 :] &= ~(
                dominates[:, col, col + 1 :] & selected[:, col, None]
            )
        return _top_k(
            k,
            np.where(selected, cosines, -np.inf),
            np.where(selected, candidates, _NO_NODE),
        )[1]

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[..., None])[..., 0]
        return np.where(nodes != _NO_NODE, dot_products, -np.inf)


def _top_k(
    k: int, cosines: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the top `k` cosines per row in descending order, and the corresponding entries of `aligned_arrays`."""
    flat_indices = (
        np.argsort(-cosines, axis=1)[:, :k]
        + cosines.shape[1] * np.arange(len(cosines))[:, None]
    )
    return [values.take(flat_indices) for values in (cosines, *aligned_arrays)]
