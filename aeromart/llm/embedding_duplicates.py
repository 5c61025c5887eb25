"""Detect near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated into one node, and each label's nodes are hash-partitioned into shards of bounded
size. Each shard's graph is built once and materialized. Every node is then searched against every shard of its label.
One task handles each pair of shards and counts each link for both endpoints. The task first measures recall against
brute-force search and increases the beam width until it meets the target. It verifies candidates in double precision
and returns only link counts and a spanning forest, so the full set of pairs never leaves the task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    to_matrix,
    union_components,
)
from aeromart.llm.hnsw import FIRST_BEAM, MAX_LINKS, Graph
from aeromart.llm.tables import with_components
from aeromart.llm.workers import ship_library
from aeromart.operators.joins import salted_join
from aeromart.sources.scratch import keeps_only_its_result, materialize

# The graph uses single precision, so lower its search threshold by this margin to allow for rounding error.
_ROUNDING_MARGIN = 1e-4
# Shards hold fewer vectors as dimensionality grows, which bounds memory use per task.
_MAX_SHARD_COMPONENTS = 4 << 20

_SHARD_KEY = ["label", "dimensions", "shard"]


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for the vector search. Vectors are linked if their cosine similarity is at least `min_cosine`.

    `shard_vectors` is the approximate maximum shard size. For each pair of shards, recall is measured on
    `audit_queries` vectors from each shard, and the mean must reach `min_recall`.
    """

    min_cosine: float = 0.98
    shard_vectors: int = 32_768
    audit_queries: int = 128
    min_recall: float = 0.99

    def __post_init__(self):
        if not 0 <= self.min_recall <= 1:
            raise ValueError("The recall must lie between 0 and 1")


@keeps_only_its_result
def embedding_duplicate_groups(
    embeddings: DataFrame,
    search: VectorSearchConfig = VectorSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the lowest id in its connected component) and `kept` flag.

    Only vectors with the same dimensions and label are compared; without a label column, all share one label. A row
    has no links if its label is null or its vector is null, empty, all zeros, or contains a null or non-finite value.
    Duplicate rows are all returned and linked to each other. `component_id` is null only if all ids in the component
    are null. Other columns are ignored. `audited_recall` is the lowest recall measured in any search involving the
    vector.
    """
    ship_library(embeddings.sparkSession)
    label = F.col(label_column) if label_column else F.lit(0)
    df = embeddings.select(
        F.col(id_column).alias("id"),
        label.cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    df = materialize(
        df.withColumns(
            {"fingerprint": _fingerprint(), "node": F.monotonically_increasing_id()}
        )
    )
    nodes = materialize(
        df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            *(F.min(name).alias(name) for name in ("node", "id", "label", "vector")),
            F.count("*").alias("copies"),
        )
    )
    graphs = materialize(_build_graphs(nodes, search.shard_vectors))
    shard_results = materialize(_query_all_shards(graphs, search))

    totals = shard_results.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("recall").alias("audited_recall")
    )
    components = with_components(
        nodes.drop("label", "vector"),
        shard_results.selectExpr("node AS a", "root AS b"),
    )
    node_results = components.join(totals, "node").drop("node", "id")
    joined = salted_join(
        df.drop("label", "vector"),
        node_results,
        ["fingerprint"],
        "left",
        spread_by=["node"],
    )
    component_id = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_column),
        F.zeroifnull(F.col("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
        "audited_recall",
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return F.when(
        is_valid,
        F.concat_ws(
            "-", *(F.hex(F.xxhash64(F.lit(seed), "label", "vector")) for seed in (0, 1))
        ),
    )


def _build_graphs(nodes: DataFrame, shard_vectors: int) -> DataFrame:
    """Build the shard graphs and return one row per node with its `shard`, `position` and per-layer `links`."""
    with_dimensions = nodes.withColumn("dimensions", F.size("vector"))
    capacity = F.least(
        F.lit(shard_vectors), _MAX_SHARD_COMPONENTS / F.col("dimensions")
    )
    shard_counts = with_dimensions.groupBy("label", "dimensions").agg(
        F.ceil(F.count("*") / capacity).alias("shards")
    )
    sharded = salted_join(
        with_dimensions, shard_counts, ["label", "dimensions"], spread_by=["node"]
    ).drop("id")
    sharded = sharded.withColumn(
        "shard", F.pmod(F.xxhash64("fingerprint"), F.col("shards"))
    )
    schema = f"{sharded.schema.toDDL()}, position long, links array<int>"
    return (
        _repartition_and_group(sharded, _SHARD_KEY)
        .applyInArrow(_index_shard, schema)
        .drop("fingerprint")
    )


def _query_all_shards(graphs: DataFrame, search: VectorSearchConfig) -> DataFrame:
    indexed_nodes = graphs.withColumn(
        "guest_shard", F.explode(F.sequence(F.lit(0), "shard"))
    )
    queries = (
        graphs.filter("shard + 1 < shards")
        .withColumnRenamed("shard", "guest_shard")
        .drop("links")
    )
    queries = queries.withColumn(
        "shard", F.explode(F.expr("sequence(guest_shard + 1, shards - 1)"))
    )
    shard_pairs = _repartition_and_group(
        indexed_nodes.unionByName(queries, allowMissingColumns=True),
        [*_SHARD_KEY, "guest_shard"],
    )
    return shard_pairs.applyInArrow(
        lambda table: _query_shard(table, search),
        "node long, root long, links long, recall double",
    )


def _repartition_and_group(df: DataFrame, keys: list[str]):
    """Repartition explicitly before grouping so AQE does not coalesce small, compute-heavy groups into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _index_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("fingerprint")
    layers = Graph.build(_unit_vectors(shard).astype(np.float32)).layers[::-1]
    node_indices = np.concatenate([np.arange(len(links)) for links in layers])
    links_by_node = np.concatenate(layers)[np.argsort(node_indices, kind="stable")]
    links = to_list_array(
        lengths_to_offsets(np.bincount(node_indices) * MAX_LINKS), links_by_node.ravel()
    )
    return shard.append_column(
        "position", pa.array(np.arange(len(shard)))
    ).append_column("links", links)


def _load_layers(indexed_nodes: pa.Table) -> list[np.ndarray]:
    links = indexed_nodes["links"].combine_chunks()
    layer_counts = links.value_lengths().to_numpy() // MAX_LINKS
    links_by_node = links.flatten().to_numpy().reshape(-1, MAX_LINKS)
    starts = lengths_to_offsets(layer_counts)[:-1]
    return [
        links_by_node[starts[layer_counts > level] + level]
        for level in reversed(range(layer_counts.max()))
    ]


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = to_matrix(table["vector"])
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _query_shard(table: pa.Table, search: VectorSearchConfig) -> pa.Table:
    """Query one shard's graph with its own nodes or those of another shard."""
    table = table.take(np.lexsort((table["position"], table["links"].is_null())))
    num_indexed = len(table) - table["links"].null_count
    is_same_shard = table["shard"][0] == table["guest_shard"][0]
    queries = np.arange(0 if is_same_shard else num_indexed, len(table))
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    roots = np.arange(len(table))
    link_counts = np.zeros(len(table), np.int64)
    recall = 1.0
    if num_indexed and len(queries):
        vectors = _unit_vectors(table)
        graph = Graph(
            vectors[:num_indexed].astype(np.float32), _load_layers(table[:num_indexed])
        )
        searcher = _ShardSearcher(graph, vectors, search.min_cosine)
        audit_sample = np.union1d(
            np.arange(num_indexed)[-search.audit_queries :],
            queries[-search.audit_queries :],
        )
        beam_width = FIRST_BEAM
        while (recall := searcher.recall(audit_sample, beam_width)) < search.min_recall:
            beam_width *= 2
        for sources, targets in searcher.links(queries, beam_width, is_same_shard):
            np.add.at(link_counts, sources, copies[targets])
            np.add.at(link_counts, targets, copies[sources])
            union_components(roots, sources, targets)
    return pa.table(
        {
            "node": nodes,
            "root": nodes[roots],
            "links": link_counts,
            "recall": np.full(len(table), recall),
        }
    )


@dataclass(frozen=True)
class _ShardSearcher:
    """A shard's graph with double-precision `vectors`: indexed nodes first, then any queries from another shard."""

    graph: Graph
    vectors: np.ndarray
    min_cosine: float

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the graph's mean per-query recall against brute-force search.

        An indexed node must find itself starting from the top layer, which is as hard as finding a near-duplicate.
        Recall is therefore measurable even if the sample contains no duplicates.
        """
        ground_truth = (
            self.vectors[queries] @ self.vectors[: len(self.graph.vectors)].T
            >= self.min_cosine
        )
        retrieved = np.zeros_like(ground_truth)
        for rows, neighbours in self._candidates(queries, beam_width):
            retrieved[rows, neighbours] = True
        hits = (retrieved & ground_truth).sum(axis=1)
        matches = ground_truth.sum(axis=1)
        return (
            float(np.mean(hits[matches > 0] / matches[matches > 0]))
            if matches.any()
            else 1.0
        )

    def links(
        self, queries: np.ndarray, beam_width: int, is_same_shard: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique (query, neighbour) pairs, verified in double precision."""
        for rows, neighbours in self._candidates(
            queries, beam_width, queries if is_same_shard else None
        ):
            dedup_mask = (neighbours > queries[rows]) | (not is_same_shard)
            left, left_inverse = np.unique(
                queries[rows[dedup_mask]], return_inverse=True
            )
            right, right_inverse = np.unique(
                neighbours[dedup_mask], return_inverse=True
            )
            is_match = (self.vectors[left] @ self.vectors[right].T)[
                left_inverse, right_inverse
            ] >= self.min_cosine
            yield left[left_inverse[is_match]], right[right_inverse[is_match]]

    def _candidates(
        self, queries: np.ndarray, beam_width: int, hints: np.ndarray | None = None
    ):
        threshold = self.min_cosine - _ROUNDING_MARGIN
        return self.graph.within(
            self.vectors[queries].astype(np.float32), threshold, beam_width, hints
        )
