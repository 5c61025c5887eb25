"""Join-based graph algorithms. Each runs to convergence and materializes its state between iterations."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.operators.joins import BROADCAST_LIMIT_BYTES, fits_broadcast, salted_join
from aeromart.operators.layout import union_all
from aeromart.operators.moments import cross_products, dot_product, to_symmetric_matrix
from aeromart.operators.skew import KeySample
from aeromart.sources.scratch import materialize

_THIN_FRONTIER_PER_EDGE = 8
_STEPS_PER_CYCLE = 12


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each node in a forest of (`node`, `parent`) edges.

    Any additional column takes its value from the last edge before the root. Pointer jumping doubles the distance
    covered in each iteration, so a chain of a million edges takes about twenty iterations.
    """
    propagated_cols = [
        "root",
        *(name for name in edges.columns if name not in ("node", "parent")),
    ]
    initial_values = {
        "root": F.col("parent"),
        "depth": F.lit(1).cast("bigint"),
        "arrived": F.lit(False),
    }
    unresolved = materialize(edges.withColumns(initial_values))
    resolved = [unresolved.limit(0)]
    while (sample := KeySample.of(unresolved, ["root"])).table_size:
        ancestors = union_all(unresolved, *resolved).select(
            F.col("node").alias("root"),
            F.struct(*propagated_cols, "depth", "arrived").alias("ahead"),
        )
        at_root = F.col("ahead").isNull()
        updated = materialize(
            salted_join(
                unresolved,
                ancestors,
                ["root"],
                "left",
                spread_by=["node"],
                sample=sample,
            ).select(
                "node",
                "parent",
                *(
                    F.when(at_root, F.col(name))
                    .otherwise(F.col("ahead")[name])
                    .alias(name)
                    for name in propagated_cols
                ),
                (F.col("depth") + F.zeroifnull("ahead.depth")).alias("depth"),
                (at_root | F.col("ahead.arrived")).alias("arrived"),
            )
        )
        resolved.append(updated.filter("arrived"))
        unresolved = updated.filter("NOT arrived")
    return union_all(*resolved).drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the (`a`, `b`) edges to `root`, the smallest node in its component. Roots have no row.

    Each iteration links every node to its smallest neighbour, if that is smaller than the node, and contracts the
    resulting trees to their roots. The number of nodes at least halves every two iterations.
    """
    forests = []
    while True:
        canonical_edges = edges.filter("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct())
        sample = KeySample.of(edges, ["a", "b"])
        if not sample.table_size:
            break
        forest = find_roots(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        forests.append(forest.select("node", "root"))
        for endpoint in ("a", "b"):
            root_mapping = forests[-1].toDF(endpoint, "root")
            joined = salted_join(
                edges,
                root_mapping,
                [endpoint],
                "left",
                spread_by=["a", "b"],
                sample=sample,
            )
            edges = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
    roots = union_all(edges.toDF("node", "root"), *forests)
    return (
        find_roots(roots.toDF("node", "parent")).select("node", "root")
        if len(forests) > 1
        else roots
    )


def compute_hop_counts(edges: DataFrame) -> DataFrame:
    """Compute the minimum `hops` from each `source` to each reachable `target`, given distinct edges and no self-loops.

    Runs a breadth-first search from all nodes at once. A large frontier is extended by one edge. A small one is
    extended by every path found so far, which doubles the search depth and finishes long paths quickly.
    """
    direct_paths = materialize(edges.select("source", "target", F.lit(1).alias("hops")))
    edge_count = direct_paths.count()
    known_paths = direct_paths
    frontier = direct_paths
    depth = 1
    while (sample := KeySample.of(frontier, ["target"])).table_size:
        is_small_frontier = sample.table_size <= _THIN_FRONTIER_PER_EDGE * edge_count
        extensions = (known_paths if is_small_frontier else direct_paths).toDF(
            "target", "next", "more_hops"
        )
        depth += depth if is_small_frontier else 1
        extended_paths = salted_join(
            frontier, extensions, ["target"], spread_by=["source"], sample=sample
        ).selectExpr("source", "next AS target", "hops + more_hops AS hops")
        shortest_paths = (
            extended_paths.filter("source <> target")
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = materialize(
            shortest_paths.join(known_paths, ["source", "target"], "left_anti")
        )
        known_paths = known_paths.unionByName(new_paths)
        frontier = new_paths.filter(F.col("hops") == depth)
    return known_paths


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Compute the PageRank `score` per `node` from materialized (`source`, `target`, `weight`) edges. Scores sum to 1.

    Scores are proportional to the solution of x = 1 + Mx, where M is the damped transition matrix; this form needs no
    correction for dangling nodes. The relative error of each score is at most about `tolerance`.

    Each cycle multiplies the residual by M several times, then updates x with the linear combination of those vectors
    that minimizes the residual (restarted GMRES, Saad and Schultz 1986). This takes a third of the shuffles of plain
    power iteration, which is the fallback if GMRES stagnates.
    """
    transitions = materialize(_build_transitions(edges, damping))
    join_transitions = _make_transition_joiner(transitions, broadcast_limit)
    state = transitions.filter("stays").selectExpr("node", "array(0D, 1D) AS terms")
    residual_norm_sq, use_gmres = np.inf, True
    while True:
        # `terms` holds a node's x, its residual, and the residual after each multiplication by M.
        for _ in range(_STEPS_PER_CYCLE):
            contributions = join_transitions(state).selectExpr(
                "target AS node",
                "if(stays, terms, NULL) AS own",
                "share * element_at(terms, -1) AS pushed",
            )
            state = contributions.groupBy("node").agg(
                F.expr("array_append(any_value(own, true), sum(pushed)) AS terms")
            )
        state = materialize(state)
        residual_deltas = [
            f"terms[{i}] - terms[{i + 1}]" for i in range(1, _STEPS_PER_CYCLE + 1)
        ]
        gram_matrix = np.array(
            to_symmetric_matrix(
                state.agg(cross_products([*residual_deltas, "terms[1]"])).first()[0]
            ),
            float,
        )
        use_gmres = use_gmres and gram_matrix[-1, -1] < residual_norm_sq / 4
        residual_norm_sq = gram_matrix[-1, -1]
        weights = (
            _solve_least_squares(gram_matrix)
            if use_gmres
            else np.ones(_STEPS_PER_CYCLE)
        )

        x = _linear_combination([1, *weights, 0])
        residual = _linear_combination([0, *-np.diff([1, *weights, 0])])
        state = state.select("node", F.array(x, residual).alias("terms"))
        total_score, max_residual = state.selectExpr(
            "sum(terms[0])", "max(abs(terms[1]))"
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select(
                "node", (F.col("terms")[0] / F.lit(total_score)).alias("score")
            )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition `share`, and add a self-loop (`stays`) that carries each node's state."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = salted_join(
        edges, out_weights, ["source"], spread_by=["target"]
    ).select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return union_all(
        transitions,
        nodes.selectExpr("node", "node AS target", "0D AS share", "true AS stays"),
    )


def _make_transition_joiner(
    transitions: DataFrame, broadcast_limit: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins node state to transitions, by broadcast if they fit and with salting otherwise."""
    if fits_broadcast(transitions, broadcast_limit):
        return lambda state: state.join(F.broadcast(transitions), "node")
    sample = KeySample.of(transitions, ["node"])
    return lambda state: salted_join(
        transitions, state, ["node"], spread_by=["target"], sample=sample
    )


def _solve_least_squares(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the least-squares weights that approximate the last vector from the others, given their Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix)[:-1])
    norms[norms == 0] = 1
    scaled = gram_matrix[:-1, :-1] / np.outer(norms, norms)
    return np.linalg.lstsq(scaled, gram_matrix[:-1, -1] / norms, rcond=1e-14)[0] / norms


def _linear_combination(weights: list[float]) -> Column:
    return dot_product(F.col("terms"), F.lit([float(weight) for weight in weights]))
