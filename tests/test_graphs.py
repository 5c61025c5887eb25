import random

import numpy as np
import pyarrow as pa
import pytest

from aeromart.jobs.flight_reports import airport_hub_rank
from aeromart.operators import graphs
from tests.comparing import assert_same_rows, collect_rows, run_reference_sql


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table([pa.array(values, "int64") for values in zip(*rows)], columns)
    )


def exact_page_rank(edges) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / max(len(nodes), 1)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 512).diagonal().tolist())
    )


def test_find_roots_handles_long_chains_and_wide_trees(spark):
    chain = [(n, n - 1, 10 * n) for n in range(1, 70)]
    leaves = [(n, 3, 0) for n in range(100, 400)]
    roots_df = graphs.find_roots(
        make_df(spark, chain + leaves + [(500, 501, None)], "node", "parent", "label")
    )
    expected = (
        {n: (0, n, 10) for n, _, _ in chain}
        | {n: (0, 4, 10) for n, _, _ in leaves}
        | {500: (501, 1, None)}
    )
    assert {
        row.node: (row.root, row.depth, row.label) for row in roots_df.collect()
    } == expected


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (2000, 2000),
        (path[1], path[0]),
    ]
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    components_df = graphs.connected_components(make_df(spark, edges, "a", "b"))
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_hop_counts_match_floyd_warshall(spark):
    star_edges = [edge for leaf in range(1, 40) for edge in ((0, leaf), (leaf, 0))]
    edges = [
        *star_edges,
        *((n, n + 1) for n in range(39, 62)),
        (45, 50),
        (62, 55),
        (63, 64),
    ]
    hops = np.full((65, 65), np.inf)
    hops[tuple(zip(*edges))] = 1
    for via in range(65):
        hops = np.minimum(hops, hops[:, [via]] + hops[[via], :])
    expected = [(a, b, hops[a, b]) for a, b in np.argwhere(np.isfinite(hops)) if a != b]
    assert (
        sorted(
            map(
                tuple,
                graphs.compute_hop_counts(
                    make_df(spark, edges, "source", "target")
                ).collect(),
            )
        )
        == expected
    )


def test_page_rank_without_broadcasting(spark):
    edges = [
        edge for leaf in range(1, 80) for edge in ((0, leaf, leaf), (leaf, 0, 1))
    ] + [(0, 99, 50)]
    scores = dict(
        graphs.page_rank(
            make_df(spark, edges, "source", "target", "weight"), broadcast_limit=0
        ).collect()
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-7)


def test_page_rank_converges_with_cycles_chains_and_dangling_nodes(spark):
    edges = (
        [(n, n + 1, 1 + n % 3) for n in range(20)]
        + [(20, 19, 1), (5, 30, 2)]
        + [(n, 0, 1) for n in range(40, 99)]
    )
    scores = dict(
        graphs.page_rank(make_df(spark, edges, "source", "target", "weight")).collect()
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-7)


def test_hub_ranks_match_exact_solution(spark, data, dataset_name):
    routes = [
        tuple(route.values())
        for route in run_reference_sql(data(dataset_name), "flown_routes")
    ]
    airports = collect_rows(airport_hub_rank(spark, data(dataset_name)))
    exact_scores = exact_page_rank(routes)
    assert {
        airport["airport_code"]: airport.pop("hub_score") for airport in airports
    } == pytest.approx(exact_scores, rel=1e-7)

    def count_flights(code: str, endpoint_index: int) -> int:
        return sum(route[2] for route in routes if route[endpoint_index] == code)

    expected = [
        {
            "airport_code": code,
            "departures": count_flights(code, 0),
            "arrivals": count_flights(code, 1),
        }
        for code in exact_scores
    ]
    assert_same_rows(airports, expected)
