"""Tests for graph algorithms against dense-matrix references, on cities above and below the group size limit."""

import numpy as np
import pytest

from legwork import schemas
from legwork.operators import connectivity, graphs, reachability, visits
from legwork.runtime import sizing
from tests.builders import make_df, make_road, segments, stop
from tests.support import collect_rows

EDGES_SCHEMA = (
    "city_id bigint, source bigint, target bigint, cost double, weight bigint"
)
FIRST_ID = 2**60


@pytest.fixture
def cities(settings):
    settings({sizing.MAX_GROUP_ROWS: 20})
    rng = np.random.default_rng(3)

    def make_random_graph(num_nodes: int, num_edges: int) -> list[tuple]:
        sources, targets = rng.integers(num_nodes, size=(2, num_edges)).tolist()
        return [
            (0, 1, 0),
            *zip(sources, targets, rng.integers(4, size=num_edges).tolist()),
        ]

    return {1: make_random_graph(40, 70), 2: make_random_graph(10, 12)}


def make_edges_df(spark, edges_by_city):
    edges = [(city, *edge) for city in edges_by_city for edge in edges_by_city[city]]
    return make_df(
        spark,
        EDGES_SCHEMA,
        [
            (city, FIRST_ID + a, FIRST_ID + b, cost, cost + 1)
            for city, a, b, cost in edges
        ],
    )


def reference_shortest_path_costs(edges, num_nodes: int = 40) -> np.ndarray:
    costs = np.full((num_nodes, num_nodes), np.inf)
    np.fill_diagonal(costs, 0)
    for a, b, cost in edges:
        costs[a, b] = min(costs[a, b], cost)
    for intermediate in range(num_nodes):
        costs = np.minimum(costs, costs[:, [intermediate]] + costs[[intermediate], :])
    return costs


def ends(edges) -> list[int]:
    return sorted({node for a, b, _ in edges for node in (a, b)})


def test_connected_components_are_labelled_by_min_node_id(spark, cities):
    cities[1] = cities[1][:30]
    expected = []
    for city, edges in cities.items():
        reachable = np.isfinite(
            reference_shortest_path_costs(
                edges + [(b, a, cost) for a, b, cost in edges]
            )
        )
        expected += [
            (city, FIRST_ID + node, FIRST_ID + int(reachable[node].argmax()))
            for node in ends(edges)
        ]
    assert (
        collect_rows(graphs.connected_components(make_edges_df(spark, cities)))
        == expected
    )


def test_connected_components_converge_on_long_chain_and_star(spark, settings):
    settings({sizing.MAX_GROUP_ROWS: 500})
    chain_df = spark.range(3000).selectExpr(
        "1L AS city_id", "id AS source", "id + 1 AS target"
    )
    star_df = spark.range(5000, 8000).selectExpr("1L", "id", "9000L")
    sizes_df = (
        graphs.connected_components(chain_df.union(star_df))
        .groupBy("component")
        .count()
    )
    assert collect_rows(sizes_df) == [(0, 3001), (5000, 3001)]


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, cities):
    expected = []
    for city, edges in cities.items():
        encoded_costs = reference_shortest_path_costs(
            [(a, b, 1000 * cost + 1) for a, b, cost in edges]
        )[0]
        expected += [
            (city, FIRST_ID + node, *divmod(encoded_costs[node], 1000))
            for node in np.flatnonzero(encoded_costs < np.inf)
        ]
    origins_df = make_df(
        spark, "city_id bigint, origin bigint", [(1, FIRST_ID), (2, FIRST_ID)]
    )
    assert (
        collect_rows(graphs.shortest_paths(make_edges_df(spark, cities), origins_df))
        == expected
    )


def test_pagerank_matches_transition_matrix_power(spark, cities):
    expected = []
    for city, edges in cities.items():
        nodes = ends(edges)
        weights = np.zeros((len(nodes), len(nodes)))
        for a, b, cost in edges:
            weights[nodes.index(a), nodes.index(b)] += cost + 1
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = 0.15 / len(nodes) + 0.85 * weights / weights.sum(
            axis=1, keepdims=True
        )
        scores = np.linalg.matrix_power(transition_matrix, 4).mean(axis=0)
        expected += [
            (city, FIRST_ID + node, pytest.approx(score))
            for node, score in zip(nodes, scores)
        ]
    assert (
        collect_rows(graphs.pagerank(make_edges_df(spark, cities), iterations=4))
        == expected
    )


def test_roads_connect_only_at_shared_vertices(spark):
    roads = [
        make_road(3, (0, 0), (50, 0), (99, 0)),
        make_road(2, (50, 0), (50, 50)),
        make_road(1, (20, -9), (20, 9)),
    ]
    components_df = connectivity.find_road_components(
        segments(spark, [*roads, make_road(0, (0, 0), (9, 9), city_id=2)])
    )
    assert collect_rows(components_df) == [
        (1, 1, 1, 1),
        (1, 2, 2, 2),
        (1, 3, 2, 2),
        (2, 0, 0, 1),
    ]


def test_cluster_stops_handles_transitive_chains_and_dense_clusters(spark):
    chained_stops = [stop(n, 70.6 * n, -70.6 * n) for n in range(10)]
    dense_stops = [stop(100 + n, 5000 + n % 7) for n in range(3000)]
    isolated_stops = [
        stop(20, -100.1),
        stop(21, 0, lat=89.0),
        stop(22, 0, lat=89.0),
        stop(23, 0, city_id=2),
    ]
    clusters_df = connectivity.cluster_stops(
        make_df(
            spark, schemas.STOPS_SCHEMA, chained_stops + dense_stops + isolated_stops
        )
    )
    sizes_df = clusters_df.select("group_id", "stop_count").distinct()
    assert collect_rows(sizes_df) == [
        (0, 10),
        (20, 1),
        (21, 1),
        (22, 1),
        (23, 1),
        (100, 3000),
    ]


def make_route_stops_df(spark, stops_by_route: dict):
    rows = [
        (1, bus_id, stop_id)
        for bus_id, stops in stops_by_route.items()
        for stop_id in stops
    ]
    return make_df(spark, "city_id bigint, bus_id bigint, stop_id bigint", rows)


def test_fewest_rides_counts_routes_without_stop_and_route_id_collisions(spark):
    rides_df = reachability.fewest_rides_from_hub(
        make_route_stops_df(spark, {1: [1, 2], 2: [2, 3], 5: [3, 4], 4: [5, 6]})
    )
    assert collect_rows(rides_df, "stop_id", "rides") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 2),
        (5, None),
        (6, None),
    ]


def test_route_overlaps_emit_each_pair_once_at_large_interchange(spark):
    overlaps_df = visits.find_route_overlaps(
        make_route_stops_df(spark, {bus_id: [0, bus_id] for bus_id in range(1, 601)})
    )
    assert collect_rows(overlaps_df.groupBy("shared_stops", "overlap").count()) == [
        (1, pytest.approx(1 / 3), 600 * 599 // 2)
    ]
