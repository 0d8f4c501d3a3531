"""Tests for road network routing and map matching of pings."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork import schemas
from legwork.operators import map_matching, routing, viterbi
from legwork.plans import legs, positions
from legwork.runtime import sizing
from tests.builders import (
    DAY,
    make_df,
    make_network_index,
    make_ping,
    pings,
    make_road,
    segments,
    stop,
)
from tests.support import get_physical_plan, collect_rows


def test_routes_can_cross_tiles_within_max_distance(spark):
    def make_hairpin_road(road_id: int, west: float, depth: float) -> dict:
        return make_road(
            road_id,
            (west, 10),
            (west, 10 - depth),
            (west + 500, 10 - depth),
            (west + 500, 10),
        )

    roads = [make_hairpin_road(1, 0, 2240), make_hairpin_road(2, 2000, 2260)]
    stop_coords = [(0, 10), (500, 10), (2000, 10), (2500, 10), (0, 209), (0, 211)]
    stops_df = make_df(
        spark, schemas.STOPS_SCHEMA, [stop(n, *xy) for n, xy in enumerate(stop_coords)]
    )
    expected = {
        (0, 1): pytest.approx(4980, abs=0.1),
        (0, 2): None,
        (0, 4): 0,
        (0, 5): None,
        (2, 3): None,
    }
    paths_df = make_df(
        spark,
        "city_id bigint, id_from bigint, id_to bigint",
        [(1, *pair) for pair in [(0, 0), *expected]],
    )
    result_df = routing.compute_road_distances(
        paths_df, stops_df, routing.build_road_graph(segments(spark, roads), stops_df)
    )
    assert collect_rows(result_df, "id_from", "id_to", "road_metres") == [
        (*pair, metres) for pair, metres in expected.items()
    ]


def collect_road_paths(
    spark, roads: list[dict], ping_rows: list[dict], **options
) -> list[tuple]:
    stops = [stop(1, 0)]
    graph_df = routing.build_road_graph(
        segments(spark, roads), make_df(spark, schemas.STOPS_SCHEMA, stops)
    )
    result_df = map_matching.match_road_paths(
        pings(spark, ping_rows),
        make_network_index(spark, stops, roads),
        graph_df,
        **options,
    )
    return collect_rows(result_df, "chain", "step", "road_id", "segment", "observed")


def test_map_matching_ignores_outlier_near_side_road_and_fills_gaps(spark):
    main_road = make_road(1, (0, 0), (300, 0), (600, 0), (700, 0))
    cross_road = make_road(2, (700, 400), (700, 100), (700, 0))
    side_road = make_road(3, (0, 0), (0, 30), (600, 30))
    ping_rows = [
        make_ping(0, 100, -3),
        make_ping(0, 100, -3),
        make_ping(20, 250, 22),
        make_ping(40, 450, 2),
        make_ping(50, 9000),
        make_ping(80, 702, 300),
    ]
    assert collect_road_paths(spark, [main_road, cross_road, side_road], ping_rows) == [
        (1, 1, 1, 1, True),
        (1, 2, 1, 2, True),
        (1, 3, 1, 3, False),
        (1, 4, 2, 2, False),
        (1, 5, 2, 1, True),
    ]


def test_chain_breaks_at_disconnected_road_and_after_time_gap(spark):
    roads = [make_road(1, (0, 0), (500, 0)), make_road(2, (0, 200), (500, 200))]
    ping_rows = [
        make_ping(0, 100),
        make_ping(20, 200),
        make_ping(40, 300, 200),
        make_ping(1000, 400, 200),
    ]
    assert collect_road_paths(spark, roads, ping_rows) == [
        (1, 1, 1, 1, True),
        (3, 1, 2, 1, True),
        (4, 1, 2, 1, True),
    ]


def test_recovers_grid_path_from_noisy_pings(spark):
    grid_coords = range(0, 2400, 200)
    streets = [
        make_road(n, *((east, 200 * n) for east in grid_coords)) for n in range(12)
    ]
    avenues = [
        make_road(100 + n, *((200 * n, north) for north in grid_coords))
        for n in range(12)
    ]
    expected_path = [pair for n in range(10) for pair in ((n, n + 1), (101 + n, n + 1))]
    noise = np.random.default_rng(5).normal(0, 6, (25, 2))
    ping_rows = []
    for i, distance in enumerate(np.linspace(100, 3900, 25)):
        blocks, remainder = divmod(distance, 400)
        ping_rows.append(
            make_ping(
                20 * i,
                *(
                    200 * blocks
                    + np.array([min(remainder, 200), max(remainder - 200, 0)])
                    + noise[i]
                ),
            )
        )
    matched_path = [
        (road_id, segment)
        for _, _, road_id, segment, _ in collect_road_paths(
            spark, streets + avenues, ping_rows
        )
    ]
    assert [step for step in matched_path if step in expected_path] == expected_path
    assert len(matched_path) <= len(expected_path) + 2


def test_matched_chains_are_connected_and_cover_the_pings(spark, data_dir, plain):
    plain.result("roads_in_reach")
    steps = positions.match_pings_to_road_paths(spark, data_dir).toArrow()
    disconnected_steps_sql = """
        WITH ends AS (
            SELECT *, [[lon1, lat1], [lon2, lat2]] AS points FROM steps JOIN road_segments USING (city_id, segment)
            WHERE id = road_id
        )
        SELECT count(*) FROM ends a JOIN ends b USING (city_id, day, uniqueid, chain)
        WHERE b.step = a.step + 1 AND NOT list_has_any(a.points, b.points)"""
    uncovered_pings_sql = """
        WITH options AS (SELECT * FROM projected_pings JOIN roads_in_reach USING (city_id, x, y))
        SELECT count(*) FROM (
            SELECT uniqueid, timestamp, x, y FROM options
            EXCEPT SELECT uniqueid, timestamp, x, y FROM options SEMI JOIN steps USING (city_id, day, uniqueid, road_id)
        )"""
    assert (
        plain.row(disconnected_steps_sql, steps=steps)
        == plain.row(uncovered_pings_sql)
        == (0,)
    )


def test_paths_are_independent_of_arrow_batch_boundaries(spark, settings):
    roads = [
        make_road(1, (0, 0), (300, 0), (600, 0)),
        make_road(2, (0, 0), (0, 30), (600, 30)),
    ]
    ping_rows = [
        make_ping(20 * n, 100 * n, 22 if n == 3 else 0, uniqueid=vehicle_id)
        for n in range(1, 6)
        for vehicle_id in "abcdefghijkl"
    ]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert (
        collect_road_paths(spark, roads, ping_rows)
        == [(1, 1, 1, 1, True)] * 12 + [(1, 2, 1, 2, True)] * 12
    )


def test_transition_distance_is_bounded_by_elapsed_time(spark):
    roads = [make_road(1, (0, 0), (200, 0), (1300, 0), (2500, 0), (2700, 0))]
    expected_chain = [
        (1, 1, 1, 1, True),
        (1, 2, 1, 2, False),
        (1, 3, 1, 3, False),
        (1, 4, 1, 4, True),
    ]
    pings_with_jump = [make_ping(0, 100), make_ping(180, 2600), make_ping(200, 100)]
    assert collect_road_paths(spark, roads, pings_with_jump) == [
        *expected_chain,
        (3, 1, 1, 1, True),
    ]
    assert (
        collect_road_paths(
            spark, roads, [make_ping(0, 100), make_ping(900, 2600)], max_silence=900
        )
        == expected_chain
    )


@pytest.mark.parametrize("piece_points", [16, 8192])
def test_long_trace_forms_one_chain_regardless_of_chunk_size(
    spark, settings, piece_points
):
    settings({sizing.MAX_TRACE_POINTS: piece_points})
    ping_rows = [make_ping(n, 100 if n < 8192 else 500) for n in range(8300)]
    matched_path = collect_road_paths(
        spark, [make_road(1, (0, 0), (200, 0), (400, 0), (600, 0))], ping_rows
    )
    assert matched_path == [(1, 1, 1, 1, True), (1, 2, 1, 2, False), (1, 3, 1, 3, True)]


def test_viterbi_handles_ties_dead_ends_and_gaps_consistently_across_chunk_sizes(spark):
    rng, transition_rows = random.Random(0), []
    for vehicle_id in map(str, range(60)):
        previous_roads = [None]
        for position in range(1, 41):
            emission_costs = {
                road_id: rng.randint(0, 1)
                for road_id in rng.sample(range(5), rng.randint(1, 4))
            }
            for road_id, from_road in product(emission_costs, previous_roads):
                transition_cost = (
                    None if from_road is None else rng.choice([None, None, 0, 1])
                )
                transition_rows.append(
                    (
                        1,
                        DAY,
                        vehicle_id,
                        position,
                        road_id,
                        from_road,
                        emission_costs[road_id],
                        transition_cost,
                    )
                )
            previous_roads = [None] if rng.random() < 0.05 else list(emission_costs)
    numeric_fields = ", ".join(
        f"{name} bigint"
        for name in ("position", "road_id", "from_road", "spot_cost", "move_cost")
    )
    transitions_df = make_df(
        spark,
        f"city_id bigint, day date, uniqueid string, {numeric_fields}",
        transition_rows,
    )

    def decode(chunk_size: int, long_days_df) -> list[tuple]:
        best_path_df = viterbi.find_most_likely_path(
            transitions_df.selectExpr("*", f"(position - 1) DIV {chunk_size} AS piece"),
            long_days_df,
        )
        return collect_rows(best_path_df.drop("piece"))

    unchunked_rows = decode(40, None)
    vehicle_days_df = transitions_df.select(*schemas.VEHICLE_DAY_KEY).distinct()
    assert (
        len(unchunked_rows) == 60 * 40
        and decode(1, vehicle_days_df) == decode(7, vehicle_days_df) == unchunked_rows
    )


def test_requests_in_skewed_tile_are_salted_across_tasks(spark):
    stops_df = make_df(
        spark, schemas.STOPS_SCHEMA, [stop(n, 20 * n, 10) for n in range(40)]
    )
    graph_df = routing.build_road_graph(
        segments(spark, [make_road(1, *((20 * n, 10) for n in range(40)))]), stops_df
    )
    pairs = [
        (1, from_id, to_id)
        for from_id, to_id in product(range(40), repeat=2)
        if from_id != to_id
    ]
    paths_df = make_df(spark, "city_id bigint, id_from bigint, id_to bigint", pairs)
    expected = [
        (*pair, pytest.approx(20 * abs(pair[1] - pair[2]), abs=0.01)) for pair in pairs
    ]
    assert (
        collect_rows(routing.compute_road_distances(paths_df, stops_df, graph_df))
        == expected
    )
    endpoint_exprs = (
        f"struct(node{n} AS node, x{n} AS x, y{n} AS y) AS {endpoint}"
        for n, endpoint in ((1, "origin"), (2, "target"))
    )
    requests_df, _ = routing.assign_salted_tiles(
        graph_df.selectExpr("city_id", *endpoint_exprs, "5000D AS max_metres"), graph_df
    )
    assert requests_df.agg(
        F.count_distinct("tile") == 1, F.count_distinct("lane") >= 8
    ).first() == (True, True)


def test_road_distances_use_stored_paths_without_recomputing_legs(spark, tiny_dir):
    assert not [
        path
        for path in legs.road_distances_between_stops(spark, tiny_dir).inputFiles()
        if "telemetry" in path
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_transitions_are_decoded_without_extra_shuffle(spark, settings, broadcast_rows):
    settings(
        {
            sizing.MAX_BROADCAST_ROWS: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    roads = [make_road(1, (0, 0), (200, 0), (400, 0), (600, 0))]
    stops = [stop(1, 0)]
    ping_rows = [
        make_ping(20 * n, 100 + 400 * n, uniqueid=vehicle_id)
        for n in range(2)
        for vehicle_id in "abc"
    ]
    graph_df = routing.build_road_graph(
        segments(spark, roads), make_df(spark, schemas.STOPS_SCHEMA, stops)
    )
    result_df = map_matching.match_road_paths(
        pings(spark, ping_rows), make_network_index(spark, stops, roads), graph_df
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*(uniqueid|block|cell)#",
        get_physical_plan(result_df),
    )
    assert collect_rows(result_df, "uniqueid", "step", "segment") == [
        (vehicle_id, n, n) for vehicle_id in "abc" for n in (1, 2, 3)
    ]
