"""Tests that sketches and simplified traces stay within their documented error bounds."""

import numpy as np
import pytest

from legwork.jobs import vehicles
from legwork.operators import fleet, trajectories
from legwork.plans import fleet as fleet_queries
from legwork.plans import legs as leg_queries
from legwork.plans import positions
from legwork.runtime import sizing
from tests.builders import (
    DAY,
    overwrite_table,
    make_network_index,
    make_ping,
    pings,
    make_route,
    stop,
)
from tests.support import distances_to_segments, collect_rows


def assert_quantiles_within_bounds(reference, estimates_df, legs):
    bounds_sql = """
        SELECT count(*), bool_and(occurs AND counted AND shorter <= pct + 0.5 AND up_to >= pct - 0.5)
        FROM (
            SELECT pct, bool_or(time_travelled = seconds) AS occurs, count(*) = max(leg_count) AS counted,
                   100 * avg((time_travelled < seconds)::INT) AS shorter,
                   100 * avg((time_travelled <= seconds)::INT) AS up_to
            FROM estimates JOIN legs USING (city_id) GROUP BY city_id, pct
        )"""
    assert reference.row(bounds_sql, estimates=estimates_df.toArrow(), legs=legs) == (
        3 * len(legs["city_id"].unique()),
        True,
    )


def assert_busiest_paths_within_bounds(reference, estimates_df, legs):
    bounds_sql = """
        SELECT count(leg_estimate), bool_and(if(leg_estimate IS NULL, n < 0.01 * total,
               n >= 0.005 * total AND city_legs = total AND abs(leg_estimate - n) <= 0.005 * total))
        FROM (
            SELECT city_id, id_from, id_to, count(*) AS n, sum(count(*)) OVER (PARTITION BY city_id) AS total
            FROM legs WHERE id_from IS NOT NULL AND id_to IS NOT NULL GROUP BY city_id, id_from, id_to
        ) LEFT JOIN estimates USING (city_id, id_from, id_to)"""
    estimates = estimates_df.toArrow()
    assert estimates.num_rows and reference.row(
        bounds_sql, estimates=estimates, legs=legs
    ) == (estimates.num_rows, True)


def test_leg_sketches_stay_within_error_bounds(spark, data_dir, plain):
    legs = plain.result("detect_legs")
    assert_quantiles_within_bounds(
        plain, leg_queries.approx_duration_quantiles(spark, data_dir), legs
    )
    assert_busiest_paths_within_bounds(
        plain, leg_queries.approx_busiest_paths(spark, data_dir), legs
    )


def test_active_vehicle_estimates_stay_within_error_bounds(spark, data_dir, plain):
    exact_counts_sql = """
        WITH seen AS (SELECT city_id, timestamp::DATE AS day, uniqueid FROM telemetry JOIN routes ON id = bus_id)
        SELECT d.city_id, d.day, count(*) FILTER (s.day = d.day) AS pings,
               count(DISTINCT uniqueid) FILTER (s.day = d.day) AS daily, count(DISTINCT uniqueid) AS weekly
        FROM (SELECT DISTINCT city_id, day FROM seen) d
        JOIN seen s ON s.city_id = d.city_id AND s.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL ORDER BY ALL"""
    expected = [
        (
            *exact_values,
            pytest.approx(daily, rel=0.05, abs=2),
            pytest.approx(weekly, rel=0.05, abs=2),
        )
        for *exact_values, daily, weekly in map(
            dict.values, plain.query(exact_counts_sql).to_pylist()
        )
    ]
    assert (
        collect_rows(fleet_queries.approx_active_vehicles(spark, data_dir)) == expected
    )


def test_new_daily_sketch_merges_with_stored_sketches(source, warehouse):
    overwrite_table(source.routes, [make_route(7)])
    overwrite_table(
        source.telemetry,
        [
            make_ping(-7 * 86_400, uniqueid="gone"),
            make_ping(-6 * 86_400),
            make_ping(-6 * 86_400, uniqueid=""),
        ],
    )
    vehicles.sketch_vehicles(source, warehouse)
    overwrite_table(
        source.telemetry,
        [
            make_ping(0),
            make_ping(0, uniqueid="A"),
            make_ping(0, uniqueid="lost", bus_id=99),
        ],
    )
    active_df = fleet.estimate_active_vehicles(
        vehicles.sketch_vehicles(source, warehouse, [DAY])
    )
    assert collect_rows(active_df)[-1] == (1, DAY, 2, 2, 3)


def count_douglas_peucker_points(line: np.ndarray) -> int:
    """Count the points retained by standard recursive Douglas-Peucker with a 20-metre tolerance."""
    distances = distances_to_segments(line, line[:1], line[-1:])[:, 0]
    if distances.max() <= 20:
        return min(len(line), 2)
    return (
        count_douglas_peucker_points(line[: distances.argmax() + 1])
        + count_douglas_peucker_points(line[distances.argmax() :])
        - 1
    )


def test_simplified_traces_stay_within_tolerance_of_every_ping(spark, data_dir, plain):
    key_cols = ["city_id", "uniqueid", "date"]
    sort_cols = ["timestamp", "lon", "lat"]
    points_pdf = (
        plain.result("pings_on_network")
        .to_pandas()
        .assign(date=lambda pdf: pdf.timestamp.dt.date)
    )
    simplified_pdf = (
        positions.simplify_trajectories(spark, data_dir)
        .withColumnRenamed("day", "date")
        .toArrow()
        .to_pandas()
    )
    simplified_by_trace = simplified_pdf.sort_values("position").groupby(key_cols)
    expected_count = 0
    for trace_key, trace in (
        points_pdf.drop_duplicates(key_cols + sort_cols)
        .sort_values(sort_cols)
        .groupby(key_cols)
    ):
        line = (trace.x + 1j * trace.y).to_numpy()
        simplified_trace = simplified_by_trace.get_group(trace_key)
        indices = simplified_trace.position.to_numpy() - 1
        assert (indices[0], indices[-1]) == (0, len(line) - 1)
        assert (
            trace[sort_cols].to_numpy()[indices]
            == simplified_trace[sort_cols].to_numpy()
        ).all()
        for start, end in zip(indices, indices[1:]):
            assert (
                distances_to_segments(line[start:end], line[[start]], line[[end]]).max()
                <= 20
            )
        expected_count += count_douglas_peucker_points(line)
    assert len(simplified_pdf) == expected_count


def test_simplify_preserves_collinear_turnaround_point(spark):
    round_trip = [
        make_ping(second, east)
        for second, east in enumerate([0, 100, 200, 300, 200, 100, 0])
    ]
    points_df = make_network_index(spark, [stop(1, 0)], []).locate(
        pings(spark, [*round_trip * 2, make_ping(0, uniqueid="b")])
    )
    assert collect_rows(trajectories.simplify(points_df), "uniqueid", "position") == [
        ("a", 1),
        ("a", 4),
        ("a", 7),
        ("b", 1),
    ]


@pytest.mark.parametrize("piece_points", [16, 8192])
def test_simplify_is_independent_of_chunk_size(spark, settings, piece_points):
    random_walk = np.random.default_rng(0).normal(0, 15, (80, 2)).cumsum(axis=0)
    ping_rows = [make_ping(n, n, uniqueid="straight") for n in range(8640)]
    ping_rows += [
        make_ping(n, *point, uniqueid="walk") for n, point in enumerate(random_walk)
    ]
    ping_rows += [make_ping(n, 100 * (n % 2), uniqueid="tied") for n in range(70)]
    points_df = make_network_index(spark, [stop(1, 0)], []).locate(
        pings(spark, ping_rows)
    )
    settings({sizing.MAX_TRACE_POINTS: piece_points})
    simplified_rows = collect_rows(
        trajectories.simplify(points_df, split=True), "uniqueid", "position"
    )
    assert simplified_rows == collect_rows(
        trajectories.simplify(points_df), "uniqueid", "position"
    )
    assert [
        position for vehicle_id, position in simplified_rows if vehicle_id == "straight"
    ] == [1, 8640]
