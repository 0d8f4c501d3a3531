import numpy as np
import pytest

from legwork import schemas
from legwork.operators import matching, projection
from tests.builders import (
    make_df,
    make_network_index,
    make_ping,
    pings,
    make_road,
    segments,
    stop,
)
from tests.support import distances_to_segments, collect_rows

POINTS_SCHEMA = "lon double, lat double, utm int"


def test_projection_matches_integrated_meridian_arc(spark):
    meridian_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(51.0, lat, 32639) for lat in (-84.0, -32.5, 0.0, 45.0, 55.75)],
    )
    squared_eccentricity = projection.FLATTENING * (2 - projection.FLATTENING)
    for lat, x, y in collect_rows(projection.project(meridian_df), "lat", "x", "y"):
        angles = np.linspace(0, np.radians(lat), 200_001)
        radii = (
            6_378_137
            * (1 - squared_eccentricity)
            / (1 - squared_eccentricity * np.sin(angles) ** 2) ** 1.5
        )
        assert (x, y) == pytest.approx(
            (500_000, 0.9996 * np.trapezoid(radii, angles)), abs=1e-4
        )


def test_projection_covers_ten_degrees_around_central_meridian(spark):
    points = [
        (0.0, 0.0, 32631),
        (13.0, 0.0, 32631),
        (13.1, 0.0, 32631),
        (14.0, 84.1, 32633),
    ]
    null_island, boundary, lon_out_of_range, lat_out_of_range = collect_rows(
        projection.project(make_df(spark, POINTS_SCHEMA, points)), "lon", "x"
    )
    assert null_island[1] == pytest.approx(166_021.443, abs=1e-3)
    assert boundary[1] > 1_600_000
    assert lon_out_of_range[1] is None and lat_out_of_range[1] is None


def test_utm_zone_is_derived_from_mean_longitude_and_clamped(spark):
    stops = [
        stop(n, 0, city_id=n, lon=lon)
        for n, lon in enumerate([49.1, 48.0, 47.999, -180.0, 180.0])
    ]
    zones_df = projection.compute_city_zones(
        make_df(spark, schemas.STOPS_SCHEMA, stops)
    )
    assert collect_rows(zones_df) == list(
        enumerate([32639, 32639, 32638, 32601, 32660])
    )


def test_clip_keeps_only_pings_within_radius_of_own_city_network(spark):
    roads = [make_road(1, (0, 0), (1000, 0)), make_road(2, (0, 0), (0, 0))]
    index = make_network_index(spark, [stop(1, 5000), stop(2, 9000, city_id=2)], roads)
    on_network_rows = [
        make_ping(1, 500, 49.99),
        make_ping(1, 500, 49.99),
        make_ping(2, -35, -35),
        make_ping(3, 5000, 49),
    ]
    off_network_rows = [
        make_ping(4, 500, 50.01),
        make_ping(5, 1040, 40),
        make_ping(6, 9000),
    ]
    off_network_rows += [
        make_ping(7, bus_id=20),
        make_ping(8, bus_id=99),
        make_ping(9, lon=0.0),
    ]
    clipped_df = matching.clip_to_network(
        index.locate(pings(spark, on_network_rows + off_network_rows)), index
    )
    assert collect_rows(clipped_df, "second(timestamp)") == [(1,), (1,), (2,), (3,)]


def test_match_radius_is_inclusive(spark):
    index = make_network_index(spark, [stop(1, 100, 100)], [], radius=0)
    matched_df = matching.match_pings(
        pings(spark, [make_ping(0, 100, 100), make_ping(1, 100, 100.001)]), index
    )
    assert collect_rows(matched_df, "stop_id", "dist") == [(1, 0.0)]


@pytest.mark.parametrize("all_ties, tied", [(True, [1, 1, 2, 2]), (False, [1, 1])])
def test_nearest_stop_keeps_ties_and_duplicates(spark, all_ties, tied):
    index = make_network_index(
        spark, [stop(2, 0), stop(1, 0), stop(3, 60)], [make_road(1, (0, 0), (1000, 0))]
    )
    ping_rows = [make_ping(0, 10, speed=15)] * 2 + [
        make_ping(1, 40, speed=16),
        make_ping(2, 40, speed=None),
        make_ping(3, 111, speed=0),
    ]
    matched_df = matching.match_pings(pings(spark, ping_rows), index, all_ties=all_ties)
    expected = [(0, stop_id, True) for stop_id in tied] + [
        (1, 3, False),
        (2, 3, False),
        (3, None, False),
    ]
    assert (
        collect_rows(matched_df, "second(timestamp)", "stop_id", "is_stop") == expected
    )


def test_nearest_stop_rejects_unprojected_coordinates(spark):
    with pytest.raises(ValueError, match="projected to metres"):
        matching.nearest_stop(
            pings(spark, [make_ping(0)]), make_network_index(spark, [stop(1, 0)], [])
        )


def test_diagonal_segment_cell_count_is_linear_in_length(spark):
    diagonal_df = make_df(
        spark,
        "x1 double, y1 double, x2 double, y2 double",
        [(0.0, 0.0, 200_000.0, 200_000.0)],
    )
    cells = [
        cell
        for (cell,) in collect_rows(matching.explode_to_cells(diagonal_df, 50), "cell")
    ]
    assert len(set(cells)) == len(cells) < 4000


@pytest.mark.parametrize("radius, in_lanes", [(50, False), (333, False), (50, True)])
def test_grid_joins_match_brute_force(spark, request, radius, in_lanes):
    rng = np.random.default_rng(radius)
    stops = [
        stop(n, *xy) for n, xy in enumerate(rng.uniform(-1500, 1500, (60, 2)).tolist())
    ]
    roads = [
        make_road(n, *line)
        for n, line in enumerate(rng.uniform(-1500, 1500, (6, 3, 2)).tolist())
    ]
    roads += [
        make_road(10, (0, -900), (0, 900)),
        make_road(11, (0, 900), (900, 900)),
        make_road(9, (0, 900), (0, -900)),
    ]
    positions = rng.uniform(-1700, 1700, (1500, 2)).tolist() + [[5, 5]] * 200
    pings_df = pings(
        spark, [make_ping(0, *xy, probeg=n) for n, xy in enumerate(positions)]
    )
    index = make_network_index(spark, stops, roads, radius)
    if in_lanes:
        request.getfixturevalue("as_if_large")
        index = index.stored().balanced_for(pings_df)
        assert index.lanes.count() > 0

    def collect_as_complex(df, *columns):
        return np.array([complex(*row[-2:]) for row in collect_rows(df, *columns)])

    located_df = index.locate(pings_df)
    stops_df = make_df(spark, schemas.STOPS_SCHEMA, stops)
    segments_df = projection.project_segments(segments(spark, roads), stops_df)
    points = collect_as_complex(located_df, "probeg", "x", "y")
    stop_distances = np.abs(
        points[:, None]
        - collect_as_complex(projection.project_stops(stops_df), "id", "x", "y")
    )
    starts, ends = (
        collect_as_complex(segments_df, "id", "segment", f"x{end}", f"y{end}")
        for end in "12"
    )
    segment_distances = distances_to_segments(points, starts, ends)
    road_ids = np.array(
        [road_id for road_id, _ in collect_rows(segments_df, "id", "segment")]
    )

    at_stop = stop_distances.min(axis=1) <= radius
    on_road = segment_distances.min(axis=1) <= radius
    expected = [
        (n, stop_distances[n].argmin() if at_stop[n] else None)
        for n in np.flatnonzero(at_stop | on_road)
    ]
    assert (
        collect_rows(matching.match_pings(pings_df, index), "probeg", "stop_id")
        == expected
    )
    expected = [
        (n, road_ids[segment_distances[n] <= segment_distances[n].min() + 0.001].min())
        for n in np.flatnonzero(on_road)
    ]
    assert (
        collect_rows(matching.with_nearest_road(located_df, index), "probeg", "road_id")
        == expected
    )
