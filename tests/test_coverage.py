"""Tests for the nearest served stop of each street, checked against brute-force distances."""

import numpy as np
import pytest

from legwork import schemas
from legwork.operators import coverage
from tests.builders import make_df, make_road, segments, stop
from tests.support import distances_to_segments, collect_rows

SEGMENTS_SCHEMA = (
    "city_id bigint, road_id bigint, x1 double, y1 double, x2 double, y2 double"
)
POINTS_SCHEMA = "city_id bigint, stop_id bigint, x double, y double"


def make_residential_road(
    road_id: int, *vertices: tuple[float, float], **overrides
) -> dict:
    return make_road(road_id, *vertices, **{"highway": "residential"} | overrides)


def make_random_points(
    rng: np.random.Generator, count: int, extent_metres: float
) -> np.ndarray:
    return rng.uniform(-extent_metres, extent_metres, count) + 1j * rng.uniform(
        -extent_metres, extent_metres, count
    )


def find_nearest_stops(
    spark, starts: np.ndarray, ends: np.ndarray, stops: np.ndarray
) -> list[tuple]:
    segment_rows = [
        (1, n // 2, a.real, a.imag, b.real, b.imag)
        for n, (a, b) in enumerate(zip(starts, ends))
    ]
    stop_rows = [(1, n, point.real, point.imag) for n, point in enumerate(stops)]
    result_df = coverage.find_nearest_stops_unbounded(
        make_df(spark, SEGMENTS_SCHEMA, segment_rows),
        make_df(spark, POINTS_SCHEMA, stop_rows),
    )
    return collect_rows(result_df, "road_id", "stop_id", "metres")


def test_nearest_stop_search_matches_brute_force(spark, either_plan):
    rng = np.random.default_rng(1)
    stops = np.concatenate(
        [make_random_points(rng, 150, 3000), 9000 + make_random_points(rng, 50, 30)]
    )
    starts = np.concatenate(
        [make_random_points(rng, 100, 10_000), make_random_points(rng, 20, 10**6)]
    )
    ends = starts + make_random_points(rng, 120, 1) * rng.choice([0, 100, 8000], 120)
    distances = (
        distances_to_segments(stops, starts, ends)
        .reshape(len(stops), -1, 2)
        .min(axis=2)
    )
    expected = [
        (n, stop_distances.argmin(), pytest.approx(stop_distances.min(), abs=1e-6))
        for n, stop_distances in enumerate(distances.T)
    ]
    assert find_nearest_stops(spark, starts, ends, stops) == expected


def test_nearest_stop_search_prunes_candidates_for_distant_streets(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_join = coverage.balanced_join
    candidate_dfs = []
    monkeypatch.setattr(
        coverage,
        "balanced_join",
        lambda *args: candidate_dfs.append(original_join(*args)) or candidate_dfs[-1],
    )
    starts = 40_000 + make_random_points(rng, 40, 5000)
    assert (
        len(
            find_nearest_stops(
                spark, starts, starts + 100, make_random_points(rng, 20_000, 15_000)
            )
        )
        == 20
    )
    assert sum(df.count() for df in candidate_dfs) < 0.04 * 40 * 20_000


def test_street_coverage_handles_distant_stops_ties_and_walking_distance_boundary(
    spark, either_plan
):
    stops = [
        stop(1, 0, -100.0008),
        stop(2, 0, 100),
        stop(3, 0, 10),
        stop(4, 5000, 399.99),
        stop(5, 5000, -400.01),
    ]
    stops += [
        stop(6, -30_000, 700.002),
        stop(7, -30_000, -700.0008),
        stop(8, -30_000, 700),
        stop(9, 0, city_id=2),
    ]
    served = [
        (1, 7, 1),
        (1, 7, 2),
        (1, 8, 2),
        (1, 7, 4),
        (1, 9, 5),
        (1, 7, 6),
        (1, 7, 7),
        (1, 7, 8),
    ]
    streets = [
        make_residential_road(1, (-50, 0), (0, 0), (50, 0)),
        make_residential_road(2, (4000, 0), (6000, 0), highway="living_street;service"),
        make_residential_road(3, (-30_100, 0), (-29_900, 0)),
        make_residential_road(4, (5000, 90_000), (5000, 90_000), (3_000_000, 0)),
        make_residential_road(5, (0, 0), (3_000_000, 0)),
        make_residential_road(6, (0, 0), (1, 1), highway="Residential"),
        make_residential_road(7, (0, 0)),
        make_residential_road(8, (0, 0), (1, 1), city_id=2),
    ]
    result_df = coverage.compute_street_coverage(
        segments(spark, streets),
        make_df(spark, schemas.STOPS_SCHEMA, stops),
        make_df(spark, "city_id bigint, bus_id bigint, stop_id bigint", served),
    )
    assert collect_rows(result_df) == [
        (1, 1, 1, pytest.approx(100, abs=1e-4), 2),
        (1, 2, 4, pytest.approx(399.99, abs=1e-3), 1),
        (1, 3, 7, pytest.approx(700, abs=0.02), 0),
        (1, 4, 4, pytest.approx(89_600, abs=1), 0),
        (1, 5, None, None, 0),
    ]


@pytest.mark.parametrize("served, expected", [([], []), ([(1, 7, 4)], [(4,)])])
def test_street_coverage_handles_zero_or_one_served_stop(spark, served, expected):
    result_df = coverage.compute_street_coverage(
        segments(spark, [make_residential_road(1, (900, 0), (990, 0))]),
        make_df(spark, schemas.STOPS_SCHEMA, [stop(4, 0)]),
        make_df(spark, "city_id bigint, bus_id bigint, stop_id bigint", served),
    )
    assert collect_rows(result_df, "stop_id") == expected
