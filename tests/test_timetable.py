"""Tests for timetable generation and trip completion using synthetic visits and trips."""

import csv
import random
from datetime import timedelta
from functools import cache

import pytest

from legwork import schemas
from legwork.jobs import exports
from legwork.operators import timetable
from legwork.sources.timetable_feed import TABLE_SCHEMAS, TimetableFeed
from tests.builders import (
    DAY,
    START,
    make_df,
    make_route,
    stop,
    make_visit,
    make_visits_df,
)
from tests.support import assert_same_rows, collect_rows

SECONDS_TO_MIDNIGHT = 16 * 3600


def make_trips_df(spark, trips: list[tuple]):
    """Build trips from `(uniqueid, trip, start_second, end_second[, bus_id])` tuples; `bus_id` defaults to 7."""
    schema = "uniqueid string, trip bigint, started timestamp_ntz, ended timestamp_ntz, direction int, bus_id bigint"
    rows = [
        (
            *trip[:2],
            *(START + timedelta(seconds=offset) for offset in trip[2:4]),
            0,
            *trip[4:],
            7,
        )
        for trip in trips
    ]
    return make_df(spark, schema, rows)


def test_stop_times_extend_past_midnight_and_use_first_overlapping_trip(
    spark, either_plan
):
    visits = [
        make_visit("a", 1, SECONDS_TO_MIDNIGHT - 60.5, dwell=30),
        make_visit("a", 9, SECONDS_TO_MIDNIGHT - 20, halted=False),
        make_visit("a", 9, SECONDS_TO_MIDNIGHT - 10, direction=None),
        make_visit("a", 9, SECONDS_TO_MIDNIGHT + 10, direction=1),
        make_visit("a", 9, SECONDS_TO_MIDNIGHT + 20, bus_id=8),
        make_visit("a", 3, SECONDS_TO_MIDNIGHT + 600),
        make_visit("a", 2, SECONDS_TO_MIDNIGHT + 600, dwell=0.9),
        make_visit("a", 4, SECONDS_TO_MIDNIGHT + 700),
        make_visit("a", 5, SECONDS_TO_MIDNIGHT + 900),
        make_visit("a", 6, SECONDS_TO_MIDNIGHT + 900.001),
        *(make_visit("one stop", 1, second) for second in range(30)),
    ]
    trips = [
        ("a", 4, SECONDS_TO_MIDNIGHT - 60.5, SECONDS_TO_MIDNIGHT + 600),
        ("a", 5, SECONDS_TO_MIDNIGHT, SECONDS_TO_MIDNIGHT + 900),
        ("one stop", 1, 0, 99),
    ]
    result_df = timetable.stop_times(
        make_visits_df(spark, visits), make_trips_df(spark, trips)
    )
    assert collect_rows(
        result_df,
        "trip",
        "stop_sequence",
        "stop_id",
        "service_day",
        "arrival_time",
        "departure_time",
    ) == [
        (4, 1, 1, DAY, "23:58:59", "23:59:29"),
        (4, 2, 3, DAY, "24:10:00", "24:10:00"),
        (4, 3, 2, DAY, "24:10:00", "24:10:00"),
        (5, 1, 4, DAY + timedelta(1), "00:11:40", "00:11:40"),
        (5, 2, 5, DAY + timedelta(1), "00:15:00", "00:15:00"),
    ]


EDGE_CASE_NAMES = [
    'Площадь "Мира", юг',
    "two\nlines",
    "dos\r\nend",
    "mac\rend",
    " padded ",
    "back\\slash\\",
    '"',
    "#1",
    "",
    None,
]


def write_feed(spark, output_dir, known_stops: int = len(EDGE_CASE_NAMES)):
    vehicle_ids = ["", 'a,"b":1']
    visits = [
        make_visit(vehicle_id, stop_id, stop_id)
        for vehicle_id in vehicle_ids
        for stop_id in range(len(EDGE_CASE_NAMES))
    ]
    stop_times_df = timetable.stop_times(
        make_visits_df(spark, visits),
        make_trips_df(spark, [(vehicle_id, 1, 0, 99) for vehicle_id in vehicle_ids]),
    )
    stops = [
        stop(stop_id, 0.01, name=name)
        for stop_id, name in enumerate(EDGE_CASE_NAMES[:known_stops])
    ] + [stop(0, 0, city_id=2)]
    routes = [
        make_route(7)
        | {"name": EDGE_CASE_NAMES[0] + EDGE_CASE_NAMES[2], "type": "tram"},
        make_route(8),
    ]
    feed = TimetableFeed(spark, str(output_dir))
    feed.write(
        stop_times_df,
        make_df(spark, schemas.STOPS_SCHEMA, stops),
        make_df(spark, schemas.ROUTES_SCHEMA, routes),
    )
    return feed, stop_times_df


def test_edge_case_names_round_trip_through_standard_csv(spark, tmp_path):
    feed, stop_times_df = write_feed(spark, tmp_path)
    exports.check_timetable(feed)
    tables = {name: [] for name in TABLE_SCHEMAS}
    for path in tmp_path.glob("*/part-*"):
        with open(path, encoding="utf-8", newline="") as file:
            tables[path.parent.name] += csv.DictReader(file)
    stops = sorted(
        (row["stop_id"], row["stop_name"], row["stop_lon"]) for row in tables["stops"]
    )
    assert stops == [
        (f"1:{stop_id}", name or "", "51.0000001")
        for stop_id, name in enumerate(EDGE_CASE_NAMES)
    ]
    assert tables["routes"] == [
        {
            "route_id": "7",
            "route_long_name": EDGE_CASE_NAMES[0] + EDGE_CASE_NAMES[2],
            "route_type": "0",
        }
    ]
    assert tables["calendar_dates"] == [
        {"service_id": "20240304", "date": "20240304", "exception_type": "1"}
    ]
    assert len(tables["trips"]) == 2 and len(tables["stop_times"]) == 2 * len(
        EDGE_CASE_NAMES
    )
    assert [
        name for _, name in collect_rows(feed.read("stops"), "stop_id", "stop_name")
    ] == EDGE_CASE_NAMES
    assert_same_rows(feed.stop_times(), stop_times_df)


def test_feed_with_missing_stop_fails_validation(spark, tmp_path):
    feed, _ = write_feed(spark, tmp_path, known_stops=8)
    with pytest.raises(
        ValueError, match="unknown stop_id in stop_times: 2, such as {1:8}"
    ):
        exports.check_timetable(feed)


def make_courses_df(spark, places: list[int]):
    rows = [(1, 7, 0, place, position) for position, place in enumerate(places, 1)]
    return timetable.build_stop_patterns(
        make_df(
            spark,
            "city_id long, bus_id long, direction int, place long, position int",
            rows,
        )
    )


def test_trip_completion_handles_short_turns_detours_and_trips_without_visits(spark):
    places_by_vehicle = {
        "whole": [1, 2, 3, 4],
        "short": [2, 2, 3],
        "detour": [1, 8, 9, 8, 4],
        "backwards": [4, 3, 2],
        "lost": [9],
    }
    visits = [
        make_visit(vehicle_id, place, n, halted=n == 0)
        for vehicle_id, places in places_by_vehicle.items()
        for n, place in enumerate(places)
    ]
    trips = [(vehicle_id, 1, 0, 99) for vehicle_id in [*places_by_vehicle, "empty"]] + [
        ("no course", 1, 0, 99, 8)
    ]
    result_df = timetable.compute_trip_completion(
        make_visits_df(spark, visits),
        make_trips_df(spark, trips),
        make_courses_df(spark, [1, 2, 1, 3, 4]),
    )
    assert collect_rows(
        result_df,
        "uniqueid",
        "completion",
        "missed_start",
        "missed_end",
        "extra_places",
    ) == [
        ("backwards", 0.25, 1, 0, 0),
        ("detour", 0.5, 0, 0, 2),
        ("empty", 0, None, None, 0),
        ("lost", 0, None, None, 1),
        ("short", 0.5, 1, 1, 0),
        ("whole", 1, 0, 0, 0),
    ]


def test_followed_count_equals_longest_common_subsequence_length(spark, either_plan):
    rng = random.Random(1)
    stop_pattern = rng.sample(range(40), 30)
    places_by_vehicle = {
        str(length): rng.choices(range(40), k=length) for length in range(1, 70, 3)
    }

    @cache
    def compute_lcs_length(
        vehicle_id: str, visit_index: int = 0, pattern_index: int = 0
    ) -> int:
        if visit_index == len(places_by_vehicle[vehicle_id]) or pattern_index == len(
            stop_pattern
        ):
            return 0
        if places_by_vehicle[vehicle_id][visit_index] == stop_pattern[pattern_index]:
            return 1 + compute_lcs_length(
                vehicle_id, visit_index + 1, pattern_index + 1
            )
        return max(
            compute_lcs_length(vehicle_id, visit_index + 1, pattern_index),
            compute_lcs_length(vehicle_id, visit_index, pattern_index + 1),
        )

    visits_df = make_visits_df(
        spark,
        [
            make_visit(vehicle_id, place, n // 2)
            for vehicle_id in places_by_vehicle
            for n, place in enumerate(places_by_vehicle[vehicle_id])
        ],
    )
    trips = [(vehicle_id, 1, 0, 99) for vehicle_id in places_by_vehicle]
    result_df = timetable.compute_trip_completion(
        visits_df, make_trips_df(spark, trips), make_courses_df(spark, stop_pattern)
    )
    assert dict(collect_rows(result_df, "uniqueid", "followed")) == {
        vehicle_id: compute_lcs_length(vehicle_id) for vehicle_id in places_by_vehicle
    }
