from datetime import timedelta

import pytest

from legwork import schemas
from legwork.jobs import legs as leg_jobs
from legwork.operators import legs, traffic, visits
from tests.builders import (
    DAY,
    overwrite_table,
    make_df,
    make_network_index,
    make_ping,
    make_ping_csv,
    pings,
    write_files,
    make_road,
    make_route,
    stop,
)
from tests.support import collect_rows

MATCHED_PINGS_SCHEMA = (
    f"{schemas.TELEMETRY_SCHEMA}, city_id bigint, stop_id bigint, is_stop boolean"
)
SECONDS_PER_DAY = 86_400

parametrize_split = pytest.mark.parametrize("split", [False, True])


def make_matched_ping(
    seconds: int, stop_id: int | None, speed: int | None = 20, **overrides
) -> dict:
    return make_ping(
        seconds,
        city_id=1,
        stop_id=stop_id,
        speed=speed,
        is_stop=speed == 0,
        **overrides,
    )


@parametrize_split
def test_track_ends_when_vehicle_leaves_stop(spark, split):
    vehicle_a_pings = [
        make_matched_ping(0, None, 30),
        make_matched_ping(30, 101, 10),
        make_matched_ping(60, 101, 2),
        make_matched_ping(90, None, 40),
        make_matched_ping(120, None, None),
        make_matched_ping(150, 102, 35),
    ]
    vehicle_a_pings += [
        make_matched_ping(180, 103, 15),
        make_matched_ping(210, None, 20),
    ]
    vehicle_b_pings = [
        make_matched_ping(0, 103, 5, uniqueid="b"),
        make_matched_ping(30, None, 25, uniqueid="b"),
        make_matched_ping(60, 103, None, uniqueid="b"),
    ]
    legs_df = legs.detect(
        make_df(spark, MATCHED_PINGS_SCHEMA, (vehicle_a_pings + vehicle_b_pings)[::-1]),
        split,
    )
    assert collect_rows(
        legs_df,
        "uniqueid",
        "track",
        "id_from",
        "id_to",
        "speed_mean",
        "speed_median",
        "time_travelled",
    ) == [
        ("a", 1, None, 101, 14, 10, 60),
        ("a", 2, 101, 102, 37.5, 37.5, 60),
        ("a", 3, 102, 103, 15, 15, 0),
        ("a", 4, 103, None, 20, 20, 0),
        ("b", 1, None, 103, 5, 5, 0),
        ("b", 2, 103, 103, 25, 25, 30),
    ]


@parametrize_split
def test_legs_split_on_route_change_and_day_boundary(spark, split):
    before_midnight = 16 * 3600 - 1
    ping_rows = [
        make_matched_ping(0, 1, bus_id=9),
        make_matched_ping(10, None, bus_id=9),
        make_matched_ping(before_midnight, 2),
        make_matched_ping(before_midnight + 1, 2),
    ]
    assert collect_rows(
        legs.detect(make_df(spark, MATCHED_PINGS_SCHEMA, ping_rows), split),
        "day(day)",
        "track",
        "bus_id",
        "id_from",
        "id_to",
    ) == [
        (4, 1, 9, None, 1),
        (4, 2, 7, 1, 2),
        (4, 2, 9, 2, None),
        (5, 1, 7, None, 2),
    ]


@parametrize_split
def test_visits_end_on_stop_or_route_change_and_ignore_duplicates(spark, split):
    ping_rows = [
        make_matched_ping(0, 1),
        make_matched_ping(900, 1, 0),
        make_matched_ping(910, None),
        make_matched_ping(920, 1, direction=None),
        make_matched_ping(930, 1, bus_id=8, direction=1),
    ]
    visits_df = visits.stop_visits(
        make_df(spark, MATCHED_PINGS_SCHEMA, ping_rows * 3), split
    )
    assert collect_rows(
        visits_df, "visit", "bus_id", "direction", "dwell_seconds", "halted"
    ) == [
        (1, 7, 0, 900, True),
        (2, 7, None, 0, False),
        (3, 8, 1, 0, False),
    ]


def test_leg_length_and_duration_cover_same_interval(spark):
    index = make_network_index(
        spark, [stop(1, 0), stop(2, 1000)], [make_road(1, (0, 0), (1000, 0))]
    )
    ping_rows = [
        make_ping(0, 0),
        make_ping(30, 300),
        make_ping(30, 300),
        make_ping(45, 500, 400),
        make_ping(60, 700),
        make_ping(90, 1000),
    ]
    measured_df = legs.apply_per_vehicle_day(
        pings(spark, ping_rows), index, legs.measure
    )
    assert collect_rows(measured_df, "time_travelled", "length_metres") == [
        (0, 0),
        (60, pytest.approx(700, abs=0.01)),
    ]


def test_timestamp_is_off_network_only_if_all_its_pings_are(spark):
    index = make_network_index(spark, [stop(1, 0)], [])
    off_network_pings = [make_ping(second, 900) for second in (1, 2, 3, 4, 5, 5)] + [
        make_ping(6, lon=0.0),
        make_ping(8, 900),
        make_ping(9, 900),
    ]
    episodes_df = traffic.off_network_episodes(
        pings(spark, [*off_network_pings, make_ping(3), make_ping(7)]), index
    )
    assert collect_rows(
        episodes_df, "second(started)", "second(ended)", "instants"
    ) == [(4, 6, 3)]


@pytest.fixture
def two_cities(warehouse):
    overwrite_table(warehouse.cities, [(1, "omsk"), (2, "tver")])
    overwrite_table(warehouse.routes, [make_route(7), make_route(20, city_id=2)])
    overwrite_table(warehouse.stops, [stop(1, 0), stop(2, 0, city_id=2)])
    overwrite_table(warehouse.roads, [])
    overwrite_table(
        warehouse.telemetry,
        [
            make_ping(seconds, 30, bus_id=bus_id)
            for seconds in (0, SECONDS_PER_DAY)
            for bus_id in (7, 20)
        ],
    )
    leg_jobs.detect_legs(warehouse, warehouse)
    return warehouse


def test_partial_recompute_preserves_legs_of_other_cities_and_days(two_cities):
    leg_jobs.detect_legs(two_cities, two_cities, cities=["omsk"], days=[DAY], radius=10)
    assert collect_rows(two_cities.legs.read(), "city_id", "day(day)") == [
        (1, 5),
        (2, 4),
        (2, 5),
    ]


def test_reloading_day_without_legs_deletes_stale_legs(
    two_cities, staging, staging_dir
):
    write_files(staging_dir, {"d/far_from_any_stop.csv": make_ping_csv(("a", DAY))})
    for _ in range(2):
        assert leg_jobs.load_and_refresh_legs(two_cities, staging, two_cities) == [DAY]
        assert (
            collect_rows(two_cities.legs.read(), "day") == [(DAY + timedelta(1),)] * 2
        )
