"""Test report edge cases on small synthetic inputs against hand-computed results."""

from datetime import date, timedelta

import pytest
from pytest import approx
from legwork.operators import visits
from tests.builders import (
    DAY,
    START,
    overwrite_table,
    make_df,
    make_response,
    make_ping,
    make_road,
    make_route,
    stop,
)
from tests.support import QUERIES, collect_rows

SECONDS_PER_DAY = 86_400
VISITS_SCHEMA = (
    "city_id bigint, day date, uniqueid string, visit int, bus_id bigint, stop_id bigint, direction int, "
    "arrival timestamp_ntz, dwell_seconds bigint, halted boolean"
)


@pytest.fixture
def report(spark, source):
    """Return a function that overwrites the given tables and runs a named query."""

    def run_report(name: str, options: dict | None = None, **tables: list):
        for table_name, rows in tables.items():
            overwrite_table(getattr(source, table_name), rows)
        return QUERIES[name](spark, source.folder, **options or {})

    return run_report


@pytest.fixture
def on_legs(report, source):
    return lambda name, legs: report(name, {"legs_dir": source.folder}, legs=legs)


@pytest.fixture
def street(source):
    """Route 7 of city 1 has stops 1 to 4 along one road, 500 metres apart. City 2 has route 20 and no stops."""
    overwrite_table(source.routes, [make_route(7), make_route(20, city_id=2)])
    overwrite_table(source.stops, [stop(n + 1, 500 * n) for n in range(4)])
    overwrite_table(source.roads, [make_road(1, (0, 0), (1500, 0))])


def make_leg(
    seconds: int, id_from: int | None = 1, id_to: int | None = 2, hours: int = 0
) -> dict:
    start_time = START + timedelta(hours=hours)
    defaults = {
        "city_id": 1,
        "uniqueid": "a",
        "track": 1,
        "bus_id": 7,
        "day": start_time.date(),
        "timestamp_min": start_time,
    }
    return defaults | {"id_from": id_from, "id_to": id_to, "time_travelled": seconds}


def make_visit(seconds: int, uniqueid: str = "a", **overrides) -> dict:
    defaults = {
        "city_id": 1,
        "day": DAY,
        "visit": seconds,
        "bus_id": 7,
        "stop_id": 1,
        "direction": 0,
    }
    return (
        defaults
        | {"uniqueid": uniqueid, "arrival": START + timedelta(seconds=seconds)}
        | overrides
    )


def test_durations_include_zero_duration_and_open_legs_and_interpolate_percentile(
    on_legs,
):
    legs = [
        make_leg(0),
        make_leg(0, None),
        make_leg(10, 1, None),
        make_leg(20),
        make_leg(120),
        make_leg(7, hours=24),
    ]
    assert collect_rows(
        on_legs("duration_shares", legs), "time_travelled", "leg_count", "share"
    ) == [*[(0, 2, 0.4), (7, 1, 1.0), (10, 1, 0.2), (20, 1, 0.2), (120, 1, 0.2)]]
    summary = collect_rows(
        on_legs("duration_summary", legs),
        "leg_count",
        "p98",
        "zero_share",
        "open_share",
    )
    assert summary == [(1, 7, 0, 0), (5, approx(20 + 0.92 * 100), 0.4, 0.4)]


def test_hourly_times_are_compared_to_overall_path_median(on_legs):
    hours_to_saturday = 5 * 24
    legs = [
        make_leg(10),
        make_leg(30),
        make_leg(50, hours=1),
        make_leg(90, hours=hours_to_saturday),
        make_leg(999, 1, 1),
        make_leg(999, None),
        make_leg(0, 2, 1),
    ]
    assert collect_rows(
        on_legs("path_times_by_hour", legs).drop("city_id", "id_to")
    ) == [
        (1, False, 8, 2, 20, approx(28), 0.5),
        (1, False, 9, 1, 50, 50, 1.25),
        (1, True, 8, 1, 90, 90, 2.25),
        (2, False, 8, 1, 0, 0, None),
    ]


def test_slow_leg_requires_ten_samples_and_must_exceed_both_thresholds(on_legs):
    durations_by_destination = {
        2: [10] * 5 + [30] * 3 + [80, 81],
        3: [100] * 8 + [200, 201],
        4: [10] * 8 + [999],
    }
    legs = [
        make_leg(seconds, 1, id_to)
        for id_to, durations in durations_by_destination.items()
        for seconds in durations
    ]
    assert collect_rows(
        on_legs("slow_legs", legs), "id_to", "time_travelled", "usual_seconds"
    ) == [(2, 81, 20), (3, 201, 100)]


def test_paths_are_directed_and_median_is_interpolated_for_even_counts(report, street):
    def make_trip_pings(
        vehicle_id: str, seconds: int, via: float, endpoints: tuple = (0, 500)
    ) -> list[dict]:
        return [
            make_ping(*ping_args, uniqueid=vehicle_id)
            for ping_args in (
                (0, endpoints[0]),
                (10, via),
                (10 + seconds, endpoints[1]),
            )
        ]

    ping_rows = [
        *make_trip_pings("a", 10, 400),
        *make_trip_pings("b", 20, 300),
        *make_trip_pings("c", 40, 200),
        *make_trip_pings("d", 90, 100),
    ]
    paths_df = report(
        "aggregate_paths", telemetry=ping_rows + make_trip_pings("e", 5, 100, (500, 0))
    )
    assert collect_rows(paths_df) == [
        (1, 1, 2, 4, 40, 30, approx(250, abs=0.01)),
        (1, 2, 1, 1, 5, 5, approx(100, abs=0.01)),
    ]


def test_preview_counts_duplicates_and_orders_vehicles_by_code_point(report, street):
    ping_rows = [make_ping(second) for second in range(60)] + [
        make_ping(99, uniqueid="B")
    ] * 2
    preview = collect_rows(
        report("preview_tracks", telemetry=ping_rows),
        "position",
        "uniqueid",
        "second(timestamp)",
    )
    assert preview == [
        (1, "B", 39),
        (2, "B", 39),
        *((second + 3, "a", second) for second in range(48)),
    ]


def test_track_details_include_duplicate_points_and_minimum_stop_distance(
    report, street
):
    ping_rows = [
        make_ping(0, lon=51.002),
        make_ping(0, lon=51.002),
        make_ping(5, 500, 30),
        make_ping(9, 500, 10),
        make_ping(20, lon=51.007),
    ]
    assert collect_rows(
        report("track_details", telemetry=ping_rows),
        "track",
        "point_count",
        "points",
        "name_to",
        "dist",
    ) == [
        (
            1,
            4,
            "51.002000 0.000000," * 2 + "51.004493 0.000271,51.004493 0.000090",
            "Stop 2",
            approx(10, abs=0.01),
        ),
        (2, 1, "51.007000 0.000000", None, None),
    ]


def test_stop_service_uses_only_halts_for_median_dwell_and_includes_unserved_stops(
    spark, source, street
):
    visit_rows = [
        make_visit(0, dwell_seconds=10, halted=True),
        make_visit(1, dwell_seconds=25, halted=True, bus_id=8),
    ]
    visit_rows.append(
        make_visit(2, dwell_seconds=900, halted=False, day=DAY + timedelta(1))
    )
    service_df = visits.summarise_stop_service(
        make_df(spark, VISITS_SCHEMA, visit_rows), source.stops.read().filter("id < 3")
    )
    assert collect_rows(service_df) == [
        (1, 1, "Stop 1", 3, 2, 2, 2, 17.5),
        (1, 2, "Stop 2", 0, 0, 0, 0, None),
    ]


def test_headway_requires_different_vehicle_and_non_null_direction(spark):
    visit_rows = [
        make_visit(0),
        make_visit(100, "b"),
        make_visit(150, "b"),
        make_visit(200, "x", direction=None),
        make_visit(450, "c"),
    ]
    visit_rows += [make_visit(0, vehicle_id, stop_id=2) for vehicle_id in "ab"]
    summary_df = visits.summarise_headways(
        visits.compute_headways(make_df(spark, VISITS_SCHEMA, visit_rows))
    )
    assert collect_rows(summary_df) == [
        (1, 7, 0, 1, 2, 200, 200, 300, 125),
        (1, 7, 0, 2, 1, 0, 0, 0, None),
    ]


def test_bunching_requires_five_samples_and_headway_below_quarter_of_median(spark):
    arrivals_by_stop = {1: [0, 400, 499, 899, 999, 1399], 2: [0, 400, 401, 801, 1201]}
    visit_rows = [
        make_visit(seconds, str(seconds), stop_id=stop_id)
        for stop_id, arrivals in arrivals_by_stop.items()
        for seconds in arrivals
    ]
    bunched_df = visits.detect_bunching(
        visits.compute_headways(make_df(spark, VISITS_SCHEMA, visit_rows))
    )
    columns = ["stop_id", "uniqueid", "leader", "headway_seconds", "headway_median"]
    assert collect_rows(bunched_df, *columns) == [(1, "499", "400", 99, 400)]


@pytest.mark.parametrize("runs, last_stops", [(4, [(3, 3, 1, 500)]), (5, [])])
def test_route_includes_stops_visited_on_at_least_quarter_of_runs(
    report, street, runs, last_stops
):
    ping_rows = [
        make_ping(*ping_args, uniqueid=str(n))
        for n in range(runs)
        for ping_args in ((0, 0), (100 + 10 * n, 500))
    ]
    sequences_df = report(
        "route_stop_sequences",
        telemetry=[*ping_rows, make_ping(500, 1000, uniqueid="0")],
    )
    expected = [(1, 1, runs, 0), (2, 2, runs, 100 + 5 * (runs - 1)), *last_stops]
    assert (
        collect_rows(sequences_df, "position", "stop_id", "run_count", "offset_median")
        == expected
    )


def test_grid_cells_round_down_and_null_speed_is_not_slow(report, street):
    ping_rows = [
        make_ping(0, 1, 1, speed=15),
        make_ping(1, 249, 249, speed=16, uniqueid="b"),
        make_ping(2, -1, -1, speed=None),
    ]
    grid_df = report(
        "ping_density_grid", telemetry=[*ping_rows, make_ping(3, bus_id=20)]
    )
    assert collect_rows(grid_df) == [
        (1, 1999, -1, 1, 1, 0, None),
        (1, 2000, 0, 2, 2, 1, 15.5),
    ]


def test_match_rates_count_tied_ping_once_and_are_zero_without_stops(report, street):
    ping_rows = [
        make_ping(0, speed=15),
        make_ping(1, speed=16),
        make_ping(2, 250),
        make_ping(3, 250, 60),
    ]
    ping_rows += [make_ping(4, bus_id=20), make_ping(5, bus_id=99)]
    rates_df = report(
        "network_match_rates", telemetry=ping_rows, stops=[stop(1, 0), stop(2, 0)]
    )
    assert collect_rows(rates_df) == [
        (1, 7, DAY, 4, 3, 2, 1, 0.75),
        (2, 20, DAY, 1, 0, 0, 0, 0),
    ]


def test_halt_clusters_merge_diagonally_but_not_across_sparse_cells(report, street):
    counts_by_position = {
        (210, 10): 3,
        (235, 35): 4,
        (260, 35): 2,
        (285, 35): 3,
        (500, 10): 9,
    }
    ping_rows = [
        make_ping(0, *position, speed=0)
        for position, count in counts_by_position.items()
        for _ in range(count)
    ]
    halts_df = report(
        "unmapped_halts", telemetry=[*ping_rows, make_ping(1, 260, 35, speed=1)]
    )
    assert collect_rows(halts_df, "cell_x", "cell_y", "cell_count", "ping_count") == [
        (20008, 0, 2, 7),
        (20011, 1, 1, 3),
    ]


def test_rollup_subtotals_count_distinct_vehicles(report):
    ping_rows = [
        make_ping(0, speed=10),
        make_ping(SECONDS_PER_DAY, speed=30),
        make_ping(0, bus_id=8, speed=None),
        make_ping(0, bus_id=99),
    ]
    rollup_df = report(
        "service_rollup",
        telemetry=ping_rows,
        routes=[make_route(7), make_route(8) | {"type": None}],
    )
    columns = [
        "level",
        "route_type",
        "day(day)",
        "ping_count",
        "vehicle_count",
        "route_count",
        "speed_mean",
    ]
    assert collect_rows(rollup_df, *columns) == [
        *[(0, None, None, 3, 1, 2, 20), (1, None, None, 3, 1, 2, 20)],
        *[(2, "bus", None, 2, 1, 1, 20), (2, "unknown", None, 1, 1, 1, None)],
        *[
            (3, "bus", 4, 1, 1, 1, 10),
            (3, "bus", 5, 1, 1, 1, 30),
            (3, "unknown", 4, 1, 1, 1, None),
        ],
    ]


def test_city_day_includes_start_midnight_and_excludes_next_midnight(report, street):
    midnight = -8 * 3600
    ping_rows = [
        make_ping(midnight + seconds, probeg=seconds)
        for seconds in (-1, 0, SECONDS_PER_DAY - 1, SECONDS_PER_DAY)
    ] + [make_ping(0, bus_id=20)]
    tables = {
        "cities": [(1, "omsk"), (2, "tver")],
        "watch_list": [("omsk",), ("omsk",), (None,)],
    }
    city_day_df = report(
        "city_day_telemetry", {"day": DAY}, telemetry=ping_rows, **tables
    )
    assert collect_rows(city_day_df, "city", "route_name", "probeg") == [
        ("omsk", "Автобус 7", 0),
        ("omsk", "Автобус 7", SECONDS_PER_DAY - 1),
    ]


def test_duplicate_keys_are_detected_across_files_but_not_across_snapshots(report):
    files = {
        "cities_2024_03_01_1.csv": "id,name\n1,omsk\n,tver\n,tver\n",
        "cities_2024_03_01_2.csv": "id,name\n1,Omsk\n",
        "cities_2024_03_02_1.csv": "id,name\n1,omsk\n",
    }
    duplicates_df = report("check_unique_keys", staged_files=list(files.items()))
    columns = ["day(snapshot_date)", "column_name", "key_value", "copies"]
    assert collect_rows(duplicates_df, *columns) == [
        (1, "id", "1", 2),
        (1, "name", "tver", 2),
    ]


def test_route_day_joins_snapshot_as_of_that_day(report):
    names_by_day = {3: "old", 5: "new"}
    files = [
        (
            f"routes_2024_03_0{day}_1.csv",
            f"id,name,type,city_id\n7,{names_by_day[day]},bus,1\n",
        )
        for day in names_by_day
    ]
    ping_rows = [make_ping(days * SECONDS_PER_DAY) for days in (-2, 0, 0, 1)]
    route_days_df = report(
        "route_days_as_listed", staged_files=files, telemetry=ping_rows
    )
    assert collect_rows(route_days_df, "day(day)", "ping_count", "name") == [
        (2, 1, None),
        (4, 2, "old"),
        (5, 1, "new"),
    ]


def test_later_failed_fetch_does_not_supersede_valid_map_response(report):
    members = [
        {"type": "node", "ref": 5, "role": "admin_centre"},
        {"type": "way", "ref": 6, "role": "outer"},
    ]
    relations = [
        {"type": "relation", "id": 1, "members": members, "tags": {"name": "Омск"}}
    ]
    relations.append({"type": "relation", "id": 2})
    bodies = [
        {"elements": []},
        {"elements": relations},
        '{"elements": []},{}] <html>',
        None,
    ]
    responses = [
        make_response(n, body, area="Omsk", kind="boundary")
        for n, body in enumerate(bodies)
    ]
    responses.append(make_response(4, bodies[0], area="omsk", kind="boundary"))
    audit_df = report(
        "audit_map_responses", map_responses=responses, cities=[(1, "omsk")]
    )
    assert collect_rows(
        audit_df, "fetch_id", "status", "element_count", "known_area"
    ) == [
        *[(0, "superseded", 0, True), (1, "current", 2, True)],
        *[
            (2, "invalid", None, True),
            (3, "invalid", None, True),
            (4, "current", 0, False),
        ],
    ]
    assert collect_rows(
        report("parse_map_boundaries"), "id", "name", "member", "ref", "role"
    ) == [
        *[
            (1, "Омск", 1, 5, "admin_centre"),
            (1, "Омск", 2, 6, "outer"),
            (2, None, None, None, None),
        ]
    ]


def test_mileage_excludes_position_jumps(report):
    ping_rows = [
        make_ping(0, lat=0.0, probeg=100),
        make_ping(60, lat=0.01),
        make_ping(61, lat=1.0),
        make_ping(200, lat=1.02, probeg=104),
    ]
    assert collect_rows(report("vehicle_mileage", telemetry=ping_rows)) == [
        ("a", DAY, approx(3 * 1.111949), 4, 1)
    ]


def test_peak_vehicles_breaks_ties_by_earliest_slot(report):
    vehicles_by_second = {0: "a", 599: "a", 600: "ab", 1200: "bc"}
    ping_rows = [
        make_ping(seconds, uniqueid=vehicle_id)
        for seconds, vehicle_ids in vehicles_by_second.items()
        for vehicle_id in vehicle_ids
    ]
    assert collect_rows(report("peak_vehicles", telemetry=ping_rows)) == [
        (7, DAY, 2, START + timedelta(minutes=10), approx(5 / 6))
    ]


def test_tracker_with_multiple_cities_or_plates_is_flagged_as_shared(report, street):
    plates_by_tracker = {
        "plates": ["x", "y"],
        "sound": ["x", " x", "", None],
        "cities": [None],
    }
    ping_rows = [
        make_ping(0, uniqueid=tracker_id, gosnum=plate)
        for tracker_id, plates in plates_by_tracker.items()
        for plate in plates
    ]
    shared_df = report(
        "shared_trackers",
        telemetry=[*ping_rows, make_ping(0, uniqueid="cities", bus_id=20)],
    )
    assert collect_rows(shared_df) == [
        ("cities", DAY, 2, 2, 0),
        ("plates", DAY, 2, 1, 2),
    ]
