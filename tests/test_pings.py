from datetime import timedelta

from legwork.operators import pings as operators
from tests.builders import START, make_ping, pings
from tests.support import collect_rows


def test_deduplicate_keeps_latest_download_and_flags_conflicts(spark):
    later_date = START + timedelta(days=2)
    ping_rows = [
        make_ping(0, speed=1),
        make_ping(0, speed=None, upload_date=later_date),
        make_ping(0, speed=9, upload_date=later_date),
    ]
    ping_rows += [
        make_ping(1, bus_id=8, speed=2),
        make_ping(1, bus_id=7, speed=3),
        make_ping(1, uniqueid="A"),
    ]
    deduplicated_df = operators.deduplicate(pings(spark, ping_rows))
    expected = [("A", 20, 1, False), ("a", 3, 2, True), ("a", 9, 3, False)]
    assert (
        collect_rows(deduplicated_df, "uniqueid", "speed", "copies", "conflicting")
        == expected
    )


def test_position_jump_must_exceed_distance_and_speed_thresholds(spark):
    ping_rows = [
        make_ping(0),
        make_ping(0),
        make_ping(0, 600),
        make_ping(1, 1000),
        make_ping(2, lat=91.0),
        make_ping(31, 2400),
        make_ping(41, 3000),
    ]
    assert collect_rows(
        operators.position_jumps(pings(spark, ping_rows)),
        "second(timestamp)",
        "seconds",
    ) == [(0, 0), (41, 10)]


def test_trips_split_on_direction_change_or_time_gap_but_not_at_midnight(spark):
    before_midnight = 16 * 3600 - 300
    ping_rows = [
        make_ping(before_midnight),
        make_ping(before_midnight + 10, direction=None),
        make_ping(before_midnight + 600),
    ]
    ping_rows += [
        make_ping(before_midnight + 1200.5),
        make_ping(before_midnight + 1210, direction=1),
    ]
    assert collect_rows(
        operators.route_trips(pings(spark, ping_rows)), "trip", "ping_count"
    ) == [(1, 2), (2, 1), (3, 1)]


def test_exported_pings_are_numbered_sequentially_across_files_with_many_duplicates(
    spark, warehouse, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": 7})
    ping_rows = [
        make_ping(second, uniqueid=vehicle_id)
        for second in range(20)
        for vehicle_id in ("b", "B", "01", "я")
    ] + [make_ping(5)] * 120
    exported_df = warehouse.save(
        "ordered", operators.sort_by_vehicle_and_time(pings(spark, ping_rows))
    )
    expected = enumerate(
        sorted((row["uniqueid"], row["timestamp"]) for row in ping_rows), 1
    )
    numbered_df = operators.with_file_position(exported_df)
    assert collect_rows(numbered_df, "position", "uniqueid", "timestamp") == [
        (position, *key) for position, key in expected
    ]
