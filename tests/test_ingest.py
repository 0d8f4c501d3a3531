"""Tests for ping ingestion from responses through staging to the warehouse. All test data is synthetic."""

from datetime import date, timedelta

import pytest

from legwork import schemas
from legwork.jobs import vehicles
from legwork.operators import fleet
from legwork.sources import staged_csv
from legwork.sources.warehouse import Table
from tests.builders import (
    DAY,
    PING_HEADER,
    TODAY,
    overwrite_table,
    make_df,
    make_ping,
    make_ping_csv,
    write_files,
)
from tests.support import collect_rows

NEXT_DAY = DAY + timedelta(1)
YESTERDAY = TODAY - timedelta(1)
SECONDS_PER_DAY = 86_400


def make_watch_list_df(spark, *cities):
    return make_df(spark, schemas.WATCH_LIST_SCHEMA, [(city,) for city in cities])


def test_staged_columns_are_resolved_by_header_name(spark):
    files = {
        "d/plain.csv": f"{PING_HEADER}\n007,2024-03-04 08:00:00,7,,,51.0,1.5,, x ,,,2024-03-05 03:00:00\n",
        "d/mixed.csv.bak": "lat,extra,lon,upload_date,gosnum,bus_id,timestamp,uniqueid\r\n\r\n"
        "1.5,?,51.0,2024-03-05 03:00:00, x ,7.0,2024-03-04 08:00:00,007\r\n1.5,cut short",
        "d/empty.csv": "",
        "d/absent.csv": None,
        "csv/notes.log": make_ping_csv(("no", DAY)),
        "top.csv": make_ping_csv(("no", DAY)),
    }
    staged_df = staged_csv.read_pings(
        make_df(spark, schemas.STAGED_FILES, list(files.items()))
    )
    actual = collect_rows(
        staged_df, "uniqueid", "bus_id", "lon", "lat", "gosnum", "valid"
    )
    assert actual == [("007", 7, 51.0, 1.5, " x ", True)] * 2 + [
        (None, None, None, 1.5, None, False)
    ]


def test_small_files_are_listed_and_parsed_at_default_parallelism(
    spark, staging, staging_dir, settings
):
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    sc = spark.sparkContext
    settings({parallelism_key: 1})
    spark.conf.unset(parallelism_key)
    num_files = 40 * sc.defaultParallelism
    write_files(
        staging_dir,
        {
            f"folder=d/file={n}.csv/part-0.txt": make_ping_csv((str(n), DAY))
            for n in range(num_files)
        },
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        staged_df = staging.files()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_rows(staged_csv.read_pings(staged_df), "int(uniqueid)") == [
        (n,) for n in range(num_files)
    ]
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [
        sc.defaultParallelism
    ]
    assert staged_df.rdd.getNumPartitions() == sc.defaultParallelism
    assert spark.conf.get(parallelism_key, None) is None


class SimulatedFailure(Exception):
    pass


def test_vehicle_upsert_merges_by_event_time_without_historical_pings(
    source, staging, staging_dir, warehouse
):
    overwrite_table(
        source.telemetry,
        [
            make_ping(-60, gosnum="old", bortnum="1"),
            make_ping(60, bus_id=9, gosnum="", bortnum="3"),
        ],
    )
    vehicles.build_register(source, warehouse)
    overwrite_table(source.telemetry, [])
    late_row = "a,2024-03-04 08:00:00,7,,,51.0,1.5,,new,2,,2024-03-07 03:00:00\n"
    write_files(staging_dir, {"d/a.csv": make_ping_csv(("A", DAY)) + late_row})
    for _ in range(2):
        vehicles.upsert_vehicles(source, staging, warehouse)
        register = collect_rows(
            fleet.flatten_register(warehouse.vehicles.read()).drop(
                "first_seen", "last_seen"
            )
        )
        assert register == [("A", 7, None, None, True), ("a", 9, "new", "3", False)]
