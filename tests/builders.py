"""Synthetic test data builders. Positions are in metres east and north of a point on a UTM central meridian."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork import schemas
from legwork.operators.matching import NetworkIndex
from legwork.operators.roads import segments_from_wkt
from legwork.sources.warehouse import Table

START = datetime(2024, 3, 4, 8)
DAY = START.date()
TODAY = date(2024, 3, 7)
PING_HEADER = ",".join(schemas.PING_COLUMNS)

# Metres per degree on the UTM grid at the equator.
_PER_LON, _PER_LAT = 111_274.963, 110_530.046


def make_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def overwrite_table(table: Table, rows: list) -> None:
    table.overwrite(make_df(table.spark, table.schema, rows).coalesce(1))


def to_lon_lat(east: float, north: float = 0) -> dict:
    return {"lon": 51 + east / _PER_LON, "lat": north / _PER_LAT}


def to_metres(lon: float, lat: float) -> complex:
    return complex((lon - 51) * _PER_LON, lat * _PER_LAT)


def make_ping(seconds: float, east: float = 0, north: float = 0, **overrides) -> dict:
    timestamp = START + timedelta(seconds=seconds)
    defaults = {
        "uniqueid": "a",
        "bus_id": 7,
        "speed": 20,
        "direction": 0,
        "upload_date": START + timedelta(days=1),
    }
    return (
        defaults
        | {"timestamp": timestamp, "day": timestamp.date()}
        | to_lon_lat(east, north)
        | overrides
    )


def stop(stop_id: int, east: float, north: float = 0, **overrides) -> dict:
    return (
        {"id": stop_id, "name": f"Stop {stop_id}", "city_id": 1}
        | to_lon_lat(east, north)
        | overrides
    )


def make_road(road_id: int, *vertices: tuple[float, float], **overrides) -> dict:
    coordinates = ",".join(
        "{lon!r} {lat!r}".format(**to_lon_lat(*vertex)) for vertex in vertices
    )
    return {
        "id": road_id,
        "highway": "primary",
        "wkt": f"LINESTRING ({coordinates})",
        "city_id": 1,
    } | overrides


def make_route(route_id: int, city_id: int = 1) -> dict:
    return {
        "id": route_id,
        "name": f"Автобус {route_id}",
        "type": "bus",
        "city_id": city_id,
    }


VISITS_SCHEMA = (
    "city_id bigint, day date, uniqueid string, visit int, bus_id bigint, stop_id bigint, place bigint, "
    "direction int, arrival timestamp_ntz, departure timestamp_ntz, halted boolean"
)


def make_visit(
    uniqueid: str, stop_id: int, seconds: float, dwell: float = 0, **overrides
) -> dict:
    arrival = START + timedelta(seconds=seconds)
    times = {
        "day": arrival.date(),
        "arrival": arrival,
        "departure": arrival + timedelta(seconds=dwell),
    }
    defaults = {"city_id": 1, "bus_id": 7, "direction": 0, "halted": True}
    return (
        defaults
        | times
        | {"uniqueid": uniqueid, "stop_id": stop_id, "place": stop_id}
        | overrides
    )


def make_visits_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of visits, numbered in input order within each city, day and vehicle."""
    counters = defaultdict(lambda: count(1))
    numbered = [
        row | {"visit": next(counters[row["city_id"], row["day"], row["uniqueid"]])}
        for row in rows
    ]
    return make_df(spark, VISITS_SCHEMA, numbered)


def pings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, schemas.TELEMETRY_SCHEMA, rows)


def segments(spark: SparkSession, roads: list[dict]) -> DataFrame:
    return segments_from_wkt(make_df(spark, schemas.ROADS_SCHEMA, roads))


def make_network_index(
    spark: SparkSession, stops: list[dict], roads: list[dict], radius: float = 50
) -> NetworkIndex:
    """Build a network index with routes 7 to 9 in city 1 and route 20 in city 2."""
    routes = make_df(
        spark,
        schemas.ROUTES_SCHEMA,
        [make_route(7), make_route(8), make_route(9), make_route(20, city_id=2)],
    )
    return NetworkIndex.build(
        routes,
        make_df(spark, schemas.STOPS_SCHEMA, stops),
        segments(spark, roads),
        radius,
    )


def make_response(fetch_id: int, body, **request) -> dict:
    """Build a response fetched `fetch_id` minutes after `START`. A non-null, non-string body is serialized to JSON."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "fetch_id": fetch_id,
        "body": text,
        "fetched_at": START + timedelta(minutes=fetch_id),
    } | request


def make_ping_response(fetch_id: int, body, **request) -> dict:
    return make_response(
        fetch_id, body, **{"city": "omsk", "route_id": 7, "day": DAY} | request
    )


def make_feed_record(uniqueid: str = "a", **overrides) -> dict:
    return {
        "uniqueid": uniqueid,
        "timestamp": "08:00:00",
        "bus_id": 7,
        "lon": 51.0,
        "lat": 1.5,
    } | overrides


def make_ping_csv(*vehicle_days: tuple[str, date]) -> str:
    lines = (
        f"{uniqueid},{day} 08:00:00,7,,,51.0,1.5,,,,,2024-03-07 03:00:00"
        for uniqueid, day in vehicle_days
    )
    return "\n".join([PING_HEADER, *lines, ""])


# Includes paths that Spark's file listing treats as hidden and skips.
HIDDEN_FILES = {"d/_empty.csv": ""} | {
    path: make_ping_csv((str(i), DAY))
    for i, path in enumerate(
        [
            "d/x.csv",
            "_retry/x.csv",
            "d/_x.csv",
            "d [1]/.a b/_c/x+%.csv",
            ".old/_x.csv.bak",
        ]
    )
}


def write_files(base_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text, encoding="utf-8", newline="")
