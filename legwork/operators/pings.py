"""Ping transformations that need no map data: filtering, sorting, deduplication and per-vehicle metrics."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.geo import haversine_distance, is_valid_coordinate
from legwork.functions.times import gap_exceeds, seconds_between
from legwork.operators.sequences import (
    TRACKER_DAY_KEY,
    OrderedGroups,
    apply_across_days,
    apply_per_group,
    sorted_ranges,
    with_copies,
)
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small
from legwork.schemas import PING_COLUMNS

VEHICLE_ORDER = ["uniqueid", "timestamp", "bus_id", "lon", "lat"]

# Trackers report the sentinel values -1 and 255 when speed is unavailable.
PLAUSIBLE_SPEED = "speed BETWEEN 0 AND 120"

JUMP_METRES = 500
JUMP_METRES_PER_SECOND = 50
TRIP_GAP_SECONDS = 600
TRIP_ORDER = ["timestamp", "bus_id", "direction"]


def join_route_details(pings: DataFrame, city_routes: DataFrame) -> DataFrame:
    """Inner join pings to `city_routes`, adding the city, route name and route type."""
    route_columns = ["city_id", "city", "route_name", "route_type"]
    return pings.join(
        city_routes.withColumnRenamed("route_id", "bus_id"), "bus_id"
    ).select(*route_columns, *PING_COLUMNS)


def sort_by_vehicle_and_time(pings: DataFrame) -> DataFrame:
    """Sort pings by vehicle and time, both across and within partitions."""
    return sorted_ranges(pings, VEHICLE_ORDER).sortWithinPartitions(*VEHICLE_ORDER)


def with_file_position(parquet_df: DataFrame) -> DataFrame:
    """Add `position`, the 1-based global row number in a Parquet table that was written in sorted order.

    The scan metadata provides each row's index within its file, so only one count per file is collected.
    """
    indexed = parquet_df.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS index"
    )
    # File names contain the task number and, if the task wrote several files, a file counter.
    sort_keys = [
        F.regexp_extract("file", pattern, 1).cast("long")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.[^-]*$")
    ]
    file_stats = sorted(
        indexed.groupBy("file").count().select(*sort_keys, "file", "count").collect()
    )
    file_names = [row["file"] for row in file_stats]
    row_counts = [row["count"] for row in file_stats]
    offsets_table = pa.table(
        {"file": file_names, "start": list(accumulate(row_counts, initial=1))[:-1]}
    )
    offsets = parquet_df.sparkSession.createDataFrame(
        offsets_table, "file string, start bigint"
    )
    return indexed.join(broadcast_if_small(offsets), "file").selectExpr(
        "start + index AS position", *parquet_df.columns
    )


def deduplicate(pings: DataFrame) -> DataFrame:
    """Keep the most recently downloaded row per vehicle and timestamp, with the original row count in `copies`.

    `conflicting` is true if the duplicates differ in route or position.
    """
    other_columns = [
        column for column in PING_COLUMNS if column not in (*VEHICLE_ORDER, "speed")
    ]
    sort_key = f"timestamp - upload_date, bus_id, lon, lat, speed IS NULL, speed, {', '.join(other_columns)}"
    has_conflict = " OR ".join(
        f"min({column}) != max({column})" for column in ("bus_id", "lon", "lat")
    )
    return (
        pings.groupBy("uniqueid", "timestamp")
        .agg(
            F.expr(f"min(struct({sort_key})) AS winner"),
            F.count("*").alias("copies"),
            F.expr(f"{has_conflict} AS conflicting"),
        )
        .select("uniqueid", "timestamp", "winner.*", "copies", "conflicting")
        .select(*PING_COLUMNS, "copies", "conflicting")
    )


def is_jump(metres: str, seconds: str) -> str:
    """Return a SQL predicate for a displacement too large to be GPS noise and too fast to have been driven."""
    return f"({metres} > {JUMP_METRES} AND {metres} > {JUMP_METRES_PER_SECOND} * {seconds})"


def position_jumps(pings: DataFrame) -> DataFrame:
    """Return the positions that a vehicle could not have reached from its previous ping."""
    order_by = ["timestamp", "lon", "lat"]

    def find_jumps(df: DataFrame, split: bool) -> DataFrame:
        daily_groups = OrderedGroups(TRACKER_DAY_KEY, order_by, split)
        return (
            daily_groups.with_previous(df.distinct() if split else df, order_by)
            .withColumn("previous", F.coalesce("previous", "day_before"))
            .selectExpr(
                "uniqueid",
                *order_by,
                "previous.timestamp AS previous_timestamp",
                f"{seconds_between('previous.timestamp', 'timestamp')} AS seconds",
                f"{haversine_distance('previous.lon', 'previous.lat', 'lon', 'lat')} AS metres",
            )
            .filter(is_jump("metres", "seconds"))
        )

    return apply_across_days(
        pings.filter(is_valid_coordinate("lon", "lat")).select(
            *TRACKER_DAY_KEY, *order_by
        ),
        order_by,
        find_jumps,
    )


def compute_daily_mileage(pings: DataFrame) -> DataFrame:
    """Compute each vehicle's daily kilometres from GPS (excluding jumps) and from its odometer."""
    group_keys = ["uniqueid", "day"]
    order_by = ["timestamp", "lon", "lat"]
    distance_expr = haversine_distance("previous.lon", "previous.lat", "lon", "lat")
    jump_condition = is_jump(
        "metres", seconds_between("previous.timestamp", "timestamp")
    )

    def aggregate_mileage(df: DataFrame, split: bool) -> DataFrame:
        return (
            OrderedGroups(group_keys, order_by, split)
            .with_previous(
                with_copies(df, [*group_keys, *order_by, "probeg"], merge=split),
                order_by,
            )
            .withColumn("metres", F.expr(distance_expr))
            .groupBy(*group_keys)
            .agg(
                F.expr(
                    f"coalesce(sum(if({jump_condition}, 0, metres)), 0) / 1000 AS gps_km"
                ),
                F.expr("bigint(max(probeg)) - min(probeg) AS odometer_km"),
                F.expr(f"count_if({jump_condition}) AS jump_count"),
            )
        )

    return apply_per_group(
        pings.filter(is_valid_coordinate("lon", "lat")), group_keys, aggregate_mileage
    )


def assign_daily_trips(directed_pings: DataFrame, split: bool) -> DataFrame:
    """Sessionize pings from `apply_across_days`, incrementing `trip` on a route change, direction change or time gap.

    Numbering restarts at 1 each day. A trip that continues from the previous day is numbered 0.
    """
    lag_expr = "coalesce(previous.{0}, day_before.{0})".format
    same_pattern = (
        f"{lag_expr('bus_id')} = bus_id AND {lag_expr('direction')} = direction"
    )
    is_trip_start = f"({same_pattern} AND NOT {gap_exceeds(lag_expr('timestamp'), 'timestamp', TRIP_GAP_SECONDS)}) IS NOT TRUE"
    daily_groups = OrderedGroups(TRACKER_DAY_KEY, TRIP_ORDER, split)
    return daily_groups.with_count(
        directed_pings, "trip", is_trip_start, carried=TRIP_ORDER
    ).drop("previous")


def renumber_trips_across_days(daily_trips: DataFrame) -> DataFrame:
    """Renumber aggregated `assign_daily_trips` output per vehicle, so a trip spanning several days has one number."""
    daily_trips = materialize(daily_trips)
    offsets = (
        daily_trips.groupBy(*TRACKER_DAY_KEY)
        .agg(F.max("trip").alias("begun"))
        .selectExpr(
            *TRACKER_DAY_KEY,
            "sum(begun) OVER (PARTITION BY uniqueid ORDER BY day) - begun AS earlier",
        )
    )
    return (
        daily_trips.join(offsets, TRACKER_DAY_KEY)
        .withColumn("trip", F.expr("earlier + trip"))
        .drop("earlier", "day")
    )


def route_trips(pings: DataFrame) -> DataFrame:
    """Return one row per one-way trip of a vehicle along its route, with duration and mean speed."""
    trip_keys = ["uniqueid", "trip", "bus_id", "direction"]

    def aggregate_daily_trips(df: DataFrame, split: bool) -> DataFrame:
        return (
            assign_daily_trips(with_copies(df, df.columns, merge=split), split)
            .groupBy(*trip_keys, "day")
            .agg(
                F.min("timestamp").alias("first_ping"),
                F.max("timestamp").alias("last_ping"),
                F.sum("copies").alias("pings"),
                F.expr("sum(speed * copies) AS speed_sum"),
                F.expr("sum(if(speed IS NULL, NULL, copies)) AS speeds"),
            )
        )

    directed_pings = pings.filter("direction IS NOT NULL").select(
        *TRACKER_DAY_KEY, *TRIP_ORDER, "speed"
    )
    return (
        renumber_trips_across_days(
            apply_across_days(directed_pings, TRIP_ORDER, aggregate_daily_trips)
        )
        .groupBy(*trip_keys)
        .agg(
            F.min("first_ping").alias("started"),
            F.max("last_ping").alias("ended"),
            F.expr(
                f"{seconds_between('min(first_ping)', 'max(last_ping)')} AS seconds"
            ),
            F.sum("pings").alias("ping_count"),
            F.expr("sum(speed_sum) / sum(speeds) AS speed_mean"),
        )
    )
