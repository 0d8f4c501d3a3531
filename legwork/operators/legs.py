"""Segment matched pings into tracks and aggregate them into stop-to-stop legs.

A track is a vehicle's pings from just after it leaves a stop through its last ping at the next
stop. A leg is the summary of a track, or of each part of it if the route changes on the way.
Every function that takes `matched` pings is a step for `apply_per_vehicle_day`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.geo import distance
from legwork.functions.times import seconds_between
from legwork.operators.matching import NetworkIndex, match_pings
from legwork.operators.sequences import (
    OrderedGroups,
    weighted_mean_expr,
    apply_per_group,
    with_copies,
)
from legwork.runtime.sizing import Step
from legwork.schemas import LEG_KEY, VEHICLE_DAY_KEY

TRACK_ORDER = ["timestamp", "bus_id", "stop_id"]

_LEAVES_STOP = "previous.stop_id IS NOT NULL AND NOT previous.stop_id <=> stop_id"


def apply_per_vehicle_day(
    pings: DataFrame, index: NetworkIndex, step: Step, all_ties: bool = True
) -> DataFrame:
    """Match raw pings to the network, then apply `step(matched, split)` per vehicle-day.

    With a broadcast index, the pings of a normal-sized vehicle-day are shuffled only once.
    """
    index = index.sized_for(pings)
    return apply_per_group(
        pings,
        ["uniqueid", "day"],
        lambda df, split: step(match_pings(df, index, all_ties=all_ties), split),
    )


def assign_tracks(
    matched: DataFrame, split: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Number the tracks of each vehicle-day from 1, retaining the extra columns listed in `keep`.

    Only leaving a stop starts a new track, regardless of the speed at the stop. Arriving from open
    road, pausing and changing route don't.
    """
    pings = matched.select(*VEHICLE_DAY_KEY, *TRACK_ORDER, *keep)
    vehicle_days = OrderedGroups(VEHICLE_DAY_KEY, TRACK_ORDER, split)
    return vehicle_days.with_count(
        pings, "track", f"previous IS NULL OR {_LEAVES_STOP}", carried=["stop_id"]
    ).drop("previous")


def _assign_weighted_tracks(matched: DataFrame, split: bool, *keep: str) -> DataFrame:
    weighted_pings = with_copies(
        matched, [*VEHICLE_DAY_KEY, *TRACK_ORDER, *keep], merge=split
    )
    return assign_tracks(weighted_pings, split, keep=(*keep, "copies"))


def _aggregate_legs(tracks: DataFrame, split: bool, **measures: str) -> DataFrame:
    measures |= {"timestamp_min": "min(timestamp)", "timestamp_max": "max(timestamp)"}
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in measures.items()]
    legs = tracks.groupBy(*LEG_KEY).agg(*aggregates, F.max("stop_id").alias("id_to"))
    return (
        OrderedGroups(VEHICLE_DAY_KEY, ["track", "bus_id"], split)
        .with_previous(legs, ["id_to"])
        .selectExpr(
            *LEG_KEY,
            *measures,
            "previous.id_to AS id_from",
            "id_to",
            f"{seconds_between('timestamp_min', 'timestamp_max')} AS time_travelled",
        )
    )


def detect(matched: DataFrame, split: bool = False) -> DataFrame:
    """Return one row per leg with its speeds, times, and origin and destination stops.

    `time_travelled` runs from the leg's first ping to its last: it includes the dwell time at the
    destination, and is 0 for a single ping. A day's first leg has no origin, and its last may have
    no destination.
    """
    return of_tracks(speed_tracks(matched, split), split)


def speed_tracks(matched: DataFrame, split: bool = False) -> DataFrame:
    """Return the pings with their `track`, `speed` and `copies`. This is the first step of `detect`."""
    return _assign_weighted_tracks(matched, split, "speed")


def of_tracks(tracks: DataFrame, split: bool = False) -> DataFrame:
    """Aggregate the output of `speed_tracks` into legs. This is the second step of `detect`."""
    return _aggregate_legs(
        tracks,
        split,
        speed_mean=weighted_mean_expr("speed"),
        speed_median="percentile(speed, 0.5, copies)",
    )


def compact_tracks(tracks: DataFrame) -> DataFrame:
    """Reduce the output of `speed_tracks` to fewer pings, preserving the legs and the end of each track.

    Among a track's pings with the same route, stop and speed, the first carries the total weight, and
    the last is kept with zero weight to preserve the end time.
    """
    endpoints_expr = "array(struct(first AS timestamp, total AS copies), struct(last AS timestamp, 0L AS copies))"
    return (
        tracks.groupBy(*LEG_KEY, "stop_id", "speed")
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.sum("copies").alias("total"),
        )
        .selectExpr(
            *LEG_KEY,
            "stop_id",
            "speed",
            f"inline(slice({endpoints_expr}, 1, if(first < last, 2, 1)))",
        )
    )


def measure(matched: DataFrame, split: bool = False) -> DataFrame:
    """Return the legs with `length_metres`, the total ping-to-ping distance over the span of `time_travelled`."""
    tracks = _assign_weighted_tracks(matched, split, "lon", "lat", "x", "y")
    ping_pairs = OrderedGroups(
        LEG_KEY, ["timestamp", "lon", "lat"], split
    ).with_previous(tracks, ["x", "y"])
    length_expr = f"coalesce(sum({distance('previous.x', 'previous.y', 'x', 'y')}), 0)"
    legs = _aggregate_legs(ping_pairs, split, length_metres=length_expr)
    return legs.select(*LEG_KEY, "id_from", "id_to", "time_travelled", "length_metres")


def describe(matched: DataFrame, split: bool = False) -> DataFrame:
    """Return each leg's coordinates as text, its destination's name and its minimum distance to that stop."""
    coords_expr = (
        "concat(CAST(p.lon AS DECIMAL(10, 6)), ' ', CAST(p.lat AS DECIMAL(10, 6)))"
    )
    trace_expr = "sort_array(collect_list(struct(timestamp, lon, lat, copies)))"
    points_expr = f"array_join(flatten(transform({trace_expr}, p -> array_repeat({coords_expr}, int(p.copies)))), ',')"
    return (
        _assign_weighted_tracks(matched, split, "lon", "lat", "stop_name", "dist")
        .groupBy(*LEG_KEY)
        .agg(
            F.sum("copies").alias("point_count"),
            F.expr(points_expr).alias("points"),
            F.max("stop_name").alias("name_to"),
            F.min("dist").alias("dist"),
        )
    )
