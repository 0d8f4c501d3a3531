"""Transfers between routes: passenger wait times and how often no connection is available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.times import seconds_between
from legwork.operators.joins import balanced_join, join_next_other_owner_event
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import repartition_across_tasks

MIN_TRANSFER_SECONDS = 60

_PLACE_DAY_KEY = ["city_id", "place", "day"]


def find_connections(
    calls: DataFrame, min_transfer_seconds: int = MIN_TRANSFER_SECONDS
) -> DataFrame:
    """Pair each stored stop call with every other route serving its stop group that day, and compute the `wait`.

    `wait` is the whole seconds from the arrival to that route's first departure at least `min_transfer_seconds`
    later, or null if there is none. The arriving vehicle is excluded, even if it continues on that route.
    """
    departures = calls.selectExpr(
        *_PLACE_DAY_KEY, "bus_id AS to_route", "departure AS time", "uniqueid AS owner"
    )
    routes = materialize(departures.select(*_PLACE_DAY_KEY, "to_route").distinct())
    earliest_departure_expr = (
        f"arrival + INTERVAL {min_transfer_seconds} SECONDS AS time"
    )
    arrivals = calls.selectExpr(
        *_PLACE_DAY_KEY,
        "bus_id AS from_route",
        "arrival",
        earliest_departure_expr,
        "uniqueid AS owner",
    )
    candidates = balanced_join(
        repartition_across_tasks(arrivals, "owner", "time"),
        routes,
        _PLACE_DAY_KEY,
        "from_route != to_route",
    )
    return join_next_other_owner_event(
        candidates, departures, [*_PLACE_DAY_KEY, "to_route"]
    ).selectExpr(
        *_PLACE_DAY_KEY,
        "from_route",
        "to_route",
        "arrival",
        f"{seconds_between('arrival', 'next_time')} AS wait",
    )


def summarise_transfer_waits(
    calls: DataFrame, min_transfer_seconds: int = MIN_TRANSFER_SECONDS
) -> DataFrame:
    """Aggregate arrivals, connections and wait times per stop group and ordered route pair.

    Only days on which both routes serve the stop group are included.
    """
    return (
        find_connections(calls, min_transfer_seconds)
        .groupBy("city_id", F.col("place").alias("group_id"), "from_route", "to_route")
        .agg(
            F.count("*").alias("arrival_count"),
            F.count("wait").alias("connected_count"),
            F.avg("wait").alias("wait_mean"),
            F.median("wait").alias("wait_median"),
        )
    )
