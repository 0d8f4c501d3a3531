"""Ping aggregates by road and grid cell, network match rates, and off-network episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.times import seconds_between
from legwork.operators.matching import STOPPING_SPEED, NetworkIndex, clip_to_network
from legwork.operators.sequences import (
    OrderedGroups,
    weighted_mean_expr,
    apply_per_group,
    with_copies,
)
from legwork.schemas import VEHICLE_DAY_KEY


def build_density_grid(points: DataFrame, cell_metres: int = 250) -> DataFrame:
    """Compute ping, vehicle and slow-ping counts and mean speed per city and grid cell."""
    return points.groupBy(
        "city_id",
        *(F.expr(f"floor({axis} / {cell_metres}) AS cell_{axis}") for axis in "xy"),
    ).agg(
        F.count("*").alias("ping_count"),
        F.count_distinct("uniqueid").alias("vehicle_count"),
        F.expr(f"count_if(speed <= {STOPPING_SPEED}) AS slow_count"),
        F.avg("speed").alias("speed_mean"),
    )


def road_speeds(snapped_pings: DataFrame) -> DataFrame:
    """Compute traffic counts and speed statistics per road from pings that have a `road_id`."""
    return (
        with_copies(
            snapped_pings, ["city_id", "road_id", "bus_id", "speed"], merge=True
        )
        .groupBy("city_id", "road_id")
        .agg(
            F.sum("copies").alias("ping_count"),
            F.count_distinct("bus_id").alias("route_count"),
            F.expr(weighted_mean_expr("speed")).alias("speed_mean"),
            F.expr("percentile(speed, 0.5, copies) AS speed_median"),
        )
    )


def compute_match_rates(
    pings: DataFrame, matched: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count the pings that are on the network, near a stop, and stopped there, per known route and day.

    `matched` must be derived from `pings`, with each ping matched to at most one stop.
    """
    route_day_key = ["bus_id", "day"]
    match_counts = matched.groupBy(*route_day_key).agg(
        F.count("*").alias("on_network"),
        F.count("stop_id").alias("near_stop"),
        F.count_if("is_stop").alias("stopping"),
    )
    count_columns = ["on_network", "near_stop", "stopping"]
    return (
        pings.groupBy(*route_day_key)
        .agg(F.count("*").alias("ping_count"))
        .join(match_counts, route_day_key, "left")
        .fillna(0, count_columns)
        .join(routes.selectExpr("id AS bus_id", "city_id"), "bus_id")
        .selectExpr(
            "city_id",
            *route_day_key,
            "ping_count",
            *count_columns,
            "on_network / ping_count AS on_network_share",
        )
    )


def off_network_episodes(
    pings: DataFrame, index: NetworkIndex, min_timestamps: int = 3
) -> DataFrame:
    """Find runs of consecutive timestamps in each vehicle-day that have no ping on the network."""
    index = index.sized_for(pings)
    timestamp_key = [*VEHICLE_DAY_KEY, "timestamp"]

    def find_episodes(df: DataFrame, split: bool) -> DataFrame:
        vehicle_days = OrderedGroups(VEHICLE_DAY_KEY, ["timestamp"], split)
        reported = df.join(index.route_zones, "bus_id").selectExpr(
            *timestamp_key, "false AS kept"
        )
        on_network = clip_to_network(index.locate(df), index).selectExpr(
            *timestamp_key, "true AS kept"
        )
        timestamps = (
            reported.union(on_network)
            .groupBy(*timestamp_key)
            .agg(F.bool_or("kept").alias("kept"))
        )
        return (
            vehicle_days.with_count(timestamps, "kept_so_far", "kept")
            .filter("NOT kept")
            .groupBy(*VEHICLE_DAY_KEY, "kept_so_far")
            .agg(
                F.min("timestamp").alias("started"),
                F.max("timestamp").alias("ended"),
                F.count("*").alias("instants"),
            )
            .filter(f"instants >= {min_timestamps}")
            .selectExpr(
                "* EXCEPT (kept_so_far)",
                f"{seconds_between('started', 'ended')} AS seconds",
            )
        )

    return apply_per_group(pings, ["uniqueid", "day"], find_episodes)
