"""Queries that project pings and match them to stops and roads."""

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs.legs import drivable_segments, load_network_index
from legwork.operators import (
    connectivity,
    map_matching,
    matching,
    passages,
    projection,
    routing,
    traffic,
    trajectories,
)
from legwork.operators.matching import RADIUS_METRES, STOPPING_SPEED, NetworkIndex
from legwork.operators.sequences import apply_per_group
from legwork.plans.common import route_zones
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import (
    MAX_TRACE_POINTS,
    repartition_if_small,
    estimate_task_count,
)
from legwork.sources.warehouse import Warehouse

_CLIPPED_COLUMNS = [
    "city_id",
    "uniqueid",
    "timestamp",
    "bus_id",
    "speed",
    "direction",
    "lon",
    "lat",
]


def _load_pings_and_index(
    source: Warehouse, radius: float = RADIUS_METRES
) -> tuple[DataFrame, NetworkIndex]:
    pings = source.pings()
    return repartition_if_small(pings, "uniqueid", "day"), load_network_index(
        source, radius
    ).sized_for(pings)


def _load_pings_with_zone(source: Warehouse) -> DataFrame:
    return source.pings().join(route_zones(source), "bus_id")


def project_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project pings to their city's UTM zone, in metres. Only cities with stops are included."""
    projected = projection.project(_load_pings_with_zone(Warehouse(spark, data_dir)))
    return projected.select(
        "city_id", "utm", "uniqueid", "timestamp", "bus_id", "lon", "lat", "x", "y"
    )


def ping_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ping counts, vehicle counts and speeds per 250-metre grid cell."""
    return traffic.build_density_grid(
        projection.project_in_bounds(_load_pings_with_zone(Warehouse(spark, data_dir)))
    )


def clip_telemetry(
    spark: SparkSession, data_dir: str, *, radius: float = RADIUS_METRES
) -> DataFrame:
    """Filter pings to those within `radius` of their city's stops or drivable roads."""
    pings, index = _load_pings_and_index(Warehouse(spark, data_dir), radius)
    return matching.clip_to_network(index.locate(pings), index).select(
        *_CLIPPED_COLUMNS
    )


def nearest_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = RADIUS_METRES,
    stopping_speed: int = STOPPING_SPEED
) -> DataFrame:
    """Match on-network pings to their nearest stop and flag those slow enough to count as stopping."""
    pings, index = _load_pings_and_index(Warehouse(spark, data_dir), radius)
    matched = matching.match_pings(pings, index, stopping_speed)
    return matched.select(*_CLIPPED_COLUMNS, "stop_id", "stop_name", "dist", "is_stop")


def network_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network and stop match rates per route and day. Low rates suggest a faulty map or tracker."""
    source = Warehouse(spark, data_dir)
    pings, index = _load_pings_and_index(source)
    return traffic.compute_match_rates(
        source.pings(),
        matching.match_pings(pings, index, all_ties=False),
        source.routes.read(),
    )


def off_network_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of pings removed by network clipping: detours, depot stays and unmapped roads."""
    source = Warehouse(spark, data_dir)
    return traffic.off_network_episodes(source.pings(), load_network_index(source))


def road_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume and speeds per drivable road, matching each ping to its nearest road."""
    pings, index = _load_pings_and_index(Warehouse(spark, data_dir))
    points = index.locate(pings).select("city_id", "utm", "x", "y", "bus_id", "speed")
    return traffic.road_speeds(matching.with_nearest_road(points, index))


def unmapped_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where vehicles are often stationary far from any stop: missing stops, termini and traffic lights."""
    pings, index = _load_pings_and_index(Warehouse(spark, data_dir))
    return connectivity.unmapped_halts(
        matching.match_pings(pings.filter("speed = 0"), index)
    )


def simplify_trajectories(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = trajectories.TOLERANCE_METRES
) -> DataFrame:
    """Simplify each vehicle's daily trajectory to within `tolerance` metres and return the retained points."""
    source = Warehouse(spark, data_dir)
    pings = source.pings()
    index = load_network_index(source).sized_for(pings)
    num_tasks = estimate_task_count(pings)

    def clip_and_simplify(df: DataFrame, split: bool) -> DataFrame:
        return trajectories.simplify(
            matching.clip_to_network(index.locate(df), index),
            split,
            tolerance,
            num_tasks,
        )

    return apply_per_group(
        pings, ["uniqueid", "day"], clip_and_simplify, MAX_TRACE_POINTS
    )


def stop_passages(
    spark: SparkSession, data_dir: str, *, radius: float = RADIUS_METRES
) -> DataFrame:
    """Detect when each vehicle passed each stop, even between pings, and whether a ping was recorded there."""
    source = Warehouse(spark, data_dir)
    pings = source.pings()
    stops = materialize(projection.project_stop_points(source.stops.read()))
    index = load_network_index(source, radius).sized_for(pings)
    num_tasks = estimate_task_count(pings)

    def detect_passages(df: DataFrame, split: bool) -> DataFrame:
        return passages.detect_stop_passages(
            matching.clip_to_network(index.locate(df), index),
            stops,
            split,
            radius,
            num_tasks,
        )

    return apply_per_group(pings, ["uniqueid", "day"], detect_passages)


def match_pings_to_road_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    max_silence: int = map_matching.MAX_GAP_SECONDS
) -> DataFrame:
    """Map-match each vehicle's pings to the most likely connected road paths, with one row per segment."""
    source = Warehouse(spark, data_dir)
    graph = routing.build_road_graph(drivable_segments(source), source.stops.read())
    return map_matching.match_road_paths(
        source.pings(), load_network_index(source), graph, max_silence
    )
