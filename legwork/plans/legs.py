"""Queries for tracks, stop-to-stop legs and the paths aggregated from them.

Leg reports compute legs from the pings, or read them from the warehouse at `legs_dir` if it is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.jobs import legs as leg_jobs
from legwork.jobs import migration
from legwork.operators import leg_statistics, legs, reachability, routing
from legwork.operators.matching import RADIUS_METRES
from legwork.plans.common import (
    apply_to_matched_pings,
    create_staging_area,
    create_warehouse,
)
from legwork.runtime.scratch import materialize
from legwork.runtime.session import run_concurrently
from legwork.sources.warehouse import Warehouse


def _get_legs(spark: SparkSession, data_dir: str, legs_dir: str | None) -> DataFrame:
    return (
        Warehouse(spark, legs_dir).legs.read()
        if legs_dir
        else apply_to_matched_pings(spark, data_dir, legs.detect)
    )


def _get_paths(spark: SparkSession, data_dir: str, legs_dir: str | None) -> DataFrame:
    return leg_statistics.paths(_get_legs(spark, data_dir, legs_dir))


def detect_legs(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: list[str] | None = None,
    days: list[date] | None = None,
    radius: float = RADIUS_METRES,
) -> DataFrame:
    """Build the legs table: each vehicle's travel time and speed between consecutive stops."""
    warehouse = create_warehouse(spark)
    leg_jobs.detect_legs(Warehouse(spark, data_dir), warehouse, cities, days, radius)
    return warehouse.legs.read()


def detect_legs_from_map_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legs table using stops and roads derived from the map responses in the same run."""
    warehouse = create_warehouse(spark)
    leg_jobs.detect_legs_from_map_responses(Warehouse(spark, data_dir), warehouse)
    return warehouse.legs.read()


def refresh_legs_for_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged pings and return the legs table, with recomputed days flagged as `refreshed`."""
    source = Warehouse(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_concurrently(
        spark,
        lambda: migration.import_telemetry(source, warehouse),
        lambda: leg_jobs.detect_legs(source, warehouse),
    )
    days = leg_jobs.load_and_refresh_legs(
        source, create_staging_area(spark, source), warehouse
    )
    return warehouse.legs.read().withColumn("refreshed", F.col("day").isin(days))


def assign_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each matched ping a track number within its vehicle-day."""
    return apply_to_matched_pings(spark, data_dir, legs.assign_tracks)


def preview_tracks(spark: SparkSession, data_dir: str, *, count: int = 50) -> DataFrame:
    """Return the first tracked pings per city and day, for manual inspection of the track segmentation."""
    return leg_statistics.first_tracked_pings(assign_tracks(spark, data_dir), count)


def track_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's positions, destination stop name and minimum distance to that stop."""
    return apply_to_matched_pings(spark, data_dir, legs.describe)


def leg_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance driven within each leg."""
    return apply_to_matched_pings(spark, data_dir, legs.measure)


def aggregate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the paths table: leg count, travel time and length for each directed pair of stops."""
    return leg_jobs.build_paths(Warehouse(spark, data_dir), create_warehouse(spark))


def duration_histogram(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Bucket leg durations under 400 seconds into ten equal-width bins, per city and day."""
    return leg_statistics.duration_histogram(_get_legs(spark, data_dir, legs_dir))


def duration_shares(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Compute the relative frequency of each leg duration, per city and day."""
    return leg_statistics.duration_shares(_get_legs(spark, data_dir, legs_dir))


def duration_summary(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Summarise legs per city and day: count, 98th percentile duration, and shares of empty and open legs."""
    return leg_statistics.duration_summary(_get_legs(spark, data_dir, legs_dir))


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Estimate each city's median, 90th and 98th percentile leg duration using a sketch."""
    return leg_statistics.approximate_duration_quantiles(
        _get_legs(spark, data_dir, legs_dir)
    )


def approx_busiest_paths(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Find the paths that account for at least one percent of their city's legs, using a sketch."""
    return leg_statistics.approximate_busiest_paths(
        _get_legs(spark, data_dir, legs_dir)
    )


def path_times_by_hour(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Compute each path's travel time by hour for weekdays and weekends, to show rush-hour delay."""
    return leg_statistics.path_times_by_hour(_get_legs(spark, data_dir, legs_dir))


def slow_legs(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Find outlier legs that took much longer than is typical for their pair of stops."""
    return leg_statistics.slow_legs(
        materialize(
            _get_legs(spark, data_dir, legs_dir).drop("speed_mean", "speed_median")
        )
    )


def fastest_times_from_hub(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Compute the shortest observed travel time from each city's busiest stop to every reachable stop."""
    return reachability.fastest_times_from_hub(
        materialize(_get_paths(spark, data_dir, legs_dir))
    )


def stop_importance(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Compute each stop's PageRank over the observed vehicle flow in its city."""
    return reachability.compute_stop_importance(_get_paths(spark, data_dir, legs_dir))


def road_distances_between_stops(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Compute the shortest road distance for each observed stop-to-stop path."""
    source = Warehouse(spark, data_dir)
    graph = routing.build_road_graph(
        leg_jobs.drivable_segments(source), source.stops.read()
    )
    return routing.compute_road_distances(
        _get_paths(spark, data_dir, legs_dir), source.stops.read(), graph
    )
