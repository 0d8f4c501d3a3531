"""Queries for service at stops: visits, headways, stop sequences, transfers, journeys and the timetable."""

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs import exports
from legwork.operators import (
    connectivity,
    coverage,
    journeys,
    pings,
    reachability,
    roads,
    timetable,
    transfers,
    visits,
)
from legwork.operators.sequences import apply_per_group
from legwork.operators.transfers import MIN_TRANSFER_SECONDS
from legwork.plans.common import apply_to_matched_pings
from legwork.runtime.scratch import materialize, new_scratch_path
from legwork.runtime.session import run_concurrently
from legwork.schemas import VEHICLE_DAY_KEY
from legwork.sources.timetable_feed import TimetableFeed
from legwork.sources.warehouse import Warehouse


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's stop visits with arrival, departure and dwell time."""
    return apply_to_matched_pings(spark, data_dir, visits.stop_visits, all_ties=False)


def _get_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.compute_headways(materialize(stop_visits(spark, data_dir)))


def _get_served_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(visits.get_served_stops(stop_visits(spark, data_dir)))


def _get_visits_and_places(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: materialize(stop_visits(spark, data_dir)),
        lambda: materialize(
            connectivity.cluster_stops(Warehouse(spark, data_dir).stops.read())
        ),
    )


def _get_stop_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    all_visits, places = _get_visits_and_places(spark, data_dir)
    return materialize(visits.with_place(all_visits.filter("halted"), places))


def stop_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the service at each stop, including stops with no visits."""
    return visits.summarise_stop_service(
        stop_visits(spark, data_dir), Warehouse(spark, data_dir).stops.read()
    )


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise headways and expected passenger wait time per route and stop."""
    return visits.summarise_headways(_get_headways(spark, data_dir))


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect arrivals whose headway is much shorter than is typical at that stop."""
    return visits.detect_bunching(_get_headways(spark, data_dir))


def route_stop_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the stop sequence for each route and direction from vehicle movements."""
    return visits.route_stop_sequences(
        apply_to_matched_pings(spark, data_dir, visits.stop_offsets, all_ties=False)
    )


def route_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of routes that share stops, indicating transfer options or duplicated service."""
    return visits.find_route_overlaps(_get_served_stops(spark, data_dir))


def fewest_rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides to each served stop from its city's best-connected stop."""
    return reachability.fewest_rides_from_hub(_get_served_stops(spark, data_dir))


def reachable_within_hour(
    spark: SparkSession, data_dir: str, *, change_seconds: int = MIN_TRANSFER_SECONDS
) -> DataFrame:
    """Find the places reachable within an hour on observed trips, departing from each place every hour on the hour."""
    return journeys.find_reachable_places(
        _get_stop_calls(spark, data_dir), change_seconds=change_seconds
    )


def transfer_waits(
    spark: SparkSession, data_dir: str, *, change_seconds: int = MIN_TRANSFER_SECONDS
) -> DataFrame:
    """Summarise transfer wait times between routes at each place, and how often there is no connection."""
    return transfers.summarise_transfer_waits(
        _get_stop_calls(spark, data_dir), change_seconds
    )


def street_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    walking_metres: float = coverage.WALKING_METRES
) -> DataFrame:
    """Compute each residential street's distance to a served stop and the number of routes within walking distance."""
    source = Warehouse(spark, data_dir)
    segments = roads.segments_from_wkt(source.roads.read())
    served_stops = _get_served_stops(spark, data_dir)
    return coverage.compute_street_coverage(
        segments, source.stops.read(), served_stops, walking_metres
    )


def export_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observed service as a timetable feed and read back its stop times."""
    feed = TimetableFeed(spark, new_scratch_path(spark, "timetable"))
    exports.export_timetable(Warehouse(spark, data_dir), feed)
    return feed.stop_times()


def trip_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip with its route's stop pattern to find late starts, short turns, skipped stops and detours."""
    (all_visits, places), trips = run_concurrently(
        spark,
        lambda: _get_visits_and_places(spark, data_dir),
        lambda: materialize(pings.route_trips(Warehouse(spark, data_dir).pings())),
    )
    route_stops = visits.route_stop_sequences(
        apply_per_group(all_visits, VEHICLE_DAY_KEY, visits.offsets_of_visits)
    )
    stop_patterns = timetable.build_stop_patterns(
        visits.with_place(route_stops, places)
    )
    return timetable.compute_trip_completion(
        visits.with_place(all_visits, places), trips, stop_patterns
    )
