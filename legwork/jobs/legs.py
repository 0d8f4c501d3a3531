"""Jobs that populate the legs table and keep it in sync with the pings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.jobs import ingest, network
from legwork.models.leg_times import LegTimeModel
from legwork.operators import leg_statistics, legs, roads
from legwork.operators.matching import RADIUS_METRES, NetworkIndex
from legwork.runtime.scratch import materialize
from legwork.runtime.session import run_concurrently
from legwork.runtime.sizing import repartition_if_small
from legwork.sources.staging import StagingArea
from legwork.sources.warehouse import Warehouse


def drivable_segments(source: Warehouse) -> DataFrame:
    return roads.segments_from_wkt(
        repartition_if_small(
            roads.filter_drivable(source.roads.read()), *roads.ROAD_KEY
        )
    )


def load_network_index(
    source: Warehouse, radius: float = RADIUS_METRES
) -> NetworkIndex:
    """Build a spatial index of the stored stops and drivable roads."""
    return NetworkIndex.build(
        source.routes.read(), source.stops.read(), drivable_segments(source), radius
    )


def detect_legs(
    source: Warehouse,
    warehouse: Warehouse,
    cities: list[str] | None = None,
    days: list[date] | None = None,
    radius: float = RADIUS_METRES,
) -> None:
    """Compute legs for the given cities and days (default: all), preserving all other stored legs."""
    table = warehouse.legs
    stops_df = source.stops.read()
    if cities is not None:
        city_ids_df = (
            source.cities.read()
            .filter(F.col("name").isin(cities))
            .selectExpr("id AS city_id")
        )
        stops_df = stops_df.join(city_ids_df, "city_id", "left_semi")
    index = NetworkIndex.build(
        source.routes.read(), stops_df, drivable_segments(source), radius
    )
    legs_df = legs.apply_per_vehicle_day(source.pings(days), index, legs.detect)
    if not table.exists() or (cities is None and days is None):
        table.overwrite(legs_df)
        return
    if cities is not None:
        legs_df = legs_df.unionByName(
            table.read(days).join(city_ids_df, "city_id", "left_anti")
        )
    table.rewrite_days(
        table.stored_days() if days is None else days, materialize(legs_df)
    )


def detect_legs_from_map_responses(
    source: Warehouse, warehouse: Warehouse, radius: float = RADIUS_METRES
) -> None:
    """Build stops and roads from the raw map responses, then compute all legs on that network."""
    stops_df, segments_df = run_concurrently(
        source.spark,
        lambda: network.build_stops(source, warehouse),
        lambda: network.build_roads(source, warehouse),
    )
    index = NetworkIndex.build(source.routes.read(), stops_df, segments_df, radius)
    warehouse.legs.overwrite(
        legs.apply_per_vehicle_day(source.pings(), index, legs.detect)
    )


def load_and_refresh_legs(
    source: Warehouse, staging: StagingArea, warehouse: Warehouse
) -> list[date]:
    """Load the staged pings, recompute legs for the loaded days only, and return those days."""
    days = ingest.load_staged(staging, warehouse)
    if days:
        legs_df = legs.apply_per_vehicle_day(
            warehouse.pings(days), load_network_index(source), legs.detect
        )
        warehouse.legs.rewrite_days(days, materialize(legs_df))
    return days


def build_paths(
    source: Warehouse, warehouse: Warehouse, days: list[date] | None = None
) -> DataFrame:
    """Write the leg count, travel time and length for each stop pair over `days` (default: all)."""
    measured_legs_df = legs.apply_per_vehicle_day(
        source.pings(days), load_network_index(source), legs.measure
    )
    return warehouse.save("paths", leg_statistics.paths(measured_legs_df))


def train_leg_times(
    source: Warehouse, warehouse: Warehouse, days: list[date] | None = None
) -> None:
    """Train a travel-time model on the stored legs for `days` (default: all) and save it to the warehouse."""
    training_df = warehouse.legs.read(days).filter(leg_statistics.BOTH_STOPS_KNOWN)
    LegTimeModel.fit(training_df, source.stops.read()).save(warehouse)
