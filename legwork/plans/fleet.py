"""Ping and vehicle queries that do not require map data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.jobs import exports, vehicles
from legwork.operators import batches, fleet, pings
from legwork.plans.common import create_staging_area, create_warehouse
from legwork.sources.warehouse import Warehouse


def city_day_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2024, 3, 1),
    cities: list[str] | None = None
) -> DataFrame:
    """Return one day's pings for `cities` (default: the watch list), enriched with city and route details."""
    source = Warehouse(spark, data_dir)
    if cities is None:
        selected_cities = batches.watched(
            source.cities.read(), source.watch_list.read()
        )
    else:
        selected_cities = source.cities.read().filter(F.col("name").isin(cities))
    return pings.join_route_details(
        source.pings([day]), batches.city_routes(source.routes.read(), selected_cities)
    )


def order_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all pings sorted by vehicle and time, and return them with a global row number."""
    exported = exports.export_ordered_pings(
        Warehouse(spark, data_dir), create_warehouse(spark)
    )
    return exported.select("position", *pings.VEHICLE_ORDER)


def route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's one-way trips along its route, with running time and mean speed."""
    return pings.route_trips(Warehouse(spark, data_dir).pings())


def vehicle_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily GPS and odometer distance per vehicle. A large gap indicates lost pings or a faulty device."""
    return pings.compute_daily_mileage(Warehouse(spark, data_dir).pings())


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent vehicles, the time of the peak, and vehicle hours per route and day."""
    return fleet.peak_vehicles(Warehouse(spark, data_dir).pings())


def upsert_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vehicles from the staged pings and return the updated vehicle register."""
    source = Warehouse(spark, data_dir)
    warehouse = create_warehouse(spark)
    vehicles.upsert_vehicles(source, create_staging_area(spark, source), warehouse)
    return fleet.flatten_register(warehouse.vehicles.read())


def service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pings, vehicles, routes and mean speed by city, vehicle type and day, with subtotals and a total."""
    source = Warehouse(spark, data_dir)
    return fleet.service_rollup(source.pings(), source.routes.read())


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's active vehicles per day and per trailing week from stored daily sketches."""
    return fleet.estimate_active_vehicles(
        vehicles.sketch_vehicles(Warehouse(spark, data_dir), create_warehouse(spark))
    )
