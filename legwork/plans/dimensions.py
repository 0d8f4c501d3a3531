"""Queries for the city and route dimensions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.jobs import dimensions, migration
from legwork.operators import batches, history
from legwork.plans.common import (
    TODAY,
    create_staging_area,
    create_warehouse,
    staged_files,
)
from legwork.sources import staged_csv
from legwork.sources.warehouse import Warehouse


def snapshot_cities(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Extract the cities from each portal's latest front page, assign hash ids and stage a CSV snapshot."""
    return dimensions.snapshot_cities(
        Warehouse(spark, data_dir),
        create_staging_area(spark),
        create_warehouse(spark),
        today,
    )


def snapshot_routes(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Extract routes and their types from each known city's menu for yesterday and stage a CSV snapshot."""
    source = Warehouse(spark, data_dir)
    return dimensions.snapshot_routes(
        source,
        create_staging_area(spark),
        create_warehouse(spark),
        today,
        today - timedelta(1),
    )


def refresh_dimensions(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Rebuild the cities and routes tables from the landed pages and return their rows."""
    source = Warehouse(spark, data_dir)
    warehouse = create_warehouse(spark)
    dimensions.refresh_dimensions(
        source, create_staging_area(spark), warehouse, today, today - timedelta(1)
    )
    return dimensions.stored_dimensions(warehouse).drop("snapshot_date")


def rekey_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the city list with the published one and report the effect on each stored route, stop and road."""
    source = Warehouse(spark, data_dir)
    warehouse = create_warehouse(spark)
    migration.import_dimensions(source, warehouse)
    migration.import_network(source, warehouse)
    return dimensions.rekey_cities(source, warehouse)


def load_dimension_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the cities and routes tables with their latest valid snapshots and return their rows."""
    source = Warehouse(spark, data_dir)
    warehouse = create_warehouse(spark)
    migration.import_dimensions(source, warehouse)
    dimensions.load_snapshots(create_staging_area(spark, source), warehouse)
    return dimensions.stored_dimensions(warehouse)


def read_dimension_snapshots(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """Read all staged city and route snapshots, tagging each row with its table name and snapshot date."""
    snapshots = staged_csv.read_snapshots(staged_files(spark, data_dir, staging_dir))
    return snapshots.select(
        "table_name", "snapshot_date", "id", "name", "type", "city_id"
    )


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 route history from the staged snapshots, with a validity period per version."""
    return dimensions.build_route_history(
        create_staging_area(spark, Warehouse(spark, data_dir)), create_warehouse(spark)
    )


def route_days_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per route and day, and join the route's name, type and city as of that day."""
    route_days = (
        Warehouse(spark, data_dir)
        .pings()
        .groupBy("bus_id", "day")
        .agg(F.count("*").alias("ping_count"))
    )
    return history.join_routes_as_of(route_days, route_history(spark, data_dir))


def city_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored route with its city name."""
    source = Warehouse(spark, data_dir)
    return batches.city_routes(source.routes.read(), source.cities.read())
