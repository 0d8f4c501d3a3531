"""Data quality checks for staged files and loaded pings."""

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs import exports
from legwork.operators import batches, constraints, fleet, pings
from legwork.plans.common import create_warehouse, staged_files
from legwork.sources import staged_csv
from legwork.sources.warehouse import Warehouse


def check_unique_keys(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """Find duplicate city ids, city names and route ids within each staged snapshot."""
    return constraints.repeated_keys(
        staged_csv.read_snapshots(staged_files(spark, data_dir, staging_dir))
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """Find staged routes whose city is missing from the city snapshot in effect on their date."""
    return constraints.routes_without_city(
        staged_csv.read_snapshots(staged_files(spark, data_dir, staging_dir))
    )


def check_columns(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """Count the records in each staged file that violate not-null, type or length constraints."""
    files = staged_files(spark, data_dir, staging_dir)
    ping_violations = staged_csv.read_pings(files).select("file_path", "faults")
    snapshot_violations = staged_csv.read_snapshots(files).select("file_path", "faults")
    return constraints.column_violations(
        ping_violations.union(snapshot_violations), ["file_path"]
    )


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether pings are missing, late or on time for every watched route and loaded day."""
    source = Warehouse(spark, data_dir)
    cities = batches.watched(source.cities.read(), source.watch_list.read())
    return batches.load_coverage(
        source.pings(), batches.city_routes(source.routes.read(), cities)
    )


def orphan_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route ids that have pings but no route record, and so are excluded from every per-city analysis."""
    source = Warehouse(spark, data_dir)
    return batches.orphan_routes(source.pings(), source.routes.read())


def deduplicate_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pings by vehicle and timestamp, reporting the number of copies and whether they conflict."""
    deduplicated = exports.export_clean_pings(
        Warehouse(spark, data_dir), create_warehouse(spark)
    )
    return deduplicated.select(
        *pings.VEHICLE_ORDER, "speed", "upload_date", "copies", "conflicting"
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect GPS errors where a vehicle's consecutive positions are implausibly far apart."""
    return pings.position_jumps(Warehouse(spark, data_dir).pings())


def shared_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracker ids used by several vehicles on the same day, which produce legs that mix those vehicles."""
    source = Warehouse(spark, data_dir)
    return fleet.shared_trackers(source.pings(), source.routes.read())
