"""Shared inputs and defaults for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs.legs import load_network_index
from legwork.operators import legs, projection
from legwork.runtime.scratch import new_scratch_path
from legwork.runtime.sizing import Step, broadcast_if_small_input, repartition_if_small
from legwork.sources.staging import StagingArea
from legwork.sources.warehouse import Warehouse

# Default as-of date for the queries.
TODAY = date(2024, 3, 7)


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_staging_area(
    spark: SparkSession, source: Warehouse | None = None
) -> StagingArea:
    """Create an empty staging area, backed by the staged file archive of `source` if given."""
    return StagingArea(
        spark,
        new_scratch_path(spark, "staging"),
        source.staged_archive.read() if source else None,
    )


def staged_files(
    spark: SparkSession, data_dir: str, staging_dir: str | None
) -> DataFrame:
    """Read the files in `staging_dir` if given, otherwise those stored in the `staged_files` table."""
    if staging_dir:
        return StagingArea(spark, staging_dir).files()
    return repartition_if_small(
        Warehouse(spark, data_dir).staged_files.read(), "file_path"
    )


def route_zones(source: Warehouse) -> DataFrame:
    return broadcast_if_small_input(
        projection.route_zones(source.routes.read(), source.stops.read())
    )


def apply_to_matched_pings(
    spark: SparkSession, data_dir: str, step: Step, all_ties: bool = True
) -> DataFrame:
    """Match all stored pings to the stored network, and run `step` on them."""
    source = Warehouse(spark, data_dir)
    return legs.apply_per_vehicle_day(
        source.pings(), load_network_index(source), step, all_ties
    )
