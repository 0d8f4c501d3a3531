"""Fleet summaries that are updated incrementally, without rescanning historical pings."""

from datetime import date

from pyspark.sql import DataFrame

from legwork.operators import fleet
from legwork.runtime.scratch import materialize
from legwork.sources import staged_csv
from legwork.sources.staging import StagingArea
from legwork.sources.warehouse import Warehouse


def build_register(source: Warehouse, warehouse: Warehouse) -> None:
    """Rebuild the vehicle register from all loaded pings."""
    warehouse.vehicles.overwrite(
        fleet.merge_register(fleet.to_register_rows(source.pings(), is_new=False))
    )


def upsert_vehicles(
    source: Warehouse, staging: StagingArea, warehouse: Warehouse
) -> None:
    """Upsert vehicles from valid staged pings. Loaded pings are read only if the register is missing or incomplete."""
    if not warehouse.vehicles.is_complete():
        build_register(source, warehouse)
    updates_df = fleet.to_register_rows(
        staged_csv.read_pings(staging.files()).filter("valid"), is_new=True
    )
    warehouse.vehicles.overwrite(
        materialize(
            fleet.merge_register(warehouse.vehicles.read().unionByName(updates_df))
        )
    )


def sketch_vehicles(
    source: Warehouse, warehouse: Warehouse, days: list[date] | None = None
) -> DataFrame:
    """Write daily vehicle sketches per city for `days` (default: all), and return all stored sketches."""
    sketches_df = fleet.build_daily_sketches(source.pings(days), source.routes.read())
    table = warehouse.table("vehicle_sketches", sketches_df.schema, by_day=True)
    table.replace_days(sketches_df)
    return table.read()
