"""Export pings, and the timetable derived from them, for downstream consumers."""

from datetime import date

from pyspark.sql import DataFrame

from legwork.jobs.legs import load_network_index
from legwork.operators import constraints, legs, pings, timetable, visits
from legwork.runtime.scratch import materialize
from legwork.runtime.session import run_concurrently
from legwork.sources.timetable_feed import FOREIGN_KEYS, TimetableFeed
from legwork.sources.warehouse import Warehouse, with_day


def export_clean_pings(
    source: Warehouse, warehouse: Warehouse, days: list[date] | None = None
) -> DataFrame:
    """Write pings deduplicated by vehicle and timestamp for `days` (default: all), and return the full table."""
    deduplicated_df = with_day(pings.deduplicate(source.pings(days)))
    table = warehouse.table("clean_pings", deduplicated_df.schema, by_day=True)
    table.replace_days(deduplicated_df)
    return table.read()


def export_ordered_pings(source: Warehouse, warehouse: Warehouse) -> DataFrame:
    """Write all pings sorted by vehicle and time, and return them with their `position` in that order."""
    return pings.with_file_position(
        warehouse.save(
            "ordered_pings", pings.sort_by_vehicle_and_time(source.pings().drop("day"))
        )
    )


def check_timetable(feed: TimetableFeed) -> None:
    """Fail if the feed has dangling foreign keys or duplicate ids for stops, routes, service days or trips."""
    violations = {}
    for column, (child_table, parent_table) in FOREIGN_KEYS.items():
        parent_keys_df = feed.read(parent_table).select(column)
        violations[f"unknown {column} in {child_table}"] = constraints.dangling(
            feed.read(child_table).select(column), parent_keys_df
        )
        violations[f"repeated {column} in {parent_table}"] = constraints.repeated(
            parent_keys_df
        )
    constraints.require_none(violations)


def export_timetable(
    source: Warehouse, feed: TimetableFeed, days: list[date] | None = None
) -> None:
    """Export the observed service on `days` (default: all) as a timetable feed, then validate the feed."""
    pings_df = source.pings(days)
    stop_visits_df, trips_df = run_concurrently(
        source.spark,
        lambda: materialize(
            legs.apply_per_vehicle_day(
                pings_df, load_network_index(source), visits.stop_visits, all_ties=False
            )
        ),
        lambda: materialize(pings.route_trips(pings_df)),
    )
    feed.write(
        materialize(timetable.stop_times(stop_visits_df, trips_df)),
        source.stops.read(),
        source.routes.read(),
    )
    check_timetable(feed)
