"""Route history as a type 2 slowly changing dimension (SCD2), built from dated snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_route_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per route version, collapsing consecutive snapshots in which the route is unchanged.

    `valid_to` is the first snapshot date after the version, or null if it is current. A route with conflicting
    records in a snapshot is treated as absent from it. Each window partition has at most one row per snapshot date.
    """
    routes = snapshots.filter("table_name = 'routes'")
    snapshot_dates = (
        routes.select("table_name", "snapshot_date")
        .distinct()
        .select(
            "snapshot_date",
            F.lead("snapshot_date")
            .over(Window.partitionBy("table_name").orderBy("snapshot_date"))
            .alias("next_date"),
        )
    )
    route_window = Window.partitionBy("id").orderBy("snapshot_date")
    is_unchanged = (
        F.lag(F.struct("next_date", "route"))
        .over(route_window)
        .eqNullSafe(F.struct("snapshot_date", "route"))
    )
    return (
        routes.filter("id IS NOT NULL")
        .selectExpr("id", "snapshot_date", "struct(name, type, city_id) AS route")
        .groupBy("id", "snapshot_date")
        .agg(F.min("route").alias("route"), F.max("route").alias("other"))
        .filter("route = other")
        .join(snapshot_dates, "snapshot_date")
        .withColumn("opens", ~is_unchanged)
        .withColumn("period", F.count_if("opens").over(route_window))
        .groupBy("id", "period", "route")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
        .select("id", "valid_from", "valid_to", "route.*")
    )


def join_routes_as_of(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the `name, type, city_id` and validity period of route `bus_id` as of each row's `day`, or nulls if unmatched."""
    join_condition = F.expr(
        "bus_id = id AND day >= valid_from AND (day >= valid_to) IS NOT TRUE"
    )
    return df.join(history, join_condition, "left").drop("id")
