"""Route polyline inference from vehicle GPS traces.

A single trip is ordered but too sparse to capture corners; the combined trips are dense but unordered.
The most representative trip therefore provides an initial polyline, which is fitted to the point cloud
of all pings like a principal curve (Hastie and Stuetzle, 1989): project the pings onto the polyline,
then move each short segment to the median of the pings projected onto it.

Pings are first aggregated into weighted grid points. The remaining cost depends on a route's extent
rather than its traffic, so each polyline is fitted within one task and its points are shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions import geo
from legwork.functions.times import gap_exceeds, seconds_between
from legwork.operators import projection
from legwork.operators.matching import cell_size, explode_to_cells
from legwork.operators.pings import (
    TRIP_GAP_SECONDS,
    TRIP_ORDER,
    is_jump,
    renumber_trips_across_days,
    assign_daily_trips,
)
from legwork.operators.sequences import OrderedGroups, apply_across_days
from legwork.runtime.scratch import materialize, materialize_all
from legwork.runtime.sizing import broadcast_if_small, estimate_task_count

LINE_KEY = ["city_id", "bus_id", "direction"]

GRID_CELL_METRES = 10
SEGMENT_METRES = 40
SEARCH_RADII_METRES = (120.0, 60.0)

_TRIP_KEY = [*LINE_KEY, "uniqueid", "trip"]
_LINE_BLOCK_KEY = [*LINE_KEY, "block"]
_COORDINATE_COLUMNS = ("x", "y", "lon", "lat")
_COARSE_CELL_METRES = 300
_RARE_CELL_THRESHOLD = 0.3
_SPIKE_COSINE = 0.2
_LINE_WINDOW = f"PARTITION BY {', '.join(_LINE_BLOCK_KEY)} ORDER BY along"


def sample_trip_points(pings: DataFrame, route_zones: DataFrame) -> DataFrame:
    """Return one row per trip and visited grid cell (`spot`), with a position and the time it was first `seen`.

    Trip ids increase over time for each vehicle. The result is materialized. Only trips that may span
    midnight are merged from their daily parts; all others are complete after the per-day aggregation.
    """
    order_cols = ["timestamp", "x", "y"]
    prev_expr = "coalesce(previous.{0}, if(trip = 0, day_before.{0}, NULL))".format
    step_metres = geo.distance(prev_expr("x"), prev_expr("y"), "x", "y")
    is_gps_jump = is_jump(
        step_metres, seconds_between(prev_expr("timestamp"), "timestamp")
    )
    extent_aggs = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _COORDINATE_COLUMNS
        for agg in ("min", "max")
    ]
    last_ping_time = f"max(timestamp) OVER (PARTITION BY {', '.join(_TRIP_KEY)}, day)"
    ends_before_cutoff = gap_exceeds(
        last_ping_time, "CAST(date_add(day, 1) AS TIMESTAMP_NTZ)", TRIP_GAP_SECONDS
    )
    extent_fields = ", ".join(f"min_{axis}, max_{axis}" for axis in _COORDINATE_COLUMNS)

    def aggregate_by_cell(df: DataFrame, split: bool) -> DataFrame:
        # Project after the shuffle so that only half of the coordinate columns are shuffled.
        trips = projection.project_in_bounds(
            assign_daily_trips(df.drop("x", "y"), split)
        )
        cell_id = F.expr(
            f"if(NOT {is_gps_jump}, {geo.point_to_cell_id('x', 'y', GRID_CELL_METRES)}, NULL) AS spot"
        )
        return (
            OrderedGroups([*_TRIP_KEY, "day"], order_cols, split)
            .with_previous(trips, order_cols)
            .withColumn(
                "complete",
                F.expr("false" if split else f"trip > 0 AND {ends_before_cutoff}"),
            )
            .groupBy(*_TRIP_KEY, "day", "complete", cell_id)
            .agg(F.min("timestamp").alias("seen"), *extent_aggs)
        )

    points = projection.project_in_bounds(
        pings.filter("direction IS NOT NULL").join(route_zones, "bus_id")
    )
    points = points.select(
        *LINE_KEY, "uniqueid", "day", "timestamp", "utm", *_COORDINATE_COLUMNS
    )
    daily_points = materialize(
        apply_across_days(
            points,
            [*TRIP_ORDER, "x", "y"],
            aggregate_by_cell,
            estimate_task_count(pings),
        ).selectExpr(
            *_TRIP_KEY,
            "day",
            "complete",
            "spot",
            "seen",
            *(
                f"(min_{axis} + max_{axis}) / 2 AS {axis}"
                for axis in _COORDINATE_COLUMNS
            ),
            f"if(complete, NULL, struct({extent_fields})) AS extent",
        )
    ).selectExpr("*", "shiftleft(bigint(unix_date(day)), 40) + trip AS part")
    partial_trips = daily_points.filter("NOT complete")
    part_to_trip = renumber_trips_across_days(
        partial_trips.select("uniqueid", "day", "trip", "part").distinct()
    ).selectExpr(
        "uniqueid", "part", "min(part) OVER (PARTITION BY uniqueid, trip) AS trip"
    )
    midpoints = [
        F.expr(f"(min(extent.min_{axis}) + max(extent.max_{axis})) / 2 AS {axis}")
        for axis in _COORDINATE_COLUMNS
    ]
    remapped_points = (
        partial_trips.filter("spot IS NOT NULL")
        .drop("trip")
        .join(part_to_trip, ["uniqueid", "part"])
    )
    merged_trips = materialize(
        remapped_points.groupBy(*_TRIP_KEY, "spot").agg(
            F.min("seen").alias("seen"), *midpoints
        )
    )
    complete_trips = daily_points.filter("complete AND spot IS NOT NULL").withColumn(
        "trip", F.col("part")
    )
    return complete_trips.select(*merged_trips.columns).union(merged_trips)


def _midpoint_columns() -> list[Column]:
    return [
        F.expr(f"(min({axis}) + max({axis})) / 2 AS {axis}")
        for axis in _COORDINATE_COLUMNS
    ]


def _select_representative_trips(trip_points: DataFrame) -> DataFrame:
    """Select the best trip per line, rewarding frequently visited coarse cells and penalizing rare ones."""
    visited_cells = F.expr(
        f"collect_set({geo.point_to_cell_id('x', 'y', _COARSE_CELL_METRES)}) AS districts"
    )
    visits = materialize(trip_points.groupBy(*_TRIP_KEY).agg(visited_cells)).selectExpr(
        *_TRIP_KEY, "explode(districts) AS district"
    )
    score_expr = f"count - floor({_RARE_CELL_THRESHOLD} * max(count) OVER (PARTITION BY {', '.join(LINE_KEY)})) AS worth"
    cell_scores = (
        visits.groupBy(*LINE_KEY, "district")
        .count()
        .selectExpr(*LINE_KEY, "district", score_expr)
    )
    return (
        visits.join(cell_scores, [*LINE_KEY, "district"])
        .groupBy(*_TRIP_KEY)
        .agg(F.sum("worth").alias("worth"))
        .groupBy(*LINE_KEY)
        .agg(F.expr("max(struct(worth, uniqueid, trip)) AS best"))
        .select(*LINE_KEY, "best.uniqueid", "best.trip")
    )


def _with_cumulative_distance(vertices: DataFrame) -> DataFrame:
    """Add the previous vertex (`x1, y1`), the distance from it (`step`) and the cumulative distance (`metres`)."""
    return (
        vertices.selectExpr(
            "*",
            *(
                f"coalesce(lag({axis}) OVER ({_LINE_WINDOW}), {axis}) AS {axis}1"
                for axis in "xy"
            ),
        )
        .selectExpr("*", f"{geo.distance('x1', 'y1', 'x', 'y')} AS step")
        .selectExpr("*", f"sum(step) OVER ({_LINE_WINDOW}) AS metres")
    )


def _remove_spikes(vertices: DataFrame) -> DataFrame:
    """Drop vertices where the polyline turns back sharply and only one trip supports the vertex."""
    prev_deltas = [
        f"lag({axis}) OVER ({_LINE_WINDOW}) - {axis} AS back_{axis}" for axis in "xy"
    ]
    next_deltas = [
        f"lead({axis}) OVER ({_LINE_WINDOW}) - {axis} AS ahead_{axis}" for axis in "xy"
    ]
    cosine = "try_divide(back_x * ahead_x + back_y * ahead_y, hypot(back_x, back_y) * hypot(ahead_x, ahead_y))"
    is_spike = f"support = 1 AND {cosine} > {_SPIKE_COSINE}"
    return (
        vertices.selectExpr("*", *prev_deltas, *next_deltas)
        .filter(f"({is_spike}) IS NOT TRUE")
        .select(*vertices.columns)
    )


def _refit_vertices(
    vertices: DataFrame, point_cloud: DataFrame, radius: float
) -> DataFrame:
    """Fit one vertex per fixed-length segment from the points within `radius`. Distance ties go to the earlier segment."""
    segments = _with_cumulative_distance(vertices).selectExpr(
        *_LINE_BLOCK_KEY, "x1", "y1", "x AS x2", "y AS y2", "step", "metres"
    )
    segment_index = (
        f"floor((metres - step * (1 - {geo.segment_fraction()})) / {SEGMENT_METRES})"
    )
    medians = [
        F.expr(f"percentile({axis}, 0.5, support) AS {axis}")
        for axis in _COORDINATE_COLUMNS
    ]
    return _remove_spikes(
        point_cloud.selectExpr(
            "*", f"{geo.point_to_cell_id('x', 'y', cell_size(radius))} AS cell"
        )
        .join(
            explode_to_cells(segments, radius).hint("shuffle_hash"),
            [*_LINE_BLOCK_KEY, "cell"],
        )
        .selectExpr(
            *point_cloud.columns,
            f"{geo.segment_distance()} AS gap",
            f"{segment_index} AS along",
        )
        .filter(f"gap <= {radius}")
        .groupBy(*point_cloud.columns)
        .agg(F.expr("min_by(along, gap + along * 1e-9) AS along"))
        .groupBy(*_LINE_BLOCK_KEY, "along")
        .agg(F.sum("support").alias("support"), *medians)
    )


def learn_shapes(trip_points: DataFrame) -> DataFrame:
    """Return the polyline vertices per route and direction, numbered by `position`, with cumulative `metres`.

    `support` is the number of observations contributing to a vertex. Reads `trip_points` several times.
    """
    weighted_points = trip_points.groupBy(*LINE_KEY, "spot").agg(
        F.count("*").alias("support"), *_midpoint_columns()
    )
    point_cloud, representative_trips = materialize_all(
        weighted_points, _select_representative_trips(trip_points)
    )
    initial_vertices = trip_points.join(
        broadcast_if_small(representative_trips), _TRIP_KEY, "left_semi"
    )
    n_partitions = estimate_task_count(point_cloud)
    point_cloud, vertices = (
        df.withColumn("block", F.hash(*LINE_KEY)).repartitionById(n_partitions, "block")
        for df in (
            point_cloud,
            initial_vertices.selectExpr(*LINE_KEY, "(seen, spot) AS along", "x", "y"),
        )
    )
    for radius in SEARCH_RADII_METRES:
        vertices = _refit_vertices(vertices, point_cloud, radius)
    return _with_cumulative_distance(vertices).selectExpr(
        *LINE_KEY,
        f"row_number() OVER ({_LINE_WINDOW}) AS position",
        "lon",
        "lat",
        "metres",
        "support",
    )
