"""Transit coverage: distances from residential streets to the stops that vehicles actually serve.

A grid join finds all stops within walking distance, which resolves most streets. The rest use a
nearest-neighbour search on a hierarchical grid index, pruning cells that cannot contain the nearest stop.
Regardless of distance, each street is compared with a few cells per level rather than every stop in its city.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions import geo
from legwork.operators import projection
from legwork.operators.joins import balanced_join
from legwork.operators.matching import TIE_METRES, join_nearby_stops
from legwork.runtime.scratch import materialize, materialize_all
from legwork.runtime.sizing import repartition_across_tasks

WALKING_METRES = 400.0

# Substrings of the `highway` road class that identify a residential street.
_RESIDENTIAL_PATTERN = "residential|living_street"
_STREET_KEY = ["city_id", "road_id"]
_STOP_KEY = ["city_id", "stop_id"]
_FINEST_CELL_METRES = 200
_CELLS_PER_SIDE = 4


def _build_stop_tree(stops: DataFrame) -> tuple[DataFrame, int]:
    """Build a hierarchical grid index of each city's stops and return its nodes and top `level`.

    A level 0 `node` is a stop. A higher-level node is a cell whose stops are all within `reach` of `x, y`.
    Top-level nodes have `parent` 0.
    """
    extents = stops.groupBy("city_id").agg(
        F.expr("greatest(max(x) - min(x), max(y) - min(y)) AS extent")
    )
    max_extent = extents.agg(F.max("extent")).first()[0] or 0
    top_level = math.ceil(
        math.log(max(max_extent / _FINEST_CELL_METRES, 1), _CELLS_PER_SIDE)
    )

    def cell_id_expr(level: str) -> str:
        cell_size = f"pow({_CELLS_PER_SIDE}, {level} - 1)"
        return geo.point_to_cell_id(
            f"floor(x / {_FINEST_CELL_METRES})",
            f"floor(y / {_FINEST_CELL_METRES})",
            cell_size,
        )

    nodes = (
        stops.selectExpr("*", f"explode(sequence(0, {top_level})) AS level")
        .groupBy(
            "city_id",
            "level",
            F.expr(f"if(level = 0, stop_id, {cell_id_expr('level')}) AS node"),
            F.expr(
                f"if(level = {top_level}, 0, {cell_id_expr('level + 1')}) AS parent"
            ),
        )
        .agg(
            *(F.expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in "xy"),
            F.expr(
                f"{geo.distance('min(x)', 'min(y)', 'max(x)', 'max(y)')} / 2 + level * {TIE_METRES}D AS reach"
            ),
        )
    )
    return materialize(nodes), top_level


def find_nearest_stops_unbounded(segments: DataFrame, stops: DataFrame) -> DataFrame:
    """Return `city_id, road_id, stop_id, metres` for each road's nearest stops, with ties and possible duplicates.

    `segments` must be projected, and `stops` must be a materialized table of `city_id, stop_id, x, y`.
    """
    tree, top_level = _build_stop_tree(stops)
    segment_frames = repartition_across_tasks(
        segments.selectExpr(*_STREET_KEY, *geo.segment_frame()), *_STREET_KEY
    )
    candidates = segment_frames.withColumn("node", F.lit(0).cast("long"))
    for level in range(top_level, -1, -1):
        parents = candidates.selectExpr(*segment_frames.columns, "node AS parent")
        candidates = (
            balanced_join(
                parents, tree.filter(F.col("level") == level), ["city_id", "parent"]
            )
            .withColumn("metres", F.expr(geo.segment_distance()))
            .withColumn(
                "at_most",
                F.min(F.col("metres") + F.col("reach")).over(
                    Window.partitionBy(*_STREET_KEY)
                ),
            )
            .filter(f"metres - reach <= at_most + {TIE_METRES}D")
        )
    return candidates.selectExpr(*_STREET_KEY, "node AS stop_id", "metres")


def compute_street_coverage(
    segments: DataFrame,
    stops: DataFrame,
    route_stops: DataFrame,
    walking_metres: float = WALKING_METRES,
) -> DataFrame:
    """Return each residential street's nearest served stop, at any distance, and route count within `walking_metres`.

    `segments` and `stops` are in degrees, and `route_stops` is a materialized table of `city_id, bus_id, stop_id`.
    Distances within a millimetre of the minimum are ties, broken by the lowest stop id. Cities without service
    produce no rows. A street entirely outside its projection zone's valid range gets a null stop.
    """
    served_stops, zones = materialize_all(
        projection.project_stop_points(stops).join(
            route_stops.select(*_STOP_KEY).distinct(), _STOP_KEY
        ),
        projection.compute_city_zones(stops).join(
            route_stops.select("city_id").distinct(), "city_id"
        ),
    )
    streets = segments.filter(F.col("highway").rlike(_RESIDENTIAL_PATTERN)).selectExpr(
        "city_id", "id AS road_id", "lon1", "lat1", "lon2", "lat2"
    )
    projected = projection.project(
        balanced_join(streets, zones, ["city_id"]), ends=("1", "2")
    )
    streets = materialize(projected.select(*_STREET_KEY, "x1", "y1", "x2", "y2"))
    lines = streets.dropna()

    # Pad the search radius to include stops that tie with one at exactly the walking distance.
    nearby = join_nearby_stops(lines, served_stops, walking_metres + 2 * TIE_METRES)
    nearby = materialize(
        nearby.groupBy(*_STREET_KEY, "stop_id").agg(F.min("metres").alias("metres"))
    )
    walkable = nearby.filter(F.col("metres") <= walking_metres)
    candidates = nearby.unionByName(
        find_nearest_stops_unbounded(
            lines.join(walkable, _STREET_KEY, "left_anti"), served_stops
        )
    )
    nearest = (
        candidates.withColumn(
            "least", F.min("metres").over(Window.partitionBy(*_STREET_KEY))
        )
        .filter(f"metres <= least + {TIE_METRES}D")
        .groupBy(*_STREET_KEY)
        .agg(F.min("stop_id").alias("stop_id"), F.min("metres").alias("metres"))
    )
    walkable_routes = balanced_join(walkable, route_stops, _STOP_KEY)
    route_counts = walkable_routes.groupBy(*_STREET_KEY).agg(
        F.count_distinct("bus_id").alias("route_count")
    )
    all_streets = streets.select(*_STREET_KEY).distinct()
    return (
        all_streets.join(nearest, _STREET_KEY, "left")
        .join(route_counts, _STREET_KEY, "left")
        .fillna(0, ["route_count"])
    )
