"""Spatial connectivity: road network components, stop clusters and unmapped halt locations."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions import geo
from legwork.operators import projection
from legwork.operators.graphs import connected_components
from legwork.runtime.scratch import materialize

STOP_LINK_METRES = 100.0
HALT_CELL_METRES = 25
MIN_HALTS_PER_CELL = 3


def _with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's `node_col`. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(components, ["city_id", node_col], "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _forward_neighbours_expr(cell: str, radius: int) -> str:
    """Build SQL that explodes the cells within `radius` steps that sort after `cell`, so each pair appears once."""
    offsets = [
        offset
        for offset in product(range(-radius, radius + 1), repeat=2)
        if offset > (0, 0)
    ]
    return f"explode(array({', '.join(f'{cell} + {geo.cell_id(*offset)}' for offset in offsets)}))"


def find_road_components(segments: DataFrame) -> DataFrame:
    """Return each road with its connected component's id (the minimum road id) and road count.

    Roads are connected if they share a vertex. Linking each road only to the minimum road id at
    that vertex gives the same components as linking every pair.
    """
    vertex_key = ["city_id", "lon", "lat"]
    endpoints = segments.selectExpr(
        "city_id", "id", "stack(2, lon1, lat1, lon2, lat2) AS (lon, lat)"
    )
    vertices = endpoints.groupBy(*vertex_key).agg(
        F.min("id").alias("target"), F.max("id").alias("last")
    )
    junctions = vertices.filter("target < last")
    edges = (
        endpoints.join(junctions, vertex_key)
        .filter("id != target")
        .selectExpr("city_id", "id AS source", "target")
    )
    roads = materialize(
        _with_component(
            segments.select("city_id", "id").distinct(), "id", edges.distinct()
        )
    )
    sizes = roads.groupBy("city_id", "component").agg(F.count("*").alias("road_count"))
    return roads.join(sizes, ["city_id", "component"]).selectExpr(
        "city_id", "id", "component AS component_id", "road_count"
    )


def _find_linked_cells(points: DataFrame, max_metres: float) -> DataFrame:
    """Return the cell pairs that contain two points at most `max_metres` apart.

    A point probes a neighbouring cell only if it is within range of the bounding box of that cell's
    points, and the semi-join short-circuits on the first match.
    """
    bbox_aggs = [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in "xy"
        for bound in ("min", "max")
    ]
    bboxes = points.groupBy("city_id", F.col("cell").alias("target")).agg(*bbox_aggs)
    bbox_distance = geo.distance(
        "x", "y", "least(max_x, greatest(min_x, x))", "least(max_y, greatest(min_y, y))"
    )
    join_condition = F.expr(
        "other.city_id = probe.city_id AND other.cell = probe.target"
        f" AND {geo.distance('probe.x', 'probe.y', 'other.x', 'other.y')} <= {max_metres}D"
    )
    return (
        points.selectExpr("*", f"{_forward_neighbours_expr('cell', 2)} AS target")
        .join(bboxes, ["city_id", "target"])
        .filter(f"{bbox_distance} <= {max_metres}D")
        .alias("probe")
        .join(points.alias("other"), join_condition, "left_semi")
        .selectExpr("city_id", "cell AS source", "target")
        .distinct()
    )


def cluster_stops(stops: DataFrame, link_metres: float = STOP_LINK_METRES) -> DataFrame:
    """Assign each stop to a group by single-linkage clustering with a threshold of `link_metres`.

    Grid cells are small enough that all stops in a cell are linked, so the graph is built on cells
    and stop pairs are never enumerated.
    """
    cell_expr = geo.point_to_cell_id("x", "y", 0.99 * link_metres / math.sqrt(2))
    projected = projection.project(
        stops.drop("utm").join(projection.compute_city_zones(stops), "city_id")
    )
    binned = materialize(
        projected.selectExpr(
            "city_id", "id", "lon", "lat", "x", "y", f"{cell_expr} AS cell"
        )
    )
    edges = _find_linked_cells(
        binned.filter("cell IS NOT NULL")
        .select("city_id", "cell", "x", "y")
        .distinct(),
        link_metres,
    )
    group_key = "struct(cell IS NULL AS unplaced, coalesce(component, id) AS node)"
    clustered = _with_component(binned, "cell", edges).withColumn(
        "place", F.expr(group_key)
    )
    group_stats = clustered.groupBy("city_id", "place").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("stop_count"),
        F.avg("lon").alias("group_lon"),
        F.avg("lat").alias("group_lat"),
    )
    return (
        clustered.select("city_id", "place", "id")
        .join(group_stats, ["city_id", "place"])
        .drop("place")
    )


def unmapped_halts(
    stationary_pings: DataFrame,
    cell_metres: int = HALT_CELL_METRES,
    min_pings: int = MIN_HALTS_PER_CELL,
) -> DataFrame:
    """Find where vehicles often halt on the network away from any stop, given map-matched `stationary_pings`.

    Each location is a cluster of adjacent cells with at least `min_pings` such pings per cell, and
    is identified by its first cell.
    """
    halts = materialize(
        stationary_pings.filter("stop_id IS NULL")
        .groupBy(
            "city_id",
            "uniqueid",
            *(F.expr(f"floor({axis} / {cell_metres}) AS cell_{axis}") for axis in "xy"),
        )
        .agg(
            F.count("*").alias("pings"),
            F.sum("lon").alias("lon_sum"),
            F.sum("lat").alias("lat_sum"),
        )
        .withColumn("cell", F.expr(geo.cell_id("cell_x", "cell_y")))
    )
    cell_totals = halts.groupBy("city_id", "cell").agg(F.sum("pings").alias("total"))
    dense_cells = cell_totals.filter(f"total >= {min_pings}").drop("total")
    edges = dense_cells.selectExpr(
        "city_id", "cell AS source", f"{_forward_neighbours_expr('cell', 1)} AS target"
    ).join(
        dense_cells.withColumnRenamed("cell", "target"),
        ["city_id", "target"],
        "left_semi",
    )
    return (
        halts.join(_with_component(dense_cells, "cell", edges), ["city_id", "cell"])
        .groupBy("city_id", "component")
        .agg(
            F.min_by("cell_x", "cell").alias("cell_x"),
            F.min_by("cell_y", "cell").alias("cell_y"),
            F.count_distinct("cell").alias("cell_count"),
            F.sum("pings").alias("ping_count"),
            F.count_distinct("uniqueid").alias("vehicle_count"),
            F.expr("sum(lon_sum) / sum(pings) AS lon"),
            F.expr("sum(lat_sum) / sum(pings) AS lat"),
        )
        .drop("component")
    )
