"""Assemble roads from ways and nodes, clip them to city boundaries, and convert them to and from WKT."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions import wkt
from legwork.functions.documents import once
from legwork.functions.geo import distance
from legwork.functions.labels import is_drivable
from legwork.operators import projection
from legwork.operators.hulls import hull_edges, on_lattice
from legwork.runtime.sizing import fits_broadcast, shuffle_partitions

ROAD_KEY = ["city_id", "id"]


def assemble(ways: DataFrame, nodes: DataFrame, areas: DataFrame) -> DataFrame:
    """Resolve each way's node ids to coordinates, returning `city_id, id, name, highway, vertices`.

    Unknown nodes are skipped, and ways left with fewer than two vertices are dropped. A missing
    name falls back to the road number (`ref`), then to the destination road number (`destination_ref`).
    """
    name_expr = "coalesce(name, ref, destination_ref) AS name"
    return (
        ways.selectExpr(
            "area",
            "id",
            name_expr,
            "highway",
            "posexplode(nodes) AS (position, node_id)",
        )
        .join(nodes.withColumnRenamed("id", "node_id"), ["area", "node_id"])
        .groupBy("area", "id", "name", "highway")
        .agg(F.expr("sort_array(collect_list(struct(position, lon, lat))) AS vertices"))
        .filter("size(vertices) >= 2")
        .join(areas, "area")
        .select(*ROAD_KEY, "name", "highway", "vertices")
    )


def filter_drivable(roads: DataFrame) -> DataFrame:
    """Filter ways, roads or segments to the highway classes that buses drive on."""
    return roads.filter(is_drivable("highway"))


def to_wkt(roads: DataFrame) -> DataFrame:
    return roads.selectExpr(
        "* EXCEPT (vertices)", f"{wkt.format_linestring('vertices')} AS wkt"
    )


def find_invalid_wkt(roads: DataFrame) -> DataFrame:
    """Return the roads whose `wkt` is not a valid linestring and therefore yields no segments."""
    return roads.filter(f"{wkt.is_linestring('wkt')} IS NOT TRUE")


def _explode_segments(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*", "explode(sequence(1, int(size(numbers) / 2) - 1)) AS segment"
    ).selectExpr(
        "* EXCEPT (numbers)",
        "numbers[2 * segment - 2] AS lon1",
        "numbers[2 * segment - 1] AS lat1",
        "numbers[2 * segment] AS lon2",
        "numbers[2 * segment + 1] AS lat2",
    )


def segments_from_wkt(roads: DataFrame) -> DataFrame:
    """Explode WKT lines into one row per pair of consecutive vertices, with `segment` and `lon1, lat1, lon2, lat2`.

    Segments are numbered from 1, or from `first_segment` for a part of a clipped road.
    """
    lines = roads.filter(wkt.is_linestring("wkt")).selectExpr(
        "* EXCEPT (wkt)", f"{wkt.parse_linestring_coordinates('wkt')} AS numbers"
    )
    segment_number = F.expr("segment + coalesce(first_segment, 1) - 1")
    return (
        _explode_segments(lines)
        .withColumn("segment", segment_number)
        .drop("first_segment")
    )


def to_unclipped_segments(roads: DataFrame) -> DataFrame:
    """Explode whole roads into segments, with the same output columns as `clip`."""
    coordinates_expr = "flatten(transform(vertices, vertex -> array(vertex.lon, vertex.lat))) AS numbers"
    segments = _explode_segments(
        roads.selectExpr("* EXCEPT (vertices)", coordinates_expr)
    )
    return segments.selectExpr(
        *ROAD_KEY,
        "segment",
        "1 AS part",
        "name",
        "highway",
        "lon1",
        "lat1",
        "lon2",
        "lat2",
    )


def with_hull(roads: DataFrame, hulls: DataFrame) -> DataFrame:
    """Add the hull `edges` of each road's city, using a broadcast join if the hulls fit and a salted join otherwise."""
    if fits_broadcast(hulls):
        return roads.join(F.broadcast(hull_edges(hulls)), "city_id")
    salted_roads = roads.selectExpr(
        "*", f"pmod(hash(id), {shuffle_partitions(roads.sparkSession)}) AS lane"
    )
    replicated_hulls = (
        salted_roads.select("city_id", "lane")
        .distinct()
        .join(hull_edges(hulls), "city_id")
    )
    return salted_roads.join(replicated_hulls, ["city_id", "lane"]).drop("lane")


def clip(roads: DataFrame, hulls: DataFrame) -> DataFrame:
    """Clip each segment to its city's hull, boundary included, and assign it to a `part` of the road.

    Clipping to a convex hull leaves at most one interval per segment (Cyrus and Beck, 1978), from the last
    entry point to the first exit point. Roads are clipped before being exploded, and only against hull
    edges that have a road vertex outside them. A road starts a new part each time it re-enters the hull.
    """

    def cross_product_expr(vertex: str) -> str:
        x = on_lattice(f"{vertex}.lon")
        y = on_lattice(f"{vertex}.lat")
        return f"(edge.dx * ({y} - edge.y) - edge.dy * ({x} - edge.x))"

    def interpolate_expr(axis: str, fraction: str) -> str:
        return f"if({fraction} = 1, b.{axis}, a.{axis} + {fraction} * (b.{axis} - a.{axis}))"

    crossed_edges = f"filter(edges, edge -> exists(vertices, vertex -> {cross_product_expr('vertex')} < 0))"
    endpoint_sides = f"transform(crossed, edge -> struct({cross_product_expr('a')} AS a, {cross_product_expr('vertices[place + 1]')} AS b))"
    narrowed_interval = """CASE
        WHEN side.a < 0 AND side.b < 0 THEN struct(1D AS enters, 0D AS leaves)
        WHEN side.a < 0 THEN struct(greatest(span.enters, side.a / (side.a - side.b)) AS enters, span.leaves AS leaves)
        WHEN side.b < 0 THEN struct(span.enters AS enters, least(span.leaves, side.a / (side.a - side.b)) AS leaves)
        ELSE span
    END"""
    clip_interval = f"aggregate({endpoint_sides}, struct(0D AS enters, 1D AS leaves), (span, side) -> {narrowed_interval})"
    segment_struct = f"struct(place + 1 AS segment, a AS a, vertices[place + 1] AS b, {clip_interval} AS span)"
    segments = f"transform(slice(vertices, 1, size(vertices) - 1), (a, place) -> {segment_struct})"
    intersecting_segments = (
        f"filter({segments}, piece -> piece.span.enters <= piece.span.leaves)"
    )
    part_starts = (
        "filter(pieces, piece -> piece.segment = 1 OR piece.span.enters > 0).segment"
    )
    return (
        with_hull(roads, hulls)
        .selectExpr("* EXCEPT (edges)", f"{once(crossed_edges)} AS crossed")
        .selectExpr(
            "* EXCEPT (vertices, crossed)", f"{once(intersecting_segments)} AS pieces"
        )
        .selectExpr("*", f"{once(part_starts)} AS openings")
        .selectExpr("* EXCEPT (pieces)", "inline(pieces)")
        .selectExpr(
            *ROAD_KEY,
            "segment",
            "size(filter(openings, opening -> opening <= segment)) AS part",
            "name",
            "highway",
            f"{interpolate_expr('lon', 'span.enters')} AS lon1",
            f"{interpolate_expr('lat', 'span.enters')} AS lat1",
            f"{interpolate_expr('lon', 'span.leaves')} AS lon2",
            f"{interpolate_expr('lat', 'span.leaves')} AS lat2",
        )
    )


def join_parts(clipped_segments: DataFrame) -> DataFrame:
    """Merge clipped segments into one row per road part, with a `wkt` linestring."""
    start_vertex = "array(struct(pieces[0].lon1 AS lon, pieces[0].lat1 AS lat))"
    end_vertices = (
        "transform(pieces, piece -> struct(piece.lon2 AS lon, piece.lat2 AS lat))"
    )
    return to_wkt(
        clipped_segments.groupBy(*ROAD_KEY, "part", "name", "highway")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(segment, lon1, lat1, lon2, lat2))) AS pieces"
            )
        )
        .selectExpr(
            "* EXCEPT (pieces)",
            "pieces[0].segment AS first_segment",
            f"concat({start_vertex}, {end_vertices}) AS vertices",
        )
    )


def summarise_network(stops: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the stop count, UTM zone, road count, and total and drivable road length for each city with stops."""
    length_expr = distance("x1", "y1", "x2", "y2")
    zones = projection.compute_city_zones(stops)
    road_stats = (
        projection.project(segments.join(zones, "city_id"), ends=("1", "2"))
        .groupBy("city_id")
        .agg(
            F.count_distinct("id").alias("road_count"),
            F.expr(f"sum({length_expr}) AS road_metres"),
            F.expr(
                f"sum(if({is_drivable('highway')}, {length_expr}, NULL)) AS drivable_metres"
            ),
        )
    )
    return (
        stops.groupBy("city_id")
        .agg(F.count("*").alias("stop_count"))
        .join(zones, "city_id")
        .join(road_stats, "city_id", "left")
        .fillna(0, ["road_count", "road_metres", "drivable_metres"])
    )
