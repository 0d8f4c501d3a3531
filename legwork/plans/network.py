"""Queries for map data: responses, stops, boundaries and roads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from legwork.functions.labels import is_drivable
from legwork.jobs import network
from legwork.jobs.legs import drivable_segments
from legwork.operators import connectivity, hulls, roads
from legwork.plans.common import create_warehouse
from legwork.sources import map_responses
from legwork.sources.warehouse import Warehouse

STOP_TAGS = ("name", "name:en", "shelter", "wheelchair", "id")


def audit_map_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each map response as current, superseded or invalid, and flag whether its area belongs to a city."""
    return network.audit_responses(Warehouse(spark, data_dir), create_warehouse(spark))


def parse_map_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the node coordinates for each area."""
    return map_responses.nodes(network.map_bodies(Warehouse(spark, data_dir), "nodes"))


def parse_map_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each area's roads into ordered node ids and four tag columns."""
    ways = map_responses.ways(network.map_bodies(Warehouse(spark, data_dir), "ways"))
    node_ids_expr = "array_join(CAST(nodes AS ARRAY<STRING>), ',') AS node_ids"
    return ways.selectExpr(
        "area", "id", node_ids_expr, "name", "ref", "highway", "destination_ref"
    )


def flatten_stop_tags(
    spark: SparkSession, data_dir: str, *, tags: Sequence[str] = STOP_TAGS
) -> DataFrame:
    """Return each area's bus stops with the selected map tags flattened into columns."""
    stops = map_responses.bus_stops(
        network.map_bodies(Warehouse(spark, data_dir), "stops")
    )
    return map_responses.flatten_tags(stops.drop("kind"), tags)


def build_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stops table from the map responses, including each city's UTM zone."""
    return network.build_stops(Warehouse(spark, data_dir), create_warehouse(spark))


def merge_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current map version and report each stop as added, removed, moved, renamed or unchanged."""
    return network.merge_stops(Warehouse(spark, data_dir), create_warehouse(spark))


def assemble_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each city's unclipped roads of all classes as WKT linestrings."""
    source = Warehouse(spark, data_dir)
    bodies = network.map_bodies(source, "nodes", "ways")
    areas = map_responses.areas(source.cities.read())
    return roads.to_wkt(
        roads.assemble(map_responses.ways(bodies), map_responses.nodes(bodies), areas)
    )


def merge_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current map version and report unclipped roads as added, removed, reshaped, reclassified or renamed."""
    return network.merge_roads(Warehouse(spark, data_dir), create_warehouse(spark))


def parse_map_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each area's boundary relations with their members and roles."""
    return map_responses.boundary_members(
        network.map_bodies(Warehouse(spark, data_dir), "boundary")
    )


def boundary_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's boundary nodes, excluding its administrative centre."""
    return map_responses.boundary_points(
        network.map_bodies(Warehouse(spark, data_dir), "boundary")
    )


def boundary_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull vertices of each city's boundary."""
    areas = map_responses.areas(Warehouse(spark, data_dir).cities.read())
    return hulls.convex_hulls(boundary_vertices(spark, data_dir), areas)


def build_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's drivable roads, clipped to the convex hull of its boundary."""
    return network.build_roads(Warehouse(spark, data_dir), create_warehouse(spark))


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored roads into straight segments and flag the road classes that buses can drive on."""
    return network.check_roads(
        Warehouse(spark, data_dir), create_warehouse(spark)
    ).selectExpr(
        *roads.ROAD_KEY,
        "segment",
        "highway",
        f"{is_drivable('highway')} AS drivable",
        "lon1",
        "lat1",
        "lon2",
        "lat2",
    )


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city's stop count, UTM zone, and total and drivable road length."""
    source = Warehouse(spark, data_dir)
    return roads.summarise_network(
        source.stops.read(), roads.segments_from_wkt(source.roads.read())
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each drivable road with its connected component. Small components indicate gaps in the map."""
    return connectivity.find_road_components(
        drivable_segments(Warehouse(spark, data_dir))
    )


def stop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into places, such as opposite platforms, a bus station or duplicates of one stop."""
    return connectivity.cluster_stops(Warehouse(spark, data_dir).stops.read())
