"""Graph metrics for each city's stop network: reachability from the hub and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators import graphs
from legwork.operators.leg_statistics import BETWEEN_TWO_STOPS


def _find_hubs(df: DataFrame, stop_column: str, weight_expr: str) -> DataFrame:
    """Return `city_id, hub_id` for each city's stop with the highest total weight, breaking ties by lowest id."""
    return (
        df.groupBy("city_id", stop_column)
        .agg(F.expr(f"sum({weight_expr}) AS weight"))
        .groupBy("city_id")
        .agg(F.expr(f"min_by({stop_column}, (-weight, {stop_column})) AS hub_id"))
    )


def fastest_times_from_hub(paths: DataFrame) -> DataFrame:
    """Compute the minimum sum of median travel times from each city's busiest stop to every reachable stop."""
    links = paths.filter(BETWEEN_TWO_STOPS)
    hubs = _find_hubs(links, "id_from", "leg_count")
    edges = links.selectExpr(
        "city_id", "id_from AS source", "id_to AS target", "time_median AS cost"
    )
    return (
        graphs.shortest_paths(edges, hubs.withColumnRenamed("hub_id", "origin"))
        .join(hubs, "city_id")
        .selectExpr("city_id", "node AS stop_id", "hub_id", "cost AS seconds", "hops")
    )


def fewest_rides_from_hub(served_stops: DataFrame) -> DataFrame:
    """Compute the fewest rides from each city's best-connected stop to every served stop, or null if unreachable.

    Stops and routes form a bipartite graph, so a ride is two edges (boarding and alighting) and a route
    needs one edge per stop instead of one per pair of stops.
    """
    hubs = _find_hubs(served_stops, "stop_id", "1")
    node_template = "concat('stop ', {})"
    edges = served_stops.selectExpr(
        "city_id",
        f"{node_template.format('stop_id')} AS source",
        "concat('route ', bus_id) AS target",
        "0.5D AS cost",
    )
    origins = hubs.selectExpr("city_id", f"{node_template.format('hub_id')} AS origin")
    return (
        served_stops.selectExpr(
            "city_id", "stop_id", f"{node_template.format('stop_id')} AS node"
        )
        .distinct()
        .join(
            graphs.shortest_paths(graphs.add_reverse_edges(edges), origins),
            graphs.NODE_KEY,
            "left",
        )
        .join(hubs, "city_id")
        .selectExpr("city_id", "stop_id", "hub_id", "int(cost) AS rides")
    )


def compute_stop_importance(paths: DataFrame) -> DataFrame:
    """Compute each stop's PageRank within its city, weighting edges by vehicle traffic (`leg_count`)."""
    edges = paths.filter(BETWEEN_TWO_STOPS).selectExpr(
        "city_id", "id_from AS source", "id_to AS target", "leg_count AS weight"
    )
    return graphs.pagerank(edges).withColumnRenamed("node", "stop_id")
