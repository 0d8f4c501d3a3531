"""Distance-bounded shortest paths on the road network.

A route of at most L metres stays within L/2 of the midpoint of its endpoints. Requests are therefore
partitioned into square tiles by that midpoint, and each tile is solved exactly using only the segments in
an L/2 buffer around it. The segment count is bounded by that area, regardless of city size. Skewed
tiles, such as a city centre, are salted by origin (`lane`), and their segments are replicated for each salt.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions import geo
from legwork.operators import projection
from legwork.operators.leg_statistics import BETWEEN_TWO_STOPS
from legwork.runtime.scratch import materialize, materialize_all
from legwork.runtime.sizing import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    limit,
    repartition_across_tasks,
    shuffle_partitions,
)
from legwork.schemas import PATH_KEY

MAX_ROUTE_METRES = 5000.0
SNAP_METRES = 200.0

_TILE_KEY = ["city_id", "tile_metres", "tile"]
_SALTED_TILE_KEY = [*_TILE_KEY, "lane"]
_MIN_TILE_METRES = 2000
_TILE_GROWTH_FACTOR = 3


def build_road_graph(segments: DataFrame, stops: DataFrame) -> DataFrame:
    """Project segments and convert them to undirected edges with a `length` and node ids hashed from coordinates."""
    return projection.project_segments(segments, stops).selectExpr(
        "* EXCEPT (id)",
        "id AS road_id",
        "xxhash64(lon1, lat1) AS node1",
        "xxhash64(lon2, lat2) AS node2",
        f"{geo.distance('x1', 'y1', 'x2', 'y2')} AS length",
    )


def _dijkstra(
    adjacency: dict, origin: int, targets: set[int], max_metres: float
) -> dict:
    """Run Dijkstra's algorithm up to `max_metres` or until all `targets` are settled.

    Return a mapping of node -> (metres, predecessor, incoming edge).
    """
    settled, queue = {}, [(0.0, origin, origin, -1)]
    while queue and targets:
        metres, node, predecessor, edge = heapq.heappop(queue)
        if node in settled:
            continue
        settled[node] = (metres, predecessor, edge)
        targets.discard(node)
        for neighbour, length, next_edge in adjacency[node]:
            if neighbour not in settled and metres + length <= max_metres:
                heapq.heappush(queue, (metres + length, neighbour, node, next_edge))
    return settled


def _reconstruct_path(settled: dict, origin: int, node: int) -> list[int]:
    reversed_path = []
    while node != origin:
        _, node, edge = settled[node]
        reversed_path.append(edge)
    return reversed_path[::-1]


def _iter_tuples(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_numpy().tolist() for column in columns))


def _route_partition(requests: pa.Table, edges: pa.Table) -> pa.Table:
    edges = edges.sort_by([("road_id", "ascending"), ("segment", "ascending")])
    adjacency = defaultdict(list)
    for edge, (node1, node2, length) in enumerate(
        _iter_tuples(edges, "node1", "node2", "length")
    ):
        adjacency[node1].append((node2, length, edge))
        adjacency[node2].append((node1, length, edge))
    requests_by_origin = defaultdict(list)
    for row_index, (origin, target, max_metres) in enumerate(
        _iter_tuples(requests, "origin", "target", "max_metres")
    ):
        requests_by_origin[origin].append((max_metres, row_index, target))

    row_indices = []
    lengths = []
    edge_indices = []
    path_offsets = [0]
    for origin, origin_requests in requests_by_origin.items():
        settled = _dijkstra(
            adjacency,
            origin,
            {target for *_, target in origin_requests},
            max(origin_requests)[0],
        )
        for max_metres, row_index, node in origin_requests:
            if node in settled and settled[node][0] <= max_metres:
                row_indices.append(row_index)
                lengths.append(settled[node][0])
                edge_indices.extend(_reconstruct_path(settled, origin, node))
                path_offsets.append(len(edge_indices))

    path_edges = edges.select(["road_id", "segment"]).take(
        pa.array(edge_indices, pa.int64())
    )
    edge_structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in path_edges.columns],
        path_edges.column_names,
    )
    return (
        requests.take(pa.array(row_indices, pa.int64()))
        .append_column("metres", pa.array(lengths, pa.float64()))
        .append_column(
            "via",
            pa.ListArray.from_arrays(pa.array(path_offsets, pa.int32()), edge_structs),
        )
    )


def _deduplicate_edges(graph: DataFrame) -> DataFrame:
    """Keep one edge per `city_id, node1, node2`. Duplicates occur, for example, when a road is mapped twice."""
    first_edge = F.min(F.struct("road_id", "segment", "length", "x1", "y1"))
    edge_keys = ["city_id", "node1", "node2"]
    return (
        graph.groupBy(*edge_keys)
        .agg(first_edge.alias("edge"))
        .select(*edge_keys, "edge.*")
    )


def assign_salted_tiles(
    requests: DataFrame, graph: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests, each with its smallest sufficient tile and a salt, and the edges replicated per salted tile."""
    spark = requests.sparkSession
    level_expr = f"greatest(0, ceil(log({_TILE_GROWTH_FACTOR}, (max_metres + 1) / {_MIN_TILE_METRES})))"
    tile_expr = geo.point_to_cell_id(
        "(origin.x + target.x) / 2", "(origin.y + target.y) / 2", "tile_metres"
    )
    tiled_requests = materialize(
        requests.filter(
            f"{geo.distance('origin.x', 'origin.y', 'target.x', 'target.y')} <= max_metres + 1"
        )
        .selectExpr(
            "*",
            f"bigint({_MIN_TILE_METRES} * pow({_TILE_GROWTH_FACTOR}, {level_expr})) AS tile_metres",
        )
        .selectExpr(
            "* EXCEPT (origin, target)",
            "origin.node AS origin",
            "target.node AS target",
            f"{tile_expr} AS tile",
        )
    )
    counts_by_tile_size = dict(tiled_requests.groupBy("tile_metres").count().collect())
    rows_per_salt = min(
        limit(spark, MAX_GROUP_ROWS),
        sum(counts_by_tile_size.values()) // (2 * shuffle_partitions(spark)) + 1,
    )
    num_salts = F.ceil(F.count("*") / rows_per_salt).alias("lanes")
    tiles = broadcast_if_small(
        materialize(tiled_requests.groupBy(*_TILE_KEY).agg(num_salts))
    )
    edges = (
        _deduplicate_edges(graph)
        .withColumn(
            "tile_metres",
            F.explode(F.lit(list(counts_by_tile_size)).cast("array<bigint>")),
        )
        .selectExpr("*", f"{_neighbour_cells_expr('x1', 'y1', 'tile_metres')} AS tile")
    )
    return (
        tiled_requests.join(tiles, _TILE_KEY).selectExpr(
            "* EXCEPT (lanes)", "pmod(origin, lanes) AS lane"
        ),
        edges.join(tiles, _TILE_KEY).selectExpr(
            "* EXCEPT (lanes, x1, y1)", "explode(sequence(0, lanes - 1)) AS lane"
        ),
    )


def shortest_routes(requests: DataFrame, graph: DataFrame) -> DataFrame:
    """Return the requests routable within their `max_metres`, adding the route length (`metres`) and segments (`via`).

    Each request has a `city_id` and two nodes, `origin` and `target`, each a struct of `node, x, y`.
    Other columns are passed through.
    """
    requests, edges = assign_salted_tiles(requests, graph)
    route_schema = "metres double, via array<struct<road_id: bigint, segment: int>>"
    request_schema = ", ".join(f"{name} {dtype}" for name, dtype in requests.dtypes)
    left, right = (
        repartition_across_tasks(df, *_SALTED_TILE_KEY).groupBy(*_SALTED_TILE_KEY)
        for df in (requests, edges)
    )
    return (
        left.cogroup(right)
        .applyInArrow(_route_partition, f"{request_schema}, {route_schema}")
        .drop("tile_metres", "tile", "lane")
    )


def _neighbour_cells_expr(x: str, y: str, cell_size: float | str) -> str:
    """Return a SQL expression that explodes a point into the four grid cells covering a half-cell buffer around it."""
    column = f"floor({x} / {cell_size} - 0.5)"
    row = f"floor({y} / {cell_size} - 0.5)"
    cells = (
        geo.cell_id(f"{column} + {dx}", f"{row} + {dy}")
        for dx in (0, 1)
        for dy in (0, 1)
    )
    return f"explode(array({', '.join(cells)}))"


def snap_stops(
    stops: DataFrame, graph: DataFrame, max_metres: float = SNAP_METRES
) -> DataFrame:
    """Snap each stop to its nearest node within `max_metres`, returning `city_id, id, point`.

    Ties are broken by lowest longitude, then lowest latitude.
    """
    cell_size = 2 * max_metres + 1
    nodes = graph.selectExpr(
        "city_id",
        "stack(2, node1, lon1, lat1, x1, y1, node2, lon2, lat2, x2, y2) AS (node, lon, lat, x, y)",
    )
    stop_cells = projection.project_stops(stops).selectExpr(
        "city_id",
        "id",
        "x AS stop_x",
        "y AS stop_y",
        f"{_neighbour_cells_expr('x', 'y', cell_size)} AS cell",
    )
    return (
        stop_cells.join(
            nodes.withColumn("cell", F.expr(geo.point_to_cell_id("x", "y", cell_size))),
            ["city_id", "cell"],
        )
        .withColumn("metres", F.expr(geo.distance("stop_x", "stop_y", "x", "y")))
        .filter(f"metres <= {max_metres}D")
        .groupBy("city_id", "id")
        .agg(F.expr("min_by(struct(node, x, y), (metres, lon, lat)) AS point"))
    )


def compute_road_distances(
    paths: DataFrame,
    stops: DataFrame,
    graph: DataFrame,
    max_metres: float = MAX_ROUTE_METRES,
) -> DataFrame:
    """Compute `road_metres` for each path between two stops, or null if a stop is off the network or too far away."""
    stop_pairs, graph = materialize_all(
        paths.filter(BETWEEN_TWO_STOPS).select(*PATH_KEY), graph
    )
    snapped = snap_stops(stops, graph)
    requests = stop_pairs.join(
        snapped.toDF("city_id", "id_from", "origin"), ["city_id", "id_from"]
    ).join(snapped.toDF("city_id", "id_to", "target"), ["city_id", "id_to"])
    routes = shortest_routes(
        requests.withColumn("max_metres", F.lit(float(max_metres))), graph
    )
    return stop_pairs.join(
        routes.selectExpr(*PATH_KEY, "metres AS road_metres"), PATH_KEY, "left"
    )
