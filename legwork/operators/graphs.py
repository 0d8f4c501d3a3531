"""Graph algorithms over one graph per city, given as edges `city_id, source, target`.

Each city's edges are counted first. Graphs within the group size limit are solved in parallel, one
per grouped-map call, with a single shuffle. Larger graphs stay distributed and are solved with
iterative joins, materializing each iteration to truncate lineage.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.joins import balanced_join
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import apply_by_group_size, repartition_across_tasks

NODE_KEY = ["city_id", "node"]

ColumnArrays = dict[str, np.ndarray]


def _solve_per_city(
    edges: DataFrame,
    local_fn: Callable[[ColumnArrays], ColumnArrays],
    distributed_fn: Callable[[DataFrame], DataFrame],
    value_schema: str,
) -> DataFrame:
    schema = f"city_id bigint, node {dict(edges.dtypes)['source']}, {value_schema}"

    def solve_city(graph: pa.Table) -> pa.Table:
        nodes = pa.table(
            local_fn({name: graph[name].to_numpy() for name in graph.column_names})
        )
        return nodes.add_column(
            0, "city_id", pa.repeat(graph["city_id"][0], len(nodes))
        )

    def apply_solver(df: DataFrame, split: bool) -> DataFrame:
        if split:
            return distributed_fn(df)
        return (
            repartition_across_tasks(df, "city_id")
            .groupBy("city_id")
            .applyInArrow(solve_city, schema)
        )

    return apply_by_group_size(materialize(edges), ["city_id"], apply_solver)


def _index_nodes(graph: ColumnArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted node array, and each edge's source and target as indices into it."""
    nodes, indices = np.unique(
        np.concatenate([graph["source"], graph["target"]]), return_inverse=True
    )
    return nodes, *np.split(indices, 2)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = (
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    return edges.selectExpr("* EXCEPT (source, target)", f"inline({directions})")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `city_id, node, component` for each node in undirected `edges`. A component's id is its minimum node id."""
    return _solve_components(edges, depth=0)


def _solve_components(edges: DataFrame, depth: int) -> DataFrame:
    return _solve_per_city(
        edges, _union_find, lambda df: _contract_graph(df, depth), "component bigint"
    )


def _union_find(graph: ColumnArrays) -> ColumnArrays:
    nodes, sources, targets = _index_nodes(graph)
    parent = list(range(len(nodes)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for source, target in zip(sources.tolist(), targets.tolist()):
        low, high = sorted((find_root(source), find_root(target)))
        parent[high] = low
    return {
        "node": nodes,
        "component": nodes[[find_root(node) for node in range(len(nodes))]],
    }


def _contract_graph(edges: DataFrame, depth: int) -> DataFrame:
    """Find components by merging nodes with the same leader and recursing on the contracted graph.

    A node's leader has the minimum hash among itself and its neighbours. Regardless of topology,
    each round removes a constant fraction of the nodes (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    source_rank, target_rank = (
        f"struct(xxhash64({col}, {depth}) AS lot, {col} AS leader)"
        for col in ("source", "target")
    )
    leaders = materialize(
        add_reverse_edges(edges)
        .groupBy("city_id", F.col("source").alias("node"))
        .agg(F.expr(f"min(least({source_rank}, {target_rank})).leader AS leader"))
    )
    for endpoint_col, leader_col in (("source", "one"), ("target", "other")):
        edges = balanced_join(
            edges,
            leaders.toDF("city_id", endpoint_col, leader_col),
            ["city_id", endpoint_col],
        )
    contracted_edges = (
        edges.filter("one != other")
        .selectExpr(
            "city_id", "least(one, other) AS source", "greatest(one, other) AS target"
        )
        .distinct()
    )
    contracted_components = _solve_components(
        contracted_edges, depth + 1
    ).withColumnRenamed("node", "leader")
    leader_groups = materialize(
        leaders.groupBy("city_id", "leader")
        .agg(F.min("node").alias("first"))
        .join(contracted_components, ["city_id", "leader"], "left")
        .selectExpr("city_id", "leader", "first", "coalesce(component, leader) AS root")
    )
    component_ids = materialize(
        leader_groups.groupBy("city_id", "root").agg(F.min("first").alias("component"))
    )
    leader_components = materialize(
        balanced_join(leader_groups, component_ids, ["city_id", "root"])
    )
    return balanced_join(leaders, leader_components, ["city_id", "leader"]).select(
        *NODE_KEY, "component"
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return `city_id, node, cost, hops` for every node reachable from its city's `origin` along directed edges.

    Edge `cost` must be non-negative. `hops` is the minimum edge count among the lowest-cost paths.
    """
    return _solve_per_city(
        edges.join(origins, "city_id"),
        _dijkstra,
        _bellman_ford,
        "cost double, hops int",
    )


def _dijkstra(graph: ColumnArrays) -> ColumnArrays:
    adjacency = defaultdict(list)
    for source, target, cost in zip(graph["source"], graph["target"], graph["cost"]):
        adjacency[source].append((target, cost))
    visited = {}
    queue = [(0.0, 0, graph["origin"][0])]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, cost, hops)
            for target, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    nodes, costs, hops = zip(*visited.values())
    return {
        "node": np.array(nodes),
        "cost": np.array(costs),
        "hops": np.array(hops, np.int32),
    }


def _bellman_ford(edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford, relaxing the outgoing edges of newly improved nodes until convergence."""
    origins = edges.selectExpr(
        "city_id", "origin AS node", "0D AS cost", "0 AS hops", "true AS improved"
    )
    out_edges = edges.selectExpr("city_id", "source AS node", "target", "cost AS extra")
    distances = materialize(origins.distinct())
    while not (frontier := distances.filter("improved")).isEmpty():
        candidates = frontier.join(out_edges, NODE_KEY).selectExpr(
            "city_id", "target", "cost + extra", "hops + 1", "true"
        )
        distances = materialize(
            distances.withColumn("improved", F.lit(False))
            .union(candidates)
            .groupBy(*NODE_KEY)
            .agg(F.expr("min(struct(cost, hops, improved)) AS best"))
            .select(*NODE_KEY, "best.*")
        )
    return distances.drop("improved")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as `city_id, node, score` over directed edges with a `weight`. Scores sum to 1 per city.

    The score of a dangling node (no outgoing edges) is distributed evenly across all nodes in its city.
    """

    def solve_locally(graph: ColumnArrays) -> ColumnArrays:
        nodes, sources, targets = _index_nodes(graph)
        node_count, weights = len(nodes), graph["weight"]
        out_weights = np.bincount(sources, weights, node_count)
        scores = np.full(node_count, 1 / node_count)
        for _ in range(iterations):
            contributions = np.bincount(
                targets, scores[sources] * weights / out_weights[sources], node_count
            )
            scores = (1 - damping) / node_count + damping * (
                contributions + scores[out_weights == 0].sum() / node_count
            )
        return {"node": nodes, "score": scores}

    return _solve_per_city(
        edges,
        solve_locally,
        lambda df: _iterate_scores(df, iterations, damping),
        "score double",
    )


def _iterate_scores(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    endpoints = edges.selectExpr(
        "city_id", "stack(2, source, double(weight), target, 0D) AS (node, outflow)"
    )
    nodes = endpoints.groupBy(*NODE_KEY).agg(F.sum("outflow").alias("outflow"))
    node_counts = nodes.groupBy("city_id").agg(F.count("*").alias("node_count"))
    out_edges = edges.selectExpr("city_id", "source AS node", "target", "weight")
    scores = materialize(
        nodes.join(node_counts, "city_id").selectExpr("*", "1 / node_count AS score")
    )
    score_expr = f"{1 - damping}D / node_count + {damping}D * (coalesce(received, 0) + stranded / node_count) AS score"
    for _ in range(iterations):
        contributions = (
            scores.join(out_edges, NODE_KEY)
            .groupBy("city_id", F.col("target").alias("node"))
            .agg(F.expr("sum(score * weight / outflow) AS received"))
        )
        dangling_mass = scores.groupBy("city_id").agg(
            F.expr("sum(if(outflow = 0, score, 0)) AS stranded")
        )
        inflows = scores.join(dangling_mass, "city_id").join(
            contributions, NODE_KEY, "left"
        )
        scores = materialize(
            inflows.selectExpr(*NODE_KEY, "outflow", "node_count", score_expr)
        )
    return scores.select(*NODE_KEY, "score")
