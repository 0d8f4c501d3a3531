"""Route classification from GPS traces.

A trace (one vehicle's pings for one day and route id) is represented as a set of grid cells. A route's
footprint weights each cell by how many of the route's traces visited it. Each trace is assigned the
route whose footprint has the highest cosine similarity, using an inverted index on the cells.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions import geo
from legwork.runtime.scratch import materialize

TRACE_KEY = ["uniqueid", "day", "bus_id"]

CELL_DEGREES = 0.001
HUB_ROUTES = 64

# Weights are fixed-point integers (millionths), so sums are deterministic regardless of row order.
_WEIGHT_UNITS = 10**6


def count_pings_per_cell(pings: DataFrame) -> DataFrame:
    """Count `pings` per trace and grid `cell` (about 110 metres). Pings without a valid position get a null cell."""
    cell_id = geo.point_to_cell_id(
        "lon * cos(radians(floor(lat)))", "lat", CELL_DEGREES
    )
    has_fix = f"{geo.is_valid_coordinate('lon', 'lat')} AND (lon != 0 OR lat != 0)"
    return pings.groupBy(
        *TRACE_KEY, F.expr(f"if({has_fix}, {cell_id}, NULL) AS cell")
    ).agg(F.count("*").alias("pings"))


@dataclass(frozen=True)
class RouteFootprints:
    """Route classifier. `weights` has columns `route, cell, traces, weight` and is L2-normalized per route."""

    weights: DataFrame

    @classmethod
    def fit(cls, cells: DataFrame) -> "RouteFootprints":
        """Fit the model on the cells of traces with trusted route ids."""
        trace_counts = cells.groupBy(F.col("bus_id").alias("route"), "cell").agg(
            F.count("*").alias("traces")
        )
        norms = trace_counts.groupBy("route").agg(
            F.expr("sqrt(sum(pow(traces, 2))) AS norm")
        )
        weight_expr = f"ceil({_WEIGHT_UNITS} * traces / norm) AS weight"
        return cls(
            materialize(
                trace_counts.join(norms, "route").selectExpr(
                    "route", "cell", "traces", weight_expr
                )
            )
        )

    def predict(self, cells: DataFrame, hub_routes: int = HUB_ROUTES) -> DataFrame:
        """Return `ping_count` and `predicted_route` per trace. The trace's own route id is used only in its key.

        A trace that overlaps no footprint falls back to the most frequently driven route.
        """
        best_routes = (
            self._overlaps(cells, hub_routes)
            .groupBy(*TRACE_KEY, "route")
            .agg(F.sum("weight").alias("score"))
            .groupBy(*TRACE_KEY)
            .agg(F.expr("min_by(route, (-score, route)) AS route"))
        )
        fallback_route = self.weights.agg(
            F.expr("min_by(route, (-traces, route))")
        ).scalar()
        return (
            cells.groupBy(*TRACE_KEY)
            .agg(F.sum("pings").alias("ping_count"))
            .join(best_routes, TRACE_KEY, "left")
            .select(
                *TRACE_KEY,
                "ping_count",
                F.coalesce("route", fallback_route).alias("predicted_route"),
            )
        )

    def _overlaps(self, cells: DataFrame, hub_routes: int) -> DataFrame:
        """Return weights per trace and route that sum to the full score of every route that could rank first.

        Hubs (cells shared by more than `hub_routes` routes) cause join fan-out, so non-hub cells are
        scored first. If the best partial score exceeds the maximum the trace's hubs could add, only
        routes within that margin are scored on the hubs. Otherwise, no routes are pruned.
        """
        hubs = self.weights.groupBy("cell").agg(
            F.count("*").alias("routes"), F.max("weight").alias("most")
        )
        hubs = hubs.filter(f"routes > {hub_routes} AND cell IS NOT NULL")
        if hubs.isEmpty():
            return cells.join(self.weights, "cell")

        non_hub_weights = cells.join(
            self.weights.join(hubs, "cell", "left_anti"), "cell"
        )
        partial_scores = materialize(
            non_hub_weights.groupBy(*TRACE_KEY, "route").agg(
                F.sum("weight").alias("weight")
            )
        )
        hub_visits = cells.join(hubs, "cell")
        bounds = (
            hub_visits.groupBy(*TRACE_KEY)
            .agg(F.sum("most").alias("margin"))
            .join(
                partial_scores.groupBy(*TRACE_KEY).agg(F.max("weight").alias("best")),
                TRACE_KEY,
                "left",
            )
        )
        candidates = (
            partial_scores.join(bounds, TRACE_KEY)
            .filter("best > margin AND weight + margin >= best")
            .drop("weight")
        )
        pruned = hub_visits.join(candidates, TRACE_KEY).join(
            self.weights, ["route", "cell"]
        )
        unprunable_traces = bounds.filter("(best > margin) IS NOT TRUE")
        unpruned = hub_visits.join(unprunable_traces, TRACE_KEY, "left_semi").join(
            self.weights, "cell"
        )
        return partial_scores.union(pruned.select(*partial_scores.columns)).union(
            unpruned.select(*partial_scores.columns)
        )
