"""Traffic state clustering: k-means on the speed profile of each route and hour."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from legwork.operators.matching import STOPPING_SPEED
from legwork.operators.pings import PLAUSIBLE_SPEED
from legwork.runtime.scratch import materialize

FEATURES = ("speed_mean", "speed_sd", "slow_share")

Point = list[float]

_CONVERGENCE_THRESHOLD = 0.005


def build_hourly_profiles(pings: DataFrame, min_pings: int = 20) -> DataFrame:
    """Compute speed features for each route and hour of day with at least `min_pings` plausible speeds.

    Features are derived from integer sums, so identical inputs give identical features regardless of partitioning.
    """
    return (
        pings.filter(PLAUSIBLE_SPEED)
        .groupBy("bus_id", F.hour("timestamp").alias("hour"))
        .agg(
            F.count("*").alias("pings"),
            F.expr("sum(speed) / count(*) AS speed_mean"),
            F.expr(
                "sqrt(greatest(0, sum(speed * speed) / count(*) - pow(sum(speed) / count(*), 2))) AS speed_sd"
            ),
            F.expr(f"count_if(speed <= {STOPPING_SPEED}) / count(*) AS slow_share"),
        )
        .filter(f"pings >= {min_pings}")
        .drop("pings")
    )


def _squared_distances_expr(centroids: list[Point], stddevs: list[float]) -> str:
    """Build a SQL array of standardised squared distances to each centroid, ignoring zero-variance features."""

    def distance_expr(centroid: Point) -> str:
        terms = zip(FEATURES, centroid, stddevs)
        return (
            " + ".join(
                f"pow(({name} - {mean}D) / {stddev}D, 2)"
                for name, mean, stddev in terms
                if stddev
            )
            or "0D"
        )

    return f"array({', '.join(map(distance_expr, centroids))})"


def _summarise_clusters(
    profiles: DataFrame, label_expr: str, previous_label_expr: str
) -> list[Row]:
    """Collect one row per cluster with its `centre`, its `size` and the number of rows that `moved` into it."""
    labelled = profiles.selectExpr(
        "*", f"{label_expr} AS label", f"{previous_label_expr} AS label_before"
    )
    summary = labelled.groupBy("label").agg(
        F.array(*map(F.avg, FEATURES)).alias("centre"),
        F.count("*").alias("size"),
        F.expr("count_if(label != label_before) AS moved"),
    )
    return sorted(summary.collect())


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Point], stddevs: list[float], k: int
) -> list[Point]:
    """Reseed empty clusters by farthest-point selection until there are `k` centroids or no distinct points remain."""
    while len(centroids) < k:
        min_dist = f"array_min({_squared_distances_expr(centroids, stddevs)})"
        farthest = profiles.agg(
            F.expr(
                f"max(struct({min_dist} AS gap, array({', '.join(FEATURES)}) AS point))"
            )
        ).first()[0]
        if farthest.gap < 1e-20:
            break
        centroids = [*centroids, farthest.point]
    return centroids


def assign_states(profiles: DataFrame, num_states: int = 4) -> DataFrame:
    """Cluster the profiles and add a `state` column, numbered from 1 for the slowest cluster.

    Lloyd's algorithm is initialised from mean-speed quantiles. Unlike random initialisation this is
    deterministic, and it gives tighter clusters than binning by speed alone. Each iteration is one
    aggregation returning a row per state and reduces within-cluster variance, so convergence is guaranteed.
    """
    profiles = materialize(profiles)
    stddevs, quantiles = profiles.agg(
        F.array(*map(F.stddev_pop, FEATURES)),
        F.percentile_approx(
            "speed_mean", [i / num_states for i in range(1, num_states)]
        ),
    ).first()
    if quantiles is None:
        return profiles.selectExpr("*", "1 AS state")

    label_expr = " + ".join(
        ["1", *(f"int(speed_mean > {quantile}D)" for quantile in quantiles)]
    )
    clusters = _summarise_clusters(profiles, label_expr, label_expr)
    while True:
        centroids = _reseed_empty_clusters(
            profiles, [cluster.centre for cluster in clusters], stddevs, num_states
        )
        distances = _squared_distances_expr(centroids, stddevs)
        new_label_expr = f"array_position({distances}, array_min({distances}))"
        new_clusters = _summarise_clusters(profiles, new_label_expr, label_expr)
        moved_fraction = sum(cluster.moved for cluster in new_clusters) / sum(
            cluster.size for cluster in new_clusters
        )
        if moved_fraction <= _CONVERGENCE_THRESHOLD and len(centroids) == len(clusters):
            break
        label_expr, clusters = new_label_expr, new_clusters

    labels_by_speed = ", ".join(
        str(cluster.label)
        for cluster in sorted(clusters, key=lambda cluster: cluster.centre)
    )
    return profiles.selectExpr(
        "*",
        f"int(array_position(array({labels_by_speed}), int({label_expr}))) AS state",
    )
