"""Anomaly detection for vehicle days, relative to other days on the same route.

Each day is summarized by tracker health and driving measures. A route's baseline is the median of
each measure, and its spread is the scaled interquartile range; both are robust to outlier days.
A day's score is its largest deviation, and the corresponding measure is reported as the reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.geo import haversine_distance
from legwork.functions.times import seconds_between
from legwork.operators.matching import NetworkIndex, match_pings
from legwork.operators.pings import PLAUSIBLE_SPEED, is_jump
from legwork.operators.sequences import OrderedGroups, apply_per_group

ROUTE_DAY_KEY = ["bus_id", "day", "uniqueid"]

# Minimum spread per measure. A floor is needed because some faults never occur on most routes.
MEASURES = {
    "speed_mean": 2.5,
    "stopping_share": 0.06,
    "off_network_share": 0.06,
    "bad_speed_share": 0.03,
    "repeat_share": 0.03,
    "jump_share": 0.02,
    "silence_share": 0.02,
}

ABNORMAL_SCORE_THRESHOLD = 3.5
PING_GAP_SECONDS = 120
MIN_ROUTE_DAYS = 5

_PINGS_FOR_HALF_WEIGHT = 20
_IQR_PER_SIGMA = 1.349


def compute_daily_measures(pings: DataFrame, index: NetworkIndex) -> DataFrame:
    """Compute `ping_count` and all measures per vehicle, day and route."""
    index = index.sized_for(pings)
    order_cols = ["timestamp", "lon", "lat"]
    gap_seconds = seconds_between("previous.timestamp", "timestamp")
    fault_conditions = {
        "bad_speed_share": f"({PLAUSIBLE_SPEED}) IS NOT TRUE",
        "repeat_share": "previous.timestamp = timestamp",
        "jump_share": is_jump(
            haversine_distance("previous.lon", "previous.lat", "lon", "lat"),
            gap_seconds,
        ),
        "silence_share": f"{gap_seconds} > {PING_GAP_SECONDS}",
    }

    def aggregate_measures(df: DataFrame, split: bool) -> DataFrame:
        match_counts = (
            match_pings(df, index, all_ties=False)
            .groupBy(*ROUTE_DAY_KEY)
            .agg(
                F.count("*").alias("on_network"),
                F.count_if("is_stop").alias("stopping"),
            )
        )
        return (
            OrderedGroups(ROUTE_DAY_KEY, order_cols, split)
            .with_previous(df.select(*ROUTE_DAY_KEY, *order_cols, "speed"), order_cols)
            .groupBy(*ROUTE_DAY_KEY)
            .agg(
                F.count("*").alias("ping_count"),
                F.expr(f"avg(if({PLAUSIBLE_SPEED}, speed, NULL)) AS speed_mean"),
                *(
                    F.expr(f"count_if({condition}) / count(*) AS {name}")
                    for name, condition in fault_conditions.items()
                ),
            )
            .join(match_counts, ROUTE_DAY_KEY, "left")
            .selectExpr(
                "* EXCEPT (on_network, stopping)",
                "coalesce(stopping, 0) / ping_count AS stopping_share",
                "1 - coalesce(on_network, 0) / ping_count AS off_network_share",
            )
        )

    return apply_per_group(pings, ["uniqueid", "day"], aggregate_measures).select(
        *ROUTE_DAY_KEY, "ping_count", *MEASURES
    )


def score_days(
    daily_measures: DataFrame, min_route_days: int = MIN_ROUTE_DAYS
) -> DataFrame:
    """Add `score` (a robust z-score), its `reason`, and an `abnormal` flag.

    `compared_with` is `route`, or `all routes` if the route has fewer than `min_route_days` vehicle
    days. Days with few pings are noisy, so their scores are shrunk. Reads `daily_measures` three times.
    """
    quartiles = F.struct(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in MEASURES)
    )
    route_baselines = (
        daily_measures.groupBy("bus_id")
        .agg(F.count("*").alias("days"), quartiles.alias("norm"))
        .filter(f"days >= {min_route_days}")
    )

    def build_deviation_expr(name: str) -> str:
        spread = f"greatest((norm.{name}[2] - norm.{name}[0]) / {_IQR_PER_SIGMA}D, {MEASURES[name]}D)"
        return f"struct(coalesce(abs({name} - norm.{name}[1]) / {spread}, 0) AS size, '{name}' AS measure)"

    return (
        daily_measures.join(route_baselines, "bus_id", "left")
        .withColumn("norm", F.coalesce("norm", daily_measures.agg(quartiles).scalar()))
        .withColumn(
            "worst",
            F.expr(f"greatest({', '.join(map(build_deviation_expr, MEASURES))})"),
        )
        .withColumn(
            "score",
            F.expr(
                f"worst.size * ping_count / (ping_count + {_PINGS_FOR_HALF_WEIGHT})"
            ),
        )
        .selectExpr(
            *daily_measures.columns,
            "score",
            "worst.measure AS reason",
            f"score > {ABNORMAL_SCORE_THRESHOLD} AS abnormal",
            "if(days IS NULL, 'all routes', 'route') AS compared_with",
        )
    )
