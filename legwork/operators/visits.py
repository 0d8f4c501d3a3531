"""Stop visit detection and the service metrics derived from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.times import seconds_between
from legwork.operators.joins import balanced_join
from legwork.operators.legs import TRACK_ORDER
from legwork.operators.sequences import OrderedGroups, apply_per_group, with_copies
from legwork.runtime.sizing import repartition_across_tasks
from legwork.schemas import VEHICLE_DAY_KEY

ROUTE_DIRECTION_KEY = ["city_id", "bus_id", "direction"]
ROUTE_STOP_KEY = [*ROUTE_DIRECTION_KEY, "stop_id"]

_ROUTES_PER_BLOCK = 256


def stop_visits(matched: DataFrame, split: bool = False) -> DataFrame:
    """Sessionise a vehicle's consecutive pings at the same stop and on the same route into one row per visit.

    A step for `apply_per_vehicle_day`; each ping must be matched to at most one stop. `halted`
    distinguishes stopping from driving past.
    """
    is_visit_start = "stop_id IS NOT NULL AND NOT (previous.stop_id <=> stop_id AND previous.bus_id <=> bus_id)"
    pings = with_copies(
        matched, [*VEHICLE_DAY_KEY, *TRACK_ORDER, "direction", "is_stop"], merge=split
    )
    return (
        OrderedGroups(VEHICLE_DAY_KEY, TRACK_ORDER, split)
        .with_count(pings, "visit", is_visit_start, carried=["bus_id", "stop_id"])
        .filter("stop_id IS NOT NULL")
        .groupBy(*VEHICLE_DAY_KEY, F.expr("int(visit) AS visit"), "bus_id", "stop_id")
        .agg(
            F.min("direction").alias("direction"),
            F.min("timestamp").alias("arrival"),
            F.max("timestamp").alias("departure"),
            F.expr(
                f"{seconds_between('min(timestamp)', 'max(timestamp)')} AS dwell_seconds"
            ),
            F.bool_or("is_stop").alias("halted"),
        )
    )


def with_place(df: DataFrame, stop_groups: DataFrame) -> DataFrame:
    """Add `place`, the id of the stored stop group that contains each row's stop."""
    place_lookup = stop_groups.selectExpr(
        "city_id", "id AS stop_id", "group_id AS place"
    )
    return balanced_join(df, place_lookup, ["city_id", "stop_id"])


def summarise_stop_service(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute service counts and median dwell time per stop. Unvisited stops get zero counts."""
    count_exprs = {
        "visit_count": F.count("*"),
        "halted_count": F.count_if("halted"),
        "route_count": F.count_distinct("bus_id"),
        "day_count": F.count_distinct("day"),
    }
    stop_stats = visits.groupBy("city_id", "stop_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.expr("median(if(halted, dwell_seconds, NULL)) AS dwell_median"),
    )
    all_stops = stops.selectExpr("city_id", "id AS stop_id", "name")
    return all_stops.join(stop_stats, ["city_id", "stop_id"], "left").fillna(
        0, list(count_exprs)
    )


def compute_headways(visits: DataFrame) -> DataFrame:
    """Compute the time between consecutive arrivals per route, direction, stop and day.

    Only visits that directly follow a different vehicle, the `leader`, are returned.
    """
    partition_key = [*ROUTE_STOP_KEY, "day"]

    def compute_group_headways(df: DataFrame, split: bool) -> DataFrame:
        return (
            OrderedGroups(partition_key, ["arrival", "uniqueid", "visit"], split)
            .with_previous(df, ["arrival", "uniqueid"])
            .filter("previous.uniqueid != uniqueid")
            .selectExpr(
                *VEHICLE_DAY_KEY,
                "visit",
                "bus_id",
                "direction",
                "stop_id",
                "arrival",
                "previous.uniqueid AS leader",
                f"{seconds_between('previous.arrival', 'arrival')} AS headway_seconds",
            )
        )

    return apply_per_group(
        visits.filter("direction IS NOT NULL"), partition_key, compute_group_headways
    )


def summarise_headways(headways: DataFrame) -> DataFrame:
    """Aggregate headways per route, direction and stop. `expected_wait` assumes passengers arrive at random."""
    return headways.groupBy(*ROUTE_STOP_KEY).agg(
        F.count("*").alias("headway_count"),
        F.avg("headway_seconds").alias("headway_mean"),
        F.median("headway_seconds").alias("headway_median"),
        F.max("headway_seconds").alias("headway_max"),
        F.expr(
            "try_divide(sum(headway_seconds * headway_seconds), 2 * sum(headway_seconds)) AS expected_wait"
        ),
    )


def detect_bunching(
    headways: DataFrame, min_headways: int = 5, threshold_ratio: float = 0.25
) -> DataFrame:
    """Return the headways shorter than `threshold_ratio` times the median for their route, direction and stop."""
    headway_stats = summarise_headways(headways).filter(
        f"headway_count >= {min_headways}"
    )
    return (
        headways.join(headway_stats, ROUTE_STOP_KEY)
        .filter(f"headway_seconds < {threshold_ratio}D * headway_median")
        .select(*headways.columns, "headway_median")
    )


def stop_offsets(matched: DataFrame, split: bool = False) -> DataFrame:
    """Compute the seconds from the start of each vehicle's run along a route to its first arrival at each stop.

    A step for `apply_per_vehicle_day`, like `stop_visits`. `opens_run` flags the first stop of each run.
    """
    return offsets_of_visits(stop_visits(matched, split), split)


def offsets_of_visits(visits: DataFrame, split: bool = False) -> DataFrame:
    """Compute `stop_offsets` from precomputed visits."""
    is_run_start = (
        "NOT (previous.bus_id <=> bus_id AND previous.direction <=> direction)"
    )
    directed_visits = visits.filter("direction IS NOT NULL")
    run_window = f"PARTITION BY {', '.join(VEHICLE_DAY_KEY)}, run"
    return (
        OrderedGroups(VEHICLE_DAY_KEY, ["visit"], split)
        .with_count(
            directed_visits, "run", is_run_start, carried=["bus_id", "direction"]
        )
        .groupBy(*VEHICLE_DAY_KEY, "run", "bus_id", "direction", "stop_id")
        .agg(F.min("arrival").alias("arrival"), F.min("visit").alias("visit"))
        .selectExpr(
            *ROUTE_STOP_KEY,
            f"{seconds_between(f'min(arrival) OVER ({run_window})', 'arrival')} AS offset_seconds",
            f"visit = min(visit) OVER ({run_window}) AS opens_run",
        )
    )


def route_stop_sequences(offsets: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Rank stops by median offset per route and direction, keeping those on at least `min_share` of the runs."""
    route_window = Window.partitionBy(*ROUTE_DIRECTION_KEY)
    return (
        offsets.groupBy(*ROUTE_STOP_KEY)
        .agg(
            F.count("*").alias("run_count"),
            F.count_if("opens_run").alias("opened"),
            F.median("offset_seconds").alias("offset_median"),
        )
        .withColumn("route_runs", F.sum("opened").over(route_window))
        .filter(f"run_count >= {min_share}D * route_runs")
        .withColumn(
            "position",
            F.row_number().over(route_window.orderBy("offset_median", "stop_id")),
        )
        .select(*ROUTE_STOP_KEY, "position", "run_count", "offset_median")
    )


def get_served_stops(visits: DataFrame) -> DataFrame:
    """Return the distinct `city_id, bus_id, stop_id` combinations where a vehicle on the route halted."""
    return visits.filter("halted").select("city_id", "bus_id", "stop_id").distinct()


def find_route_overlaps(served_stops: DataFrame) -> DataFrame:
    """Find route pairs that share stops, with the Jaccard similarity of their stop sets.

    Reads `served_stops` more than once. The self-join is keyed on stop, so it only pairs overlapping routes.
    Routes at large interchanges are salted into blocks to spread their pairs across tasks.
    """
    stop_key = ["city_id", "stop_id"]
    stop_counts = served_stops.groupBy("bus_id").agg(F.count("*").alias("stop_count"))
    shared_stops = (
        served_stops.groupBy(*stop_key)
        .agg(F.count("*").alias("routes"))
        .filter("routes > 1")
    )
    route_stops = served_stops.join(stop_counts, "bus_id").join(
        shared_stops.selectExpr(
            *stop_key, f"int(ceil(routes / {_ROUTES_PER_BLOCK})) AS blocks"
        ),
        stop_key,
    )
    left = route_stops.selectExpr(
        *stop_key,
        "bus_id AS route_a",
        "stop_count AS stops_a",
        "pmod(hash(bus_id), blocks) AS block",
    )
    right = route_stops.selectExpr(
        *stop_key,
        "bus_id AS route_b",
        "stop_count AS stops_b",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    return (
        repartition_across_tasks(left, *stop_key, "block")
        .join(right.hint("merge"), [*stop_key, "block"])
        .filter("route_a < route_b")
        .groupBy("city_id", "route_a", "route_b")
        .agg(
            F.count("*").alias("shared_stops"),
            F.expr("count(*) / (max(stops_a + stops_b) - count(*)) AS overlap"),
        )
    )
