"""Match stop visits to trips to derive the observed timetable and trip completion metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.times import format_service_time
from legwork.operators.joins import balanced_join, interval_join
from legwork.operators.sequences import OrderedGroups, apply_per_group
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import MAX_GROUP_ROWS, limit

TRIP_KEY = ["uniqueid", "trip"]

_STOP_PATTERN_KEY = ["bus_id", "direction"]


def assign_visits_to_trips(visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the visits that match a trip, materialized with their `trip` and 1-based `stop_sequence`.

    A visit matches a trip with the same vehicle, route and direction whose time range contains its arrival.
    If several trips match, the first is used.
    """
    join_keys = ["uniqueid", *_STOP_PATTERN_KEY]
    matches = interval_join(
        visits,
        trips.select(*join_keys, "trip", "started", "ended"),
        join_keys,
        "arrival",
    )
    trip_visits = materialize(
        matches.groupBy(*visits.columns).agg(F.min("trip").alias("trip"))
    )

    def add_stop_sequence(df: DataFrame, split: bool) -> DataFrame:
        return OrderedGroups(TRIP_KEY, ["arrival", "visit"], split).with_count(
            df, "stop_sequence"
        )

    return materialize(apply_per_group(trip_visits, TRIP_KEY, add_stop_sequence))


def stop_times(visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per halt for trips that halt at two or more distinct stops.

    A trip's `service_day` is the day of its first halt. Times are relative to the start of that day, so
    00:10 on the following day is `24:10:00`.
    """
    halts = assign_visits_to_trips(visits.filter("halted"), trips)
    service_days = (
        halts.groupBy(*TRIP_KEY)
        .agg(
            F.min("day").alias("service_day"),
            F.expr("min(stop_id) < max(stop_id) AS goes_somewhere"),
        )
        .filter("goes_somewhere")
    )
    return balanced_join(halts, materialize(service_days), TRIP_KEY).selectExpr(
        "city_id",
        *_STOP_PATTERN_KEY,
        "service_day",
        *TRIP_KEY,
        "int(stop_sequence) AS stop_sequence",
        "stop_id",
        *(
            f"{format_service_time('service_day', column)} AS {column}_time"
            for column in ("arrival", "departure")
        ),
    )


def build_stop_patterns(route_stops: DataFrame) -> DataFrame:
    """Assign each `place` a 1-based `step` within its route and direction, ordered by its first stop's `position`."""
    window = Window.partitionBy(*_STOP_PATTERN_KEY).orderBy("position")
    first_positions = route_stops.groupBy("city_id", *_STOP_PATTERN_KEY, "place").agg(
        F.min("position").alias("position")
    )
    return first_positions.select(
        "city_id",
        *_STOP_PATTERN_KEY,
        "place",
        F.row_number().over(window).alias("step"),
    )


def _longest_increasing_subsequences(steps: DataFrame) -> DataFrame:
    """Return `uniqueid, trip, followed`, with the length of the longest increasing subsequence of each trip's `step`s.

    Patience sorting tracks the smallest tail value for each subsequence length. That array is no longer
    than the stop pattern, so a trip of any length can be processed one block of visits at a time.
    """
    block_expr = F.expr(
        f"(stop_sequence - 1) DIV {limit(steps.sparkSession, MAX_GROUP_ROWS)} AS block"
    )
    ordered_steps = F.expr(
        "sort_array(collect_list(struct(stop_sequence, step))).step AS steps"
    )
    blocks = materialize(steps.groupBy(*TRIP_KEY, block_expr).agg(ordered_steps))
    smaller_tails = "filter(piles, pile -> pile < step)"
    updated_tails = f"concat({smaller_tails}, array(step), slice(piles, size({smaller_tails}) + 2, size(piles)))"
    tails_expr = f"aggregate(coalesce(steps, array()), coalesce(ends, array()), (piles, step) -> {updated_tails}) AS ends"
    state = (
        blocks.filter("block = 0")
        .selectExpr("*", "CAST(NULL AS ARRAY<INT>) AS ends")
        .selectExpr(*TRIP_KEY, tails_expr)
    )
    for block_id in range(1, (blocks.agg(F.max("block")).first()[0] or 0) + 1):
        state = materialize(
            state.join(
                blocks.filter(F.col("block") == block_id), TRIP_KEY, "full"
            ).selectExpr(*TRIP_KEY, tails_expr)
        )
    return state.selectExpr(*TRIP_KEY, "size(ends) AS followed")


def compute_trip_completion(
    visits: DataFrame, trips: DataFrame, stop_patterns: DataFrame
) -> DataFrame:
    """Compute completion metrics for each trip that has a stop pattern.

    `trips` should already be materialized. `visits` must have a `place` column and need not be halts.

    `followed` is the largest number of places visited in pattern order, not necessarily consecutively.
    `missed_start` and `missed_end` count the unvisited places at each end of the pattern, or are null if none is visited.
    `extra_places` counts the visited places that are not in the pattern.
    """
    stop_patterns = materialize(stop_patterns)
    trip_visits = assign_visits_to_trips(
        visits.select(
            "uniqueid", *_STOP_PATTERN_KEY, "day", "visit", "arrival", "place"
        ),
        trips,
    )
    steps = materialize(
        balanced_join(
            trip_visits, stop_patterns.drop("city_id"), [*_STOP_PATTERN_KEY, "place"]
        )
    )
    step_stats = steps.groupBy(*TRIP_KEY).agg(
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count_distinct("step").alias("steps"),
    )
    pattern_lengths = stop_patterns.groupBy("city_id", *_STOP_PATTERN_KEY).agg(
        F.max("step").alias("course_places")
    )
    return (
        balanced_join(
            trips.select(*TRIP_KEY, *_STOP_PATTERN_KEY),
            materialize(pattern_lengths),
            _STOP_PATTERN_KEY,
        )
        .join(
            trip_visits.groupBy(*TRIP_KEY).agg(
                F.count_distinct("place").alias("places")
            ),
            TRIP_KEY,
            "left",
        )
        .join(step_stats, TRIP_KEY, "left")
        .join(_longest_increasing_subsequences(steps), TRIP_KEY, "left")
        .fillna(0, ["places", "steps", "followed"])
        .selectExpr(
            "city_id",
            *_STOP_PATTERN_KEY,
            *TRIP_KEY,
            "course_places",
            "followed",
            "followed / course_places AS completion",
            "first_step - 1 AS missed_start",
            "course_places - last_step AS missed_end",
            "int(places - steps) AS extra_places",
        )
    )
