"""Detect when vehicles passed stops, including between two pings.

At 40 km/h a vehicle covers about 300 metres between pings, so most stops that it drives past have
no ping nearby. Its position is therefore linearly interpolated between consecutive pings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions import geo
from legwork.functions.times import micros_since_midnight
from legwork.operators.joins import balanced_join
from legwork.operators.matching import RADIUS_METRES, TIE_METRES, join_nearby_stops
from legwork.operators.pings import JUMP_METRES_PER_SECOND
from legwork.operators.sequences import OrderedGroups
from legwork.operators.trajectories import build_traces
from legwork.runtime.scratch import materialize
from legwork.schemas import VEHICLE_DAY_KEY

MAX_MOVE_SECONDS = 300

_PASSAGE_KEY = [*VEHICLE_DAY_KEY, "stop_id", "passage"]


def build_moves(
    points: DataFrame, split: bool = False, num_tasks: int | None = None
) -> DataFrame:
    """Return the moves between consecutive trace points. An implausible duration or speed is treated as a break.

    `position` is that of the move's first point. `leaves` is its start time since midnight and `lasts` is
    its duration, both in microseconds.
    """
    start_micros = micros_since_midnight("day", "previous.timestamp")
    return (
        build_traces(points, split, num_tasks)
        .selectExpr(
            *VEHICLE_DAY_KEY,
            "int(position - 1) AS position",
            f"{start_micros} AS leaves",
            f"{micros_since_midnight('day', 'timestamp')} - {start_micros} AS lasts",
            *(f"previous.{axis} AS {axis}1" for axis in "xy"),
            *(f"{axis} AS {axis}2" for axis in "xy"),
        )
        .filter(f"lasts > 0 AND lasts <= {MAX_MOVE_SECONDS * 10**6}")
        .filter(
            f"{geo.distance('x1', 'y1', 'x2', 'y2')} <= {JUMP_METRES_PER_SECOND} * lasts / 1e6"
        )
    )


def detect_stop_passages(
    points: DataFrame,
    stops: DataFrame,
    split: bool = False,
    radius: float = RADIUS_METRES,
    num_tasks: int | None = None,
) -> DataFrame:
    """Return one row per run of a vehicle's consecutive moves within `radius` of a stop, nearest or not.

    `points` are projected pings, and `stops` is a materialized table of `city_id, stop_id, x, y`. `position` is
    that of the passage's first point in the trace. `passed_second` is the time of closest approach in seconds
    since midnight; moves within a millimetre of the closest count as tied, and the earliest is used. `seen` is
    true if a ping was within the radius. If `num_tasks` is given, whole traces are partitioned across that many
    tasks, which bounds how much each task has to sort.
    """
    moves = build_moves(points, split, num_tasks).selectExpr(
        "*", "x1 AS from_x", "y1 AS from_y", "x2 AS to_x", "y2 AS to_y"
    )
    min_endpoint_distance = f"least({geo.distance('x', 'y', 'from_x', 'from_y')}, {geo.distance('x', 'y', 'to_x', 'to_y')})"
    approaches = join_nearby_stops(moves, stops, radius).selectExpr(
        *VEHICLE_DAY_KEY,
        "stop_id",
        "position",
        "metres",
        f"(leaves + {geo.segment_fraction()} * lasts) / 1e6 AS passed_second",
        f"{min_endpoint_distance} <= {radius}D AS seen",
    )
    # If the stops were broadcast, the traces keep their partitioning and Spark skips this shuffle.
    approaches = OrderedGroups(VEHICLE_DAY_KEY, ["position"], split).gather(
        approaches, num_tasks
    )
    stop_groups = OrderedGroups([*VEHICLE_DAY_KEY, "stop_id"], ["position"], split)
    numbered = stop_groups.with_count(
        approaches,
        "passage",
        "NOT previous.position <=> position - 1",
        carried=["position"],
    )
    if split:
        numbered = materialize(numbered)
        min_distances = materialize(
            numbered.groupBy(*_PASSAGE_KEY).agg(F.min("metres").alias("least"))
        )
        numbered = balanced_join(numbered, min_distances, _PASSAGE_KEY)
    else:
        numbered = numbered.withColumn(
            "least", F.min("metres").over(Window.partitionBy(*_PASSAGE_KEY))
        )
    return (
        numbered.groupBy(*_PASSAGE_KEY)
        .agg(
            F.min("position").alias("position"),
            F.expr(
                f"min(if(metres <= least + {TIE_METRES}D, passed_second, NULL)) AS passed_second"
            ),
            F.bool_or("seen").alias("seen"),
        )
        .drop("passage")
    )
