"""Map matching: infer the roads that a vehicle drove between its pings.

This is the hidden Markov model of Newson and Krumm, "Hidden Markov Map Matching Through Noise and
Sparseness" (2009). Every road within the radius of a ping is a candidate, and nearer roads have a higher
emission probability. A transition is more likely the closer its road distance is to the straight-line distance.

Candidates and transitions are built with joins. Vehicles repeat the same transitions daily, so each distinct
pair of segments is routed once. Only decoding the best sequence runs in Python; see `viterbi`.

Each ping has several transitions, so they stay in the task that computes them. Whole vehicle-days are
partitioned into blocks, and roads and routes are replicated to the blocks that need them. Computing the
transitions twice, to request routes and to use them, costs less than materializing and shuffling them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions import geo
from legwork.functions.times import gap_exceeds, seconds_between
from legwork.operators import routing, viterbi
from legwork.operators.matching import NetworkIndex
from legwork.operators.pings import JUMP_METRES, JUMP_METRES_PER_SECOND
from legwork.operators.sequences import OrderedGroups
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import (
    MAX_TRACE_POINTS,
    TASK_ROWS,
    broadcast_if_small,
    apply_by_group_size,
    limit,
    estimate_task_count,
)
from legwork.schemas import VEHICLE_DAY_KEY

GPS_NOISE_METRES = 10.0
TYPICAL_DETOUR_METRES = 40.0
MAX_GAP_SECONDS = 300

_COST_SCALE = 10**6
_FIX_ORDER = ["timestamp", "x", "y"]
_SEGMENT_KEY = ["city_id", "road_id", "segment"]
_FROM_SEGMENT_KEY = ["city_id", "from_road", "from_segment"]
_SEGMENT_PAIR_KEY = [*_FROM_SEGMENT_KEY, "road_id", "segment"]
_SHARES_PER_BLOCK = 8


def _with_block(points: DataFrame, num_tasks: int) -> DataFrame:
    """Assign each vehicle-day to one of `num_tasks` blocks.

    Vehicles on the same route share roads, so they are co-located in a few blocks.
    """
    vehicle_key = ["city_id", "uniqueid"]
    rows_per_share = limit(points.sparkSession, TASK_ROWS) // _SHARES_PER_BLOCK + 1
    offset_expr = (
        "sum(pings) OVER (PARTITION BY city_id ORDER BY bus_id, uniqueid) - pings"
    )
    vehicle_shares = materialize(
        points.groupBy(*vehicle_key)
        .agg(F.count("*").alias("pings"), F.min("bus_id").alias("bus_id"))
        .selectExpr(
            f"xxhash64({', '.join(vehicle_key)}) AS vehicle",
            f"hash(city_id) + ({offset_expr}) DIV {rows_per_share} AS first_share",
            f"pings DIV {rows_per_share} + 1 AS shares",
        )
        .dropDuplicates(["vehicle"])
    )
    block_expr = f"coalesce(int(pmod(first_share + pmod(unix_date(day), shares), {num_tasks})), 0) AS block"
    keyed_points = points.withColumn("vehicle", F.xxhash64(*vehicle_key))
    return keyed_points.join(broadcast_if_small(vehicle_shares), "vehicle").selectExpr(
        *points.columns, block_expr
    )


def build_candidate_transitions(
    points: DataFrame,
    index: NetworkIndex,
    max_silence: int,
    split: bool,
    num_tasks: int,
) -> DataFrame:
    """Return one row per fix, candidate road, and candidate road of the previous fix.

    A fix is a distinct ping with a road within the radius; on each such road it has one nearest point, a
    `fraction` of the way along a `segment`. The `from_` columns are null after a gap of over `max_silence` seconds.
    `max_metres` is the maximum distance from the previous fix that doesn't count as a GPS jump.

    The result is partitioned by `block` into `num_tasks` partitions. A block holds whole vehicle-days, or
    whole chunks if `split` is set.
    """
    keys = VEHICLE_DAY_KEY if split else [*VEHICLE_DAY_KEY, "block"]
    vehicle_days = OrderedGroups(keys, _FIX_ORDER, split)
    fix_key = [*keys, *_FIX_ORDER]
    within_radius = f"{geo.segment_distance()} <= {index.radius}D"
    if split:
        pairs = index.join(points, index.roads, within_radius, "inner")
    else:
        pairs = index.join_in_blocks(
            _with_block(points, num_tasks), index.roads, within_radius, num_tasks
        )
    candidates = pairs.selectExpr(
        *(f"point.{column}" for column in fix_key),
        "road_id",
        "segment",
        f"{geo.segment_distance()} AS off_metres",
        f"{geo.segment_fraction()} AS fraction",
    )
    fixes = (
        candidates.groupBy(*fix_key, "road_id")
        .agg(F.expr("min(struct(off_metres, road_id, segment, fraction)) AS spot"))
        .groupBy(*fix_key)
        .agg(F.collect_list("spot").alias("spots"))
    )
    previous_candidates_expr = f"if({gap_exceeds('previous.timestamp', 'timestamp', max_silence)}, NULL, previous.spots)"
    elapsed_seconds = seconds_between("previous.timestamp", "timestamp")
    transitions = (
        vehicle_days.with_count(fixes, "position", carried=[*_FIX_ORDER, "spots"])
        .selectExpr("*", f"explode_outer({previous_candidates_expr}) AS before")
        .selectExpr(
            *keys,
            f"(position - 1) DIV {limit(points.sparkSession, MAX_TRACE_POINTS)} AS piece",
            "position",
            "timestamp",
            f"greatest({JUMP_METRES}D, {JUMP_METRES_PER_SECOND}D * {elapsed_seconds}) AS max_metres",
            f"{geo.distance('previous.x', 'previous.y', 'x', 'y')} AS straight_metres",
            "before.road_id AS from_road",
            "before.segment AS from_segment",
            "before.fraction AS from_fraction",
            "inline(spots)",
        )
    )
    if not split:
        return transitions
    block_expr = F.pmod(F.hash(*viterbi.CHUNK_KEY), F.lit(num_tasks))
    return (
        materialize(transitions)
        .withColumn("block", block_expr)
        .repartitionById(num_tasks, "block")
    )


def route_segment_pairs(transitions: DataFrame, graph: DataFrame) -> DataFrame:
    """Return the shortest route for each segment pair in `transitions`, with the endpoints (0 or 1) it connects."""
    endpoints = graph.selectExpr(
        *_SEGMENT_KEY,
        "length",
        "array(struct(node1 AS node, x1 AS x, y1 AS y), struct(node2 AS node, x2 AS x, y2 AS y))",
    )
    requests = (
        transitions.groupBy(*_SEGMENT_PAIR_KEY)
        .agg(F.max("max_metres").alias("max_metres"))
        .join(
            endpoints.toDF(*_FROM_SEGMENT_KEY, "from_length", "origins"),
            _FROM_SEGMENT_KEY,
        )
        .join(endpoints.toDF(*_SEGMENT_KEY, "length", "targets"), _SEGMENT_KEY)
        .selectExpr("* EXCEPT (origins)", "posexplode(origins) AS (leaves_by, origin)")
        .selectExpr("* EXCEPT (targets)", "posexplode(targets) AS (enters_by, target)")
    )
    return (
        routing.shortest_routes(requests, graph)
        .groupBy(*_SEGMENT_PAIR_KEY)
        .agg(
            F.expr(
                "min(struct(metres, leaves_by, enters_by, from_length, length, via)) AS best"
            )
        )
        .select(*_SEGMENT_PAIR_KEY, "best.*")
    )


def _with_costs(transitions: DataFrame, routes: DataFrame) -> DataFrame:
    """Add emission (`spot_cost`) and transition (`move_cost`) costs as integer-scaled negative log-likelihoods.

    The transition cost is null if there is no route within `max_metres`.
    """
    is_same_segment = "from_road = road_id AND from_segment = segment"
    road_metres = f"""CASE
        WHEN {is_same_segment} THEN abs(fraction - from_fraction) * length
        WHEN metres <= max_metres
        THEN abs(leaves_by - from_fraction) * from_length + metres + abs(fraction - enters_by) * length
    END"""
    return transitions.join(
        routes.hint("shuffle_hash"), ["block", *_SEGMENT_PAIR_KEY], "left"
    ).selectExpr(
        "block",
        *viterbi.CHUNK_KEY,
        "position",
        "timestamp",
        "road_id",
        "segment",
        "from_road",
        f"if({is_same_segment}, NULL, via) AS via",
        f"bigint(if({is_same_segment}, 0, coalesce(array_size(via) + 1, 0))) AS steps",
        f"bigint(rint(pow(off_metres / {GPS_NOISE_METRES}D, 2) / 2 * {_COST_SCALE})) AS spot_cost",
        f"bigint(rint(abs({road_metres} - straight_metres) / {TYPICAL_DETOUR_METRES}D * {_COST_SCALE})) AS move_cost",
    )


def _expand_to_steps(best_path: DataFrame) -> DataFrame:
    """Return one row per segment entered along `best_path`. A transition within a segment has no `via` and adds no row."""
    current_segment = "array(struct(road_id, segment))"
    return (
        best_path.withColumn(
            "driven",
            F.expr(
                f"if(position = chain, {current_segment}, concat(via, {current_segment}))"
            ),
        )
        .selectExpr(
            "*",
            "size(driven) - 1 AS last_place",
            "posexplode(driven) AS (place, entered)",
        )
        .withColumn("step", F.expr("coalesce(int(steps - last_place + place), 0)"))
        .selectExpr(
            *viterbi.CHUNK_KEY,
            "chain",
            "step",
            "entered.*",
            "timestamp",
            "place = last_place AS observed",
        )
    )


def _renumber_steps_across_chunks(steps: DataFrame) -> DataFrame:
    """Offset each chain's step numbers so that they continue from one chunk to the next."""
    steps = materialize(steps)
    chunk_chain_key = [*viterbi.CHUNK_KEY, "chain"]
    chain_window = Window.partitionBy(*VEHICLE_DAY_KEY, "chain").orderBy("piece")
    offsets = (
        steps.groupBy(*chunk_chain_key)
        .count()
        .withColumn("earlier", F.sum("count").over(chain_window) - F.col("count"))
    )
    return (
        steps.join(offsets, chunk_chain_key)
        .withColumn("step", F.expr("int(step + earlier)"))
        .select(*steps.columns)
    )


def _decode_paths(
    transitions: DataFrame, graph: DataFrame, num_tasks: int
) -> DataFrame:
    """Return the steps of the most likely paths through the output of `build_candidate_transitions`.

    A single pass finds both the segment pairs to route and the vehicle-days that span several chunks.
    """
    long_day_expr = (
        f"if(piece = 1, struct({', '.join(VEHICLE_DAY_KEY)}), NULL) AS long_day"
    )
    requests = materialize(
        transitions.groupBy("block", *_SEGMENT_PAIR_KEY, F.expr(long_day_expr)).agg(
            F.max("max_metres").alias("max_metres")
        )
    )
    routes = (
        requests.select("block", *_SEGMENT_PAIR_KEY)
        .repartition(*_SEGMENT_PAIR_KEY)
        .distinct()
    )
    routes = routes.join(route_segment_pairs(requests, graph), _SEGMENT_PAIR_KEY)
    long_days = requests.filter("long_day IS NOT NULL").select("long_day.*")
    if long_days.isEmpty():
        return _expand_to_steps(
            viterbi.find_most_likely_path(
                _with_costs(transitions, routes.repartitionById(num_tasks, "block"))
            )
        ).drop("piece")
    scored = _with_costs(
        transitions, materialize(routes).repartitionById(num_tasks, "block")
    )
    long_days = materialize(long_days.distinct())
    single_chunk, multi_chunk = (
        scored.join(broadcast_if_small(long_days), VEHICLE_DAY_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    multi_chunk_steps = _renumber_steps_across_chunks(
        _expand_to_steps(viterbi.find_most_likely_path(multi_chunk, long_days))
    )
    return (
        _expand_to_steps(viterbi.find_most_likely_path(single_chunk))
        .unionByName(multi_chunk_steps)
        .drop("piece")
    )


def match_road_paths(
    pings: DataFrame,
    index: NetworkIndex,
    graph: DataFrame,
    max_silence: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return the segments that each vehicle most likely drove on each day, one row per `chain` and `step`.

    Consecutive steps of a chain share a vertex. A chain only breaks where no route is feasible in the
    elapsed time, or at a gap of over `max_silence` seconds, after which the shortest path would be
    unreliable. `timestamp` is that of the first ping on or after the segment, and `observed` is false
    for a segment that was traversed between two pings.
    """
    index, num_tasks = index.sized_for(pings), estimate_task_count(pings)
    graph = materialize(
        graph.select(*_SEGMENT_KEY, "length", "node1", "x1", "y1", "node2", "x2", "y2")
    )

    def match_paths(points: DataFrame, split: bool) -> DataFrame:
        return _decode_paths(
            build_candidate_transitions(points, index, max_silence, split, num_tasks),
            graph,
            num_tasks,
        )

    return apply_by_group_size(index.locate(pings), VEHICLE_DAY_KEY, match_paths)
