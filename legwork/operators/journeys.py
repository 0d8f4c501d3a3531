"""Earliest-arrival routing over observed vehicle runs, in rounds as in RAPTOR (Delling et al., 2012).

After round k every place has its earliest arrival with at most k rides. A round boards each vehicle at
the first call that can be caught, and treats all its later calls as candidate arrivals. Rounds repeat until
nothing improves. The last round to improve a place gives the fewest rides that achieve its earliest arrival.

There is one timetable per city, day and hour. Timetables within the group size limit are solved in memory,
with their origins sharded by `lane` so that a large city spreads over many tasks. Oversized timetables run
their rounds as distributed joins.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.times import micros_since_midnight, timestamp_from_day_micros
from legwork.operators.joins import balanced_join
from legwork.operators.sequences import OrderedGroups, apply_per_group
from legwork.operators.transfers import MIN_TRANSFER_SECONDS
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    apply_by_group_size,
    limit,
    repartition_across_tasks,
)
from legwork.schemas import VEHICLE_DAY_KEY

HORIZON_SECONDS = 3600

_TIMETABLE_KEY = ["city_id", "day", "hour"]
_RUN_KEY = ["uniqueid", "run"]
_MICROS_PER_HOUR = 3600 * 10**6
_UNREACHABLE = 2**62
_IS_START = f"departs >= 0 AND departs < {_MICROS_PER_HOUR}"
_MAX_CELLS_PER_BATCH = 2**21
# Per-shard budgets for labels returned and cells scanned per round, as multiples of the group size limit.
_LABELS_PER_ROW = 8
_CELLS_PER_ROW = 256


@dataclass(frozen=True)
class _JourneyConstraints:
    """The latest arrival after the start of the hour and the minimum transfer time, both in microseconds."""

    horizon: int
    change: int


def _build_hourly_timetables(
    calls: DataFrame, constraints: _JourneyConstraints
) -> DataFrame:
    """Explode each call into every `hour` whose journeys can use it.

    `arrives` and `departs` are in microseconds since the start of that hour. A `run` is a vehicle's
    consecutive calls on one route; a ride never spans runs.
    """

    def assign_run_ids(df: DataFrame, split: bool) -> DataFrame:
        vehicle_days = OrderedGroups(VEHICLE_DAY_KEY, ["visit"], split)
        return vehicle_days.with_count(
            df, "run", "NOT previous.bus_id <=> bus_id", carried=["bus_id"]
        )

    arrives, departs = (
        micros_since_midnight("day", column) for column in ("arrival", "departure")
    )
    hours_expr = f"sequence(greatest({arrives} - {constraints.horizon}, 0) DIV {_MICROS_PER_HOUR}, {departs} DIV {_MICROS_PER_HOUR})"
    offset_exprs = [
        f"{arrives} - hour * {_MICROS_PER_HOUR} AS arrives",
        f"{departs} - hour * {_MICROS_PER_HOUR} AS departs",
    ]
    return (
        apply_per_group(calls, VEHICLE_DAY_KEY, assign_run_ids)
        .selectExpr("*", f"explode({hours_expr}) AS hour")
        .selectExpr(*_TIMETABLE_KEY, *_RUN_KEY, "visit", "place", *offset_exprs)
        .filter(
            f"arrives BETWEEN 0 AND {constraints.horizon} OR departs <= {constraints.horizon}"
        )
    )


def _compute_earliest_arrivals(
    calls: dict[str, np.ndarray], origins: np.ndarray, constraints: _JourneyConstraints
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest arrival and its ride count for each origin and place. The count is 0 if there is no arrival.

    `calls` must be in travel order, with `run` ascending and `place` numbered from 0 without gaps.
    """
    runs, places = calls["run"], calls["place"]
    place_order = np.argsort(places)
    place_offsets = np.flatnonzero(np.diff(places[place_order], prepend=-1))
    valid_arrivals = np.where(
        calls["arrives"] <= constraints.horizon, calls["arrives"], _UNREACHABLE
    )[place_order]
    earliest = np.full((len(origins), len(place_offsets)), _UNREACHABLE)
    rides = np.zeros(earliest.shape, np.int32)
    active = np.arange(len(origins))
    earliest[active, origins] = -constraints.change
    for round_num in count(1):
        can_board = calls["departs"] - constraints.change >= earliest[active][:, places]
        last_boarded = np.maximum.accumulate(np.where(can_board, runs, -1), axis=1)
        is_aboard = np.pad(last_boarded[:, :-1] == runs[1:], [(0, 0), (1, 0)])
        candidates = np.minimum.reduceat(
            np.where(is_aboard[:, place_order], valid_arrivals, _UNREACHABLE),
            place_offsets,
            axis=1,
        )
        active_idx, place_idx = np.nonzero(candidates < earliest[active])
        if not len(active_idx):
            return earliest, rides
        (
            earliest[active[active_idx], place_idx],
            rides[active[active_idx], place_idx],
        ) = (candidates[active_idx, place_idx], round_num)
        active = active[np.unique(active_idx)]


def _solve_in_tasks(
    timetables: DataFrame, constraints: _JourneyConstraints
) -> DataFrame:
    def solve_shard(timetable: pa.Table) -> pa.Table:
        timetable = timetable.sort_by(
            [(column, "ascending") for column in ("uniqueid", "visit")]
        )
        calls = {
            name: timetable[name].to_numpy()
            for name in (*_RUN_KEY, "place", "arrives", "departs")
        }
        is_same_run = np.logical_and(
            *(calls[name][1:] == calls[name][:-1] for name in _RUN_KEY)
        )
        calls["run"] = np.cumsum(np.append(False, ~is_same_run), dtype=np.int32)
        place_ids, calls["place"] = np.unique(calls["place"], return_inverse=True)
        shard, num_shards = (timetable[name][0].as_py() for name in ("lane", "lanes"))
        shard_origins = np.unique(calls["place"][timetable["is_start"].to_numpy()])[
            shard::num_shards
        ]
        results = []
        for origins in np.array_split(
            shard_origins,
            len(shard_origins) * len(timetable) // _MAX_CELLS_PER_BATCH + 1,
        ):
            earliest, rides = _compute_earliest_arrivals(calls, origins, constraints)
            label_idx = np.nonzero(rides)
            columns = [
                place_ids[origins[label_idx[0]]],
                place_ids[label_idx[1]],
                earliest[label_idx],
                rides[label_idx],
            ]
            keys = [
                pa.repeat(timetable[name][0], len(label_idx[0]))
                for name in _TIMETABLE_KEY
            ]
            results.append(
                pa.table(
                    [*keys, *columns],
                    [*_TIMETABLE_KEY, "origin", "place", "reached", "rides"],
                )
            )
        return pa.concat_tables(results)

    load_expr = (
        f"origins * greatest(places / {_LABELS_PER_ROW}, calls / {_CELLS_PER_ROW})"
    )
    num_shards_expr = f"int(least(origins, ceil({load_expr} / {limit(timetables.sparkSession, MAX_GROUP_ROWS)}))) AS lanes"
    sizes = (
        timetables.groupBy(*_TIMETABLE_KEY, "place")
        .agg(F.expr(f"bool_or({_IS_START}) AS is_origin"), F.count("*").alias("calls"))
        .groupBy(*_TIMETABLE_KEY)
        .agg(
            F.count_if("is_origin").alias("origins"),
            F.count("*").alias("places"),
            F.sum("calls").alias("calls"),
        )
        .filter("origins > 0")
    )
    sharded = timetables.join(
        broadcast_if_small(
            materialize(sizes.selectExpr(*_TIMETABLE_KEY, num_shards_expr))
        ),
        _TIMETABLE_KEY,
    )
    sharded = sharded.selectExpr(
        "*", f"{_IS_START} AS is_start", "explode(sequence(0, lanes - 1)) AS lane"
    )
    schema = "city_id bigint, day date, hour bigint, origin bigint, place bigint, reached bigint, rides int"
    return (
        repartition_across_tasks(sharded, *_TIMETABLE_KEY, "lane")
        .groupBy(*_TIMETABLE_KEY, "lane")
        .applyInArrow(solve_shard, schema)
    )


def _solve_with_joins(
    timetables: DataFrame, constraints: _JourneyConstraints
) -> DataFrame:
    """Run the RAPTOR rounds as distributed joins.

    An improved place only checks the departures that its previous best arrival, `before`, could not catch.
    """
    timetables = materialize(timetables)
    label_key = [*_TIMETABLE_KEY, "origin", "place"]
    arrivals = timetables.filter(f"arrives <= {constraints.horizon}")
    initial_exprs = [
        f"bigint({-constraints.change}) AS reached",
        "0 AS rides",
        f"{_UNREACHABLE} AS before",
    ]
    initial_labels = timetables.filter(_IS_START).selectExpr(
        *_TIMETABLE_KEY, "place AS origin", "place", *initial_exprs
    )
    best_labels = materialize(initial_labels.distinct())
    for round_num in count(1):
        if (improved := best_labels.filter(F.col("rides") == round_num - 1)).isEmpty():
            return best_labels.filter("rides > 0").drop("before")
        newly_boardable = f"departs - {constraints.change} >= reached AND departs - {constraints.change} < before"
        boarded = (
            balanced_join(
                repartition_across_tasks(improved, *label_key),
                timetables,
                [*_TIMETABLE_KEY, "place"],
                newly_boardable,
            )
            .groupBy(*_TIMETABLE_KEY, "origin", *_RUN_KEY)
            .agg(F.min("visit").alias("boarded"))
        )
        candidates = balanced_join(
            boarded, arrivals, [*_TIMETABLE_KEY, *_RUN_KEY], "visit > boarded"
        )
        previous_best_expr = (
            f"min(if(rides < {round_num}, reached, {_UNREACHABLE})) AS before"
        )
        best_labels = materialize(
            best_labels.drop("before")
            .unionByName(
                candidates.selectExpr(
                    *label_key, "arrives AS reached", f"{round_num} AS rides"
                )
            )
            .groupBy(*label_key)
            .agg(
                F.expr("min(struct(reached, rides)) AS earliest"),
                F.expr(previous_best_expr),
            )
            .select(*label_key, "earliest.*", "before")
        )


def find_reachable_places(
    calls: DataFrame,
    horizon_seconds: int = HORIZON_SECONDS,
    change_seconds: int = MIN_TRANSFER_SECONDS,
) -> DataFrame:
    """Return `city_id, origin, hour_start, destination, arrival, rides` from the materialized vehicle `calls`.

    Journeys start at every place and full hour that has a departure, and arrive at most `horizon_seconds`
    after that hour. They take any number of rides on that day, at least `change_seconds` apart. `arrival` is
    the earliest arrival at each other place, and `rides` is the fewest rides that achieve it.
    """
    if min(horizon_seconds, change_seconds) < 0:
        raise ValueError("times can't be negative")
    constraints = _JourneyConstraints(horizon_seconds * 10**6, change_seconds * 10**6)

    def solve(timetables: DataFrame, split: bool) -> DataFrame:
        return (
            _solve_with_joins(timetables, constraints)
            if split
            else _solve_in_tasks(timetables, constraints)
        )

    return apply_by_group_size(
        materialize(_build_hourly_timetables(calls, constraints)), _TIMETABLE_KEY, solve
    ).selectExpr(
        "city_id",
        "origin",
        f"{timestamp_from_day_micros('day', f'hour * {_MICROS_PER_HOUR}')} AS hour_start",
        "place AS destination",
        f"{timestamp_from_day_micros('day', f'hour * {_MICROS_PER_HOUR} + reached')} AS arrival",
        "rides",
    )
