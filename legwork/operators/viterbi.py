"""The cheapest sequence of roads through a vehicle's day, by Viterbi's algorithm, for a day of any length.

The input is moves: one row per fix, road that it may be on, and road that the fix before may be on.
A day is cut into pieces, and a task only holds one at a time. If a day has several, each piece is
first summed up by its best costs from every road of entry to every road of exit. Those few rows are
chained per day, which fixes the roads at the cuts. Costs are integers and ties go to the least roads
from the end backwards, so the result is the same wherever the cuts fall.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, repartition_across_tasks
from legwork.schemas import VEHICLE_DAY_KEY

CHUNK_KEY = [*VEHICLE_DAY_KEY, "piece"]

_TRANSITION_COLUMNS = ["position", "road_id", "from_road", "spot_cost", "move_cost"]
_TRAVERSAL_COLUMNS = [
    "entry_road",
    "exit_road",
    "first_break",
    "last_break",
    "head_cost",
    "head_rank",
    "exit_cost",
]
_BOUNDARY_COLUMNS = ["entry_road", "exit_road", "entry_chain"]
_ENTRY = -1


class _ForwardPass:
    """The forward pass over a piece's sorted moves, from the road `entry`. Where no move is possible, a chain ends.

    `best` has the cost and row of each road at the last fix, and `ends` those at which earlier chains end.
    """

    def __init__(self, moves: dict[str, list], entry: int | None):
        positions, roads, from_roads, spot_costs, move_costs = moves.values()
        self.came_from = {}
        self.ends = []
        self.breaks = []
        self.best = {entry: (0, _ENTRY)}
        for position, rows in groupby(range(len(roads)), positions.__getitem__):
            rows, reached, best = list(rows), {}, self.best
            for row in rows:
                if move_costs[row] is not None and from_roads[row] in best:
                    cost, self.came_from[row] = best[from_roads[row]]
                    offer = (cost + move_costs[row] + spot_costs[row], row)
                    reached[roads[row]] = min(offer, reached.get(roads[row], offer))
            if not reached:
                self.ends.append(min(best.values()))
                self.breaks.append(position)
            self.best = reached or {roads[row]: (spot_costs[row], row) for row in rows}

    def back_from(self, row: int) -> Iterator[int]:
        while row != _ENTRY:
            yield row
            row = self.came_from.get(row, _ENTRY)


def _build_keyed_table(
    source: pa.Table, keys: list[str], names: list[str], rows: list[tuple]
) -> pa.Table:
    """Rows of integers, after the `keys` that all of `source` shares."""
    table = source.select(keys).take(np.zeros(len(rows), int))
    for name, values in zip(names, zip(*rows)):
        table = table.append_column(name, pa.array(values, pa.int64()))
    return table


def _compute_chunk_traversals(piece: pa.Table) -> pa.Table:
    """Each way through a piece. Its head is the chain that comes in; it ends at the exit, or before `first_break`."""
    moves = piece.select(_TRANSITION_COLUMNS).to_pydict()
    ways = []
    entries = set(moves["from_road"][: moves["position"].count(moves["position"][0])])
    for entry in entries:
        walk = _ForwardPass(moves, entry)
        breaks = walk.breaks or [None]
        for exit_road, arrival in walk.best.items():
            head_cost, row = walk.ends[0] if walk.ends else arrival
            head = [
                *(moves["road_id"][earlier] for earlier in walk.back_from(row)),
                entry,
            ]
            ways.append(
                (head, (entry, exit_road, breaks[0], breaks[-1], head_cost), arrival[0])
            )
    ranked = enumerate(sorted(ways, key=itemgetter(0)))
    return _build_keyed_table(
        piece,
        CHUNK_KEY,
        _TRAVERSAL_COLUMNS,
        [(*way, rank, exit_cost) for rank, (_, way, exit_cost) in ranked],
    )


def _resolve_chunk_boundaries(crossings: pa.Table) -> pa.Table:
    """Chain the crossings of one day. Gives each piece its roads of entry and exit, and the chain that comes in."""
    arrivals, history = {None: (0, None, None)}, []
    for piece, ways in groupby(
        crossings.sort_by("piece").to_pylist(), itemgetter("piece")
    ):
        # After a silence there is no road of entry, and the chain before ends on its cheapest road.
        cheapest, offers = min(arrivals, key=lambda road: (arrivals[road][0], road)), {}
        for way in ways:
            if (
                entry := cheapest if way["entry_road"] is None else way["entry_road"]
            ) in arrivals:
                cost, chain, _ = arrivals[entry]
                cost += way["head_cost"]
                arrival = (
                    (way["exit_cost"], way["last_break"], entry)
                    if way["last_break"]
                    else (cost, chain, entry)
                )
                offer = (
                    -(way["first_break"] or np.inf),
                    cost,
                    way["head_rank"],
                    arrival,
                )
                offers[way["exit_road"]] = min(
                    offer, offers.get(way["exit_road"], offer)
                )
        # A chain only ends when it ends for every entry, so only the ways that last longest count.
        longest = min(offers.values())[0]
        before, arrivals = arrivals, {
            road: offer[-1] for road, offer in offers.items() if offer[0] == longest
        }
        history.append((piece, before, arrivals))

    road, borders = min(arrivals, key=lambda road: (arrivals[road][0], road)), []
    for piece, before, after in reversed(history):
        entry = after[road][2]
        borders.append((piece, entry, road, before[entry][1]))
        road = entry
    return _build_keyed_table(
        crossings, VEHICLE_DAY_KEY, ["piece", *_BOUNDARY_COLUMNS], borders
    )


def _decode(piece: pa.Table) -> pa.Table:
    entry, exit_road, entry_chain = (
        piece[name][0].as_py() for name in _BOUNDARY_COLUMNS
    )
    walk = _ForwardPass(piece.select(_TRANSITION_COLUMNS).to_pydict(), entry)
    ends = [
        *walk.ends,
        min(walk.best.values()) if exit_road is None else walk.best[exit_road],
    ]
    chosen = [
        (row, chain)
        for (_, end), chain in zip(ends, [entry_chain, *walk.breaks])
        for row in walk.back_from(end)
    ]
    rows, chains = np.array(sorted(chosen)).T
    path = (
        piece.take(rows)
        .drop_columns(_BOUNDARY_COLUMNS)
        .append_column("chain", pa.array(chains))
    )
    return _with_cumulative_steps(path) if "steps" in path.column_names else path


def _with_cumulative_steps(path: pa.Table) -> pa.Table:
    chains = path["chain"].to_numpy()
    own = np.where(path["position"].to_numpy() == chains, 1, path["steps"].to_numpy())
    total = np.cumsum(own)
    running = total - (total - own)[np.searchsorted(chains, chains)]
    return path.set_column(path.column_names.index("steps"), "steps", pa.array(running))


def _apply_per_chunk(
    moves: DataFrame, solve: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    def each_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[int, pa.RecordBatch]]:
            number = 0
            for batch in batches:
                begins = batch["begins"].to_numpy(zero_copy_only=False)
                cuts = (np.flatnonzero(begins[1:]) + 1).tolist()
                rows = batch.drop_columns("begins")
                for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                    number += int(begins[start])
                    yield number, rows[start:end]

        for _, piece in groupby(parts(), itemgetter(0)):
            yield from solve(
                pa.Table.from_batches([part for _, part in piece])
            ).to_batches()

    keys = [*CHUNK_KEY, "block"]
    order = ["position", "road_id", "from_road"]
    if "block" not in moves.columns:
        keys = CHUNK_KEY
        moves = repartition_across_tasks(moves, *CHUNK_KEY)
    # The window brings each piece into one task, which costs no shuffle where its block already is.
    marked = moves.withColumn(
        "begins", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    )
    return marked.sortWithinPartitions(*keys, *order).mapInArrow(each_piece, schema)


def _with_null_long_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.withColumns(dict.fromkeys(names, F.lit(None).cast("long")))


def find_most_likely_path(
    moves: DataFrame, long_days: DataFrame | None = None
) -> DataFrame:
    """One move per fix, on the roads of least total cost. `chain` is the position at which its chain begins.

    `long_days` are the vehicle days with more than one piece, if there are any. Without long days, moves that are
    partitioned by a `block` of whole pieces are decoded where they are. If moves have a number of `steps`,
    it comes back summed along the chain within the piece, where a chain's first fix counts one.
    """
    if long_days is None:
        bordered = _with_null_long_columns(moves, _BOUNDARY_COLUMNS)
    else:
        moves = materialize(moves.drop("block"))
        pieces = moves.select(*CHUNK_KEY)
        cut = moves.join(
            broadcast_if_small(long_days), VEHICLE_DAY_KEY, "left_semi"
        ).select(*CHUNK_KEY, *_TRANSITION_COLUMNS)
        crossings = _apply_per_chunk(
            cut,
            _compute_chunk_traversals,
            _with_null_long_columns(pieces, _TRAVERSAL_COLUMNS).schema,
        )
        borders = crossings.groupBy(*VEHICLE_DAY_KEY).applyInArrow(
            _resolve_chunk_boundaries,
            _with_null_long_columns(pieces, _BOUNDARY_COLUMNS).schema,
        )
        bordered = moves.join(
            broadcast_if_small(materialize(borders)), CHUNK_KEY, "left"
        )
    return _apply_per_chunk(
        bordered,
        _decode,
        _with_null_long_columns(bordered.drop(*_BOUNDARY_COLUMNS), ["chain"]).schema,
    )
