"""Pack document pieces into training sequences using non-negative least squares (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on the window and not on
the corpus. Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.corpus import max_rows_per_task, numbered
from legwork.llm.tokens import TOKEN_ID
from legwork.runtime.sizing import MAX_GROUP_ROWS, limit

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class Layout(NamedTuple):
    """A pattern shared by `repeats` sequences: ordered `runs` of (length, piece count), and `free` unused tokens."""

    free: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


def _combinations(total: int, depth: int, max_value: int) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of `total` into `depth` descending parts up to `max_value`. 0 is an empty slot."""
    if depth == 1:
        yield (total,)
        return
    for first in range(-(-total // depth), min(total, max_value) + 1):
        for rest in _combinations(total - first, depth - 1, first):
            yield first, *rest


def least_squares_repeats(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for the repeat count of each bin combination so that total bin usage best matches `counts`.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are
    bins, so the rounding error is small. Bin 0 represents an empty slot and is not counted.
    """
    selected, repeats, usage = np.zeros(0, int), np.zeros(0), np.zeros((0, len(counts)))
    error = np.inf
    while True:
        residual = counts - repeats @ usage
        gains = residual[combinations].sum(axis=1)
        if gains.max(initial=0) <= 1e-7 * counts.max() or residual @ residual >= error:
            return np.bincount(selected, repeats, len(combinations))
        error = residual @ residual
        best = combinations[gains.argmax()]
        selected, repeats = np.append(selected, gains.argmax()), np.append(repeats, 0)
        usage = np.vstack([usage, np.bincount(best[best > 0], minlength=len(counts))])
        while (
            (unconstrained := np.linalg.solve(usage @ usage.T, usage @ counts)) < 0
        ).any():
            negative = np.flatnonzero(unconstrained < 0)
            steps = repeats[negative] / (repeats[negative] - unconstrained[negative])
            repeats += steps.min() * (unconstrained - repeats)
            selected, repeats, usage = (
                np.delete(arr, negative[steps.argmin()], 0)
                for arr in (selected, repeats, usage)
            )
        repeats = unconstrained


def _fit_layouts(remaining: np.ndarray, depth: int, bins: int) -> list[Layout]:
    """Fit layouts of up to `depth` pieces that fill the window, decrementing the `remaining` histogram in place."""
    window = len(remaining) - 1
    length_to_bin = -(-np.arange(window + 1) * bins // window)
    counts = np.bincount(length_to_bin, remaining)
    combinations = np.array(list(_combinations(bins, depth, bins)))
    combinations = combinations[
        ((counts[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    repeats = np.rint(least_squares_repeats(combinations, counts)).astype(np.int64)
    lengths_by_bin = [
        np.flatnonzero(length_to_bin == bin_id)[::-1].tolist()
        for bin_id in range(bins + 1)
    ]

    def select_lengths(combination: np.ndarray) -> Counter | None:
        selected = Counter()
        for bin_id in combination[combination > 0]:
            length = next(
                (
                    length
                    for length in lengths_by_bin[bin_id]
                    if remaining[length] > selected[length]
                ),
                None,
            )
            if length is None:
                return None
            selected[length] += 1
        return selected

    layouts = []
    for combination, pending in zip(
        combinations[repeats > 0], repeats[repeats > 0].tolist()
    ):
        while pending and (runs := select_lengths(combination)):
            num_sequences = min(
                pending,
                *(int(remaining[length]) // count for length, count in runs.items()),
            )
            for length, count in runs.items():
                remaining[length] -= num_sequences * count
            layouts.append(
                Layout(
                    window - sum(runs.elements()), tuple(runs.items()), num_sequences
                )
            )
            pending -= num_sequences
    return layouts


def _fill_greedily(layouts: list[Layout], remaining: np.ndarray) -> list[Layout]:
    """Pack the `remaining` pieces using best-fit decreasing, starting new sequences when none has space."""
    layouts = sorted(layouts)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        pending = int(remaining[length])
        while pending:
            index = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(len(remaining) - 1, (), pending)
            )
            count = min(best_fit.free // length, pending)
            num_sequences = min(best_fit.repeats, pending // count)
            insort(
                layouts,
                Layout(
                    best_fit.free - count * length,
                    (*best_fit.runs, (length, count)),
                    num_sequences,
                ),
            )
            if best_fit.runs and num_sequences < best_fit.repeats:
                insort(
                    layouts, best_fit._replace(repeats=best_fit.repeats - num_sequences)
                )
            pending -= num_sequences * count
    return layouts


def plan_layouts(
    histogram: np.ndarray, depth: int = 3, bins: int = 256
) -> list[Layout]:
    """Return layouts with exactly `histogram[length]` slots for each length from 1 to the window (the last index).

    For the least-squares fit, lengths are rounded up into `bins` bins. A new layout is only created when a
    combination or a length is nearly exhausted, so there are at most a few per length.
    """
    remaining = histogram.astype(np.int64)
    return _fill_greedily(
        _fit_layouts(remaining, depth, min(bins, len(histogram) - 1)), remaining
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build one row per layout run, mapping a rank range of same-length pieces to sequences and offsets."""
    slots, next_rank, sequence = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, count in layout.runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * layout.repeats,
                    count,
                    sequence,
                    offset,
                )
            )
            next_rank[length] += count * layout.repeats
            offset += count * length
        sequence += layout.repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _rank_pieces(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return `length, rank, piece`. Frequent lengths are salted, ranked per salt, then offset by cumulative counts."""
    spark = pieces.sparkSession
    rows_per_salt = max_rows_per_task(
        spark, histogram.sum(), limit(spark, MAX_GROUP_ROWS)
    )
    num_salts = F.expr(
        f"array({', '.join(map(str, histogram // rows_per_salt + 1))})[int(length)]"
    )
    piece_hash = F.xxhash64(
        "piece.doc_id", "piece.start", F.when(F.isnull("piece.doc_id"), F.col("row"))
    )
    salted = pieces.withColumn("lane", F.pmod(piece_hash, num_salts))
    rank_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .selectExpr(
            "length",
            "lane",
            "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS earlier",
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "piece.doc_id", "piece.start", "row"
        )
    )
    rank = (F.col("earlier") + local_rank - 1).alias("rank")
    return salted.join(rank_offsets, ["length", "lane"]).select("length", rank, "piece")


def pack(
    pieces: DataFrame, window: int = 4096, depth: int = 3, bins: int = 256
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, replacing any existing columns with those names.

    `pieces` must have `doc_id`, `start` and a `length` from 1 to `window`, as produced by `tokens.token_pieces`;
    other columns are preserved. A sequence holds at most `window` tokens, contiguous from offset
    0. Pieces of equal length are ordered by `doc_id` and `start`, and duplicates each get their own slot.
    Empty input returns no rows.
    """
    pieces = numbered(
        pieces.select(F.col("length").cast("long"), F.struct("*").alias("piece")), "row"
    )
    length_or_zero = F.when(
        F.col("length").between(1, window), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(histogram, depth, bins))
    )
    in_slot = "rank >= first_rank AND rank < end_rank"
    packed = (
        _rank_pieces(pieces, histogram)
        .join(F.broadcast(slots), "length")
        .filter(in_slot)
    )
    piece = (
        F.col("piece")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withField(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return packed.select(piece.alias("piece")).select("piece.*")


def build_sequences(
    packed: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into training rows of `sequence_id, piece_lengths, ids`.

    `piece_lengths` gives the attention boundaries. `ids` is padded to `window` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", F.hex("ids").alias("ids")))
    )
    pad_length = F.expr(f"if(bit_count(used) = 1, 0, int({window} - used))")
    pad_hex = F.lit(np.array(pad_id, TOKEN_ID).tobytes().hex())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.col("pieces.length").alias("piece_lengths"),
            F.unhex(
                F.concat(F.array_join("pieces.ids", ""), F.repeat(pad_hex, pad_length))
            ).alias("ids"),
        )
    )
