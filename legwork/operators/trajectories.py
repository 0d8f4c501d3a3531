"""Build daily vehicle traces and simplify them with the Douglas-Peucker algorithm (1973).

Each span of a trace is split at the point farthest from its chord until all points are within tolerance.
Spans that fit in one task are simplified in memory. Longer spans are first split by aggregation, using
the same arithmetic and tie-breaking, so the result does not depend on the task size limit.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.sequences import OrderedGroups
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import MAX_TRACE_POINTS, broadcast_if_small, limit
from legwork.schemas import VEHICLE_DAY_KEY

TOLERANCE_METRES = 20.0
TRACE_ORDER = ["timestamp", "lon", "lat"]


def douglas_peucker(
    points: np.ndarray, line_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the indices to keep from `points`, a complex array of polylines delimited by `line_offsets`.

    Each iteration splits every span that exceeds the tolerance at its farthest point. Ties go to the
    point closest to the span's middle index.
    """
    kept_indices = np.union1d(line_offsets[:-1], line_offsets[1:] - 1)
    candidates = np.setdiff1d(np.arange(len(points)), kept_indices, assume_unique=True)
    while len(candidates):
        span = np.searchsorted(kept_indices, candidates)
        start = points[kept_indices[span - 1]]
        offset = points[candidates] - start
        chord = points[kept_indices[span]] - start
        dot_product = offset.real * chord.real + offset.imag * chord.imag
        length_sq = chord.real**2 + chord.imag**2
        fraction = np.clip(
            np.divide(
                dot_product,
                length_sq,
                out=np.zeros_like(dot_product),
                where=length_sq != 0,
            ),
            0,
            1,
        )
        distance_sq = (offset.real - chord.real * fraction) ** 2 + (
            offset.imag - chord.imag * fraction
        ) ** 2
        max_distance_sq = np.zeros(len(kept_indices))
        np.maximum.at(max_distance_sq, span, distance_sq)
        is_active = max_distance_sq[span] > tolerance**2
        farthest = np.flatnonzero(is_active & (distance_sq == max_distance_sq[span]))
        off_centre = np.abs(
            2 * candidates[farthest]
            - kept_indices[span[farthest] - 1]
            - kept_indices[span[farthest]]
        )
        farthest = farthest[np.lexsort((off_centre, span[farthest]))]
        farthest = farthest[np.diff(span[farthest], prepend=-1) > 0]
        kept_indices = np.insert(kept_indices, span[farthest], candidates[farthest])
        is_active[farthest] = False
        candidates = candidates[is_active]
    return kept_indices


def _simplify_in_task(
    points: DataFrame, line_key: list[str], tolerance: float
) -> DataFrame:
    """Simplify each polyline identified by `line_key` and return its retained points. Each must fit in one task."""

    @F.arrow_udf("array<boolean>")
    def compute_keep_mask(xs: pa.Array, ys: pa.Array) -> pa.Array:
        line_offsets = np.cumsum([0, *xs.value_lengths().to_numpy()], dtype=np.int32)
        coordinates = xs.flatten().to_numpy() + 1j * ys.flatten().to_numpy()
        keep_mask = np.zeros(len(coordinates), bool)
        keep_mask[douglas_peucker(coordinates, line_offsets, tolerance)] = True
        return pa.ListArray.from_arrays(line_offsets, keep_mask)

    return (
        points.groupBy(*line_key)
        .agg(F.sort_array(F.collect_list("point")).alias("point"))
        .withColumn("kept", compute_keep_mask("point.x", "point.y"))
        .selectExpr(*VEHICLE_DAY_KEY, "inline(arrays_zip(point, kept))")
        .filter("kept")
        .select(*VEHICLE_DAY_KEY, "point")
    )


def _join_span_points(spans: DataFrame, trace: DataFrame, chunk_size: int) -> DataFrame:
    """Range-join each span to every `point` between its `first` and `last` points, inclusive."""
    chunk_ids_expr = (
        f"sequence(first.position DIV {chunk_size}, last.position DIV {chunk_size})"
    )
    span_chunks = broadcast_if_small(
        spans.selectExpr("*", f"explode({chunk_ids_expr}) AS piece")
    )
    return (
        trace.selectExpr("*", f"point.position DIV {chunk_size} AS piece")
        .join(span_chunks, [*VEHICLE_DAY_KEY, "piece"])
        .filter("point.position BETWEEN first.position AND last.position")
    )


def _split_spans(points: DataFrame, tolerance: float) -> DataFrame:
    """Split each span that exceeds `tolerance` at its farthest point and return only the resulting subspans."""
    fraction_expr = "least(1, greatest(0, coalesce(try_divide(ox * cx + oy * cy, cx * cx + cy * cy), 0))) AS along"
    distance_sq_expr = (
        "(ox - cx * along) * (ox - cx * along) + (oy - cy * along) * (oy - cy * along)"
    )
    off_centre_expr = "abs(2 * point.position - first.position - last.position)"
    subspans_expr = "array(struct(first, farthest.point AS last), struct(farthest.point AS first, last))"
    return (
        points.selectExpr(
            "*", *(f"point.{axis} - first.{axis} AS o{axis}" for axis in "xy")
        )
        .selectExpr("*", *(f"last.{axis} - first.{axis} AS c{axis}" for axis in "xy"))
        .selectExpr("*", fraction_expr)
        .groupBy(*VEHICLE_DAY_KEY, "first", "last")
        .agg(
            F.expr(
                f"min(struct(-({distance_sq_expr}) AS nearness, {off_centre_expr} AS off_centre, point)) AS farthest"
            )
        )
        .filter(-F.col("farthest.nearness") > tolerance**2)
        .selectExpr(*VEHICLE_DAY_KEY, f"inline({subspans_expr})")
    )


def _simplify_distributed(trace: DataFrame, tolerance: float) -> DataFrame:
    chunk_size = limit(trace.sparkSession, MAX_TRACE_POINTS)
    fits_in_task = F.col("last.position") - F.col("first.position") < chunk_size
    levels = [
        materialize(
            trace.groupBy(*VEHICLE_DAY_KEY).agg(
                F.min("point").alias("first"), F.max("point").alias("last")
            )
        )
    ]
    while not (long_spans := levels[-1].filter(~fits_in_task)).isEmpty():
        levels.append(
            materialize(
                _split_spans(
                    _join_span_points(long_spans, trace, chunk_size), tolerance
                )
            )
        )
    spans = reduce(lambda acc, df: acc.union(df), levels)
    simplified = _simplify_in_task(
        _join_span_points(spans.filter(fits_in_task), trace, chunk_size),
        [*VEHICLE_DAY_KEY, "first.position"],
        tolerance,
    )
    return simplified.union(
        spans.selectExpr(*VEHICLE_DAY_KEY, "explode(array(first, last))")
    ).distinct()


def build_traces(
    points: DataFrame, split: bool = False, num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate the points of each vehicle-day and add a 1-based `position` and the `previous` point."""
    vehicle_days = OrderedGroups(VEHICLE_DAY_KEY, TRACE_ORDER, split)
    distinct_points = vehicle_days.gather(
        points.select(*VEHICLE_DAY_KEY, *TRACE_ORDER, "x", "y"), num_partitions
    ).distinct()
    return vehicle_days.with_count(
        distinct_points, "position", carried=["timestamp", "x", "y"]
    )


def simplify(
    points: DataFrame,
    split: bool = False,
    tolerance: float = TOLERANCE_METRES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Simplify each vehicle-day trace to a polyline within `tolerance` metres of every dropped point.

    `position` is a point's index in the full, deduplicated trace. With `split`, no task receives more than
    `MAX_TRACE_POINTS` points of a trace. Otherwise, whole traces are distributed across `num_partitions`.
    """
    point = F.struct("position", *TRACE_ORDER, "x", "y").alias("point")
    trace = build_traces(points, split, num_partitions).select(*VEHICLE_DAY_KEY, point)
    simplified = (
        _simplify_distributed(materialize(trace), tolerance)
        if split
        else _simplify_in_task(trace, VEHICLE_DAY_KEY, tolerance)
    )
    return simplified.selectExpr(
        *VEHICLE_DAY_KEY,
        "int(point.position) AS position",
        *(f"point.{name}" for name in TRACE_ORDER),
    )
