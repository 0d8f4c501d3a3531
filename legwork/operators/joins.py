"""Skew-aware many-to-many, as-of and interval joins, which Spark either lacks or runs in one task per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.times import ntz_to_utc
from legwork.operators.sequences import (
    repartition_by_block,
    assign_range_blocks,
    apply_per_group,
)
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    fits_broadcast,
    limit,
    repartition_across_tasks,
)

_PAIRS_PER_ROW = 16

# The finest time bins are 2 ** 24 microseconds (about 17 seconds) wide. Each further level is 2 ** 5 times wider.
_FINEST_BIN_BITS = 24
_BITS_PER_LEVEL = 5
_BINS_PER_INTERVAL = 4


def balanced_join(
    rows: DataFrame, stored: DataFrame, keys: list[str], condition: str = "true"
) -> DataFrame:
    """Inner join on `keys` and `condition`, spreading the input rows and output pairs of skewed keys across tasks.

    A small `stored` table is broadcast. Otherwise both sides are counted, and each skewed key's join matrix is
    split into tiles (Okcan and Riedewald, 2011): one side is salted across tile rows and replicated across tile
    columns, and vice versa for the other. The salt is a hash of the whole row, so rows should be distinct.
    """
    if fits_broadcast(stored):
        return rows.join(F.broadcast(stored), keys).filter(condition)
    rows, max_rows = materialize(rows), limit(rows.sparkSession, MAX_GROUP_ROWS)

    def num_splits_expr(count_col: str, other_count_col: str) -> str:
        max_pairs = max_rows * _PAIRS_PER_ROW
        return f"int(ceil({count_col} / least({max_rows}, greatest(sqrt({max_pairs}), {max_pairs} / {other_count_col}))))"

    left, right = (
        df.groupBy(*keys).agg(F.count("*").alias(name))
        for name, df in (("m", rows), ("n", stored))
    )
    splits = left.join(right, keys).selectExpr(
        *keys,
        f"{num_splits_expr('m', 'n')} AS lines",
        f"{num_splits_expr('n', 'm')} AS columns",
    )
    skewed_keys = broadcast_if_small(
        materialize(splits.filter("lines > 1 OR columns > 1"))
    )

    def assign_tiles(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.join(skewed_keys, keys, "left").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({', '.join(df.columns)}), coalesce({salted_axis}s, 1))) AS tile_{salted_axis}",
            f"explode(sequence(0, coalesce({replicated_axis}s, 1) - 1)) AS tile_{replicated_axis}",
        )

    tile_key = [*keys, "tile_line", "tile_column"]
    left_tiled = repartition_across_tasks(
        assign_tiles(rows, "line", "column"), *tile_key
    )
    right_tiled = assign_tiles(stored, "column", "line")
    return (
        left_tiled.join(right_tiled.hint("merge"), tile_key)
        .filter(condition)
        .drop("tile_line", "tile_column")
    )


def _with_next_events(
    df: DataFrame, partition_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add `ahead`, the next event's `time, owner`, and `rival`, the next event whose owner differs from `ahead.owner`."""
    reverse_window = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {' DESC, '.join(order_cols)} DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    next_event = f"last(if(is_event, struct(time, owner), NULL), true) OVER ({reverse_window}) AS ahead"
    fallback_event = f"last(if(is_event AND owner != ahead.owner, ahead, NULL), true) OVER ({reverse_window}) AS rival"
    return df.selectExpr("*", next_event).selectExpr("*", fallback_event)


def _add_later_block_events(df: DataFrame, keys: list[str]) -> DataFrame:
    """Copy into each block the only two events from later blocks that its probes could match."""
    block_key = [*keys, "block"]
    first_events = (
        df.filter("is_event")
        .groupBy(*block_key, "owner", "is_event")
        .agg(F.min("time").alias("time"))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(block_key)} ORDER BY time, owner) AS turn",
        )
        .filter("turn <= 2")
    )
    end_markers = (
        df.select(*block_key)
        .distinct()
        .selectExpr("*", "false AS is_event", "3 AS turn")
    )
    lookahead_events = (
        _with_next_events(
            first_events.unionByName(end_markers, allowMissingColumns=True),
            keys,
            ["block", "turn"],
        )
        .filter("NOT is_event")
        .selectExpr(
            *block_key, "inline(array_compact(array(ahead, rival)))", "true AS is_event"
        )
    )
    return repartition_by_block(
        df.unionByName(lookahead_events, allowMissingColumns=True)
    )


def join_next_other_owner_event(
    probes: DataFrame, events: DataFrame, keys: list[str]
) -> DataFrame:
    """Forward as-of join: add `next_time`, the time of the first event at or after each probe with a different owner.

    Both inputs must have non-null `keys`, `time` and `owner` columns. `next_time` is null if no event
    matches. Probes and events are sorted together and scanned once, so no pairs are generated.
    Skewed keys are processed in blocks.
    """
    order_cols = ["time", "is_event", "owner"]
    combined = probes.selectExpr("*", "false AS is_event").unionByName(
        events.selectExpr(*keys, "time", "owner", "true AS is_event"),
        allowMissingColumns=True,
    )

    def match_probes(df: DataFrame, split: bool) -> DataFrame:
        if split:
            df = _add_later_block_events(
                assign_range_blocks(df, [*keys, *order_cols]), keys
            )
        return (
            _with_next_events(df, [*keys, "block"] if split else keys, order_cols)
            .filter("NOT is_event")
            .selectExpr(
                *probes.columns,
                "if(ahead.owner != owner, ahead.time, rival.time) AS next_time",
            )
        )

    return apply_per_group(materialize(combined), keys, match_probes)


def interval_join(
    points: DataFrame, intervals: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    """Join points to intervals on `keys` where `time_col` is between `started` and `ended`, inclusive.

    Each interval is replicated to the few bins it overlaps, using a bin width suited to its length. Each point
    probes one bin per width in use. This limits replication for long intervals and false positives for short ones.
    """
    point_us, start_us, end_us = (
        f"unix_micros({ntz_to_utc(column)})"
        for column in (time_col, "started", "ended")
    )
    level_expr = f"ceil((log2(({end_us} - {start_us} + 1) / {_BINS_PER_INTERVAL}) - {_FINEST_BIN_BITS}) / {_BITS_PER_LEVEL})"
    binned = materialize(
        intervals.filter("started <= ended")
        .selectExpr(
            "*",
            f"int({_FINEST_BIN_BITS} + {_BITS_PER_LEVEL} * greatest({level_expr}, 0)) AS bin_bits",
        )
        .selectExpr(
            "*",
            f"explode(sequence(shiftright({start_us}, bin_bits), shiftright({end_us}, bin_bits))) AS bin",
        )
    )
    widths = F.lit(binned.agg(F.collect_set("bin_bits")).first()[0]).cast("array<int>")
    probes = points.withColumn("bin_bits", F.explode(widths)).selectExpr(
        "*", f"shiftright({point_us}, bin_bits) AS bin"
    )
    matched = balanced_join(
        probes,
        binned,
        [*keys, "bin_bits", "bin"],
        f"{time_col} BETWEEN started AND ended",
    )
    return matched.drop("bin_bits", "bin")
