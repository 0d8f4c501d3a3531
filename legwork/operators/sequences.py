"""Window operations over ordered groups, including skewed groups too large for one task.

A window function processes a whole group in one task. That works for a vehicle-day, but not for a default
tracker id shared by half a fleet. Such groups are range-partitioned into blocks of similar size; the window
runs within each block, and one summary row per block carries state across block boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import (
    MAX_GROUP_ROWS,
    Step,
    apply_with_skewed_keys,
    broadcast_if_small,
    apply_by_group_size,
    limit,
    shuffle_partitions,
    repartition_if_small,
)

TRACKER_DAY_KEY = ["uniqueid", "day"]


def apply_per_group(
    df: DataFrame, keys: list[str], transform: Step, limit_key: str = MAX_GROUP_ROWS
) -> DataFrame:
    """Apply `transform(df, split)` to the groups defined by `keys`, with `split` true only for oversized groups."""
    return apply_by_group_size(
        df,
        keys,
        lambda subset, split: transform(
            subset if split else repartition_if_small(subset, *keys), split
        ),
        limit_key,
    )


def apply_across_days(
    pings: DataFrame,
    order_by: list[str],
    transform: Step,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply `transform` per tracker and day, like `apply_per_group`, carrying state across midnight.

    Adds `day_before`, the `order_by` columns of the tracker's last ping on any earlier day, so windows span
    one day regardless of history length. The same aggregation counts pings per day to detect skew.
    If `num_partitions` is given, the non-skewed days are repartitioned into that many partitions.
    """
    daily_stats = materialize(
        pings.groupBy(*TRACKER_DAY_KEY)
        .agg(F.count("*").alias("pings"), F.max(F.struct(*order_by)).alias("last_ping"))
        .selectExpr(
            *TRACKER_DAY_KEY,
            "pings",
            "lag(last_ping) OVER (PARTITION BY uniqueid ORDER BY day) AS day_before",
        )
    )
    is_skewed = F.col("pings") > limit(pings.sparkSession, MAX_GROUP_ROWS)

    def apply_with_previous_day(subset: DataFrame, split: bool) -> DataFrame:
        if split:
            return transform(
                subset.join(
                    broadcast_if_small(daily_stats.filter(is_skewed).drop("pings")),
                    TRACKER_DAY_KEY,
                ),
                True,
            )
        partitioned = (
            subset.repartition(num_partitions, *TRACKER_DAY_KEY)
            if num_partitions
            else repartition_if_small(subset, *TRACKER_DAY_KEY)
        )
        return transform(
            partitioned.join(daily_stats.drop("pings"), TRACKER_DAY_KEY), False
        )

    return apply_with_skewed_keys(
        daily_stats.filter(is_skewed).select(*TRACKER_DAY_KEY),
        pings,
        apply_with_previous_day,
    )


def with_copies(df: DataFrame, columns: list[str], merge: bool) -> DataFrame:
    """Select `columns` and `copies`, the number of source rows each row represents. With `merge`, collapse duplicates.

    Merging requires a shuffle, so it is meant for split groups, where a stuck tracker may repeat one ping indefinitely.
    """
    copies = F.col("copies") if "copies" in df.columns else F.lit(1).cast("long")
    if merge:
        return df.groupBy(*columns).agg(F.sum(copies).alias("copies"))
    return df.select(*columns, copies.alias("copies"))


def weighted_mean_expr(value: str) -> str:
    """Return a SQL expression for the mean of the non-null values, weighted by `copies`."""
    return f"sum({value} * copies) / sum(if({value} IS NULL, NULL, copies))"


def sorted_ranges(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Range-partition `df` by `order_by` (ascending, nulls last) into partitions of roughly equal size.

    The source partition id breaks ties, so even a large run of duplicates is split.
    Unlike a random salt, it is stable across task retries.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    range_keys = [*map(F.asc_nulls_last, order_by), "origin"]
    return (
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *range_keys)
        .drop("origin")
    )


def assign_range_blocks(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add `block`, each row's range partition id. The result is materialized because range boundaries are sampled."""
    return materialize(
        sorted_ranges(df, order_by).withColumn("block", F.spark_partition_id())
    )


def repartition_by_block(df: DataFrame) -> DataFrame:
    """Assign each block its own partition. Hash partitioning would put several blocks in some partitions."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "block")


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by `keys` and sorted by `order` (ascending, nulls last). Keys must be non-null."""

    keys: list[str]
    order: list[str]
    split: bool = False

    def gather(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Pre-partition `df` by key, so an aggregation before the window does not need a second shuffle.

        Uses `num_partitions` if given. Split groups are returned unchanged.
        """
        if self.split:
            return df
        return (
            df.repartition(num_partitions, *self.keys)
            if num_partitions
            else df.repartition(*self.keys)
        )

    def with_previous(self, df: DataFrame, carried: Sequence[str]) -> DataFrame:
        """Add `previous`, a struct of the previous row's `carried` columns, or null for a group's first row."""
        return self._look_back(self._blocked(df), carried).drop("block")

    def with_count(
        self,
        df: DataFrame,
        name: str,
        condition: str = "true",
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Add column `name`, the running count of rows that satisfy `condition`.

        The condition may reference `previous` if `carried` columns are given. Among rows that tie on
        `order`, only the first may satisfy it.
        """
        df = self._blocked(df)
        if carried:
            df = self._look_back(df, carried)
        elif self.split:
            df = repartition_by_block(df)
        counted = df.selectExpr(
            "*", f"count_if({condition}) OVER ({self._window()}) AS {name}"
        )
        if not self.split:
            return counted
        block_offsets = (
            df.groupBy(*self._partition())
            .agg(F.expr(f"count_if({condition}) AS own"))
            .selectExpr(
                *self._partition(),
                f"sum(own) OVER ({self._across_blocks()}) - own AS earlier",
            )
        )
        total = F.col(name) + F.col("earlier")
        return (
            counted.join(repartition_by_block(block_offsets), self._partition())
            .withColumn(name, total)
            .drop("block", "earlier")
        )

    def _blocked(self, df: DataFrame) -> DataFrame:
        return assign_range_blocks(df, [*self.keys, *self.order]) if self.split else df

    def _look_back(self, df: DataFrame, carried: Sequence[str]) -> DataFrame:
        state_expr = f"struct({', '.join(carried)})"
        lag_expr = f"lag({state_expr}) OVER ({self._window()})"
        if not self.split:
            return df.selectExpr("*", f"{lag_expr} AS previous")
        sort_key = ", ".join(f"{column} IS NULL, {column}" for column in self.order)
        boundary_state = (
            df.groupBy(*self._partition())
            .agg(F.expr(f"max_by({state_expr}, struct({sort_key})) AS last_row"))
            .selectExpr(
                *self._partition(),
                f"lag(last_row) OVER ({self._across_blocks()}) AS handed_over",
            )
        )
        joined = repartition_by_block(df).join(
            repartition_by_block(boundary_state), self._partition()
        )
        return joined.selectExpr(
            *df.columns, f"coalesce({lag_expr}, handed_over) AS previous"
        )

    def _partition(self) -> list[str]:
        return [*self.keys, "block"] if self.split else self.keys

    def _window(self) -> str:
        order_by = ", ".join(f"{column} NULLS LAST" for column in self.order)
        return f"PARTITION BY {', '.join(self._partition())} ORDER BY {order_by}"

    def _across_blocks(self) -> str:
        return f"PARTITION BY {', '.join(self.keys)} ORDER BY block"
