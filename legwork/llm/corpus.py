"""Shared helpers for corpus operators: document keys, skew joins and bounded sampling."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    limit,
    shuffle_partitions,
)

_MIN_ROWS_PER_TASK = 512
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the `document` key, the non-null `text` and any extra columns."""
    return documents.select(
        document_key().alias("document"), text_or_empty().alias("text"), *extra_columns
    )


def limit_text_batches(spark: SparkSession) -> None:
    """Limit this session's Arrow batches to a few MB, unless the user has already configured a size.

    Spark's default suits narrow rows. With text, each task would hold several copies of a 64 MB batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "3m")


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def numbered(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id to `df` and materialize it, so the ids can't change when a task is retried."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))


def max_rows_per_task(spark: SparkSession, total_rows: int, max_rows: int) -> int:
    """Return the average rows per shuffle partition, raised to `_MIN_ROWS_PER_TASK` and then capped at `max_rows`."""
    return min(
        max_rows, max(_MIN_ROWS_PER_TASK, total_rows // shuffle_partitions(spark))
    )


def skew_join(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join `df` with the materialized table `groups`, whose `size` column holds the row count of each `key`.

    Few keys exceed the per-task row limit, so those are broadcast to avoid shuffling their rows.
    """
    spark = df.sparkSession
    total_rows, max_group_size = (
        value or 0 for value in groups.agg(F.sum("size"), F.max("size")).first()
    )
    if max_group_size <= (
        skew_threshold := max_rows_per_task(
            spark, total_rows, limit(spark, MAX_GROUP_ROWS)
        )
    ):
        return df.join(groups, key)
    hot_groups = broadcast_if_small(groups.filter(F.col("size") > skew_threshold))
    non_skewed = df.join(hot_groups, key, "left_anti").join(
        groups.filter(F.col("size") <= skew_threshold), key
    )
    return non_skewed.unionByName(df.join(hot_groups, key))


def filter_kept_rows(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `documents` by `keep_flags` (`document, kept`, one per input row). Duplicate rows are kept at most once."""
    dropped_keys = materialize(
        keep_flags.groupBy("document")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    keyed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    kept_rows = keyed.join(broadcast_if_small(dropped_keys), "document", "left_anti")
    if not (duplicate_keys := dropped_keys.filter("one_stays")).isEmpty():
        duplicate_rows = keyed.join(
            broadcast_if_small(duplicate_keys), "document", "left_semi"
        )
        kept_rows = kept_rows.union(duplicate_rows.dropDuplicates(["document"]))
    return kept_rows.select("row.*")


def deterministic_rand(*columns: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on `columns`, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def collect_bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the first `max_rows` rows ordered by the sampling key `lot`. Pre-filter `df` to keep task results small."""
    return df.orderBy("lot").limit(max_rows).toArrow()
