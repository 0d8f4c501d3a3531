"""Size checks that choose between a simple plan and one that handles large or skewed data.

The choice never affects results. Limits can be overridden per session using the config keys in `LIMITS`.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from legwork.runtime import files
from legwork.runtime.scratch import materialize

SMALL_INPUT_BYTES = "spark.legwork.smallInputBytes"
MAX_GROUP_ROWS = "spark.legwork.maxGroupRows"
TASK_ROWS = "spark.legwork.taskRows"
MAX_TRACE_POINTS = "spark.legwork.maxTracePoints"
MAX_BROADCAST_ROWS = "spark.legwork.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.legwork.maxBroadcastBytes"
MAX_MICRO_BATCH_BYTES = "spark.legwork.maxMicroBatchBytes"

LIMITS = {
    SMALL_INPUT_BYTES: 32 * 2**20,
    MAX_GROUP_ROWS: 200_000,
    TASK_ROWS: 250_000,
    MAX_TRACE_POINTS: 20_000,
    MAX_BROADCAST_ROWS: 2_000_000,
    MAX_BROADCAST_BYTES: 64 * 2**20,
    MAX_MICRO_BATCH_BYTES: 64 * 2**30,
}

_TEXT_BYTES_PER_TASK = 32 * 2**20

Step = Callable[[DataFrame, bool], DataFrame]


def limit(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(LIMITS[key])))


def stream_options(spark: SparkSession) -> dict:
    """Return options that cap micro-batch size and stop Spark skipping files over a week older than the newest."""
    return {
        "maxBytesPerTrigger": limit(spark, MAX_MICRO_BATCH_BYTES),
        "maxFileAge": "36500d",
    }


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files of `df` are so few and small that a scan leaves cores idle."""
    spark = df.sparkSession
    if not 0 < files.input_file_count(df) <= spark.sparkContext.defaultParallelism:
        return False
    return files.input_bytes(df) < limit(spark, SMALL_INPUT_BYTES)


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_cheap_to_shuffle(df: DataFrame) -> bool:
    """Return whether the optimizer estimates `df` as small. Works for cached data, but is too rough for broadcasts."""
    return _estimated_bytes(df) < limit(df.sparkSession, SMALL_INPUT_BYTES)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs aren't shuffled."""
    if not is_small_input(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def balance_files_by_size(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of many whole files to balance bytes across tasks.

    Spark packs about 32 files into a task however small they are, and assigns all the largest to the first task.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if files.input_file_count(scan) <= num_cores:
        return scan
    return scan.repartition(
        num_cores * (_estimated_bytes(scan) // (num_cores * _TEXT_BYTES_PER_TASK) + 1),
        *keys,
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with a fixed partition count, so expensive work on a small input gets enough tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count, rounded up to a multiple of the core count, that averages at most `TASK_ROWS` per task.

    Spark sizes tasks by compressed bytes, a poor cost estimate for tasks that sort their rows several
    times. This triggers a count, so `df` should be a plain scan.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, ceil(df.count() / (num_cores * limit(spark, TASK_ROWS))))


def _value_size_expr(expr: str, data_type: DataType) -> str:
    """Build a SQL expression estimating a value's size in bytes in a Spark row. Fixed-width values aren't read."""
    match data_type:
        case StructType():
            return " + ".join(
                [
                    "8L",
                    *(
                        _value_size_expr(f"{expr}.`{field.name}`", field.dataType)
                        for field in data_type
                    ),
                ]
            )
        case ArrayType():
            items_size = f"aggregate({expr}, 0L, (total, item) -> total + {_value_size_expr('item', data_type.elementType)})"
            return f"16L + coalesce({items_size}, 0)"
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({expr}), 0)"
    return "8L"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast row and byte limits. `df` should be cheap to scan."""
    row_size_expr = " + ".join(
        [
            "8L",
            *(
                _value_size_expr(f"`{field.name}`", field.dataType)
                for field in df.schema
            ),
        ]
    )
    row_count, total_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_size_expr}), 0)"
    ).collect()[0]
    spark = df.sparkSession
    return row_count <= limit(spark, MAX_BROADCAST_ROWS) and total_bytes <= limit(
        spark, MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast `df` if it fits the broadcast limits; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def broadcast_if_small_input(df: DataFrame) -> DataFrame:
    """Broadcast `df` if its input files are small. Use only when `df` can't have more rows than those files."""
    return F.broadcast(df) if is_small_input(df) else df


def apply_by_group_size(
    df: DataFrame, keys: list[str], step: Step, limit_key: str = MAX_GROUP_ROWS
) -> DataFrame:
    """Apply `step(df, split)` separately to normal groups and to skewed groups exceeding the `limit_key` limit.

    When `split` is false, the step may process a whole group in one partition; when true, it must not.
    Group sizes are counted in an extra pass first, so `df` should be a plain scan.
    """
    skewed_keys = (
        df.groupBy(*keys)
        .count()
        .filter(f"count > {limit(df.sparkSession, limit_key)}")
        .select(*keys)
    )
    return apply_with_skewed_keys(materialize(skewed_keys), df, step)


def apply_with_skewed_keys(
    skewed_keys: DataFrame, df: DataFrame, step: Step
) -> DataFrame:
    """Apply `step` as in `apply_by_group_size`, using already materialized `skewed_keys`."""
    if skewed_keys.isEmpty():
        return step(df, False)
    join_keys = skewed_keys.columns
    skewed_keys = broadcast_if_small(skewed_keys)
    non_skewed_result = step(df.join(skewed_keys, join_keys, "left_anti"), False)
    return non_skewed_result.unionByName(
        step(df.join(skewed_keys, join_keys, "left_semi"), True)
    )
