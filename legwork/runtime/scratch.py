"""Shared scratch storage for intermediate results, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from legwork.runtime import files
from legwork.runtime.session import is_local_mode, run_concurrently

_scratch_tables: ContextVar[list[str]] = ContextVar("own_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="legwork-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a scan of it, truncating the lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.mode("errorifexists").parquet(path)
    _scratch_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block for reuse across writes. Lost partitions are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def tidying(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that `materialize` created within the block."""
    created_paths: list[str] = []
    token = _scratch_tables.set(created_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in created_paths:
            fs, hadoop_path = files.resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with tidying(spark):
        return outer_context.run(materialize, build())
