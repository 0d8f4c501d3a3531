"""Spark session helpers. The CLI builds its own session; library functions accept any session."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Hot keys such as a depot's grid cell or a capital's city id skew joins, so splitting them is worth a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job exceeds the default codegen cache of 100 classes, which would force later steps to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_settings_lock = RLock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from spark-submit or `settings`."""
    spark = (
        SparkSession.builder.appName("legwork")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
    # Spark launches one listing task per staged batch directory, which costs more than the listing on a local disk.
    if is_local_mode(spark) and spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started within the block retain the overrides."""

    def apply_settings(values: dict[str, str | None]) -> None:
        for name, value in values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        apply_settings(settings)
        try:
            yield
        finally:
            apply_settings(previous_settings)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core rather than per directory, unless already configured."""
    with _settings_lock:
        parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY, None) or str(
            spark.sparkContext.defaultParallelism
        )
    return with_settings(spark, {_LISTING_PARALLELISM_KEY: parallelism})


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so small ones don't leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
