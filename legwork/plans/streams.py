"""Streaming queries that process all available input and return the sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from legwork.jobs import migration, streams
from legwork.plans.common import create_warehouse
from legwork.runtime.scratch import new_scratch_path
from legwork.sources.warehouse import Warehouse
from legwork.streaming import ingest, monitors
from legwork.streaming.sinks import Progress


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[Warehouse, Warehouse, Progress], StreamingQuery],
) -> Warehouse:
    warehouse = create_warehouse(spark)
    start(
        Warehouse(spark, data_dir),
        warehouse,
        Progress(new_scratch_path(spark, "stream")),
    ).awaitTermination()
    return warehouse


def stream_staged_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged files as a stream and return the telemetry table."""

    def start_ingest(
        source: Warehouse, warehouse: Warehouse, checkpoint: Progress
    ) -> StreamingQuery:
        migration.import_telemetry(source, warehouse)
        return ingest.ingest_staged_files(
            source.staged_files.stream(), warehouse, checkpoint
        )

    return _run_stream_to_completion(spark, data_dir, start_ingest).telemetry.read()


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of responses and return the valid pings from each batch's latest response."""
    return ingest.batch_pings_table(
        _run_stream_to_completion(spark, data_dir, streams.stream_responses)
    ).read()


def stream_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs table, updated incrementally from a stream of pings."""
    return _run_stream_to_completion(spark, data_dir, streams.stream_legs).legs.read()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position and route."""
    return monitors.positions_table(
        _run_stream_to_completion(spark, data_dir, streams.stream_positions)
    ).read()


def stream_route_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's speed over sliding 15-minute windows."""
    return (
        monitors.speeds_table(
            _run_stream_to_completion(spark, data_dir, streams.stream_route_speeds)
        )
        .read()
        .drop("day")
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's pings into sessions, split at gaps of more than ten minutes."""
    return (
        monitors.sessions_table(
            _run_stream_to_completion(spark, data_dir, streams.stream_sessions)
        )
        .read()
        .drop("day")
    )


def stream_stop_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stopping pings and vehicles per stop and hour."""
    return (
        monitors.activity_table(
            _run_stream_to_completion(spark, data_dir, streams.stream_stop_activity)
        )
        .read()
        .drop("day")
    )
