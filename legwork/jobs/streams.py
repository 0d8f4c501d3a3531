"""Structured Streaming jobs that read files as they arrive in their input directories."""

import time
from threading import Thread

from pyspark.sql.streaming import StreamingQuery

from legwork.jobs.legs import load_network_index
from legwork.operators.matching import RADIUS_METRES, NetworkIndex
from legwork.sources.staging import StagingArea
from legwork.sources.warehouse import Warehouse
from legwork.streaming import ingest, legs, monitors
from legwork.streaming.sinks import Progress

_POLL_INTERVAL_SECONDS = 30


def stream_staged_files(
    staging: StagingArea, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Load ping files into the telemetry table as they arrive in the staging directory."""
    copies_dir = f"{progress.folder}/revealed"
    staging.reveal(copies_dir)
    query = ingest.ingest_staged_files(staging.stream(copies_dir), warehouse, progress)

    def poll_staging_area() -> None:
        try:
            while query.isActive:
                staging.reveal(copies_dir)
                time.sleep(_POLL_INTERVAL_SECONDS)
        finally:
            # Without this polling thread, the query would silently miss files.
            query.stop()

    if progress.interval:
        Thread(target=poll_staging_area, daemon=True).start()
    return query


def stream_responses(
    source: Warehouse, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Update each batch's pings as ping responses arrive."""
    return ingest.ingest_responses(source.ping_responses.stream(), warehouse, progress)


def stream_legs(
    source: Warehouse,
    warehouse: Warehouse,
    progress: Progress,
    radius: float = RADIUS_METRES,
) -> StreamingQuery:
    """Update the legs table as ping files arrive in the source."""
    return legs.maintain_legs(
        source.ping_stream(), load_network_index(source, radius), warehouse, progress
    )


def stream_positions(
    source: Warehouse, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Track each vehicle's last known position as pings arrive."""
    return monitors.track_positions(source.ping_stream(), warehouse, progress)


def stream_route_speeds(
    source: Warehouse,
    warehouse: Warehouse,
    progress: Progress,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Aggregate each route's speed over sliding windows as pings arrive."""
    return monitors.monitor_route_speeds(
        source.ping_stream(), warehouse, progress, max_delay
    )


def stream_sessions(
    source: Warehouse, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Track each vehicle's service sessions as pings arrive."""
    return monitors.track_sessions(source.ping_stream(), warehouse, progress)


def stream_stop_activity(
    source: Warehouse, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Update the hourly count of vehicles stopping at each stop as pings arrive."""
    index = NetworkIndex.build(source.routes.read(), source.stops.read())
    return monitors.count_stop_activity(
        source.ping_stream(), index, warehouse, progress
    )
