"""Streaming aggregations over pings: vehicle positions, route speeds, vehicle sessions and stop activity."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legwork.functions.times import ntz_to_utc, utc_to_ntz, gap_exceeds, start_of_hour
from legwork.operators import fleet
from legwork.operators.matching import STOPPING_SPEED, NetworkIndex, nearest_stop
from legwork.runtime.scratch import cached, materialize
from legwork.sources.warehouse import Table, Warehouse, with_day
from legwork.streaming.sinks import Progress


def positions_table(warehouse: Warehouse) -> Table:
    schema = "uniqueid string, timestamp timestamp_ntz, bus_id bigint, lon double, lat double, ping_count bigint"
    return warehouse.table("latest_positions", schema, bucket_key="uniqueid")


def speeds_table(warehouse: Warehouse) -> Table:
    """Return the route speeds table, partitioned by window end hour so a live stream doesn't rewrite earlier hours."""
    schema = "bus_id bigint, window_start timestamp_ntz, ping_count bigint, slow_count bigint, speed_mean double"
    table = warehouse.table(
        "route_speeds", f"{schema}, day date", by_day=True, bucket_key="bus_id"
    )
    return replace(table, hour_key="window_start + INTERVAL 15 MINUTES")


def sessions_table(warehouse: Warehouse) -> Table:
    """Return the vehicle sessions table, partitioned by session end date."""
    schema = "uniqueid string, started timestamp_ntz, ended timestamp_ntz, ping_count bigint, day date"
    return warehouse.table(
        "vehicle_sessions", schema, by_day=True, bucket_key="uniqueid"
    )


def activity_table(warehouse: Warehouse) -> Table:
    schema = (
        "city_id bigint, stop_id bigint, hour_start timestamp_ntz, "
        "ping_count bigint, vehicle_count bigint, last_seen timestamp_ntz, day date"
    )
    return warehouse.table("stop_activity", schema, by_day=True)


def _upsert_aggregates(
    table: Table, agg_df: DataFrame, keys: list[str], checkpoint: Progress
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated aggregates into the affected partitions of `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        checkpoint.upsert(table, batch_id, batch_df.select(*keys), batch_df)

    table.create()
    return checkpoint.start(
        agg_df.select(*table.schema.names), upsert_batch, mode="update"
    )


def track_positions(
    pings: DataFrame, warehouse: Warehouse, checkpoint: Progress
) -> StreamingQuery:
    """Maintain each vehicle's latest position, even if pings arrive out of order. State is one row per vehicle."""
    latest_ping = F.max(F.struct("timestamp", "upload_date", "bus_id", "lon", "lat"))
    positions = (
        pings.groupBy("uniqueid")
        .agg(latest_ping.alias("newest"), F.count("*").alias("ping_count"))
        .select("uniqueid", "newest.*", "ping_count")
    )
    return _upsert_aggregates(
        positions_table(warehouse), positions, ["uniqueid"], checkpoint
    )


def monitor_route_speeds(
    pings: DataFrame,
    warehouse: Warehouse,
    checkpoint: Progress,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Maintain ping count, slow ping count and mean speed per route in 15-minute windows that slide by 5 minutes.

    By default there is no watermark, so late pings are never dropped and every window stays in the on-disk state
    store. Setting `max_delay`, such as "4 days", adds a watermark that finalizes older windows and evicts their state.
    """
    events = pings.withColumn("event_time", F.expr(ntz_to_utc("timestamp")))
    if max_delay:
        events = events.withWatermark("event_time", max_delay)
    windows = (
        events.groupBy("bus_id", F.window("event_time", "15 minutes", "5 minutes"))
        .agg(
            F.count("*").alias("ping_count"),
            F.expr(f"count_if(speed <= {STOPPING_SPEED}) AS slow_count"),
            F.avg("speed").alias("speed_mean"),
        )
        .selectExpr(
            "* EXCEPT (window)", f"{utc_to_ntz('window.start')} AS window_start"
        )
        .selectExpr("*", "CAST(window_start AS DATE) AS day")
    )
    return _upsert_aggregates(
        speeds_table(warehouse), windows, ["bus_id", "window_start", "day"], checkpoint
    )


def track_sessions(
    pings: DataFrame, warehouse: Warehouse, checkpoint: Progress
) -> StreamingQuery:
    """Incrementally sessionize each vehicle's pings. A late ping that bridges an inactivity gap merges two sessions.

    `session_window` either emits a session only after the watermark closes it or re-emits all sessions on every
    trigger. Instead, the sessions table serves as the state, and sessions within the gap of new pings are re-merged.
    """
    table = sessions_table(warehouse)

    def compute_changes(partials: DataFrame) -> DataFrame:
        """Return stored sessions within the gap of new partial sessions, flagged `outdated`, and their replacements."""
        spans = partials.groupBy("uniqueid").agg(
            F.min("started").alias("first_new"), F.max("ended").alias("last_new")
        )
        stored_days = F.lit(table.stored_days()).cast("array<date>")
        candidate_days = spans.withColumn("day", F.explode(stored_days)).filter(
            "day >= date_sub(date(first_new), 1)"
        )
        gap_bounds = [("ended", "first_new"), ("last_new", "started")]
        gap_exprs = (
            gap_exceeds(*bounds, fleet.SESSION_GAP_SECONDS) for bounds in gap_bounds
        )
        stored = table.read_parts(table.parts_of(candidate_days))
        affected = (
            stored.join(spans, "uniqueid")
            .filter(f"NOT ({' OR '.join(gap_exprs)})")
            .select(*partials.columns)
        )
        merged = fleet.merge_sessions(affected.union(partials)).selectExpr(
            "*", "false AS outdated"
        )
        return merged.unionByName(
            affected.selectExpr("*", "true AS outdated")
        ).selectExpr("*", "date(ended) AS day")

    def merge_batch(new_pings: DataFrame, batch_id: int) -> None:
        with cached(fleet.build_partial_sessions(new_pings)) as partials:
            sessions = checkpoint.once(
                "changes", table, batch_id, lambda: compute_changes(partials)
            )
        current = sessions.filter("NOT outdated").drop("outdated")
        checkpoint.upsert(
            table, batch_id, sessions.select("uniqueid", "started", "day"), current
        )

    table.create()
    return checkpoint.start(pings.select("uniqueid", "timestamp"), merge_batch)


def count_stop_activity(
    pings: DataFrame, index: NetworkIndex, warehouse: Warehouse, checkpoint: Progress
) -> StreamingQuery:
    """Maintain the count of slow pings and their exact distinct vehicle count per stop and hour."""
    group_keys = ["city_id", "stop_id", "hour_start", "day"]
    table, index = activity_table(warehouse), index.stored()

    def recompute_activity(slow_pings: DataFrame, batch_id: int) -> None:
        per_vehicle = (
            nearest_stop(
                index.locate(with_day(slow_pings)), index.balanced_for(slow_pings)
            )
            .filter("is_stop")
            .withColumn("hour_start", F.expr(start_of_hour("timestamp")))
            .groupBy(*group_keys, "uniqueid")
            .agg(F.count("*").alias("pings"), F.max("timestamp").alias("last_seen"))
        )
        with cached(per_vehicle):
            grouped = checkpoint.accumulate(per_vehicle, batch_id).groupBy(*group_keys)
        table.replace_days(
            grouped.agg(
                F.sum("pings").alias("ping_count"),
                F.count_distinct("uniqueid").alias("vehicle_count"),
                F.max("last_seen").alias("last_seen"),
            )
        )

    table.create()
    slow_df = pings.filter(f"speed <= {STOPPING_SPEED}").select(
        "uniqueid", "timestamp", "bus_id", "speed", "lon", "lat"
    )
    return checkpoint.start(slow_df, recompute_activity)
