"""Compute legs incrementally from a stream of pings.

The state for each vehicle and day holds the open track and the previous one, compacted to a few pings.
In-order pings resume from that state: no earlier data is read, and only the legs of the open track
are replaced. A late-arriving ping can split or renumber any later leg, so its vehicle-day is
recomputed from a journal of all matched pings.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legwork.operators import legs
from legwork.operators.matching import NetworkIndex, match_pings
from legwork.operators.sequences import apply_per_group, with_copies
from legwork.runtime.scratch import materialize
from legwork.runtime.session import run_concurrently
from legwork.runtime.sizing import broadcast_if_small
from legwork.schemas import LEG_KEY, VEHICLE_DAY_KEY
from legwork.sources.warehouse import Table, Warehouse, with_day
from legwork.streaming.sinks import Progress

_TRACK_KEY = [*VEHICLE_DAY_KEY, "track"]
_PING_SORT_KEY = "struct(timestamp, bus_id, stop_id IS NULL AS on_open_road, stop_id)"
_OPEN_TRACKS_SCHEMA = (
    "city_id bigint, day date, uniqueid string, track bigint, "
    "timestamp timestamp_ntz, bus_id bigint, stop_id bigint, speed int, copies bigint"
)


def open_tracks_table(warehouse: Warehouse, checkpoint: Progress) -> Table:
    state_warehouse = Warehouse(warehouse.spark, checkpoint.folder)
    return state_warehouse.table(
        "open_tracks", _OPEN_TRACKS_SCHEMA, by_day=True, bucket_key="uniqueid"
    )


def _find_resume_points(new_pings_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return an `is_late` flag and a resume point, `goes_on`, for each vehicle-day with new pings.

    The resume point holds the track number offset (`skipped`), the open track (`open`) and the end time of
    that track's first stored leg (`ended`). It is null if any ping is late or there is no previous state.
    """
    first_pings_df = new_pings_df.groupBy(*VEHICLE_DAY_KEY).agg(
        F.expr(f"min({_PING_SORT_KEY}) AS first_new")
    )
    leg_end_expr = "min_by(last.timestamp, (-track, last.timestamp)) AS ended"
    state_summary_df = (
        state_df.groupBy(*LEG_KEY)
        .agg(F.expr(f"max({_PING_SORT_KEY}) AS last"))
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            F.max("last").alias("last"),
            F.expr(
                f"(min(track) - 1 AS skipped, max(track) AS open, {leg_end_expr}) AS held"
            ),
        )
    )
    return first_pings_df.join(state_summary_df, VEHICLE_DAY_KEY, "left").selectExpr(
        *VEHICLE_DAY_KEY,
        "(first_new < last) IS TRUE AS is_late",
        "if(first_new >= last, held, NULL) AS goes_on",
    )


def _build_affected_tracks(
    new_pings_df: DataFrame, state_df: DataFrame, journal: Table
) -> DataFrame:
    """Return the pings needed to recompute the affected legs, each with its `track` and that track's `is_revised` flag.

    `may_end` flags the pings at which a stale or revised leg can end.
    """
    resume_points_df = materialize(_find_resume_points(new_pings_df, state_df))
    pings_df = new_pings_df.unionByName(state_df.drop("track"))
    if late_partitions := journal.parts_of(
        late_keys_df := resume_points_df.filter("is_late")
    ):
        late_keys_df = broadcast_if_small(late_keys_df)
        history_df = journal.read_parts(late_partitions).join(
            late_keys_df, VEHICLE_DAY_KEY, "left_semi"
        )
        pings_df = pings_df.join(
            late_keys_df, VEHICLE_DAY_KEY, "left_anti"
        ).unionByName(history_df)
    return materialize(
        apply_per_group(pings_df, VEHICLE_DAY_KEY, legs.speed_tracks)
        .join(broadcast_if_small(resume_points_df), VEHICLE_DAY_KEY)
        .withColumn("track", F.expr("track + coalesce(goes_on.skipped, 0)"))
        .selectExpr(
            *state_df.columns,
            "goes_on IS NULL OR track >= goes_on.open AS is_revised",
            "goes_on IS NULL OR timestamp >= goes_on.ended AS may_end",
        )
    )


def _get_last_two_tracks(tracks_df: DataFrame) -> DataFrame:
    open_tracks_df = materialize(
        tracks_df.groupBy(*VEHICLE_DAY_KEY).agg(F.max("track").alias("open"))
    )
    return legs.compact_tracks(
        tracks_df.join(broadcast_if_small(open_tracks_df), VEHICLE_DAY_KEY).filter(
            "track >= open - 1"
        )
    )


def maintain_legs(
    pings_df: DataFrame, index: NetworkIndex, warehouse: Warehouse, checkpoint: Progress
) -> StreamingQuery:
    """Incrementally update the legs table to reflect all pings received so far.

    Each ping is matched once, on arrival. Within a day, legs are partitioned by vehicle bucket and end hour,
    so an in-order micro-batch doesn't rewrite earlier hours and a late ping doesn't rewrite other buckets.
    """
    legs_table, index = (
        replace(warehouse.legs, bucket_key="uniqueid", hour_key="timestamp_max"),
        index.stored(),
    )
    state = open_tracks_table(warehouse, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = match_pings(batch_df, index.balanced_for(batch_df))
        new_pings_df = materialize(
            with_copies(
                matched_df, [*VEHICLE_DAY_KEY, *legs.TRACK_ORDER, "speed"], merge=True
            )
        )
        state_keys_df = new_pings_df.select(*VEHICLE_DAY_KEY).distinct()
        if not (buckets := state.parts_of(new_pings_df)):
            return
        state_df = checkpoint.once(
            "held",
            state,
            batch_id,
            lambda: state.read_parts(buckets).join(state_keys_df, VEHICLE_DAY_KEY),
        )
        tracks_df = _build_affected_tracks(
            new_pings_df,
            state_df,
            checkpoint.record(new_pings_df, batch_id, state.bucket_key),
        )

        def upsert_legs() -> None:
            # Adding pings never reduces the track count, so the revised tracks cover all stale legs.
            track_keys_df = (
                tracks_df.filter("is_revised").select(*_TRACK_KEY).distinct()
            )
            hour_partitions = legs_table.parts_of(
                tracks_df.filter("may_end").withColumnRenamed(
                    "timestamp", legs_table.hour_key
                )
            )
            updated_legs_df = apply_per_group(
                tracks_df, VEHICLE_DAY_KEY, legs.of_tracks
            ).join(track_keys_df, _TRACK_KEY)
            checkpoint.upsert(
                legs_table, batch_id, track_keys_df, updated_legs_df, hour_partitions
            )

        run_concurrently(
            warehouse.spark,
            upsert_legs,
            lambda: checkpoint.upsert(
                state, batch_id, state_keys_df, _get_last_two_tracks(tracks_df), buckets
            ),
        )

    legs_table.create()
    return checkpoint.start(
        with_day(
            pings_df.select("uniqueid", "timestamp", "bus_id", "speed", "lon", "lat")
        ),
        process_batch,
    )
