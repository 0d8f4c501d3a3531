"""Streaming ingestion of pings from staged files or responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from legwork.runtime.scratch import cached
from legwork.schemas import BATCH_KEY, PING_COLUMNS, PINGS_SCHEMA
from legwork.sources import ping_responses, staged_csv
from legwork.sources.responses import get_latest_responses
from legwork.sources.warehouse import Table, Warehouse, with_day
from legwork.streaming.sinks import Progress


def batch_pings_table(warehouse: Warehouse) -> Table:
    schema = f"city string, route_id bigint, day date, fetch_id bigint, position int, {PINGS_SCHEMA}"
    return warehouse.table("batch_pings", schema, by_day=True, bucket_key="route_id")


def ingest_staged_files(
    staged_files_df: DataFrame, warehouse: Warehouse, checkpoint: Progress
) -> StreamingQuery:
    """Load a stream of `file_path, body` rows into the telemetry table.

    Each affected day partition is rebuilt from all rows ever staged for it, so a late-arriving file adds
    to the existing data instead of replacing it. Each file is parsed once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(staged_csv.read_pings(batch_df)) as staged_df:
            warehouse.quarantine(
                "staged_pings", staged_csv.rejected(staged_df), f"stream-{batch_id}"
            )
            pings_df = with_day(staged_df.filter("valid").select(*PING_COLUMNS))
            warehouse.telemetry.replace_days(checkpoint.accumulate(pings_df, batch_id))

    warehouse.telemetry.create()
    return checkpoint.start(staged_files_df, process_batch)


def ingest_responses(
    responses_df: DataFrame, warehouse: Warehouse, checkpoint: Progress
) -> StreamingQuery:
    """Upsert the valid pings from the latest parseable response for each batch key.

    The journal tracks the responses seen so far. Empty responses leave no rows in the table, so without the
    journal an older, non-empty response arriving out of order would be treated as the latest.
    """
    table = batch_pings_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = f"stream-{batch_id}"
        with cached(ping_responses.read_bodies(batch_df)) as bodies_df:
            warehouse.quarantine(
                "ping_responses", ping_responses.unreadable(bodies_df), run_id
            )
            parsed_df = bodies_df.filter("records IS NOT NULL")
            history_df = checkpoint.accumulate(
                parsed_df.select(*BATCH_KEY, "fetch_id", "fetched_at"), batch_id
            )
            latest_df = ping_responses.current(bodies_df).join(
                get_latest_responses(history_df, *BATCH_KEY), "fetch_id", "left_semi"
            )
            with cached(ping_responses.pings(latest_df)) as pings_df:
                warehouse.quarantine(
                    "response_pings", ping_responses.rejected(pings_df), run_id
                )
                valid_df = pings_df.filter("valid").select(*table.schema.names)
                checkpoint.upsert(
                    table, batch_id, latest_df.select(*BATCH_KEY), valid_df
                )

    table.create()
    return checkpoint.start(responses_df, process_batch)
