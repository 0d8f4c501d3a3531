"""Exactly-once writes from micro-batches to plain Parquet tables.

After a failure, Spark replays the micro-batch with the same batch id. Every write here is
keyed by that id, which makes replays idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legwork.runtime import files
from legwork.runtime.scratch import tidying
from legwork.runtime.session import with_settings
from legwork.sources.warehouse import Table

BatchHandler = Callable[[DataFrame, int], None]

# RocksDB keeps unbounded state on disk instead of the heap. Changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Progress:
    """The checkpoint and recovery state of one streaming query, kept in `folder` on shared storage.

    Without a trigger `interval`, such as "1 minute", the query processes all available data and stops.
    """

    folder: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start or resume the query, calling `handler(batch_df, batch_id)` for each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with tidying(batch_df.sparkSession):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with with_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def record(
        self, df: DataFrame, batch_id: int, bucket_key: str | None = None
    ) -> Table:
        """Write a micro-batch to the stream's journal table and return the table without reading it.

        Input can arrive arbitrarily late, so this state can't expire. Keeping it on disk adds no
        processing cost until a partition is read.
        """
        journal = Table(
            df.sparkSession,
            f"{self.folder}/journal",
            df.schema,
            by_day=True,
            bucket_key=bucket_key,
        )
        entries = journal.with_part_columns(df.withColumn("batch", F.lit(batch_id)))
        entries = entries.hint("rebalance", *journal.part_columns)
        writer = entries.write.partitionBy(*journal.part_columns, "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(journal.path)
        return journal

    def accumulate(
        self, df: DataFrame, batch_id: int, bucket_key: str | None = None
    ) -> DataFrame:
        """Write `df` to the journal and return all rows in the affected days or buckets. Evaluates `df` twice."""
        journal = self.record(df, batch_id, bucket_key)
        return journal.read_parts(journal.parts_of(df))

    def once(
        self, name: str, table: Table, batch_id: int, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Compute a result from `table` once per micro-batch, before the batch modifies the table.

        The result is saved with a marker file. A replay finds the marker and reuses the saved result
        instead of reading a partially updated table.
        """
        result_path = f"{self.folder}/{name}"
        if not files.exists(
            table.spark, marker_path := f"{result_path}/_batch_{batch_id}"
        ):
            compute().write.mode("overwrite").parquet(result_path)
            files.touch(table.spark, marker_path)
        return table.spark.read.parquet(result_path)

    def upsert(
        self,
        table: Table,
        batch_id: int,
        keys: DataFrame,
        updates: DataFrame,
        partitions: list[str] | None = None,
    ) -> None:
        """Delete the stored rows that match `keys` and insert `updates`.

        Only `partitions` are rewritten, so they must cover both the deleted and the inserted rows.
        They default to the partitions that `keys` map to.
        """
        if partitions := partitions or table.parts_of(keys):

            def merge() -> DataFrame:
                return (
                    table.read_parts(partitions)
                    .join(keys, keys.columns, "left_anti")
                    .unionByName(updates)
                )

            table.rewrite_parts(
                partitions,
                self.once(
                    f"pending-{table.path.rpartition('/')[2]}", table, batch_id, merge
                ),
            )
