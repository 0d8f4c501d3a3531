"""The warehouse: a folder of Parquet tables, with large tables partitioned by day.

Plain Parquet has no transactions, so each table should have one writer at a time. Every write overwrites
a whole table or whole partitions, so it is idempotent and safe to retry after a failure. Multi-table
updates go through a redo log, which a later run replays to complete an interrupted commit.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork import schemas
from legwork.runtime import files
from legwork.runtime.session import run_concurrently
from legwork.runtime.sizing import stream_options

NUM_BUCKETS = 16


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct `day` values. The date range bounds the result, so it is safe to collect."""
    return sorted(row.day for row in df.select("day").distinct().collect())


def with_day(pings_df: DataFrame) -> DataFrame:
    return pings_df.withColumn("day", F.expr("CAST(timestamp AS DATE)"))


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, partitioned by `day` if `by_day` is set.

    `bucket_key` hash-partitions the table, or each day, into `NUM_BUCKETS` buckets on that column.
    `hour_key` further partitions by the hour of that timestamp. In method names, *part* means a leaf
    partition, such as `day=2024-03-04/bucket=3/hour=8`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by_day: bool = False
    bucket_key: str | None = None
    hour_key: str | None = None

    @property
    def part_columns(self) -> list[str]:
        return (
            ["day"] * self.by_day
            + ["bucket"] * bool(self.bucket_key)
            + ["hour"] * bool(self.hour_key)
        )

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the last `overwrite` completed successfully."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._writer(self._no_rows()).mode("ignore").parquet(self.path)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `days` without listing files in the others."""
        reader = self.spark.read.schema(self.schema)
        if days is None:
            df = reader.parquet(self.path)
        else:
            days = set(days)
            paths = [
                f"{self.path}/day={day}" for day in self.stored_days() if day in days
            ]
            scan_df = (
                reader.option("basePath", self.path).parquet(*paths)
                if paths
                else reader.parquet(self.path)
            )
            df = scan_df.filter(F.col("day").isin(days))
        return df.selectExpr(*self.schema.names) if self.part_columns else df

    def read_as_stored(self) -> DataFrame:
        """Read the table with all stored columns, including those not in the declared schema."""
        return self.spark.read.parquet(self.path)

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        paths = [
            path
            for partition in partitions
            if files.exists(self.spark, path := f"{self.path}/{partition}")
        ]
        if not paths:
            return self._no_rows()
        scan_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return scan_df.select(*self.schema.names)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of `df` belong to. The date range and `NUM_BUCKETS` bound the count."""
        partition_path = F.concat_ws(
            "/",
            *(F.concat(F.lit(f"{column}="), column) for column in self.part_columns),
        )
        return sorted(
            partition
            for (partition,) in self.with_part_columns(df)
            .select(partition_path)
            .distinct()
            .collect()
        )

    def with_part_columns(self, df: DataFrame) -> DataFrame:
        if self.bucket_key:
            df = df.withColumn(
                "bucket", F.pmod(F.xxhash64(self.bucket_key), F.lit(NUM_BUCKETS))
            )
        return (
            df.withColumn("hour", F.hour(F.expr(self.hour_key)))
            if self.hour_key
            else df
        )

    def stream(self, **options) -> DataFrame:
        """Read the table as a file stream, processing each file once."""
        reader = self.spark.readStream.schema(self.schema).options(
            **stream_options(self.spark), **options
        )
        if files.is_file(self.spark, self.path):
            # The streaming file source requires a folder or a glob, so express a single file as a glob.
            return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.parquet(self.path)

    def stored_days(self) -> list[date]:
        """List the days that have a partition, without reading any rows."""
        folders = files.list_child_names(self.spark, self.path)
        return sorted(
            date.fromisoformat(name.removeprefix("day="))
            for name in folders
            if name.startswith("day=")
        )

    def overwrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if any(
            name.endswith(".parquet")
            for name in files.list_child_names(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} is not partitioned by day; bootstrap a warehouse from it first"
            )
        if self._stored_part_columns() not in ([], self.part_columns):
            raise ValueError(
                f"{self.path} is laid out for another writer; a stream and a batch job can't share it"
            )
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def rewrite_parts(self, partitions: Collection[str], df: DataFrame) -> None:
        """Like `replace_days`, but also truncate any of `partitions` that receive no rows. Scans `df` twice."""
        stale_partitions = {
            partition
            for partition in partitions
            if files.exists(self.spark, f"{self.path}/{partition}")
        }
        self.replace_days(df)
        if stale_partitions:
            stale_partitions.difference_update(self.parts_of(df))
        for partition in stale_partitions:
            self._no_rows().drop(*self.part_columns).write.mode("overwrite").parquet(
                f"{self.path}/{partition}"
            )

    def rewrite_days(self, days: Iterable[date], df: DataFrame) -> None:
        self.rewrite_parts([f"day={day}" for day in days], df)

    def _stored_part_columns(self) -> list[str]:
        folder, columns = self.path, []
        while subfolder := next(
            (
                name
                for name in files.list_child_names(self.spark, folder)
                if "=" in name
            ),
            None,
        ):
            folder, columns = f"{folder}/{subfolder}", [
                *columns,
                subfolder.partition("=")[0],
            ]
        return columns

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.selectExpr(*(f"`{name}`" for name in self.schema.names))
        if not self.part_columns:
            return df.write
        # Rebalance to write one file per small partition and split skewed partitions across tasks.
        rebalanced_df = self.with_part_columns(df).hint("rebalance", *self.part_columns)
        return rebalanced_df.write.partitionBy(*self.part_columns)


class Warehouse:
    """A set of tables stored at `<folder>/<name>.parquet`. `folder_overrides` maps table names to other folders."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        folder_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.elsewhere = dict(folder_overrides or {})

    def table(
        self,
        name: str,
        schema: StructType | str,
        by_day: bool = False,
        bucket_key: str | None = None,
    ) -> Table:
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folder = self.elsewhere.get(name, self.folder)
        return Table(
            self.spark, f"{folder}/{name}.parquet", table_schema, by_day, bucket_key
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and return a DataFrame that reads the saved table."""
        table = self.table(name, df.schema)
        table.overwrite(df)
        return table.read()

    def replace_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables in one commit. The new data may be derived from those same tables.

        The data is written to the redo log first, followed by a commit marker listing the table names. A failure
        before the marker is written leaves the tables unchanged. After that, `recover` completes the commit.
        """
        if self._unfinished():
            raise ValueError(
                f"a change to {self.folder} was cut off; recover it before reading for the next"
            )
        run_concurrently(
            self.spark,
            *(partial(self._redo_log.save, name, df) for name, df in tables.items()),
        )
        self._note_unfinished(list(tables))
        self.recover()

    def recover(self) -> None:
        """Replay the redo log to complete a pending `replace_together` commit, if any."""
        if pending_tables := self._unfinished():
            redo_dfs = (
                self.spark.read.parquet(f"{self._redo_log.folder}/{name}.parquet")
                for name in pending_tables
            )
            run_concurrently(
                self.spark,
                *(
                    partial(self.save, name, df)
                    for name, df in zip(pending_tables, redo_dfs)
                ),
            )
            self._note_unfinished([])

    @property
    def _redo_log(self) -> "Warehouse":
        return Warehouse(self.spark, f"{self.folder}/redo")

    def _unfinished(self) -> list[str]:
        commit_marker = self._redo_log.table("unfinished", "names array<string>")
        return commit_marker.read().first().names if commit_marker.is_complete() else []

    def _note_unfinished(self, table_names: list[str]) -> None:
        names_column = F.lit(table_names).cast("array<string>").alias("names")
        self._redo_log.save(
            "unfinished", self.spark.range(1, numPartitions=1).select(names_column)
        )

    def quarantine(
        self, name: str, rejected_df: DataFrame, run_id: str = "latest"
    ) -> None:
        """Write rejected records to a quarantine table, overwriting earlier output for the same `run_id`."""
        rejected_df.write.mode("overwrite").parquet(
            f"{self.folder}/quarantine/{name}.parquet/run={run_id}"
        )

    def quarantined(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine/{name}.parquet")

    def last_loaded_day(self) -> date | None:
        """Return the latest day with pings. Scans the table only if it is unpartitioned."""
        days = self.telemetry.stored_days()
        return days[-1] if days else self.pings().agg(F.max("day")).first()[0]

    def pings(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read pings with a `day` column, whether or not the table is partitioned by day."""
        if self.telemetry.stored_days():
            return self.telemetry.read(days)
        pings_df = with_day(self.telemetry.read())
        if days is None:
            return pings_df
        # Filter on timestamp ranges so that predicate pushdown can skip row groups.
        predicates = (
            f"timestamp >= '{day}' AND timestamp < '{day + timedelta(1)}'"
            for day in days
        )
        return pings_df.filter(" OR ".join(predicates) or "false")

    def ping_stream(self) -> DataFrame:
        """Stream pings as files are added, whether or not the table is partitioned by day."""
        return self.table("telemetry", schemas.PINGS_SCHEMA).stream(
            recursiveFileLookup=True
        )

    @property
    def cities(self) -> Table:
        return self.table("cities", schemas.CITIES_SCHEMA)

    @property
    def routes(self) -> Table:
        return self.table("routes", schemas.ROUTES_SCHEMA)

    @property
    def telemetry(self) -> Table:
        return self.table("telemetry", schemas.TELEMETRY_SCHEMA, by_day=True)

    @property
    def watch_list(self) -> Table:
        return self.table("watch_list", schemas.WATCH_LIST_SCHEMA)

    @property
    def stops(self) -> Table:
        return self.table("stops", schemas.STOPS_SCHEMA)

    @property
    def roads(self) -> Table:
        return self.table("roads", schemas.ROADS_SCHEMA)

    @property
    def legs(self) -> Table:
        return self.table("legs", schemas.LEGS_SCHEMA, by_day=True)

    @property
    def vehicles(self) -> Table:
        return self.table("vehicles", schemas.VEHICLES_SCHEMA)

    @property
    def city_pages(self) -> Table:
        return self.table("city_pages", schemas.CITY_PAGES)

    @property
    def route_pages(self) -> Table:
        return self.table("route_pages", schemas.ROUTE_PAGES)

    @property
    def ping_responses(self) -> Table:
        return self.table("ping_responses", schemas.PING_RESPONSES)

    @property
    def map_responses(self) -> Table:
        return self.table("map_responses", schemas.MAP_RESPONSES)

    @property
    def staged_files(self) -> Table:
        return self.table("staged_files", schemas.STAGED_FILES)

    @property
    def staged_archive(self) -> Table:
        return self.table(
            "staged_files", f"{schemas.STAGED_FILES}, written_at timestamp_ntz"
        )
