"""The staging area: intermediate CSV files between the landing tables and the warehouse.

    cities_2024_03_07.csv                           a snapshot of a dimension table
    telemetry_2024_03_06/omsk_17_2024_03_06.csv     a batch: the pings for one route and day

External programs may also write such files directly to the staging area, under any name.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork import schemas
from legwork.functions.labels import batch_file, batch_folder
from legwork.runtime import files
from legwork.runtime.sizing import balance_files_by_size, repartition_if_small
from legwork.sources.csv_folders import CsvFolder
from legwork.sources.warehouse import Table

TOP_FOLDER_EXPR = "substring_index(file_path, '/', 1)"
PENDING_BATCHES_SCHEMA = "city string, route_id bigint, day date, file_path string"
MANIFEST_SCHEMA = (
    "city string, route_id bigint, day date, label string, status string, "
    "fetch_id bigint, row_count bigint, rejected_count bigint"
)

_CSV_FORMAT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_METADATA_TABLES = ("manifest.parquet", "to_do.parquet")


def get_batch_folders(days: Iterable[date]) -> list[str]:
    return [f"telemetry_{day:%Y_%m_%d}" for day in days]


def to_csv_line() -> Column:
    """Serialize a ping as a CSV line in the staging format."""
    return F.to_csv(F.struct(*schemas.PING_COLUMNS), _CSV_FORMAT)


class StagingArea:
    """A folder of staged files with an optional `archive` table of `file_path, body` and, optionally, `written_at`.

    Read methods accept the top-level `folders` to scan and skip file listing for all others.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archive: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))
        self.archive = archive
        self._on_disk = CsvFolder(spark, self.folder)

    @property
    def manifest(self) -> Table:
        """The status of each batch staged from a response, including empty and failed batches."""
        return Table(
            self.spark,
            f"{self.folder}/manifest.parquet",
            StructType.fromDDL(MANIFEST_SCHEMA),
            by_day=True,
        )

    @property
    def to_do(self) -> Table:
        """The pending batches for the fetcher to download."""
        return Table(
            self.spark,
            f"{self.folder}/to_do.parquet",
            StructType.fromDDL(PENDING_BATCHES_SCHEMA),
        )

    def files(self, folders: Collection[str] | None = None) -> DataFrame:
        """Return `file_path, body` for every non-empty CSV file."""
        disk_df = balance_files_by_size(
            self._on_disk.files(self._entries(folders)).drop("version"), "file_path"
        )
        return (
            disk_df
            if self.archive is None
            else disk_df.unionByName(
                repartition_if_small(self._archived(folders), "file_path")
            )
        )

    def top_files(self) -> DataFrame:
        """Like `files`, but return only top-level files, such as snapshots."""
        folders = {
            name
            for name in files.get_folder_mtimes(self.spark, self.folder)
            if not name.startswith("file=")
        }
        disk_df = self._on_disk.files(
            [name for name in self._entries(None) if name not in folders]
        ).drop("version")
        if self.archive is None:
            return disk_df
        return disk_df.unionByName(
            repartition_if_small(
                self._archived(None).filter("file_path NOT LIKE '%/%'"), "file_path"
            )
        )

    def paths(self, folders: Collection[str] | None = None) -> DataFrame:
        """Return the `file_path` of every staged file, including empty files. May contain duplicates."""
        paths_df = self._on_disk.paths(self._entries(folders))
        return (
            paths_df
            if self.archive is None
            else paths_df.union(self._archived(folders).select("file_path"))
        )

    def versions(self, excluded: Collection[str] = ()) -> DataFrame:
        """Return `file_path, version` for `files` outside the `excluded` top-level folders, without reading contents."""
        entries = [
            name
            for name in self._entries(None)
            if name.removeprefix("folder=") not in excluded
        ]
        versions_df = self._on_disk.files(entries).drop("body")
        if self.archive is None:
            return versions_df
        version_expr = (
            "xxhash64(written_at)" if "written_at" in self.archive.columns else "0L"
        )
        return versions_df.union(
            self.archive.filter(~F.expr(TOP_FOLDER_EXPR).isin(*excluded)).selectExpr(
                "file_path", version_expr
            )
        )

    def folder_stamps(self) -> dict[str, int]:
        """Return a fingerprint per top-level folder that changes when a file is added.

        Folders are omitted if the file system doesn't track their modification times.
        """
        mtimes_by_folder = defaultdict(list)
        for name, mtime in files.get_folder_mtimes(self.spark, self.folder).items():
            mtimes_by_folder[name.removeprefix("folder=")].append(mtime)
        return {
            name: sum(mtimes)
            for name, mtimes in mtimes_by_folder.items()
            if all(mtimes)
        }

    def stream(self, copy_folder: str) -> DataFrame:
        """Stream `file_path, body` for each CSV file added to the staging area or copied to `copy_folder` by `reveal`.

        Files must be complete when they appear.
        """
        return self._on_disk.stream(copy_folder).drop("version")

    def reveal(self, copy_folder: str) -> None:
        """Copy files that Spark treats as hidden to `copy_folder` so that `stream` can read them."""
        self._on_disk.reveal(self._entries(None), copy_folder)

    def write_snapshot(self, table_name: str, df: DataFrame, run_date: date) -> None:
        """Stage `df` as the table's snapshot for `run_date`, overwriting any existing snapshot for that date."""
        path = f"{self.folder}/file={table_name}_{run_date:%Y_%m_%d}.csv"
        df.write.options(**_CSV_FORMAT).csv(path, mode="overwrite", header=True)

    def write_batches(self, batches_df: DataFrame) -> None:
        """Stage the `lines` of each `city, route_id, day` with a header, overwriting that batch's existing file."""
        files_df = batches_df.select(
            F.concat_ws("\n", F.lit(",".join(schemas.PING_COLUMNS)), "lines").alias(
                "body"
            ),
            F.expr(f"{batch_folder('day')} AS folder"),
            F.expr(f"{batch_file(*schemas.BATCH_KEY)} AS file"),
        )
        writer = files_df.write.partitionBy("folder", "file").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").text(self.folder)

    def written_batches(self, days: Iterable[date]) -> DataFrame:
        """Return `file_path, body, version` for the files that `write_batches` staged for `days`."""
        return self._on_disk.files(
            [
                name
                for name in self._entries(get_batch_folders(days))
                if name.startswith("folder=")
            ]
        )

    def _entries(self, folders: Collection[str] | None) -> list[str]:
        entries = (
            name for name in self._on_disk.entries() if name not in _METADATA_TABLES
        )
        return [
            name
            for name in entries
            if folders is None or name.removeprefix("folder=") in folders
        ]

    def _archived(self, folders: Collection[str] | None) -> DataFrame:
        archived_df = self.archive.select("file_path", "body")
        return (
            archived_df
            if folders is None
            else archived_df.filter(F.expr(TOP_FOLDER_EXPR).isin(list(folders)))
        )
