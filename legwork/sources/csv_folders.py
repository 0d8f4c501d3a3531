"""Read CSV files recursively from a folder, including files that Spark treats as hidden.

Spark's file listing skips names starting with `_` or `.`, unless the folder is passed as a root path, so each
top-level entry is loaded as its own root. Nested hidden paths can't be scanned at all, so they are listed
through Hadoop and copied elsewhere under visible names. Only folders of uncommitted Spark writes are excluded.

Spark can't control output file names, so `a/b.csv` is written as the partition `folder=a/file=b.csv/`.
Readers expose both layouts under the same logical path, `file_path`.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from legwork.runtime import files
from legwork.runtime.scratch import new_scratch_path
from legwork.runtime.session import limit_listing_parallelism
from legwork.runtime.sizing import stream_options

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_GLOB = "{*csv*,part-*.txt}"
_SPARK_OUTPUT_PATTERN = r"^(?:folder=([^/]+/))?file=([^/]+)/[^/]+\z"
_UNCOMMITTED_PATH_PATTERN = r"(?:^|/)(?:_temporary|\.spark-staging-[^/]*)(?:/|$)"
_HIDDEN_PREFIXES = ("_", ".")


def _relative_path_expr(folder: str) -> str:
    relative_path = f"substr(path, {len(folder) + 2})"
    partition_values = (
        f"regexp_replace({relative_path}, r'{_SPARK_OUTPUT_PATTERN}', '$1$2')"
    )
    decoded_path = f"url_decode(replace({partition_values}, '+', '%2B'))"
    return f"if({relative_path} RLIKE r'{_SPARK_OUTPUT_PATTERN}', {decoded_path}, {relative_path}) AS file_path"


def _original_path_expr(copy_folder: str) -> str:
    return f"url_decode(substr(path, {len(copy_folder) + 2})) AS file_path"


def _configure_reader(
    reader: DataFrameReader | DataStreamReader,
) -> DataFrameReader | DataStreamReader:
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=_FILE_GLOB)
    )


def _select_file_columns(scan_df: DataFrame, path_expr: str) -> DataFrame:
    return scan_df.selectExpr(
        path_expr,
        "CAST(content AS STRING) AS body",
        "xxhash64(length, modificationTime) AS version",
    )


@dataclass(frozen=True)
class CsvFolder:
    """Reader for the CSV files under `folder`, which must be a fully qualified path.

    A file's `version` changes when the file is rewritten and is computed from metadata only.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> list[str]:
        return [
            name
            for name in files.list_child_names(self.spark, self.folder)
            if not re.search(_UNCOMMITTED_PATH_PATTERN, name)
        ]

    def files(self, entries: list[str]) -> DataFrame:
        """Return `file_path, body, version` for non-empty files at or below the top-level `entries`."""
        visible_df, *copied_dfs = (
            _select_file_columns(scan_df, path_expr)
            for scan_df, path_expr in self._scans(entries)
        )
        return visible_df.union(*copied_dfs) if copied_dfs else visible_df

    def paths(self, entries: list[str]) -> DataFrame:
        """Return `file_path` for files at or below `entries`, including zero-byte files that a scan skips."""
        visible_df, *copied_dfs = (
            files.list_scan_files(df).selectExpr(path_expr)
            for df, path_expr in self._scans(entries)
        )
        return visible_df.union(*copied_dfs) if copied_dfs else visible_df

    def stream(self, copy_folder: str) -> DataFrame:
        """Stream each file once. Files must be complete when they appear.

        Hidden files are picked up after `reveal` copies them to `copy_folder`.
        """
        files.make_folder(self.spark, copy_folder)
        reader = _configure_reader(self.spark.readStream).options(
            **stream_options(self.spark)
        )
        is_committed = f"substr(path, {len(self.folder) + 2}) NOT RLIKE r'{_UNCOMMITTED_PATH_PATTERN}'"
        visible_df = (
            reader.option("ignoreMissingFiles", True)
            .load(f"{files.escape_glob(self.folder)}/*")
            .filter(is_committed)
        )
        copied_df = _select_file_columns(
            reader.load(copy_folder),
            _original_path_expr(files.qualify_path(self.spark, copy_folder)),
        )
        return _select_file_columns(visible_df, _relative_path_expr(self.folder)).union(
            copied_df
        )

    def reveal(self, entries: list[str], copy_folder: str) -> bool:
        """Copy hidden files to `copy_folder`, skipping existing copies. Return whether any hidden files exist."""
        hidden_paths = sorted(
            {path for entry in entries for path in self._hidden_files(entry)}
        )
        for path in hidden_paths:
            encoded_path = re.sub(
                r"(?<![^/])[_.]", lambda match: f"%{ord(match[0]):X}", quote(path)
            )
            files.copy_if_absent(
                self.spark, f"{self.folder}/{path}", f"{copy_folder}/{encoded_path}"
            )
        return bool(hidden_paths)

    def _hidden_files(self, entry: str) -> Iterator[str]:
        entry_path = f"{self.folder}/{entry}"
        if entry.startswith(("folder=", "file=")):
            return
        if files.is_file(self.spark, entry_path):
            hidden_paths = [entry_path] if entry.startswith(_HIDDEN_PREFIXES) else []
        else:
            hidden_paths = files.list_hidden_files(self.spark, entry_path)
        for path in (path[len(self.folder) + 1 :] for path in hidden_paths):
            if "csv" in path.rpartition("/")[2] and not re.search(
                _UNCOMMITTED_PATH_PATTERN, path
            ):
                yield path

    def _scans(self, entries: list[str]) -> Iterator[tuple[DataFrame, str]]:
        root_paths = [files.escape_glob(f"{self.folder}/{entry}") for entry in entries]
        yield self._listed(root_paths), _relative_path_expr(self.folder)
        copy_folder = files.qualify_path(
            self.spark, new_scratch_path(self.spark, "revealed")
        )
        if self.reveal(entries, copy_folder):
            yield self._listed([copy_folder]), _original_path_expr(copy_folder)

    def _listed(self, root_paths: list[str]) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            return _configure_reader(self.spark.read).load(root_paths)
