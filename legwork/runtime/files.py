"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark reads and writes."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as file sources report it."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_mtimes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return each immediate subdirectory's modification time. Object stores don't track it and may report 0."""
    fs, hadoop_path = resolve_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {
        entry.getPath().getName(): entry.getModificationTime()
        for entry in entries
        if entry.isDirectory()
    }


def input_file_count(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`. Makes one call per file, so use only for a few files."""
    resolved_paths = (
        resolve_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def list_scan_files(scan: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `scan`, in `qualify_path` format. The listing stays in the JVM."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    uris_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    decode_expr = "url_decode(replace(value, '+', '%2B'))"
    return DataFrame(uris_jdf, spark).selectExpr(
        f"regexp_replace({decode_expr}, '^([^:]+):///', '$1:/') AS path"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_hidden_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield files with a path component below `directory` that starts with `_` or `.`. May yield duplicates."""
    fs, level_glob = resolve_path(spark, escape_glob(directory))
    while len(fs.globStatus(level_glob.suffix("/*"))):
        for hidden_entry in fs.globStatus(level_glob.suffix("/[_.]*")):
            file_iterator = fs.listFiles(hidden_entry.getPath(), True)
            while file_iterator.hasNext():
                yield file_iterator.next().getPath().toString()
        level_glob = level_glob.suffix("/*")


def copy_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file atomically unless `target` exists, preserving its modification time."""
    (source_fs, source_path), (target_fs, target_path) = resolve_path(
        spark, source
    ), resolve_path(spark, target)
    if not target_fs.exists(target_path):
        _, temp_path = resolve_path(
            spark, f"{target.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        )
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            source_fs,
            source_path,
            target_fs,
            temp_path,
            False,
            spark._jsc.hadoopConfiguration(),
        )
        target_fs.setTimes(
            temp_path, source_fs.getFileStatus(source_path).getModificationTime(), -1
        )
        if not target_fs.rename(temp_path, target_path):
            raise OSError(f"could not create {target}")


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path).close()
