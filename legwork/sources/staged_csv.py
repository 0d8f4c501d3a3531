"""Parse staged CSV files into typed rows. The input has one `file_path, body` row per file.

Spark's CSV reader applies a schema by position, but staged files vary in which columns they contain
and in what order. Each file's columns are therefore mapped to the declared fields using its own header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.documents import csv_fields, csv_records, once
from legwork.functions.labels import DATE_LABEL, parse_date_label
from legwork.schemas import CITY_FIELDS, PING_FIELDS, ROUTE_FIELDS, Field, names
from legwork.sources.records import parse_and_validate

_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_BATCH_NAME_PATTERN = rf"(?s)^(.+)_(\d{{1,18}})_({DATE_LABEL})\.csv\z"
_SNAPSHOT_NAME_PATTERN = rf"^(cities|routes)_({DATE_LABEL})"


def read_records(files_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one parsed and validated row per CSV record, preserving the file's metadata columns."""
    metadata_columns = [column for column in files_df.columns if column != "body"]
    field_indexes = ", ".join(
        f"int(array_position(header, '{field.name}')) - 1" for field in fields
    )
    records_df = (
        files_df.selectExpr(
            *metadata_columns, f"{once(csv_records('body'))} AS records"
        )
        .filter("size(records) > 1")
        .selectExpr("*", f"{once(csv_fields('records[0]'))} AS header")
        .selectExpr(*metadata_columns, "records", f"array({field_indexes}) AS places")
        .selectExpr(
            *metadata_columns,
            "places",
            "explode(slice(records, 2, size(records) - 1)) AS record",
        )
        .selectExpr("*", f"{once(csv_fields('record'))} AS fields")
        .selectExpr(
            *metadata_columns,
            "record",
            "transform(places, place -> get(fields, place)) AS texts",
        )
    )
    return parse_and_validate(records_df, fields)


def count_records(files_df: DataFrame) -> DataFrame:
    """Return `file_path, record_count` without parsing individual fields."""
    record_count = F.expr(f"greatest(array_size({csv_records('body')}) - 1, 0)")
    return files_df.groupBy("file_path").agg(F.sum(record_count).alias("record_count"))


def filter_ping_files(files_df: DataFrame) -> DataFrame:
    """Filter to ping files: any file in a subfolder with `csv` in its name."""
    return files_df.filter(
        f"contains(file_path, '/') AND contains({_FILE_NAME_EXPR}, 'csv')"
    )


def read_pings(files_df: DataFrame) -> DataFrame:
    return read_records(filter_ping_files(files_df), PING_FIELDS)


def rejected(staged_pings_df: DataFrame) -> DataFrame:
    """Return the raw invalid records with their validation errors."""
    return staged_pings_df.filter("NOT valid").select("file_path", "record", "faults")


def read_snapshots(files_df: DataFrame) -> DataFrame:
    """Read all city and route snapshots, adding `table_name` and `snapshot_date`.

    Snapshots are top-level files. All files for the same table and date form one snapshot.
    """
    snapshots_df = (
        files_df.filter("NOT contains(file_path, '/') AND contains(file_path, 'csv')")
        .selectExpr(
            "*",
            f"regexp_extract(file_path, r'{_SNAPSHOT_NAME_PATTERN}', 1) AS table_name",
            f"regexp_extract(file_path, r'{_SNAPSHOT_NAME_PATTERN}', 2) AS snapshot_date",
        )
        .withColumn("snapshot_date", F.expr(parse_date_label("snapshot_date")))
        .filter("snapshot_date IS NOT NULL")
    )
    # Route columns are a superset of city columns, so one pass reads both. City rows keep only errors in city columns.
    errors_expr = f"map_filter(faults, (field, rule) -> table_name = 'routes' OR field IN {tuple(names(CITY_FIELDS))})"
    return (
        read_records(snapshots_df, ROUTE_FIELDS)
        .withColumn("faults", F.expr(errors_expr))
        .drop("valid", "record")
    )


def with_batch_columns(files_df: DataFrame) -> DataFrame:
    """Add `city, route_id, day` parsed from the ping file name. All are null if the name doesn't match."""
    city, route_id, date_label = (
        f"regexp_extract({_FILE_NAME_EXPR}, r'{_BATCH_NAME_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return files_df.selectExpr(
        "*", f"{parse_date_label(date_label)} AS day"
    ).selectExpr(
        "*",
        f"if(day IS NULL, NULL, {city}) AS city",
        f"if(day IS NULL, NULL, try_cast({route_id} AS BIGINT)) AS route_id",
    )
