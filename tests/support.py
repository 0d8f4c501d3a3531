"""Test helpers for comparing results and running the named queries' reference SQL in DuckDB."""

import io
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.plans.catalog import discover_queries, resolve_sql_steps
from legwork.sources.warehouse import Table

QUERIES = discover_queries()

INPUT_TABLES = (
    "cities",
    "routes",
    "watch_list",
    "telemetry",
    "stops",
    "roads",
    "city_pages",
    "route_pages",
    "ping_responses",
    "map_responses",
    "staged_files",
)


class DuckDbReference:
    """Run reference SQL in DuckDB over a directory of input tables, materializing each SQL step once."""

    def __init__(self, data_dir: str | Path, **overrides: pa.Table):
        self.connection = duckdb.connect()
        self.known = {*INPUT_TABLES, *overrides}
        for name, table in overrides.items():
            self.connection.register(name, table)
        for name in self.known - set(overrides):
            self.connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )

    def result(self, name: str) -> pa.Table:
        for step, sql in resolve_sql_steps(name).items():
            if step not in self.known:
                self.connection.execute(f"CREATE TABLE {step} AS {sql}")
                self.known.add(step)
        return self.query(f"SELECT * FROM {name}")

    def query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self.connection.register(name, table)
        return self.connection.sql(sql).to_arrow_table()

    def row(self, sql: str, **tables: pa.Table) -> tuple:
        (record,) = self.query(sql, **tables).to_pylist()
        return tuple(record.values())


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    quantized_cols = [
        pc.floor(pc.add(pc.multiply(c, 1e5), 0.123457))
        for c in table.columns
        if pa.types.is_floating(c.type)
    ]
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(i): column
            for i, column in enumerate(exact_cols + quantized_cols + float_cols)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            tolerance = (
                1e-9 if "lon" in name or "lat" in name or name == "score" else 1e-5
            )
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, atol=tolerance, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            mismatch_idx = next(
                i
                for i, pair in enumerate(zip(actual[name], expected[name]))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_idx, 1).to_pylist()} != {expected.slice(mismatch_idx, 1).to_pylist()}"
            )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def distances_to_segments(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distance from every point to every segment. Coordinates are given as complex numbers."""
    offsets = points[:, None] - starts
    directions = ends - starts
    projections = (offsets * directions.conj()).real / np.maximum(
        np.abs(directions) ** 2, 1e-300
    )
    return np.abs(offsets - np.clip(projections, 0, 1) * directions)


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Return a completed future per named query. Queries on small tables are mostly idle, so they run concurrently."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the `name` parameter of each selected test that uses the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


def list_files_by_partition(table_path: str) -> dict[str, set[str]]:
    """Return the data file names per partition. Spark never reuses a file name, so changed names indicate a rewrite."""
    files_by_partition = defaultdict(set)
    for path in Path(table_path).rglob("part-*"):
        files_by_partition[str(path.parent.relative_to(table_path))].add(path.name)
    return files_by_partition


def find_rewritten_partitions(
    table_path: str, files_before: dict[str, set[str]]
) -> list[str]:
    return sorted(
        partition
        for partition, names in list_files_by_partition(table_path).items()
        if names != files_before.get(partition)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    rows_per_task = Counter(
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@contextmanager
def stopping_after(
    monkeypatch: pytest.MonkeyPatch, path_end: str, torn: bool = False
) -> Iterator[None]:
    """Inject and expect a job failure after overwriting the table whose path ends with `path_end`.

    If `torn` is set, leave that table empty to simulate an incomplete write.
    """
    original_overwrite = Table.overwrite

    def overwrite_with_failure(table: Table, df: DataFrame) -> None:
        should_fail = table.path.endswith(path_end)
        original_overwrite(table, df.limit(0) if should_fail and torn else df)
        if should_fail:
            raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(Table, "overwrite", overwrite_with_failure)
        yield
