"""Helpers for comparing Spark query results against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.plans import sql
from tillstream.session import forced_settings
from tillstream.sources.archive import TABLE_SCHEMAS


def run_duckdb_query(archive_dir, query: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{archive_dir}/{name}.parquet')"
        )
    return pa.table(connection.sql(query))


def select(archive_dir, query: str) -> list[dict]:
    """Run a query against the decoded hub tables and return its rows."""
    return run_duckdb_query(archive_dir, sql.with_shared_definitions(query)).to_pylist()


def assert_matches_sql(result_df: DataFrame, archive_dir, query: str) -> None:
    assert_same_rows(result_df.toArrow(), run_duckdb_query(archive_dir, query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error in sums of doubles."""
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def rows_of(frame: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of tuples, with timestamps in UTC."""
    return Counter(tuple(row.values()) for row in frame.toArrow().to_pylist())


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(frame: DataFrame) -> int:
    """Execute a DataFrame and count the rows output by its file scans, after pruning and data skipping."""
    with forced_settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (replanned_df := frame.select("*")).collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "FileScan" in scan.toString()
    )
