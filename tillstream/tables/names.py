"""Open tables by path and register keyed tables as SQL views for any session sharing the catalog."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.files import Files
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.rules import MergeRule
from tillstream.tables.table import Table


def open_table(spark: SparkSession, path: str) -> Table:
    """Open a table using its stored layout. Commits through the returned instance refresh its registered views."""
    layout = Table(spark, path).snapshot().layout
    if not layout:
        raise FileNotFoundError(f"There is no table in {path}")
    if "keys" not in layout:
        return Table(spark, path, **layout)
    table = KeyedTable(
        spark, path, **{**layout, "rule": MergeRule.from_json(layout["rule"])}
    )
    for marker_path in Files(spark, path).matching(f"{table.folder}/_names/*"):
        view_name = marker_path.rpartition("/")[2]
        if _is_registered(view_name, table):
            register(table, view_name)
    return table


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output, whether it was written as a table or by Spark's file sink."""
    if Files(spark, path).exists(f"{path}/_spark_metadata"):
        return spark.read.parquet(path)
    return open_table(spark, path).read()


def register(
    table: KeyedTable, view_name: str, database_path: str | None = None
) -> None:
    """Register a table as a view named ``database.table`` and refresh the view after each commit."""
    spark = table.spark
    location_clause = f"LOCATION '{database_path}'" if database_path else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {view_name.rpartition('.')[0]} {location_clause}"
    )
    Files(spark, table.folder).make_folder(f"{table.folder}/_names/{view_name}")

    def refresh_view(*_: object) -> None:
        # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
        statement = (
            "ALTER VIEW" if spark.catalog.tableExists(view_name) else "CREATE VIEW"
        )
        spark.sql(f"{statement} {view_name} AS {table.as_sql()}")

    refresh_view()
    table.after_commit(refresh_view)


def convert_to_keyed_table(table: KeyedTable, table_name: str) -> None:
    """Migrate a catalog table to a keyed table, preserving its data, schema and name.

    The original is renamed to ``<table_name>_until_<time>`` because dropping it could delete its files.
    Safe to retry, even after an interruption: completed steps are skipped and the view is refreshed.
    """
    spark = table.spark
    if not table.exists():
        table.create(spark.table(table_name))
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "VIEW"
    ):
        spark.sql(
            f"ALTER TABLE {table_name} RENAME TO {table_name}_until_{datetime.now(UTC):%Y%m%d_%H%M%S}"
        )
    register(table, table_name)


def _is_registered(name: str, table: KeyedTable) -> bool:
    """Return whether the view ``name`` still exists and references this table."""
    spark = table.spark
    return (
        spark.catalog.tableExists(name)
        and f"{table.folder}/" in spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    )
