"""Spark session creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording each expression's Python call site would slow down the planning of every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache is too small when several jobs run in one application.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_MIN_CLUSTER_CORES = 200


def build_session(
    name: str = "tillstream",
    master: str | None = None,
    settings: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Return the active session unchanged, or create one in UTC. Leave ``master`` unset under ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def total_cores(spark: SparkSession) -> int:
    """Return the core count to plan for. Clusters get a minimum because their executors may still be starting."""
    return max(
        spark.sparkContext.defaultParallelism,
        1 if is_local_mode(spark) else _MIN_CLUSTER_CORES,
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or total_cores(spark)
    )


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    return forced_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Unlike a list, an Arrow table needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
