"""Run end-to-end queries concurrently. At test scale, each spends more time waiting than computing."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from tillstream.plans.catalog import QUERIES, get_query_settings
from tillstream.session import forced_settings
from tillstream.streaming.runner import CLUSTER_SETTINGS

# Splits the "awkward" (edge-case) archive into several micro-batches, with some boundaries between tied events.
SMALL_BATCH_LIMIT = 300


def run_query(
    spark: SparkSession, name: str, folder: str, cap: int | None = None
) -> pa.Table:
    candidate_settings = {
        "max_events_per_trigger": cap,
        "database": f"shop_{uuid.uuid4().hex}",
    }
    settings = {
        key: value
        for key, value in candidate_settings.items()
        if key in get_query_settings(QUERIES[name])
    }
    return QUERIES[name](spark, folder, **settings).toArrow()


def run_queries(
    spark: SparkSession, archives: dict[str, str], cases: Iterable[tuple[str, str]]
) -> dict[tuple[str, str], Future]:
    """Run the cases concurrently and return a completed future for each (query name, archive name) pair.

    The "awkward" archive runs in small micro-batches, and the "typical" archive uses the cluster state store settings.
    """
    run_configs = {
        "awkward": (spark, SMALL_BATCH_LIMIT),
        "typical": (cluster_session := spark.newSession(), None),
    }
    with forced_settings(cluster_session, CLUSTER_SETTINGS), ThreadPoolExecutor(
        6
    ) as pool:
        return {
            (name, archive): pool.submit(
                run_query,
                run_configs[archive][0],
                name,
                archives[archive],
                run_configs[archive][1],
            )
            for name, archive in cases
        }
