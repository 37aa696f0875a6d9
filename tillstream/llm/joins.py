"""Helpers for joining per-document results back to documents, without shuffling the text where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.workspace import write_and_collect_metrics

MAX_BROADCAST_VALUES = 4_000_000


def materialize_join_side(rows: DataFrame, folder: str) -> DataFrame:
    """Materialize a numeric join input, with a broadcast hint if it has at most ``MAX_BROADCAST_VALUES`` values."""
    materialized, (row_count,) = write_and_collect_metrics(rows, folder, "count(*)")
    return (
        F.broadcast(materialized)
        if row_count * len(rows.columns) <= MAX_BROADCAST_VALUES
        else materialized
    )


def semi_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column ``ids``. The schema is unchanged."""
    return _filter_by_ids(rows, ids, "left_semi")


def anti_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is null or not in the single-column ``ids``. The schema is unchanged."""
    return _filter_by_ids(rows, ids, "left_anti")


def _filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    (join_key,) = ids.columns
    return rows.alias("given").join(
        ids.alias("listed"),
        F.col(f"given.{join_key}") == F.col(f"listed.{join_key}"),
        how,
    )
