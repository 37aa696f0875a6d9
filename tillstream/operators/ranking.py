"""Top-N and latest-row selection per group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``limit`` rows by the SQL ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the row number filter before the shuffle, so each task shuffles at most
    ``limit`` rows per group.
    """
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS latest"
    )
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")
