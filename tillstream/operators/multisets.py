"""Multiset operations that represent duplicates as distinct rows with a count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 1 << 16


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the delta in ``change``. The comparison is null-safe."""
    deltas = after.selectExpr("*", "1 AS change").unionByName(
        before.selectExpr("*", "-1 AS change")
    )
    return (
        deltas.groupBy(*after.columns)
        .agg(F.expr("sum(change) AS change"))
        .filter("change <> 0")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``."""
    return explode_numbered_copies(rows, count_col, "copy_no").drop("copy_no")


def explode_numbered_copies(
    rows: DataFrame, count_col: str, index_col: str
) -> DataFrame:
    """Explode each row into ``count_col`` copies, numbered from 1 in ``index_col``.

    Exploding in two stages keeps the arrays small even for very large counts.
    """
    chunks = rows.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(1, {count_col}, {_COPIES_PER_CHUNK})) AS first_no"
    )
    index_sql = f"explode(sequence(first_no, least(first_no + {_COPIES_PER_CHUNK - 1}, {count_col}))) AS {index_col}"
    return chunks.selectExpr("*", index_sql).drop(count_col, "first_no")
