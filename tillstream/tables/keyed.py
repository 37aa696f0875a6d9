"""Merge-on-read tables that combine batches by key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.arrays import count_below, binary_search_steps
from tillstream.session import shuffle_partitions
from tillstream.tables.rules import MergeRule, Overwrite
from tillstream.tables.table import PART_NAME, Batch, Part, Snapshot, Table

_LOOKUP_RANGES = 64
# Lookup keys are sorted in blocks. Cap the count because block boundaries are embedded in the query plan.
_MAX_BLOCKS = 1000


class KeyedTable(Table):
    """A merge-on-read table with key columns and a merge rule for duplicate keys.

    Rewriting a large table for every batch would not scale, so a merge writes only its changes and the
    rule is applied at read time. Once ``max_parts`` is exceeded, parts are compacted starting from the
    oldest one that is no larger than all newer parts combined. Set ``searched`` to sort each part by
    key for faster lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        rule: MergeRule = Overwrite(),
        max_parts: int = 8,
        searched: bool = False,
        **settings: Any,
    ):
        super().__init__(spark, path, **settings)
        self.keys = list(keys)
        self._rule = rule
        self._max_parts = max_parts
        self._searched = searched

    def layout(self) -> dict[str, Any]:
        return {
            "keys": self.keys,
            "rule": self._rule.to_json(),
            "searched": self._searched,
        }

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        snapshot = snapshot or self.snapshot()
        return self._merged(self.scan(snapshot), snapshot.parts)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key column, an integer, appears in the single-column ``keys_df``.

        For a ``searched`` table, range filters covering the keys are pushed down so that Parquet can skip
        the files and pages between them. ``keys_df`` should be deduplicated and is read up to three times.
        """
        snapshot = self.snapshot()
        stored_df = self.scan(snapshot).filter(
            _build_range_filter(keys_df) if self._searched else "true"
        )
        return self._merged(
            stored_df.join(keys_df, self.keys[0], "semi").select(stored_df.columns),
            snapshot.parts,
        )

    def merge(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically merge rows into the table. Keys must be unique within ``changes_df``."""
        base = self.snapshot()
        if base.schema:
            changes_df = changes_df.selectExpr(
                *[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in base.schema]
            )
        self.commit(base, changes_df, batch=batch)
        if len(base.parts) >= self._max_parts:
            snapshot = self.snapshot()
            self._fold(snapshot, _select_parts_to_compact(snapshot.parts))

    def consolidate(self) -> None:
        """Compact the table into a single part so that reads need no merge."""
        snapshot = self.snapshot()
        self._fold(snapshot, snapshot.parts)

    def as_sql(self) -> str:
        """Return a SQL query that reads the current snapshot from any session."""
        snapshot = self.snapshot()
        union_sql = " UNION ALL ".join(
            f"SELECT *, '{part.name}' AS {PART_NAME} FROM parquet.`{self.path(part)}`"
            for part in snapshot.parts
        )
        return f"WITH parts AS ({union_sql}) {self._merge_text('parts', snapshot.schema.names, snapshot.parts)}"

    def _write(self, rows: DataFrame, part_name: str) -> list[Part]:
        return super()._write(
            rows.orderBy(*self.keys) if self._searched else rows, part_name
        )

    def _fold(self, snapshot: Snapshot, parts: Sequence[Part]) -> None:
        if len(parts) > 1:
            self.commit(
                snapshot, self._merged(self.scan(snapshot, parts), parts), parts
            )

    def _merged(self, rows: DataFrame, parts: Sequence[Part]) -> DataFrame:
        columns = [name for name in rows.columns if name != PART_NAME]
        if len(parts) < 2:
            return rows.select(columns)
        return rows.sparkSession.sql(
            self._merge_text("{rows}", columns, parts), rows=rows
        )

    def _merge_text(
        self, rows: str, columns: Sequence[str], parts: Sequence[Part]
    ) -> str:
        if len(parts) > 1:
            value_cols = [name for name in columns if name not in self.keys]
            rows = f"({self._rule.query(rows, self.keys, value_cols, [part.name for part in parts])})"
        return f"SELECT {', '.join(columns)} FROM {rows}"


def _select_parts_to_compact(parts: Sequence[Part]) -> Sequence[Part]:
    """Return the parts starting from the first one that is no larger than all newer parts combined."""
    for index, part in enumerate(parts):
        if part.size <= sum(newer_part.size for newer_part in parts[index + 1 :]):
            return parts[index:]
    return ()


def _build_range_filter(keys_df: DataFrame) -> Column:
    """Build a predicate that covers all lookup keys with a few ranges, split at the largest gaps.

    A dense run of new IDs shares one range, while a few scattered corrections get one range each.
    """
    ids_df = keys_df.toDF("number").dropna()
    num_blocks = min(shuffle_partitions(keys_df.sparkSession), _MAX_BLOCKS)
    probabilities = [i / num_blocks for i in range(1, num_blocks + 1)]
    stats_df = ids_df.agg(
        F.min("number"), F.max("number"), F.percentile_approx("number", probabilities)
    )
    min_key, max_key, quantiles = stats_df.first()
    if min_key is None:
        return F.lit(False)
    splits = F.lit(quantiles)
    blocks_df = ids_df.withColumn(
        "block", count_below(splits, binary_search_steps(splits), F.col("number"))
    )
    # Each quantile is an actual key, so it is the predecessor of the first key in the next block.
    prev_key = F.lag("number").over(Window.partitionBy("block").orderBy("number"))
    gaps_df = blocks_df.select(
        F.coalesce(prev_key, F.get(splits, F.col("block") - 1)).alias("before"),
        "number",
    )
    largest_gaps = (
        gaps_df.filter("before < number")
        .orderBy(F.expr("double(before) - number"))
        .take(_LOOKUP_RANGES - 1)
    )
    bounds, (key,) = [
        min_key,
        *chain.from_iterable(sorted(largest_gaps)),
        max_key,
    ], keys_df.columns
    return F.expr(
        " OR ".join(
            f"{key} >= {low}L AND {key} <= {high}L"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )
