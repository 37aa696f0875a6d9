"""Sharding (salting) of hot join keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Rows-per-slot thresholds: a key below the first is never sharded, and a key above the second always is.
_FEWEST_ROWS, _MOST_ROWS = 20, 1_000_000
_MAX_HOT_KEYS = 1000
# Several shards may hash to the same partition, so each is sized well below the target partition size.
_SHARDS_PER_SHARE = 4
_ROWS_PER_BUCKET = 50_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys on each side of a join, mapped to the number of shards for that side's rows.

    The other side's rows are replicated to all of those shards. A key that is hot on both sides gets a grid
    of shards, in which each pair of rows is still joined exactly once. ``bundles`` is the number of state
    buckets in which a stream-stream join buffers its rows; a task loads one bucket at a time.
    """

    leading: Mapping[int, int] = field(default_factory=dict)
    following: Mapping[int, int] = field(default_factory=dict)
    bundles: int = field(default=256, compare=False)

    def on_either_side(self) -> list[int]:
        return sorted({*self.leading, *self.following})


NO_HOT_KEYS = HotKeys()


def plan_shards(
    rows: DataFrame, key: str, partitions: int, batch_rows: float = math.inf
) -> HotKeys:
    """Plan shards for the keys whose largest ``slot`` would overload one of a batch's ``partitions``.

    All ``rows`` are counted, and the ``leads`` column identifies each row's join side. The plan covers at
    most the 1,000 hottest keys. It only affects partitioning, never the result.
    """
    slot_counts = rows.filter(f"{key} IS NOT NULL").groupBy(key, "slot")
    slot_counts = slot_counts.agg(
        F.count("*").alias("size"), F.count_if("leads").alias("lead")
    )
    key_stats = slot_counts.groupBy(key).agg(
        F.sum("size").alias("total"), F.max(F.struct("size", "lead")).alias("peak")
    )
    observation = Observation()
    key_stats = key_stats.observe(
        observation, F.expr("coalesce(sum(total), 0) AS rows")
    )
    peaks = key_stats.selectExpr(
        key, "peak.*", "peak.size - peak.lead AS follow"
    ).orderBy(F.desc("size"))
    top_keys = peaks.take(_MAX_HOT_KEYS)
    if not top_keys:
        return NO_HOT_KEYS
    batch_rows = min(observation.get["rows"], batch_rows)
    rows_per_partition = min(batch_rows / partitions, _MOST_ROWS)
    leading, following = {}, {}
    for row in (
        row for row in top_keys if row.size > max(rows_per_partition, _FEWEST_ROWS)
    ):
        total_shards = math.ceil(
            _SHARDS_PER_SHARE
            * max(min(partitions, row.size / rows_per_partition), row.size / _MOST_ROWS)
        )
        # Replication is lowest when the grid's dimensions are proportional to the two sides' row counts.
        following_shards = min(
            total_shards,
            max(1, round(math.sqrt(total_shards * row.follow / max(row.lead, 1)))),
        )
        for side_plan, num_shards in (
            (following, following_shards),
            (leading, round(total_shards / following_shards)),
        ):
            if num_shards > 1:
                side_plan[row[key]] = num_shards
    return HotKeys(
        leading,
        following,
        max(_SHARDS_PER_SHARE * partitions, math.ceil(batch_rows / _ROWS_PER_BUCKET)),
    )


def shard_count_expr(key: str, plan: Mapping[int, int]) -> str:
    """Build a SQL expression for the shard count of a row's key."""
    when_clauses = " ".join(
        f"WHEN {int(value)} THEN {int(num_shards)}"
        for value, num_shards in plan.items()
    )
    return f"CASE {key} {when_clauses} ELSE 1 END" if plan else "1"


def with_shards(
    rows: DataFrame,
    key: str,
    plan: Mapping[int, int],
    copied: str,
    shard: str = "shard",
) -> DataFrame:
    """Add the column ``shard``, which is 0 for keys that are not in ``plan``.

    Rows matching the SQL condition ``copied`` are replicated to all shards of their key; other rows go to one shard.
    """
    if not plan:
        return rows.selectExpr("*", f"0 AS {shard}")
    # Adding the input partition ID spreads duplicate messages across shards and is stable on task retry.
    salted = rows.selectExpr("*", "bigint(hash(*)) + spark_partition_id() AS lot")
    num_shards_sql = shard_count_expr(key, plan)
    shard_ids_sql = f"IF({copied}, sequence(0, {num_shards_sql} - 1), array(pmod(lot, {num_shards_sql})))"
    return salted.selectExpr("* EXCEPT (lot)", f"explode({shard_ids_sql}) AS {shard}")
