"""Interval joins and aggregates over rows of the same key that follow each other within a time limit.

Joining on the key alone sends all rows of a hot key to one task, which then compares every pair. These
operators add a time slot to the join key. A leading row belongs to exactly one slot, which keeps outer
joins correct, and a following row is replicated to every slot that could contain a match.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.arrays import count_below, let, binary_search_steps
from tillstream.functions.clock import SECOND, format_duration, to_micros, slot_start
from tillstream.operators.bundles import join_in_buckets
from tillstream.operators.shards import (
    NO_HOT_KEYS,
    HotKeys,
    shard_count_expr,
    with_shards,
)

# Slot width as a multiple of the time limit. At this width, one in four following rows is replicated.
_LIMITS_PER_SLOT = 4
_SHARD_COLUMNS = ("own_shard", "shard", "shards")


def slot_width(lookahead: timedelta) -> timedelta:
    """Return the slot width to use for the given ``lookahead``."""
    return max(lookahead, SECOND) * _LIMITS_PER_SLOT


def slots_in_lookback(time_col: str, lookback: timedelta) -> Column:
    """Return the start of every slot that overlaps ``[time_col - lookback, time_col]``."""
    width = slot_width(lookback)
    first_slot = slot_start(f"{time_col} - INTERVAL {format_duration(lookback)}", width)
    last_slot = slot_start(time_col, width)
    return F.sequence(first_slot, last_slot, F.lit(to_micros(width)))


def sum_lookahead(value: str, keys: Sequence[str], lookahead: timedelta) -> Column:
    """Sum ``value`` per key over the inclusive range ``[instant, instant + lookahead]`` of each row.

    Spark recomputes a sliding frame for every row but updates an expanding frame incrementally.
    Subtracting two cumulative sums therefore takes linear time regardless of row density.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND"
    sum_to_end = f"sum({value}) OVER ({window_prefix} {to_micros(lookahead)} FOLLOWING)"
    sum_before_start = f"sum({value}) OVER ({window_prefix} 1 PRECEDING)"
    return F.expr(f"{sum_to_end} - coalesce({sum_before_start}, 0)")


def interval_join(
    leading: DataFrame,
    following: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    within: timedelta,
    condition: Column | str | None = None,
    how: str = "inner",
    hot_keys: HotKeys = NO_HOT_KEYS,
    differing: tuple[str, str] | None = None,
) -> DataFrame:
    """Join on ``key`` where the following row is 0 to ``within`` after the leading row, inclusive.

    The inputs may be tables or watermarked streams, and must share no column name except ``key``. A pair must
    also satisfy ``condition`` and have unequal values in the ``differing`` columns, given as (leading, following).
    A stream-stream join buffers its rows in bucketed state. Passing a ``condition`` falls back to per-row state,
    which is several times slower.

    A live stream has only one or two active slots, so ``hot_keys`` can shard keys further. It must not change
    for the lifetime of a checkpoint, and a left join that uses it must be followed by ``resolve_unmatched``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"An interval join is 'inner' or 'left', not {how!r}")
    start_col, end_col = time_cols
    left, right, join_keys = _assign_slots_and_shards(
        leading, following, key, time_cols, within, hot_keys
    )
    if hot_keys.following:
        left = left.selectExpr(
            "*", f"{shard_count_expr(key, hot_keys.following)} AS shards"
        )
    if left.isStreaming and right.isStreaming and condition is None:
        joined = join_in_buckets(
            left, right, join_keys, time_cols, within, differing, how, hot_keys.bundles
        ).drop("slot")
    else:
        key_aliases = {name: f"following_{name}" for name in join_keys}
        predicates = [
            F.expr(f"{name} = {alias}") for name, alias in key_aliases.items()
        ]
        predicates.append(
            F.expr(
                f"{end_col} >= {start_col} AND {end_col} <= {start_col} + INTERVAL {format_duration(within)}"
            )
        )
        if differing:
            predicates.append(F.expr(" <> ".join(differing)))
        if condition is not None:
            predicates.append(
                F.expr(condition) if isinstance(condition, str) else condition
            )
        joined = left.join(right.withColumnsRenamed(key_aliases), predicates, how).drop(
            "slot", *key_aliases.values()
        )
    return (
        joined if how == "left" and hot_keys.following else joined.drop(*_SHARD_COLUMNS)
    )


def count_interval_matches(
    leading: DataFrame,
    following: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    within: timedelta,
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Count the pairs that ``interval_join`` would produce for two tables, without materializing them.

    The result has all input columns except ``time_cols``, plus the count in ``pairs``. Rows in a slot that
    differ only in timestamp are collapsed into one row with a sorted array, which is binary-searched for
    the other side's timestamps. The same combination of values may therefore appear in several rows.
    """
    left, right, join_keys = _assign_slots_and_shards(
        leading, following, key, time_cols, within, hot_keys
    )
    left, right = (
        side.groupBy(side.drop(time_col).columns).agg(
            F.sort_array(F.collect_list(F.unix_micros(time_col))).alias(time_col)
        )
        for side, time_col in zip((left, right), time_cols, strict=True)
    )
    start_times, end_times = map(F.col, time_cols)

    def count_pairs(search_steps: Column) -> Column:
        def add_matches(acc: Column, start: Column) -> Column:
            return (
                acc
                + count_below(end_times, search_steps, start + to_micros(within) + 1)
                - count_below(end_times, search_steps, start)
            )

        return F.aggregate(start_times, F.lit(0).cast("long"), add_matches)

    pair_counts = left.join(right, join_keys).withColumn(
        "pairs", F.explode(F.array(let(binary_search_steps(end_times), count_pairs)))
    )
    return pair_counts.filter("pairs > 0").drop("slot", *time_cols, *_SHARD_COLUMNS)


def resolve_unmatched(joined: DataFrame, following_time_col: str) -> DataFrame:
    """Finalize a sharded left join, keeping an unmatched leading row only if it is unmatched in all its shards.

    A stream emits all unmatched replicas of a row in the same micro-batch, so no extra state is needed.
    Only those rows are shuffled, at the cost of reading ``joined`` twice.
    """
    if "shard" not in joined.columns:
        return joined
    is_unmatched_replica = F.expr(f"{following_time_col} IS NULL AND shards > 1")
    partition_cols = ", ".join(joined.drop("shard").columns)
    shard_rank = F.expr(
        f"dense_rank() OVER (PARTITION BY {partition_cols} ORDER BY shard)"
    )
    ranked = joined.filter(is_unmatched_replica).withColumn("votes", shard_rank)
    return (
        joined.filter(~is_unmatched_replica)
        .union(ranked.filter("votes = shards").drop("votes"))
        .drop(*_SHARD_COLUMNS)
    )


def _assign_slots_and_shards(
    leading: DataFrame,
    following: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    within: timedelta,
    hot_keys: HotKeys,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with slot and shard columns, and the join keys that match each pair exactly once."""
    start_col, end_col = time_cols
    left = leading.withColumn("slot", slot_start(start_col, slot_width(within)))
    right = following.filter(f"{key} IS NOT NULL").withColumn(
        "slot", F.explode(slots_in_lookback(end_col, within))
    )
    join_keys = [key, "slot"]
    if hot_keys.leading:
        left = with_shards(
            left, key, hot_keys.leading, copied="false", shard="own_shard"
        )
        right = with_shards(
            right, key, hot_keys.leading, copied="true", shard="own_shard"
        )
        join_keys.append("own_shard")
    if hot_keys.following:
        left = with_shards(left, key, hot_keys.following, copied="true")
        right = with_shards(right, key, hot_keys.following, copied="false")
        join_keys.append("shard")
    return left, right, join_keys
