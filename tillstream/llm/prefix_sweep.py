"""Sort-merge range join that matches each key to all of its prefixes.

In byte order, keys sharing a prefix form an interval, and any two such intervals are nested or disjoint.
A sweep line over the sorted endpoints and keys pushes a prefix at the start of its interval and pops it
at the end, so the stack at each key contains exactly the matching prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.blocks import make_range_partitioner

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"
_BOUND_BYTES = 128
_PUSH, _READ, _POP = 1, 0, -1


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a ``stack`` of the values of all prefixes matching its key, shortest first.

    ``points`` has a string ``key`` and a ``point``; ``prefixes`` has a unique string ``key`` and a
    ``value``. Nulls are not allowed. The key space is range-partitioned into blocks that are swept in
    parallel, and each interval is replicated to every block it overlaps.
    """
    points, prefixes = (
        df.withColumn("key", F.col("key").cast("binary")) for df in (points, prefixes)
    )
    keys = points.select("key").union(prefixes.select("key"))
    get_block = make_range_partitioner(
        keys.select(F.substring("key", 1, _BOUND_BYTES).alias("key"))
    )

    intervals = prefixes.withColumn("end", F.concat("key", F.lit(_MAX_KEY_SENTINEL)))
    intervals = intervals.withColumn(
        "block", F.explode(F.sequence(get_block(F.col("key")), get_block(F.col("end"))))
    )
    endpoints = intervals.selectExpr(
        "block", "value", f"stack(2, key, {_PUSH}, end, {_POP}) AS (key, step)"
    )
    lookups = points.select(
        "point",
        "key",
        get_block(F.col("key")).alias("block"),
        F.lit(_READ).alias("step"),
    )

    window = (
        Window.partitionBy("block")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(window).alias("height")
    max_height = endpoints.select(height).agg(F.max("height")).first()[0] or 1
    events = endpoints.unionByName(lookups, allowMissingColumns=True).select(
        "*", height
    )
    # Each stack level holds the last value pushed at that height. Slicing to the current height drops stale levels.
    pushed = (
        F.expr(f"IF(step = {_PUSH} AND height = {level + 1}, value, NULL)")
        for level in range(max_height)
    )
    stack = F.slice(
        F.array(*(F.last(value, ignorenulls=True).over(window) for value in pushed)),
        1,
        F.col("height"),
    )
    return (
        events.withColumn("stack", stack)
        .filter(F.col("step") == _READ)
        .select("point", "stack")
    )
