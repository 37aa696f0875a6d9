"""Joins between a large table or stream and a lookup table with few rows per key."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.files import Files, get_input_paths

BROADCAST_BYTES = 16 << 20
# Maximum total size of a salted lookup table's replicas, as a multiple of the broadcast threshold.
MAX_SALTS = 64


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` with an inner, left or semi join that handles key skew in ``rows``.

    The strategy depends on the size of the input files of ``lookup``. A small table is broadcast.
    A table of medium or unknown size uses a salted join: it is replicated once per salt, and ``rows``
    is distributed across the salts. A table too large to replicate uses a plain shuffle join, which
    leaves hot keys to Spark's adaptive skew join.
    """
    if how not in ("inner", "left", "semi"):
        raise ValueError(f"A lookup join is 'inner', 'left' or 'semi', not {how!r}")
    max_replicated_bytes = broadcast_bytes * MAX_SALTS
    lookup_bytes = _get_table_bytes(lookup, up_to=max_replicated_bytes)
    if lookup_bytes is not None and lookup_bytes <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), on, how)
    num_salts = (
        MAX_SALTS if lookup_bytes is None else max_replicated_bytes // lookup_bytes
    )
    if num_salts < 2:
        return rows.join(lookup, on, how)
    hashable_cols = ", ".join(
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    )
    salted = rows.withColumn(
        "salt",
        F.expr(
            f"pmod(bigint(hash({hashable_cols})) + spark_partition_id(), {num_salts})"
        ),
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted.join(replicated_lookup, [on, "salt"], how).drop("salt")


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute the SQL ``aggregates`` per key, for joining back to skewed data.

    Spark splits a hot key only when both sides of the join are shuffled, and a plain aggregate on the
    join key needs no further shuffle. Also grouping by the key's hash forces one.
    """
    return (
        rows.groupBy(*keys, F.hash(*keys).alias("key_hash"))
        .agg(*map(F.expr, aggregates))
        .drop("key_hash")
    )


def _get_table_bytes(table: DataFrame, up_to: int) -> int | None:
    """Sum the sizes of a table's files, stopping once ``up_to`` is exceeded. Return None if it has no files."""
    paths, total_bytes = get_input_paths(table), 0
    for path in paths:
        total_bytes += Files(table.sparkSession, path).usage(path)[1]
        if total_bytes > up_to:
            break
    return total_bytes if paths else None
