"""Stratified sharding into equal-sized shards that preserve the overall source proportions.

Rows are shuffled and ranked within each source. Sorting all rows by rank divided by source size
interleaves the sources evenly, so any contiguous range, including a shard or part of one, matches the
corpus mixture. Both rankings are running counts over blocks, so no task processes an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.blocks import get_block_count, hash_block
from tillstream.operators.lookup import join_lookup
from tillstream.operators.running import running_totals
from tillstream.workspace import generate_unique_path, write_and_collect_metrics


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    source_col: str = "source",
    id_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``. Slots are contiguous from 0 within a shard.

    Shard sizes differ by at most one row. Rows are shuffled by a hash of ``seed`` and ``id_cols``, with
    ties broken by the remaining columns, so the result does not depend on partitioning. Null sources
    and ids are treated as ordinary values, and each duplicate row gets its own slot. If there are fewer
    rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = rows.sparkSession
    keyed = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), source_col).alias("stratum"),
        F.xxhash64(F.lit(seed), *id_cols).alias("draw"),
        F.xxhash64(F.struct("*").cast("string")).alias("tie_break"),
        F.lit(1).alias("rank"),
    )
    sizes = keyed.groupBy("stratum").agg(F.count("*").alias("size"))
    sizes, (num_rows,) = write_and_collect_metrics(
        sizes, generate_unique_path(spark, "strata"), "coalesce(sum(size), 1)"
    )
    block = hash_block(spark, F.col("draw"))
    ranked = running_totals(
        keyed, ["stratum"], block, ["draw", "tie_break"], {"rank": F.sum}
    )

    # Give each source its own starting offset. Otherwise all single-row sources would land in the same shard.
    fraction = F.expr("(rank - 1 + pmod(stratum, 1048576) / 1048576) / size").alias(
        "fraction"
    )
    normalized = join_lookup(ranked, sizes, "stratum").select(
        "row", "stratum", fraction, F.lit(1).alias("place")
    )
    block = F.floor(F.col("fraction") * get_block_count(spark))
    interleaved = running_totals(
        normalized, [], block, ["fraction", "stratum"], {"place": F.sum}
    )

    sharded = interleaved.withColumn(
        "shard", F.expr(f"int((place - 1) * {num_shards} DIV {num_rows}L)")
    )
    slot = F.expr(
        f"place - 1 - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards}"
    )
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return sharded.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard. A shard's files, read in name order, are in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
