"""Range partitioning of sort keys into blocks that tasks can sort in parallel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstream.functions.arrays import count_below
from tillstream.session import shuffle_partitions

# Blocks are hash-partitioned, so each partition needs several to balance the load.
_BLOCKS_PER_PARTITION = 16
_MAX_BLOCKS = 1 << 17


def get_block_count(spark: SparkSession) -> int:
    """Return the number of blocks to split a table into, so each task sorts a few blocks, not the whole table."""
    return min(_BLOCKS_PER_PARTITION * shuffle_partitions(spark), _MAX_BLOCKS)


def hash_block(spark: SparkSession, hash_column: Column) -> Column:
    """Map a 64-bit hash to the ID of an equal-width block, preserving hash order."""
    return F.shiftright(hash_column, 64 - (get_block_count(spark) - 1).bit_length())


def sample_by_hash(rows: DataFrame, hash_column: Column, sample_size: int) -> DataFrame:
    """Return a hash-based sample containing ``sample_size`` rows on average."""
    return rows.filter(F.pmod(hash_column, F.lit(max(rows.count(), 1))) < sample_size)


def make_range_partitioner(keys: DataFrame) -> Callable[[Column], Column]:
    """Return a function that maps a key to a block ID, preserving key order.

    ``keys`` should have a single column of short values. Range boundaries come from a sample of about
    ``get_block_count`` keys. The sample affects only load balancing across tasks, not results.
    """
    key_field = keys.schema[0]
    sample = sample_by_hash(
        keys, F.xxhash64(key_field.name), get_block_count(keys.sparkSession)
    ).distinct()
    sample_summary = sample.agg(
        F.to_json(F.sort_array(F.collect_list(key_field.name))), F.count("*")
    ).first()
    bounds = F.from_json(F.lit(sample_summary[0]), ArrayType(key_field.dataType))
    search_steps = F.lit(
        [1 << power for power in range(sample_summary[1].bit_length(), -1, -1)]
    )
    return lambda value: count_below(bounds, search_steps, value)
