"""Gap detection in long numeric sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 16


def find_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    label_col: str,
    block_bits: int = _BLOCK_BITS,
) -> DataFrame:
    """Find each key's pairs of adjacent sequence numbers that differ by more than 1.

    Each gap is returned as the structs ``below`` and ``above``, both with ``number`` and ``label`` fields.
    Numbers are sorted one block at a time. Only the first and last value of each block are compared
    across the whole key, to find the gaps between blocks.
    """
    entries = rows.select(*keys, sequence_col, label_col).distinct()
    entries = entries.select(
        *keys,
        F.shiftright(sequence_col, block_bits).alias("block"),
        F.struct(
            F.col(sequence_col).alias("number"), F.col(label_col).alias("label")
        ).alias("above"),
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("above.number")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = entries.withColumns(
        {
            "below": F.lag("above").over(block_window),
            "last": F.last("above").over(full_block_window),
        }
    )
    candidates = candidates.filter("below IS NULL OR above.number - 1 > below.number")

    # Gaps within a block stay partitioned by block. The blocks' first rows share one window partition,
    # so each can read the previous block's last value.
    partition_key = F.when(F.col("below").isNotNull(), F.col("block"))
    previous_block_end = F.lag("last").over(
        Window.partitionBy(*keys, partition_key).orderBy("block")
    )
    adjacent_pairs = candidates.select(
        *keys, F.coalesce("below", previous_block_end).alias("below"), "above"
    )
    return adjacent_pairs.filter("above.number - 1 > below.number")
