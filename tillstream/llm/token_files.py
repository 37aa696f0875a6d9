"""ORC storage for token ids, supporting stripe-level reads and lookups by document id.

A token folder contains ``tokens``, ORC files with one row per document sorted by ``doc_id``, and
``parts``, the starting token offset of each file. ``parts`` is written last, so a folder without it
is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import iter_chunks, limit_arrow_batch_size
from tillstream.llm.tokens import TokenEncoder
from tillstream.operators.lookup import join_lookup

STRIPE_BYTES = 16 << 20
# Use ORC's minimum row group size, since each row is a whole document.
_ROW_INDEX_STRIDE = 1000
_TOKEN_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
_PART_SCHEMA = "part int, part_start long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each ``text`` without truncation and write the ids to a new folder. Fails if the output exists.

    Integers are run-length encoded (ORC RLE v2), and each row group has an index entry and a Bloom
    filter on ``doc_id``. A null text encodes to just the EOS token, null ids sort first, rows with the same
    id are ordered by text hash, and rows are not deduplicated. Other columns are ignored.
    Empty input produces a folder that reads back as an empty DataFrame.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange(
        "doc_id", F.xxhash64("text")
    ).sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        partial(_encode_part, encoder), _TOKEN_SCHEMA
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROW_INDEX_STRIDE,
        "orc.row.index.stride": _ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with limit_arrow_batch_size(documents.sparkSession):
        encoded.write.options(**options).orc(f"{folder}/tokens")

    part_sizes = (
        _read_tokens(documents.sparkSession, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.orc(
        f"{folder}/parts"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Tasks read stripes in parallel. Filters on ``doc_id`` are pushed down to the ORC reader, which skips
    stripes and row groups using min/max statistics and Bloom filters.
    """
    joined = join_lookup(
        _read_tokens(spark, folder),
        spark.read.schema(_PART_SCHEMA).orc(f"{folder}/parts"),
        "part",
    )
    return joined.selectExpr(
        "doc_id", "part_start + start_in_part AS start", "n_tokens", "ids"
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{folder}/tokens")


def _encode_part(
    encoder: TokenEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][chunk])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "part": batch["part"][chunk],
                    "start_in_part": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int32)
                    ),
                }
            )
            token_offset += len(ids)
