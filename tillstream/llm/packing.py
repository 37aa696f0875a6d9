"""Pack documents into fixed-length training sequences that each follow a target source mixture.

Each source is a queue of its documents' tokens. One round of deficit round-robin over the queues
corresponds to one sequence; if it falls a few tokens short, the next round fills the remainder. Deficits
carry over across the whole corpus, so the result does not depend on Spark partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    chunk_udf,
    iter_chunks_by_key,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)
from tillstream.llm.blocks import hash_block
from tillstream.llm.round_robin import DeficitRoundRobin
from tillstream.llm.tokens import TokenEncoder
from tillstream.operators.running import running_totals
from tillstream.workspace import generate_unique_path, write_and_collect_metrics

SEQUENCE_LENGTH = 2048
MAX_QUEUES = 64
TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    mixture: Mapping[str | None, float] | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    most_queues: int = MAX_QUEUES,
    seed: int = 0,
) -> DataFrame:
    """Split each document (``doc_id``, ``source``, ``text``) into pieces and assign them to sequences.

    A piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and ``length`` in
    the document, its ``sequence_id`` and ``offset``, and its ``ids`` as little-endian 32-bit integers.
    Every token belongs to exactly one piece, and every sequence except the last is full.

    ``mixture`` maps sources to target weights. An exhausted source's share is redistributed to the others,
    and sources with no weight are packed last. By default, sources are weighted by token count so that they
    finish together, and those outside the ``most_queues`` largest share one queue. Documents within a queue
    are shuffled using ``seed``.

    A null text encodes to just the EOS token, a null source is treated as its own source, null ids are
    preserved, and rows are not deduplicated. Other columns are ignored. Empty input produces no pieces.
    """
    if sequence_length < 1 or any(
        not 0 <= weight < np.inf for weight in (mixture or {}).values()
    ):
        raise ValueError(
            "The sequence length must be positive, and weights finite and not negative"
        )
    spark = documents.sparkSession
    ids = chunk_udf(spark, lambda texts: pack(*encoder.encode(texts)), "binary")(
        F.col("text").cast("string")
    )
    encoded = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), ids.alias("ids")
    )
    encoded = encoded.withColumns(
        {
            "doc_tokens": F.expr(f"length(ids) DIV {encoder.dtype.itemsize}"),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "source", "ids"),
        }
    )
    encoded, (total_tokens,) = write_and_collect_metrics(
        encoded, generate_unique_path(spark, "tokens"), "coalesce(sum(doc_tokens), 0)"
    )

    sizes = _compute_queue_sizes(encoded, mixture, most_queues)
    shared_queue_size = total_tokens - sum(sizes.values())
    weights = (
        [*(mixture[source] for source in sizes), 0]
        if mixture
        else [*sizes.values(), shared_queue_size]
    )
    schedule = DeficitRoundRobin.plan(
        [*sizes.values(), shared_queue_size], weights, sequence_length
    )

    queued = encoded.withColumns(
        {"queue": _queue_index(list(sizes)), "queue_end": F.col("doc_tokens")}
    )
    block = hash_block(spark, F.col("draw"))
    queued = running_totals(
        queued, ["queue"], block, ["draw", "doc_id"], {"queue_end": F.sum}
    )
    return queued.mapInArrow(
        partial(_split_batches, schedule, sequence_length, encoder.dtype), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its ordered ``pieces`` for attention masks.

    Each group is a single sequence, so it contains at most ``sequence_length`` tokens.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _compute_queue_sizes(
    encoded: DataFrame, mixture: Mapping[str | None, float] | None, most_queues: int
) -> dict[str | None, int]:
    """Return the token count of each source with a dedicated queue, largest first."""
    totals = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    if mixture:
        totals = totals.filter(_queue_index(list(mixture)) < len(mixture))
        most_queues = len(mixture)
    return dict(totals.orderBy(F.desc("tokens"), "source").take(most_queues))


def _queue_index(sources: list[str | None]) -> Column:
    """Return the index of a row's source in ``sources``, or ``len(sources)`` if it is not listed."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), index)
        for index, source in enumerate(sources)
    )
    return F.coalesce(*cases, F.lit(len(sources)))


def _split_batches(
    schedule: DeficitRoundRobin,
    sequence_length: int,
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for queue, documents in iter_chunks_by_key(batches, "queue", "ids"):
        yield _split_documents(
            documents, schedule, queue.as_py(), sequence_length, dtype
        )


def _split_documents(
    documents: pa.RecordBatch,
    schedule: DeficitRoundRobin,
    queue: int,
    sequence_length: int,
    dtype: np.dtype,
) -> pa.RecordBatch:
    """Split one queue's documents at round-robin turn boundaries, then at sequence boundaries."""
    doc_ends = documents["queue_end"].to_numpy()
    doc_starts = doc_ends - documents["doc_tokens"].to_numpy()
    doc_indices, rounds = _expand_ranges(
        schedule.round_of(queue, doc_starts), schedule.round_of(queue, doc_ends - 1)
    )
    served = schedule.served(queue, rounds)
    # Within one turn, positions in the queue and in the packed corpus differ by a constant offset.
    shifts = schedule.turn_start(queue, rounds) - served
    packed_starts = np.maximum(doc_starts[doc_indices], served) + shifts
    packed_ends = (
        np.minimum(doc_ends[doc_indices], schedule.served(queue, rounds + 1)) + shifts
    )

    turn_indices, sequence_ids = _expand_ranges(
        packed_starts // sequence_length, (packed_ends - 1) // sequence_length
    )
    packed_starts = np.maximum(
        packed_starts[turn_indices], sequence_ids * sequence_length
    )
    lengths = (
        np.minimum(packed_ends[turn_indices], (sequence_ids + 1) * sequence_length)
        - packed_starts
    )
    doc_indices = doc_indices[turn_indices]
    pieces = {
        name: documents[name].take(doc_indices)
        for name in ("doc_id", "source", "doc_tokens")
    }
    pieces |= {
        "start": packed_starts - shifts[turn_indices] - doc_starts[doc_indices],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": packed_starts % sequence_length,
        "ids": pack(
            unpack(documents["ids"], dtype)[0].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(lengths),
        ),
    }
    return pa.record_batch(pieces)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ``[start, end]`` ranges into parallel arrays of range indices and values."""
    counts = ends - starts + 1
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(starts, counts)
