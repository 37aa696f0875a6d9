"""Benchmark decontamination: detect test set overlap in training documents and remove the spans or documents.

The n-gram hashes of all benchmark items are broadcast. Each task slides a window over its documents,
looks up each n-gram hash, and verifies matches word by word. The corpus is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import chunk_udf, concat_ranges, struct
from tillstream.llm.blocks import hash_block
from tillstream.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    window_hashes,
)
from tillstream.operators.running import running_totals
from tillstream.workspace import materialize

WINDOW_WORDS = 10
# An index is about four times the size of its source text.
BROADCAST_TEXT_BYTES = 16 << 20
_CONTAMINATION_SCHEMA = (
    "n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>"
)
_WORD_PATTERN = re.compile(f"[^{NOT_ALPHANUMERIC}]+")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Scan each full ``text`` and add or replace ``n_words``, ``spans``, ``n_hit`` and ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if
    it is shorter. ``spans`` holds the maximal word ranges ``[start, end)`` covered by matching windows,
    ``n_hit`` is the number of words in them, and ``item_ids`` lists the matched items as sorted strings.

    Null texts have no words, null item ids become empty strings, and benchmark items are deduplicated.
    All documents are preserved, including duplicates, and either input may be empty. A benchmark larger than
    ``broadcast_text_bytes`` is broadcast in chunks of that size, with one pass over the corpus per chunk.
    """
    scanned = _scan_documents(documents, benchmark, window_words, broadcast_text_bytes)
    row = (
        F.col("row")
        .withField("n_words", F.col("found.n_words"))
        .withField("spans", F.col("found.spans"))
    )
    row = row.withField(
        "n_hit",
        F.expr(
            "aggregate(found.spans, 0L, (words, span) -> words + span.end - span.start)"
        ),
    )
    return scanned.select(
        row.withField("item_ids", F.col("found.item_ids")).alias("row")
    ).select("row.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags with these settings. The schema is unchanged."""
    scanned = _scan_documents(documents, benchmark, **settings)
    return scanned.filter("size(found.spans) = 0").select("row.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Replace each span found by ``find_contamination`` with a newline, preserving all rows and other content."""
    scanned = _scan_documents(documents, benchmark, **settings)
    cleaned_text = chunk_udf(documents.sparkSession, _remove_spans, "string")(
        "row.text", "found.spans"
    )
    return scanned.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _WindowIndex:
    """Benchmark windows of a single width, sorted by hash, with the start offset and item index of each."""

    width: int
    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray


class _BenchmarkIndex:
    """Tokenized benchmark items with a hash index over all their windows."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = words = split_words(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC
        )
        self._windows = []
        widths = np.minimum(words.counts, window_words)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width).astype(np.int32)
            counts = words.counts[item_indices] - width + 1
            starts = concat_ranges(words.offsets[item_indices], counts).astype(np.int32)
            hashes = window_hashes(words.ids.astype(np.uint64), width)[starts]
            order = np.argsort(hashes)
            self._windows.append(
                _WindowIndex(
                    width,
                    hashes[order],
                    starts[order],
                    np.repeat(item_indices, counts)[order],
                )
            )

    def scan(self, texts: pa.Array, previous: pa.StructArray) -> pa.StructArray:
        """Find matches in ``texts`` and merge them with the ``previous`` results from other benchmark chunks."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        ids = (
            pc.index_in(words.vocabulary, self._words.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        doc_indices = words.owners()
        is_hit = _spans_to_mask(words, pc.struct_field(previous, "spans"))
        matched_ids = [
            set(item_ids or ())
            for item_ids in pc.struct_field(previous, "item_ids").to_pylist()
        ]
        for windows in self._windows:
            for positions, items in self._occurrences(windows, ids, doc_indices):
                is_hit[positions[:, None] + np.arange(windows.width)] = True
                for doc_index in np.unique(doc_indices[positions]):
                    matched_ids[doc_index].update(
                        self._item_ids[item] for item in items
                    )
        item_ids = pa.array(
            map(sorted, matched_ids), pa.list_(pa.string()), size=len(matched_ids)
        )
        return struct(
            n_words=words.counts, spans=_mask_to_spans(words, is_hit), item_ids=item_ids
        )

    def _occurrences(
        self, windows: _WindowIndex, ids: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of each distinct matching window and the benchmark items that contain it."""
        hashes = window_hashes(ids.astype(np.uint64), windows.width)
        unknown_cumsum = np.append(0, np.cumsum(ids < 0))
        positions = np.flatnonzero(
            unknown_cumsum[windows.width :] == unknown_cumsum[: len(hashes)]
        )
        positions = positions[
            doc_indices[positions] == doc_indices[positions + windows.width - 1]
        ]
        entries = np.minimum(
            np.searchsorted(windows.hashes, hashes[positions]), len(windows.hashes) - 1
        )
        positions = positions[windows.hashes[entries] == hashes[positions]]

        offsets = np.arange(windows.width)
        ngrams, ngram_indices = np.unique(
            ids[positions[:, None] + offsets], axis=0, return_inverse=True
        )
        groups = np.split(
            positions[np.argsort(ngram_indices)], np.cumsum(np.bincount(ngram_indices))
        )
        for ngram, group in zip(ngrams, groups[:-1], strict=True):
            same_hash = slice(
                *(
                    np.searchsorted(windows.hashes, hashes[group[0]], side)
                    for side in ("left", "right")
                )
            )
            is_equal = (
                self._words.ids[windows.starts[same_hash, None] + offsets] == ngram
            ).all(axis=1)
            if is_equal.any():
                yield group, np.unique(windows.items[same_hash][is_equal])


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its contamination results in ``found``."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    scanned = documents.select(
        F.struct("*").alias("row"),
        F.from_json(F.lit("{}"), _CONTAMINATION_SCHEMA).alias("found"),
    )
    for chunk_index, items in enumerate(
        _iter_benchmark_chunks(benchmark, broadcast_text_bytes)
    ):
        # Materialize between chunks so that a task does not hold every chunk's index at once.
        scanned = materialize(scanned, "contamination") if chunk_index else scanned
        scanned = scanned.withColumn(
            "found",
            _contamination_column(
                documents.sparkSession, _BenchmarkIndex(items, window_words)
            ),
        )
    return scanned


def _contamination_column(spark: SparkSession, index: _BenchmarkIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    scan_udf = chunk_udf(
        spark,
        lambda texts, previous: broadcast_index.value.scan(texts, previous),
        _CONTAMINATION_SCHEMA,
    )
    return scan_udf(F.col("row.text").cast("string"), "found")


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more chunks. A chunk may exceed ``max_bytes`` by less than one item."""
    items = (
        benchmark.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
        )
        .dropna()
        .distinct()
    )
    items = items.withColumn(
        "bytes", F.octet_length("item_id") + F.octet_length("text")
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items.toArrow()
        return
    block = hash_block(benchmark.sparkSession, F.xxhash64("item_id", "text"))
    with_totals = materialize(
        running_totals(items, [], block, ["item_id", "text"], {"bytes": F.sum}),
        "benchmark",
    )
    for start in range(0, total_bytes, max_bytes):
        yield with_totals.filter(
            F.col("bytes").between(start + 1, start + max_bytes)
        ).toArrow()


def _spans_to_mask(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Convert per-text spans to a boolean mask over all words."""
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    text_starts = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    is_hit = np.zeros(len(words.ids), bool)
    is_hit[concat_ranges(text_starts + starts, ends - starts)] = True
    return is_hit


def _mask_to_spans(words: TokenizedTexts, is_hit: np.ndarray) -> pa.ListArray:
    """Convert a boolean word mask to maximal spans of consecutive hits within each text."""
    prev_hit = np.append(False, is_hit)
    current_hit = np.append(is_hit, False)
    continues_span = prev_hit & current_hit
    continues_span[words.offsets] = False
    starts = np.flatnonzero(current_hit & ~continues_span)
    ends = np.flatnonzero(prev_hit & ~continues_span)
    offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        struct(start=starts - text_starts, end=ends - text_starts),
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    def clean_text(text: str, text_spans: list[dict[str, int]]) -> str:
        words = [word.span() for word in _WORD_PATTERN.finditer(text)]
        char_ranges = [
            (0, 0),
            *(
                (words[span["start"]][0], words[span["end"] - 1][1])
                for span in text_spans
            ),
            (len(text), 0),
        ]
        return "\n".join(
            text[start:end] for (_, start), (end, _) in pairwise(char_ranges)
        )

    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            clean_text(text, text_spans) if text_spans else text
            for text, text_spans in pairs
        ],
        pa.string(),
    )
