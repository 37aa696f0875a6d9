"""Grade the severity of abusive text using cumulative-link ordinal regression on term features.

A term is a lowercased word, a stem or a stem family. A stem is the first few bytes of a word and
generalizes to its other forms. A stem family matches when two or more distinct words share a stem,
which separates repeated abuse from one benign word with the same prefix. Each term has a single weight
shared by all grades. Weights are non-negative, so surrounding benign text cannot mask an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    chunk_udf,
    iter_chunks_by_key,
    lengths_to_offsets,
    pack,
    distribute_library,
    struct,
    unpack,
)
from tillstream.llm.blocks import sample_by_hash
from tillstream.llm.ordinal import (
    TrainingExamples,
    exceedance_probabilities,
    fit_ordinal,
)
from tillstream.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from tillstream.workspace import scratch_folder, write_and_reload

SAMPLE_ROWS = 30_000
MAX_TERMS = 2_000
_STEM_LENGTHS = range(4, 9)
# Suffixes that distinguish whole-word and family terms from stems. Neither can occur in a word.
_WHOLE_WORD, _FAMILY = b" ", b"+"
# The highest z-score expected by chance among a few hundred thousand benign terms.
_NOISE_Z_SCORE = 5
_MIN_PENALTY_FRACTION = 0.05


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with per-term weights, ascending grades and thresholds between adjacent grades."""

    terms: list[bytes]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        text_indices, term_indices = _match_terms(texts, self.terms)
        exceedance = exceedance_probabilities(
            np.bincount(text_indices, self.weights[term_indices], len(texts)),
            self.thresholds,
        )
        level = (exceedance > 0.5).sum(axis=1)
        expected = self.grades[0] + exceedance @ np.diff(self.grades)
        return struct(
            expected_severity=expected, grade=self.grades[level], toxic=level > 0
        )


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    most_terms: int = MAX_TERMS,
    penalty: float = 1.0,
    seed: int = 0,
) -> SeverityModel:
    """Fit a model on document texts and ``labels`` (``doc_id`` and an integer ``grade``, where 0 is clean).

    Training uses a seeded sample of at most ``sample_rows`` labelled documents and the ``most_terms``
    terms most associated with high grades, which bounds the data collected to the driver.
    The L1 penalty is ``penalty`` for a term at the noise threshold and decreases as the term's z-score
    grows (Zou, "The adaptive lasso and its oracle properties", 2006).

    Label rows containing nulls are ignored. Duplicate ids resolve to the maximum grade and maximum text.
    With no labels the model always predicts clean; with a single grade it always predicts that grade.
    """
    spark = documents.sparkSession
    distribute_library(spark)
    valid_labels = labels.select("doc_id", F.col("grade").cast("int")).dropna()
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    candidates = (
        sample_by_hash(valid_labels, id_hash, 2 * sample_rows)
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled_labels = candidates.orderBy(id_hash).limit(sample_rows)
    labelled_docs = documents.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_folder(spark, "severity-sample") as folder:
        sample = write_and_reload(
            labelled_docs.groupBy("doc_id", "grade").agg(F.max("text").alias("text")),
            folder,
        )
        grade_counts = dict(sample.groupBy("grade").count().collect())
        if len(grade_counts) < 2:
            return SeverityModel(
                [],
                np.empty(0),
                np.array(list(grade_counts) or [0], np.int32),
                np.empty(0),
            )
        terms, z_scores = _select_terms(sample, grade_counts, most_terms)
        grades, examples = _build_examples(sample, terms)
    penalties = penalty * np.maximum(
        (_NOISE_Z_SCORE / z_scores) ** 2, _MIN_PENALTY_FRACTION
    )
    weights, thresholds = fit_ordinal(examples, len(terms), penalties)
    nonzero_indices = np.flatnonzero(weights)
    return SeverityModel(
        [terms[index] for index in nonzero_indices],
        weights[nonzero_indices],
        grades,
        thresholds,
    )


def grade_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score the full ``text`` and add or replace ``expected_severity``, the median ``grade`` and ``toxic``.

    ``toxic`` is true when the grade is above the lowest grade. Null or empty text has no terms and gets
    the model's minimum severity. All rows are preserved, including duplicates, and no shuffle is needed.
    """
    predict = chunk_udf(
        documents.sparkSession,
        model.predict,
        "expected_severity double, grade int, toxic boolean",
    )
    prediction = predict(F.col("text").cast("string"))
    return documents.withColumns(
        {name: prediction[name] for name in ("expected_severity", "grade", "toxic")}
    )


def _select_terms(
    sample: DataFrame, grade_counts: dict[int, int], most_terms: int
) -> tuple[list[bytes], np.ndarray]:
    """Return the terms most overrepresented above any grade threshold, along with their z-scores."""

    def z_score_above(grade: int) -> Column:
        base_rate = sum(
            count for other_grade, count in grade_counts.items() if other_grade > grade
        ) / sum(grade_counts.values())
        residual = F.sum(
            (F.col("grade") > grade).cast("int") * F.col("documents")
        ) - base_rate * F.sum("documents")
        return residual / F.sqrt(F.sum("documents") * base_rate * (1 - base_rate))

    term_counts = sample.mapInArrow(
        _count_terms, "term binary, grade int, documents long"
    )
    max_z_score = F.greatest(F.lit(0), *map(z_score_above, sorted(grade_counts)[:-1]))
    term_stats = term_counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), max_z_score.alias("excess")
    )
    top_terms = (
        term_stats.filter("documents > 1 AND excess > 0")
        .orderBy(F.desc("excess"), "term")
        .take(most_terms)
    )
    return [bytes(row.term) for row in top_terms], np.array(
        [row.excess for row in top_terms]
    )


def _build_examples(
    sample: DataFrame, terms: list[bytes]
) -> tuple[np.ndarray, TrainingExamples]:
    """Return the distinct grades and one count-weighted training example per grade and term set."""

    def encode_terms(texts: pa.Array) -> pa.Array:
        text_indices, term_indices = _match_terms(texts, terms)
        return pack(
            term_indices.astype("<i4"),
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )

    encoded = sample.select(
        "grade",
        chunk_udf(sample.sparkSession, encode_terms, "binary")("text").alias("terms"),
    )
    table = encoded.groupBy("grade", "terms").count().toArrow()
    table = table.sort_by([("grade", "ascending"), ("terms", "ascending")])
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    term_indices, offsets = unpack(table["terms"], "<i4")
    example_indices = np.repeat(np.arange(len(table)), np.diff(offsets))
    return grades, TrainingExamples(
        levels, table["count"].to_numpy(), example_indices, term_indices.astype(np.intp)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for grade, documents in iter_chunks_by_key(batches, "grade", "text"):
        words = split_words(documents["text"], NOT_ALPHANUMERIC)
        base_terms = _build_base_terms(words).dictionary_encode()
        doc_counts = np.bincount(
            _occurrences(words, base_terms.indices, len(base_terms.dictionary))[1]
        )
        observed_ids = np.flatnonzero(doc_counts)
        terms = (
            _add_family_terms(base_terms.dictionary)
            .take(observed_ids)
            .cast(pa.binary())
        )
        yield pa.record_batch(
            {
                "term": terms,
                "grade": pa.repeat(grade, len(terms)),
                "documents": doc_counts[observed_ids],
            }
        )


def _match_terms(texts: pa.Array, terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, index into ``terms``) matches as two arrays, ordered by text."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    base_terms = pa.array(
        [term.removesuffix(_FAMILY) for term in terms], pa.large_binary()
    ).unique()
    text_indices, term_ids = _occurrences(
        words, pc.index_in(_build_base_terms(words), base_terms), len(base_terms)
    )
    positions = (
        pc.index_in(_add_family_terms(base_terms), pa.array(terms, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()[term_ids]
    )
    return text_indices[positions >= 0], positions[positions >= 0]


def _build_base_terms(words: TokenizedTexts) -> pa.Array:
    """Return the vocabulary as whole words, then as stems of each length, with nulls for words that are too short."""
    vocabulary = words.vocabulary
    lengths = pc.binary_length(words.vocabulary).to_numpy()
    stems = (
        pc.if_else(lengths >= length, pc.binary_slice(vocabulary, 0, length), None)
        for length in _STEM_LENGTHS
    )
    return pa.concat_arrays([_append_marker(vocabulary, _WHOLE_WORD), *stems])


def _add_family_terms(base_terms: pa.Array) -> pa.Array:
    return pa.concat_arrays([base_terms, _append_marker(base_terms, _FAMILY)])


def _append_marker(terms: pa.Array, marker: bytes) -> pa.Array:
    return pc.binary_join_element_wise(
        terms, *pa.array([marker, b""], pa.large_binary())
    )


def _occurrences(
    words: TokenizedTexts, term_ids: pa.Array, base_term_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, term id) pairs. A family's id is its stem's id plus ``base_term_count``.

    ``term_ids`` is aligned with the output of ``_build_base_terms`` and may contain nulls.
    """
    term_ids_by_word = (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), len(words.vocabulary))
    )
    has_term = (term_ids_by_word >= 0).any(axis=0)[words.ids]
    text_word_keys = np.sort(words.owners()[has_term] << 32 | words.ids[has_term])
    text_indices, word_ids = np.divmod(
        text_word_keys[np.diff(text_word_keys, prepend=-1) > 0], 1 << 32
    )
    matched_ids = term_ids_by_word[:, word_ids]
    text_term_keys, word_counts = np.unique(
        (text_indices << 32 | matched_ids)[matched_ids >= 0], return_counts=True
    )
    return np.divmod(
        np.sort(
            np.append(text_term_keys, text_term_keys[word_counts > 1] + base_term_count)
        ),
        1 << 32,
    )
