"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a text or a language by rank. A text is assigned the
language whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle,
"N-gram-based text categorization", 1994).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    chunk_udf,
    iter_chunks_by_key,
    distribute_library,
    struct,
)

UNDETERMINED = "und"
PROFILE_SIZE = 1000
# Together with the profile size, this limits how much data is collected and broadcast.
MAX_LANGUAGES = 1000
# Counting n-grams uses about 100 bytes of memory per character.
_NGRAM_CHUNK_BYTES = 1 << 20
_SPACE = ord(" ")
_BITS_PER_CODE_POINT = 21
_PREDICTION_SCHEMA = "lang_pred string, score double, fit double"


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language, by descending frequency. Each n-gram packs up to three code points into one integer."""

    grams: dict[str, list[int]]
    size: int = PROFILE_SIZE

    def classify(self, texts: pa.Array) -> pa.StructArray:
        predictions = [self._nearest(text or "") for text in texts.to_pylist()]
        languages, scores, fits = (
            zip(*predictions, strict=True) if predictions else ((), (), ())
        )
        return struct(
            lang_pred=pa.array(languages, pa.string()),
            score=np.array(scores),
            fit=np.array(fits),
        )

    def _nearest(self, text: str) -> tuple[str, float, float]:
        if not self.grams or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        distances = self._distances(text)
        best, *others = np.argsort(distances, kind="stable")
        second_distance = distances[others[0]] if others else 1.0
        margin = 1 - distances[best] / second_distance if second_distance else 0.0
        return self._languages[best], float(margin), float(1 - distances[best])

    def _distances(self, text: str) -> np.ndarray:
        """Return the out-of-place distance to each language, normalized by the maximum possible distance."""
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        vocabulary, ranks = self._ranks
        indices = np.minimum(np.searchsorted(vocabulary, profile), len(vocabulary) - 1)
        missing = (vocabulary[indices] != profile)[:, None] | (ranks[indices] < 0)
        rank_diffs = np.where(
            missing,
            self.size,
            np.abs(ranks[indices] - np.arange(len(profile))[:, None]),
        )
        return rank_diffs.sum(axis=0) / (len(profile) * self.size)

    @cached_property
    def _languages(self) -> list[str]:
        return sorted(self.grams)

    @cached_property
    def _ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted n-gram vocabulary and each n-gram's rank per language (-1 if absent)."""
        vocabulary = np.unique(np.concatenate(list(self.grams.values())))
        ranks = np.full(
            (len(vocabulary), len(self.grams)), -1, np.min_scalar_type(-self.size)
        )
        for column, language in enumerate(self._languages):
            ranks[np.searchsorted(vocabulary, self.grams[language]), column] = (
                np.arange(len(self.grams[language]))
            )
        return vocabulary, ranks


def fit_language_profiles(
    documents: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Count n-grams over the full ``text`` of each row and keep the ``size`` most frequent per ``lang``.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by code point. Empty input produces no profiles.
    """
    distribute_library(documents.sparkSession)
    labelled = documents.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, occurrences long"
    )
    totals = counts.groupBy("lang", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("occurrences"), "gram")
    )
    top_ngrams = totals.withColumn("rank", rank).filter(F.col("rank") <= size)
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(dict(profiles), size)


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``fit``, based only on the full ``text``. Does not shuffle.

    ``score`` is the margin over the second-nearest language and ``fit`` is the similarity to the nearest,
    both in [0, 1]. Ties are broken by language name. Texts that are null or have no letters get ``und``
    with zero score and fit, as do all texts when there are no profiles.
    """
    spark = documents.sparkSession
    profiles_bc = spark.sparkContext.broadcast(profiles)
    prediction = chunk_udf(
        spark, lambda texts: profiles_bc.value.classify(texts), _PREDICTION_SCHEMA
    )(F.make_valid_utf8("text"))
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "fit")}
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 1-, 2- and 3-grams of the lowercased, space-padded words, and their counts."""
    code_points = _build_letter_table()[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    ]
    is_letter = code_points != _SPACE
    code_points = code_points[np.append(True, is_letter[1:] | is_letter[:-1])]
    is_letter = code_points != _SPACE
    bigrams = code_points[:-1] << _BITS_PER_CODE_POINT | code_points[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CODE_POINT | code_points[2:]
    return np.unique(
        np.concatenate([code_points[is_letter], bigrams, trigrams[is_letter[1:-1]]]),
        return_counts=True,
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for language, documents in iter_chunks_by_key(
        batches, "lang", "text", _NGRAM_CHUNK_BYTES
    ):
        ngrams, counts = count_ngrams(" ".join(documents["text"].to_pylist()))
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams,
                "occurrences": counts,
            }
        )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to themselves and all other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1)
    return np.where(
        [unicodedata.category(chr(cp))[0] in "LM" for cp in range(len(code_points))],
        code_points,
        _SPACE,
    )
