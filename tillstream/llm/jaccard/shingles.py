"""Word shingling and Jaccard similarity settings."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import lengths_to_offsets
from tillstream.llm.words import split_words, window_hashes

_MAX_ENCODED_LENGTH = 255


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and at most at 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction for integer comparisons, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance of a match, plus a floating-point tolerance."""
        return float(1 - self.ratio) + 1e-9

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap of two matching sets, given the size of either set or of their union."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)


def compute_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles as sorted 64-bit codes, with longer shingles first.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a
    single shingle, and a text with no words has none. Each code packs the shingle's length and hash.
    """
    words = split_words(texts)
    hashes = words.hashes()
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    codes = _encode_shingles(hashes, lengths, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_codes = np.sort(codes[start : end - width + 1])
            sets.append(
                sorted_codes[np.append(True, sorted_codes[1:] != sorted_codes[:-1])]
            )
        else:
            sets.append(
                _encode_shingles(hashes[start:end], lengths[start:end], end - start)
                if end > start
                else codes[:0]
            )
    offsets = lengths_to_offsets(np.fromiter(map(len, sets), np.int64)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([codes[:0], *sets]))


def _encode_shingles(hashes: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    inverted_lengths = np.iinfo(np.int8).max - np.minimum(
        offsets[width:] - offsets[:-width], _MAX_ENCODED_LENGTH
    )
    return inverted_lengths << 56 | (window_hashes(hashes, width) >> np.uint64(8)).view(
        np.int64
    )
