"""Tokenize batches of text into dictionary-encoded word ids, so each distinct word is processed only once."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstream.llm.batches import lengths_to_offsets, unpack

# Character classes for word separators. Both are ASCII-only, so UTF-8 can be split at the byte level.
WHITE_SPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Fibonacci hashing constant (2**64 / golden ratio): an odd number whose multiples are evenly distributed.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the UTF-8 words ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is stable across batches."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[self.ids]


def split_words(
    texts: pa.Array, separators: str = WHITE_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts on runs of ``separators``, lowercasing ASCII if ``lower`` is set. A null text has no words."""
    content, offsets = unpack(texts, np.uint8)
    normalized = content.tobytes().translate(
        _build_translation_table(separators, lower)
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(normalized)]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    encoded = tokens.values.view(pa.large_binary()).dictionary_encode()
    # Leading and trailing separators produce empty tokens.
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    ids = encoded.indices.to_numpy()[is_word]
    return TokenizedTexts(
        encoded.dictionary, ids, lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each full sliding window ``hashes[i:i + width]``."""
    window_count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(window_count, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + window_count]
        combined *= _MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


@cache
def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = re.sub(f"[{separators}]".encode(), b" ", bytes(range(256)))
    return table.lower() if lower else table
