"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.llm.batches import lengths_to_offsets, pack, distribute_library, unpack
from tillstream.llm.words import split_words

# The per-worker cache uses about 40 bytes per word.
_REMEMBERED_WORDS = 2_000_000
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 20
_SEPARATOR = b" \x01 "
_WHITESPACE_PROBE = " One  two,\tthree\r\n\n4\x0bit's\x0cé. "


class TokenEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each. Nulls are treated as empty strings.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._definition = spark.sparkContext.broadcast(definition)
        distribute_library(spark)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as ``dtype`` and each text's offsets. Call from within a task."""
        ids, offsets = _get_worker_tokenizer(self._definition.value, self.dtype).encode(
            texts
        )
        # Arrow's allocator would otherwise retain the freed temporary arrays, which are larger than the word cache.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _WordTokenCache:
    """Cache of token ids per word, keyed by the two 64-bit halves of the word's 128-bit hash."""

    def __init__(self, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._packed = pa.array([], pa.binary())
        # Parallel arrays sorted by the first hash half: each word's two hash halves and its index into the packed ids.
        self._firsts = np.empty(0, np.int64)
        self._seconds = np.empty(0, np.int64)
        self._places = np.empty(0, np.int32)

    def ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return the packed token ids for an array of distinct words, encoding and caching any misses."""
        if len(self._packed) > _REMEMBERED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._packed = self._packed[: len(self._packed) // 2]
            mask = self._places < len(self._packed)
            self._firsts, self._seconds, self._places = (
                self._firsts[mask],
                self._seconds[mask],
                self._places[mask],
            )
        digests = map(xxhash.xxh3_128_digest, vocabulary.to_numpy(zero_copy_only=False))
        hashes = (
            np.fromiter(digests, "S16", len(vocabulary)).view(np.int64).reshape(-1, 2)
        )
        order = np.argsort(hashes[:, 0])
        hash_hi, hash_lo = hashes[order].T
        slots = np.searchsorted(self._firsts, hash_hi)
        miss = slots == len(self._firsts)
        miss[~miss] = (self._firsts[slots[~miss]] != hash_hi[~miss]) | (
            self._seconds[slots[~miss]] != hash_lo[~miss]
        )

        packed_indices = len(self._packed) + np.cumsum(miss) - 1
        packed_indices[~miss] = self._places[slots[~miss]]
        encoded = self._encode(
            vocabulary.take(order[miss]).to_numpy(zero_copy_only=False)
        )
        self._packed = pa.concat_arrays([self._packed, pack(*encoded)])
        self._firsts = np.insert(self._firsts, slots[miss], hash_hi[miss])
        self._seconds = np.insert(self._seconds, slots[miss], hash_lo[miss])
        self._places = np.insert(self._places, slots[miss], packed_indices[miss])
        return self._packed.take(packed_indices[np.argsort(order)])


class _CachingTokenizer:
    """Tokenizer that caches ids per word, provided a word's tokenization does not depend on its context."""

    def __init__(self, definition: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordTokenCache(self._encode_words)
        self._by_word = self._ignores_white_space()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = split_words(texts, lower=False)
        ids, word_offsets = unpack(
            self._memory.ids_of(words.vocabulary).take(words.ids), self._dtype
        )
        return ids, word_offsets[words.offsets]

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited chunks for speed, or one at a time if the separator id is ambiguous."""
        separator_ids, _ = self._encode_each([_SEPARATOR.decode()])
        chunks = (
            words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(words), _WORDS_PER_TEXT)
        )
        ids, _ = self._encode_each(
            [
                _SEPARATOR.join([*chunk, b""]).decode(errors="replace")
                for chunk in chunks
            ]
        )
        is_separator = np.isin(ids, separator_ids)
        if len(separator_ids) != 1 or is_separator.sum() != len(words):
            return self._encode_each([word.decode(errors="replace") for word in words])
        return ids[~is_separator], np.append(
            0, np.flatnonzero(is_separator) - np.arange(len(words))
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        starts = range(0, len(texts), _TEXTS_PER_CALL)
        batches = (
            encode(texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False)
            for start in starts
        )
        ids = [encoding.ids for encoding in chain.from_iterable(batches)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), self._dtype), lengths_to_offsets(
            lengths
        )

    def _ignores_white_space(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        by_text = self._encode_each([_WHITESPACE_PROBE])
        by_word = self._encode_each(_WHITESPACE_PROBE.split())
        return np.array_equal(by_text[0], by_word[0]) and all(
            content.split() == [content] for content in added_tokens
        )


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str, dtype: np.dtype) -> _CachingTokenizer:
    """Return the tokenizer shared by a Python worker's tasks. It defaults to one thread, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(definition, dtype)
