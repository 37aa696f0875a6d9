"""Order MinHash: fingerprints that estimate how much content two texts share *in the same order*.

Each k-mer is tagged with its occurrence index, so repeats count. Each fingerprint entry selects the smallest
few tagged k-mers under a random permutation and hashes them in text order. Unlike plain MinHash, this is
sensitive to moved and repeated passages, so it tracks edit distance (Marçais, DeBlasio, Pandey
and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).

The permutations are rotations of independent hash rings, so a text needs one sort per ring and one binary
search per entry. Everything is a native column expression, with no shuffle or Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.arrays import count_below, let, binary_search_steps

WORDS, CHARACTERS = r"\s+", ""
# A k-mer is packed into 64 bits: its hash in the upper 32 and its position in the text in the lower 32.
_LOWER_32_MASK = (1 << 32) - 1
_UPPER_32_MASK = ~_LOWER_32_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``entries`` hashes, each covering ``tuple_size`` k-mers of ``k`` tokens.

    ``separator`` is the regex used to split tokens: ``WORDS``, or ``CHARACTERS`` for scripts without
    spaces. Fingerprints are comparable only if they were computed with the same settings.

    Entries are divided evenly among ``rings``. Entries from the same ring tend to repeat when a text has
    fewer k-mers than twice the entries per ring, so more rings improve similarity estimates for short texts,
    at the cost of one sort each. With one ring per entry, all permutations are independent.
    """

    k: int = 2
    tuple_size: int = 2
    entries: int = 64
    separator: str = WORDS
    seed: int = 0
    rings: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.k, self.tuple_size, self.entries, self.rings) < 1
            or self.entries % self.rings
        ):
            raise ValueError(
                "k, tuple_size, entries and rings must be positive, and rings must divide entries"
            )

    def of(self, text: Column) -> Column:
        """Return the fingerprint of the full text as an array of integers.

        A text with fewer than ``k`` tokens is a single k-mer, and one with fewer than ``tuple_size`` k-mers
        uses all of them. Null, empty and blank texts have the same fingerprint.
        """
        tokens = F.array_remove(
            F.split(F.coalesce(text.cast("string"), F.lit("")), self.separator), ""
        )
        by_hash = F.sort_array(let(tokens, self._kmers))
        return let(let(by_hash, _hash_with_occurrence_index), self._on_every_ring)

    def _kmers(self, tokens: Column) -> Column:
        def encode_kmer(position: Column) -> Column:
            kmer_tokens = (F.get(tokens, position + offset) for offset in range(self.k))
            return (
                F.xxhash64(F.lit(self.seed), *kmer_tokens)
                .bitwiseAND(_UPPER_32_MASK)
                .bitwiseOR(position)
            )

        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0))),
            encode_kmer,
        )

    def _on_every_ring(self, tagged_kmers: Column) -> Column:
        def compute_ring_entries(ring_index: Column) -> Column:
            rehashed = F.transform(
                tagged_kmers, lambda kmer: _rehash_kmer(kmer, ring_index)
            )
            return let(
                F.sort_array(F.when(ring_index > 0, rehashed).otherwise(tagged_kmers)),
                self._entries,
            )

        return F.flatten(
            F.transform(F.lit(list(range(self.rings))), compute_ring_entries)
        )

    def _entries(self, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            indices = F.sequence(
                start, start + F.least(F.size(ring), F.lit(self.tuple_size)) - 1
            )
            min_kmers = F.transform(
                indices, lambda index: F.get(ring, index % F.size(ring))
            )
            in_text_order = F.sort_array(
                F.transform(min_kmers, _swap_hash_and_position)
            )
            return F.hash(
                F.transform(in_text_order, lambda kmer: kmer.bitwiseAND(_LOWER_32_MASK))
            )

        def find_start_indices(steps: Column) -> Column:
            return F.transform(
                F.lit(origins), lambda origin: count_below(ring, steps, origin)
            )

        rotations = self.entries // self.rings
        origins = [
            ((entry << 32) // rotations << 32) - (1 << 63) for entry in range(rotations)
        ]
        return F.transform(
            let(binary_search_steps(ring), find_start_indices), hash_tuple
        )


def fingerprint_documents(
    documents: DataFrame, settings: OrderMinHash | None = None
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from ``text``. All rows are preserved, including duplicates."""
    return documents.withColumn(
        "fingerprint", (settings or OrderMinHash()).of(F.col("text"))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint entries: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per entry."""
    digits = F.transform(
        fingerprint,
        lambda entry: F.lpad(
            F.hex(entry.cast("long").bitwiseAND(_LOWER_32_MASK)), 8, "0"
        ),
    )
    return F.lower(F.array_join(digits, ""))


def _hash_with_occurrence_index(by_hash: Column) -> Column:
    """Rehash each k-mer in a sorted array, salted with the number of its earlier occurrences."""

    def tag_kmers(steps: Column) -> Column:
        def tag_kmer(kmer: Column, index: Column) -> Column:
            kmer_hash = kmer.bitwiseAND(_UPPER_32_MASK)
            is_repeat = F.get(by_hash, index - 1) >= kmer_hash
            occurrence = F.when(
                is_repeat, index - count_below(by_hash, steps, kmer_hash)
            ).otherwise(0)
            return _rehash_kmer(kmer, occurrence)

        return F.transform(by_hash, tag_kmer)

    return let(binary_search_steps(by_hash), tag_kmers)


def _rehash_kmer(kmer: Column, salt: Column) -> Column:
    """Rehash a k-mer's hash bits with ``salt``, preserving its position bits."""
    salted_hash = F.xxhash64(kmer.bitwiseAND(_UPPER_32_MASK), salt)
    return salted_hash.bitwiseAND(_UPPER_32_MASK).bitwiseOR(
        kmer.bitwiseAND(_LOWER_32_MASK)
    )


def _swap_hash_and_position(kmer: Column) -> Column:
    return F.shiftleft(kmer, 32).bitwiseOR(F.shiftrightunsigned(kmer, 32))
