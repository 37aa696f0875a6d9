from __future__ import annotations

import random
import statistics
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tillstream.llm.fingerprints import (
    CHARACTERS,
    OrderMinHash,
    as_hex,
    fingerprint_documents,
    fingerprint_similarity,
)
from tillstream.session import create_literal_df


def xxhash64_upper_bits(*values: bytes) -> int:
    """Return the upper 32 bits of Spark's xxhash64, which starts from seed 42 and chains its arguments."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state >> 32


def reference_kmer_tuples(text: str, settings: OrderMinHash) -> list[list[int]]:
    """Return the smallest (k-mer, occurrence) hashes under each entry's ordering, arranged in text order."""
    words = text.encode().split()
    occurrences = Counter()
    kmer_hashes = []
    for start in range(max(len(words) - settings.k + 1, 1)):
        kmer = xxhash64_upper_bits(
            struct.pack("<i", settings.seed), *words[start : start + settings.k]
        )
        kmer_hashes.append(
            xxhash64_upper_bits(
                struct.pack("<Q", kmer << 32), struct.pack("<i", occurrences[kmer])
            )
        )
        occurrences[kmer] += 1
    rotations = settings.entries // settings.rings
    tuples = []
    origins = [(entry << 32) // rotations + 2**31 for entry in range(rotations)]
    for ring in range(settings.rings):
        rehashed = [
            xxhash64_upper_bits(struct.pack("<Q", h << 32), struct.pack("<i", ring))
            for h in kmer_hashes
        ]
        hashes = rehashed if ring else kmer_hashes
        min_hashes = (
            sorted(hashes, key=lambda h: (h - origin) % 2**32)[: settings.tuple_size]
            for origin in origins
        )
        tuples += [
            sorted(entry_hashes, key=hashes.index) for entry_hashes in min_hashes
        ]
    return tuples


def compute_similarities(
    spark, settings: OrderMinHash, text: str, *others: str
) -> list[float]:
    pairs_df = create_literal_df(
        spark, [(text, other) for other in others], "one string, other string"
    )
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(
                settings.of(F.col("one")), settings.of(F.col("other"))
            )
        ).collect()
    ]


@pytest.mark.parametrize(
    "settings",
    [
        OrderMinHash(),
        OrderMinHash(k=3, tuple_size=4, entries=10, seed=5, rings=1),
        OrderMinHash(entries=8, rings=8),
    ],
)
def test_fingerprints_match_reference(spark, settings):
    repetitive_text = " ".join(random.Random(0).choices("abc", k=500))
    texts = [
        *EDGE_CASE_TEXTS,
        repetitive_text,
        "a " * 300,
        *(random_text(size, size) for size in (2, 3, 4, 64, 65, 1000)),
    ]
    rows = [(text, reference_kmer_tuples(text or "", settings)) for text in texts]
    input_df = create_literal_df(
        spark, rows, "text string, tuples array<array<long>>"
    ).repartition(2)
    input_df = input_df.withColumn(
        "expected", F.transform("tuples", lambda kmers: F.hash(kmers))
    )
    for row in fingerprint_documents(input_df, settings).collect():
        assert row.fingerprint == row.expected


def test_similarity_decreases_with_edit_distance(spark):
    text = random_text(1, 3000)
    variants = [mutate_text(text, num_edits, 0) for num_edits in (0, 60, 300, 1200)]
    similarities = compute_similarities(
        spark, OrderMinHash(entries=256), text, *variants, random_text(2, 3000)
    )
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[-1] == 0
    )


def test_more_rings_reduce_similarity_variance_for_short_texts(spark):
    """Each pair shares 10 of its 30 words, so both min-hash words are shared with probability 10/30 * 9/29."""
    texts = [
        [
            f"{random_text(seed, 10)} {random_text(seed + offset, 10)}"
            for offset in (1000, 2000)
        ]
        for seed in range(200)
    ]
    pairs_df = create_literal_df(spark, texts, "one string, other string").repartition(
        2
    )
    std_devs = []
    for settings in (OrderMinHash(k=1, rings=rings) for rings in (1, 4, 64)):
        similarity_col = fingerprint_similarity(
            settings.of(F.col("one")), settings.of(F.col("other"))
        )
        similarities = [row[0] for row in pairs_df.select(similarity_col).collect()]
        assert statistics.mean(similarities) == pytest.approx(3 / 29, abs=0.015)
        std_devs.append(statistics.stdev(similarities))
    assert std_devs == sorted(std_devs, reverse=True)
    assert std_devs[-1] == pytest.approx((3 / 29 * 26 / 29 / 64) ** 0.5, rel=0.2)


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    lines = [random_text(seed, 100) for seed in range(30)]
    text = " ".join(lines)
    reversed_text = " ".join(reversed(lines))
    assert (
        compute_similarities(spark, OrderMinHash(tuple_size=1), text, reversed_text)[0]
        > 0.9
    )
    assert (
        max(
            compute_similarities(
                spark, OrderMinHash(), text, reversed_text, f"{text} {text} {text}"
            )
        )
        < 0.25
    )


def test_supports_character_kmers(spark):
    text = "".join(random.Random(0).choices("日本語の文字列😀", k=2000))
    (similarity,) = compute_similarities(
        spark, OrderMinHash(k=6, separator=CHARACTERS), text, text[:1000] + text[1010:]
    )
    assert 0.85 < similarity <= 1


def test_long_text_is_not_truncated(spark):
    prefix = random_text(1, 100_000)
    (similarity,) = compute_similarities(
        spark,
        OrderMinHash(),
        f"{prefix} {random_text(2, 100_000)}",
        f"{prefix} {'same ' * 100_000}",
    )
    assert 0 < similarity < 0.3


def test_preserves_rows_and_other_columns_without_shuffle_or_python_udf(spark):
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(
            make_documents(spark, [None, "", " \n", "a", "a"]), "fingerprint"
        )
    )
    results = collect_by_id(
        fingerprinted_df.select(
            "doc_id", "row", as_hex(F.col("fingerprint")).alias("hex")
        )
    )
    assert (
        results[0]["hex"]
        == results[1]["hex"]
        == results[2]["hex"]
        != results[3]["hex"]
        == results[4]["hex"]
    )
    assert {(len(row["hex"]), row["row"]) for row in results.values()} == {
        (512, "mine")
    }
    empty_df = fingerprint_documents(spark.range(0).selectExpr("string(id) AS text"))
    assert (
        empty_df.collect() == []
        and not uses_python_udf(empty_df)
        and "Exchange" not in get_physical_plan(empty_df)
    )
