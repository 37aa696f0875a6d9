from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.language import identify_language, fit_language_profiles
from tillstream.session import create_literal_df

# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "aeinrst", "bb": "aouklmt", "cc": "äöüчшщa"}
LABELLED = [
    (language, random_text(seed, 80, alphabet))
    for language, alphabet in ALPHABETS.items()
    for seed in range(5)
]
TEST_PROFILE_SIZE = 60


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "zzz zzz"), ("aa", None), ("dd", "123 !!!")]
    return fit_language_profiles(
        create_literal_df(
            spark, LABELLED + invalid_rows, "lang string, text string"
        ).repartition(3),
        TEST_PROFILE_SIZE,
    )


def rank_ngrams(text: str) -> list[str]:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[pos : pos + n]
        for word in padded_words
        for n in (1, 2, 3)
        for pos in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :TEST_PROFILE_SIZE
    ]


def out_of_place_distance(text: str, language: str) -> float:
    lang_profile = rank_ngrams(
        " ".join(sample for label, sample in LABELLED if label == language)
    )
    doc_profile = rank_ngrams(text)
    distance = sum(
        (
            abs(lang_profile.index(ngram) - rank)
            if ngram in lang_profile
            else TEST_PROFILE_SIZE
        )
        for rank, ngram in enumerate(doc_profile)
    )
    return distance / (len(doc_profile) * TEST_PROFILE_SIZE)


def test_distances_match_reference(spark, profiles):
    texts = [
        random_text(seed, 3 * seed, alphabet).title() + "."
        for seed in range(6, 12)
        for alphabet in ALPHABETS.values()
    ]
    results = collect_by_id(identify_language(make_documents(spark, texts), profiles))
    for doc_id, text in enumerate(texts):
        (best, language), (second_best, _), _ = sorted(
            (out_of_place_distance(text, language), language) for language in ALPHABETS
        )
        assert results[doc_id]["lang_pred"] == language == list(ALPHABETS)[doc_id % 3]
        assert (results[doc_id]["fit"], results[doc_id]["score"]) == pytest.approx(
            (1 - best, 1 - best / second_best)
        )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    results = collect_by_id(
        identify_language(make_documents(spark, EDGE_CASE_TEXTS), profiles)
    )
    assert set(profiles.grams) == set(ALPHABETS)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (results[doc_id]["lang_pred"] == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= results[doc_id]["score"] <= 1 and 0 <= results[doc_id]["fit"] <= 1


def test_long_text_is_not_truncated(spark, profiles):
    text = (
        random_text(1, 20_000, ALPHABETS["aa"])
        + " "
        + random_text(2, 200_000, ALPHABETS["bb"])
    )
    assert (
        identify_language(make_documents(spark, [text]), profiles).first().lang_pred
        == "bb"
    )


def test_tie_returns_first_language_with_zero_confidence(spark):
    identical_profiles = fit_language_profiles(
        create_literal_df(
            spark, [("y", "same text"), ("x", "same text")], "lang string, text string"
        )
    )
    assert identify_language(
        make_documents(spark, ["same text"]), identical_profiles
    ).first()[2:] == ("x", 0.0, 1.0)


def test_preserves_rows_and_other_columns(spark, profiles):
    input_df = with_conflicting_columns(
        create_literal_df(spark, [(1, "rest")] * 2, "doc_id long, text string"), "score"
    )
    scored_df = identify_language(input_df, profiles)
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )
    results = [
        (row.lang_pred, row["odd.name"], type(row.score)) for row in scored_df.collect()
    ]
    assert results == [("aa", "mine", float)] * 2


def test_handles_empty_inputs(spark, profiles):
    empty_profiles = fit_language_profiles(
        create_literal_df(spark, [], "lang string, text string")
    )
    assert (
        identify_language(make_documents(spark, ["text"]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(make_documents(spark, []), profiles).collect() == []
