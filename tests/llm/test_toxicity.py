from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.ordinal import (
    TrainingExamples,
    exceedance_probabilities,
    fit_ordinal,
    loss_gradient,
)
from tillstream.llm.toxicity import fit_severity_model, grade_severity
from tillstream.session import create_literal_df

# Synthetic toxic words by severity grade (0 is clean). The grades are intentionally non-contiguous.
TOXIC_WORDS_BY_GRADE = {
    0: [""],
    1: ["zorbish", "quazzle"],
    2: ["vrexxon", "snurtle"],
    5: ["wyrztag", "yuxxar"],
}
LABEL_SCHEMA = "doc_id long, grade int"


def graded_text(seed: int) -> tuple[int, str]:
    rng = random.Random(seed)
    grade = rng.choice([0, 0, *TOXIC_WORDS_BY_GRADE])
    return (
        grade,
        f"{random_text(seed, 15)} {rng.choice(TOXIC_WORDS_BY_GRADE[grade]).title()}! {random_text(-seed, 15)}",
    )


@pytest.fixture(scope="module")
def model(spark):
    grades, texts = zip(*map(graded_text, range(900)), strict=True)
    labels = [*enumerate(grades), (0, grades[0]), (1, None), (None, 5), (10_000, 5)]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "grade")
    return fit_severity_model(docs_df, create_literal_df(spark, labels, LABEL_SCHEMA))


def simulate_examples(
    weights: np.ndarray, thresholds: np.ndarray, rows: int
) -> tuple[TrainingExamples, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.random((rows, len(weights))) < 0.3
    levels = (
        rng.random((rows, 1)) < exceedance_probabilities(features @ weights, thresholds)
    ).sum(axis=1)
    return (
        TrainingExamples(levels, rng.integers(1, 3, rows), *np.nonzero(features)),
        features,
    )


def test_loss_gradient_matches_finite_differences():
    parameters = np.array([0.5, 2.0, 0.1, -0.5, 1.0, 2.5])
    examples, features = simulate_examples(parameters[:3], parameters[3:], 200)

    def loss(theta: np.ndarray) -> float:
        probabilities = -np.diff(
            exceedance_probabilities(features @ theta[:3], theta[3:]),
            prepend=1,
            append=0,
        )
        return -examples.copies @ np.log(probabilities[np.arange(200), examples.levels])

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert np.concatenate(
        loss_gradient(examples, parameters[:3], parameters[3:])
    ) == pytest.approx(numerical_gradient, abs=1e-4)


def test_fit_recovers_known_weights_and_thresholds():
    weights = np.array([0.0, 0.7, 1.5, 3.0])
    thresholds = np.array([0.5, 2.0, 3.5])
    fitted = fit_ordinal(
        simulate_examples(weights, thresholds, 20_000)[0], len(weights), penalty=0.5
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.12)


def test_predicts_grades_for_held_out_texts(spark, model):
    grades, texts = zip(*map(graded_text, range(1000, 1300)), strict=True)
    predictions = collect_by_id(grade_severity(make_documents(spark, texts), model))
    assert (
        list(model.grades) == list(TOXIC_WORDS_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["grade"] == grade
                for doc_id, grade in enumerate(grades)
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                abs(predictions[doc_id]["expected_severity"] - grade)
                for doc_id, grade in enumerate(grades)
            ]
        )
        < 0.2
    )
    assert all(row["toxic"] == (row["grade"] > 0) for row in predictions.values())


def test_detects_toxic_word_when_inflected_or_at_end_of_long_text(spark, model):
    padding = " ".join([random_text(7, 50, "qrstu")] * 20_000)
    predictions = collect_by_id(
        grade_severity(
            make_documents(spark, ["you WYRZTAGS", f"{padding} wyrztag", padding]),
            model,
        )
    )
    assert [predictions[doc_id]["toxic"] for doc_id in range(3)] == [True, True, False]


def test_grade_depends_on_distinct_word_count_per_stem(spark):
    texts = [
        f"{random_text(doc_id, 15)} zorb{doc_id}a zorb{doc_id}{'ab'[doc_id % 2]}"
        for doc_id in range(220)
    ]
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )
    docs_df = make_documents(spark, texts)
    predictions = collect_by_id(
        grade_severity(docs_df, fit_severity_model(docs_df, labels_df))
    )
    assert [predictions[doc_id]["grade"] for doc_id in range(200, 220)] == [0, 1] * 10


def test_edge_case_texts_are_non_toxic_and_extra_columns_are_preserved(spark, model):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS), "toxic")
    predictions = grade_severity(docs_df.union(docs_df), model).collect()
    assert [(row.toxic, row.grade, row["odd.name"]) for row in predictions] == [
        (False, 0, "mine")
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert grade_severity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(0, 0), (3, 0)], 0), ([(0, 2), (3, 2)], 2)]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    predictions_df = grade_severity(
        docs_df,
        fit_severity_model(docs_df, create_literal_df(spark, labels, LABEL_SCHEMA)),
    )
    assert {
        (row.grade, row.expected_severity, row.toxic)
        for row in predictions_df.collect()
    } == {(grade, grade, False)}


def test_model_respects_term_limit_and_is_independent_of_partitioning(spark):
    grades, texts = zip(*map(graded_text, range(300)), strict=True)
    labels_df = create_literal_df(spark, list(enumerate(grades)), LABEL_SCHEMA)
    model_a, model_b = (
        fit_severity_model(
            make_documents(spark, texts, partitions), labels_df, 100, most_terms=7
        )
        for partitions in (1, 5)
    )
    assert (
        0 < len(model_a.terms) <= 7
        and model_a.terms == model_b.terms
        and list(model_a.weights) == list(model_b.weights)
    )
