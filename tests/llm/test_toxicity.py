"""Test ordinal regression on models with known parameters and on texts with synthetic insults."""

from collections import Counter
from itertools import compress

import numpy as np
import pytest

from coldtrail.llm.arrays import Sparse
from coldtrail.llm.toxicity import fit_cumulative_link, fit_severity
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, generate_text, results

GRADES_SCHEMA = "doc_id BIGINT, grade INT"
STEMS = {0: [], 1: ["grumb"], 3: ["snarx"], 4: ["zorgh"]}


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -0.5, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.standard_normal((30_000, 3))
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=30_000))
    matrix = Sparse(
        *np.indices(features.shape).reshape(2, -1), features.ravel(), features.shape
    )
    fitted = fit_cumulative_link(matrix, ranks, np.ones(30_000), penalty=0.1)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.06)


def test_predicts_held_out_grades_regardless_of_text_length(frame, documents, rng):
    def make_text(grade, n_words):
        insults = [stem + generate_text(rng, 1, "cc") for stem in STEMS[grade] * 2]
        return " ".join([generate_text(rng, n_words), *insults]).title() + "!"

    grades = {doc_id: [0, 0, 1, 3, 4][doc_id % 5] for doc_id in range(400)}
    rows = [
        (doc_id, make_text(grade, rng.randint(5, 80)))
        for doc_id, grade in grades.items()
    ]
    docs = documents([*rows, (1000, make_text(4, 20_000)), *make_edge_case_rows()])
    labels = [*list(grades.items())[:300], (0, 0), (350, None), (None, 4), (9000, 0)]
    model = fit_severity(docs, frame(GRADES_SCHEMA, labels))
    assert (
        model.grades.tolist() == [0, 1, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )

    predictions = {
        row.doc_id: row.toxicity for row in results(docs, model.score(docs), "toxicity")
    }
    assert {doc_id: predictions[doc_id].grade for doc_id in grades} == grades
    assert (predictions[1000].grade, predictions[9004].grade) == (4, 0) and predictions[
        9000
    ] == predictions[9001] == predictions[9002]
    for severity, _, probability, grade_probs in predictions.values():
        assert min(grade_probs) >= 0 and sum(grade_probs) == pytest.approx(1)
        assert (severity, probability) == pytest.approx(
            (np.dot(grade_probs, [0, 1, 3, 4]), 1 - grade_probs[0])
        )


def extract_reference_features(word):
    return [word, *(word[:length] + "*" for length in range(3, min(len(word), 7) + 1))]


def brute_force_grade_probabilities(texts, grades):
    """Return the feature count and each text's three grade probabilities, using string counts and coordinate search."""
    doc_features = [
        Counter(
            feature
            for word in set(text.split())
            for feature in extract_reference_features(word)
        )
        for text in texts
    ]
    total_counts = sum(doc_features, Counter())
    toxic_counts = sum(compress(doc_features, grades), Counter())
    toxic_rate = toxic_counts.total() / total_counts.total()

    def passes_g_test(feature):
        n_toxic = toxic_counts[feature]
        n = total_counts[feature]
        cells = [(n_toxic, n * toxic_rate), (n - n_toxic, n * (1 - toxic_rate))]
        return (
            n_toxic > n * toxic_rate
            and 2
            * sum(
                observed * np.log(observed / expected)
                for observed, expected in cells
                if observed
            )
            >= 15
        )

    selected_features = list(filter(passes_g_test, total_counts))
    counts = [
        Counter(
            feature
            for word in text.split()
            for feature in extract_reference_features(word)
        )
        for text in texts
    ]
    matrix = np.log1p(
        [
            [doc_counts[feature] for feature in selected_features]
            for doc_counts in counts
        ]
    )

    def predict_proba(params):
        return np.diff(
            1 / (1 + np.exp((matrix @ params[2:])[:, None] - np.sort(params[:2]))),
            prepend=0,
            append=1,
        )

    def loss(params):
        return (
            np.hypot(params[2:], 0.01).sum()
            - np.log(
                predict_proba(params)[np.arange(len(texts)), grades] + 1e-300
            ).sum()
        )

    params = np.array([0.0, 1.0] + [0.0] * len(selected_features))
    for step in 0.5 ** np.arange(12):
        deltas = step * np.vstack([np.eye(len(params)), -np.eye(len(params))])
        while loss(best := min(params + deltas, key=loss)) < loss(params):
            params = best
    return len(selected_features), predict_proba(params)


def test_model_matches_brute_force_fit(frame, rng):
    grades = [doc_id % 4 % 3 for doc_id in range(160)]
    insults = [
        ["zo"] * rng.randint(0, 2 * grade) + ["grx"] * rng.randint(0, grade)
        for grade in grades
    ]
    texts = [" ".join([generate_text(rng, 6), *doc_insults]) for doc_insults in insults]
    docs = frame(DOCS_SCHEMA, enumerate(texts))
    model, (n_features, expected) = fit_severity(
        docs, frame(GRADES_SCHEMA, enumerate(grades))
    ), brute_force_grade_probabilities(texts, grades)
    assert len(model.features) == n_features > 0
    actual = [
        row.toxicity.grade_probabilities
        for row in model.score(docs).orderBy("doc_id").collect()
    ]
    assert np.array(actual) == pytest.approx(expected, abs=5e-3)


def test_identical_texts_predict_weighted_grade_distribution(frame):
    docs = frame(DOCS_SCHEMA, [(doc_id, "same words") for doc_id in range(4)])
    labels = frame(
        f"{GRADES_SCHEMA}, stands_for DOUBLE",
        [(0, 0, 6.0), (1, 0, None), (2, 1, 2.0), (3, 2, 1.0)],
    )
    prediction = (
        fit_severity(docs, labels, weight_col="stands_for").score(docs).first().toxicity
    )
    assert [prediction.severity, *prediction[-1]] == pytest.approx(
        [0.4, 0.7, 0.2, 0.1], abs=2e-3
    )


@pytest.mark.parametrize("labels, grade", [([], 0), ([(1, 2)], 2)])
def test_fewer_than_two_grades_gives_constant_prediction(frame, labels, grade):
    docs = frame(DOCS_SCHEMA, [(1, "words"), (2, None)])
    model = fit_severity(docs, frame(GRADES_SCHEMA, labels))
    assert [tuple(row.toxicity) for row in model.score(docs).collect()] == [
        (grade, grade, 0.0, [1.0])
    ] * 2
    assert model.score(frame(DOCS_SCHEMA, [])).isEmpty()
