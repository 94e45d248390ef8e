"""Test forward-backward against brute-force enumeration, and language identification on synthetic languages."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from coldtrail.llm.language_id import (
    HASHED_FEATURES,
    fit_language_model,
    forward_backward,
)
from coldtrail.llm.words import SubwordHasher
from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    make_edge_case_rows,
    generate_text,
    results,
)

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang STRING"


@pytest.mark.parametrize("block_words", [1, 2, 3, 1024])
def test_forward_backward_matches_brute_force(block_words):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = 3 * rng.standard_normal((11, 3))
    transitions = rng.standard_normal((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for start, end in itertools.pairwise(offsets):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        weights = [
            np.exp(
                scores[range(start, end), p].sum() + transitions[p[:-1], p[1:]].sum()
            )
            for p in paths
        ]
        log_partition += np.log(sum(weights))
        for path, probability in zip(paths, weights / sum(weights)):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, offsets, block_words)
    assert all(map(np.allclose, actual, (marginals, transition_counts, log_partition)))


def test_block_size_does_not_affect_long_sequences_with_extreme_scores():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 5000, 5001, 7049, 7049, 8000])
    scores = rng.standard_normal((8000, 4)) * rng.choice([0.1, 900], (8000, 1))
    transitions = 20 * np.eye(4)
    single_block, multi_block = (
        forward_backward(scores, transitions, offsets, size) for size in (8000, 1024)
    )
    assert all(map(np.allclose, multi_block, single_block))


def score_word(model, word):
    """Return the sum of a word's feature weights for each language."""
    hasher = SubwordHasher(pa.array([word]))
    features = [
        hasher.wholes(),
        hasher.ngrams(3),
        *map(hasher.prefixes, range(1, 5)),
        *map(hasher.suffixes, range(1, 5)),
    ]
    feature_indices = [
        int(hash_value) % HASHED_FEATURES
        for _, hashes in features
        for hash_value in hashes
    ]
    in_lexicon = model.lexicons.listed[
        model.lexicons.words == hasher.hashes().view(np.int64)
    ].any(0)
    return model.weights[
        [*feature_indices, *(HASHED_FEATURES + np.flatnonzero(in_lexicon))]
    ].sum(0, dtype=float)


def test_short_text_scores_match_brute_force_marginals(frame, rng):
    train_rows = [
        (doc_id, generate_text(rng, 8, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 5)
    ]
    model = fit_language_model(frame(LABELLED_DOCS_SCHEMA, train_rows), penalty=20)
    texts = [
        " ".join(
            generate_text(rng, 1, rng.choice([*SYLLABLES])) for _ in range(1 + n % 5)
        )
        for n in range(30)
    ]
    for row in model.label(frame(DOCS_SCHEMA, enumerate(texts))).collect():
        scores = np.array([score_word(model, word) for word in row.text.split()])
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        weights = np.exp(
            scores[range(len(scores)), paths].sum(1)
            + model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        mean_marginals = [
            np.average((paths == label).mean(1), weights=weights) for label in range(3)
        ]
        assert row.language[:2] == (
            model.languages[np.argmax(mean_marginals)],
            pytest.approx(max(mean_marginals), abs=1e-5),
        )


def test_detects_language_and_code_switching_in_unseen_texts(frame, documents, rng):
    train_rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]
    train_rows += [
        (500, None, "aa"),
        (501, "?", "zz"),
        (502, generate_text(rng, 50, "bb"), None),
        (None, "ka", "aa"),
    ]
    model = fit_language_model(
        documents(train_rows + train_rows[:3], LABELLED_DOCS_SCHEMA)
    )
    assert model.languages == ["aa", "bb", "cc"] and model.lexicons.listed.any(0).all()
    assert (model.transitions.argmax(1) == range(3)).all()

    expected = {doc_id: lang for doc_id, lang in enumerate([*SYLLABLES] * 20)}
    mixed_text = f"{generate_text(rng, 10, 'bb')} 42 - {generate_text(rng, 25, 'cc').upper()}, {generate_text(rng, 5, 'aa')}!"
    docs = documents(
        [(doc_id, generate_text(rng, 6, lang)) for doc_id, lang in expected.items()]
        + [(100, mixed_text)]
        + make_edge_case_rows()
    )
    predictions = {
        row.doc_id: row.language for row in results(docs, model.label(docs), "language")
    }
    assert {doc_id: predictions[doc_id].lang for doc_id in expected} == expected
    assert [segment[:3] for segment in predictions[100].segments] == [
        ("bb", 0, 9),
        ("cc", 12, 36),
        ("aa", 37, 41),
    ]
    assert (predictions[100].lang, predictions[100].score) == (
        "cc",
        pytest.approx(25 / 40, abs=0.02),
    )
    assert all(
        tuple(predictions[doc_id]) == ("und", 0.0, [])
        for doc_id in (9000, 9001, 9002, 9003)
    )
    assert [segment[:3] for segment in predictions[9004].segments] == [
        ("aa", 0, 29_999)
    ]
    assert all(0 <= language.score <= 1 for language in predictions.values())
    assert model.label(frame(DOCS_SCHEMA, [(1, None)])).first().language.lang == "und"


def test_training_uses_last_character_of_long_text(frame, rng):
    text = f"{generate_text(rng, 3000)} {'ka' * 60}"
    other_row = (2, generate_text(rng, 50, "bb"), "bb")
    models = [
        fit_language_model(
            frame(LABELLED_DOCS_SCHEMA, [(1, text + suffix, "aa"), other_row]),
            max_words=100,
        )
        for suffix in "xy"
    ]
    assert not np.array_equal(*(model.weights != 0 for model in models))


def test_empty_training_set_predicts_undetermined(frame):
    model = fit_language_model(frame(LABELLED_DOCS_SCHEMA, []))
    assert model.label(frame(DOCS_SCHEMA, [])).isEmpty()
    assert model.label(frame(DOCS_SCHEMA, [(1, "some words")])).first().language[
        :2
    ] == ("und", 0.0)
