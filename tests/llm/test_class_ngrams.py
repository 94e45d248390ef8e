"""Test the class n-gram model against a per-token reference, and exchange clustering against full recomputation."""

import math
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from coldtrail.llm.class_ngrams import DISCOUNT, ClassNgramModel, witten_bell
from coldtrail.llm.word_classes import log_likelihood, move_gains
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    results,
    words_of,
)

END = "\n"


def build_reference_scorer(train_texts, word_to_class, n_classes, order):
    def tokenize(text):
        return [*words_of(text, lower=True), END]

    def get_class_ngrams(text):
        classes = [0] * (order - 1) + [word_to_class[token] for token in tokenize(text)]
        return [tuple(classes[i : i + order]) for i in range(len(classes) - order + 1)]

    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    transition_counts = {}
    for ngram in (ngram for text in train_texts for ngram in get_class_ngrams(text)):
        for start in range(order):
            transition_counts.setdefault(ngram[start:-1], Counter())[ngram[-1]] += 1
    class_sizes = Counter(word_to_class[word] for word in token_counts)
    n_tokens = token_counts.total()

    def transition_prob(history, next_class):
        backoff_prob = (
            transition_prob(history[1:], next_class) if history else 1 / n_classes
        )
        counts = transition_counts.get(history)
        return (
            (counts[next_class] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    def emission_prob(token):
        class_id = word_to_class[token]
        if token == END or not class_sizes[class_id]:
            return 1
        return (
            token_counts[token] - DISCOUNT
            if token in token_counts
            else DISCOUNT * class_sizes[class_id]
        ) / transition_counts[()][class_id]

    def get_byte_bigrams(word):
        return pairwise([None, *word.encode(), None])

    bigram_counts = Counter(
        pair for word in token_counts if word != END for pair in get_byte_bigrams(word)
    )
    first_byte_counts = Counter(first for first, _ in bigram_counts.elements())

    def spelling_log_prob(word):
        return sum(
            math.log10((bigram_counts[pair] + 1) / (first_byte_counts[pair[0]] + 257))
            for pair in get_byte_bigrams(word)
        )

    def score(text):
        tokens = tokenize(text)
        log_prob = sum(
            math.log10(transition_prob(g[:-1], g[-1]) * emission_prob(t))
            for g, t in zip(get_class_ngrams(text), tokens)
        )
        unigram_log_prob = sum(
            math.log10((token_counts[token] + 1) / (n_tokens + len(token_counts) + 1))
            for token in tokens
        )
        total_log_prob = log_prob + sum(
            float(np.float32(spelling_log_prob(token)))
            for token in tokens[:-1]
            if token not in token_counts
        )
        return (
            len(tokens),
            sum(token in token_counts for token in tokens),
            log_prob,
            10 ** (-total_log_prob / len(tokens)),
            unigram_log_prob,
        )

    return score


def test_scores_match_reference_model(frame, documents, rng):
    train_rows = [
        (i, generate_text(rng, 80).title()) for i in range(40)
    ] + make_edge_case_rows(3000)
    rows = train_rows + [
        (100 + i, generate_text(rng, 30, "cc") + " " + generate_text(rng, 30))
        for i in range(10)
    ]
    params = {"n_classes": 5, "rounds": 1, "min_count": 25, "broadcast_words": 60}
    model = ClassNgramModel.fit(frame(DOCS_SCHEMA, train_rows), **params)
    words = sorted({word for _, text in rows for word in words_of(text, lower=True)})
    word_to_class = dict(
        zip(
            words,
            model.unit_classes[model.frequent.look_up(pa.array(words))[1]].tolist(),
        )
    ) | {END: 0}
    reference_scorer = build_reference_scorer(
        [text for _, text in train_rows], word_to_class, 5, 3
    )
    docs_df = documents(rows)
    for row in results(docs_df, model.score(docs_df), "likelihood"):
        assert tuple(row.likelihood) == pytest.approx(
            reference_scorer(row.text), rel=1e-9
        )


def test_random_letters_have_higher_perplexity_than_held_out_text(frame, rng):
    model = ClassNgramModel.fit(
        frame(DOCS_SCHEMA, [(i, generate_text(rng, 200)) for i in range(30)]), rounds=1
    )
    noise = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(50))
        for _ in range(20)
    ]
    scored = model.score(
        frame(
            DOCS_SCHEMA,
            [(0, generate_text(rng, 50)) for _ in range(50)]
            + [(1, text) for text in noise],
        )
    ).collect()
    held_out_ppl, noise_ppl = (
        [row.likelihood.perplexity for row in scored if row.doc_id == label]
        for label in (0, 1)
    )
    assert min(noise_ppl) > 1000 * max(held_out_ppl)


def test_exchange_clustering_learns_parts_of_speech_and_word_order(frame, rng):
    words_by_pos = [[f"{pos}{i}" for i in range(6)] for pos in ("det", "noun", "verb")]

    def generate_sentences(pos_order):
        return " ".join(
            rng.choice(words_by_pos[pos]) for _ in range(20) for pos in pos_order
        )

    train_df = frame(
        DOCS_SCHEMA, [(i, generate_sentences([0, 1, 2])) for i in range(30)]
    )
    model = ClassNgramModel.fit(train_df, order=2, n_classes=6, rounds=4)
    word_to_class = {row.word: row["class"] for row in model.word_classes().collect()}
    classes_by_pos = [{word_to_class[word] for word in words} for words in words_by_pos]
    assert sum(map(len, classes_by_pos)) == len(set().union(*classes_by_pos))
    scored_df = model.score(
        frame(
            DOCS_SCHEMA,
            [(1, generate_sentences([0, 1, 2])), (2, generate_sentences([2, 1, 0]))],
        )
    ).orderBy("doc_id")
    fluent_ppl, scrambled_ppl = (
        row.likelihood.perplexity for row in scored_df.collect()
    )
    assert fluent_ppl < 7 and scrambled_ppl > 100


def test_frequent_words_are_clustered_by_context_not_suffix(frame):
    # Too many words for 16-bit IDs. All share one suffix, so only context distinguishes the two parts of speech.
    def make_text(pos, start):
        return " ".join(
            f"before{pos} {pos}{i}ing after{pos}" for i in range(start, start + 500)
        )

    rows = [
        (start, make_text(pos, start))
        for pos in "nv"
        for start in range(0, 34_000, 500)
    ] * 10
    model = ClassNgramModel.fit(
        frame(DOCS_SCHEMA, rows), order=2, rounds=4, broadcast_words=1000
    )
    classes = (
        model.word_classes()
        .where("word LIKE '%ing'")
        .selectExpr("left(word, 1)", "class")
        .distinct()
        .collect()
    )
    noun_classes, verb_classes = (
        {class_id for prefix, class_id in classes if prefix == pos} for pos in "nv"
    )
    assert (
        model.frequent.clustered == 68_004
        and noun_classes
        and verb_classes
        and not noun_classes & verb_classes
    )


def test_classes_and_scores_do_not_depend_on_broadcast_limit(frame, documents, rng):
    train_rows = [(i, generate_text(rng, 80)) for i in range(40)] + make_edge_case_rows(
        3000
    )
    rows = train_rows + [
        (100 + i, generate_text(rng, 30, "cc") + " " + generate_text(rng, 30))
        for i in range(10)
    ]
    join_model, broadcast_model = (
        ClassNgramModel.fit(
            frame(DOCS_SCHEMA, train_rows), n_classes=5, rounds=2, broadcast_words=n
        )
        for n in (7, 10_000)
    )
    assert join_model.frequent.clustered > 100 and len(join_model.frequent.words) == 7
    assert sorted(join_model.word_classes().collect()) == sorted(
        broadcast_model.word_classes().collect()
    )
    words = sorted({word for _, text in rows for word in words_of(text, lower=True)})
    word_to_class = dict(
        zip(
            words,
            broadcast_model.unit_classes[
                broadcast_model.frequent.look_up(pa.array(words))[1]
            ].tolist(),
        )
    ) | {END: 0}
    reference_scorer = build_reference_scorer(
        [text for _, text in train_rows], word_to_class, 5, 3
    )
    docs_df = documents(rows)
    for row in results(docs_df, join_model.score(docs_df), "likelihood"):
        assert tuple(row.likelihood) == pytest.approx(
            reference_scorer(row.text), rel=1e-9
        )


def test_move_gains_match_recomputed_log_likelihood_change():
    rng = np.random.default_rng(3)
    bigrams = rng.integers(0, 9, (7, 7)).astype(float)
    classes = rng.integers(0, 3, 7)

    def count_class_bigrams(assignment):
        return np.eye(4)[assignment].T @ bigrams @ np.eye(4)[assignment]

    for word in range(7):
        others_one_hot = np.eye(4)[classes] * (np.arange(7) != word)[:, None]
        context = (
            bigrams[:, word] @ others_one_hot,
            bigrams[word] @ others_one_hot,
            bigrams[word, word],
        )
        candidates = (
            np.where(np.arange(7) == word, target, classes) for target in range(4)
        )
        expected = [
            log_likelihood(count_class_bigrams(candidate))
            - log_likelihood(count_class_bigrams(classes))
            for candidate in candidates
        ]
        assert move_gains(
            count_class_bigrams(classes), classes[word], *context
        ) == pytest.approx(expected, abs=1e-9)


def test_smoothed_transitions_are_positive_and_sum_to_one():
    counts = np.random.default_rng(0).integers(0, 2, (3, 3, 3)) * 5.0
    counts[1] = 0
    assert witten_bell(counts).min() > 0 and np.allclose(witten_bell(counts).sum(-1), 1)


def test_empty_training_set_gives_uniform_class_probabilities(frame):
    model = ClassNgramModel.fit(frame(DOCS_SCHEMA, []), n_classes=10, rounds=1)
    assert model.score(frame(DOCS_SCHEMA, [])).isEmpty()
    expected = 3, 0, -3, (10**3 * 257**4) ** (1 / 3), 0
    assert tuple(
        model.score(frame(DOCS_SCHEMA, [(1, "a b")])).first().likelihood
    ) == pytest.approx(expected)
