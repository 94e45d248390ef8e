"""Test sparse suffix array deduplication against a brute-force comparison of all word windows."""

import pyarrow as pa
import pytest

from coldtrail.llm.suffix_dedup import (
    SuffixDedupConfig,
    find_duplicate_passages,
    minimisers,
    remove_duplicate_passages,
)
from coldtrail.llm.words import Words
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    results,
    words_of,
)


def brute_force_dedup(rows, config):
    """Yield each row with its shared word count, removed word count and remaining words."""
    occurrences = {}

    def iter_windows(doc_id, words):
        for pos in range(len(words) - config.min_words + 1):
            yield pos, tuple(words[pos : pos + config.min_words]), (
                doc_id is None,
                doc_id,
                pos * config.within_documents,
            )

    for doc_id, text in rows:
        for _, window, occurrence in iter_windows(doc_id, words_of(text)):
            occurrences.setdefault(window, set()).add(occurrence)
    for doc_id, text in rows:
        words, shared, removed = words_of(text), set(), set()
        for pos, window, occurrence in iter_windows(doc_id, words):
            if len(occurrences[window]) > 1:
                shared.update(range(pos, pos + config.min_words))
            if occurrence != min(occurrences[window]):
                removed.update(range(pos, pos + config.min_words))
        yield (doc_id, text), (
            len(shared),
            len(removed),
            [w for pos, w in enumerate(words) if pos not in removed],
        )


def assert_matches_brute_force(docs, rows, config):
    expected = dict(brute_force_dedup(rows, config))
    assert any(removed for _, removed, _ in expected.values())
    for row in results(docs, find_duplicate_passages(docs, config), "repeats"):
        actual = row.repeats
        assert (
            actual.shared_words,
            actual.removed_words,
            words_of(actual.text),
        ) == expected[row.doc_id, row.text]
        assert (
            sum(len(words_of(row.text[start:end])) for start, end in actual.removed)
            == actual.removed_words
        )
        assert actual.removed_words or actual.text == row.text


@pytest.mark.parametrize(
    "rule",
    [
        SuffixDedupConfig(min_words=11, anchor_words=3, block_rows=7),
        SuffixDedupConfig(min_words=12, anchor_words=1, within_documents=True),
        SuffixDedupConfig(
            min_words=10, anchor_words=10, within_documents=True, block_rows=2
        ),
    ],
)
def test_matches_brute_force_on_highly_repetitive_texts(documents, rng, rule):
    rows = [
        (doc_id, " ".join(rng.choices(["a", "a!"], k=rng.randrange(70))))
        for doc_id in rng.sample(range(99), 30)
    ]
    rows += [
        (100, "a " * 40),
        (101, "a a! " * 20),
        (102, "b" + " a" * 30),
        (103, "a! a a " * 20),
        rows[0],
    ]
    assert_matches_brute_force(documents(rows), rows, rule)


def test_removes_duplicate_passages_of_at_least_fifty_words(documents, rng):
    passages = {size: generate_text(rng, size, "cc") for size in (49, 50, 51, 120)}
    rows = [
        (
            doc_id,
            f"{generate_text(rng, rng.randrange(30))}\n{passages[size]}  {generate_text(rng, rng.randrange(30))}",
        )
        for doc_id, size in enumerate([49, 50, 51] * 2 + [120] * 100)
    ]
    rows += [
        *make_edge_case_rows(),
        (9006, passages[120].replace(" ", "\t")),
        (None, passages[51]),
    ]
    assert_matches_brute_force(documents(rows), rows, SuffixDedupConfig(block_rows=40))


def test_removal_preserves_remaining_text_and_drops_emptied_rows(documents):
    rows = [
        (1, "a b c"),
        (2, " é\n a b\tc  y\n"),
        (3, "x \n a b c\n"),
        (4, " a b c "),
        (5, None),
        (6, ""),
    ]
    docs = documents(rows)
    deduplicated_df = remove_duplicate_passages(
        docs, SuffixDedupConfig(min_words=3, anchor_words=2)
    )
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a b c"), (2, " é\n y\n"), (3, "x"), (5, None), (6, "")],
    )


def test_minimisers_select_small_fraction_of_suffixes(rng):
    anchors = minimisers(
        Words.split(pa.array([generate_text(rng, 20_000)])), SuffixDedupConfig()
    )
    assert len(anchors["position"]) < 20_000 / 18
    assert (anchors["most_back"] - anchors["least_back"] + 1).sum() == 20_000 - 49
    assert (
        len(
            minimisers(
                Words.split(pa.array(["to and fro " * 5000])), SuffixDedupConfig()
            )["position"]
        )
        < 5
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_input_shorter_than_one_window_is_unchanged(frame, rows):
    assert_rows(remove_duplicate_passages(frame(DOCS_SCHEMA, rows)), rows)
