"""Test spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

from collections import Counter
from dataclasses import replace
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from coldtrail.llm.spelling_variants import VariantConfig, group_variants, extract_words
from coldtrail.llm.variable_grams import GramDictionary
from tests.compare import assert_rows
from tests.llm.corpus import generate_text

SPELLING_SCHEMA = "spelling STRING"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def build_variant_rows(
    counts: dict[str, int], pairs, form_ratio: float = 2
) -> list[tuple]:
    neighbours = {word: [] for word in counts}
    for left, right in pairs:
        neighbours[left].append(right)
        neighbours[right].append(left)
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= form_ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def brute_force_variants(words: list, config: VariantConfig) -> list[tuple]:
    counts = {
        w: n
        for w, n in Counter(words).items()
        if n >= config.min_count and len(w or "") >= config.min_length
    }
    return build_variant_rows(
        counts,
        (pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair)),
        config.form_ratio,
    )


def count_substrings(words, max_length: int) -> Counter:
    padded = [f"^{word}$" for word in words]
    return Counter(
        w[i : i + n]
        for w in padded
        for n in range(2, max_length + 1)
        for i in range(len(w) - n + 1)
    )


@pytest.mark.parametrize(
    "rule",
    [
        VariantConfig(),
        VariantConfig(min_length=1, min_count=1, min_gram_count=2, list_rows=5),
        VariantConfig(
            min_length=2, min_count=2, form_ratio=1.1, min_gram_count=1, max_grams=150
        ),
    ],
)
def test_variant_groups_match_brute_force(rng, documents, rule):
    spellings = generate_text(rng, 500).split()
    spellings += [
        "".join(rng.choices("ab^$é\U0001f642\n", k=rng.randint(1, 6)))
        for _ in range(500)
    ]
    spellings += [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("xy", repeat=size)
    ]
    words = [word for word in spellings for _ in range(int(2 ** rng.uniform(0, 5)))]
    variants_df = group_variants(
        documents(zip(words), SPELLING_SCHEMA), rule, word_col="spelling"
    )
    assert variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_rows(variants_df, brute_force_variants(words, rule))


def test_gram_dictionary_matches_frequent_substrings(rng, frame):
    words = sorted(set(generate_text(rng, 800, "cc").split()))
    counts = {gram: n for gram, n in count_substrings(words, 5).items() if n >= 20}
    dictionary = GramDictionary.fit(
        frame("word STRING", zip(words)), longest=5, min_count=20, max_grams=10_000
    )
    grams = dictionary.decompose(
        pa.array(words), np.array([len(word) for word in words])
    )
    assert len(set(grams.sizes)) > 2
    for word_index, word in enumerate(words):
        padded, sizes = f"^{word}$", range(2, len(word) // 2 + 2)
        spans = [
            (i, n)
            for n in sizes
            for i in range(len(padded) - n + 1)
            if n == 2 or padded[i : i + n] in counts
        ]
        maximal_spans = {
            (i, n)
            for i, n in spans
            if (i, n + 1) not in spans and (i - 1, n + 1) not in spans
        }
        assert (
            set(
                zip(
                    grams.places[grams.owners == word_index],
                    grams.sizes[grams.owners == word_index],
                )
            )
            == maximal_spans
        )


@pytest.mark.parametrize("min_count", [1, 3, 12, 1000])
def test_grams_lost_to_single_edit_stay_within_bound(rng, min_count):
    words = ["".join(rng.choices("abc", k=rng.randint(2, 14))) for _ in range(120)]
    counts = {
        gram: n for gram, n in count_substrings(words, 6).items() if n >= min_count
    }
    dictionary = GramDictionary(
        pa.array(counts, pa.string()), np.array(list(counts.values()))
    )
    for word in words:
        edits = product(range(len(word) + 1), ["", *"abcd"], (0, 1))
        variants = list(
            {
                word[:i] + inserted + word[i + n_deleted :]
                for i, inserted, n_deleted in edits
            }
        )
        bands = np.array([min(len(word), len(variant)) for variant in variants])
        before, after = (
            dictionary.decompose(pa.array(batch), bands)
            for batch in ([word] * len(variants), variants)
        )
        lost_grams = Counter(zip(before.owners, before.hashes)) - Counter(
            zip(after.owners, after.hashes)
        )
        assert all(
            n <= before.affected[index]
            for index, n in Counter(index for index, _ in lost_grams.elements()).items()
        )
        assert all(before.affected < before.per_word)


def test_resolves_roots_transitively_and_breaks_ties_lexicographically(documents):
    chain = ["z" * (5 + step) for step in range(11) for _ in range(2**step)]
    variants_df = group_variants(
        documents(zip(chain + ["tiexa"] + ["tieéa", "tieZa"] * 2), "word STRING"),
        VariantConfig(5, 1),
    )
    assert set(variants_df.selectExpr("left(word, 4)", "root").collect()) == {
        ("zzzz", "z" * 15),
        ("tiex", "tieZa"),
        ("tieZ", "tieZa"),
        ("tieé", "tieéa"),
    }


def test_handles_null_empty_and_very_long_words_and_empty_input(rng, documents):
    long_word = generate_text(rng, 40_000).replace(" ", "")
    config = replace(VariantConfig(), min_length=1, min_count=1)
    words = [
        None,
        "",
        "a",
        long_word,
        long_word,
        long_word[:-1],
        long_word[:90_000] + "ß" + long_word[90_000:],
        long_word[:-2] + long_word[:-3:-1],
    ]
    assert_rows(
        group_variants(
            documents(zip(words), SPELLING_SCHEMA), config, word_col="spelling"
        ),
        brute_force_variants(words, config),
    )
    assert group_variants(documents([], SPELLING_SCHEMA), word_col="spelling").isEmpty()


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(documents):
    words_df = extract_words(
        documents([(1, "Don't ÉCOLE×2, ŒUF"), (2, None), (3, ""), (None, "a1A")])
    )
    assert_rows(
        words_df,
        [(1, "don"), (1, "t"), (1, "École×"), (1, "uf"), (None, "a"), (None, "a")],
    )
