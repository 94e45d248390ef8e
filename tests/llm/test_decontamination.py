"""Test decontamination on synthetic documents that contain verbatim and paraphrased benchmark items."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldtrail.llm import decontamination
from coldtrail.llm.decontamination import (
    ContaminationConfig,
    lcs_length,
    drop_contaminated,
    flag_contamination,
)
from coldtrail.llm.documents import select_keyed_texts
from coldtrail.llm.latent_space import randomized_svd
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, generate_text, results

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING, answer STRING"


def longest_common_subsequence(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for j, other in enumerate(second):
            row.append(
                prev_row[j] + 1 if word == other else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def hidden(rng, passage):
    return f"{generate_text(rng, rng.randrange(90))} {passage} {generate_text(rng, rng.randrange(90))}"


def perturb_text(rng, text, interval):
    return " ".join(
        generate_text(rng, 1, "cc") if i % interval == 1 else word
        for i, word in enumerate(text.split())
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    assert lcs_length(first, second) == longest_common_subsequence(first, second)


def test_flags_contaminated_documents_but_not_clean_ones(frame, documents, rng):
    items = [generate_text(rng, rng.randint(15, 60)) for _ in range(150)] + [
        generate_text(rng, 5, "bb"),
        generate_text(rng, 300),
    ]
    contaminated = {i: hidden(rng, item) for i, item in enumerate(items)}
    contaminated |= {
        1000 + i: hidden(rng, items[i].upper().replace(" ", "!, ")) for i in range(10)
    }
    contaminated |= {
        2000 + i: hidden(rng, perturb_text(rng, items[i], 4)) for i in range(100)
    }
    contaminated |= {
        3007: generate_text(rng, 20_000) + " " + items[7],
        3151: hidden(rng, " ".join(items[151].split()[100:170])),
    }
    contaminated |= {10_003 + 1000 * i: hidden(rng, items[3]) for i in range(200)}
    clean = [
        (5000 + i, generate_text(rng, 150)) for i in range(150)
    ] + make_edge_case_rows()
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        [*enumerate(items), (0, items[0]), (900, items[1]), (901, None), (902, "?!")],
    )
    docs_df = documents([*contaminated.items(), *clean])
    rows = results(
        docs_df,
        flag_contamination(docs_df, benchmark_df, ContaminationConfig(block_rows=120)),
        "contamination",
    )

    matches = {
        row.doc_id: row.contamination for row in rows if row.contamination.contaminated
    }
    assert set(matches) <= set(contaminated) and all(
        match.item_id == doc_id % 1000 for doc_id, match in matches.items()
    )
    assert {doc_id for doc_id in contaminated if doc_id // 1000 != 2} <= set(matches)
    assert sum(doc_id // 1000 == 2 for doc_id in matches) >= 95
    assert (matches[0].n_items, matches[1].n_items, matches[0].overlap) == (1, 2, 1.0)
    assert {tuple(row.contamination) for row in rows if row.doc_id not in matches} == {
        (False, 0, *[None] * 4)
    }


def test_flags_verbatim_13_gram_at_any_offset(frame, rng):
    items = [generate_text(rng, 100).split() for _ in range(88)]

    def make_text_with_excerpt(item_id, start, length):
        return hidden(
            rng, " ".join(["quote", *items[item_id][start : start + length], "unquote"])
        )

    contaminated = {i: make_text_with_excerpt(i, i, 13) for i in range(88)}
    contaminated |= {
        1000: make_text_with_excerpt(0, 0, 28),
        1001: make_text_with_excerpt(1, 0, 22).upper(),
        1002: ", ".join(items[2][40:53]),
    }
    clean = {2000 + i: make_text_with_excerpt(i, i, 12) for i in range(88)}
    benchmark_df = frame(
        BENCHMARK_SCHEMA, [(i, " ".join(item)) for i, item in enumerate(items)]
    )
    rows = flag_contamination(
        frame(DOCS_SCHEMA, list((contaminated | clean).items())), benchmark_df
    ).collect()
    matches = {
        row.doc_id: row.contamination.item_id
        for row in rows
        if row.contamination.contaminated
    }
    assert matches == {doc_id: doc_id % 1000 for doc_id in contaminated}
    assert all(row.contamination.cosine > 0 for row in rows if row.doc_id in matches)


def test_retrieval_returns_few_candidates_with_high_recall(frame, rng):
    items = [generate_text(rng, 40).split() for _ in range(1200)]
    texts = [
        f"{generate_text(rng, 15)} {perturb_text(rng, ' '.join(item), rng.randint(3, 5))}"
        for item in items[:100]
    ]
    texts += [generate_text(rng, 55) for _ in range(100)]
    docs_df = frame(DOCS_SCHEMA, enumerate(texts))
    benchmark_df = frame(BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    keyed_df = select_keyed_texts(docs_df, "doc_id", "text")
    candidates_df, queries_df = decontamination.retrieve_candidates(
        keyed_df, benchmark_df, ContaminationConfig()
    )
    retrieved = set(
        candidates_df.join(queries_df, "query").select("doc", "item_id").collect()
    )
    all_pairs = product(enumerate(map(str.split, texts)), enumerate(items))
    expected = {
        (doc_id, item_id)
        for (doc_id, words), (item_id, item) in all_pairs
        if lcs_length(item, words) >= 24
    }
    assert len(retrieved & expected) >= 0.95 * len(expected) > 90 and len(
        retrieved
    ) < 0.002 * len(texts) * len(items)


def test_drops_loose_paraphrase_only_when_answer_is_present(frame, rng):
    question = generate_text(rng, 40)
    answer = generate_text(rng, 3, "bb")
    paraphrase = perturb_text(rng, question, 2)
    rows = [
        (1, hidden(rng, f"{paraphrase} Answer: {answer}.")),
        (2, hidden(rng, paraphrase)),
        (3, hidden(rng, answer)),
    ]
    unrelated_rows = [(i, generate_text(rng, 200)) for i in range(5, 200)]
    docs_df = frame(
        DOCS_SCHEMA,
        [
            *rows,
            rows[1],
            (1, "another text with the same id"),
            (4, None),
            *unrelated_rows,
        ],
    )
    clean_df = drop_contaminated(
        docs_df,
        frame(BENCHMARK_SCHEMA, [(None, question, answer)]),
        answer_col="answer",
    )
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2, *range(2, 200)]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_flags_nothing_when_either_input_is_empty(frame, rows, items):
    result_rows = flag_contamination(
        frame(DOCS_SCHEMA, rows), frame(BENCHMARK_SCHEMA, items)
    ).collect()
    assert [row.contamination.contaminated for row in result_rows] == [False] * len(
        rows
    )


def test_randomized_svd_matches_exact_svd(frame):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((300, 4)) * [8, 4, 2, 1] @ rng.standard_normal((4, 40))
    matrix += 0.05 * rng.standard_normal(matrix.shape)
    rows = [([0] * 40, list(range(40)), row.tolist(), [2.0], 4.0) for row in matrix]
    schema = "passage ARRAY<INT>, column ARRAY<INT>, weight ARRAY<FLOAT>, norms ARRAY<FLOAT>, mass DOUBLE"
    values, vectors = randomized_svd(
        frame(schema, rows).repartition(3), np.arange(40), 4, power_iterations=1
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_values[:4], rel=1e-4)
    assert np.allclose(np.abs(exact_vectors[:4] @ vectors), np.eye(4), atol=1e-3)
