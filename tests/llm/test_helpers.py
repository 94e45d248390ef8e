"""Test the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldtrail.llm import batches
from coldtrail.llm.arrays import SpanHasher, Sparse
from coldtrail.llm.bloom import bloom_prefilter
from coldtrail.llm.documents import sample_labelled_docs
from coldtrail.llm.fitting import minimize
from coldtrail.llm.words import SubwordHasher, Words, rough_word_hashes
from tests.llm.corpus import DOCS_SCHEMA, words_of


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x1c aBé", max_size=12), max_size=5))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = words.vocabulary.take(words.ids).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text(" \n,\u201caAÉé1", max_size=16), max_size=5))
def test_rough_hashes_map_one_to_one_to_normalized_short_words(texts):
    words, (hashes, offsets) = (
        split(pa.array(texts, pa.string()))
        for split in (Words.normalized, rough_word_hashes)
    )
    assert offsets.tolist() == words.offsets.tolist()
    assert len(set(zip(words.ids, hashes))) == len(set(words.ids)) == len(set(hashes))


def test_hashes_depend_on_content_not_position():
    values = np.array([5, 0, 0, 5, 0, 7, 5, 0])
    spans = [(start, end) for start in range(8) for end in range(start + 1, 9)]
    hashes = SpanHasher(values)(*np.array(spans).T).tolist()
    contents = [tuple(values[start:end]) for start, end in spans]
    assert len(set(zip(contents, hashes))) == len(set(contents)) == len(set(hashes))
    assert (
        SubwordHasher(pa.array(["x", "añb"])).suffixes(2)[1]
        == SubwordHasher(pa.array(["ñb"])).suffixes(2)[1]
    )


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    matrix = Sparse(
        rng.integers(0, 18, 60), rng.integers(0, 7, 60), rng.random(60), (20, 7)
    )
    dense = np.zeros(matrix.shape)
    np.add.at(dense, (matrix.rows, matrix.columns), matrix.values)
    for sparse, reference in ((matrix, dense), (matrix.T, dense.T)):
        for operand in (
            rng.random(reference.shape[1]),
            rng.random((reference.shape[1], 3)),
        ):
            assert np.allclose(sparse @ operand, reference @ operand)


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.array([-1.0, 2.0]), 200) == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_slices_are_bounded_and_never_split_a_row():
    assert list(batches.slices(np.array([3, 3, 50, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(batches.slices(np.array([], int), 5)) == []


def test_sum_arrays_aggregates_across_partitions_and_blocks(spark):
    def accumulate(acc, batch):
        np.add.at(
            acc, (batch["id"].to_numpy() % 3, batch["id"].to_numpy() * 7 % 9000), 1
        )

    expected = np.zeros((3, 9000))
    accumulate(expected, pa.record_batch({"id": np.arange(20_000)}))
    assert np.array_equal(
        batches.sum_arrays(spark.range(0, 20_000, 1, 11), (3, 9000), accumulate),
        expected,
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        invalid_utf8_df.select(
            batches.map_texts("text", lambda texts: texts, "STRING")
        ).first()[0]
        == "a�b"
    )


def test_sample_is_bounded_stratified_by_label_and_reweighted(frame):
    docs = frame(
        DOCS_SCHEMA, [(doc_id, str(doc_id)) for doc_id in range(100)] + [(3, "again")]
    )
    labels = frame(
        "doc_id BIGINT, y INT",
        [(n, int(n < 4)) for n in range(150)] + [(None, 1), (5, None), (3, 1)],
    )
    sample = sample_labelled_docs(docs, labels, 16, "doc_id", "text", "y").collect()
    assert (
        sorted((row.label, row.weight) for row in sample)
        == [(0, 12.0)] * 8 + [(1, 1.0)] * 4
    )
    assert all(row.text == str(row.doc) for row in sample)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS doc", "id % 7 AS edition", "id AS possible"
    )
    keys_df = df.where("possible % 40 = 0").select("doc", "edition")
    filtered_df = bloom_prefilter(df, keys_df.union(keys_df))
    row_ids = [row.possible for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns and set(range(0, 20_000, 40)) <= set(
        row_ids
    )
    assert len(row_ids) == len(set(row_ids)) < 600
    assert bloom_prefilter(df, keys_df.limit(0)).isEmpty()
