"""Run the jobs on the sample tables, checking their schemas and comparing results with brute force or held-out labels."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from coldtrail.llm import queries
from coldtrail.llm.suffix_dedup import SuffixDedupConfig
from tests.compare import assert_rows
from tests.llm import test_mixing, test_simhash, test_suffix_dedup, test_vantage_trees
from tests.llm.corpus import words_of


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def column(sample_dir):
    """Return a function that reads a sample table's column into a dict keyed by the table's first column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


def held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 2


def check_and_select_leading_columns(df, schema):
    """Assert that the leading columns have the names and types in `schema`, then select them."""
    expected_dtypes = [tuple(field.split()) for field in schema.split(",")]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return df.select(*df.columns[: len(expected_dtypes)])


def test_class_ngrams_beat_unigram_baseline_on_held_out_documents(
    spark, sample_dir, column
):
    tokens = {
        doc_id: [*words_of(text, lower=True), "\n"]
        for doc_id, text in column("documents", "text").items()
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if not held_out(doc_id, 7)
        for token in doc_tokens
    )
    schema = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
                base_score double, score double"""
    total = counts.total()
    rows = check_and_select_leading_columns(
        queries.class_ngram_scores(spark, sample_dir), schema
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens)
    for row in rows:
        doc_tokens = tokens[row.doc_id]
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert row[1:6] == (
            held_out(row.doc_id, 7),
            len(doc_tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir, column
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for text in column("benchmark", "text").values()]
    texts = {
        doc_id: normalize(text) for doc_id, text in column("documents", "text").items()
    }
    flagged_df = check_and_select_leading_columns(
        queries.benchmark_contamination(spark, sample_dir),
        "doc_id bigint, contaminated boolean",
    )
    assert_rows(
        flagged_df,
        [
            (doc_id, any(item in text for item in items))
            for doc_id, text in texts.items()
        ],
    )


def test_nearest_embeddings_meet_recall_threshold(spark, sample_dir, column):
    vectors = column("embeddings", "embedding")
    exact_scores = {
        (row[0], row[2]): row[3]
        for row in test_vantage_trees.brute_force_knn(vectors, list(vectors)[::50], 5)
    }
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    rows = check_and_select_leading_columns(
        queries.nearest_embeddings(spark, sample_dir), schema
    ).collect()
    hits = [
        row
        for row in rows
        if exact_scores.get((row.query_id, row.vec_id)) == pytest.approx(row.score)
    ]
    assert len(rows) == len(exact_scores) and len(hits) >= 0.9 * len(exact_scores)


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, column):
    languages = column("documents", "lang")
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = check_and_select_leading_columns(
        queries.document_languages(spark, sample_dir), schema
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, held_out(doc_id, 4)) for doc_id in sorted(languages)
    ]
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_near_duplicate_clusters_match_brute_force(spark, sample_dir, column):
    fingerprints = {
        doc_id: test_simhash.simhash(text)
        for doc_id, text in column("documents", "text").items()
    }
    clusters = test_simhash.cluster_by_hamming_distance(set(fingerprints.values()), 4)
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in clusters[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    assert_rows(
        check_and_select_leading_columns(
            queries.near_duplicate_documents(spark, sample_dir), schema
        ),
        expected,
    )


def test_token_digests_match_reference_tokenizer(
    spark, sample_dir, column, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.VOCABULARY_FILE))
    expected = []
    for doc_id, text in column("documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_rows(
        check_and_select_leading_columns(
            queries.token_round_trip(spark, sample_dir), schema
        ),
        expected,
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, column):
    expected = test_suffix_dedup.brute_force_dedup(
        column("documents", "text").items(), SuffixDedupConfig()
    )
    rows = queries.repeated_passages(spark, sample_dir).collect()
    assert {
        row.doc_id: (row.shared_words, row.removed_words, words_of(row.text))
        for row in rows
    } == {doc_id: result for (doc_id, _), result in expected}


def test_quality_classifier_is_accurate_on_held_out_documents(
    spark, sample_dir, column
):
    labels = column("labels", "quality")
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    rows = check_and_select_leading_columns(
        queries.quality_scores(spark, sample_dir), schema
    ).collect()
    assert all(
        row.predicted == (row.score >= 0.7) and row.held_out == held_out(row.doc_id, 4)
        for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(column("documents", "text")) and sum(
        is_correct
    ) >= 0.97 * len(is_correct)


def test_source_mix_is_within_one_document_of_each_target(spark, sample_dir, column):
    sources = column("documents", "source")
    source_sizes = Counter()
    sampled_words = Counter()
    doc_sizes = {
        doc_id: len(words_of(text))
        for doc_id, text in column("documents", "text").items()
    }
    for doc_id, source in sources.items():
        source_sizes[source] += doc_sizes[doc_id]
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = test_mixing.compute_expected_targets(
        source_sizes, weights, queries.MIX_CONFIG
    )
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    mix_df = check_and_select_leading_columns(
        queries.source_mix(spark, sample_dir), schema
    )
    expected = []
    for doc_id, size in doc_sizes.items():
        source = sources[doc_id]
        expected.append(
            (
                doc_id,
                size,
                source_sizes[source],
                targets[source],
                frozenset({0, size, 2 * size}),
            )
        )
    assert_rows(mix_df, expected)
    for row in mix_df.collect():
        sampled_words[sources[row.doc_id]] += row.taken
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) < max(
            doc_sizes[doc_id] for doc_id in doc_sizes if sources[doc_id] == source
        )
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        mix_df._jdf.queryExecution().executedPlan().toString(),
    )
