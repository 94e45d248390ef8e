"""Test each pipeline stage on synthetic documents with injected defects."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from coldtrail.workspace import materialize
from tests.building import make_arrow_table
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture
def tables(tmp_path, spark, tokenizer_dir):
    def write_tables(documents, labels, benchmark):
        for name, schema, rows in (
            (
                "documents",
                DOCUMENTS_SCHEMA,
                [
                    (doc_id, text, None, "made up", len(text or ""))
                    for doc_id, text in documents
                ],
            ),
            ("labels", "doc_id BIGINT, quality INT", labels),
            ("benchmark", "item_id BIGINT, text STRING", benchmark),
        ):
            pq.write_table(make_arrow_table(schema, rows), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_defect(spark, rng, tables, tokenizer_dir):
    clean = {doc_id: generate_text(rng, rng.randint(60, 400)) for doc_id in range(80)}
    low_quality = {
        doc_id: generate_text(rng, 80).replace(" ", "### ")
        for doc_id in range(100, 120)
    }
    passage = generate_text(rng, 70)
    benchmark_item = generate_text(rng, 30)
    duplicates = {200: clean[0], 201: clean[1].replace(" ", "  ")}
    overlapping = {
        doc_id: f"{generate_text(rng, 150)} only{doc_id} {passage} only{doc_id}"
        for doc_id in (300, 301)
    }
    contaminated = {
        400: f"{generate_text(rng, 90)} {benchmark_item} {generate_text(rng, 40)}"
    }
    rows = [
        *(clean | low_quality | duplicates | overlapping | contaminated).items(),
        (5, clean[5]),
        (500, None),
        (501, ""),
    ]
    input_dir = tables(
        rows,
        [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality],
        [(1, benchmark_item), (2, None)],
    )

    docs, expected_ids = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    ), sorted(row[0] for row in rows)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        ([*low_quality, 500, 501], [*duplicates, 5], [], contaminated),
    ):
        output_df = materialize(stage(spark, docs, input_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            output_df.dtypes == docs.dtypes
            and sorted(row.doc_id for row in output_df.collect()) == expected_ids
        )
        docs = output_df
    expected_texts = (
        clean | overlapping | {301: overlapping[301].replace(passage + " ", "")}
    )
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        n: (t, len(t)) for n, t in expected_texts.items()
    }

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    assert {row.doc_id: row.token_ids for row in encoded} == {
        n: tokenizer.encode(t).ids for n, t in expected_texts.items()
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tables):
    input_dir = tables(make_edge_case_rows(), [], [])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    assert [
        len(stage(spark, docs, input_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ] == [9, 9, 12, 12, 12]


def test_encode_tokens_reports_which_texts_round_trip(spark, tables):
    input_dir = tables(make_edge_case_rows(300), [], [])
    # Synthetic invalid UTF-8: it decodes to U+FFFD, so this row does not round-trip.
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    docs = (
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .union(invalid_utf8_df)
    )
    rows = corpus_pipeline.encode_tokens(spark, docs, input_dir).collect()
    assert len(rows) == 13 and all(row.round_trips == (row.doc_id != 1) for row in rows)


def test_empty_input_produces_no_tokens(spark, tables):
    encoded = corpus_pipeline.run(spark, tables([], [], []))
    assert (
        encoded.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
        and encoded.isEmpty()
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, out_path, monkeypatch
):
    calls = []
    suffixes = iter(["raise_error('stopped')", "'!'"])

    def drop_nulls(spark, docs, input_dir):
        calls.append("drop_nulls")
        return materialize(docs.dropna(subset="text"))

    def exclaim(spark, docs, input_dir):
        calls.append("exclaim")
        return docs.selectExpr("doc_id", f"concat(text, {next(suffixes)}) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop_nulls", drop_nulls), ("exclaim", exclaim)]
    )
    input_dir = tables([(1, "one"), (2, None)], [], [])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumably(spark, input_dir, str(out_path))
    for _ in range(2):
        assert corpus_pipeline.run_resumably(
            spark, input_dir, str(out_path)
        ).collect() == [(1, "one!")]
    assert calls == ["drop_nulls", "exclaim", "exclaim"]
