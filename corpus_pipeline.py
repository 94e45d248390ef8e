"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All but the last return the ``documents`` schema.

Every stage processes texts without truncation and returns empty output for empty input. Extra columns pass through all
but the last stage, regardless of their names. Duplicate rows are kept or dropped together until the second stage
deduplicates them. Ties between documents go to the lowest ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.llm.decontamination import drop_contaminated
from coldtrail.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    load_byte_bpe,
    fit_quality_model,
    read_table,
)
from coldtrail.llm.simhash import drop_near_duplicates
from coldtrail.llm.suffix_dedup import remove_duplicate_passages
from coldtrail.sources.folder import Folder
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on ``labels``. Null and empty texts are always rejected."""
    return fit_quality_model(spark, docs, sf_dir).keep_accepted(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster of exact and near duplicates. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty as a result.

    Null and empty texts pass through. ``n_chars`` is recomputed, and is null for a null text.
    """
    return remove_duplicate_passages(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``. Null and empty texts pass through."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the token IDs decode to the original text. Null and empty texts have no tokens and
    round-trip as the empty string.
    """
    return docs.select(
        "doc_id", "text", load_byte_bpe(spark).round_trip("text").alias("trip")
    ).select(
        "doc_id",
        F.col("trip.ids").alias("token_ids"),
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        (F.col("trip.decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, out: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's result in a subfolder of ``out`` named after the stage.

    A rerun skips completed stages, so new input requires a new ``out``. A stage's scratch tables are deleted as
    soon as its result is stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        store = VersionedStore(Folder.at(spark, out) / name)
        if store.latest() is None:
            with scratch_scope(), store.publish() as version:
                version.write("rows", stage(spark, docs, sf_dir))
        docs = store.latest().read("rows")
    return docs
