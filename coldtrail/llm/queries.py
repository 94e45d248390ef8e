"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.llm.arrays import to_struct_array
from coldtrail.llm.bpe import BpeCodec
from coldtrail.llm.class_ngrams import ClassNgramModel
from coldtrail.llm.decontamination import flag_contamination
from coldtrail.llm.language_id import fit_language_model
from coldtrail.llm.mixing import MixConfig, plan_mix, assign_cyclic_weights
from coldtrail.llm.quality import QualityModel, fit_on_labels
from coldtrail.llm.simhash import cluster_near_duplicates
from coldtrail.llm.suffix_dedup import find_duplicate_passages
from coldtrail.llm.vantage_trees import VantageTrees

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
VOCABULARY_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(budget_share=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag rows whose ``doc_id`` is in the holdout fold, which is excluded from training and used for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 2, F.lit(False)
    ).alias("held_out")


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit a quality model on the training split of ``labels``, with its threshold at a quantile of ``docs``."""
    return fit_on_labels(
        docs, read_table(spark, data_dir, "labels").where(~held_out(4))
    )


def load_byte_bpe(spark: SparkSession, tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BpeCodec.from_file(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def class_ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a class trigram model and an add-one unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    model = ClassNgramModel.fit(docs.where(~held_out(7)))
    return model.score(docs).select(
        "doc_id",
        held_out(7),
        "likelihood.n_tokens",
        "likelihood.n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("likelihood.unigram_log10_probability").alias("base_score"),
        F.col("likelihood.log10_probability").alias("score"),
        "likelihood.perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the evidence for each document's best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select("doc_id", "contamination.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is a multiple of 50, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = VantageTrees.build(vectors).search(
        vectors.where(F.col("vec_id") % 50 == 0), k=5, relaxation=4.0
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, the fraction of words in it, and the per-language segments."""
    docs = read_table(spark, data_dir, "documents")
    labelled = fit_language_model(docs.where(~held_out(4))).label(docs)
    predicted = F.col("language.lang").alias("lang_pred")
    return labelled.select(
        "doc_id", held_out(4), predicted, "language.score", "language.segments"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex, with the minimum id and the size of its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clusters = cluster_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    hex_fingerprint = F.lower(
        F.lpad(F.hex("near_duplicates.fingerprint"), 16, "0")
    ).alias("fingerprint")
    return clusters.select(
        "doc_id",
        hex_fingerprint,
        "near_duplicates.component_id",
        "near_duplicates.component_size",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, decoded = batch.flatten()
            yield to_struct_array(
                n_tokens=ids.value_lengths().cast(pa.int64()),
                ids_sha256=[
                    hashlib.sha256(tokens.values.to_numpy().astype("<u4")).hexdigest()
                    for tokens in ids
                ],
                decoded_sha256=[
                    hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded
                ],
            )

    # Spark runs chained Arrow UDFs in the same Python worker, so only the digests are sent back to the JVM.
    digest_udf = F.arrow_udf(
        compute_digests, "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    )
    digests = digest_udf(load_byte_bpe(spark, tokenizer_dir).round_trip("text")).alias(
        "trip"
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", digests)
        .select("doc_id", "trip.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that appear in an earlier document, and report what was removed."""
    deduped = find_duplicate_passages(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "repeats.shared_words",
        "repeats.removed_words",
        "repeats.removed",
        "repeats.text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. ``predicted`` is 1 for scores at or above the acceptance threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_model(spark, docs, data_dir).score(docs, pass_mark=0.7)
    predicted = F.col("quality.accepted").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(4), "quality.score", predicted, "quality.strength"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 1.5x the corpus size, returning each document's sampled word count and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)
    return mix_plan.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.taken",
        "mix.copies",
        "source",
    )
