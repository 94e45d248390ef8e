"""Shared helpers for document keys, joining operator results back to documents, and stratified sampling."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.batches import sanitize_text
from coldtrail.workspace import materialize

# Composite key of id and text hash, so that rows with a duplicate id never get each other's results.
DOC_KEY = ["doc", "edition"]
DOC_KEY_SCHEMA = "doc BIGINT, edition BIGINT"
NULL_ID_SENTINEL = (1 << 63) - 1
MAX_CLASSES = 1024


def _key_columns(id_col: str, text_col: str) -> list[Column]:
    doc_id = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return [
        doc_id.alias("doc"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("edition"),
    ]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only :data:`DOC_KEY` and ``text``, so caller columns cannot collide with an operator's own."""
    return docs.select(
        *_key_columns(id_col, text_col), sanitize_text(text_col).alias("text")
    )


def to_original_id(doc_id: Column | str) -> Column:
    """Convert a key's ``doc`` value back to the original id, mapping the sentinel to null."""
    return F.nullif(doc_id, F.lit(NULL_ID_SENTINEL))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame, id_col: str, text_col: str, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``results`` (one row per key) to the documents as a struct that is null for unmatched rows.

    Returns the joined DataFrame and the name of the struct column, which does not collide with any other column.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    value_cols = [column for column in results.columns if column not in DOC_KEY]
    packed = results.select(
        F.struct(*DOC_KEY).alias(key_col), F.struct(*value_cols).alias(result_col)
    )
    return (
        docs.withColumn(key_col, F.struct(*_key_columns(id_col, text_col)))
        .join(packed, key_col, "left")
        .drop(key_col),
        result_col,
    )


def with_result_column(
    df: DataFrame, output_col: str, result: Column, *temp_cols: str
) -> DataFrame:
    """Add the result column and drop the temporary columns it was computed from."""
    return df.withColumn(output_col, result).drop(
        *(name for name in temp_cols if name != output_col.lower())
    )


def stratified_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` (``doc``, ``label``) rows by hash, with an equal quota per label.

    Rows containing nulls are dropped. ``weight`` is the number of input rows that each sampled row represents.
    """
    examples = examples.dropna().distinct()
    label_counts = (
        examples.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(label_counts) > min(MAX_CLASSES, max_rows):
        raise ValueError(f"more than {min(MAX_CLASSES, max_rows)} different labels")
    if not label_counts:
        return examples.withColumn("weight", F.lit(1.0))
    quota, examples = max_rows // len(label_counts), materialize(examples)
    # Only the lowest hashes can be sampled, so filter out the rest before sorting.
    uniform_hash = F.xxhash64("doc") / 2.0**64 + 0.5
    strata = (
        examples.where(
            (F.col("label") == label)
            & (uniform_hash <= (2 * quota + 100) / label_count)
        )
        .orderBy(uniform_hash, "doc")
        .limit(quota)
        .withColumn("weight", F.lit(max(label_count / quota, 1.0)))
        for label, label_count in label_counts
    )
    return reduce(DataFrame.union, strata)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return ``doc``, ``label``, ``weight`` and ``text`` for at most ``max_rows`` labelled documents.

    The bounded set of sampled ids is broadcast to avoid shuffling the corpus. Rows with a duplicate id are
    deduplicated by keeping the lexicographically smallest text.
    """
    doc_id = F.col(id_col).cast("bigint").alias("doc")
    examples = labels.select(doc_id, F.col(label_col).alias("label")).join(
        docs.select(doc_id), "doc", "left_semi"
    )
    sampled_ids = F.broadcast(stratified_sample(examples, max_rows))
    texts = docs.select(doc_id, sanitize_text(text_col).alias("text")).join(
        sampled_ids, "doc"
    )
    return texts.groupBy("doc", "label", "weight").agg(F.min("text").alias("text"))
