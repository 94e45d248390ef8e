"""Score toxicity severity using cumulative-link ordinal regression (McCullagh, 1980).

``P(grade <= j) = sigmoid(threshold[j] - weights . features)``: all grades share one weight vector and differ only
in their ordered thresholds. Features are sparse counts of words and word prefixes; prefixes also match inflections
missing from the training data. Counts are not normalised by text length, so an insult is not diluted by a long
surrounding document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import (
    Sparse,
    to_list_array,
    to_struct_array,
    expand_runs,
    lengths_to_offsets,
    lookup_indices,
)
from coldtrail.llm.batches import map_texts, split_batches
from coldtrail.llm.documents import sample_labelled_docs
from coldtrail.llm.fitting import minimize, sigmoid
from coldtrail.llm.words import Features, Words
from coldtrail.workspace import materialize

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_L1_SMOOTHING = 1e-2
_RESULT_SCHEMA = (
    "severity DOUBLE, grade INT, probability DOUBLE, grade_probabilities ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per sorted hash in ``features`` and a threshold between consecutive ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, *, text_col: str = "text", output_col: str = "toxicity"
    ) -> DataFrame:
        """Add a struct column with each text's expected grade as ``severity``.

        ``grade`` is the median grade, with ties going to the lower one. ``probability`` is the probability of any
        grade above the lowest, and ``grade_probabilities`` is ordered by grade. Empty and null texts get the same
        baseline score as any other text that matches no features.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            latent = _feature_matrix(texts, self.features) @ self.weights
            cumulative_probs = sigmoid(self.thresholds - latent[:, None])
            probabilities = np.diff(cumulative_probs, prepend=0.0, append=1.0)
            return to_struct_array(
                severity=(probabilities * self.grades).sum(1),
                grade=self.grades[(cumulative_probs < 0.5).sum(1)],
                probability=1 - probabilities[:, 0],
                grade_probabilities=to_list_array(
                    np.full(len(texts), len(self.grades)), probabilities.ravel()
                ),
            )

        return docs.withColumn(
            output_col, map_texts(text_col, score_batch, _RESULT_SCHEMA)
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    weight_col: str | None = None,
    max_examples: int = 24_000,
    min_evidence: float = 15.0,
    penalty: float = 1.0,
) -> SeverityModel:
    """Fit a severity model on integer grades, where the lowest means non-toxic. Null grades are ignored.

    Training uses at most ``max_examples`` labelled documents, stratified equally by grade and reweighted to the
    original distribution. A feature is selected if it is over-represented above the lowest grade in that sample,
    with a likelihood-ratio statistic of at least ``min_evidence``. The lasso ``penalty`` suppresses uninformative
    features. With only one grade, the model always predicts it; with none, it predicts grade 0.

    If ``labels`` is itself a sample, ``weight_col`` gives the number of documents each row represents (1 if null).
    """
    sample = materialize(
        sample_labelled_docs(docs, labels, max_examples, id_col, text_col, grade_col)
    )
    features = _select_features(sample, min_evidence)

    def featurize(texts: pa.Array) -> pa.Array:
        matrix = _feature_matrix(texts, features)
        lengths = np.bincount(matrix.rows, minlength=len(texts))
        return to_list_array(
            lengths,
            to_struct_array(
                column=matrix.columns.astype(np.int32), value=matrix.values
            ),
        )

    sparse_entries = map_texts(
        "text", featurize, "ARRAY<STRUCT<column: INT, value: FLOAT>>"
    ).alias("entries")
    examples = sample.select(
        "doc", F.col("label").cast("int"), "weight", sparse_entries
    )
    if weight_col:
        label_weights = labels.groupBy(
            F.col(id_col).cast("bigint").alias("doc"),
            F.col(grade_col).cast("int").alias("label"),
        )
        label_weights = label_weights.agg(
            F.coalesce(F.max(weight_col).cast("double"), F.lit(1.0)).alias("given")
        )
        examples = examples.join(label_weights, ["doc", "label"]).withColumn(
            "weight", F.col("weight") * F.col("given")
        )
    table = examples.toArrow()
    table = table.sort_by([("doc", "ascending"), ("label", "ascending")])
    if not len(table):
        return SeverityModel(
            np.zeros(1, np.int32), np.zeros(0), features, np.zeros(len(features))
        )
    entry_lists = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    matrix = Sparse(
        expand_runs(entry_lists.value_lengths().to_numpy())[0],
        columns,
        values,
        (len(table), len(features)),
    )
    grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        matrix, ranks, table["weight"].to_numpy(), penalty
    )
    return SeverityModel(grades, thresholds, features, weights)


def fit_cumulative_link(
    matrix: Sparse, ranks: np.ndarray, row_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood. ``ranks`` are 0-based grade indices.

    To keep the thresholds ordered, they are parameterised as the first threshold and the logarithms of the gaps.
    """
    n_features = matrix.shape[1]
    n_thresholds = int(ranks.max())
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)
    # Precondition so that a step has a similar effect on common features, rare features and thresholds.
    sum_squares = np.bincount(
        matrix.columns, row_weights[matrix.rows] * matrix.values**2, n_features
    )
    scales = 1 / np.sqrt(
        1 + np.concatenate([sum_squares, np.full(n_thresholds, row_weights.sum())]) / 16
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params * scales, [n_features, n_features + 1]
        )
        gaps = np.exp(np.clip(log_gaps, -20, 20))
        return weights, np.cumsum(np.concatenate([first_threshold, gaps])), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        latent = matrix @ weights
        lower = cutpoints[ranks] - latent
        upper = cutpoints[ranks + 1] - latent
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))
        gap_factor = -np.expm1(-np.diff(cutpoints))[ranks]
        loss = row_weights @ (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = -row_weights * (sigmoid(-upper) + 1 / gap_factor - 1)
        grad_lower = row_weights * (sigmoid(lower) + 1 / gap_factor - 1)
        grad_cutpoints = np.bincount(
            ranks + 1, grad_upper, len(cutpoints)
        ) + np.bincount(ranks, grad_lower, len(cutpoints))
        grad_suffix_sums = np.cumsum(grad_cutpoints[-2:0:-1])[::-1]
        smoothed_abs = np.hypot(weights, _L1_SMOOTHING)
        grad_weights = penalty * weights / smoothed_abs - matrix.T @ (
            grad_upper + grad_lower
        )
        gradient = np.concatenate(
            [grad_weights, grad_suffix_sums[:1], grad_suffix_sums[1:] * gaps]
        )
        return loss + penalty * smoothed_abs.sum(), gradient * scales

    weights, thresholds, _ = unpack(
        minimize(objective, np.zeros(len(scales)), max_steps=300)
    )
    return weights, thresholds


def _spelling_features(words: Words) -> Features:
    feature_groups = [
        words.spellings.wholes(),
        *map(words.spellings.prefixes, _STEM_LENGTHS),
    ]
    vocab_ids, hashes = map(np.concatenate, zip(*feature_groups))
    return vocab_ids, hashes.view(np.int64)


def _feature_matrix(texts: pa.Array, features: np.ndarray) -> Sparse:
    """Build a sparse matrix with one row per text and ``log(1 + count)`` for each of the given features."""
    words = Words.normalized(texts)
    vocab_ids, hashes = _spelling_features(words)
    columns = lookup_indices(features, hashes)
    vocab_ids = vocab_ids[columns >= 0]
    columns = columns[columns >= 0]
    features_per_word = np.bincount(vocab_ids, minlength=len(words.vocabulary))
    token_indices, positions = expand_runs(features_per_word[words.ids])
    columns = columns[np.argsort(vocab_ids, kind="stable")][
        lengths_to_offsets(features_per_word)[words.ids[token_indices]] + positions
    ]
    flat_indices, counts = np.unique(
        words.texts[token_indices] * len(features) + columns, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(features), 1))
    return Sparse(
        rows, columns, np.log1p(counts, dtype=np.float32), (len(texts), len(features))
    )


def _select_features(sample: DataFrame, min_evidence: float) -> np.ndarray:
    """Select features significantly over-represented in toxic examples, counting each word once per text."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.normalized(batch["text"])
            vocab_size = max(len(words.vocabulary), 1)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            text_indices, word_ids = np.divmod(
                np.unique(words.texts * vocab_size + words.ids, return_counts=True)[0],
                vocab_size,
            )
            vocab_ids, hashes = _spelling_features(words)
            features, feature_indices = np.unique(hashes, return_inverse=True)
            doc_freqs = {
                "toxic": np.bincount(
                    word_ids[is_toxic[text_indices]], minlength=vocab_size
                ),
                "n": np.bincount(word_ids, minlength=vocab_size),
            }
            feature_counts = {
                name: np.bincount(feature_indices, freqs[vocab_ids]).astype(np.int64)
                for name, freqs in doc_freqs.items()
            }
            yield pa.record_batch({"feature": features} | feature_counts)

    min_grade = sample.select(F.min("label")).first()[0]
    texts = sample.select("text", (F.col("label") > F.lit(min_grade)).alias("toxic"))
    counts = texts.mapInArrow(count_features, "feature BIGINT, toxic BIGINT, n BIGINT")
    counts = materialize(
        counts.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
        )
    )
    base_rate = counts.select(F.try_divide(F.sum("toxic"), F.sum("n"))).first()[0]
    if not base_rate or base_rate == 1:
        return np.zeros(0, np.int64)
    toxic, n = F.col("toxic"), F.col("n")
    terms = (
        observed * F.log(observed / (n * rate))
        for observed, rate in ((toxic, base_rate), (n - toxic, 1 - base_rate))
    )
    g_statistic = 2 * sum(F.coalesce(term, F.lit(0.0)) for term in terms)
    candidates = counts.where(toxic > n * base_rate).select(
        "feature", g_statistic.alias("evidence")
    )
    return np.sort(
        candidates.where(F.col("evidence") >= min_evidence)
        .toArrow()["feature"]
        .to_numpy()
    )
