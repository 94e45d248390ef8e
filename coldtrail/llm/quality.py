"""Rank documents by quality with a Bradley-Terry model and filter the corpus at a quantile of that ranking.

A document's strength is linear in its features, and one document is preferred to another with probability
``sigmoid(difference of strengths)``. Pairwise preferences determine the ranking but not an acceptance threshold,
so the threshold is a quantile of the strengths of the whole corpus.
"""

from dataclasses import dataclass, replace
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import to_list_array, expand_runs, mix, run_starts
from coldtrail.llm.batches import map_texts, sanitize_text
from coldtrail.llm.documents import (
    sample_labelled_docs,
    with_result_column,
    unique_column_name,
)
from coldtrail.llm.fitting import minimize, sigmoid
from coldtrail.llm.words import Words, map_code_points

# Bin width and clipping limit for strengths. Together they bound the histogram size for any corpus.
STRENGTH_STEP = 1 / 256
STRENGTH_LIMIT = 32.0
# Unicode category prefixes: uppercase letters, other letters, marks, numbers, punctuation, symbols.
_UNICODE_CATEGORIES = ("Lu", "L", "M", "N", "P", "S")
_NUM_RAMPS = 10
_WORD_BUCKETS = 64


@dataclass(frozen=True)
class QualityModel:
    """Linear quality model with acceptance threshold ``cut``; ``drop_share`` is the corpus fraction below it."""

    weights: np.ndarray
    cut: float = -STRENGTH_LIMIT
    drop_share: float = 0.0

    def quantiles(
        self, docs: DataFrame, *, text_col: str = "text"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate thresholds, midway between non-empty strength bins, and the fraction of rows below each."""
        bins = F.floor(self.strength(text_col) / STRENGTH_STEP).alias("bin")
        histogram = docs.select(bins).groupBy("bin").count().toArrow().sort_by("bin")
        bins = histogram["bin"].to_numpy()
        counts = histogram["count"].to_numpy()
        if not len(bins):
            return np.array([-STRENGTH_LIMIT]), np.zeros(1)
        thresholds = (
            np.concatenate([bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1])
            * STRENGTH_STEP
        )
        return thresholds, np.concatenate([[0], np.cumsum(counts)]) / counts.sum()

    def cut_at_quantile(
        self, docs: DataFrame, drop_share: float, *, text_col: str = "text"
    ) -> "QualityModel":
        """Return a model that rejects the lowest-ranked ``drop_share`` of ``docs``, keeping ties at the threshold."""
        return self.cut_at(*self.quantiles(docs, text_col=text_col), drop_share)

    def strength(self, text: Column | str) -> Column:
        """Compute the Bradley-Terry strength. Null texts and texts without words get the minimum strength."""
        return map_texts(
            text,
            lambda texts: pa.array(self.strengths_of(extract_text_features(texts))),
            "DOUBLE",
        )

    def score(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        output_col: str = "quality",
        pass_mark: float = 0.7,
    ) -> DataFrame:
        """Add a struct column with each text's ``strength``, a ``score`` from 0 to 1, and an ``accepted`` flag.

        The score increases with the strength and equals ``pass_mark`` at the threshold.
        """
        strength_col = unique_column_name(docs, "strength")
        odds_against = (
            (1 - pass_mark) / pass_mark * F.exp(self.cut - F.col(strength_col))
        )
        score = 1 / (1 + odds_against)
        accepted = F.col(strength_col) >= self.cut
        # Clamp the score so that rounding errors cannot put it on the wrong side of pass_mark.
        score = F.when(accepted, F.greatest(score, F.lit(pass_mark))).otherwise(
            F.least(score, F.lit(float(np.nextafter(pass_mark, 0))))
        )
        result = F.struct(
            F.col(strength_col).alias("strength"),
            score.alias("score"),
            accepted.alias("accepted"),
        )
        return with_result_column(
            docs.withColumn(strength_col, self.strength(text_col)),
            output_col,
            result,
            strength_col,
        )

    def keep_accepted(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        return docs.where(self.strength(text_col) >= self.cut)

    def strengths_of(self, features: np.ndarray) -> np.ndarray:
        """Compute :meth:`strength` for a feature matrix from :func:`extract_text_features`."""
        strengths = np.where(
            features.any(1),
            np.einsum("nd,d->n", features, self.weights),
            -STRENGTH_LIMIT,
        )
        return np.clip(strengths, -STRENGTH_LIMIT, STRENGTH_LIMIT)

    def cut_at(
        self, thresholds: np.ndarray, shares: np.ndarray, drop_share: float
    ) -> "QualityModel":
        """Apply :meth:`cut_at_quantile` using precomputed :meth:`quantiles`."""
        if not 0 <= drop_share <= 1:
            raise ValueError("drop_share must be from 0 to 1")
        index = np.searchsorted(shares, drop_share, "right") - 1
        return replace(
            self, cut=float(thresholds[index]), drop_share=float(shares[index])
        )


def fit_on_pairs(
    pairs: DataFrame,
    *,
    better_col: str = "better",
    worse_col: str = "worse",
    max_pairs: int = 20_000,
    penalty: float = 1e-3,
) -> QualityModel:
    """Fit a model on at most ``max_pairs`` distinct preference pairs, sampled by hash.

    The model accepts everything until :meth:`QualityModel.cut_at_quantile` is applied.
    """
    texts = pairs.select(
        sanitize_text(better_col).alias("better"),
        sanitize_text(worse_col).alias("worse"),
    )
    texts = texts.withColumn("lot", F.xxhash64("better", "worse"))
    sampled_hashes = F.broadcast(
        texts.select("lot").distinct().orderBy("lot").limit(max_pairs)
    )
    sample = texts.join(sampled_hashes, "lot").dropDuplicates(["lot"])
    sample = sample.select(
        "lot", *(_features_column(name).alias(name) for name in ("better", "worse"))
    )
    table = sample.toArrow().sort_by("lot")
    features = np.vstack(
        [_to_feature_matrix(table["better"]), _to_feature_matrix(table["worse"])]
    )
    indices = np.arange(len(table))
    return QualityModel(
        fit_bradley_terry(features, indices, len(table) + indices, penalty)
    )


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    drop_share: float | None = None,
    max_examples: int = 10_000,
    pairs_per_example: int = 10,
    penalty: float = 1e-3,
) -> QualityModel:
    """Fit a model on pairs that prefer the document with the higher label, and calibrate its threshold on ``docs``.

    Pairs are sampled from at most ``max_examples`` labelled documents; null labels are ignored. If ``drop_share`` is
    omitted, the threshold is the quantile that best separates examples with positive labels from the rest.
    If all labels are equal there are no training pairs, and the model accepts every text that contains words.
    """
    sample = sample_labelled_docs(
        docs, labels, max_examples, id_col, text_col, label_col
    )
    sample = sample.select(
        "doc",
        F.col("label").cast("double"),
        "weight",
        _features_column("text").alias("features"),
    )
    table = sample.toArrow().sort_by([("label", "ascending"), ("doc", "ascending")])
    features = _to_feature_matrix(table["features"])
    label_values = table["label"].to_numpy()
    better_idx, worse_idx = _sample_preference_pairs(label_values, pairs_per_example)
    model = QualityModel(fit_bradley_terry(features, better_idx, worse_idx, penalty))
    if not len(better_idx):
        return replace(model, cut=-STRENGTH_LIMIT / 2)
    thresholds, shares = model.quantiles(docs, text_col=text_col)
    if drop_share is None:
        best_idx = _select_threshold(
            thresholds,
            model.strengths_of(features),
            label_values > 0,
            table["weight"].to_numpy(),
        )
        drop_share = shares[best_idx]
    return model.cut_at(thresholds, shares, drop_share)


def fit_bradley_terry(
    features: np.ndarray, better_idx: np.ndarray, worse_idx: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimise L2-regularised mean logistic loss on ``features[better_idx] - features[worse_idx]``."""
    features, n_pairs = features.astype(np.float64), max(len(better_idx), 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = features @ weights
        margins = strengths[better_idx] - strengths[worse_idx]
        residuals = sigmoid(-margins) / n_pairs
        strength_grad = np.bincount(worse_idx, residuals, len(features)) - np.bincount(
            better_idx, residuals, len(features)
        )
        loss = (
            np.logaddexp(0, -margins).sum() / n_pairs + penalty / 2 * weights @ weights
        )
        return loss, strength_grad @ features + penalty * weights

    return minimize(objective, np.zeros(features.shape[1]), max_steps=200)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Texts without words get an all-zero row.

    Character, word and repetition metrics are scaled to between 0 and 1. Each is expanded into piecewise-linear ramp
    features, so that a linear model can penalise both low and high values. Hashed word frequencies are appended.
    """
    words = Words.split(texts)
    spellings = words.spellings
    n_words = np.maximum(words.lengths, 1)

    # Compute word-level statistics once per distinct (text, word) pair.
    vocab_size = max(len(words.vocabulary), 1)
    pair_keys, counts = np.unique(
        words.texts * vocab_size + words.ids, return_counts=True
    )
    text_ids, word_ids = np.divmod(pair_keys, vocab_size)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, counts * word_values[word_ids], len(texts))

    categories = (
        map_code_points(spellings.code_points, _category_index)
        + (len(_UNICODE_CATEGORIES) + 1) * expand_runs(spellings.lengths)[0]
    )
    categories = (
        np.bincount(categories, minlength=vocab_size * (len(_UNICODE_CATEGORIES) + 1))
        .reshape(vocab_size, -1)
        .T.copy()
    )
    n_characters = np.maximum(sum_per_text(spellings.lengths), 1)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_ids, counts)
    bigram_starts = np.flatnonzero(np.diff(words.texts) == 0)
    bigrams = (
        mix(
            words.ids[bigram_starts].astype(np.int64) * vocab_size
            + words.ids[bigram_starts + 1]
        )
        >> 20
    )
    bigrams = np.sort(words.texts[bigram_starts].astype(np.uint64) << 44 | bigrams)
    n_bigrams = np.bincount(
        (bigrams[run_starts(bigrams)] >> 44).astype(np.int64), minlength=len(texts)
    )
    repeat_text_ids = words.texts[
        bigram_starts[words.ids[bigram_starts] == words.ids[bigram_starts + 1]]
    ]

    metrics = np.column_stack(
        [
            *(
                np.sqrt(sum_per_text(char_counts) / n_characters)
                for char_counts in categories
            ),
            np.log(n_characters / n_words + 1e-9) / np.log(32),
            np.log(n_words) / np.log(1024),
            sum_per_text(spellings.lengths <= 3) / n_words,
            sum_per_text(categories[0] + categories[1] == 0) / n_words,
            np.sqrt(top_word_counts / n_words),
            np.bincount(text_ids, minlength=len(texts)) / n_words,
            (1 + n_bigrams) / n_words,
            np.bincount(repeat_text_ids, minlength=len(texts)) / n_words,
            np.sqrt(pc.count_substring(texts, "\n").to_numpy() / n_words),
        ]
    )
    ramps = np.clip(
        metrics[:, :, None] * _NUM_RAMPS - np.arange(_NUM_RAMPS), 0, 1
    ).reshape(len(texts), -1)
    buckets = (
        text_ids * _WORD_BUCKETS
        + (spellings.hashes() % _WORD_BUCKETS).astype(np.int64)[word_ids]
    )
    frequencies = (
        np.bincount(buckets, counts, len(texts) * _WORD_BUCKETS).reshape(len(texts), -1)
        / n_words[:, None]
    )
    return (np.hstack([ramps, frequencies]) * (words.lengths > 0)[:, None]).astype(
        np.float32
    )


def _category_index(character: str) -> int:
    """Return the index of a character's category in :data:`_UNICODE_CATEGORIES`, or its length if none matches."""
    return [*map(category(character).startswith, _UNICODE_CATEGORIES), True].index(True)


def _features_column(text_col: str) -> Column:
    def featurize_batch(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return to_list_array(
            np.full(len(features), features.shape[1]), features.ravel()
        )

    return map_texts(text_col, featurize_batch, "ARRAY<FLOAT>")


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    n_features = extract_text_features(pa.array([""])).shape[1]
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(features), n_features)
    )


def _sample_preference_pairs(
    labels: np.ndarray, pairs_per_example: int
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly pair examples with different labels and return (better, worse) indices. ``labels`` must be sorted."""
    anchors = np.repeat(np.arange(len(labels)), pairs_per_example)
    start, end = (
        np.searchsorted(labels, labels[anchors], side) for side in ("left", "right")
    )
    n_candidates = len(labels) - (end - start)
    draws = (np.random.default_rng(0).random(len(anchors)) * n_candidates).astype(
        np.int64
    )
    pairs = np.stack([anchors, np.where(draws < start, draws, draws + end - start)])[
        :, n_candidates > 0
    ]
    return pairs.max(0), pairs.min(0)


def _select_threshold(
    thresholds: np.ndarray,
    strengths: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
) -> int:
    """Return the index of the threshold with the lowest weighted logistic loss, which favours a wide margin."""
    signs = np.where(is_positive, 1, -1)
    return int(
        np.argmin(
            [
                weights @ np.logaddexp(0, signs * (threshold - strengths))
                for threshold in thresholds
            ]
        )
    )
