"""Perplexity under a class-based n-gram model (Brown et al., 1992).

``P(word | history) = P(class | previous classes) * P(word | class)``. Transitions use Witten-Bell interpolation.
Emissions use absolute discounting, which reserves probability mass in each class for out-of-vocabulary (OOV) words. A
byte bigram model fitted on the vocabulary distributes that mass by spelling, so gibberish gets a low probability.

The vocabulary is a table of exact counts and may be any size. The most frequent words (the head) are broadcast; the
rest (the tail) are looked up with a join, which therefore has no hot keys. Every word with enough contexts is clustered
individually, however it is looked up. Rare and OOV words have too few contexts and are clustered in suffix buckets.
"""

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import (
    pack_binary_array,
    to_list_array,
    to_struct_array,
    unpack_binary_array,
    lengths_to_offsets,
)
from coldtrail.llm.batches import map_texts, split_batches, sum_arrays, sanitize_text
from coldtrail.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    with_result_column,
)
from coldtrail.llm.ranks import with_rank
from coldtrail.llm.word_classes import BOUNDARY, WORD_DTYPE, exchange_clustering
from coldtrail.llm.words import SubwordHasher, Words
from coldtrail.workspace import materialize, scratch_scope

DISCOUNT = 0.75
MAX_TRANSITIONS = 1 << 24
_SUFFIX_LENGTH = 3
_SUFFIX_BUCKETS = 1024
_WORD_BOUNDARY = 256
_ENCODED_SCHEMA = "codes BINARY, others ARRAY<STRING>, endings BINARY, spellings BINARY"
_SUMS_SCHEMA = f"""
    {DOC_KEY_SCHEMA}, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, log_probability DOUBLE, log_spellings DOUBLE"""
_LOG_DTYPE = np.dtype("<f4")


@dataclass(frozen=True)
class FrequentWords:
    """The head of the vocabulary, sorted by descending count.

    The top ``clustered`` words of the vocabulary are clustered individually. This may exceed the size of the head.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int

    @property
    def n_units(self) -> int:
        """Number of clustering units: the text boundary, the individually clustered words and the suffix buckets."""
        return 1 + self.clustered + _SUFFIX_BUCKETS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank and unit ID. Words outside the head get rank -1 and their suffix bucket's unit."""
        ranks = pc.index_in(words, self.words.cast(words.type)).fill_null(-1).to_numpy()
        has_own_unit = (ranks >= 0) & (ranks < self.clustered)
        return ranks, np.where(has_own_unit, 1 + ranks, self.ending_units(words))

    def encode(self, texts: pa.Array, byte_steps: np.ndarray | None = None) -> pa.Array:
        """Encode each text as token ``codes``, distinct tail words (``others``) and their suffix units (``endings``).

        Code 0 is the text boundary. Codes from 1 up index the head, and codes from -1 down index the text's ``others``.
        If the byte bigram log probabilities ``byte_steps`` are given, ``spellings`` holds each tail word's total.
        """
        words = _split_lowercase_words(texts)
        ranks, units = self.look_up(words.vocabulary)
        codes = (ranks + 1).astype(WORD_DTYPE)[words.ids]
        vocab_size = max(len(ranks), 1)
        tail_positions = np.flatnonzero(codes == 0)
        row_ids = np.searchsorted(words.offsets, tail_positions, "right") - 1
        pairs, inverse = np.unique(
            row_ids * vocab_size + words.ids[tail_positions], return_inverse=True
        )
        lengths = np.bincount(pairs // vocab_size, minlength=words.n_texts)
        codes[tail_positions] = lengths_to_offsets(lengths)[row_ids] - inverse - 1
        spellings = pa.nulls(len(texts), pa.binary())
        if byte_steps is not None:
            row_ids, bigrams = _byte_bigrams(words.vocabulary)
            spellings = pack_binary_array(
                lengths,
                np.bincount(row_ids, byte_steps[bigrams])[pairs % vocab_size].astype(
                    _LOG_DTYPE
                ),
            )
        return to_struct_array(
            codes=pack_binary_array(
                words.lengths + 1, np.insert(codes, words.offsets[1:], BOUNDARY)
            ),
            others=to_list_array(lengths, words.vocabulary.take(pairs % vocab_size)),
            endings=pack_binary_array(
                lengths, units[pairs % vocab_size].astype(WORD_DTYPE)
            ),
            spellings=spellings,
        )

    def tokens(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Decode :func:`_encode_texts` rows into text lengths and each token's unit, training count and tail index.

        Boundaries have count 0. Tail indices refer to the batch's tail words and are negative for all other tokens.
        """
        lengths, codes = unpack_binary_array(batch["codes"], WORD_DTYPE)
        tail_lengths, suffix_units = unpack_binary_array(batch["endings"], WORD_DTYPE)
        units = np.concatenate([[BOUNDARY], self.units, suffix_units], dtype=WORD_DTYPE)
        counts = np.concatenate(
            [[0], self.counts, np.zeros(len(suffix_units), np.int64)]
        )
        tail_starts = 1 + len(self.counts) + lengths_to_offsets(tail_lengths)[:-1]
        position, unit, count = (
            field.to_numpy() for field in batch["known"].flatten().flatten()
        )
        known_indices = position + np.repeat(
            tail_starts, batch["known"].value_lengths().fill_null(0)
        )
        units[known_indices], counts[known_indices] = (
            np.where(unit, unit, units[known_indices]),
            count,
        )
        indices = np.where(
            codes < 0, np.repeat(tail_starts - 1, lengths) - codes, codes
        )
        return lengths, units[indices], counts[indices], indices - 1 - len(self.counts)

    @cached_property
    def units(self) -> np.ndarray:
        """Unit ID of each word in the head."""
        n_clustered = min(self.clustered, len(self.words))
        return np.concatenate(
            [1 + np.arange(n_clustered), self.ending_units(self.words[n_clustered:])],
            dtype=WORD_DTYPE,
        )

    def ending_units(self, words: pa.Array) -> np.ndarray:
        buckets = (
            SubwordHasher(pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH)).hashes()
            % _SUFFIX_BUCKETS
        )
        return 1 + self.clustered + buckets.astype(np.int64)


@dataclass(frozen=True)
class ClassNgramModel:
    vocabulary: DataFrame
    frequent: FrequentWords
    unit_classes: np.ndarray
    ngram_counts: np.ndarray
    class_types: np.ndarray
    #: Byte bigram log10 probabilities: of each byte or word end, given the previous byte or word start.
    byte_steps: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_col: str = "text",
        order: int = 3,
        n_classes: int = 48,
        rounds: int = 10,
        min_count: int = 10,
        broadcast_words: int = 1 << 17,
    ) -> "ClassNgramModel":
        """Count and cluster the words in ``docs``, lowercasing ASCII letters and appending an end token to each text.

        Words seen at least ``min_count`` times are clustered individually. ``broadcast_words`` only controls how a word
        is looked up and does not affect scores. Duplicate rows are each counted.
        """
        if order < 2 or n_classes < 2 or n_classes**order > MAX_TRANSITIONS:
            raise ValueError(
                f"order and n_classes must be 2 or more, with at most {MAX_TRANSITIONS} class n-grams"
            )
        texts = docs.select(sanitize_text(text_col).alias("text"))
        word_counts = materialize(_count_words(texts))
        vocabulary, n_clustered = _assign_unit_ids(word_counts, min_count)
        top_words = _most_frequent_words(word_counts, broadcast_words)
        frequent = FrequentWords(
            top_words["word"].combine_chunks(),
            top_words["count"].to_numpy(),
            n_clustered,
        )

        def accumulate_ngrams(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in split_batches([batch], "words"):
                _, units = unpack_binary_array(chunk["words"], WORD_DTYPE)
                np.add.at(
                    acc.reshape(-1),
                    _encode_ngrams(classes[units], order, n_classes),
                    1.0,
                )

        with scratch_scope():
            sequences = _build_unit_sequences(texts, frequent, vocabulary)
            classes = exchange_clustering(
                sequences, frequent.n_units, n_classes, rounds
            )
            ngram_counts = sum_arrays(
                sequences, (n_classes,) * order, accumulate_ngrams
            )
        class_types = np.zeros(n_classes)
        for class_id, n_types in (
            _assign_classes(vocabulary, frequent, classes)
            .groupBy("class")
            .count()
            .collect()
        ):
            class_types[class_id] = n_types
        return cls(
            vocabulary,
            frequent,
            classes,
            ngram_counts,
            class_types,
            _fit_spelling_model(word_counts),
        )

    @property
    def train_tokens(self) -> int:
        return int(self.ngram_counts.sum())

    @property
    def class_tokens(self) -> np.ndarray:
        return self.ngram_counts.reshape(-1, len(self.class_types)).sum(0)

    def word_classes(self) -> DataFrame:
        """Return ``word``, ``count`` and ``class`` for every word in the training vocabulary."""
        return _assign_classes(self.vocabulary, self.frequent, self.unit_classes)

    def score(
        self,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        output_col: str = "likelihood",
    ) -> DataFrame:
        """Add a struct column with likelihood scores for each text.

        ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training.
        ``log10_probability`` comes from this model and ``unigram_log10_probability`` from add-one smoothed word counts;
        both treat all OOV words as one event, so they are comparable. ``perplexity`` also includes the spelling cost of
        OOV words and is the score to filter on. An empty or null text is scored as just the end token. A model fitted
        on an empty corpus gives all classes equal probability.
        """
        totals = self._sums(select_keyed_texts(docs, id_col, text_col)).dropDuplicates(
            DOC_KEY
        )
        distinct_tokens = int(self.class_types.sum()) + bool(self.train_tokens)
        log_total = float(np.log10(self.train_tokens + distinct_tokens + 1))
        scores = totals.select(
            *DOC_KEY,
            "n_tokens",
            "n_known",
            F.col("log_probability").alias("log10_probability"),
            F.pow(
                10.0,
                -(F.col("log_probability") + F.col("log_spellings"))
                / F.col("n_tokens"),
            ).alias("perplexity"),
            (F.col("log_counts") - F.col("n_tokens") * log_total).alias(
                "unigram_log10_probability"
            ),
        )
        joined, result_col = join_results(docs, id_col, text_col, scores)
        return with_result_column(joined, output_col, F.col(result_col), result_col)

    def _sums(self, texts: DataFrame) -> DataFrame:
        """Compute the token counts and log-probability sums needed to score each keyed text."""
        frequent = self.frequent
        unit_classes = self.unit_classes
        order = self.ngram_counts.ndim
        n_classes = len(self.class_types)
        n_end_tokens = self.class_tokens[BOUNDARY]
        emission_totals = np.where(
            np.arange(n_classes) == BOUNDARY, 1, np.maximum(self.class_tokens, 1)
        )
        log_transitions = np.log10(
            witten_bell(self.ngram_counts) / emission_totals
        ).reshape(-1)
        oov_mass = np.where(self.class_types, DISCOUNT * self.class_types, 1.0)

        def compute_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "codes"):
                lengths, units, counts, tail_indices = frequent.tokens(batch)
                spellings = np.zeros(len(units))
                is_oov = (counts == 0) & (tail_indices >= 0)
                spellings[is_oov] = unpack_binary_array(batch["spellings"], _LOG_DTYPE)[
                    1
                ][tail_indices[is_oov]]
                classes = unit_classes[units]
                starts = lengths_to_offsets(lengths)[:-1]
                emissions = np.log10(
                    np.where(counts, counts - DISCOUNT, oov_mass[classes])
                )
                transitions = log_transitions[_encode_ngrams(classes, order, n_classes)]
                sums = {
                    "n_tokens": lengths.astype(np.int64),
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64)
                    + bool(n_end_tokens),
                    "log_counts": np.add.reduceat(np.log10(counts + 1), starts)
                    + np.log10(n_end_tokens + 1),
                    "log_probability": np.add.reduceat(transitions + emissions, starts),
                    "log_spellings": np.add.reduceat(spellings, starts),
                }
                yield pa.record_batch({name: batch[name] for name in DOC_KEY} | sums)

        return _encode_texts(
            texts, frequent, self.vocabulary, self.byte_steps
        ).mapInArrow(compute_sums, _SUMS_SCHEMA)


def witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return the probability of the last index given the others, interpolated recursively with lower orders."""
    lower_order = witten_bell(counts.sum(0)) if counts.ndim > 1 else 1 / len(counts)
    n_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_types * lower_order) / (counts.sum(-1, keepdims=True) + n_types)


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts))


def _byte_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and integer ID of every byte bigram, including those at word boundaries."""
    lengths, word_bytes = unpack_binary_array(words, np.dtype("u1"))
    padded = np.insert(
        word_bytes.astype(np.int32), lengths_to_offsets(lengths), _WORD_BOUNDARY
    )
    return (
        np.repeat(np.arange(len(words)), lengths + 1),
        padded[:-1] * (_WORD_BOUNDARY + 1) + padded[1:],
    )


def _fit_spelling_model(vocabulary: DataFrame) -> np.ndarray:
    """Fit an add-one smoothed byte bigram model. Each word counts once, because OOV words resemble rare words."""

    def accumulate_bigrams(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc += np.bincount(_byte_bigrams(batch["word"])[1], minlength=acc.size).reshape(
            acc.shape
        )

    counts = 1 + sum_arrays(
        vocabulary.select("word"), (_WORD_BOUNDARY + 1,) * 2, accumulate_bigrams
    )
    return np.log10(counts / counts.sum(1, keepdims=True)).ravel()


def _assign_unit_ids(word_counts: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """Add a ``unit`` ID, from 1 by descending count or 0 below ``min_count``; also return the number of nonzero IDs."""
    is_common = F.col("count") >= min_count
    ranked = with_rank(word_counts.where(is_common), F.desc("count"), "word")
    if (n_clustered := ranked.count()) + _SUFFIX_BUCKETS >= np.iinfo(WORD_DTYPE).max:
        raise ValueError(
            f"{n_clustered} words to cluster do not fit into 32-bit numbers"
        )
    common_words = ranked.withColumn("unit", (F.col("rank") + 1).cast("int")).drop(
        "rank"
    )
    return (
        common_words.union(word_counts.where(~is_common).withColumn("unit", F.lit(0))),
        n_clustered,
    )


def _assign_classes(
    vocabulary: DataFrame, frequent: FrequentWords, unit_classes: np.ndarray
) -> DataFrame:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "word"):
            units = batch["unit"].to_numpy()
            classes = unit_classes[
                np.where(units, units, frequent.ending_units(batch["word"]))
            ]
            yield batch.drop_columns("unit").append_column(
                "class", pa.array(classes, pa.int32())
            )

    return vocabulary.mapInArrow(classify, "word STRING, count BIGINT, class INT")


def _encode_texts(
    texts: DataFrame,
    frequent: FrequentWords,
    vocabulary: DataFrame,
    byte_steps: np.ndarray | None = None,
) -> DataFrame:
    """Replace ``text`` with its encoded columns and ``known``, the vocabulary entries that match its tail words."""
    key_cols = [name for name in texts.columns if name != "text"]
    encode = partial(frequent.encode, byte_steps=byte_steps)
    encoded = texts.select(
        *key_cols, map_texts("text", encode, _ENCODED_SCHEMA).alias("coded")
    )
    encoded = materialize(
        encoded.select(
            F.monotonically_increasing_id().alias("row"), *key_cols, "coded.*"
        )
    )
    tail_words = encoded.select(
        "row", F.posexplode("others").alias("place", "word")
    ).join(vocabulary, "word")
    known_words = tail_words.repartition("row").groupBy("row")
    known_words = known_words.agg(
        F.collect_list(F.struct("place", "unit", "count")).alias("known")
    )
    return encoded.join(known_words, "row", "left").select(
        *key_cols, "codes", "endings", "spellings", "known"
    )


def _build_unit_sequences(
    texts: DataFrame, frequent: FrequentWords, vocabulary: DataFrame
) -> DataFrame:
    """Materialize each text's sequence of unit IDs in a ``words`` column."""

    def pack_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "codes"):
            lengths, units, *_ = frequent.tokens(batch)
            yield pa.record_batch({"words": pack_binary_array(lengths, units)})

    # Materialize the result in the caller's scope, so the encoded texts can be released as soon as it is written.
    caller_context = copy_context()
    with scratch_scope():
        encoded = _encode_texts(
            texts, frequent, vocabulary.where(F.col("unit") > len(frequent.words))
        )
        return caller_context.run(
            materialize, encoded.mapInArrow(pack_units, "words BINARY")
        )


def _encode_ngrams(tokens: np.ndarray, order: int, base: int) -> np.ndarray:
    """Encode the n-gram ending at each token as one integer in ``base``. Every text must end with a boundary token."""
    tokens = tokens.astype(np.int64)
    ngrams = tokens.copy()
    previous = tokens
    is_text_start = np.roll(tokens, 1) == BOUNDARY
    for lag in range(1, order):
        previous = np.where(is_text_start, BOUNDARY, np.roll(previous, 1))
        ngrams += previous * base**lag
    return ngrams


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _split_lowercase_words(batch["text"])
            counts = np.bincount(words.ids, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "count": counts}).filter(
                counts > 0
            )

    return (
        texts.mapInArrow(count_partition, "word STRING, count BIGINT")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _most_frequent_words(vocabulary: DataFrame, n: int) -> pa.Table:
    """Return the ``n`` most frequent words, using a histogram of the counts to prune most others before sorting."""
    histogram = (
        vocabulary.groupBy(F.length(F.bin("count")).alias("bits")).count().toArrow()
    )
    histogram = histogram.sort_by([("bits", "descending")])
    cutoff_bits = (
        histogram["bits"]
        .filter(np.cumsum(histogram["count"].to_numpy()) >= n)
        .to_pylist()
    )
    candidates = vocabulary.where(
        F.col("count") >= (1 << cutoff_bits[0] - 1 if cutoff_bits else 0)
    )
    return candidates.orderBy(F.desc("count"), "word").limit(n).toArrow()
