"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

A word's features are the word itself, its affixes, its character trigrams, and its membership in each language's
lexicon. Learned transition weights model how often a text switches language. Forward-backward gives every word a
probability for each language, so a code-switched text gets one segment per single-language span.

Training needs only document-level labels: word spans are concatenated into synthetic mixed-language sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrail.llm.arrays import (
    Sparse,
    to_list_array,
    to_struct_array,
    expand_runs,
    mix,
    lengths_to_offsets,
    lookup_indices,
    run_starts,
)
from coldtrail.llm.batches import map_texts, split_batches, sanitize_text
from coldtrail.llm.documents import sample_labelled_docs
from coldtrail.llm.fitting import minimize
from coldtrail.llm.words import NOT_LETTERS, SubwordHasher, Words
from coldtrail.workspace import materialize

UNDETERMINED = "und"
HASHED_FEATURES = 1 << 18
_AFFIX_LENGTHS = (1, 2, 3, 4)
_SPAN_LENGTH_RANGE = (3, 40)
_SPANS_PER_SEQUENCE = 3
_BLOCK_WORDS = 1024
_MIN_LEXICON_COUNT = 3
_RESULT_SCHEMA = """
    lang STRING, score DOUBLE,
    segments ARRAY<STRUCT<lang: STRING, first_word: INT, last_word: INT, score: DOUBLE>>"""


@dataclass(frozen=True)
class Lexicons:
    """Sorted hashes of frequent words, with a membership flag per word and language."""

    words: np.ndarray
    listed: np.ndarray

    def features(self, hasher: SubwordHasher) -> Sparse:
        """Build one row per vocabulary word: hashed subword features, then one lexicon indicator per language."""
        subwords = [hasher.wholes(), hasher.ngrams(3)]
        subwords += [
            affixes(n)
            for affixes in (hasher.prefixes, hasher.suffixes)
            for n in _AFFIX_LENGTHS
        ]
        rows, hashes = map(np.concatenate, zip(*subwords))
        lexicon_indices = lookup_indices(self.words, subwords[0][1].view(np.int64))
        known_rows = np.flatnonzero(lexicon_indices >= 0)
        entries, languages = np.nonzero(self.listed[lexicon_indices[known_rows]])
        rows = np.concatenate([rows, known_rows[entries]])
        columns = np.concatenate(
            [(hashes % HASHED_FEATURES).astype(np.int64), HASHED_FEATURES + languages]
        )
        shape = (len(lexicon_indices), HASHED_FEATURES + self.listed.shape[1])
        return Sparse(rows, columns, np.ones(len(rows), np.float32), shape)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicons: Lexicons
    weights: np.ndarray
    transitions: np.ndarray

    def label(
        self, docs: DataFrame, *, text_col: str = "text", output_col: str = "language"
    ) -> DataFrame:
        """Add a struct column with each text's ``lang``, ``score`` and ``segments``.

        ``lang`` is the language with the highest expected fraction of the words, and ``score`` is that fraction;
        ties go to the language that sorts first. A segment is a span of words with the same most likely language;
        its bounds are zero-based, inclusive word indices. Words without letters are skipped. A text that is null or
        has only such words is labelled ``und`` with score 0, as is every text if there was no training data.
        """
        return docs.withColumn(
            output_col, map_texts(text_col, self._label_texts, _RESULT_SCHEMA)
        )

    def _label_texts(self, texts: pa.Array) -> pa.Array:
        all_words = Words.split(texts).folded(NOT_LETTERS)
        words = all_words.without_empty()
        emissions = (self.lexicons.features(words.spellings) @ self.weights).take(
            words.ids, 0
        )
        marginals, _, _ = forward_backward(emissions, self.transitions, words.offsets)
        lang_scores = np.column_stack(
            [words.sum_by_text(column) for column in marginals.T]
        )
        lang_scores /= np.maximum(words.lengths, 1)[:, None]
        if self.languages == [UNDETERMINED]:
            lang_scores[:] = 0

        lang_names = pa.array([*self.languages, UNDETERMINED])
        predictions = marginals.argmax(1)
        positions = (all_words.filled() - all_words.offsets[words.texts]).astype(
            np.int32
        )
        bounds = np.append(
            run_starts(words.texts * len(lang_names) + predictions), len(predictions)
        )
        segments = to_struct_array(
            lang=lang_names.take(predictions[bounds[:-1]]),
            first_word=positions[bounds[:-1]],
            last_word=positions[bounds[1:] - 1],
            score=np.minimum(
                np.add.reduceat(_row_maxima(marginals), bounds[:-1]) / np.diff(bounds),
                1,
            ),
        )
        return to_struct_array(
            lang=lang_names.take(
                np.where(words.lengths, lang_scores.argmax(1), len(self.languages))
            ),
            score=np.minimum(lang_scores.max(1), 1),
            segments=to_list_array(
                np.bincount(words.texts[bounds[:-1]], minlength=len(texts)), segments
            ),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 4000,
    max_words: int = 250_000,
    lexicon_words: int = 10_000,
    penalty: float = 0.5,
    max_steps: int = 50,
) -> LanguageModel:
    """Train a language identification model on the documents that have a language label.

    A lexicon holds the words with a relative frequency of at least ``1 / lexicon_words`` in its language, so it has
    at most ``lexicon_words`` entries. The weights are fitted on a sample of whole documents, stratified equally by
    language. The sample has at most ``max_examples`` documents and stops growing once it reaches ``max_words`` words.
    """
    labelled = docs.select(
        F.col(id_col).alias("doc"),
        sanitize_text(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("label"),
    ).where("label IS NOT NULL")
    sample = sample_labelled_docs(
        labelled, labelled, max_examples, "doc", "text", "label"
    )
    sample = _limit_to_word_budget(materialize(sample), max_words)
    spans = (
        _split_into_spans(sample)
        .toArrow()
        .sort_by([("lot", "ascending"), ("label", "ascending")])
    )
    languages = sorted(set(spans["label"].to_pylist())) or [UNDETERMINED]
    lexicons = _build_lexicons(labelled, languages, lexicon_words)

    encoded = spans["words"].combine_chunks().flatten().dictionary_encode()
    lengths = spans["words"].combine_chunks().value_lengths().to_numpy()
    labels = np.repeat(np.searchsorted(languages, spans["label"].to_pylist()), lengths)
    offsets = np.unique(
        np.append(lengths_to_offsets(lengths)[::_SPANS_PER_SEQUENCE], len(labels))
    )
    sequences = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    features = lexicons.features(sequences.spellings)
    return LanguageModel(
        languages,
        lexicons,
        *fit_crf(features, sequences, labels, len(languages), penalty, max_steps),
    )


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    block_words: int = _BLOCK_WORDS,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-word label marginals, expected transition counts, and the summed log partition function.

    ``emissions`` has one row per word and one column per label, and ``offsets`` delimit the sequences. Sequences are
    split into blocks that are processed in lockstep, longest first, so that each step is one matrix product. Each
    block receives exact messages from the rest of its sequence, so ``block_words`` only affects performance.
    """
    sequence_ids, block_positions = expand_runs(-(-np.diff(offsets) // block_words))
    bounds = np.append(
        offsets[sequence_ids] + block_positions * block_words, offsets[-1]
    )
    row_max = _row_maxima(emissions)[:, None]
    exp_transitions = np.exp(transitions)
    potentials = np.exp(emissions - row_max, dtype=np.float64)
    prev_forward, incoming, last_backward = _block_messages(
        potentials, exp_transitions, bounds, block_positions
    )

    blocks, active_counts, order = _schedule_blocks(bounds[:-1], np.diff(bounds))
    starts = lengths_to_offsets(active_counts).tolist()
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    potentials = potentials.take(order, 0)
    forward = potentials.copy()
    backward = np.empty_like(potentials)
    scales = np.ones((len(order), 1))
    forward[: len(blocks)] *= incoming[blocks]
    backward[inverse_order[bounds[1:] - 1]] = last_backward
    ones = np.ones((len(exp_transitions), 1))
    expected_counts = np.zeros_like(exp_transitions)

    for step, (start, end) in enumerate(pairwise(starts)):
        current = forward[start:end]
        if step:
            current *= forward[starts[step - 1] : starts[step - 1] + end - start].dot(
                exp_transitions
            )
        current /= np.dot(current, ones, scales[start:end])
    potentials /= scales
    for prev_start, start, end in reversed(list(zip(starts, starts[1:], starts[2:]))):
        current = potentials[start:end]
        previous = slice(prev_start, prev_start + end - start)
        current *= backward[start:end]
        np.dot(current, exp_transitions.T, backward[previous])
        expected_counts += forward[previous].T.dot(current)

    expected_counts += prev_forward[blocks].T @ (
        potentials[: len(blocks)] * backward[: len(blocks)]
    )
    forward *= backward
    return (
        forward.take(inverse_order, 0),
        exp_transitions * expected_counts,
        np.log(scales).sum() + row_max.sum(),
    )


def _row_maxima(matrix: np.ndarray) -> np.ndarray:
    """Compute each row's maximum column by column, since NumPy is slow to reduce many short rows."""
    return reduce(np.maximum, matrix.T)


def _schedule_blocks(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the blocks by descending length, the number active at each step, and word indices in step-major order."""
    blocks = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps, ranks = expand_runs(active_counts)
    return blocks, active_counts, starts[blocks].take(ranks) + steps


def _block_messages(
    potentials: np.ndarray,
    exp_transitions: np.ndarray,
    bounds: np.ndarray,
    block_positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each block's boundary messages, given its position in its sequence.

    Returns the forward vector of the preceding word, the incoming weights of the first word, and the backward vector
    of the last word. Each block of a split sequence is reduced to one transfer matrix from its first label to its last.
    """
    shape = (len(block_positions), len(exp_transitions))
    non_initial = np.flatnonzero(block_positions)
    prev_forward = np.zeros(shape)
    incoming = np.ones(shape)
    last_backward = np.ones(shape)
    split_blocks = np.union1d(non_initial - 1, non_initial)
    blocks, active_counts, order = _schedule_blocks(
        bounds[split_blocks], np.diff(bounds)[split_blocks]
    )
    transfers = np.tile(np.eye(len(exp_transitions)), (len(split_blocks), 1, 1))
    ordered_potentials = potentials.take(order, 0)[:, None]
    for step, (start, end) in enumerate(
        pairwise(lengths_to_offsets(active_counts).tolist())
    ):
        current = transfers[: end - start]
        np.multiply(
            (
                current.reshape(-1, len(exp_transitions))
                .dot(exp_transitions)
                .reshape(current.shape)
                if step
                else current
            ),
            ordered_potentials[start:end],
            current,
        )
        current /= np.einsum("bij->b", current)[:, None, None]

    transfer_index = np.zeros(len(block_positions), np.int64)
    transfer_index[split_blocks[blocks]] = np.arange(len(split_blocks))
    by_position = [
        non_initial[block_positions[non_initial] == pos]
        for pos in range(1, block_positions.max(initial=0) + 1)
    ]
    for block_ids in by_position:
        forward = np.einsum(
            "bi,bij->bj",
            incoming[block_ids - 1],
            transfers[transfer_index[block_ids - 1]],
        )
        prev_forward[block_ids] = forward / forward.sum(1, keepdims=True)
        incoming[block_ids] = prev_forward[block_ids] @ exp_transitions
    for block_ids in reversed(by_position):
        backward = (
            np.einsum(
                "bij,bj->bi",
                transfers[transfer_index[block_ids]],
                last_backward[block_ids],
            )
            @ exp_transitions.T
        )
        last_backward[block_ids - 1] = backward / (
            backward * prev_forward[block_ids]
        ).sum(1, keepdims=True)
    return prev_forward, incoming, last_backward


def fit_crf(
    features: Sparse,
    sequences: Words,
    labels: np.ndarray,
    n_labels: int,
    penalty: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and transitions that maximise the likelihood of ``labels`` under a Gaussian prior (L2 penalty).

    ``features`` has one row for each word in the vocabulary of ``sequences``.
    """
    used_features, columns = np.unique(features.columns, return_inverse=True)
    matrix = Sparse(
        features.rows,
        columns,
        features.values.astype(np.float64),
        (features.shape[0], len(used_features)),
    )
    one_hot = np.eye(n_labels)[labels]
    observed_counts = np.zeros((n_labels, n_labels))
    bigram_starts = np.flatnonzero(np.diff(sequences.texts) == 0)
    np.add.at(observed_counts, (labels[bigram_starts], labels[bigram_starts + 1]), 1)
    # Frequent features have steep gradients; diagonal preconditioning evens this out and converges much faster.
    feature_counts = matrix.T @ np.bincount(
        sequences.ids, minlength=matrix.shape[0]
    ).astype(np.float64)
    scales = 1 / np.sqrt(
        penalty
        + 0.01
        * np.vstack([np.repeat(feature_counts[:, None], n_labels, 1), observed_counts])
    )

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = x.reshape(scales.shape) * scales
        weights = parameters[: len(used_features)]
        transitions = parameters[len(used_features) :]
        emissions = (matrix @ weights).take(sequences.ids, 0)
        marginals, expected_counts, log_partition = forward_backward(
            emissions, transitions, sequences.offsets
        )
        loss = (
            log_partition
            - (emissions * one_hot).sum()
            - (transitions * observed_counts).sum()
        )
        errors = np.column_stack(
            [
                np.bincount(sequences.ids, col, matrix.shape[0])
                for col in (marginals - one_hot).T
            ]
        )
        gradient = (
            np.vstack([matrix.T @ errors, expected_counts - observed_counts])
            + penalty * parameters
        )
        return (
            loss + penalty / 2 * np.square(parameters).sum(),
            (gradient * scales).ravel(),
        )

    fitted = (
        minimize(objective, np.zeros(scales.size), max_steps, tolerance=1e-4).reshape(
            scales.shape
        )
        * scales
    )
    weights = np.zeros((features.shape[1], n_labels), np.float32)
    weights[used_features] = fitted[: len(used_features)]
    return weights, fitted[len(used_features) :]


def _split_letter_words(texts: pa.Array) -> Words:
    return Words.split(texts).folded(NOT_LETTERS).without_empty()


def _limit_to_word_budget(sample: DataFrame, max_words: int) -> DataFrame:
    """Keep each label's documents in hash order until its equal share of ``max_words`` is reached."""
    word_count = F.regexp_count("text", F.lit(r"\S+"))
    doc_sizes = sample.select("doc", "label", word_count.alias("size"))
    preceding_words = F.sum("size").over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc"), "doc")
    ) - F.col("size")
    quota = max_words / max(sample.select("label").distinct().count(), 1)
    return sample.join(
        F.broadcast(
            doc_sizes.withColumn("before", preceding_words).where(
                F.col("before") < quota
            )
        ),
        ["doc", "label"],
    )


def _split_into_spans(sample: DataFrame) -> DataFrame:
    """Split each text into spans of ``words`` with its ``label``. ``lot`` is a hash that sets concatenation order."""
    min_length, max_length = _SPAN_LENGTH_RANGE

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _split_letter_words(batch["text"])
            # Split each chunk of min_length + max_length words once, at a position derived from its hash.
            chunk_ids, positions = np.divmod(
                expand_runs(words.lengths)[1], min_length + max_length
            )
            hashes = mix(
                mix(batch["doc"].to_numpy()[words.texts]) + chunk_ids.astype(np.uint64)
            )
            starts = np.flatnonzero(
                (positions == 0)
                | (positions == min_length + hashes % (max_length - min_length + 1))
            )
            yield pa.record_batch(
                {
                    "lot": mix(
                        hashes[starts] + positions[starts].astype(np.uint64)
                    ).view(np.int64),
                    "label": batch["label"].take(words.texts[starts]),
                    "words": to_list_array(
                        np.diff(starts, append=len(positions)),
                        words.vocabulary.take(words.ids),
                    ),
                }
            )

    return sample.select("doc", "label", "text").mapInArrow(
        split_partition, "lot BIGINT, label STRING, words ARRAY<STRING>"
    )


def _build_lexicons(
    labelled: DataFrame, languages: list[str], lexicon_words: int
) -> Lexicons:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _split_letter_words(batch["text"])
            pairs = (
                words.ids.astype(np.int64) * len(languages)
                + batch["language"].to_numpy()[words.texts]
            )
            pairs, n = np.unique(pairs, return_counts=True)
            hashes = words.spellings.hashes().view(np.int64)[pairs // len(languages)]
            yield pa.record_batch(
                {"word": hashes, "language": pairs % len(languages), "n": n}
            )

    texts = labelled.select(
        "text",
        (F.array_position(F.lit(languages), F.col("label")) - 1).alias("language"),
    )
    counts = texts.where("language >= 0").mapInArrow(
        count_words, "word BIGINT, language BIGINT, n BIGINT"
    )
    counts = materialize(counts.groupBy("word", "language").agg(F.sum("n").alias("n")))
    totals = dict(counts.groupBy("language").sum("n").collect())
    min_counts = [
        max(totals.get(lang_id, 0) / lexicon_words, _MIN_LEXICON_COUNT)
        for lang_id in range(len(languages))
    ]
    frequent_words = counts.where(
        F.col("n") >= F.get(F.lit(min_counts), F.col("language").cast("int"))
    ).toArrow()
    words, word_indices = np.unique(
        frequent_words["word"].to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(words), len(languages)), bool)
    membership[word_indices, frequent_words["language"].to_numpy()] = True
    return Lexicons(words, membership)
