"""Exchange clustering: move each word to the class that most increases the likelihood of a class bigram model.

Words are represented as 32-bit IDs. ID 0 is the boundary token between texts and is the only member of class 0.
Each round makes two passes over the neighbour counts: one aggregates the class bigram counts, and the other reassigns
half of the words based on those counts (Uszkoreit and Brants, 2008). Reassignments within a round are independent of
each other, so the result does not depend on partitioning. The neighbour counts stay in a DataFrame; the only per-word
state sent to the tasks is the class assignment, which takes one byte per word for up to 256 classes.
"""

from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldtrail.llm.arrays import (
    Sparse,
    pack_binary_array,
    unpack_binary_array,
    mix,
    run_starts,
)
from coldtrail.llm.batches import coalesce_small_partitions, split_batches, sum_arrays
from coldtrail.workspace import materialize

BOUNDARY = 0
#: The dtype of word IDs. A text is encoded as a sequence of IDs terminated by the boundary token.
WORD_DTYPE = np.dtype("<i4")
_COUNT_DTYPE = np.dtype("<i8")
_SLICES_PER_COUNT = 4
_MIN_SHARDS = 1024
_WORDS_PER_SHARD = 1024
_MIN_GAIN = 1e-6


def exchange_clustering(
    sequences: DataFrame, n_words: int, n_classes: int, rounds: int
) -> np.ndarray:
    """Return the class of each word, given texts encoded as word IDs in the binary column ``words``."""
    neighbours = materialize(_build_neighbour_lists(sequences, n_words))
    classes = np.concatenate([[BOUNDARY], 1 + np.arange(n_words - 1) % (n_classes - 1)])
    classes = classes.astype(np.min_scalar_type(n_classes - 1))
    counts = _count_class_bigrams(neighbours, classes, n_classes)
    best = (log_likelihood(counts), classes)
    for round_idx in range(rounds):
        classes = _run_exchange_round(neighbours, classes, counts, round_idx)
        counts = _count_class_bigrams(neighbours, classes, n_classes)
        best = max(
            best, (log_likelihood(counts), classes), key=lambda candidate: candidate[0]
        )
    return best[1]


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood from the class bigram counts."""
    return (
        _x_log_x(counts).sum()
        - _x_log_x(counts.sum(0)).sum()
        - _x_log_x(counts.sum(1)).sum()
    )


def move_gains(
    counts: np.ndarray,
    current_class: np.ndarray | int,
    before: np.ndarray,
    after: np.ndarray,
    self_counts: np.ndarray | float,
) -> np.ndarray:
    """Return the change in :func:`log_likelihood` from moving a word from ``current_class`` to each class.

    ``before`` and ``after`` count the preceding and following words by class, excluding the word itself.
    ``self_counts`` counts the bigrams in which the word follows itself. All four may be batched, with one row per word.
    """
    shape = np.shape(before)
    current_classes = np.atleast_1d(current_class)
    self_counts = np.reshape(self_counts, (-1, 1))
    before, after = np.atleast_2d(before, after)
    is_current = current_classes[:, None] == np.arange(len(counts))

    def compute_insertion_gains(
        class_counts: np.ndarray, increments: np.ndarray
    ) -> np.ndarray:
        deltas = _x_log_x_delta(class_counts, increments)
        contributions = np.broadcast_to(increments, deltas.shape)[is_current]
        deltas[is_current] = _x_log_x_delta(
            class_counts[current_classes] - contributions, contributions
        )
        return deltas

    gains = _row_gains(counts, current_classes, after, before) + _row_gains(
        counts.T, current_classes, before, after
    )
    gains += compute_insertion_gains(counts.diagonal(), before + after + self_counts)
    gains -= compute_insertion_gains(
        counts.sum(1), after.sum(1, keepdims=True) + self_counts
    )
    gains -= compute_insertion_gains(
        counts.sum(0), before.sum(1, keepdims=True) + self_counts
    )
    return (gains - gains[is_current][:, None]).reshape(shape)


def _row_gains(
    counts: np.ndarray,
    current_classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
) -> np.ndarray:
    """Return each word's gain from the off-diagonal cells in each class's row of ``counts``.

    Most words have few neighbours and share (class, count) pairs with other words, so each distinct term is computed once.
    """
    word_idx = np.arange(len(current_classes))
    n_classes = len(counts)
    rows, columns = np.nonzero(
        (after > 0) & (current_classes[:, None] != np.arange(n_classes))
    )
    n = after[rows, columns]
    unique_keys, inverse = np.unique(
        n.astype(np.int64) * n_classes + columns, return_inverse=True
    )
    terms = _x_log_x_delta(
        counts.T[unique_keys % n_classes], unique_keys[:, None] // n_classes
    )
    terms[np.arange(len(unique_keys)), unique_keys % n_classes] = 0
    gains = (
        Sparse(
            rows, inverse, np.ones(len(rows)), (len(current_classes), len(unique_keys))
        )
        @ terms
    )
    gains += _x_log_x_delta(
        counts.T[current_classes] - before, after[word_idx, current_classes][:, None]
    )
    gains[word_idx, current_classes] = np.bincount(
        rows,
        _x_log_x_delta(counts[current_classes[rows], columns] - n, n),
        len(current_classes),
    )
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _build_neighbour_lists(sequences: DataFrame, n_words: int) -> DataFrame:
    """Return one row per word with its packed neighbours (``after``, ``before``) and counts (``n_after``, ``n_before``).

    Counts are pre-aggregated before the shuffle and merged incrementally after it, so even the most frequent word costs
    no more than its neighbour list. They are shuffled in shards of words, because most words have too few neighbours
    per batch to justify the overhead of a row.
    """
    n_shards = max(_MIN_SHARDS, n_words // _WORDS_PER_SHARD)
    shard_size = -(-n_words // n_shards)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batched(split_batches(batches, "words"), _SLICES_PER_COUNT):
            words = np.concatenate(
                [unpack_binary_array(chunk["words"], WORD_DTYPE)[1] for chunk in chunks]
            )
            slots = (words % n_shards).astype(np.int64) * shard_size + words // n_shards
            # Within a shard, a word's successor list has an even ID and its predecessor list has the next odd ID.
            for side, shift in enumerate((-1, 1)):
                pair_keys, counts = np.unique(
                    (2 * slots + side) * n_words + np.roll(words, shift),
                    return_counts=True,
                )
                list_ids, neighbour_ids = np.divmod(pair_keys, n_words)
                shards, list_ids = np.divmod(list_ids, 2 * shard_size)
                starts, columns = run_starts(shards), {
                    "lists": list_ids,
                    "others": neighbour_ids,
                    "n": counts,
                }
                lengths = np.diff(starts, append=len(shards))
                packed = {
                    name: pack_binary_array(lengths, values.astype(WORD_DTYPE))
                    for name, values in columns.items()
                }
                yield pa.record_batch({"shard": shards[starts]} | packed)

    def iter_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in split_batches(batches, "others"):
            shards = batch["shard"].to_numpy()
            for start, end in pairwise([*run_starts(shards).tolist(), len(batch)]):
                list_ids, neighbour_ids, counts = (
                    unpack_binary_array(column, WORD_DTYPE)[1]
                    for column in batch[start:end].columns[1:]
                )
                yield shards[start], list_ids.astype(
                    np.int64
                ) * n_words + neighbour_ids, counts

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, partials in groupby(iter_partial_counts(batches), itemgetter(0)):
            pair_keys = counts = np.zeros(0, _COUNT_DTYPE)
            for _, new_keys, new_counts in partials:
                pair_keys = np.concatenate([pair_keys, new_keys])
                counts = np.concatenate([counts, new_counts])
                order = np.argsort(pair_keys, kind="stable")
                starts = run_starts(pair_keys[order])
                pair_keys = pair_keys[order[starts]]
                counts = np.add.reduceat(counts[order], starts)
            list_ids, neighbour_ids = np.divmod(pair_keys, n_words)
            lengths = np.bincount(list_ids, minlength=2 * shard_size).reshape(-1, 2)
            used_slots = np.flatnonzero(lengths.any(1))
            columns = {"word": used_slots * n_shards + shard}
            for side, name in enumerate(("after", "before")):
                side_mask = list_ids & 1 == side
                columns[name] = pack_binary_array(
                    lengths[used_slots, side],
                    neighbour_ids[side_mask].astype(WORD_DTYPE),
                )
                columns[f"n_{name}"] = pack_binary_array(
                    lengths[used_slots, side], counts[side_mask]
                )
            yield pa.record_batch(columns)

    partial_counts = sequences.mapInArrow(
        count_bigrams, "shard BIGINT, lists BINARY, others BINARY, n BINARY"
    )
    by_shard = partial_counts.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(
        merge_counts,
        "word BIGINT, after BINARY, n_after BINARY, before BINARY, n_before BINARY",
    )


def _count_context_classes(
    batch: pa.RecordBatch, side: str, classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's ``before`` or ``after`` class counts and its ``self_counts``, as used by :func:`move_gains`."""
    words, (lengths, neighbour_ids) = batch["word"].to_numpy(), unpack_binary_array(
        batch[side], WORD_DTYPE
    )
    rows, (_, counts) = np.repeat(np.arange(len(words)), lengths), unpack_binary_array(
        batch[f"n_{side}"], _COUNT_DTYPE
    )
    class_counts = np.bincount(
        rows * n_classes + classes[neighbour_ids], counts, len(words) * n_classes
    ).reshape(-1, n_classes)
    self_idx = np.flatnonzero(
        neighbour_ids == np.repeat(words.astype(WORD_DTYPE), lengths)
    )
    self_counts = np.bincount(rows[self_idx], counts[self_idx], len(words))
    class_counts[np.arange(len(words)), classes[words]] -= self_counts
    return class_counts, self_counts


def _count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in split_batches([batch], "after"):
            (lengths, neighbour_ids), (_, counts) = unpack_binary_array(
                chunk["after"], WORD_DTYPE
            ), unpack_binary_array(chunk["n_after"], _COUNT_DTYPE)
            row_offsets = np.repeat(
                classes[chunk["word"].to_numpy()].astype(np.int64) * n_classes, lengths
            )
            acc += np.bincount(
                row_offsets + classes[neighbour_ids], counts, acc.size
            ).reshape(acc.shape)

    return sum_arrays(
        neighbours.select("word", "after", "n_after"),
        (n_classes, n_classes),
        accumulate,
    )


def _run_exchange_round(
    neighbours: DataFrame, classes: np.ndarray, counts: np.ndarray, round_idx: int
) -> np.ndarray:
    def find_best_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "after"):
            words = batch["word"].to_numpy()
            # Split the words by hash so that each is eligible exactly once per pair of rounds.
            is_eligible = (
                mix(words + len(classes) * (round_idx // 2)) % 2 == round_idx % 2
            ) & (words != BOUNDARY)
            if not is_eligible.any():
                continue
            batch = batch.filter(is_eligible)
            words = words[is_eligible]
            before, _ = _count_context_classes(batch, "before", classes, len(counts))
            gains = move_gains(
                counts,
                classes[words],
                before,
                *_count_context_classes(batch, "after", classes, len(counts)),
            )
            gains[:, BOUNDARY] = -np.inf
            moves = {
                "word": words.astype(WORD_DTYPE),
                "target": gains.argmax(1).astype(np.int16),
            }
            yield pa.record_batch(moves).filter(gains.max(1) > _MIN_GAIN)

    moves = (
        coalesce_small_partitions(neighbours)
        .mapInArrow(find_best_moves, "word INT, target SMALLINT")
        .toArrow()
    )
    new_classes = classes.copy()
    new_classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
    return new_classes
