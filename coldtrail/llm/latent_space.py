"""A distributed sparse matrix of TF-IDF passage vectors, and its randomised singular value decomposition."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from coldtrail.llm.arrays import (
    Sparse,
    to_list_array,
    to_struct_array,
    expand_runs,
    lengths_to_offsets,
    run_starts,
)
from coldtrail.llm.batches import map_texts, slices, split_batches, sum_arrays
from coldtrail.llm.words import rough_word_hashes

# Feature hashing into a fixed number of terms bounds every per-term table regardless of corpus size.
TERM_BITS = 20
NUM_TERMS = 1 << TERM_BITS
_MAX_BLOCK_ENTRIES = 1 << 15
_OVERSAMPLING = 16
_ROUNDING_TOLERANCE = 1e-6
# IDF smoothing: a pseudo-count of empty passages, so a few occurrences do not make a term common in a small corpus.
_PRIOR_PASSAGES = 1000
_VECTORS_SCHEMA = (
    "passage ARRAY<INT>, column ARRAY<INT>, weight ARRAY<FLOAT>, norms ARRAY<FLOAT>"
)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed term id of each word and the offsets that delimit the texts."""
    hashes, offsets = rough_word_hashes(texts)
    return (hashes >> (64 - TERM_BITS)).astype(np.int32), offsets


@dataclass(frozen=True)
class Passages:
    """Term counts for a batch's passages: sliding windows of ``2 * stride`` words that start every ``stride`` words.

    Passages are numbered consecutively across the batch, and ``per_text`` is the number of passages in each text.
    Entries are sorted by passage.
    """

    per_text: np.ndarray
    passage: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, stride: int) -> "Passages":
        terms, offsets = hash_terms(texts)
        per_text = np.where(
            lengths := np.diff(offsets), np.maximum(-(-lengths // stride) - 1, 1), 0
        )
        text_indices, positions = expand_runs(per_text)
        starts = offsets[text_indices] + positions * stride
        padded = np.concatenate([terms, np.zeros(2 * stride, np.int32)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * stride)[starts]
        windows[
            np.arange(2 * stride) >= (offsets[text_indices + 1] - starts)[:, None]
        ] = NUM_TERMS
        windows.sort(axis=1)
        is_first = np.ones(windows.shape, bool)
        is_first[:, 1:] = windows[:, 1:] != windows[:, :-1]
        first_indices = np.flatnonzero(is_first).astype(np.int32)
        term = windows.reshape(-1)[first_indices]
        count = np.diff(first_indices, append=np.int32(windows.size))
        is_valid = term != NUM_TERMS
        return cls(
            per_text,
            first_indices[is_valid] // (2 * stride),
            term[is_valid],
            count[is_valid],
        )

    def weights(self, idf: np.ndarray) -> np.ndarray:
        return (1 + np.log(self.count, dtype=np.float32)) * idf[self.term]

    def squared_norms(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.square(weights), run_starts(self.passage))


def compute_idf(corpus: DataFrame, stride: int) -> np.ndarray:
    """Compute each term's smoothed IDF over passages: one plus the natural log of its inverse passage frequency."""

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in split_batches([batch]):
            passages = Passages.of(chunk["text"], stride)
            np.add.at(total, passages.term, 1.0)
            total[NUM_TERMS] += passages.per_text.sum()

    frequencies = sum_arrays(corpus.select("text"), (NUM_TERMS + 1,), accumulate)
    return (
        1
        + np.log(
            (_PRIOR_PASSAGES + frequencies[NUM_TERMS]) / (1 + frequencies[:NUM_TERMS])
        )
    ).astype(np.float32)


def passage_vectors(
    text: Column | str, stride: int, idf: np.ndarray, term_mask: np.ndarray
) -> Column:
    """Return a text's TF-IDF rows as sparse entries (``passage``, ``column``, ``weight``) and per-row L2 ``norms``.

    The column index is the term id. Only terms in ``term_mask`` get entries, but all terms contribute to the norm.
    """

    def vectorize(texts: pa.Array) -> pa.Array:
        passages = Passages.of(texts, stride)
        weights = passages.weights(idf)
        selected = np.flatnonzero(term_mask[passages.term])
        text_indices, positions = (
            indices[passages.passage[selected]]
            for indices in expand_runs(passages.per_text)
        )
        lengths = np.bincount(text_indices, minlength=len(texts))
        return to_struct_array(
            passage=to_list_array(lengths, positions.astype(np.int32)),
            column=to_list_array(lengths, passages.term[selected]),
            weight=to_list_array(lengths, weights[selected]),
            norms=to_list_array(
                passages.per_text, np.sqrt(passages.squared_norms(weights))
            ),
        )

    return map_texts(text, vectorize, _VECTORS_SCHEMA)


@dataclass(frozen=True)
class MatrixBlock:
    """A block of matrix rows, with each row's norm, text index in the batch, and passage position in that text."""

    matrix: Sparse
    norms: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def build_column_index(columns: np.ndarray) -> np.ndarray:
    """Map every term id to its index in ``columns``, or -1 if it is absent."""
    column_index = np.full(NUM_TERMS, -1, np.int32)
    column_index[columns] = np.arange(len(columns))
    return column_index


def iter_matrix_blocks(
    batch: pa.RecordBatch, column_index: np.ndarray, n_columns: int
) -> Iterator[MatrixBlock]:
    """Yield L2-normalised :func:`passage_vectors` rows in bounded-size blocks, remapped by ``column_index``."""
    per_text = batch["norms"].value_lengths().to_numpy()
    (text_indices, positions), norms = (
        expand_runs(per_text),
        batch["norms"].flatten().to_numpy(),
    )
    passage, columns, weights = (
        batch[name].flatten().to_numpy() for name in ("passage", "column", "weight")
    )
    rows = passage + np.repeat(
        lengths_to_offsets(per_text)[:-1], batch["passage"].value_lengths()
    )
    is_selected = column_index[columns] >= 0
    rows = rows[is_selected]
    columns = column_index[columns[is_selected]]
    weights = weights[is_selected]
    entries_per_row = np.bincount(rows, minlength=len(norms))
    row_offsets = lengths_to_offsets(entries_per_row)
    for row_slice in slices(entries_per_row + 1, _MAX_BLOCK_ENTRIES):
        entries = slice(row_offsets[row_slice.start], row_offsets[row_slice.stop])
        shape = (row_slice.stop - row_slice.start, n_columns)
        matrix = Sparse(
            rows[entries] - row_slice.start,
            columns[entries],
            weights[entries] / norms[rows[entries]],
            shape,
        )
        yield MatrixBlock(
            matrix, norms[row_slice], text_indices[row_slice], positions[row_slice]
        )


def randomized_svd(
    df: DataFrame,
    columns: np.ndarray,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of ``columns`` (Halko, Martinsson and Tropp, 2011).

    ``df`` holds the fields of :func:`passage_vectors`, plus ``mass``, the squared norm each row is scaled to. Each
    pass multiplies a thin matrix by ``A'A`` on the executors, so only about ``len(columns)`` by ``rank`` values are
    transferred. The Nyström approximation needs one such pass, plus one for each power iteration.
    """
    n_columns = len(columns)
    column_index = build_column_index(columns)

    def multiply_by_gram(thin_matrix: np.ndarray) -> np.ndarray:
        factor = np.ascontiguousarray(thin_matrix, np.float32)

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            row_weights = batch["mass"].to_numpy().astype(np.float32)
            for block in iter_matrix_blocks(batch, column_index, n_columns):
                total += block.matrix.T @ (
                    (block.matrix @ factor) * row_weights[block.owners, None]
                )

        return sum_arrays(df, thin_matrix.shape, accumulate)

    sketch = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns))
    )
    for _ in range(1 + power_iterations):
        basis, _ = np.linalg.qr(sketch)
        sketch = multiply_by_gram(basis)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    gram_root = (
        sketch
        @ eigvecs
        / np.sqrt(
            np.maximum(
                eigvals, _ROUNDING_TOLERANCE * eigvals.max() + np.finfo(float).tiny
            )
        )
    )
    vectors, values, _ = np.linalg.svd(gram_root, full_matrices=False)
    return values[:rank], np.ascontiguousarray(vectors[:, :rank], np.float32)
