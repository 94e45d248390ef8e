"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Documents and items are split into overlapping passages and weighted by TF-IDF.
2. For each block of the benchmark, a randomised SVD of all passages gives a latent space. The block's passages get the
   same total weight as the corpus's, so the space represents the few benchmark texts well.
3. Every corpus passage is compared with the block's passages by cosine similarity in that space. The threshold is low
   enough to catch a short excerpt, so each hit is immediately rescored by its exact cosine with the benchmark passage
   and with each of its excerpts.
4. Candidates are verified by the longest common subsequence (LCS) of words. Less overlap is required if the item's
   answer is also present, since a paraphrased question with its answer leaks as much as a copy, or if the matching
   words are contiguous.

Case and punctuation are ignored throughout.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldtrail.llm.arrays import Sparse, expand_runs, lengths_to_offsets, lookup_indices
from coldtrail.llm.batches import slices, split_batches, sanitize_text
from coldtrail.llm.bloom import bloom_prefilter
from coldtrail.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    with_result_column,
)
from coldtrail.llm.latent_space import (
    NUM_TERMS,
    MatrixBlock,
    compute_idf,
    iter_matrix_blocks,
    passage_vectors,
    randomized_svd,
    build_column_index,
    hash_terms,
)
from coldtrail.llm.words import Words
from coldtrail.workspace import materialize

_MAX_SCORES_PER_BATCH = 1 << 20
_MIN_RANK = 32
# A passage's other words add noise to its latent vector, so an excerpt needs only this fraction of its expected score.
_LATENT_EXCERPT_SHARE = 0.5
# ``column`` and ``weight`` hold a query's key terms. ``excerpts`` is a flattened term-by-excerpt weight matrix.
_QUERY_SCHEMA = """
    query BIGINT, item_id BIGINT, words ARRAY<BIGINT>, answer ARRAY<BIGINT>, norm FLOAT, column ARRAY<INT>,
    weight ARRAY<FLOAT>, excerpts ARRAY<FLOAT>"""
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, item_id BIGINT, overlap DOUBLE, answer_found BOOLEAN, cosine DOUBLE"
_MATCH_TYPES = [
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.float64(),
    pa.bool_(),
    pa.float64(),
]


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for candidate retrieval and verification.

    - ``stride``: number of words between passage starts. Passages are twice this long.
    - ``block_rows``: approximate number of benchmark passages that share a latent space and are broadcast per scan.
    - ``rank_share``: number of latent dimensions per benchmark passage in a block.
    - ``key_share``: fraction of a benchmark passage's squared norm covered by its key terms, the highest-weighted terms
      that are used to search for it.
    - ``excerpt_nats``: minimum total surprisal, in nats, of the terms used to search for an excerpt.
    - ``min_cosine_share``: minimum cosine for a candidate, as a fraction of what a verbatim copy would score in a
      passage with the same norm. A fixed threshold would miss short items and items that occur in many documents.
    - ``min_overlap``, ``min_overlap_with_answer``: fraction of an item's passage that must occur, in order, within a
      document window at most twice as long.
    - ``min_common_words``: minimum number of matching words. Shorter items must match in full.
    - ``min_run``: number of consecutive matching words that is sufficient on its own. Runs are matched within an item's
      passages, which cover every run of up to ``stride + 1`` words.
    - ``answer_words``: number of trailing words treated as the answer when an item has no explicit one.
    """

    stride: int = 24
    block_rows: int = 512
    rank_share: float = 0.5
    key_share: float = 0.8
    excerpt_nats: float = 16.0
    min_cosine_share: float = 0.3
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_common_words: int = 8
    answer_words: int = 5
    min_run: int = 13

    @property
    def excerpts(self) -> list[slice]:
        """Sliding windows over a passage, sized so that every run of ``min_run`` words contains a complete window."""
        step = max(self.min_run // 3, 1)
        length = self.min_run - step + 1
        return [
            slice(start, start + length)
            for start in range(0, 2 * self.stride - length + 1, step)
        ]


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "contamination",
    answer_col: str | None = None,
) -> DataFrame:
    """Add a struct column indicating whether each document contains a ``benchmark`` item (``item_id``, ``text``).

    The struct has ``contaminated``, the number of matched items ``n_items``, and the ``item_id``, ``overlap``,
    ``answer_found`` and ``cosine`` of the best match, which are null for a clean document. Ties go to the lowest
    item ID. Documents without words are clean, items without words match nothing, and duplicate items count once.
    """
    matches = find_contamination(
        select_keyed_texts(docs, id_col, text_col), benchmark, rule, answer_col
    )
    match_cols = ["item_id", "overlap", "answer_found", "cosine"]
    best_match = F.min_by(
        F.struct(*match_cols), F.struct(-F.col("overlap"), "item_id")
    ).alias("best")
    matches_by_doc = matches.groupBy(*DOC_KEY).agg(
        F.count("*").alias("n_items"), best_match
    )
    joined, result_col = join_results(docs, id_col, text_col, matches_by_doc)
    contamination = F.struct(
        F.col(result_col).isNotNull().alias("contaminated"),
        F.coalesce(F.col(result_col)["n_items"], F.lit(0)).alias("n_items"),
        *(F.col(result_col)["best"][name].alias(name) for name in match_cols),
    )
    return with_result_column(joined, output_col, contamination, result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Return the rows that :func:`flag_contamination` would mark as clean."""
    matches = find_contamination(
        select_keyed_texts(docs, id_col, text_col), benchmark, rule, answer_col
    )
    joined, result_col = join_results(
        docs, id_col, text_col, materialize(matches.groupBy(*DOC_KEY).count())
    )
    return joined.where(F.col(result_col).isNull()).drop(result_col)


def find_contamination(
    texts: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig,
    answer_col: str | None = None,
) -> DataFrame:
    """Return one row per keyed text and benchmark item it contains, with the match metrics."""
    candidates, queries = retrieve_candidates(texts, benchmark, rule, answer_col)
    candidates_by_doc = (
        candidates.join(queries.select("query", "item_id", "words", "answer"), "query")
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(
                F.struct("item_id", "words", "answer", "passages", "cosine")
            ).alias("candidates")
        )
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys = zip(*(batch[name].to_pylist() for name in DOC_KEY))
            matches = [
                (*key, candidate["item_id"], *metrics, candidate["cosine"])
                for key, words, doc_candidates in zip(
                    keys, _hash_words(batch["text"]), batch["candidates"]
                )
                for candidate in doc_candidates.as_py()
                if (metrics := _verify_candidate(words, candidate, rule))
            ]
            if matches:
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*matches), _MATCH_TYPES)
                ]
                yield pa.record_batch(
                    columns, [*DOC_KEY, "item_id", "overlap", "answer_found", "cosine"]
                )

    # Few documents have candidates, so the Bloom filter drops most texts at scan time, before the join's shuffle.
    matches = (
        bloom_prefilter(texts, candidates.select(*DOC_KEY))
        .join(candidates_by_doc, DOC_KEY)
        .mapInArrow(verify_partition, _MATCH_SCHEMA)
    )
    return matches.groupBy(*DOC_KEY, "item_id").agg(
        *(F.max(name).alias(name) for name in matches.columns[3:])
    )


def retrieve_candidates(
    texts: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig,
    answer_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``passages`` of each keyed text that are similar to a ``query``, along with the query table."""
    answer = sanitize_text(answer_col) if answer_col else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        answer.alias("answer"),
    )
    idf = compute_idf(texts, rule.stride)
    is_query_term = np.zeros(NUM_TERMS, bool)
    queries = materialize(_build_queries(items.distinct(), idf, rule))
    is_query_term[
        queries.select(F.explode("column")).distinct().toArrow()[0].to_numpy()
    ] = True
    vectors = passage_vectors("text", rule.stride, idf, is_query_term).alias("vectors")
    corpus = _with_normalized_mass(
        materialize(texts.select(*DOC_KEY, vectors).select(*DOC_KEY, "vectors.*"))
    )
    n_blocks = max(math.ceil(queries.count() / rule.block_rows), 1)
    blocks = (
        queries.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    return (
        reduce(
            DataFrame.union,
            [materialize(_search_query_block(corpus, block, rule)) for block in blocks],
        ),
        queries,
    )


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, bit-parallel with one bit per word of ``first`` (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word_mask in filter(None, map(position_masks.get, second)):
        matches = unmatched & word_mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()


def _with_normalized_mass(df: DataFrame) -> DataFrame:
    n_passages = df.select(F.sum(F.size("norms"))).first()[0] or 1
    return df.withColumn("mass", F.lit(1 / n_passages))


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = Words.normalized(texts)
    return np.split(words.hashes().view(np.int64), words.offsets[1:-1])


def _build_search_fields(
    terms: list[int], idf: np.ndarray, rule: ContaminationConfig
) -> dict:
    """Build the :data:`_QUERY_SCHEMA` fields used to search for a benchmark passage with the given terms."""

    def compute_tfidf(term_ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms and their TF-IDF weights, sorted by descending weight."""
        weights = Counter(
            {
                term: (1 + math.log(n)) * idf[term]
                for term, n in Counter(term_ids).items()
            }
        )
        return tuple(map(np.array, zip(*weights.most_common())))

    columns, weights = compute_tfidf(terms)
    key_terms = columns[
        np.cumsum(weights**2) - weights**2 < rule.key_share * (weights**2).sum()
    ]
    excerpts = np.zeros((len(columns), len(rule.excerpts)), np.float32)
    for i, window in enumerate(rule.excerpts):
        if window.stop <= len(terms):
            excerpt_terms, excerpt_weights = compute_tfidf(terms[window])
            preceding_surprisal = np.cumsum(idf[excerpt_terms] - 1) - (
                idf[excerpt_terms] - 1
            )
            is_informative = np.isin(excerpt_terms, key_terms) | (
                preceding_surprisal < rule.excerpt_nats
            )
            excerpts[:, i] = (columns[:, None] == excerpt_terms) @ (
                excerpt_weights * is_informative
            )
    selected = np.isin(columns, key_terms) | excerpts.any(axis=1)
    fields = {
        "column": columns[selected],
        "weight": weights[selected],
        "excerpts": excerpts[selected].ravel(),
    }
    return {name: values.tolist() for name, values in fields.items()} | {
        "norm": float(np.linalg.norm(weights))
    }


def _build_queries(
    items: DataFrame, idf: np.ndarray, rule: ContaminationConfig
) -> DataFrame:
    """Return one row per benchmark passage, with its search fields, its word hashes and those of the item's answer."""
    schema = StructType.fromDDL(_QUERY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms, offsets = hash_terms(batch["text"])
            hashed = (
                np.split(terms, offsets[1:-1]),
                _hash_words(batch["text"]),
                _hash_words(batch["answer"]),
            )
            for item, item_terms, words, given_answer in zip(
                batch.select(["query", "item_id"]).to_pylist(), *hashed
            ):
                answer = (
                    given_answer
                    if len(given_answer)
                    else words[max(len(words) - rule.answer_words, 0) :]
                )
                rows = []
                for start in range(
                    0,
                    max(len(item_terms) - rule.stride, min(len(item_terms), 1)),
                    rule.stride,
                ):
                    passage = slice(start, start + 2 * rule.stride)
                    row = item | {
                        "query": item["query"] ^ start,
                        "words": words[passage],
                        "answer": answer,
                    }
                    rows.append(
                        row
                        | _build_search_fields(item_terms[passage].tolist(), idf, rule)
                    )
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return items.withColumn(
        "query", F.xxhash64("item_id", "text", "answer")
    ).mapInArrow(split_passages, schema)


class _LatentSearch:
    """Similarity search for one block of queries in the latent space fitted on its term ``columns``."""

    def __init__(
        self,
        queries: pa.Table,
        columns: np.ndarray,
        basis: np.ndarray,
        rule: ContaminationConfig,
    ):
        terms, weights, excerpts = (
            queries[name].combine_chunks() for name in ("column", "weight", "excerpts")
        )
        row_ids = expand_runs(terms.value_lengths().to_numpy())[0]
        col_ids = np.searchsorted(columns, terms.flatten())
        weights = weights.flatten().to_numpy()
        excerpts = excerpts.flatten().to_numpy().reshape(len(row_ids), -1)

        def to_sparse(values: np.ndarray) -> Sparse:
            return Sparse(row_ids, col_ids, values, (len(queries), len(columns)))

        self._basis = basis
        self._share = rule.min_cosine_share
        self._norms = queries["norm"].to_numpy()
        latent = to_sparse(weights / self._norms[row_ids]) @ basis
        self_cosines = np.maximum(np.linalg.norm(latent, axis=1), 1e-6)
        self._directions = latent / self_cosines[:, None]
        self._bars = rule.min_cosine_share * self_cosines
        # Minimum dot product with each query direction: the lowest threshold among a near copy and the excerpts.
        self._reach = self._bars * self._norms
        squared_norms = np.add.reduceat(
            excerpts**2, lengths_to_offsets(terms.value_lengths())[:-1]
        )
        for values, has_excerpt in zip(excerpts.T, squared_norms.T > 0):
            expected = np.einsum(
                "qd,qd->q", to_sparse(values) @ basis, self._directions
            )
            self._reach = np.where(
                has_excerpt,
                np.minimum(self._reach, _LATENT_EXCERPT_SHARE * expected),
                self._reach,
            )

        # Contribution of each (query, term) pair to the exact cosine with the passage and with each excerpt, as a
        # fraction of what a verbatim copy of that passage or excerpt would score.
        contributions = np.column_stack(
            [
                weights / np.bincount(row_ids, weights**2)[row_ids],
                excerpts / squared_norms.clip(1)[row_ids],
            ]
        )
        order = np.argsort(cells := row_ids * len(columns) + col_ids)
        self._cells = cells[order]
        self._views = contributions[order].astype(np.float32)

    def hits(
        self, block: MatrixBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the block row indices, query indices and latent cosines of matching pairs."""
        projected = block.matrix @ self._basis
        chunk_size = 1 + _MAX_SCORES_PER_BATCH // len(self._bars)
        row_nnz = np.bincount(block.matrix.rows, minlength=len(projected))
        nonempty_rows = np.flatnonzero(row_nnz)
        for chunk in np.split(
            nonempty_rows, range(chunk_size, len(nonempty_rows), chunk_size)
        ):
            cosines = projected[chunk] @ self._directions.T
            positions, queries = np.nonzero(
                cosines
                >= np.minimum(self._bars, self._reach / block.norms[chunk, None])
            )
            rows = chunk[positions]
            cosines = cosines[positions, queries]
            for span in slices(row_nnz[rows], _MAX_SCORES_PER_BATCH):
                is_match = self._exactly_near(block, row_nnz, rows[span], queries[span])
                yield rows[span][is_match], queries[span][is_match], cosines[span][
                    is_match
                ]

    def _exactly_near(
        self,
        block: MatrixBlock,
        row_nnz: np.ndarray,
        rows: np.ndarray,
        queries: np.ndarray,
    ) -> np.ndarray:
        pairs, positions = expand_runs(row_nnz[rows])
        entries = lengths_to_offsets(row_nnz)[rows[pairs]] + positions
        cells = lookup_indices(
            self._cells,
            queries[pairs] * len(self._basis) + block.matrix.columns[entries],
        )
        is_shared = cells >= 0
        values = (
            block.matrix.values[entries[is_shared]]
            * block.norms[rows[pairs[is_shared]]]
        )
        scores = (
            Sparse(
                pairs[is_shared],
                cells[is_shared],
                values,
                (len(rows), len(self._cells)),
            )
            @ self._views
        )
        is_near_copy = scores[:, 0] >= self._share * np.minimum(
            1, block.norms[rows] / self._norms[queries]
        )
        return is_near_copy | (scores[:, 1:] > 1 - 1e-3).any(axis=1)


def _search_query_block(
    corpus: DataFrame, queries: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Fit and search the latent space for one block of queries; return one row per matching text and query."""
    query_table = queries.drop("words", "answer").toArrow()
    schema = f"{DOC_KEY_SCHEMA}, query BIGINT, passage BIGINT, cosine FLOAT"
    hits = corpus.sparkSession.createDataFrame([], schema)
    if len(query_table):
        columns = np.unique(query_table["column"].combine_chunks().flatten())
        query_ids = query_table["query"].to_numpy()
        query_vectors = queries.selectExpr(
            "array_repeat(0, size(column)) AS passage",
            "column",
            "weight",
            "array(norm) AS norms",
        )
        rank = max(math.ceil(rule.rank_share * len(query_table)), _MIN_RANK)
        _, basis = randomized_svd(
            corpus.drop(*DOC_KEY).union(_with_normalized_mass(query_vectors)),
            columns,
            rank,
        )
        searcher = _LatentSearch(query_table, columns, basis, rule)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            column_index = build_column_index(columns)
            for batch in batches:
                for block in iter_matrix_blocks(batch, column_index, len(columns)):
                    for rows, query_indices, cosines in searcher.hits(block):
                        keys = {
                            name: batch[name].take(block.owners[rows])
                            for name in DOC_KEY
                        }
                        hit_fields = {
                            "query": query_ids[query_indices],
                            "passage": block.places[rows],
                            "cosine": cosines,
                        }
                        yield pa.record_batch(keys | hit_fields)

        hits = corpus.drop("mass").mapInArrow(search_partition, schema)
    cosine = F.round(F.max("cosine").cast("double"), 4).alias("cosine")
    return hits.groupBy(*DOC_KEY, "query").agg(
        F.collect_set("passage").alias("passages"), cosine
    )


def _has_common_ngram(first: list[int], second: list[int], n: int) -> bool:
    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[offset:] for offset in range(n)))

    return not set(iter_ngrams(first)).isdisjoint(iter_ngrams(second))


def _verify_candidate(
    document: np.ndarray, candidate: dict, rule: ContaminationConfig
) -> tuple[float, bool] | None:
    """Return the best qualifying overlap and whether the answer was found there, or ``None`` if nothing qualifies."""
    item = candidate["words"]
    answer = candidate["answer"]
    size, step = len(item), max(len(item) // 2, 1)

    def required_words(fraction: float) -> float:
        return max(fraction * size, min(rule.min_common_words, size))

    matches = []
    for passage in candidate["passages"]:
        start = max(passage * rule.stride - size, 0)
        end = (passage + 2) * rule.stride + size
        window = document[start:end].tolist()
        lcs_upper_bound = lcs_length(item, window)
        has_exact_run = lcs_upper_bound >= rule.min_run and _has_common_ngram(
            item, window, rule.min_run
        )
        if not has_exact_run and lcs_upper_bound < required_words(
            min(rule.min_overlap, rule.min_overlap_with_answer)
        ):
            continue
        lcs = max(
            lcs_length(item, window[i : i + 2 * size])
            for i in range(0, len(window), step)
        )
        window = document[start : end + len(answer)].tolist()
        has_answer = bool(answer) and any(
            window[i : i + len(answer)] == answer for i in range(len(window))
        )
        if (
            has_exact_run
            or lcs >= required_words(rule.min_overlap)
            or has_answer
            and lcs >= required_words(rule.min_overlap_with_answer)
        ):
            matches.append((lcs / size, has_answer))
    return max(matches, default=None)
