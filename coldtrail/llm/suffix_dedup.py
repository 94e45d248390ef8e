"""Detect and remove duplicate passages using a sparse suffix array.

A window is a sequence of ``min_words`` words, without normalisation. Its minimiser (anchor) is the n-gram of
``anchor_words`` words with the fewest local word repetitions, with ties broken by the lowest hash. The choice
depends only on content, so identical windows have their minimiser at the same offset, and only the suffixes that
start at minimisers need to be sorted: about one in twenty.

1. Count minimisers and drop suffixes whose leading n-gram is unique, since they cannot match.
2. Globally sort the remaining suffixes by text.
3. Compare adjacent suffixes and extend their matches in both directions to determine exactly which of the windows
   around each minimiser are identical.
4. Process sorted suffixes in bounded blocks, so a passage found in a third of the corpus is spread across many
   blocks. Matches that may cross a block boundary are resolved by an aggregation over one row per block and window.

The result is equivalent to a pairwise comparison of all windows.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import (
    SpanHasher,
    to_list_array,
    expand_runs,
    lengths_to_offsets,
    run_starts,
)
from coldtrail.llm.batches import split_batches, iter_text_slices, sanitize_text
from coldtrail.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    with_result_column,
    unique_column_name,
)
from coldtrail.llm.words import WHITE_SPACE, Words
from coldtrail.workspace import materialize

# A minimiser at word `position` covers the windows that start `least_back` to `most_back` words before it. In
# periodic text it also represents the identical suffixes that follow, the last of which starts `stretch` words later.
_ANCHOR_COLUMNS = ["gram", "position", "least_back", "most_back", "stretch"]
_ANCHOR_SCHEMA = f"{DOC_KEY_SCHEMA}, gram BIGINT, position INT, least_back INT, most_back INT, stretch INT"
# Lookback distance, in words, for detecting local repetition. Repetitive n-grams are common and not very selective.
_PERIODIC_REPEAT_REACH = 2
_MATCH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start INT, end INT, later BOOLEAN, open_window BINARY"
)
_DEDUP_RESULT_SCHEMA = "text STRING, shared_words BIGINT, removed_words BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>"
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "shared_words": pa.int64(),
        "removed_words": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_WORD_PATTERN = re.compile(f"[^{WHITE_SPACE}]+")


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Passage deduplication settings. ``anchor_words`` and ``block_rows`` affect performance only, not results."""

    min_words: int = 50
    within_documents: bool = False
    anchor_words: int = 10
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")

    def holder(self, position_col: str) -> list[Column]:
        """Return the key columns that identify an occurrence, in the sort order that determines which is first."""
        return [
            F.col(name)
            for name in [*DOC_KEY, position_col][: 2 + self.within_documents]
        ]


def find_duplicate_passages(
    docs: DataFrame,
    config: SuffixDedupConfig = SuffixDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "repeats",
) -> DataFrame:
    """Add a struct column whose ``text`` omits passages that also occur in a document with a lower id.

    ``shared_words`` counts the words in duplicated passages, including first occurrences, and ``removed_words``
    counts those removed. ``removed`` lists the removed spans as end-exclusive character offsets, including trailing
    whitespace. With ``config.within_documents``, earlier occurrences in the same text also count. Short, empty and
    null texts are unchanged, and copies of the same input row are not treated as duplicates of each other.
    """
    spans = find_duplicate_spans(select_keyed_texts(docs, id_col, text_col), config)
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("start", "end", "later")).alias("spans")
    )
    df, matches_col = join_results(docs, id_col, text_col, spans_by_doc)
    has_matches = F.col(matches_col).isNotNull()
    deduped_col = unique_column_name(df, "cut")
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batched, _DEDUP_RESULT_SCHEMA
    ).asNondeterministic()
    df = df.withColumn(
        deduped_col,
        remove_spans_udf(
            F.when(has_matches, sanitize_text(text_col)), F.col(matches_col)["spans"]
        ),
    )
    unchanged = F.struct(F.col(text_col), F.lit(0), F.lit(0), F.array()).cast(
        df.schema[deduped_col].dataType
    )
    return with_result_column(
        df,
        output_col,
        F.when(has_matches, F.col(deduped_col)).otherwise(unchanged),
        matches_col,
        deduped_col,
    )


def remove_duplicate_passages(
    docs: DataFrame,
    config: SuffixDedupConfig = SuffixDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each text with the result of :func:`find_duplicate_passages`, dropping rows emptied by deduplication."""
    result_col = unique_column_name(docs, "repeats")
    df = find_duplicate_passages(
        docs, config, id_col=id_col, text_col=text_col, output_col=result_col
    )
    retained_df = df.where(
        (F.col(result_col)["removed_words"] == 0) | (F.col(result_col)["text"] != "")
    )
    return with_result_column(
        retained_df, text_col, F.col(result_col)["text"], result_col
    )


def find_duplicate_spans(texts: DataFrame, config: SuffixDedupConfig) -> DataFrame:
    """Return duplicated word spans, ``start`` to ``end``, which may overlap. ``later`` marks non-first occurrences."""
    suffixes = materialize(
        _build_suffixes(texts, _find_shared_anchors(texts, config), config)
    )
    sort_cols = ["gram", "right", *DOC_KEY, "position"]
    suffix_array = suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), config.block_rows):
                yield from _find_block_matches(
                    batch.slice(start, config.block_rows), config
                )

    matches = materialize(suffix_array.mapInArrow(find_matches, _MATCH_SCHEMA))
    unresolved = matches.where("open_window IS NOT NULL").withColumn(
        "holder", F.struct(*config.holder("start"))
    )
    occurrence_bounds = unresolved.groupBy("open_window").agg(
        F.min("holder").alias("first"), F.max("holder").alias("last")
    )
    resolved = unresolved.join(
        materialize(occurrence_bounds.where("first <> last").drop("last")),
        "open_window",
    )
    resolved = resolved.select(
        *DOC_KEY, "start", "end", (F.col("holder") > F.col("first")).alias("later")
    )
    return matches.where("open_window IS NULL").drop("open_window").union(resolved)


def minimisers(words: Words, config: SuffixDedupConfig) -> dict[str, np.ndarray]:
    """Return the minimisers of all windows, each with its ``text`` index. Ties go to the leftmost n-gram."""
    hasher = SpanHasher(words.hashes())
    starts = np.arange(max(len(words.ids) - config.anchor_words + 1, 0))
    gram_hashes = hasher(starts, starts + config.anchor_words)
    repeat_counts = np.zeros(len(starts), np.int64)
    for distance in range(1, min(_PERIODIC_REPEAT_REACH + 1, config.anchor_words)):
        prefix_sums = lengths_to_offsets(words.ids[distance:] == words.ids[:-distance])
        repeat_counts += (
            prefix_sums[config.anchor_words - distance :] - prefix_sums[: len(starts)]
        )
    min_keys = (
        np.minimum(repeat_counts, 255).astype(np.uint64) << 56
        | gram_hashes >> 40 << 32
        | starts.astype(np.uint64)
    )
    covered = 1
    while step := min(covered, config.min_words - config.anchor_words + 1 - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step

    text_indices, positions = expand_runs(
        np.maximum(words.lengths - config.min_words + 1, 0)
    )
    window_starts = words.offsets[text_indices] + positions
    anchors = (min_keys[window_starts] & 0xFFFFFFFF).astype(np.int64)
    boundaries = np.append(run_starts(anchors), len(window_starts))
    text_indices = text_indices[boundaries[:-1]]
    anchors = anchors[boundaries[:-1]]
    first_window = window_starts[boundaries[:-1]]
    last_window = window_starts[boundaries[1:] - 1]

    # In a run of identical suffixes, keep the first as the first occurrence and the second to represent the rest.
    suffixes = np.stack(
        [
            text_indices,
            anchors - first_window,
            hasher(first_window, last_window + config.min_words).view(np.int64),
        ]
    )
    is_redundant = np.zeros(len(anchors), bool)
    is_redundant[2:] = (
        (suffixes[:, 2:] == suffixes[:, 1:-1]) & (suffixes[:, 2:] == suffixes[:, :-2])
    ).all(0)
    retained = np.flatnonzero(~is_redundant)
    offset_columns = {
        "position": (anchors - words.offsets[text_indices])[retained],
        "least_back": (anchors - last_window)[retained],
        "most_back": (anchors - first_window)[retained],
        "stretch": anchors[np.append(retained, len(anchors))[1:] - 1]
        - anchors[retained],
    }
    key_columns = {
        "text": text_indices[retained],
        "gram": gram_hashes[anchors[retained]].view(np.int64),
    }
    return key_columns | {
        name: values.astype(np.int32) for name, values in offset_columns.items()
    }


def _find_shared_anchors(texts: DataFrame, config: SuffixDedupConfig) -> DataFrame:
    """Collect each document's minimisers that also occur elsewhere."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = minimisers(Words.split(batch["text"]), config)
            row_indices = columns.pop("text")
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOC_KEY} | columns
            )

    anchors = materialize(texts.mapInArrow(extract_anchors, _ANCHOR_SCHEMA))
    occurrence_hash = F.xxhash64(*config.holder("position"))
    shared_grams = (
        anchors.groupBy("gram")
        .agg((F.min(occurrence_hash) != F.max(occurrence_hash)).alias("shared"))
        .where("shared")
    )
    shared_anchors = anchors.join(materialize(shared_grams.select("gram")), "gram")
    return shared_anchors.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct(*_ANCHOR_COLUMNS)).alias("anchors")
    )


def _build_suffixes(
    texts: DataFrame, anchors: DataFrame, config: SuffixDedupConfig
) -> DataFrame:
    """Return each anchor with the ``left`` and ``right`` context its windows cover. ``right`` includes the anchor."""

    def extract_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, flat_anchors = Words.split(batch["text"]), batch["anchors"].flatten()
            row_indices, _ = expand_runs(batch["anchors"].value_lengths().to_numpy())
            for start in range(0, len(flat_anchors), config.block_rows):
                chunk = slice(start, start + config.block_rows)
                columns = {
                    name: flat_anchors.field(name)[chunk].to_numpy()
                    for name in _ANCHOR_COLUMNS
                }
                positions = words.offsets[row_indices[chunk]] + columns["position"]
                columns["right"] = _build_sort_keys(
                    words, positions, config.min_words - columns["least_back"]
                )
                columns["left"] = _build_sort_keys(
                    words, positions - columns["most_back"], columns["most_back"]
                )
                yield pa.record_batch(
                    {name: batch[name].take(row_indices[chunk]) for name in DOC_KEY}
                    | columns
                )

    return texts.join(anchors, DOC_KEY).mapInArrow(
        extract_context, f"{_ANCHOR_SCHEMA}, right STRING, left STRING"
    )


def _build_sort_keys(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join each span's words with a space after every word, so phrases with the same leading words sort together."""
    span_indices, positions = expand_runs(lengths)
    joined = pc.binary_join(
        to_list_array(
            lengths, words.vocabulary.take(words.ids[starts[span_indices] + positions])
        ),
        " ",
    )
    return pc.binary_join_element_wise(joined, "", " ")


def _find_block_matches(
    block: pa.RecordBatch, config: SuffixDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield duplicates in a block of sorted suffixes, plus one occurrence of each window other blocks may share."""
    doc, edition, position, least_back, most_back, stretch = (
        block[name].to_numpy() for name in [*DOC_KEY, *_ANCHOR_COLUMNS[1:]]
    )
    words = Words.split(pc.binary_join_element_wise(block["left"], block["right"], ""))
    anchors = words.offsets[:-1] + most_back
    lookbacks = np.arange(most_back.max() + 1)

    # Suffixes share the window starting `lookback` words before their anchor if they match on that many words to the
    # left and on the remainder to the right. Such suffixes are contiguous in sorted order.
    right = _word_matrix(words, anchors, config.min_words - least_back, 1)
    right_groups = _common_prefix_groups(right, config.min_words - lookbacks)
    left = _word_matrix(words, anchors - 1, most_back, -1)
    left_order = np.argsort(left.view(f"V{left.itemsize * left.shape[1]}")[:, 0])
    left_groups = _common_prefix_groups(left[left_order], lookbacks)[
        np.argsort(left_order)
    ]

    occurrence_order = np.lexsort([position, edition, doc])
    rows, lookback = expand_runs((most_back - least_back + 1)[occurrence_order])
    rows = occurrence_order[rows]
    lookback += least_back[rows]
    right_group = right_groups[rows, lookback]
    window_ids = (lookback * len(block) + right_group) * len(block) + left_groups[
        rows, lookback
    ]
    _, first_indices, window_ids = np.unique(
        window_ids, return_index=True, return_inverse=True
    )
    occurrence_keys = np.stack([doc, edition, position][: 2 + config.within_documents])
    later_mask = (
        occurrence_keys[:, rows] != occurrence_keys[:, rows[first_indices][window_ids]]
    ).any(0)
    shared_mask = np.bincount(window_ids, later_mask)[window_ids] > 0
    starts = position[rows] - lookback

    def build_spans(
        first: np.ndarray,
        last: np.ndarray,
        is_later: bool | None,
        digests: pa.Array | None,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc": doc[rows[first]],
                "edition": edition[rows[first]],
                "start": starts[last].astype(np.int32),
                "end": (starts[first] + stretch[rows[first]] + config.min_words).astype(
                    np.int32
                ),
                "later": pa.repeat(pa.scalar(is_later, pa.bool_()), len(first)),
                "open_window": (
                    pa.nulls(len(first), pa.binary()) if digests is None else digests
                ),
            }
        )

    # A suffix's windows all contain its anchor and overlap their periodic copies, so any subset merges into one span.
    for is_later in (False, True):
        selected = np.flatnonzero(shared_mask & (later_mask == is_later))
        boundaries = np.append(run_starts(rows[selected]), len(selected))
        yield build_spans(
            selected[boundaries[:-1]], selected[boundaries[1:] - 1], is_later, None
        )

    at_boundary = first_indices[
        (right_group[first_indices] == 0)
        | (right_group[first_indices] == right_groups[-1, lookback[first_indices]])
    ]
    phrases = _build_sort_keys(
        words,
        anchors[rows[at_boundary]] - lookback[at_boundary],
        np.full(len(at_boundary), config.min_words),
    )
    digests = [
        hashlib.blake2b(phrase, digest_size=16).digest()
        for phrase in phrases.cast(pa.binary()).to_pylist()
    ]
    yield build_spans(at_boundary, at_boundary, None, pa.array(digests, pa.binary()))


def _word_matrix(
    words: Words, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> np.ndarray:
    """Return one row of word ids per start position, read in the given direction and padded with -1."""
    matrix = np.full((len(starts), lengths.max() + 1), -1, np.int32)
    rows, columns = expand_runs(lengths)
    matrix[rows, columns] = words.ids[starts[rows] + direction * columns]
    return matrix


def _common_prefix_groups(
    sorted_rows: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return a group id per row and prefix length. Adjacent rows with the same prefix share an id."""
    lcp_lengths = (
        (sorted_rows[1:] != sorted_rows[:-1]) | (sorted_rows[1:] < 0)
    ).argmax(1)
    return np.vstack(
        [
            np.zeros(len(prefix_lengths), np.int64),
            np.cumsum(lcp_lengths[:, None] < prefix_lengths, axis=0),
        ]
    )


def _remove_spans_batched(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in iter_text_slices(texts):
            pairs = zip(texts[chunk].to_pylist(), spans[chunk])
            yield pa.array(
                [
                    None if text is None else _remove_spans(text, text_spans.values)
                    for text, text_spans in pairs
                ],
                _DEDUP_RESULT_TYPE,
            )


def _remove_spans(text: str, spans: pa.StructArray) -> dict:
    starts, ends, is_later = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten()
    )
    shared = _merge_intervals(starts, ends)
    removed = _merge_intervals(starts[is_later], ends[is_later])
    char_offsets = np.array(
        [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
    )
    boundaries = [0, *char_offsets[removed].ravel().tolist(), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return {
        "text": (
            remaining_text.rstrip(WHITE_SPACE)
            if boundaries[-2] == len(text)
            else remaining_text
        ),
        "shared_words": int(np.diff(shared).sum()),
        "removed_words": int(np.diff(removed).sum()),
        "removed": [
            {"start": start, "end": end}
            for start, end in char_offsets[removed].tolist()
        ],
    }


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the union of the intervals as sorted ``(start, end)`` rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    boundaries = lengths_to_offsets(np.bincount(np.cumsum(starts > np.roll(ends, 1))))
    return np.column_stack([starts[boundaries[:-1]], ends[boundaries[1:] - 1]])
