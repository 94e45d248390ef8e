"""Variable-length grams (Li, Wang and Yang, 2007): longer for frequent substrings, shorter for rare ones.

The dictionary contains a vocabulary's frequent substrings, along with all of their own substrings. A word's grams
are its maximal matches in the dictionary. An edit can therefore only invalidate the grams that cover it, or an
adjacent gram that the dictionary can extend in that direction. A word's number of affected grams is an upper bound
on how many a single edit can invalidate. The dictionary affects the selectivity of grams, never the validity of
that bound.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import (
    SpanHasher,
    expand_runs,
    lengths_to_offsets,
    lookup_indices,
)
from coldtrail.llm.words import code_points

#: Any substring of this length is a valid gram, even if it is not in the dictionary.
MIN_GRAM_LENGTH = 2
# Boundary markers give a word's first and last characters their own grams. They may also appear inside words.
_START, _END = "^", "$"


@dataclass(frozen=True)
class Grams:
    """Grams for a batch of words, grouped by word and sorted rarest first using one global ordering."""

    owners: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    #: Per word, the gram count and the maximum number one edit can invalidate. At least one gram always remains.
    per_word: np.ndarray
    affected: np.ndarray


class GramDictionary:
    def __init__(self, grams: pa.Array, counts: np.ndarray):
        """``grams`` must include every substring of each gram that is at least :data:`MIN_GRAM_LENGTH` long."""
        sizes = pc.utf8_length(grams).to_numpy()
        hasher = SpanHasher(code_points(grams))
        starts = lengths_to_offsets(sizes)[:-1]
        ends = lengths_to_offsets(sizes)[1:]
        order = np.argsort(hasher(starts, ends))
        self.longest = int(sizes.max(initial=MIN_GRAM_LENGTH))
        self._hashes = hasher(starts, ends)[order]
        # The last element of each array is a sentinel for grams that are not in the dictionary.
        self._counts = np.append(counts[order], 0)
        self._grows_left = np.append(
            np.isin(self._hashes, hasher(starts + 1, ends)), False
        )
        self._grows_right = np.append(
            np.isin(self._hashes, hasher(starts, ends - 1)), False
        )

    @classmethod
    def fit(
        cls, words: DataFrame, longest: int, min_count: int, max_grams: int
    ) -> "GramDictionary":
        """Count the substrings of every ``word`` and prune those occurring fewer than ``min_count`` times.

        At most ``max_grams`` of the most frequent are kept, with ties going to shorter grams.
        """
        padded = F.concat(F.lit(_START), "word", F.lit(_END))
        windows = F.regexp_extract_all(
            padded, F.lit(f"(?s)(?=(.{{{MIN_GRAM_LENGTH},{longest}}})).")
        )
        prefixes_expr = f"explode(transform(sequence({MIN_GRAM_LENGTH}, length(window)), size -> left(window, size))) AS gram"
        frequent_grams = (
            words.select(F.explode(windows).alias("window"))
            .groupBy("window")
            .count()
            .selectExpr(prefixes_expr, "count")
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .where(F.col("count") >= min_count)
            .orderBy(F.desc("count"), F.length("gram"), "gram")
            .limit(max_grams)
            .toArrow()
        )
        return cls(
            frequent_grams["gram"].combine_chunks(), frequent_grams["count"].to_numpy()
        )

    def decompose(self, words: pa.Array, bands: np.ndarray) -> Grams:
        """Split each word into grams for comparison with other words in the same length band.

        A pair's band is the length of its shorter word. Grams are capped at half that length, including boundary
        markers, so no edit affects both the first and last gram, and even the shortest words share a posting list.
        """
        start_marker, end_marker, separator = (
            pa.scalar(text, words.type) for text in (_START, _END, "")
        )
        padded = pc.binary_join_element_wise(start_marker, words, end_marker, separator)
        lengths = pc.utf8_length(padded).to_numpy()
        hasher = SpanHasher(code_points(padded))
        word_indices, positions = expand_runs(lengths)
        band_limits = bands[word_indices] // 2 + 1
        max_sizes = np.minimum(lengths[word_indices] - positions, band_limits)

        matches = []
        is_covered = np.zeros(len(word_indices), bool)
        for size in range(self.longest, 0, -1):
            starts = np.flatnonzero(max_sizes >= size)
            is_subsumed = is_covered[starts] | is_covered[starts - 1]
            is_covered[starts[is_subsumed]], starts = True, starts[~is_subsumed]
            hashes = hasher(starts, starts + size)
            dict_indices = lookup_indices(self._hashes, hashes)
            is_gram = (dict_indices >= 0) | (size <= MIN_GRAM_LENGTH)
            is_covered[starts[is_gram]] = True
            matches.append(
                [
                    values[is_gram]
                    for values in (
                        starts,
                        np.full(len(starts), size),
                        hashes,
                        dict_indices,
                    )
                ]
            )
        starts, sizes, hashes, dict_indices = map(np.concatenate, zip(*matches))

        affected_starts = starts - (
            self._grows_left[dict_indices]
            & (band_limits[starts] > sizes)
            & (positions[starts] > 0)
        )
        affected_ends = (
            starts
            + sizes
            + (self._grows_right[dict_indices] & (max_sizes[starts] > sizes))
        )
        start_counts, end_counts = (
            np.bincount(endpoints, minlength=len(word_indices) + 1)
            for endpoints in (affected_starts, affected_ends)
        )
        max_affected = np.maximum.reduceat(
            np.cumsum(start_counts - end_counts), lengths_to_offsets(lengths)[:-1]
        )
        order = np.lexsort(
            [starts, hashes, self._counts[dict_indices], word_indices[starts]]
        )
        starts, grams_per_word = starts[order], np.bincount(
            word_indices[starts], minlength=len(words)
        )
        return Grams(
            word_indices[starts],
            positions[starts],
            sizes[order],
            hashes[order],
            grams_per_word,
            max_affected,
        )
