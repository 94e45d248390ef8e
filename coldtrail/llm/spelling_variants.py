"""Group spelling variants under their most frequent form, using an inverted index of variable-length grams.

1. Each word is split into grams, with a bound on how many of them one edit can affect (:mod:`variable_grams`).
2. A posting list holds words of similar length with the same gram at the same position. If an edit can affect ``a``
   of a word's grams, it shares one of its ``a + 1`` rarest lists with every neighbour, so only those lists are joined.
3. A candidate pair is pruned if either word is missing more of the other's grams than the bounds allow.
4. The remaining candidates are verified by edit distance.

Steps 3 and 4 run in the condition of the posting list self-join, so rejected candidates never become rows. Every pair
at edit distance 1 is found, regardless of the contents of the gram dictionary.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import expand_runs, mix, lengths_to_offsets
from coldtrail.llm.batches import split_batches, sanitize_text
from coldtrail.llm.variable_grams import MIN_GRAM_LENGTH, GramDictionary
from coldtrail.llm.words import code_points
from coldtrail.workspace import broadcast_if_small, materialize

LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]+"
# Spark's levenshtein is quadratic in word length, so longer words are verified with a binary search instead.
_LONG_WORD_LENGTH = 128
_POSTING_SCHEMA = "word STRING, n BIGINT, list BIGINT, longer BOOLEAN, affected INT, grams BIGINT, letters BIGINT"


@dataclass(frozen=True)
class VariantConfig:
    """Settings for vocabulary filtering, canonical form selection and index construction.

    - ``min_length``, ``min_count``: the minimum length in code points and minimum occurrence count of a word.
    - ``form_ratio``: the minimum ratio of a form's frequency to its variant's.
    - ``longest_gram``, ``min_gram_count``, ``max_grams``: see :meth:`GramDictionary.fit`.
    - ``list_rows``: longer posting lists are salted into parts of about this size to spread the join across tasks.

    The last four only affect performance.
    """

    min_length: int = 5
    min_count: int = 3
    form_ratio: float = 2
    longest_gram: int = 8
    min_gram_count: int = 128
    max_grams: int = 1 << 18
    list_rows: int = 2048

    def __post_init__(self) -> None:
        if (
            self.form_ratio <= 1
            or self.min_length < 1
            or self.longest_gram < MIN_GRAM_LENGTH
        ):
            raise ValueError(
                f"form_ratio must exceed 1, min_length be 1 or more and longest_gram {MIN_GRAM_LENGTH} or more"
            )


def extract_words(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of Latin-1 letters, with A-Z lowercased. Null texts yield no rows."""
    tokens = F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS_PATTERN), 0)).alias(
        "run"
    )
    is_ascii = F.octet_length("run") == F.length("run")
    ascii_lowercased = F.translate(
        "run", string.ascii_uppercase, string.ascii_lowercase
    )
    word = F.when(is_ascii, F.lower("run")).otherwise(ascii_lowercased)
    return docs.select(F.col(id_col).alias("doc_id"), tokens).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    config: VariantConfig = VariantConfig(),
    *,
    word_col: str = "word",
) -> DataFrame:
    """Aggregate word occurrences into one row per distinct word that passes the ``config`` filters.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. The result has ``word``,
    its count ``n`` and its neighbour count ``n_near``. ``form`` is the most frequent neighbour, with ties going to the
    first in code-point order, and ``form_n`` is its count; both are null unless it meets ``form_ratio``. ``root`` is
    the canonical form reached by following ``form`` transitively, or the word itself if it has no form.

    Null and empty words are dropped, duplicate rows count as separate occurrences, long words are never truncated, and
    other columns are ignored.
    """
    counts = occurrences.groupBy(sanitize_text(word_col).alias("word")).agg(
        F.count("*").alias("n")
    )
    # Materialize first so the length filter is not pushed below the aggregation, where it would run per occurrence.
    vocabulary = materialize(counts.where(F.col("n") >= config.min_count)).where(
        F.length("word") >= config.min_length
    )
    neighbour_stats = (
        find_variant_pairs(vocabulary, config)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best"),
        )
    )
    form = F.when(F.col("best.near_n") >= F.col("n") * config.form_ratio, F.col("best"))
    joined = vocabulary.join(neighbour_stats, "word", "left").fillna(0, ["n_near"])
    forms = materialize(
        joined.select(
            "word",
            "n",
            "n_near",
            form["near"].alias("form"),
            form["near_n"].alias("form_n"),
        )
    )
    resolved = forms.join(_resolve_canonical_forms(forms), "word", "left")
    return resolved.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_variant_pairs(
    vocabulary: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``vocabulary`` must have one row per distinct ``word``, with its count ``n``.
    """
    dictionary = GramDictionary.fit(
        vocabulary, config.longest_gram, config.min_gram_count, config.max_grams
    )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "word"):
            yield from _build_postings(batch, dictionary)

    postings = materialize(
        vocabulary.select("word", "n").mapInArrow(generate_postings, _POSTING_SCHEMA)
    )
    skewed_lists = (
        postings.groupBy("list")
        .agg(F.ceil(F.count("*") / config.list_rows).alias("parts"))
        .where("parts > 1")
    )
    postings = postings.join(
        broadcast_if_small(materialize(skewed_lists)), "list", "left"
    ).fillna(1, ["parts"])
    left = postings.where("NOT longer").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    right = postings.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    matches = (
        left.alias("one")
        .join(right.alias("other").hint("merge"), ["list", "part"])
        .where(_within_one_edit())
    )
    pairs = matches.selectExpr(
        "one.word", "one.n", "other.word AS other", "other.n AS other_n"
    ).distinct()
    # Materialize first: if pushed into the join, the binary search's lambda would disable codegen for the whole join.
    return materialize(pairs).where(
        (F.length("word") <= _LONG_WORD_LENGTH) | _equal_after_first_difference()
    )


def _within_one_edit() -> Column:
    """Build the join condition for two postings, cheapest checks first. An edit flips at most two letter parities."""
    return F.expr(
        f"""
        bit_count(one.grams & ~other.grams) <= one.affected AND bit_count(other.grams & ~one.grams) <= other.affected
        AND bit_count(one.letters ^ other.letters) <= 2
        AND (other.longer OR one.word < other.word) AND length(other.word) - length(one.word) = int(other.longer)
        AND (length(one.word) > {_LONG_WORD_LENGTH} OR levenshtein(one.word, other.word, 1) = 1)"""
    )


def _equal_after_first_difference() -> Column:
    prefix_len = "same + shiftleft(1, bit)"
    prefixes_match = f"{prefix_len} <= length(word) AND left(word, {prefix_len}) = left(other, {prefix_len})"
    suffixes_match = "substr(other, same + 2) = substr(word, same + 2 + length(word) - length(other))"
    return F.expr(
        f"aggregate(sequence(30, 0), 0, (same, bit) -> if({prefixes_match}, {prefix_len}, same), same -> {suffixes_match})"
    )


def _build_postings(
    batch: pa.RecordBatch, dictionary: GramDictionary
) -> Iterator[pa.RecordBatch]:
    """Emit postings for each word's rarest grams, in its own length band and, flagged ``longer``, in the band below.

    ``grams`` is a bitmask of the word's grams, and ``letters`` is a bitmask of the letters that occur an odd number of
    times. Bit collisions can only add candidate pairs, never drop a match.
    """

    def to_bitmask(values: np.ndarray) -> np.ndarray:
        return np.int64(1) << (values % 64).astype(np.int64)

    lengths = pc.utf8_length(batch["word"]).to_numpy().astype(np.int64)
    letter_masks = np.bitwise_xor.reduceat(
        to_bitmask(code_points(batch["word"])), lengths_to_offsets(lengths)[:-1]
    )
    for length_diff in (0, 1):
        grams = dictionary.decompose(batch["word"], lengths - length_diff)
        gram_masks = np.bitwise_or.reduceat(
            to_bitmask(grams.hashes), lengths_to_offsets(grams.per_word)[:-1]
        )
        is_rare = expand_runs(grams.per_word)[1] <= grams.affected[grams.owners]
        bands = lengths[grams.owners] - length_diff
        # A gram after the inserted letter is one position earlier in the shorter word. The boundary markers stay at
        # the ends, so the first gram is never shifted and the last always is.
        is_first = grams.places == 0
        is_last = grams.places + grams.sizes == lengths[grams.owners] + 2
        for shift, selected in enumerate(
            [is_rare & ~is_last, is_rare & ~is_first] if length_diff else [is_rare]
        ):
            word_idx = grams.owners[selected]
            position_keys = (bands << 32 | grams.places - shift)[selected]
            yield pa.record_batch(
                {
                    "word": batch["word"].take(word_idx),
                    "n": batch["n"].take(word_idx),
                    "list": (grams.hashes[selected] ^ mix(position_keys)).view(
                        np.int64
                    ),
                    "longer": np.full(len(word_idx), bool(length_diff)),
                    "affected": grams.affected[word_idx].astype(np.int32),
                    "grams": gram_masks[word_idx],
                    "letters": letter_masks[word_idx],
                }
            )


def _resolve_canonical_forms(forms: DataFrame) -> DataFrame:
    """Resolve the root of each word that has a form by pointer jumping. Strictly increasing counts rule out cycles."""
    pointers = forms.where("form IS NOT NULL").select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = materialize(
            pointers.join(pointers.toDF("root", "further"), "root", "left")
        )
        if joined.where("further IS NOT NULL").isEmpty():
            return pointers
        pointers = joined.select("word", F.coalesce("further", "root").alias("root"))
