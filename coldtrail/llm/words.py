"""Tokenize batches of texts. Words are dictionary-encoded, so each distinct word is processed once per batch."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldtrail.llm.arrays import SpanHasher, expand_runs, mix, lengths_to_offsets

WHITE_SPACE = " \t\n\v\f\r"
NOT_LETTERS = r"[^\p{L}]+"
NOT_LETTERS_OR_DIGITS = r"[^\p{L}\p{N}]+"

_WHOLE, _PREFIX, _SUFFIX, _INNER = range(4)
Features = tuple[np.ndarray, np.ndarray]


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all texts, concatenated into one array."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )
    return np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.int32)


def map_code_points(
    points: np.ndarray, encode_char: Callable[[str], int]
) -> np.ndarray:
    """Map each code point to a one-byte code, calling ``encode_char`` once per distinct character."""
    lookup = np.zeros(points.max(initial=127) + 1, np.uint8)
    lookup[:128] = lookup[points[points > 127]] = 1
    for point in np.flatnonzero(lookup).tolist():
        lookup[point] = encode_char(chr(point))
    return lookup.take(points)


def rough_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an approximate hash for each word of :meth:`Words.normalized`, and each text's offset into the hashes.

    This costs a quarter as much as exact hashing. A hash covers only the word's length and its first and last eight
    characters, so it is suitable for candidate retrieval but not for verifying matches.
    """

    def encode_char(character: str) -> int:
        if character.isalnum():
            return 2 + ord(character.lower()[0]) % 251
        return 0 if character in WHITE_SPACE else 1

    codes = map_code_points(code_points(texts), encode_char)
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    text_offsets -= np.searchsorted(np.flatnonzero(codes == 1), text_offsets)
    codes = np.concatenate(
        [np.insert(codes[codes != 1], text_offsets, 0), np.zeros(8, np.uint8)]
    )
    starts, stops = (np.flatnonzero(np.diff(codes > 0)) + 1).reshape(-1, 2).T
    windows = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))
    affix_lengths = np.minimum(stops - starts, 8)
    unused_bits = (64 - 8 * affix_lengths).astype(np.uint64)
    prefixes = windows[starts] << unused_bits
    suffixes = windows[stops - affix_lengths] << unused_bits
    hashes = mix(mix(prefixes) + suffixes + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))


class SubwordHasher:
    """Hashes words and their subwords. Subword features are returned as two arrays: word indices and hashes."""

    def __init__(self, words: pa.Array):
        self.code_points = code_points(words)
        self.lengths = pc.utf8_length(words).to_numpy()
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        self._ends = self._starts + self.lengths
        self._hash = SpanHasher(self.code_points)

    def hashes(self) -> np.ndarray:
        return self._hash(self._starts, self._ends, _WHOLE)

    def wholes(self) -> Features:
        return np.arange(len(self.lengths)), self.hashes()

    def prefixes(self, length: int) -> Features:
        word_idx = np.flatnonzero(self.lengths >= length)
        return word_idx, self._hash(
            self._starts[word_idx], self._starts[word_idx] + length, _PREFIX
        )

    def suffixes(self, length: int) -> Features:
        word_idx = np.flatnonzero(self.lengths >= length)
        return word_idx, self._hash(
            self._ends[word_idx] - length, self._ends[word_idx], _SUFFIX
        )

    def ngrams(self, length: int) -> Features:
        word_idx, positions = expand_runs(np.maximum(self.lengths - length + 1, 0))
        starts = self._starts[word_idx] + positions
        return word_idx, self._hash(starts, starts + length, _INNER)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: ``ids[offsets[n]:offsets[n + 1]]`` are the words of text ``n``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing the words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        ).without_empty()

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase words without punctuation, dropping words that have no letter or digit."""
        return cls.split(texts).folded(NOT_LETTERS_OR_DIGITS).without_empty()

    def folded(self, strip_pattern: str) -> "Words":
        """Remove matches of ``strip_pattern`` from each word and lowercase it. Some words may become empty."""
        encoded = pc.utf8_lower(
            pc.replace_substring_regex(self.vocabulary, strip_pattern, "")
        ).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.offsets
        )

    def filled(self) -> np.ndarray:
        """Return the positions of the non-empty words in ``ids``."""
        return np.flatnonzero(self.ids != self.vocabulary.index("").as_py())

    def without_empty(self) -> "Words":
        non_empty_idx = self.filled()
        return Words(
            self.vocabulary,
            self.ids[non_empty_idx],
            np.searchsorted(non_empty_idx, self.offsets),
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(self.n_texts), self.lengths)

    @cached_property
    def spellings(self) -> SubwordHasher:
        return SubwordHasher(self.vocabulary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return self.spellings.hashes()[self.ids]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, values, self.n_texts).astype(np.float64)
