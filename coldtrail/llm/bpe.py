"""Byte-level BPE: pre-tokenize texts, encode each distinct word with an automaton, and decode by id lookup."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coldtrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    unpack_binary_array,
    lengths_to_offsets,
)
from coldtrail.llm.batches import SLICE_BYTES, map_texts, slices
from coldtrail.llm.bpe_automaton import Automaton
from coldtrail.llm.words import map_code_points

# Letters and numbers added after Unicode 16. The reference pre-tokenizer treats them as symbols.
_NEWER_LETTERS = (
    r"՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016ed3\U00016ff2\U00016ff3\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    r"\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U0003ffff"
)
_NEWER_NUMBERS = r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"
_WHITE, _LETTER, _NUMBER, _OTHER = range(4)
_CHAR_CLASS_PATTERN = regex.compile(
    rf"(?V1s)(\s)|([\p{{L}}--[{_NEWER_LETTERS}]])|([\p{{N}}--[{_NEWER_NUMBERS}]])|(.)"
)
# English contraction suffixes that are split off as separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Vocabulary files map these bytes to the same code point, and all other bytes to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def pretokenize(texts: list[str]) -> pa.ListArray:
    """Split each text into UTF-8 encoded words. BPE merges never cross word boundaries.

    A word is a contraction; a run of letters, numbers or other characters with an optional leading space; or
    a run of whitespace, excluding its last character if such a run follows.
    """
    joined = "".join(texts)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    char_classes = map_code_points(
        code_points, lambda char: _CHAR_CLASS_PATTERN.match(char).lastindex - 1
    )
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_last_whitespace = (
        (char_classes == _WHITE) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[:-1] |= is_last_whitespace
    is_word_start[1:] &= ~(is_last_whitespace & (code_points == ord(" ")))
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    data = joined.encode()
    word_offsets = np.flatnonzero(is_word_start)
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)[
        word_offsets
    ].astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    return to_list_array(np.diff(np.searchsorted(word_offsets, text_offsets)), words)


@dataclass(frozen=True)
class BpeCodec:
    """Column functions for one BPE vocabulary. The automaton is bounded by the vocabulary size and broadcast once."""

    automaton: Broadcast
    labels: pa.Array
    special_tokens: dict[str, int]

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "BpeCodec":
        """Compile a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_byte_level(config)
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}

        def token_to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = {
            token_to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        automaton = Automaton.compile(
            vocab,
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
        )
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        id_to_token |= {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        labels = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )
        return cls(
            spark.sparkContext.broadcast(vars(automaton)), labels, special_tokens
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Special tokens in the text map to their own ids; null text has no tokens."""
        return map_texts(text, self._encoded, "ARRAY<INT>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                sizes = 4 * id_lists.value_lengths().fill_null(0).to_numpy()
                yield from (
                    self._decoded(id_lists[chunk])
                    for chunk in slices(sizes, SLICE_BYTES)
                )

        return F.arrow_udf(decode_batches, "STRING")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and the text ``decoded`` from them, to verify lossless encoding."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encoded(texts)
            return to_struct_array(ids=ids, decoded=self._decoded(ids))

        return map_texts(text, encode_and_decode, "ids ARRAY<INT>, decoded STRING")

    def _encoded(self, texts: pa.Array) -> pa.Array:
        """Split texts on special tokens, encode the segments, and insert the special token ids between them."""
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        split_texts = [special_pattern.split(text) for text in texts.to_pylist()]
        words = pretokenize(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        dict_encoded = words.values.dictionary_encode()
        lengths, data = unpack_binary_array(dict_encoded.dictionary, np.dtype(np.uint8))
        tokens, token_offsets = Automaton(**self.automaton.value).encode(
            data, lengths_to_offsets(lengths)
        )
        word_tokens = to_list_array(np.diff(token_offsets), tokens).take(
            dict_encoded.indices
        )

        segment_offsets = word_tokens.offsets.to_numpy()[words.offsets.to_numpy()]
        first_segments = lengths_to_offsets([len(parts[::2]) for parts in split_texts])
        special_ids = [
            self.special_tokens[content]
            for parts in split_texts
            for content in parts[1::2]
        ]
        ids = np.insert(
            word_tokens.values.to_numpy(),
            np.delete(segment_offsets, first_segments),
            special_ids,
        )
        return to_list_array(
            np.diff(segment_offsets[first_segments] + first_segments) - 1, ids
        )

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.labels))), ids, None
        )
        tokens = to_list_array(
            id_lists.value_lengths().fill_null(0).to_numpy(),
            self.labels.take(valid_ids).fill_null(b""),
        )
        byte_strings = pc.binary_join(tokens, pa.scalar(b"")).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in byte_strings], pa.string()
        )


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    violations = [
        model.get("type", "BPE") != "BPE" or any(map(model.get, unsupported_options)),
        config.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        ),
    ]
    if any(violations):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
