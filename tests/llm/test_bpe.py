"""Test the BPE automaton against naive pairwise merging, and the codec against the ``tokenizers`` library."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from coldtrail.llm.arrays import lengths_to_offsets
from coldtrail.llm.bpe import BpeCodec, pretokenize
from coldtrail.llm.bpe_automaton import Automaton
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, generate_text

EDGE_CASE_TEXTS = [
    "Hello world, it's 2024! I'll  pay\t$1,000.50 \n\n  DON'T",
    "<|endoftext|>a<|endoftext|><|endoftext|> b <|endoftext",
    "naïve 東京 \U0001f468‍\U0001f469 ½ ٣ é\x1c\x85  　x  ",
    "a" * 999 + " " * 300 + "=" * 777 + "0" * 101 + "ab" * 400,
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec(spark, vocabulary):
    return BpeCodec.from_file(spark, vocabulary)


def apply_merges_naively(word, merges):
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(itertools.pairwise(parts))
        if pair in merges
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@settings(database=None, deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_matches_naive_bpe_for_any_merge_list(index_pairs):
    vocab, merges = [b"a", b"b"], []
    for index_pair in index_pairs:
        left, right = (vocab[index % len(vocab)] for index in index_pair)
        if left + right not in vocab:
            merges.append((left, right))
            vocab.append(left + right)
    vocab = [bytes([byte]) for byte in range(256)] + vocab[2:]
    automaton = Automaton.compile(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    words = [
        bytes(word)
        for size in (1, 2, 5, 8)
        for word in itertools.product(b"ab", repeat=size)
    ]
    token_ids, offsets = automaton.encode(
        np.frombuffer(b"".join(words), np.uint8),
        lengths_to_offsets(list(map(len, words))),
    )
    for word, word_token_ids in zip(words, np.split(token_ids, offsets[1:-1])):
        assert [vocab[token_id] for token_id in word_token_ids] == apply_merges_naively(
            word, merges
        )


def test_token_ids_match_reference_and_round_trip(documents, rng, codec, vocabulary):
    noise = [
        "".join(
            chr(rng.randrange(rng.choice([0x80, 0x800, 0xD800]))) for _ in range(200)
        )
        for _ in range(50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        *(generate_text(rng, 100, language).title() for language in ("aa", "bb", "cc")),
    ]
    docs_df = documents([*enumerate(texts), *make_edge_case_rows()])
    reference = Tokenizer.from_file(vocabulary)
    encoded_df = docs_df.select(
        "text",
        codec.encode("text").alias("ids"),
        codec.round_trip("text").alias("trip"),
    )
    for row in encoded_df.withColumn("back", codec.decode("ids")).collect():
        assert (
            row.ids
            == row.trip.ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.back == row.trip.decoded == (row.text or "")


def test_encoding_matches_reference_for_consecutive_vocabulary_tokens(
    frame, codec, vocabulary
):
    reference = Tokenizer.from_file(vocabulary)
    texts = [
        reference.decode(list(ids))
        for ids in itertools.batched(range(reference.get_vocab_size()), 50)
    ]
    for row in (
        frame(DOCS_SCHEMA, enumerate(texts))
        .select("text", codec.encode("text").alias("ids"))
        .collect()
    ):
        assert row.ids == reference.encode(row.text, add_special_tokens=False).ids


def assert_splits_match_reference(texts):
    reference = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for text, words in zip(texts, pretokenize(texts).to_pylist(), strict=True):
        assert words == [
            text[start:end].encode()
            for _, (start, end) in reference.pre_tokenize_str(text)
        ]


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.text("'' \n\u00a0srelé1!", max_size=8), max_size=4))
def test_pretokenize_matches_reference(texts):
    assert_splits_match_reference(texts)


def test_unicode_character_classes_match_reference():
    characters = (
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_splits_match_reference(
        [
            "".join(f"a{char}1!{char}" for char in batch)
            for batch in itertools.batched(characters, 64)
        ]
    )


def test_decode_tolerates_invalid_token_ids(frame, codec, vocabulary):
    id_lists = [None, [], [15496, None, -1, 99_999, 995], [447], [50256]]
    decoded = (
        frame("ids ARRAY<BIGINT>", zip(id_lists)).select(codec.decode("ids")).collect()
    )
    assert [row[0] for row in decoded] == ["", "", "Hello world", "�", "<|endoftext|>"]
    assert frame(DOCS_SCHEMA, []).select(codec.encode("text")).collect() == []


def test_rejects_non_byte_level_vocabulary(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec.from_file(spark, str(tokenizer_dir / "word_bpe_49k.json"))
