"""Tests that batch word splitting and token encoding match per-text reference implementations."""

import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from civiclake.llm import tokens
from civiclake.llm.batches import rebatch_by_bytes
from civiclake.llm.tokens import TokenEncoder, tokenizer_file
from civiclake.llm.words import NOT_ALPHANUMERIC, WHITESPACE, TokenizedTexts
from tests.llm.support import BYTE_BPE, WORD_BPE, reference_token_ids

WHITESPACE_CHARS = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"  \n\n..,,aAZéÉßİǅΣЖ中7'😀́\x00",
    "'s",
    " the",
    "x" * 70,
    "<|endoftext|>",
]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)


def each(values, offsets):
    return [list(values[start:stop]) for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def named_encoder(request):
    return request.param, TokenEncoder(tokenizer_file(request.param), end_id=7)


@settings(max_examples=200, deadline=None)
@given(TEXT_BATCHES)
def test_piecewise_encoding_matches_reference_tokenizer(named_encoder, texts):
    name, encoder = named_encoder
    assert encoder._by_piece
    assert each(*encoder.encode(pa.array(texts))) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


def test_plain_letters_match_reference_tokenizer_in_every_position(named_encoder):
    name, encoder = named_encoder
    texts = ["{0} {0}{0}a a{0}s".format(letter) for letter in tokens._PLAIN_LETTERS]
    assert each(*encoder.encode(pa.array(texts))) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 1)
    encoder = TokenEncoder(tokenizer_file(BYTE_BPE))
    for text in ("one two", "three two"):
        assert each(*encoder.encode(pa.array([text]))) == [
            reference_token_ids(BYTE_BPE, text)
        ]


def test_falls_back_to_whole_text_encoding_when_splitting_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    texts = ["one, two.\nthree", "", "word"]
    assert each(*TokenEncoder(path).encode(pa.array(texts))) == [
        tokenizer.encode(text).ids for text in texts
    ]


@settings(deadline=None)
@given(TEXT_BATCHES)
@pytest.mark.parametrize(
    ("separators", "pattern"),
    [
        (WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (NOT_ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["spaced", "alphanumeric"],
)
def test_words_match_regex_and_hash_consistently_without_collisions(
    separators, pattern, texts
):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts])[1:], separators)
    words = tokenized.spellings().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert each(words, tokenized.bounds) == [
        re.findall(pattern, text.encode().lower()) for text in texts
    ]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_rebatch_by_bytes_bounds_batch_size_and_preserves_rows_in_order():
    texts = ["a" * size for size in (0, 900, 5_000, 10, 0, 700, 700, 1)]
    batches = pa.table({"text": texts}).to_batches(3)
    chunks = [
        chunk["text"].to_pylist() for chunk in rebatch_by_bytes(batches, limit=1_000)
    ]
    assert sum(chunks, []) == texts
    assert len(chunks) == 4 and all(
        sum(map(len, chunk[:-1])) < 1_000 for chunk in chunks
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_cached_words_are_reused_regardless_of_trailing_punctuation(name):
    words = [
        f"{consonant}{vowel}ing" for consonant in "bcdfghklmn" for vowel in "aeiou"
    ]
    text = "".join(
        f" {word}{suffix}"
        for word in words
        for suffix in ("!", "?", ":", ";", ")", "**", f"\n{word}")
    )
    encoder = TokenEncoder(tokenizer_file(name))
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
        name, text
    )
    assert len(words) < len(encoder._memory._ids) < 3 * len(words)
