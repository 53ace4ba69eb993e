"""Ids and round trips against the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.byte_bpe import Vocabulary, encoding_summary, piece_starts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
with open(RANK_FILE, "rb") as f:
    LINES = f.read()
OWN = Vocabulary(LINES)
THEIRS = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
    base64.b64decode(a): int(b) for a, b in map(bytes.split, LINES.splitlines())})

ALPHABET = "abstmdrevl'''' \t\n\r\x0b\x1c\x85\xa0  　09²½,.!<|é中🙂́\0" + chr(0x1C89) + chr(0x10D40)


def same(texts):
    got = OWN.encode(texts)
    for text, ids in zip(texts, got):
        assert ids.tolist() == THEIRS.encode_ordinary(text)
        assert OWN.decode(ids, OWN.offsets(ids)) == text.encode()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.sampled_from(ALPHABET), max_size=25), max_size=6))
def test_ids_equal_tiktoken_on_short_odd_texts(texts):
    same(texts)


def test_ids_equal_tiktoken_on_every_character_and_long_runs():
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    random.Random(1).shuffle(letters)
    same(["".join(letters[i:i + 50_000]) for i in range(0, len(letters), 50_000)])
    same(["ab" * 30_000, "a" * 30_001, " " * 30_000 + "x", "", "\n" * 129, "I'll we've'd 's 'll'r"])


def test_pieces_end_with_the_text():
    assert [x.tolist() for x in piece_starts(["", "a b", "  a"])] == [[0], [0, 1, 3], [0, 1, 3]]


def test_a_part_of_the_tokens_decodes_to_its_part_of_the_text():
    ids = OWN.encode(["some words here"])[0]
    assert OWN.decode(ids[1:], OWN.offsets(ids)[1:]) == b" words here"


def test_summary_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Ünï code " * 20_000, "x"), (3, "a", "x"), (None, "b\r\n", "x")]
    got = encoding_summary(spark.createDataFrame(rows, "doc_id long, text string, ids string"), RANK_FILE).collect()
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = [(i, len(x := THEIRS.encode_ordinary(t or "")), sha(" ".join(map(str, x)).encode()), sha((t or "").encode()))
            for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert encoding_summary(spark.createDataFrame([], "doc_id long, text string"), RANK_FILE).collect() == []
