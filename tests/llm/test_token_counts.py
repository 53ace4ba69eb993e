"""Token counts against the tokenizers library, on texts made up here and on vocabulary entries side by side."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from strata.llm.token_counts import Transducer, count_tokens


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def made_up_texts(library) -> list[str]:
    # Runs of few characters, so that merges compete; none of it is real text.
    rng = random.Random(3)
    letters = ["ab", "aeiou th", "the ing ed ", "0123456789", "!?.,-=_", "éüß漢字😀 \n\t'", "AbC ", "  \n", "<|endoftext|>"]
    texts = ["".join(rng.choice(x) for _ in range(rng.randint(0, 60)))
             for x in (rng.choice(letters) + rng.choice(letters) for _ in range(2000))]
    entries = list(library.get_vocab().values())
    return texts + [library.decode(rng.choices(entries, k=rng.randint(1, 6))) for _ in range(2000)] + [
        "", "<|endoftext|>", " a<|endoftext|><|endoftext|> b ", "x" * 3000, "".join(rng.choices("abcdefgh", k=5000))]


def test_counts_equal_those_of_the_library(library, tokenizer_file):
    texts = made_up_texts(library)
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    assert Transducer(definition).count_texts(texts).tolist() == want
    # A machine that forgets all the time counts the same.
    assert Transducer(definition, most_transitions=50).count_texts(texts[-300:]).tolist() == want[-300:]


def test_rows_with_nulls_repeats_and_other_columns(spark, library, tokenizer_file):
    rows = [(1, "Hello there", 9), (1, "Hello there", 9), (None, "é" * 40, 9), (2, None, 9), (3, "", 9), (4, "word " * 600, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(docs, tokenizer_file).collect()), key=repr)
    n = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t, _ in rows]
    assert got == sorted([(i, len((t or "").encode()), k, k > 512) for (i, t, _), k in zip(rows, n)], key=repr)
    assert count_tokens(docs.limit(0), tokenizer_file).collect() == []


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        Transducer(b'{"model": {"type": "Unigram"}}')
