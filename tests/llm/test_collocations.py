"""Phrases and their scores against a plain count of everything."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm.collocations import Phrases, longest_candidates, mine_phrases, pair_table


def plain(rows, rules: Phrases) -> list[tuple]:
    counts: dict[str, Counter] = {}
    total: Counter = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, rules.longest + 1):
                found.update(zip(*(words[i:] for i in range(n))))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= rules.least}
        inside = {q for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if found[q := p[i:i + n]] == a}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * found[p] * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:rules.places], 1):
            result.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("rules", [
    Phrases(least=10, places=30), Phrases(least=5), Phrases(least=5, places=1, longest=3),
    Phrases(least=5, places=100, table_bits=1 << 15)])  # nearly every pair finds its bit set in so small a table
def test_phrases_match_a_plain_count_on_the_sample_table(spark, rules):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    got = sorted(map(tuple, mine_phrases(docs, rules).collect()))
    assert got == plain(docs.select("lang", "text").collect(), rules) and got


def test_odd_rows_ties_and_extra_columns(spark):
    # Made-up texts: breaks inside phrases, repeats that overlap, capitals beyond ASCII, ties in score.
    texts = ["New York, new  york\tNEW YORK", "a a a a a", "a a a", "É É. É É", "x y\nz x y", "", None, " .,; ", "q w e r t y"]
    rows = [(lang, t, 1, "p") for lang in ("en", "und", None) for t in texts for _ in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string, n int, phrase string").repartition(5)
    for rules in (Phrases(least=3), Phrases(least=3, places=2)):
        assert sorted(map(tuple, mine_phrases(docs, rules).collect())) == plain([r[:2] for r in rows], rules)
    assert mine_phrases(docs).collect() == [] and mine_phrases(docs.limit(0)).collect() == []


def test_the_table_has_exactly_the_bits_of_its_pairs(spark):
    bits, pairs = 1 << 17, [0, 1, -1, 32767, 32768, -(1 << 63), 987654321987]
    table = pair_table(spark.createDataFrame([(p,) for p in pairs], "pair long"), bits)
    assert np.flatnonzero(np.unpackbits(table, bitorder="little")).tolist() == sorted({p % bits for p in pairs})


def test_a_word_begins_one_candidate_however_many_phrases_are_frequent(spark):
    docs = spark.createDataFrame([("en", "a b c d e f. g h"), ("en", "i"), ("de", "a b")], "lang string, text string")
    every_pair = np.full(1 << 12, 255, np.uint8)
    found = longest_candidates(docs, every_pair, Phrases(longest=4, table_bits=1 << 15))
    assert sorted(map(tuple, found.collect())) == [
        ("de", "a b", 2), ("en", "a b c d", 4), ("en", "b c d e", 4), ("en", "c d e f", 4), ("en", "d e f", 3),
        ("en", "e f", 2), ("en", "g h", 2)]
