"""Repeated passages and counts against brute force on small texts made up here."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from strata.llm.repetition import apply_quality_rules, common_prefixes, measure


def test_common_prefixes_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        x = np.array([rng.randint(0, 2) for _ in range(rng.randint(0, 40))], dtype=np.int64)

        def shared(i, j):
            k = 0
            while max(i, j) + k < len(x) and x[i + k] == x[j + k]:
                k += 1
            return k

        want = [max((shared(i, j) for j in range(len(x)) if j != i), default=0) for i in range(len(x))]
        assert common_prefixes(x).tolist() == want


def test_passages_match_brute_force():
    rng = random.Random(3)
    texts = ["", " \n", *(" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(60))]
    got = measure(texts, 5)
    for text, covered, longest in zip(texts, got["n_passage_words"], got["longest_repeat"]):
        words = text.split()
        places, most = set(), 0
        for n in range(1, len(words)):
            windows = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
            again = {w for w, times in Counter(windows).items() if times > 1}
            most = n if again else most
            if n >= 5:
                places |= {i + k for i, w in enumerate(windows) if w in again for k in range(n)}
        assert (covered, longest) == (len(places), most)


def test_a_long_repetitive_text_takes_little_memory():
    words = 1_000_000
    tracemalloc.start()
    found = measure(["a b c d " * (words // 4)], 8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["longest_repeat"][0] == words - 4 and found["n_passage_words"][0] == words
    assert peak < 80 * words


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeat = {j for i, w in enumerate(windows) if w in often for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeat))


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    fresh = (f"w{i}" for i in range(10**6))
    take = lambda n: [next(fresh) for _ in range(n)]
    passage, half = take(120), take(40)
    texts = {
        1: None, 2: "", 3: " \n\t", 4: " ".join(take(49)), 5: " ".join(take(50)), 6: "a b c " * 40_000,
        7: " ".join(take(400) + passage + take(400) + passage + take(300)),
        8: " ".join(take(400) + passage[:90] + take(400) + passage[:90] + take(300)),
        9: " ".join(x for _ in range(5) for x in half[:10] + take(12)),
        10: "x| y\n \n" * 3 + "é** <b>\nx| y \n" + " ".join(take(60)),
        11: " ".join(rng.choices("abcde", k=300))}
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, "a", 0), (4, texts[4], 0)]
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts.get(r.doc_id, "a") or ""
        counts = expected(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {5, 8, 10}
    assert {r.doc_id for r in got if not r.kept and not r.base_failed} == {7, 9}
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string")).collect() == []
