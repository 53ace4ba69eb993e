"""The scanner against Python's own regular expressions. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.automaton import compile_patterns, parse
from strata.llm.secret_scan import RULES, Scanner, secret_summary

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
SCANNER = Scanner()


def expected(text):
    """Base spans by plain regular expressions."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


BITS = st.sampled_from([
    "password", "PassWd", "secret", "TOKEN", "api_key", "apikey", "'", '"', " ", ":", "=", "AKIA", "ABCDEF0123456789",
    "0123456789abcdef", "deadbeef", "x", "é", "\n", "abc.def-", "ghp_", "a" * 40, "token=", "secret: ", "\u017f", "\u212a"])


@settings(max_examples=400, deadline=None)
@given(st.lists(BITS, max_size=14))
def test_base_spans_equal_those_of_regular_expressions(bits):
    text = "".join(bits)
    text_for_re = text.replace("\u017f", "é").replace("\u212a", "é")  # these fold to ASCII letters in re only
    assert [s for s in SCANNER.scan(text) if s[1] < 3] == expected(text_for_re)


def test_patterns_match_as_regular_expressions_do():
    rng = random.Random(1)
    for pattern in ["a{2,3}b?", "(ab|a)+c", "x[a-c]*y|xx", r"\x20+a{2}", "a(b{0,1}c)*d{2,}", "[a-]b"]:
        automaton = compile_patterns([parse(pattern)])
        for _ in range(300):
            text = "".join(rng.choices("abcdxy -", k=9))
            ends = [e for e in range(10) if re.fullmatch(pattern, text[:e])]
            assert automaton.longest(text.encode(), 0) == max(ends, default=-1), (pattern, text)


def test_added_kinds_and_their_order():
    text = "ghp_" + "z" * 36 + " token=" + "f" * 24 + " -----BEGIN RSA PRIVATE KEY-----"
    assert [RULES[k].kind for _, k, _ in SCANNER.scan(text)] == ["github", "assign", "hex", "private_key"]


def test_summary_of_odd_rows(spark):
    long = "é" * 100_000 + " password=hunter22"
    rows = [(1, None, 0), (2, "", 0), (3, long, 0), (3, long, 0), (None, "secret=abcdef token: short", 0)]
    got = secret_summary(spark.createDataFrame(rows, "doc_id long, text string, secrets int")).collect()
    assert len(got) == 5
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].spans == by_id[2].spans == "" and by_id[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert by_id[3].spans == "assign:100001:100018" and by_id[3].n_assign == 1
    assert by_id[None].spans == "assign:0:13"
    assert secret_summary(spark.createDataFrame([], "doc_id long, text string")).collect() == []
