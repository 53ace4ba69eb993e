"""The manifest tree against one built by hand from small rows made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.merkle_manifest import FAN_OUT, hash_runs, resume, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree long, path string, digest string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    return levels


def climb(levels: list[list[str]], at: int, digest: str, siblings: list[str]) -> str:
    for level in levels[:-1]:
        start = at // FAN_OUT * FAN_OUT
        left, right = level[start:at], level[at + 1:start + FAN_OUT]
        siblings += left + right
        digest = sha(*left, digest, *right)
        at //= FAN_OUT
    return digest


def expected(rows: list[tuple], received) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
              for s in sources]
    trees = [tree([leaf(r, r[4]) for r in g]) for g in groups]
    upper, result = tree([t[-1][0] for t in trees]), []
    for s, (group, levels) in enumerate(zip(groups, trees)):
        for i, row in enumerate(group):
            siblings: list[str] = []
            folded = climb(upper, s, climb(levels, i, leaf(row, received(row)), siblings), siblings)
            result.append((row[0], levels[0][i], levels[-1][0], upper[-1][0], sha(*siblings), folded,
                           folded == upper[-1][0]))
    return sorted(result, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 1}, {"é": 300, "z": 5, "": 33, None: 2},
                                   {f"s{i}": 1 for i in range(20)}])
def test_roots_and_proofs_match_a_tree_built_by_hand(spark, sizes):
    names = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 1000, s, None if i % 5 == 0 else "en", i, None if i % 11 == 0 else f"Text {i} É" * (i % 4))
            for i, s in enumerate(names)]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(4)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = verify_documents(docs, changed).collect()
    assert sorted(map(tuple, got), key=repr) == expected(
        rows, lambda r: r[4].lower() if r[4] and r[0] % 3 == 0 else r[4])


def test_null_and_repeated_ids_are_leaves_of_their_own(spark):
    rows = [(None, "a", "en", 1, "x"), (None, "a", "en", 1, "x"), (3, "a", "en", 1, "x"), (3, "a", "en", 1, "Y")] * 6
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    got = sorted(map(tuple, verify_documents(docs, F.col("text")).collect()), key=repr)
    assert got == expected(rows, lambda r: r[4]) and all(r[-1] for r in got)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []


def test_states_resume_to_the_digest_of_the_changed_run():
    digests = [hashlib.sha256(bytes([i])).digest() for i in range(5)]
    other = hashlib.sha256(b"other").digest()
    children = np.frombuffer(b"".join(digests), np.uint8).reshape(1, 5, 32)
    whole, before = hash_runs(children, np.array([5]))
    assert whole[0].tobytes() == hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()
    found = resume(before[:, 2], np.frombuffer(other, np.uint8)[None], children[:, 3:], np.array([2]), np.array([5]))
    digests[2] = other
    assert found[0].tobytes() == hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()
