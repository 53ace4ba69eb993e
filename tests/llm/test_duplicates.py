"""Exact and near-duplicate groups against brute force on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup
from strata.llm.components import connected_components
from strata.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, merge_runs
from strata.llm.simhash import fingerprint, fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, keep_id string, run int"


def docs(spark, rows, parts=5):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(parts)


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


@pytest.mark.parametrize("fan_in", [2, 32])
def test_exact_duplicates_match_brute_force(spark, fan_in):
    texts = ["same text", "SAME Text", "É", "é", "", None, " ", "x" * 200_000, "other"]
    rng = random.Random(1)
    rows = [(i, rng.choice(texts)) for i in range(120)] + [(500, "alone")]
    low = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t in rows}
    got = exact_duplicates(docs(spark, rows, 9), fan_in=fan_in).collect()
    assert len(got) == len(rows)
    for r in got:
        group = [i for i, t in low.items() if t == low[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(low[r.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_duplicates_match_sql_on_the_sample_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        want = db.execute(EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact_duplicates(spark.read.parquet(path)).collect())) == sorted(want)


def test_exact_duplicates_of_no_rows_and_of_null_ids(spark):
    assert exact_duplicates(docs(spark, [])).collect() == []
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept)
           for r in exact_duplicates(docs(spark, [(None, "a"), (3, "A"), (None, "b"), (4, "c"), (4, "c")])).collect()}
    assert got == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True), (4, 4, 2, True)}
    smallest = exact_duplicates(docs(spark, [(1, "a"), (2, "a")]), keep_largest=False)
    assert {r.keep_id for r in smallest.collect()} == {1}


def test_components_of_a_long_path_a_star_and_loops(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    random.Random(3).shuffle(path)
    star = [(100, i) for i in range(101, 160)]
    links = path + star + [(7, 7), (200, 200), (1, 0), (None, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(got.collect()) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 160)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("crowded", [0, 2, 500])
def test_links_connect_exactly_the_fingerprints_within_three_bits(spark, crowded):
    rng = random.Random(crowded)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(10):
            f = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                f ^= 1 << bit
            prints.add(f)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    apart = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "f long"), crowded)
    rows = links.collect()
    assert all(0 < apart(r.a, r.b) <= 3 for r in rows)
    got = dict(connected_components(spark.createDataFrame(rows, "a long, b long")).collect())
    want = smallest_reachable(signed, lambda a, b: apart(a, b) <= 3)
    assert {p: got.get(p, p) for p in signed} == want


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(1000, None), (1001, ""), (1002, "one"), (1003, "ONE"), (1004, "a b"), (1005, "é " * 50_000)]
    for base in range(8):
        words = rng.choices(vocabulary, k=250)
        for copy in range(5):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = "new"
            rows.append((base * 10 + copy, " ".join(changed).upper()))
    prints = {i: fingerprint(t) for i, t in rows}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = near_duplicates(docs(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert prints[1000] == 0 and len(set(want.values())) < len(rows)
    assert near_duplicates(docs(spark, [])).collect() == []


def test_fingerprint_counts_bits_over_half(spark):
    """The shingle hash is the one Spark's own xxhash64 gives."""
    h = spark.range(1).select(F.xxhash64(F.lit("a bb c"))).first()[0] & ((1 << 64) - 1)
    assert fingerprint("A  Bb\nc") == h


def test_runs_are_merged_in_rounds(spark, monkeypatch):
    merged = []
    monkeypatch.setattr(exact_dedup, "merge_runs", lambda *a: merged.append(merge_runs(*a)) or merged[0])
    docs = spark.createDataFrame([(i, f"t{i % 40}") for i in range(80)], "doc_id long, text string").repartition(8)
    assert exact_dedup.exact_duplicates(docs).where("kept").count() == 40
    assert merged[0]._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 3
