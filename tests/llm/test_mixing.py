"""The mix against its definition, on small rows made up here."""

from __future__ import annotations

import random

import pytest

from strata.llm.mixing import EVEN, FALLING, RISING, Mix, mix_summary, mixed, plan_mix, targets

SCHEMA = "doc_id long, text string, source string, passes int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 0) for i, t, s in rows], SCHEMA).repartition(6)


def some_rows(n=400):
    rng = random.Random(4)
    rows = [(i, rng.choice(["", " \n", "w " * rng.randint(1, 60)]), rng.choice(["b", "b", "b", "a", "é", "", None]))
            for i in range(n)]
    return rows + [(n, None, "a"), (n + 1, "long\t" * 3000, "c"), (n + 2, "", "empty")]


def test_targets_share_what_full_sources_cannot_take():
    assert targets([100, 100, 1000], Mix()) == [200, 200, 1400]
    assert targets([1000, 1000, 1000], Mix()) == [2000, pytest.approx(5000 / 3), pytest.approx(2500 / 3)]
    assert targets([0, 0], Mix()) == [0, 0]
    assert targets([], Mix()) == []


def test_words_taken_meet_each_target_and_no_document_is_overused(spark):
    rows = some_rows()
    got = plan_mix(docs(spark, rows)).collect()
    source = {i: s for i, _, s in rows}
    size = {i: len((t or "").split()) for i, t, _ in rows}
    names = sorted({s for s in source.values() if s is not None}) + [None]
    sizes = [sum(size[i] for i in size if source[i] == s) for s in names]
    want = dict(zip(names, targets(sizes, Mix())))
    assert len(got) == len(rows)
    for name, total in zip(names, sizes):
        own = [r for r in got if source[r.doc_id] == name]
        assert sum(r.taken for r in own) == round(want[name])
        assert {(r.source_size, r.target) for r in own} == {(total, want[name])}
    for r in got:
        assert r.size == size[r.doc_id] and r.taken <= 2 * r.size
    assert sorted(got) == sorted(plan_mix(docs(spark, rows[::-1])).collect())


def test_positions_follow_the_schedules(spark):
    rows = [(i, "w", s) for i in range(3000) for s in ("abc"[i % 3],)]
    mix = Mix(weights=(1,), schedules=(RISING, EVEN, FALLING), share=1.0)
    got = plan_mix(docs(spark, rows), mix).collect()
    early = [sum(p.position < 0.5 for r in got if r.doc_id % 3 == k for p in r.passes) / 1000 for k in range(3)]
    # The integral of each schedule up to the middle of training.
    assert early == [pytest.approx(x, abs=0.002) for x in (0.375, 0.5, 0.625)]


def test_mixed_documents_come_in_order_and_whole(spark):
    rows = some_rows(100)
    d = docs(spark, rows)
    plan = {r.doc_id: r for r in plan_mix(d).collect()}
    got = mixed(d).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "source", "passes"}
    text = {i: t for i, t, _ in rows}
    assert any(p.words < r.size for r in plan.values() for p in r.passes)
    uses = sorted((p.position, i) for i, r in plan.items() for p in r.passes if p.words >= r.size / 2)
    assert [(r.doc_id, r.text) for r in got] == [(i, text[i]) for _, i in uses]
    source = {i: s for i, _, s in rows}
    for s in set(source.values()):
        own = [r for i, r in plan.items() if source[i] == s]
        words = sum(len(r.text.split()) for r in got if r.source == s)
        assert abs(words - own[0].target) <= max(r.size for r in own) / 2 + 1


def test_summary_tells_what_the_mixed_documents_hold(spark, scratch):
    rows = some_rows(100)
    docs(spark, rows).write.parquet(f"{scratch}/docs")
    d = spark.read.parquet(f"{scratch}/docs")
    got, order = mix_summary(d).collect(), [r.doc_id for r in mixed(d).collect()]
    assert len(got) == len(rows)
    assert [i for _, i in sorted((p.place, r.doc_id) for r in got for p in r.passes)] == order
    for r in got:
        assert r.taken == sum(p.words for p in r.passes) == r.size * order.count(r.doc_id)


def test_rows_without_an_id_keep_to_the_targets(spark):
    rows = [(None if i % 3 else i // 30, f"t{i} " * (1 + i % 50), "abc"[i % 7 % 3]) for i in range(600)]
    sizes = [sum(len(t.split()) for _, t, s in rows if s == name) for name in "abc"]
    got = mixed(docs(spark, rows)).collect()
    # No text has more than 50 words.
    assert [sum(len(r.text.split()) for r in got if r.source == s) for s in "abc"] == [
        pytest.approx(x, abs=26) for x in targets(sizes, Mix())]
    again = mixed(docs(spark, rows[::-1])).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again), key=repr)


def test_no_rows(spark):
    assert plan_mix(docs(spark, [])).collect() == [] and mixed(docs(spark, [])).collect() == []
    assert mix_summary(docs(spark, [])).collect() == []
