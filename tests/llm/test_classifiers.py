"""Quality ranking and toxicity on held-out texts; all texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.labelled import id_fold, training_texts
from strata.llm.quality_ranking import features, fit_ranking, rank_quality
from strata.llm.toxicity import ToxicityModel, find_toxic, segments

SCHEMA = "doc_id long, text string, score string, label int"


def test_segments_match_brute_force():
    """Maximal segments by their definition: split at the best segment, again and again."""
    def best(scores, at):
        sums = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        top = max(sums, default=(0, 0, 0, 0))
        if top[0] <= 0:
            return []
        _, _, a, b = top
        return best(scores[:a], at) + [(top[0], at + a, at + b)] + best(scores[b:], at + b)

    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.uniform(-3, 2) for _ in range(rng.randint(0, 14))]
        got = segments(scores)
        assert [(a, b) for _, a, b in got] == [(a, b) for _, a, b in best(scores, 0)]
        assert np.allclose([s for s, *_ in got], [s for s, *_ in best(scores, 0)])


def made_up(spark, bad, n=600):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(n):
        text, marked = rng.choices(words, k=rng.randint(30, 200)), rng.random() < 0.2
        rows.append((i, " ".join(bad(text, rng) if marked else text), "x", 9))
        labels.append((i, int(not marked), int(marked)))
    odd = [(n, None, "x", 9), (n + 1, "", "x", 9), (None, "a b", "x", 9), (n + 2, "word " * 60_000, "x", 9), rows[0]]
    return (spark.createDataFrame(rows + odd, SCHEMA).repartition(5),
            spark.createDataFrame(labels + [(None, 1, 1), (n, None, None)], "doc_id long, quality int, toxic int"),
            {i: (q, t) for i, q, t in labels})


def check(got, want, n_rows):
    assert len(got) == n_rows
    assert all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in got)
    own = [r for r in got if r.held_out and r.doc_id in want]
    assert len(own) > 50
    assert np.mean([r.predicted == want[r.doc_id] for r in own]) > 0.95


def test_quality_of_held_out_texts(spark):
    docs, labels, marked = made_up(spark, lambda words, rng: [w + rng.choice(["%%%", "###"]) for w in words])
    check(rank_quality(docs, labels).collect(), {i: q for i, (q, _) in marked.items()}, 605)
    none = labels.where("false")
    assert {r.predicted for r in rank_quality(docs, none).collect()} == {1}
    assert rank_quality(docs.where("false"), labels).collect() == []


def test_ranking_learns_from_every_pair(spark):
    """The weights minimise the loss over all pairs, also with few bad texts among very many."""
    rng, width = np.random.default_rng(5), len(features(""))
    x = rng.normal(size=(25_001, width))
    label = np.ones(len(x), dtype=int)
    label[:40] = 0
    x[:40, 0] -= 1
    got = fit_ranking(spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, label)], "x array<double>, label int"))
    assert np.allclose(got.mean, x.mean(axis=0)) and np.allclose(got.scale, x.std(axis=0) + 1e-6)
    z = got.scaled(x)
    gradient = 1e-3 * got.weights
    for bad in z[:40]:
        upset = 1 / (1 + np.exp((z[40:] - bad) @ got.weights))
        gradient = gradient - (upset[:, None] * (z[40:] - bad)).mean(axis=0) / 40
    assert np.abs(gradient).max() < 1e-3


def test_repeated_ids_count_once_in_the_training_sample(spark):
    docs = spark.range(20_000).selectExpr("id % 40 AS doc_id", "concat('text ', id % 80) AS text")
    labels = spark.range(500).selectExpr("id % 50 AS doc_id", "CAST(id % 100 < 50 AS INT) AS toxic")
    def sample():
        return sorted(map(tuple, training_texts(docs.repartition(7), labels, "toxic", id_fold(5) == 0, 10).collect()))
    got = sample()
    assert len(got) == len({i for i, *_ in got}) <= 10 and got == sample()
    # Text i comes before text i + 40 in byte order only if it does as a string.
    assert all(text == min(f"text {i}", f"text {i + 40}") and label == 1 for i, text, label in got)


def test_passages_stand_where_their_words_do():
    # A capital I with dot is two characters in lower case.
    text = "İİİ İyi good BAD bad good bad"
    _, found = ToxicityModel({"bad": 5.0, "good": -9.0}).rate_text(text)
    assert [text[p["start"]:p["end"]] for p in found] == ["BAD bad", "bad"]


def test_toxicity_of_held_out_texts(spark):
    def bad(words, rng):
        at = rng.randrange(len(words) - 5)
        return words[:at] + rng.choices(["vileword", "nastyword", "foulword"], k=5) + words[at:]

    docs, labels, marked = made_up(spark, bad)
    got = find_toxic(docs, labels).collect()
    check(got, {i: t for i, (_, t) in marked.items()}, 605)
    text = {r.doc_id: r.text for r in docs.collect()}
    found = [text[r.doc_id][p.start:p.end] for r in got if marked.get(r.doc_id, (0, 0))[1] for p in r.passages]
    assert sum("vileword" in x or "nastyword" in x or "foulword" in x for x in found) > 0.8 * len(found) > 0
    assert {r.predicted for r in find_toxic(docs, labels.where("false")).collect()} == {0}
    assert find_toxic(docs.where("false"), labels).collect() == []


@pytest.mark.parametrize("job,label,least", [(rank_quality, "quality", 0.95), (find_toxic, "toxic", 0.95)])
def test_accuracy_on_the_sample_tables(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    got = job(docs, labels).where("held_out").join(labels, "doc_id")
    assert got.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least
