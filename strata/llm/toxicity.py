"""Toxic passages as maximum-scoring segments of a text.

A token's score is the log-odds of its use in toxic and in other texts, under a
Dirichlet prior made of its overall use and less half a standard error. All
maximal segments of high total score are found in one pass. How high a segment
must be to mean anything follows from extreme-value theory (Karlin and
Altschul): among n tokens of harmless text, about K n exp(-lambda s) segments
reach a score of s by chance. What a text's segments have beyond that is added up
and turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from strata.llm.labelled import fit_logistic, id_fold, training_texts
from strata.session import stored

_TOKENS = re.compile(r"[^\W\d_]+")
#: Rare words are scored by their first letters.
STEM = 5
#: Taken off every token, so that a passage does not run on through harmless words.
DRIFT = 0.5
EDGES = np.arange(-12, 12.1, 0.1)
EULER = 0.5772156649


def words_of(text: str) -> list[str]:
    """The words of a text in lower case, one for each match of ``_TOKENS``."""
    return [w.lower() for w in _TOKENS.findall(text)]


def segments(scores: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, start, end), in linear time (Ruzzo and Tompa, 1999)."""
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, last one that starts lower
    total = 0.0
    for at, score in enumerate(scores):
        if score <= 0:
            total += score
            continue
        low, start = total, at
        total += score
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= total:
                found.append((low, total, start, at + 1, k))
                break
            low, start = found[k][0], found[k][2]
            below = found[k][4]
            del found[k:]
            k = below
    return [(high - low, start, end) for low, high, start, end, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the extreme-value constants, and the line from surplus to log-odds."""

    scores: dict[str, float]
    rate: float = 1.0
    size: float = 1.0
    slope: float = 0.0
    start: float = -3.0

    def token_scores(self, text: str) -> list[float]:
        get = self.scores.get
        return [(s if (s := get(w)) is not None else get(w[:STEM] + "~", 0.0)) - DRIFT
                for w in words_of(text)]

    def chance_level(self, n: int) -> float:
        """The score that one segment reaches by chance among ``n`` tokens."""
        return max(math.log(self.size * max(n, 1)), 0.0) / self.rate

    def surplus(self, found: list[float], n: int) -> float:
        level = self.chance_level(n)
        return math.log1p(self.rate * sum(s - level for s in found if s > level))

    def rate_text(self, text: str) -> tuple[float, list[dict]]:
        """The probability that a text is toxic, and its significant passages."""
        scores = self.token_scores(text)
        found, level = segments(scores), self.chance_level(len(scores))
        p = 1 / (1 + math.exp(-min(max(self.start + self.slope * self.surplus([s for s, *_ in found], len(scores)), -30), 30)))
        high = [x for x in found if x[0] > level]
        if not high:
            return p, []
        places = [m.span() for m in _TOKENS.finditer(text)]
        return p, [{"start": places[a][0], "end": places[b - 1][1], "score": s} for s, a, b in high]


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each word and word beginning occurs in toxic and in other texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = words_of(text or "")
                counts[label == 1].update(words)
                counts[label == 1].update(w[:STEM] + "~" for w in words)
            for toxic, found in enumerate(counts):
                n = pa.array(found.values(), pa.int64())
                none = pa.array(np.zeros(len(found), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), *((none, n) if toxic else (n, none))],
                                                 names=["token", "other", "toxic"])

    return (texts.select("text", "label").mapInArrow(run, "token string, other bigint, toxic bigint")
            .groupBy("token").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))


def token_log_odds(counts: DataFrame, prior: float = 5000.0, least: int = 4) -> dict[str, float]:
    """Scores of all tokens that occur ``least`` times. The sample of texts bounds their number."""
    totals = counts.where(~F.col("token").endswith("~")).agg(F.sum("toxic"), F.sum("other")).first()
    n_toxic, n_other = (x or 0 for x in totals)
    expected = F.lit(prior) * (F.col("toxic") + F.col("other")) / max(n_toxic + n_other, 1)
    odds = (F.log((F.col("toxic") + expected) / (n_toxic + prior)) - F.log((F.col("other") + expected) / (n_other + prior)))
    error = F.sqrt(1 / (F.col("toxic") + expected) + 1 / (F.col("other") + expected))
    scored = (counts.where(F.col("toxic") + F.col("other") >= least)
              .select("token", (F.signum(odds) * F.greatest(F.abs(odds) - error / 2, F.lit(0.0))).alias("score")).toPandas())
    return dict(zip(scored["token"], scored["score"]))


def chance_rate(histogram: np.ndarray) -> float:
    """The positive root of sum p(s) exp(lambda s) = 1 over the scores of harmless tokens."""
    middles = EDGES[:-1] + 0.05
    p = histogram / max(histogram.sum(), 1)
    low, high = 1e-3, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (low, rate) if (p * np.exp(rate * middles)).sum() > 1 else (rate, high)
    return rate


def learn_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, *, most: int = 20_000) -> ToxicityModel:
    """Learn from ``labels.toxic``, on at most ``most`` labelled texts that are not held out.

    Three quarters of them teach the token scores, the rest the constants.
    Without toxic texts in both parts no text is called toxic.
    """
    texts = stored(training_texts(docs, labels, "toxic", held_out, most), "training-texts")
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4))
    model = ToxicityModel(token_log_odds(stored(count_tokens(texts.where(part < 3)), "token-counts")))

    @pandas_udf("struct<n:int,found:array<double>,histogram:array<int>>")
    def measured(text: pd.Series) -> pd.DataFrame:
        scores = [model.token_scores(t or "") for t in text]
        return pd.DataFrame({"n": [len(s) for s in scores], "found": [[x for x, *_ in segments(s)] for s in scores],
                             "histogram": [np.histogram(s, EDGES)[0].astype(np.int32) for s in scores]})

    rest = (texts.where(part == 3).select("doc_id", "label", measured("text").alias("m"))
            .select("doc_id", "label", "m.*").toPandas().sort_values("doc_id"))
    toxic = (rest["label"] == 1).to_numpy()
    if not toxic.any() or toxic.all():
        return model
    harmless = rest[~toxic]
    rate = chance_rate(np.sum(harmless["histogram"].tolist(), axis=0))
    # The highest score among n tokens has mean (log(K n) + Euler's constant) / lambda.
    highest = np.array([max(f, default=0.0) for f in harmless["found"]])
    size = math.exp(float((rate * highest - np.log(np.maximum(harmless["n"], 1))).mean()) - EULER)
    model = replace(model, rate=rate, size=size)
    x = np.array([[1.0, model.surplus(f, n)] for f, n in zip(rest["found"], rest["n"])])
    start, slope = fit_logistic(x, toxic.astype(float))
    return replace(model, start=float(start), slope=float(slope))


def rate_toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) and ``passages`` (start, end and score of each) of a text; null counts as empty."""
    @pandas_udf("struct<score:double,passages:array<struct<start:int,end:int,score:double>>>")
    def rated(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.rate_text(t or "") for t in texts], columns=["score", "passages"])

    return rated(text)


def find_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``passages`` of every row of ``docs``.

    Rows of the held-out fold take no part in training. Repeated rows repeat in
    the result. Extra columns are ignored; an empty table gives an empty result.
    """
    held_out = id_fold(folds) == held_out_fold
    model = learn_toxicity(docs, labels, held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), rate_toxicity(F.col("text"), model).alias("r"))
            .select("doc_id", "held_out", "r.score", (F.col("r.score") >= 0.5).cast("int").alias("predicted"), "r.passages"))
