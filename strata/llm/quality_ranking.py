"""Quality scores learned from preference pairs (Bradley-Terry).

Each pair is a text marked good and one marked bad. The chance that the good one
wins is the logistic function of the difference of their scores, and a score is
linear in a text's features, so the weights come from a logistic regression on
feature differences. All pairs of labelled texts count: how likely a text wins
depends only on the scores of the others, so sums over narrow ranges of scores
stand for the pairs. The threshold is the quantile of the scores that tells the
two kinds apart with the fewest errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from strata.llm.labelled import id_fold
from strata.llm.texts import LOWER, UPPER
from strata.session import stored

#: A text scores this at the threshold.
KEEP_FROM = 0.7
#: Ranges of scores that pairs are counted by.
RANGES = 1000
_UPPER, _LOWER, _DIGITS = UPPER.encode(), LOWER.encode(), b"0123456789"
_SPACE, _MARKS = b" \t\n\r\x0b\x0c", b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def features(text: str) -> list[float]:
    """What a score is made of: the kinds of characters, words and lines in the whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n, m = max(len(data), 1), max(len(words), 1)

    def share(characters: bytes, of: int) -> float:
        return (len(data) - len(data.translate(None, characters))) / of

    return [share(_UPPER, n), share(_LOWER, n), share(_DIGITS, n), share(_SPACE, n), min(share(_MARKS, m), 1.0),
            min(data.count(b"!") / m, 1.0), len(set(words)) / m, math.log(m), min(len(data) / m, 30.0),
            sum(len(w) == 1 for w in words) / m, sum(w[0] in _UPPER for w in words) / m,
            sum(w[-1] in b".?!" for w in words) / m, data.count(b"\n") / m,
            sum(a == b for a, b in zip(words, words[1:])) / m]


@dataclass(frozen=True)
class Ranking:
    """Scores are ``weights`` times the scaled features; ``threshold`` and ``spread`` map them to 0..1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -5, 5)

    def strength(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1, and ``KEEP_FROM`` at the threshold."""
        at = (self.strength(x) - self.threshold) / self.spread + math.log(KEEP_FROM / (1 - KEEP_FROM))
        return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def _sums_by_range(examples: DataFrame, ranking: Ranking) -> np.ndarray:
    """For each label and range of scores: the number of texts, and the sums of their features and of their products."""
    width = len(ranking.weights)
    rows, columns = np.triu_indices(width)
    reach = 5 * np.abs(ranking.weights).sum() + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, RANGES, 1 + width + len(rows)))
        for batch in batches:
            z = ranking.scaled(batch.column("x").flatten().to_numpy().reshape(-1, width))
            place = np.clip((z @ ranking.weights / reach + 1) / 2 * RANGES, 0, RANGES - 1).astype(int)
            np.add.at(sums, (batch.column("label").to_numpy(), place),
                      np.hstack([np.ones((len(z), 1)), z, z[:, rows] * z[:, columns]]))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], names=["sums"])

    # The sums of a task have a fixed size, and are added up by other tasks before the last few reach the driver.
    return (examples.select("label", "x").mapInArrow(run, "sums binary").rdd
            .map(lambda r: np.frombuffer(r.sums)).treeReduce(np.add).reshape(2, RANGES, -1))


def _newton_step(sums: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The step of Newton's method on the mean logistic loss of all pairs plus a penalty on the weights' squares."""
    width = len(weights)
    (m, y, yy), (n, z, zz) = ((s[:, 0], s[:, 1:1 + width], s[:, 1 + width:]) for s in (x[x[:, 0] > 0] for x in sums))
    difference = (z @ weights / n)[:, None] - (y @ weights / m)[None, :]
    # The chance that the bad text of a pair wins, and its slope.
    upset = 1 / (1 + np.exp(np.clip(difference, -30, 30)))
    slope = upset * (1 - upset)
    pairs = n.sum() * m.sum()
    gradient = (y.T @ (upset.T @ n) - z.T @ (upset @ m)) / pairs + penalty * weights
    squares = np.zeros((width, width))
    squares[np.triu_indices(width)] = zz.T @ (slope @ m) + yy.T @ (slope.T @ n)
    squares += np.triu(squares, 1).T
    mixed = z.T @ slope @ y
    return np.linalg.solve((squares - mixed - mixed.T) / pairs + penalty * np.eye(width), gradient)


def _with_threshold(examples: DataFrame, ranking: Ranking) -> Ranking:
    """Put the threshold between the two neighbouring scores that part the kinds with the fewest errors."""
    @pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(ranking.strength(np.array(x.tolist(), dtype=float).reshape(len(x), -1)))

    scores = stored(examples.select("label", strength("x").alias("s")), "quality-scores")
    cuts, spread = scores.agg(F.percentile_approx("s", [i / 1000 for i in range(1001)], 10_000), F.stddev_pop("s")).first()
    cuts = np.unique(cuts)

    @pandas_udf("int")
    def part(s: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, s, side="right"))

    # Errors of either kind count the same; among equally good cuts the middle one is taken.
    parts = (scores.groupBy(part("s").alias("part")).agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"), F.min("s").alias("low"), F.max("s").alias("high"))
        .toPandas().sort_values("part"))
    good, bad = parts["good"].to_numpy(), parts["bad"].to_numpy()
    errors = (np.cumsum(good) - good) / good.sum() + np.cumsum(bad[::-1])[::-1] / bad.sum()
    between = (parts["low"].to_numpy() + np.concatenate([parts["low"].to_numpy()[:1], parts["high"].to_numpy()[:-1]])) / 2
    best = between[errors <= errors.min() + 1e-9]
    return replace(ranking, threshold=float(best.min() + best.max()) / 2, spread=float(spread) + 1e-6)


def fit_ranking(examples: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Learn from all pairs of a text labelled 1 and one labelled 0, given their features ``x`` and ``label``.

    Without texts of both kinds there is nothing to prefer: all scores are then
    the threshold's, and everything is kept.
    """
    width = len(features(""))
    empty = Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0)
    feature = [F.col("x")[i] for i in range(width)]
    kinds, *moments = examples.agg(F.count_distinct("label"), *map(F.avg, feature), *map(F.stddev_pop, feature)).first()
    if kinds < 2:
        return empty
    ranking = replace(empty, mean=np.array(moments[:width]), scale=np.array(moments[width:]) + 1e-6)
    for _ in range(25):
        step = _newton_step(_sums_by_range(examples, ranking), ranking.weights, penalty)
        ranking = replace(ranking, weights=ranking.weights - step)
        if np.abs(step).max() < 1e-3:
            break
    return _with_threshold(examples, ranking)


def measure(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out`` and the features ``x`` of each text, stored; a null text counts as empty."""
    @pandas_udf("array<double>")
    def measured(text: pd.Series) -> pd.Series:
        return text.fillna("").map(features)

    return stored(docs.select("doc_id", held_out.alias("held_out"), measured("text").alias("x")), "text-features")


def learn_quality(measured: DataFrame, labels: DataFrame, held_out: Column) -> Ranking:
    """Learn a ranking from ``labels.quality``, on all labelled texts that are not held out.

    An id counts once, however often either table repeats it: with its largest
    label, and the smallest features of its texts.
    """
    wanted = (labels.where(F.col("quality").isin(0, 1) & ~held_out)
              .groupBy("doc_id").agg(F.max(F.col("quality").cast("int")).alias("label")))
    return fit_ranking(stored(measured.select("doc_id", "x").join(wanted, "doc_id")
                              .groupBy("doc_id").agg(F.min("x").alias("x"), F.min("label").alias("label")), "quality-examples"))


def quality_score(x: Column, ranking: Ranking) -> Column:
    """The score of each text by its features, from 0 to 1."""
    @pandas_udf("double")
    def scored(x: pd.Series) -> pd.Series:
        return pd.Series(ranking.score(np.array(x.tolist(), dtype=float).reshape(len(x), -1)))

    return scored(x)


def rank_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Rows of the held-out fold take no part in training. Repeated rows repeat in
    the result. Extra columns are ignored; an empty table gives an empty result.
    """
    held_out = id_fold(folds) == held_out_fold
    measured = measure(docs, held_out)
    ranking = learn_quality(measured, labels, held_out)
    return (measured.select("doc_id", "held_out", quality_score(F.col("x"), ranking).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))
