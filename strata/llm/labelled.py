"""Labelled documents for training, and what small models share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import whole_text


def id_fold(folds: int) -> Column:
    """The fold of a row: the CRC-32 of its doc_id's digits, modulo ``folds``; null counts as no digits."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled documents that are not held out.

    The sample is the ids whose hashes come first, so it does not change between
    runs. An id counts once, however often either table repeats it: with its
    largest label, and the first of its texts in byte order. The sample's
    size is fixed, whatever that of the tables, and it is what is sent to the
    executors to pick out the texts.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
              .groupBy(F.col("doc_id").alias("sample_id")).agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("sample_id"), "sample_id").limit(most))
    return (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("sample_id"))
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss plus a penalty on their squares, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(len(w)),
                               x.T @ (p - y) / len(x) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
