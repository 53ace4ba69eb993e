"""Exact deduplication: a tree merge of digest runs, in DataFrame operations only.

Every partition of the input is a run of digests. In each round ``fan_in``
runs with neighbouring numbers exchange their digests and are merged into one
run that holds each digest once, with the identifier to keep and the number of
rows behind it. After ``ceil(log(runs) / log(fan_in))`` rounds one run is left.
A text with many copies shrinks to one row per run before it is first sent and
to one row per merged run later, so no task ever gathers all of its copies.
Merged runs are spread over the cluster by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import ascii_lower, whole_text
from strata.session import stored

#: Two texts are the same only if digest, length and a second hash all agree.
IDENTITY = ["digest", "n_bytes", "second_hash"]

#: The groups in one SQL statement, for comparison on tables of moderate size.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
    AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int, keep_largest: bool) -> DataFrame:
    """One row per text from rows of (run, identity, keep_id, group_size)."""
    kept = F.max("keep_id") if keep_largest else F.min("keep_id")
    while True:
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .groupBy("run", *IDENTITY)
                .agg(kept.alias("keep_id"), F.sum("group_size").alias("group_size")))
        n_runs = -(-n_runs // fan_in)
        if n_runs <= 1:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, *, fan_in: int = 2,
                     keep_largest: bool = True) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest doc_id
    of the group, or the smallest with ``keep_largest=False``), ``group_size``,
    ``kept`` and ``text_sha256``.

    A null text counts as empty, and all empty texts form a group. A null
    doc_id is kept only when its whole group has no other. Rows that repeat a
    doc_id and its text count in ``group_size`` and share one decision. An
    empty table gives an empty result.
    """
    text = ascii_lower(whole_text())
    keyed = stored(
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("second_hash"),
                F.spark_partition_id().alias("run")),
        "text-digests")
    n_runs = (keyed.agg(F.max("run")).first()[0] or 0) + 1
    texts = merge_runs(
        keyed.select("run", *IDENTITY, F.col("doc_id").alias("keep_id"),
                     F.lit(1).cast("long").alias("group_size")),
        n_runs, fan_in, keep_largest)
    # Written, so that both sides of the join are dealt out by it and Spark can
    # split the rows of a text with very many copies over several tasks.
    groups = stored(texts.where("group_size > 1"), "copied-texts")
    found = keyed.join(groups, IDENTITY, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
