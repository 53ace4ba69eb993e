"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that go
on, with the columns of ``docs``; the last returns their tokens. ``run`` applies
all stages to the table ``documents`` and stores what each one returns, so a
stage reads its predecessor's table.

Each row is a document of its own, also where its doc_id is null or repeated.
Null texts count as empty, and an empty table gives an empty result. Columns beside ``doc_id``,
``text`` and ``source`` pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encode_texts
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.jobs import rank_file, table
from strata.llm.labelled import id_fold
from strata.llm.mixing import mixed
from strata.llm.simhash import near_duplicates
from strata.llm.texts import numbered
from strata.llm.toxicity import learn_toxicity, rate_toxicity
from strata.session import stored


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` but for those whose number is in a doc_id of ``dropped``."""
    dropped = stored(dropped.select("doc_id.row"), "dropped-documents")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = learn_toxicity(docs, table(spark, source_dir, "labels"), id_fold(5) == 0)
    return docs.where(rate_toxicity(F.col("text"), model)["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text: that with the largest doc_id."""
    rows = numbered(docs)
    # Ids that no two rows share, in the order of doc_id. Null comes first, so it is kept only if all are null.
    ids = F.struct("doc.doc_id", "row")
    copies = exact_duplicates(rows.select(ids.alias("doc_id"), "doc.text"))
    return without(rows, copies.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    rows = numbered(docs)
    # As above, but null comes last.
    ids = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    copies = near_duplicates(rows.select(ids.alias("doc_id"), "doc.text"))
    return without(rows, copies.where("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix uses it."""
    return mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and their byte ``offsets``."""
    return encode_texts(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
