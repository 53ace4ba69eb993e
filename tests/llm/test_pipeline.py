"""The corpus pipeline on the small sample tables and on odd rows made up here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.simhash import near_duplicates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_takes_effect(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name == "exact dedup":
            # A copy in capitals of every tenth document, so that there is something to drop.
            copies = docs.where("doc_id % 10 = 0").withColumns({"doc_id": F.col("doc_id") + 10**6, "text": F.upper("text")})
            docs = docs.union(copies)
        if name == "near dedup":
            nearly = docs.where("length(text) > 8000")
            docs = docs.union(nearly.withColumns({"doc_id": F.col("doc_id") + 10**7, "text": F.concat("text", F.lit(" more"))}))
        docs = stage(spark, docs, source).cache()
        assert docs.columns == columns
        seen[name] = docs
    counts = {name: d.count() for name, d in seen.items()}
    assert 1000 > counts["toxicity"] > 700
    longest = seen["exact dedup"].where("length(text) > 8000").count()
    assert seen["near dedup"].where("doc_id >= 10000000").count() < longest
    assert exact_duplicates(seen["exact dedup"]).where("group_size > 1").isEmpty()
    left = near_duplicates(seen["near dedup"])
    assert left.where("doc_id <> component_id").isEmpty()
    labels = spark.read.parquet(f"{source}/labels.parquet")
    clean = spark.read.parquet(f"{source}/documents.parquet").join(labels.where("toxic = 0"), "doc_id", "left_semi")
    assert clean.join(seen["toxicity"], "doc_id", "left_anti").count() < 0.05 * clean.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert tokens.count() == counts["source mixing"]
    assert tokens.where(F.size("ids") != F.size("offsets")).isEmpty()


def test_no_documents_and_odd_rows(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long, dropped_id int, ids string"
    rows = [(None, None, None, None, None, 1, "x"), (1, "", None, "a", 0, 1, "x"), (2, "a b c", "en", "a", 5, 1, "x"),
            (2, "a b c", "en", "a", 5, 1, "x"), (3, "long " * 50_000, None, None, None, None, None)]
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for kept in (rows, []):
        spark.createDataFrame(kept, schema).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        got = corpus_pipeline.run(spark, scratch).collect()
        assert {r.doc_id for r in got} == ({2, 3} if kept else set())


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
@pytest.mark.parametrize("as_table", [False, True])
def test_each_row_has_its_own_decision_whatever_its_id(spark, scratch, stage, as_table):
    x, y, z, u, v = (" ".join(f"{c}{i}" for i in range(40)) for c in "xyzuv")
    rows = [(9, x), (None, x), (5, x), (5, y), (None, z), (None, u), (None, u), (7, v), (7, v)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    if as_table:
        docs.write.parquet(f"{scratch}/documents")
        docs = spark.read.parquet(f"{scratch}/documents")
    got = stage(spark, docs, "").collect()
    kept = 9 if stage is corpus_pipeline.drop_exact_copies else 5
    assert sorted(map(tuple, got), key=repr) == sorted([(kept, x), (5, y), (None, z), (None, u), (7, v)], key=repr)
