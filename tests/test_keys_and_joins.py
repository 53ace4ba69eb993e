"""Surrogate keys and the lookup join."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.keys import assign_surrogate_keys


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60),
       parts=st.integers(1, 7))
def test_keys_are_dense_and_follow_the_order(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    keyed = assign_surrogate_keys(df, [F.col("v").asc_nulls_last(), F.col("i")], "k", parts)
    rows = keyed.frame.collect()
    assert keyed.rows == len(values)
    assert sorted(r.k for r in rows) == list(range(1, len(values) + 1))
    in_key_order = [(r.v, r.i) for r in sorted(rows, key=lambda r: r.k)]
    expected = sorted(((v, i) for i, v in enumerate(values)),
                      key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))
    assert in_key_order == expected


def test_lookup_join_is_the_same_with_and_without_broadcast(spark):
    # A hot key holding most lines, a NULL key, unknown keys, and a lookup key
    # held twice (fan-out).
    left = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(None, i) for i in range(40)]
        + [(f"k{i % 7}", i) for i in range(70)] + [("unknown", 1)], "key string, n int")
    right = spark.createDataFrame(
        [("hot", 1)] + [(f"k{i}", 10 + i) for i in range(7)] + [("k3", 99)], "rkey string, val int")
    joined = lookup_join(left, right, "key", "rkey", ["val"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plain = sorted(map(tuple, joined.collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffled = sorted(map(tuple, lookup_join(left, right, "key", "rkey", ["val"]).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plain == shuffled
    assert len(plain) == 300 + 40 + 70 + 10 + 1
    assert sum(r[2] is None for r in plain) == 41
