"""CSV files read in byte ranges against Python's own csv module."""

from __future__ import annotations

import csv
import random

import pytest

from strata.sources.csv import ingest_csv
from strata.sources.schemas import CRM_CUST_INFO, ERP_LOC_A101

COLUMNS = len(CRM_CUST_INFO.fields)


def made_up_rows(seed: int, n: int) -> list[list]:
    # Made-up customers whose names hold line breaks, quotes and commas.
    rng = random.Random(seed)
    parts = ["a", "é", '"', "\n", "\n\n", ",", " ", '""', "\n\"", "漢"]
    return [[i, f"CU{i}", *("".join(rng.choices(parts, k=rng.choice([1, 1, 3, 9]))) for _ in range(4)), "2020-01-02"]
            for i in range(n)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("range_bytes", [301, 1000, 1 << 27])
def test_ranges_of_any_size_give_the_same_rows(spark, tmp_path, range_bytes, end):
    want = []
    for name in ("one", "two"):
        rows = made_up_rows(len(want) + range_bytes, 150)
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator=end, quoting=csv.QUOTE_ALL)
            writer.writerows([[f"column\n{i}" for i in range(COLUMNS)], *rows])
        want += [tuple(map(str, r)) for r in rows]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        if range_bytes == 301:
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = ingest_csv(spark, str(tmp_path), CRM_CUST_INFO).collect()
        assert sorted(tuple(map(str, r)) for r in got) == sorted(want)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_lines_are_not_shuffled_to_learn_where_records_begin(spark, tmp_path):
    # Made-up customers.
    (tmp_path / "a.csv").write_text("any,header\n" + "".join(f'CU-{i},"US"\n' for i in range(1000)))
    rows = ingest_csv(spark, str(tmp_path), ERP_LOC_A101)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows.distinct().count() == 1000
