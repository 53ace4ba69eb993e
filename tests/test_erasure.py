"""Erased customers are gone from every layer, stay gone, and their sales still count."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from strata.plans import jobs
from strata.plans.warehouse import Warehouse
from strata.sources.schemas import GOLD, SILVER, SOURCES
from strata.sources.tables import read_table


def plain(key):
    return re.sub("^NAS", "", re.sub("[ -]", "", key or "").upper())


def expected(spark, folder):
    """Bronze without every customer id divisible by 50, in plain Python."""
    rows = {t: [r.asDict() for r in spark.read.schema(s).parquet(f"{folder}/{t}.parquet").collect()]
            for t, s in SOURCES.items()}
    asked = {r["cst_id"] for r in rows["crm_cust_info"] if r["cst_id"] is not None and r["cst_id"] % 50 == 0}
    keys = {plain(r["cst_key"]) for r in rows["crm_cust_info"] if r["cst_id"] in asked} - {""}
    rows["crm_cust_info"] = [r for r in rows["crm_cust_info"] if r["cst_id"] not in asked and plain(r["cst_key"]) not in keys]
    for t in ("erp_cust_az12", "erp_loc_a101"):
        rows[t] = [r for r in rows[t] if plain(r["cid"]) not in keys]
    for r in rows[jobs.SALES]:
        r["sls_cust_id"] = None if r["sls_cust_id"] in asked else r["sls_cust_id"]
    return {t: Counter(tuple(r.values()) for r in found) for t, found in rows.items()}


def stored(spark, root, layer, schemas):
    return {t: Counter(map(tuple, read_table(spark, root, layer, t, s).collect())) for t, s in schemas.items()}


def test_erasure_reaches_every_layer_and_lasts(spark, scratch):
    source = data_dir("odd")
    jobs.refresh_warehouse(spark, source, scratch)
    first = Warehouse.from_extracts(spark, source)
    jobs.store_quarantine(spark, scratch, first.silver[jobs.SALES], first.star)
    requests = first.bronze["crm_cust_info"].where("cst_id % 50 = 0").select("cst_id")
    raw = {t: df.count() for t, df in first.bronze.items()}
    want = expected(spark, source)

    got = {r.table: r for r in jobs.erase_customers(spark, scratch, requests).collect()}
    bronze = stored(spark, scratch, "bronze", SOURCES)
    assert bronze == want
    for table in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"):
        left = want[table].total()
        assert (got[table].erased_rows, got[table].remaining_rows) == (raw[table] - left, left)
    lost = first.bronze[jobs.SALES].join(requests.distinct(), F.col("sls_cust_id") == F.col("cst_id"), "left_semi").count()
    assert len(got) == 4 and (got[jobs.SALES].erased_rows, got[jobs.SALES].remaining_rows) == (lost, raw[jobs.SALES])

    # Silver, gold and the quarantined lines are what a warehouse of the remaining rows holds.
    w = Warehouse({t: read_table(spark, scratch, "bronze", t, s) for t, s in SOURCES.items()})
    assert stored(spark, scratch, "silver", SILVER) == {t: Counter(map(tuple, df.collect())) for t, df in w.silver.items()}
    gold = stored(spark, scratch, "gold", {"dim_customers": GOLD["dim_customers"]})["dim_customers"]
    assert gold == Counter(map(tuple, w.star.dim_customers.collect()))
    erased = {r.cst_id for r in requests.collect()}
    numbers = {plain(r.cst_key) for r in first.bronze["crm_cust_info"].join(requests, "cst_id", "left_semi").collect()} - {""}
    assert erased and numbers
    assert not numbers & {plain(r.customer_number) for r in spark.table("report_customers").collect()}
    aside = read_table(spark, scratch, "quarantine", "sales_quarantine")
    assert not erased & {r.sls_cust_id for r in aside.select("sls_cust_id").collect()}

    # The same extracts again, and a delivery, do not bring anyone back; erasing again changes nothing.
    jobs.load_bronze(spark, source, scratch)
    assert stored(spark, scratch, "bronze", SOURCES) == want
    jobs.deliver_sales(first.bronze[jobs.SALES], scratch, "again")
    assert not erased & {r.sls_cust_id for r in read_table(spark, scratch, "bronze", jobs.SALES).collect()}
    jobs.load_bronze(spark, source, scratch)
    again = jobs.erase_customers(spark, scratch, requests).collect()
    assert {r.erased_rows for r in again} == {0} and stored(spark, scratch, "bronze", SOURCES) == want

    # What still holds erased customers is named for removal, and nothing that readers get is.
    old = jobs.replaced_runs(spark, scratch)
    used = {r[0] for r in read_table(spark, scratch, "bronze", "crm_cust_info").select(F.input_file_name()).distinct().collect()}
    assert old and not any(folder in file for folder in old for file in used)
