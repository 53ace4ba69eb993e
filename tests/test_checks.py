"""Data-quality checks fire on dirty rows and stay quiet on clean ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from strata.operators import quality
from strata.plans import checks
from strata.plans.silver import build_silver
from strata.plans.warehouse import Warehouse
from strata.sources.schemas import SOURCES

D = dt.date


def bronze_from(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema)
            for name, schema in SOURCES.items()}


CLEAN = dict(
    crm_cust_info=[(1, "CU1", "Ann", "Lee", "M", "F", D(2020, 1, 1))],
    crm_prd_info=[(1, "AB-CD-X-1", "thing", 10, "R", D(2020, 1, 1), None)],
    crm_sales_details=[("SO1", "X-1", 1, 20210101, 20210105, 20210110, 20, 2, 10)],
    erp_cust_az12=[("CU1", D(1980, 1, 1), "Female")],
    erp_loc_a101=[("CU-1", "FR")],
    erp_px_cat_g1v2=[("AB_CD", "Cat", "Sub", "Yes")],
)


def test_clean_rows_pass_every_silver_and_gold_check(spark):
    bronze = bronze_from(spark, **CLEAN)
    silver = build_silver(bronze)
    suite = checks.dq_suite_silver(bronze, silver).collect()
    assert len(suite) == 30
    assert [r.check for r in suite if not r.passed] == []
    star = Warehouse(bronze).star
    gold = checks.dq_suite_gold(silver, star).collect()
    assert len(gold) == 5 and all(r.passed for r in gold)
    assert checks.dq_orphan_rows(star).count() == 0
    assert checks.dq_missing_references(silver).count() == 0


def test_dirty_rows_fire(spark):
    dirty = dict(CLEAN)
    dirty["crm_cust_info"] = CLEAN["crm_cust_info"] + [
        (1, "CU1", " Ann", "", "x", "Male", None), (None, "CU9", "a", "b", "M", "M", None)]
    dirty["crm_prd_info"] = CLEAN["crm_prd_info"] + [
        (1, "ZZ-YY-X-2", "dup", -1, "Q", D(2021, 1, 1), D(2020, 1, 1))]
    dirty["crm_sales_details"] = CLEAN["crm_sales_details"] + [
        ("SO2", "NOPE", -1, 12345, 20210101, 20210101, None, 1, 0)]
    dirty["erp_cust_az12"] = CLEAN["erp_cust_az12"] + [("NASCU1", D(2030, 1, 1), "x")]
    dirty["erp_loc_a101"] = CLEAN["erp_loc_a101"] + [("CU-1", "Spain")]
    bronze = bronze_from(spark, **dirty)
    assert checks.dq_null_keys(bronze).count() == 1
    dups = {(r.table, r.key_value): r.duplicate_records_count
            for r in checks.dq_duplicate_keys(bronze).collect()}
    assert dups == {("crm_cust_info", 1): 2, ("crm_cust_info", None): 1, ("crm_prd_info", 1): 2}
    assert [tuple(r) for r in checks.dq_superseded_rows(bronze).collect()] == [(1, D(2020, 1, 1))]
    padded = {(r.column_name, r.value) for r in checks.dq_whitespace(bronze).collect()}
    assert padded == {("cst_firstname", " Ann"), ("cst_lastname", "")}
    assert checks.dq_numeric_range(bronze).count() == 1
    validity = {(r.column_name, r.raw_value) for r in checks.dq_date_validity(bronze).collect()}
    assert validity == {("sls_order_dt", 12345)}
    assert [r.problem for r in checks.dq_birthdate_range(bronze).collect()] == ["future"]
    coverage = {(r.column_name, r.raw_value): (r.label, r.defaulted)
                for r in checks.dq_mapping_coverage(bronze).collect()}
    assert coverage[("cst_gndr", "Male")] == ("Not Defined", True)
    assert coverage[("gen", "Female")] == ("Female", False)
    silver = build_silver(bronze)
    refs = {(r.reference, r.missing_key): r.line_count
            for r in checks.dq_missing_references(silver).collect()}
    assert refs == {("product", "NOPE"): 1, ("customer", "-1"): 1}
    order = {(r.source, r.record_id) for r in checks.dq_date_order(bronze, silver).collect()}
    assert order == {("products", "1")}
    fanout = {(r.dimension, r.business_key): r.row_count
              for r in checks.dq_join_fanout(silver).collect()}
    assert fanout == {("customers", "1"): 4}  # two demographics rows x two locations
    suite = {r.check: r for r in checks.dq_suite_silver(bronze, silver).collect()
             if not r.passed}
    assert {"duplicate_or_null_ids", "missing_products", "missing_customers",
            "measures_inconsistent"} <= set(suite), sorted(suite)
    bronze_suite = {r.check for r in checks.dq_suite_bronze(bronze).collect() if not r.passed}
    assert {"duplicate_or_null_ids", "padded_text", "invalid_int_dates", "birthdate_out_of_range"} <= bronze_suite
    reconcile = checks.dq_reconcile_counts(bronze, silver).collect()
    assert all(r.passed for r in reconcile)
    star = Warehouse(bronze).star
    gold = {r.check: r for r in checks.dq_suite_gold(silver, star).collect()}
    assert gold["customer_fanout"].violations == 1 and not gold["customer_fanout"].passed
    assert gold["orphan_sales"].violations >= 1


def test_hot_keys_are_counted_without_their_product_or_one_window(spark):
    many = 100_000
    df = spark.range(many, numPartitions=7).selectExpr(
        "1L AS id", "IF(id % 4 = 0, NULL, date_add(DATE'2020-01-01', CAST(id % 4 AS INT))) AS day", "'k' AS code")
    df = df.union(spark.sql("SELECT 2L, DATE'2021-01-01', 'once'")).union(spark.sql("SELECT NULL, DATE'2021-01-01', NULL"))
    older = quality.superseded_versions(df, "id", "day").groupBy("id", "day").count().collect()
    assert {(r.id, r.day): r["count"] for r in older} == {
        (1, None): many // 4 - 1, **{(1, D(2020, 1, 1 + i)): many // 4 for i in (1, 2, 3)}}
    assert quality.superseded_count(df, "id").first()[0] == many - 1
    found = quality.join_fanout(df, "id", [("code", df.select(F.col("code").alias("c")), "c")]).collect()
    assert [tuple(r) for r in found] == [(1, many * many)]


def test_suites_on_the_odd_tables(spark):
    w = Warehouse.from_extracts(spark, data_dir("odd"))
    assert checks.dq_suite_bronze(w.bronze).count() == 24
    silver_suite = checks.dq_suite_silver(w.bronze, w.silver).collect()
    assert len(silver_suite) == 30
    gold = {r.check: r for r in checks.dq_suite_gold(w.silver, w.star).collect()}
    assert set(gold) == {"customer_fanout", "product_fanout", "gender_conflicts",
                         "gender_domain", "orphan_sales"}
    assert gold["gender_conflicts"].passed
    assert gold["gender_domain"].violations == 0


def test_sales_lines_without_keys_are_counted_once_each(spark):
    def line(product, customer):
        return ("SO", product, customer, 20210101, 20210105, 20210110, 20, 2, 10)

    lines = [line("X-1", 1), line(None, 1), line("X-1", None), line(None, None), line("X-9", None), line("X-9", 9)]
    bronze = bronze_from(spark, **{**CLEAN, "crm_sales_details": lines})
    suite = {r.check: r.violations for r in checks.dq_suite_silver(bronze, build_silver(bronze)).collect() if not r.passed}
    assert suite == {"lines_with_missing_keys": 5, "missing_products": 1, "missing_customers": 1}
