"""Physical plans: no Python in the data path, no shuffle of the fact to join
small dimensions, and column pruning down to the Parquet scan."""

from __future__ import annotations

import os
from contextlib import contextmanager
from dataclasses import replace

import pytest

from conftest import data_dir
from strata.plans import analytics
from strata.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    return Warehouse.from_extracts(spark, data_dir("sf0.01")).star


def test_fact_joins_dimensions_without_shuffling_the_fact(star):
    plan = plan_text(star.fact)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("build", [analytics.revenue_by_category, analytics.key_metrics,
                                   
                                   analytics.country_category_yearly])
def test_no_python_evaluation(star, build):
    assert not any(node in plan_text(build(star)) for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(star):
    plan = plan_text(analytics.monthly_sales(star))
    scan = [line for line in plan.splitlines() if "crm_sales_details" in line and "Scan" in line]
    assert scan
    assert "sls_ord_num" not in scan[0] and "sls_due_dt" not in scan[0]


@pytest.mark.parametrize("build", [lambda star: star.fact.select("*"),
                                   analytics.country_category_yearly])
def test_sales_lines_are_scanned_once_without_broadcasts(spark, star, build):
    """The plan for dimensions too large to broadcast reads the lines once, and planning runs no job."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    tracker = spark.sparkContext.statusTracker()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        plan = plan_text(build(star))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len([x for x in plan.splitlines() if "Scan parquet" in x and "sls_prd_key" in x]) == 1
    assert "BroadcastHashJoin" not in plan
    assert not tracker.getJobIdsForGroup("planning")


@contextmanager
def broadcasts_up_to(spark, size):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_meet_large_customers_with_product_keys_instead_of_texts(spark, star):
    with broadcasts_up_to(spark, -1):
        joins = [x for x in plan_text(star.fact.select("*")).splitlines() if "SortMergeJoin" in x]
    assert len(joins) == 2 and "sls_cust_id" in joins[0] and "sls_prd_key" in joins[1]  # the last join comes first


def test_countries_and_categories_come_with_the_keys(spark, star):
    with broadcasts_up_to(spark, -1):
        plan = plan_text(analytics.country_category_yearly(star))
    assert plan.count("SortMergeJoin") == 2
    stored = replace(star, sales=None)  # joins them to the fact
    assert (sorted(map(repr, analytics.country_category_yearly(star).collect()))
            == sorted(map(repr, analytics.country_category_yearly(stored).collect())))
