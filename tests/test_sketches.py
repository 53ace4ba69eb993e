"""Approximate queries against exact, brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from strata.plans import analytics
from strata.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse.from_extracts(spark, data_dir("sf0.01"))


def test_monthly_customers_within_five_percent(warehouse):
    star = warehouse.star
    exact = {(r.y, r.m): r.n for r in analytics.dated(star.fact).groupBy(
        F.year("order_date").alias("y"), F.month("order_date").alias("m")).agg(
        F.countDistinct("customer_key").alias("n")).collect()}
    got = {(r.date_year, r.date_month): r.estimated_customers
           for r in analytics.approx_monthly_customers(star).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= math.ceil(0.05 * n)


def test_order_value_quantiles_within_rank_error(warehouse):
    star = warehouse.star
    values = {}
    orders = analytics.dated(star.fact).where(F.col("sales_amount").isNotNull()).groupBy(
        F.year("order_date").alias("y"), "order_number").agg(F.sum("sales_amount").alias("v"))
    for r in orders.collect():
        values.setdefault(r.y, []).append(r.v)
    for r in analytics.approx_order_value_quantiles(star).collect():
        vs = values[r.date_year]
        assert r.order_count == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)
            assert sum(x < v for x in vs) <= (q + 0.01) * len(vs)


def test_top_products_exact_heavy_hitters(warehouse):
    sales = warehouse.silver["crm_sales_details"]
    total = sales.count()
    counts = {r.sls_prd_key: r["count"] for r in sales.groupBy("sls_prd_key").count().collect()}
    got = {r.sls_prd_key: r.estimated_lines for r in analytics.approx_top_products(sales).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * total
        assert abs(est - counts[k]) <= 0.001 * total
