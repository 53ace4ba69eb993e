"""The forecast's promises, and revenue steps that add up."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from strata.plans.forecast import sales_forecast
from strata.plans.gold import build_star
from strata.plans.reconciliation import repeated_rows, revenue_reconciliation
from strata.plans.warehouse import Warehouse
from strata.sources.schemas import SILVER


def distance(a: Counter, b: Counter) -> float:
    return sum(abs(a[k] - b[k]) for k in a.keys() | b.keys())


@pytest.mark.parametrize("year", [2022, 2023, 2024])
def test_forecast_is_closer_than_repeating_the_year_before(spark, year):
    star = Warehouse.from_extracts(spark, data_dir("sf0.01")).star
    forecast, actual, before = ({"month": Counter(), "category": Counter()} for _ in range(3))
    for r in sales_forecast(star, year).where(F.col("forecast_year") == year).collect():
        for by, key in (("month", r.forecast_month), ("category", r.category)):
            forecast[by][key] += r.forecast_sales
            actual[by][key] += r.actual_sales
    for r in sales_forecast(star, year - 1).where(F.col("forecast_year") == year - 1).collect():
        before["month"][r.forecast_month] += r.actual_sales
        before["category"][r.category] += r.actual_sales
    assert distance(forecast["month"], actual["month"]) <= 0.9 * distance(before["month"], actual["month"])
    assert distance(forecast["category"], actual["category"]) <= distance(before["category"], actual["category"])


def test_sales_of_the_trial_year_do_not_change_its_forecast(spark):
    star = Warehouse.from_extracts(spark, data_dir("sf0.001")).star
    in_2024 = F.year("order_date") == 2024
    changed = replace(star, fact=star.fact.withColumn(
        "sales_amount", F.when(in_2024, F.col("sales_amount") * 3).otherwise(F.col("sales_amount"))))

    def trial(s):
        rows = sales_forecast(s).where("forecast_year = 2024").collect()
        return {(r.category, r.forecast_month): r.forecast_sales for r in rows}, sum(r.actual_sales for r in rows)

    (was, sold), (now, tripled) = trial(star), trial(changed)
    assert was == pytest.approx(now) and tripled == 3 * sold > 0


def test_lines_without_customer_keys_are_those_of_the_fact(spark):
    # Made-up rows: customer 1 has two birthdates, so the dimension holds it twice and repeats its lines.
    rows = {"crm_cust_info": [{"cst_id": i, "cst_key": f"C{i}"} for i in (1, 2)], "erp_cust_az12": [{"cid": "C1"}, {"cid": "C1"}],
            "crm_prd_info": [{"prd_key": "P", "prd_id": 1}],
            "crm_sales_details": [{"sls_cust_id": c, "sls_prd_key": p, "sls_sales": n}
                                  for n, (c, p) in enumerate([(1, "P"), (2, "P"), (3, "P"), (None, "P"), (1, None), (1, "P")])]}
    star = build_star({t: spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows.get(t, [])], schema)
                       for t, schema in SILVER.items()})
    lines, customers = star.without_customer_keys().fact, set(star.dim_customers.inputFiles())
    assert customers & set(star.fact.inputFiles()) and not customers & set(lines.inputFiles())
    found = Counter(map(tuple, lines.collect()))
    assert found == Counter(map(tuple, star.fact.drop("customer_key").collect())) and found.total() == 9


def test_revenue_steps_of_a_table_without_lines(spark):
    w = Warehouse.from_extracts(spark, data_dir("sf0.001"))
    none = revenue_reconciliation(w.bronze["crm_sales_details"].limit(0), w.star.fact.limit(0)).collect()
    assert len(none) == 9 and {tuple(r)[1:] for r in none} == {(0, 0)}


def test_repeated_rows_are_told_from_others_with_the_same_hash(spark):
    # Made-up rows; a NULL leaves a hash as it is, so the first two kinds share theirs.
    rows = [(1, None)] * 3 + [(None, 1)] + [(None, None)] * 2 + [(2, 1)]
    got = repeated_rows(spark.createDataFrame(rows, "a int, b int")).collect()
    assert {tuple(r) for r in got} == {(1, None, 3), (None, None, 2)} and len(got) == 2
