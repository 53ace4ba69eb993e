"""Analyses on eight made-up sales lines, with every expected figure worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from strata.plans import analytics
from test_reports_and_analytics import D, line, make_star

FIRST = D(2020, 2, 10)
CUSTOMERS = [(k, 100 + k, f"CU{k}", first, last, gender, None, "Single", country, D(2020, 1, 1))
             for k, first, last, gender, country in [
                 (1, "Ann", "A", "Male", "France"), (2, "Bo", "B", "Female", "Germany"),
                 (3, "Ann", "A", "Female", None), (4, "No", "Orders", "Male", "France")]]
PRODUCTS = [(k, k, f"P-{k}", name, "C_1", category, "Sub", "Yes", cost, product_line, D(2020, 1, 1))
            for k, name, category, cost, product_line in [
                (1, "Bike", "Bikes", 100, "Road"), (2, "Cap", "Clothes", 5, None),
                (3, "Sock", "Clothes", 2, "Road"), (4, "Unsold", None, 7, None)]]
#: One order of two products, one line without a customer, and one without product and date.
LINES = [line("A", 1, 1, FIRST, 1000), line("A", 1, 2, FIRST, 10, 2), line("B", 2, 1, FIRST, 1000),
         line("C", 1, 1, D(2021, 2, 9), 900), line("D", 3, 3, D(2021, 3, 1), 30, 3),
         line("E", None, 2, D(2021, 3, 1), 20, 4), line("F", 2, None, None, 5), line("G", 1, 2, D(2023, 1, 5), 10, 2)]

IN_ORDER = {
    "customers_by_country": [("France", 2), (None, 1), ("Germany", 1)],
    "customers_by_gender": [("Female", 2), ("Male", 2)],
    "products_by_category": [("Clothes", 2), (None, 1), ("Bikes", 1)],
    "avg_cost_by_category": [("Bikes", 100), (None, 7), ("Clothes", Decimal("3.5"))],
    "revenue_by_category": [("Bikes", 2900), ("Clothes", 70), (None, 5)],
    "top_customers": [("Ann A", 1950), ("Bo B", 1005), (" ", 20)],
    "monthly_sales": [(2023, 1, 10, 1, 2), (2021, 2, 900, 1, 1), (2021, 3, 50, 1, 7), (2020, 2, 2010, 2, 4)],
    "daily_sales": [(FIRST, 2010, 2, 2, 4), (D(2021, 2, 9), 900, 1, 1, 1), (D(2021, 3, 1), 50, 2, 1, 7),
                    (D(2023, 1, 5), 10, 1, 1, 2)],
    "product_yearly_performance": [
        (2020, "Bike", 2000, None, 1450, 550, "Above Average", None),
        (2021, "Bike", 900, 2000, 1450, -550, "Below Average", Decimal("0.45")),
        (2020, "Cap", 10, None, 13, -3, "Below Average", None),
        (2021, "Cap", 20, 10, 13, 7, "Above Average", 2),
        (2023, "Cap", 10, 20, 13, -3, "Below Average", Decimal("0.5")),
        (2021, "Sock", 30, None, 30, 0, "Average", None)],
    "revenue_by_country": [("France", 1920, 3, 1), ("Germany", 1005, 2, 1), (None, 50, 2, 1)],
    "revenue_by_product_line": [("Road", "Bikes", 2900, 3, 3), (None, "Clothes", 40, 8, 3), ("Road", "Clothes", 30, 3, 1),
                                (None, None, 5, 1, 1)],
    "customer_lifetime_cohorts": [(2020, 0, 1), (2020, 2, 1), (2021, 0, 1)]}

IN_ANY_ORDER = {
    "revenue_by_customer": {("CU1", "Ann A", 1920), ("CU2", "Bo B", 1005), ("CU3", "Ann A", 30), (None, " ", 20)},
    "product_lines_by_country": {("France", "Bike", 2), ("France", "Cap", 2), ("Germany", "Bike", 1), ("Germany", None, 0),
                                 (None, "Sock", 1), (None, "Cap", 1)},
    "quarterly_sales": {(2020, 1, 2010, 2, None, None), (2021, 1, 950, 2, 2010, Decimal("-52.74")), (2023, 1, 10, 1, None, None)},
    "country_category_yearly": {
        ("France", "Bikes", 2020, 1000, 1, Decimal("49.75")), ("Germany", "Bikes", 2020, 1000, 1, Decimal("49.75")),
        ("France", "Clothes", 2020, 10, 1, Decimal("0.5")), ("France", "Bikes", 2021, 900, 1, Decimal("94.74")),
        (None, "Clothes", 2021, 50, 2, Decimal("5.26")), ("France", "Clothes", 2023, 10, 1, 100)}}


@pytest.fixture(scope="module")
def star(spark):
    return make_star(spark, LINES, CUSTOMERS, PRODUCTS)


@pytest.mark.parametrize("name", IN_ORDER)
def test_rows_in_order(star, name):
    assert [tuple(r) for r in getattr(analytics, name)(star).collect()] == IN_ORDER[name]


@pytest.mark.parametrize("name", IN_ANY_ORDER)
def test_rows(star, name):
    rows = [tuple(r) for r in getattr(analytics, name)(star).collect()]
    assert set(rows) == IN_ANY_ORDER[name] and len(rows) == len(IN_ANY_ORDER[name])


def test_customer_revenue_share(star):
    got = sorted(tuple(r)[:5] + (round(r.cumulative_share, 2),) for r in analytics.customer_revenue_share(star).collect())
    assert got == [(1, "CU1", 1920, 1, 1920, 64.97), (2, "CU2", 1005, 2, 2925, 98.98), (3, "CU3", 30, 3, 2955, 100.0)]


def test_margins_use_the_version_valid_on_the_order_date(spark):
    products = spark.createDataFrame(
        [(1, "P", D(2020, 1, 1), 10), (2, "P", D(2021, 1, 1), 20), (3, "Q", D(2021, 6, 1), 3)],
        "prd_id long, prd_key string, prd_start_dt date, prd_cost int")
    sales = spark.createDataFrame(
        [("P", D(2020, 12, 31), 100, 2), ("P", D(2021, 1, 1), 100, 2), ("P", D(2021, 5, 5), 50, 1), ("P", None, 9, 9),
         ("Q", D(2021, 5, 31), 7, 1)], "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    assert {tuple(r) for r in analytics.product_margin_yearly(sales, products).collect()} == {
        ("P", 2020, 100, 20, 80, 80, 0), ("P", 2021, 150, 60, 90, 60, 0), ("Q", 2021, 0, 0, 0, None, 7)}


def test_bought_together_counts_orders_not_lines(spark):
    baskets = {"1": "abcx", "2": "aby", "3": "a", "4": "bbc"}  # x and y are in one order each
    sales = spark.createDataFrame([(o, p) for o, products in baskets.items() for p in products] + [("1", None)],
                                  "sls_ord_num string, sls_prd_key string")
    got = {tuple(r)[:5] + (round(r.lift, 4),) for r in analytics.bought_together(sales).collect()}
    assert got == {("a", "b", 2, 3, 3, 0.8889), ("b", "c", 2, 3, 2, 1.3333)}
