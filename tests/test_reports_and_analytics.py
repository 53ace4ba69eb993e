"""Report and analysis rules on a small hand-built star."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from strata.operators.keys import Keyed
from strata.plans import analytics
from strata.plans.gold import Star

D = dt.date
FACT = ("order_number string, customer_key bigint, product_key bigint, order_date date, "
        "shipping_date date, due_date date, price int, quantity int, sales_amount int")
CUST = ("customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, gender string, birthdate date, marital_status string, "
        "country string, create_date date")
PROD = ("product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date")


def line(order, ck, pk, day, sales, qty=1):
    return (order, ck, pk, day, day, day, sales, qty, sales)


def make_star(spark, fact_rows, cust_rows, prod_rows):
    c = spark.createDataFrame(cust_rows, CUST)
    p = spark.createDataFrame(prod_rows, PROD)
    return Star(Keyed(c, len(cust_rows)), Keyed(p, len(prod_rows)),
                spark.createDataFrame(fact_rows, FACT))


def cust(k, first, last, birth):
    return (k, 100 + k, f"CU{k}", first, last, "Male", birth, "Single", "France", D(2020, 1, 1))


def prod(k, name, cost):
    return (k, k, f"P-{k}", name, "C_1", "Cat", "Sub", "Yes", cost, "Road", D(2020, 1, 1))


def test_cost_bands(spark):
    prods = [prod(k, "x", c) for k, c in enumerate([-3, 99, 100, 500, 1000, 1001])]
    star = make_star(spark, [], [], prods)
    got = {r.cost_range: r.number_of_products for r in analytics.cost_segments(star).collect()}
    assert got == {"Below 100": 2, "100 - 500": 2, "500 - 1000": 1, "Above 1000": 1}


def test_growth_share_and_rankings(spark):
    fact = [line("A", 1, 1, D(2020, 6, 1), 10000000), line("B", 1, 2, D(2021, 6, 1), 1234549)]
    star = make_star(spark, fact, [cust(1, "a", "b", None)],
                     [prod(1, "one", 1), prod(2, "two", 1)])
    years = analytics.yearly_growth(star).orderBy("date_year").collect()
    assert years[0].growth_factor is None
    assert years[1].growth_factor == Decimal("0.12345")
    assert years[1].growth_rate == Decimal("-87.65")
    assert years[1].running_total == 11234549
    share = analytics.category_share(star).collect()
    assert share[0].category_percent_contribution == "100.00%"
    assert [r.product_name for r in analytics.top_products(star, 1).collect()] == ["one"]
    assert [r.product_name for r in analytics.bottom_products(star, 1).collect()] == ["two"]


def test_fewest_orders_default_and_rank_tier(spark):
    custs = [cust(k, f"n{k}", "x", None) for k in range(1, 5)]
    fact = [line(f"{k}-{i}", k, 1, D(2021, 1, 1), 1) for k in range(1, 5) for i in range(k)]
    star = make_star(spark, fact, custs, [prod(1, "p", 1)])
    got = [tuple(r) for r in analytics.fewest_orders(star).collect()]
    assert got == [("n1 x", 1), ("n2 x", 2), ("n3 x", 3)]
    tier = [tuple(r) for r in analytics.fewest_orders(star, rank=2).collect()]
    assert tier == [("n3 x", 3)]


def test_key_metrics_counts_whole_dimension(spark):
    fact = [line("A", 1, 1, None, 10), line("A", 1, 1, D(2021, 1, 1), 20)]
    star = make_star(spark, fact, [cust(1, "a", "b", None), cust(2, "c", "d", None)],
                     [prod(1, "p", 1)])
    got = {r.measure: r.totals for r in analytics.key_metrics(star).collect()}
    assert got["total_sales"] == 30 and got["number_of_orders"] == 1
    assert got["number_of_customers"] == 2
    assert got["number_of_customers_that_placed_an_order"] == 1
