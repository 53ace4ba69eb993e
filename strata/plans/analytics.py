"""Business analyses over the gold star schema.

Shape of every analysis that reads dimension attributes: the fact is first
aggregated on the dimension key (a hash aggregate combined map-side, so a
key holding a large share of the lines shrinks to one row per map task
before it moves), and only the aggregate meets the dimension. Because a
surrogate key is unique in its dimension, per-key aggregates can be regrouped
by any attribute of it. Distinct counts keep the grain they need (for
example ``(customer_key, order_number)``) in the first step.

Windows run only over aggregates whose size is bounded by the calendar or by
the number of categories, names or products, never over the fact.

Conventions (shared with the reports): sums skip NULLs and are NULL when
all inputs are; NULL dimension attributes (unmatched lines) form their own
group; ratios are exact decimals rounded half away from zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.expressions import (
    complete_months,
    complete_years,
    full_name,
    percent_text,
    ratio,
)
from strata.operators.joins import lookup_join
from strata.operators.keys import Keyed, assign_surrogate_keys
from strata.operators.sketches import frequent_values
from strata.plans.gold import Star
from strata.session import stored


def attach(left: DataFrame, dim: Keyed, key: str, cols: Sequence[str]) -> DataFrame:
    """Add dimension attributes to rows that carry the dimension's key."""
    return lookup_join(left, dim.frame, key, key, cols)


def dated(fact: DataFrame) -> DataFrame:
    """Fact lines that have an order date."""
    return fact.where(F.col("order_date").isNotNull())


def _sum(c: str) -> Column:
    return F.sum(c).cast("bigint")


# --- key metrics and magnitudes ------------------------------------------------


def key_metrics(star: Star) -> DataFrame:
    """Seven headline figures as (measure, totals) rows.

    Totals over all fact lines, undated ones included; the customer count is
    the whole dimension, known from its numbering without another scan.
    """
    f = star.fact.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.avg("price").alias("average_price"),
        F.countDistinct("order_number").alias("number_of_orders"),
        F.countDistinct("product_key").alias("number_of_products"),
        F.countDistinct("customer_key").alias("number_of_customers_that_placed_an_order"),
    ).withColumn("number_of_customers", F.lit(star.customers.rows))
    order = ["total_sales", "total_quantity", "average_price", "number_of_orders",
             "number_of_products", "number_of_customers",
             "number_of_customers_that_placed_an_order"]
    stacked = f.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("totals"))
        for m in order])).alias("m"))
    return stacked.select("m.measure", "m.totals")


def count_by(dim: DataFrame, attr: str, out: str, count_name: str) -> DataFrame:
    """Rows of a dimension per attribute value, largest first."""
    return (dim.groupBy(F.col(attr).alias(out))
               .agg(F.count(F.lit(1)).alias(count_name))
               .orderBy(F.col(count_name).desc(), F.col(out).asc_nulls_first()))


def customers_by_country(star: Star) -> DataFrame:
    return count_by(star.dim_customers, "country", "country", "number_of_customers")


def customers_by_gender(star: Star) -> DataFrame:
    return count_by(star.dim_customers, "gender", "gender", "number_of_customers")


def products_by_category(star: Star) -> DataFrame:
    return count_by(star.dim_products, "category", "category", "number_of_products")


def avg_cost_by_category(star: Star) -> DataFrame:
    """Exact mean cost per category, to 2 places."""
    return (star.dim_products.groupBy("category")
            .agg(F.sum("cost").alias("s"), F.count(F.lit(1)).alias("n"))
            .select("category", ratio("s", "n", 2).alias("average_cost"))
            .orderBy(F.col("average_cost").desc_nulls_last(), F.col("category").asc_nulls_first()))


def _sales_by_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_key").agg(F.sum("sales_amount").alias("s"))


def revenue_by_category(star: Star) -> DataFrame:
    """Total sales per product category (NULL: no product or no category)."""
    per_product = attach(_sales_by_product(star.fact), star.products, "product_key", ["category"])
    return (per_product.groupBy("category").agg(_sum("s").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()))


def _customer_names(fact: DataFrame, star: Star, measures: Sequence[Column],
                    extra_keys: Sequence[str] = ()) -> DataFrame:
    per_customer = fact.groupBy("customer_key", *extra_keys).agg(*measures)
    named = attach(per_customer, star.customers, "customer_key",
                   ["customer_number", "first_name", "last_name"])
    return named.withColumn("customer_name", full_name("first_name", "last_name"))


def revenue_by_customer(star: Star) -> DataFrame:
    """Total revenue per customer number and full name."""
    named = _customer_names(star.fact, star, [F.sum("sales_amount").alias("s")])
    return (named.groupBy("customer_number", "customer_name")
            .agg(_sum("s").alias("total_revenue")))


def product_lines_by_country(star: Star, product_name: str | None = None) -> DataFrame:
    """Order lines of each product per customer country.

    Lines without a product count 0. ``product_name`` narrows the report to one
    product; by default all products are reported.
    """
    pairs = star.fact.groupBy("customer_key", "product_key").agg(
        F.count("product_key").alias("lines"))
    with_country = attach(pairs, star.customers, "customer_key", ["country"])
    with_name = attach(with_country, star.products, "product_key", ["product_name"])
    if product_name is not None:
        with_name = with_name.where(F.col("product_name") == product_name)
    return (with_name.groupBy("country", "product_name")
            .agg(_sum("lines").alias("number_of_products")))


# --- rankings ---------------------------------------------------------------------


def _product_revenue(star: Star, total_name: str) -> DataFrame:
    per_product = attach(_sales_by_product(star.fact), star.products, "product_key",
                         ["product_number", "product_name"])
    return (per_product.groupBy("product_number", "product_name")
            .agg(_sum("s").alias(total_name)))


def top_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest revenue (a NULL total ranks first)."""
    return (_product_revenue(star, "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_first(),
                     F.col("product_number").asc_nulls_first(),
                     F.col("product_name").asc_nulls_first())
            .limit(n))


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` sold products with the lowest revenue (a NULL total ranks last)."""
    return (_product_revenue(star, "total_sales")
            .orderBy(F.col("total_sales").asc_nulls_last(),
                     F.col("product_number").asc_nulls_first(),
                     F.col("product_name").asc_nulls_first())
            .limit(n))


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customer names with the highest sales; namesakes merge."""
    named = _customer_names(star.fact, star, [F.sum("sales_amount").alias("s")])
    return (named.groupBy("customer_name").agg(_sum("s").alias("total_sales_by_customer"))
            .orderBy(F.col("total_sales_by_customer").desc_nulls_first(),
                     F.col("customer_name").asc())
            .limit(n))


def fewest_orders(star: Star, n: int = 3, rank: int | None = None) -> DataFrame:
    """The ``n`` customer names with the fewest distinct orders.

    With ``rank``, names are instead taken from one tier of the dense ranking
    by descending order count (the tier numbered ``rank``), ``n`` at most.
    """
    orders = star.fact.select("customer_key", "order_number").distinct()
    named = attach(orders, star.customers, "customer_key", ["first_name", "last_name"])
    counts = (named.withColumn("customer_name", full_name("first_name", "last_name"))
              .groupBy("customer_name")
              .agg(F.countDistinct("order_number").alias("number_of_orders_by_customer")))
    if rank is not None:
        tiers = (counts.select("number_of_orders_by_customer").distinct()
                 .withColumn("tier", F.dense_rank().over(
                     Window.orderBy(F.col("number_of_orders_by_customer").desc()))))
        counts = counts.join(tiers.where(F.col("tier") == rank).drop("tier"),
                             "number_of_orders_by_customer")
    return (counts.select("customer_name", "number_of_orders_by_customer")
            .orderBy(F.col("number_of_orders_by_customer").asc(), F.col("customer_name").asc())
            .limit(n))


# --- trends ---------------------------------------------------------------------------


def monthly_sales(star: Star) -> DataFrame:
    """Sales, distinct customers and quantity per calendar month with sales."""
    f = dated(star.fact)
    return (f.groupBy(F.year("order_date").alias("date_year"),
                      F.month("order_date").alias("date_month"))
            .agg(_sum("sales_amount").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 _sum("quantity").alias("total_quantity"))
            .orderBy(F.col("date_year").desc(), F.col("date_month").asc()))


def daily_sales(star: Star) -> DataFrame:
    """Sales, orders, customers and quantity per order day with sales."""
    f = dated(star.fact)
    return (f.groupBy("order_date")
            .agg(_sum("sales_amount").alias("total_sales"),
                 F.countDistinct("order_number").alias("total_orders"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 _sum("quantity").alias("total_quantity"))
            .orderBy("order_date"))


def quarterly_sales(star: Star) -> DataFrame:
    """Sales and distinct customers per quarter, against the same quarter a
    calendar year earlier."""
    f = dated(star.fact)
    q = (f.groupBy(F.year("order_date").alias("date_year"),
                   F.quarter("order_date").alias("date_quarter"))
         .agg(_sum("sales_amount").alias("total_sales"),
              F.countDistinct("customer_key").alias("total_customers")))
    w = Window.partitionBy("date_quarter").orderBy("date_year")
    prior = F.when(F.lag("date_year").over(w) == F.col("date_year") - 1,
                   F.lag("total_sales").over(w))
    return (q.withColumn("prior_year_sales", prior.cast("bigint"))
            .withColumn("yoy_growth_rate",
                        ratio(F.col("total_sales") - F.col("prior_year_sales"),
                              "prior_year_sales", 2, times=100))
            .select("date_year", "date_quarter", "total_sales", "total_customers",
                    "prior_year_sales", "yoy_growth_rate")
            .orderBy("date_year", "date_quarter"))


def yearly_growth(star: Star) -> DataFrame:
    """Yearly sales with growth, share of all years, running total and the
    running mean of the yearly mean prices.

    Growth compares with the previous *row*, which is not the previous
    calendar year when a year has no sales.
    """
    f = dated(star.fact)
    years = (f.groupBy(F.year("order_date").alias("date_year"))
             .agg(_sum("sales_amount").alias("sales_amount_by_year"),
                  F.avg("price").alias("mean_price")))
    ordered = Window.orderBy("date_year")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    s = F.col("sales_amount_by_year")
    prev = F.lag(s).over(ordered)
    total = F.sum(s).over(everything)
    return years.select(
        "date_year",
        s,
        ratio(s, prev, 5).alias("growth_factor"),
        ratio(s - prev, prev, 2, times=100).alias("growth_rate"),
        total.cast("bigint").alias("total_gross_revenue"),
        ratio(s, total, 2, times=100).alias("sales_percentage_contribution_to_gross_revenue"),
        F.sum(s).over(running).cast("bigint").alias("running_total"),
        F.avg("mean_price").over(running).alias("moving_average_price"),
    ).orderBy("date_year")


def product_yearly_performance(star: Star, product_name: str | None = None) -> DataFrame:
    """Each product name's yearly sales against its own mean and previous year."""
    f = dated(star.fact)
    per_key = f.groupBy(F.year("order_date").alias("date_year"), "product_key").agg(
        F.sum("sales_amount").alias("s"))
    named = attach(per_key, star.products, "product_key", ["product_name"])
    if product_name is not None:
        named = named.where(F.col("product_name") == product_name)
    yearly = named.groupBy("date_year", "product_name").agg(_sum("s").alias("current_sales"))
    by_name = Window.partitionBy("product_name")
    in_order = by_name.orderBy("date_year")
    s = F.col("current_sales")
    total, count = F.sum(s).over(by_name), F.count(s).over(by_name)
    prev = F.lag(s).over(in_order)
    diff = ratio(s * count - total, count, 0).cast("bigint")
    return yearly.select(
        "date_year", "product_name", s,
        prev.alias("previous_year_sales"),
        ratio(total, count, 0).cast("bigint").alias("product_avg_sales"),
        diff.alias("sales_average_performance"),
        F.when(diff > 0, "Above Average").when(diff < 0, "Below Average")
         .when(diff == 0, "Average").alias("avg_performance_indicator"),
        ratio(s, prev, 5).alias("growth_factor"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "date_year")


# --- shares and segments -----------------------------------------------------------------


def category_share(star: Star) -> DataFrame:
    """Each category's share of all sales, as text such as '12.50%'."""
    per_product = attach(_sales_by_product(star.fact), star.products, "product_key", ["category"])
    cats = per_product.groupBy(F.col("category").alias("product_category")).agg(
        _sum("s").alias("total_sales"))
    gross = F.sum("total_sales").over(Window.partitionBy())
    return (cats.select("product_category", gross.cast("bigint").alias("gross_revenue"),
                        "total_sales")
            .withColumn("category_percent_contribution",
                        percent_text(ratio("total_sales", "gross_revenue", 2, times=100)))
            .orderBy(F.col("total_sales").desc_nulls_last()))


def cost_band(cost: Column) -> Column:
    """Cost band of a product; first match wins, negative costs are below 100."""
    return (F.when(cost < 100, "Below 100")
             .when(cost.between(100, 500), "100 - 500")
             .when(cost.between(500, 1000), "500 - 1000")
             .otherwise("Above 1000"))


def cost_segments(star: Star) -> DataFrame:
    """Current products per cost band."""
    return (star.dim_products.groupBy(cost_band(F.col("cost")).alias("cost_range"))
            .agg(F.count(F.lit(1)).alias("number_of_products"))
            .orderBy(F.col("number_of_products").desc()))


def value_segment(lifespan: Column, spend: Column) -> Column:
    """VIP (12+ months and spend above 5000), Regular (12+ months), else New."""
    return (F.when((lifespan >= 12) & (spend > 5000), "VIP")
             .when((lifespan >= 12) & (spend <= 5000), "Regular")
             .otherwise("New"))


def customer_segments(star: Star) -> DataFrame:
    """Customers per value segment; the group of unmatched lines is not counted."""
    f = dated(star.fact)
    per_customer = f.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    typed = per_customer.withColumn(
        "customer_type",
        value_segment(complete_months("first_order", "last_order"), F.col("spend")))
    return (typed.groupBy("customer_type")
            .agg(F.count("customer_key").alias("number_of_customers"))
            .orderBy(F.col("number_of_customers").desc()))


# --- cross-dimension views ---------------------------------------------------------------


def revenue_by_country(star: Star) -> DataFrame:
    """Sales, orders and buying customers per customer country."""
    orders = star.fact.groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("s"))
    with_country = attach(orders, star.customers, "customer_key", ["country"])
    return (with_country.groupBy("country")
            .agg(_sum("s").alias("total_sales"),
                 F.countDistinct("order_number").alias("total_orders"),
                 F.countDistinct("customer_key").alias("total_customers"))
            .orderBy(F.col("total_sales").desc_nulls_last()))


def revenue_by_product_line(star: Star) -> DataFrame:
    """Sales, quantity and line count per product line and category."""
    per_product = star.fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q"),
        F.count(F.lit(1)).alias("n"))
    named = attach(per_product, star.products, "product_key", ["product_line", "category"])
    return (named.groupBy("product_line", "category")
            .agg(_sum("s").alias("total_sales"), _sum("q").alias("total_quantity"),
                 _sum("n").alias("line_count"))
            .orderBy(F.col("total_sales").desc_nulls_last()))


def country_category_yearly(star: Star) -> DataFrame:
    """Sales and orders per customer country, product category and order year,
    with each cell's share of its year."""
    named = dated(star.described_fact(["country"], ["category"]))
    # One row per order in a cell, so that orders are counted without a distinct count.
    orders = named.groupBy("country", "category", F.year("order_date").alias("date_year"), "order_number").agg(
        F.sum("sales_amount").alias("s"))
    grouped = orders.groupBy("country", "category", "date_year").agg(
        _sum("s").alias("total_sales"), F.count("order_number").alias("total_orders"))
    year_total = F.sum("total_sales").over(Window.partitionBy("date_year"))
    return (grouped.withColumn("share_of_year", ratio("total_sales", year_total, 2, times=100))
            .select("country", "category", F.col("date_year").cast("int"), "total_sales",
                    "total_orders", "share_of_year")
            .orderBy("date_year", F.col("total_sales").desc_nulls_last()))


# --- approximate answers for very large scale -------------------------------------------------


def approx_monthly_customers(star: Star, relative_error: float = 0.01) -> DataFrame:
    """Distinct buying customers per month, estimated with HyperLogLog++
    (``relative_error`` is the sketch's standard error), with exact sales."""
    f = dated(star.fact)
    return (f.groupBy(F.year("order_date").alias("date_year"),
                      F.month("order_date").alias("date_month"))
            .agg(F.approx_count_distinct("customer_key", rsd=relative_error)
                  .alias("estimated_customers"),
                 _sum("sales_amount").alias("total_sales"))
            .orderBy("date_year", "date_month"))


def approx_order_value_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order value per year.

    Order values are summed per order and year first; the quantiles come from
    a Greenwald-Khanna summary whose rank error is at most 1 / ``accuracy``.
    """
    f = dated(star.fact).where(F.col("sales_amount").isNotNull())
    orders = f.groupBy(F.year("order_date").alias("date_year"), "order_number").agg(
        F.sum("sales_amount").cast("bigint").alias("order_value"))
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("date_year")
            .agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
            .select("date_year", "order_count",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"))
            .orderBy("date_year"))


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product keys carried by at least ``share`` of all sales lines, with
    their line counts, found with a bounded-memory frequent-items sketch."""
    return frequent_values(sales, "sls_prd_key", share, "estimated_lines").orderBy(
        F.col("estimated_lines").desc())


# --- customers over time, margins and baskets --------------------------------------------------


def customer_lifetime_cohorts(star: Star) -> DataFrame:
    """Customers per year of first order and complete years between first and last order."""
    per_customer = (dated(star.fact).where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                    .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))
    return (per_customer.groupBy(F.year("first_order").alias("first_order_year"),
                                 complete_years("first_order", "last_order").alias("lifespan_years"))
            .agg(F.count(F.lit(1)).alias("number_of_customers"))
            .orderBy("first_order_year", "lifespan_years"))


def customer_revenue_share(star: Star) -> DataFrame:
    """All customers by revenue, with the running total and its share of all revenue.

    The ranks come from the distributed numbering. The running total is made of
    two short sums: over blocks of ranks, and within a block.
    """
    # Stored, since numbering reads its input twice: once for the bounds of the ranges.
    per_customer = stored(star.fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                          .agg(F.coalesce(_sum("sales_amount"), F.lit(0)).alias("total_sales")), "customer-revenue")
    ranked = assign_surrogate_keys(per_customer, [F.col("total_sales").desc(), F.col("customer_key")], "revenue_rank")
    rows = ranked.frame.withColumn("block", F.floor(F.col("revenue_rank") / (math.isqrt(ranked.rows) + 1)))
    everything = Window.orderBy("block")
    blocks = rows.groupBy("block").agg(_sum("total_sales").alias("s")).select(
        "block", (F.sum("s").over(everything) - F.col("s")).alias("before"),
        F.sum("s").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_sales"))
    within = F.sum("total_sales").over(Window.partitionBy("block").orderBy("revenue_rank"))
    running = rows.withColumn("within", within).join(blocks, "block").withColumn(
        "cumulative_sales", F.col("before") + F.col("within"))
    share = F.col("cumulative_sales") / F.nullif(F.col("all_sales"), F.lit(0)) * 100
    return attach(running, star.customers, "customer_key", ["customer_number"]).select(
        "customer_key", "customer_number", "total_sales", "revenue_rank", "cumulative_sales",
        share.alias("cumulative_share"))


def product_margin_yearly(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and gross profit per product and year.

    A line is costed at the product version that was valid on its order date:
    the one that started last before it. Lines are summed by product and day
    first, so that no product's lines meet its versions one by one.
    """
    days = (sales.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_prd_key", "sls_order_dt")
            .agg(F.coalesce(_sum("sls_sales"), F.lit(0)).alias("day_sales"), _sum("sls_quantity").alias("day_quantity")))
    starts = (products.where(F.col("prd_start_dt").isNotNull()).groupBy("prd_key", "prd_start_dt")
              .agg(F.max_by("prd_cost", "prd_id").alias("cost")))
    until = F.lead("prd_start_dt").over(Window.partitionBy("prd_key").orderBy("prd_start_dt"))
    versions = starts.withColumn("until", until)
    costed = days.join(
        versions, (F.col("sls_prd_key") == F.col("prd_key")) & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
        & (F.col("until").isNull() | (F.col("until") > F.col("sls_order_dt"))), "left")
    known = F.col("prd_key").isNotNull()

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("bigint")

    years = costed.groupBy("sls_prd_key", F.year("sls_order_dt").alias("order_year")).agg(
        total(F.col("day_sales"), known).alias("total_sales"),
        total(F.col("day_quantity") * F.col("cost"), known).alias("total_cost"),
        total(F.col("day_sales"), ~known).alias("uncosted_sales"))
    profit = F.col("total_sales") - F.col("total_cost")
    return years.select("sls_prd_key", "order_year", "total_sales", "total_cost", profit.alias("gross_profit"),
                        ratio(profit, "total_sales", 2, times=100).alias("margin_percent"), "uncosted_sales")


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that two orders or more share, and how much more often than chance.

    ``lift`` is the number of shared orders over that expected if customers
    chose the two products independently.
    """
    baskets = stored(sales.select("sls_ord_num", "sls_prd_key").distinct(), "baskets")
    n_orders = baskets.agg(F.countDistinct("sls_ord_num")).first()[0]
    orders = stored(baskets.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= 2),
                    "orders-per-product")
    # A product of a single order shares no two orders with any other, so it needs no pairs.
    again = baskets.join(orders, "sls_prd_key", "left_semi")
    other = again.select(F.col("sls_ord_num").alias("same_order"), F.col("sls_prd_key").alias("product_b"))
    pairs = (again.join(other, (F.col("sls_ord_num") == F.col("same_order"))
                          & (F.col("sls_prd_key") < F.col("product_b")))
             .groupBy(F.col("sls_prd_key").alias("product_a"), "product_b")
             .agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= 2))
    for side in ("a", "b"):
        pairs = lookup_join(pairs, orders.withColumnRenamed("orders", f"orders_{side}"), f"product_{side}",
                            "sls_prd_key", [f"orders_{side}"])
    lift = F.col("orders_together").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
