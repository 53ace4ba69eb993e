"""Gold layer: the customer and product dimensions and the sales fact.

The dimensions get dense surrogate keys (``operators.keys``); the fact swaps
its business keys for them with left joins, so no sales line is ever lost:
an unmatched line keeps a NULL key, and a business key that a dimension holds
twice repeats the line (the gold checks report such fan-out).

The fact must always be built together with the dimensions of the same run:
adding one early customer or product shifts every later key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cleanse import prefer_source_expr
from strata.operators.joins import lookup_join
from strata.operators.keys import Keyed, assign_surrogate_keys, current_versions
from strata.operators.quality import fanout
from strata.session import stored

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  num_partitions: int | None = None) -> Keyed:
    """CRM customers enriched with ERP birthdate, gender fallback and country.

    One row per silver customer per matching demographics row per matching
    location row (exact, case-sensitive ids). Gender: CRM's unless it is
    'Not Defined', then ERP's, then 'Not Defined'. Country is NULL when no
    location row matches. Keys number the rows by customer id.
    """
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("l_cid"), "cntry")
    joined = (c.join(d, F.col("c.cst_key") == F.col("d_cid"), "left")
               .join(loc, F.col("c.cst_key") == F.col("l_cid"), "left"))
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        prefer_source_expr("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cntry").alias("country"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [F.col("customer_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("birthdate", "gender", "country")]
    return assign_surrogate_keys(rows, order, "customer_key", num_partitions)


def dim_products(products: DataFrame, categories: DataFrame,
                 num_partitions: int | None = None) -> Keyed:
    """Current product versions with their category.

    Keys number the rows by start date (NULL last), product
    number (binary order), then product id.
    """
    current = current_versions(products, "prd_end_dt")
    cats = categories.select(F.col("id").alias("k_id"), "cat", "subcat", "maintenance")
    joined = current.join(cats, F.col("cat_id") == F.col("k_id"), "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [F.col("start_date").asc_nulls_last(), F.col("product_number").asc_nulls_last(),
             F.col("product_id").asc_nulls_last()]
    return assign_surrogate_keys(rows, order, "product_key", num_partitions)


def fact_sales(sales: DataFrame, customers: Keyed | None, products: Keyed,
               customer_columns: Sequence[str] = (), product_columns: Sequence[str] = ()) -> DataFrame:
    """Each cleansed sales line with its customer and product keys.

    Old lines attach to the product's *current* version; this is not an
    as-of join. Other columns of the dimensions can follow, by the same joins.
    Without ``customers``, lines have no customer key and are not joined to them.
    """
    # Products first: there are fewer, and where customers are too many to broadcast, their join
    # shuffles lines that carry a number instead of the product's text.
    with_product = lookup_join(
        sales, products.frame, "sls_prd_key", "product_number", ["product_key", *product_columns])
    customer_key = ["customer_key"] if customers else []
    with_customer = lookup_join(with_product, customers.frame, "sls_cust_id", "customer_id",
                                [*customer_key, *customer_columns]) if customers else with_product
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        *customer_key,
        F.col("product_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_price").alias("price"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        *customer_columns, *product_columns,
    )


def with_order_month(fact: DataFrame) -> DataFrame:
    """Add ``order_month`` as ``yyyymm``; lines without an order date have none."""
    return fact.withColumn("order_month", F.year("order_date") * 100 + F.month("order_date"))


@dataclass(frozen=True)
class Star:
    """The gold star schema of one load.

    ``sales`` are the cleansed lines that ``fact`` is still to be joined from; a
    stored fact has none.
    """

    customers: Keyed
    products: Keyed
    fact: DataFrame
    sales: DataFrame | None = None

    @property
    def dim_customers(self) -> DataFrame:
        return self.customers.frame

    @property
    def dim_products(self) -> DataFrame:
        return self.products.frame

    def described_fact(self, customer_columns: Sequence[str], product_columns: Sequence[str]) -> DataFrame:
        """The fact with columns of its dimensions, each joined once."""
        if self.sales is not None:
            return fact_sales(self.sales, self.customers, self.products, customer_columns, product_columns)
        with_product = lookup_join(self.fact, self.dim_products, "product_key", "product_key", product_columns)
        return lookup_join(with_product, self.dim_customers, "customer_key", "customer_key", customer_columns)

    def without_customer_keys(self) -> Star:
        """The same star for questions that need no customer: the lines of its fact have no customer key.

        Only customers that the dimension holds several times matter then, since
        they repeat lines. They are few as a rule, so the lines need not be shuffled.
        """
        if self.sales is None:
            return replace(self, fact=self.fact.drop("customer_key"))
        repeated = stored(fanout(self.dim_customers.where("customer_id IS NOT NULL"), "customer_id").select(
            "customer_id", F.explode(F.sequence(F.lit(1), F.col("row_count")))).select("customer_id"), "repeated-customers")
        lines = lookup_join(self.sales, repeated, "sls_cust_id", "customer_id", [])
        return replace(self, fact=fact_sales(lines, None, self.products), sales=None)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact}


def build_star(silver: dict[str, DataFrame], num_partitions: int | None = None) -> Star:
    """Dimensions and fact from the silver tables, keyed consistently."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                              silver["erp_loc_a101"], num_partitions)
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], num_partitions)
    fact = fact_sales(silver["crm_sales_details"], customers, products)
    return Star(customers, products, fact, silver["crm_sales_details"])
