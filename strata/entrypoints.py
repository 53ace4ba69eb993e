"""Runnable jobs, one per warehouse query: ``job(spark, source_dir) -> DataFrame``.

Each reads the six extracts from ``source_dir`` (``<name>.parquet``), builds
what it needs with the default load parameters (``as_of`` 2025-01-01, load
time 2025-01-01 00:00:00), and returns the result lazily where it can.
Each call reads the extracts as they are now; building the star numbers the two
dimensions and stores them in the shared checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from strata.operators.profile import profile_tables
from strata.plans import analytics, checks, forecast, jobs, reconciliation, reports
from strata.plans.warehouse import Warehouse


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_extracts(spark, source_dir)


def _star(spark: SparkSession, source_dir: str):
    return _warehouse(spark, source_dir).star


def _silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return _warehouse(spark, source_dir).silver


# --- silver and gold tables ---------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["crm_cust_info"]


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["crm_prd_info"]


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["crm_sales_details"]


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["erp_cust_az12"]


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["erp_loc_a101"]


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["erp_px_cat_g1v2"]


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact


# --- analyses ---------------------------------------------------------------------


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.key_metrics(_star(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customers_by_country(_star(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customers_by_gender(_star(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.products_by_category(_star(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.avg_cost_by_category(_star(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_category(_star(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_customer(_star(spark, source_dir))


def product_lines_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_lines_by_country(_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products(_star(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.bottom_products(_star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers(_star(spark, source_dir))


def fewest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fewest_orders(_star(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_sales(_star(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_sales(_star(spark, source_dir))


def quarterly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.quarterly_sales(_star(spark, source_dir))


def yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.yearly_growth(_star(spark, source_dir))


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_yearly_performance(_star(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_share(_star(spark, source_dir))


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cost_segments(_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_segments(_star(spark, source_dir))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_country(_star(spark, source_dir))


def revenue_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_product_line(_star(spark, source_dir))


def country_category_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.country_category_yearly(_star(spark, source_dir))


def customer_lifetime_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_lifetime_cohorts(_star(spark, source_dir))


def customer_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_revenue_share(_star(spark, source_dir))


def product_margin_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return analytics.product_margin_yearly(silver["crm_sales_details"], silver["crm_prd_info"])


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.bought_together(_warehouse(spark, source_dir).bronze["crm_sales_details"])


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.sales_forecast(_star(spark, source_dir).without_customer_keys())


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return reconciliation.revenue_reconciliation(w.bronze["crm_sales_details"], w.star.fact)


# --- reports ------------------------------------------------------------------------------


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_customers(_star(spark, source_dir))


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_products(_star(spark, source_dir))


# --- data-quality checks ------------------------------------------------------------------


def profile_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_tables(_warehouse(spark, source_dir).bronze)


def dq_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_null_keys(_warehouse(spark, source_dir).bronze)


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_duplicate_keys(_warehouse(spark, source_dir).bronze)


def dq_superseded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_superseded_rows(_warehouse(spark, source_dir).bronze)


def dq_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_whitespace(_warehouse(spark, source_dir).bronze)


def dq_domain_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_domain_values(_warehouse(spark, source_dir).bronze)


def dq_mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_mapping_coverage(_warehouse(spark, source_dir).bronze)


def dq_numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_numeric_range(_warehouse(spark, source_dir).bronze)


def dq_date_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_date_validity(_warehouse(spark, source_dir).bronze)


def dq_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_birthdate_range(_warehouse(spark, source_dir).bronze)


def dq_measure_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return checks.dq_measure_consistency(w.bronze, w.silver)


def dq_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_load_counts(_warehouse(spark, source_dir).bronze)


def dq_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return checks.dq_date_order(w.bronze, w.silver)


def dq_missing_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_missing_references(_warehouse(spark, source_dir).silver)


def dq_reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return checks.dq_reconcile_counts(w.bronze, w.silver)


def dq_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_join_fanout(_warehouse(spark, source_dir).silver)


def dq_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_source_conflicts(_warehouse(spark, source_dir).silver)


def dq_key_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_key_format(_warehouse(spark, source_dir).silver)


def dq_orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_orphan_rows(_star(spark, source_dir))


def dq_suite_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_suite_bronze(_warehouse(spark, source_dir).bronze)


def dq_suite_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return checks.dq_suite_silver(w.bronze, w.silver)


def dq_suite_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return checks.dq_suite_gold(w.silver, w.star)


# --- sketches and quarantine ------------------------------------------------------------------


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_monthly_customers(_star(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(_star(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products(_silver(spark, source_dir)["crm_sales_details"])


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined sales lines, written to the quarantine layer and read back."""
    w = _warehouse(spark, source_dir)
    return jobs.store_quarantine(spark, warehouse_root(spark, source_dir), w.silver["crm_sales_details"], w.star)


# --- load jobs ------------------------------------------------------------------------------------


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse root for loads of one source folder: a folder of its own in
    Spark's warehouse, which later applications find again."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/strata-{tag}"


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.load_bronze(spark, source_dir, warehouse_root(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    root = warehouse_root(spark, source_dir)
    jobs.load_bronze(spark, source_dir, root)
    return jobs.load_silver(spark, root)


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    root = warehouse_root(spark, source_dir)
    jobs.load_bronze(spark, source_dir, root)
    jobs.load_silver(spark, root)
    return jobs.load_gold(spark, root)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.refresh_warehouse(spark, source_dir, warehouse_root(spark, source_dir))


def store_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse and show the two reports that it stores."""
    refresh_warehouse(spark, source_dir)
    return jobs.stored_reports(spark, warehouse_root(spark, source_dir))


def load_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse and show what its data checks found."""
    refresh_warehouse(spark, source_dir)
    return jobs.load_findings(spark, warehouse_root(spark, source_dir))
