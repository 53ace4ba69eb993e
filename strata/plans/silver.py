"""Silver layer: the six extracts cleansed, conformed and stamped.

Each table is one projection over its bronze extract, so every rule reads the
raw values. Only two tables shuffle: customers (latest row per id) and
products (validity from the next version), once each. Sales, the large table,
is a pure per-row projection.

Load parameters: ``as_of`` (the date after which birthdates are impossible)
and ``loaded_at`` (the ``dwh_create_date`` stamp). Both are explicit so a
rerun gives identical tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.expressions import standardize, yyyymmdd_to_date
from strata.operators.cleanse import (
    category_id_expr,
    keep_latest,
    latest_first_order,
    null_after_expr,
    product_number_expr,
    remove_chars_expr,
    repaired_amount_expr,
    repaired_price_expr,
    strip_prefix_expr,
    trim_expr,
    validity_end_expr,
)
from strata.sources.tables import load_time

DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_LOADED_AT = dt.datetime(2025, 1, 1, 0, 0, 0)

# Code maps of the cleansing rules: upper-cased, trimmed source code -> label.
# Anything not listed (NULL and blanks included) becomes 'Not Defined'.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
COUNTRY = {
    "US": "United States", "USA": "United States", "UNITED STATES": "United States",
    "AUS": "Australia", "AUSTRALIA": "Australia",
    "DE": "Germany", "GERMANY": "Germany",
    "CA": "Canada", "CANADA": "Canada",
    "FR": "France", "FRANCE": "France",
    "UK": "United Kingdom", "UNITED KINGDOM": "United Kingdom",
}

# Legacy prefix on some ERP customer ids (case-sensitive).
LEGACY_ID_PREFIX = "NAS"

STAMP = "dwh_create_date"


@dataclass(frozen=True)
class LoadParams:
    """Parameters of one warehouse load."""

    as_of: dt.date = DEFAULT_AS_OF
    loaded_at: dt.datetime = DEFAULT_LOADED_AT


def silver_customers(crm_cust_info: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Latest row per customer id, trimmed names, readable codes.

    Rows without an id are dropped. The latest row has the latest create date,
    a NULL date counting as later than any date; remaining ties are broken by
    the other columns so the pick is reproducible.
    """
    order = latest_first_order("cst_create_date", [
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    latest = keep_latest(crm_cust_info, ["cst_id"], order)
    return latest.select(
        F.col("cst_id").cast("bigint"),
        F.col("cst_key"),
        trim_expr("cst_firstname").alias("cst_firstname"),
        trim_expr("cst_lastname").alias("cst_lastname"),
        standardize("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        standardize("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date"),
        load_time(params.loaded_at).alias(STAMP),
    )


def silver_products(crm_prd_info: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Split category id and product number, default cost, readable line, and
    validity ends derived from the next version of the same (unsplit) key.

    One row per input row.
    """
    return crm_prd_info.select(
        F.col("prd_id").cast("bigint"),
        category_id_expr("prd_key").alias("cat_id"),
        product_number_expr("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        standardize("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt"),
        validity_end_expr(["prd_key"], "prd_start_dt", ["prd_id"]).alias("prd_end_dt"),
        load_time(params.loaded_at).alias(STAMP),
    )


def silver_sales_columns(params: LoadParams = LoadParams()) -> list:
    """The cleansing projection of sales lines (shared with the stream load)."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        yyyymmdd_to_date("sls_order_dt").alias("sls_order_dt"),
        yyyymmdd_to_date("sls_ship_dt").alias("sls_ship_dt"),
        yyyymmdd_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount_expr("sls_sales", "sls_quantity", "sls_price").cast("int").alias("sls_sales"),
        F.col("sls_quantity"),
        repaired_price_expr("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_time(params.loaded_at).alias(STAMP),
    ]


def silver_sales(crm_sales_details: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Integer dates to dates; sales amount and price repaired. Every line kept."""
    return crm_sales_details.select(silver_sales_columns(params))


def silver_demographics(erp_cust_az12: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Strip the legacy id prefix, drop future birthdates, standardise gender."""
    return erp_cust_az12.select(
        strip_prefix_expr("cid", LEGACY_ID_PREFIX).alias("cid"),
        null_after_expr("bdate", F.lit(params.as_of)).alias("bdate"),
        standardize("gen", ERP_GENDER).alias("gen"),
        load_time(params.loaded_at).alias(STAMP),
    )


def silver_locations(erp_loc_a101: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Remove dashes from ids and map country codes to names."""
    return erp_loc_a101.select(
        remove_chars_expr("cid", "-").alias("cid"),
        standardize("cntry", COUNTRY).alias("cntry"),
        load_time(params.loaded_at).alias(STAMP),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """The category lookup, copied exactly, with its load time."""
    return erp_px_cat_g1v2.select(
        "id", "cat", "subcat", "maintenance", load_time(params.loaded_at).alias(STAMP))


# Silver table name (as the extract it cleanses) -> cleansing plan.
SILVER_PLANS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(bronze: dict[str, DataFrame],
                 params: LoadParams = LoadParams()) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables."""
    return {name: plan(bronze[name], params) for name, plan in SILVER_PLANS.items()}
