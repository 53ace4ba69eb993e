"""Declared schemas of the six source extracts and of the warehouse tables.

The sources declare every text column as 50 characters wide; Spark strings
carry no width, so the width is checked by the bronze load instead
(``TEXT_WIDTH``). Every column is nullable: the sources guarantee nothing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}


def _columns(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Width the source systems declare for every text column.
TEXT_WIDTH = 50

CRM_CUST_INFO = _columns(
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date")

CRM_PRD_INFO = _columns(
    "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date")

CRM_SALES_DETAILS = _columns(
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")

ERP_CUST_AZ12 = _columns("cid string, bdate date, gen string")

ERP_LOC_A101 = _columns("cid string, cntry string")

ERP_PX_CAT_G1V2 = _columns(
    "id string, cat string, subcat string, maintenance string")

# Extract name -> declared schema, in load order (CRM first, then ERP).
SOURCES: dict[str, StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

#: Ids and business keys of customers who were erased; a row has one of them.
ERASED = _columns("cst_id bigint, cst_key string")

_STAMP = ", dwh_create_date timestamp_ntz"

SILVER: dict[str, StructType] = {
    "crm_cust_info": _columns(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date" + _STAMP),
    "crm_prd_info": _columns(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date" + _STAMP),
    "crm_sales_details": _columns(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, "
        "sls_price int" + _STAMP),
    "erp_cust_az12": _columns("cid string, bdate date, gen string" + _STAMP),
    "erp_loc_a101": _columns("cid string, cntry string" + _STAMP),
    "erp_px_cat_g1v2": _columns(
        "id string, cat string, subcat string, maintenance string" + _STAMP),
}

GOLD: dict[str, StructType] = {
    "dim_customers": _columns(
        "customer_key bigint, customer_id bigint, customer_number string, "
        "first_name string, last_name string, gender string, birthdate date, "
        "marital_status string, country string, create_date date"),
    "dim_products": _columns(
        "product_key bigint, product_id bigint, product_number string, "
        "product_name string, category_id string, category string, subcategory string, "
        "maintenance string, cost int, product_line string, start_date date"),
    "fact_sales": _columns(
        "order_number string, customer_key bigint, product_key bigint, order_date date, "
        "shipping_date date, due_date date, price int, quantity int, sales_amount int, order_month int"),
}

#: Stored tables with a folder for each value of a column, so that a filter on it leaves the other files unread.
PARTITIONED = {"fact_sales": "order_month"}
