"""Data-quality checks of the sales warehouse, layer by layer.

The individual checks return the offending rows or values. The three suites
summarise many checks as ``(check, table, violations, passed)`` rows; their
findings are reported, never raised, so a load is never stopped by them.

Checks test stored values as they are: a value is never cleansed again
before it is tested, which would hide the very fault being checked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.expressions import NOT_DEFINED, standardize
from strata.operators import quality as q
from strata.operators.cleanse import category_id_expr, product_number_expr
from strata.plans.gold import Star
from strata.plans.silver import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    LEGACY_ID_PREFIX,
    MARITAL_STATUS,
    PRODUCT_LINE,
    DEFAULT_AS_OF,
)
from strata.session import stored
from strata.sources.tables import finished

# Oldest plausible birthdate, and the range of plausible yyyymmdd integers.
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)
LOWEST_INT_DATE = 19000101
HIGHEST_INT_DATE = 20500101

# Text columns checked for padding, per raw extract.
PADDED_COLUMNS = {
    "crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                      "cst_gndr"],
    "crm_prd_info": ["prd_key", "prd_nm", "prd_line"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

# Code columns whose raw values are profiled, per raw extract.
CODE_COLUMNS = [
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
]

# Code columns, the code map their cleansing applies, per raw extract.
MAPPED_COLUMNS = [
    ("crm_cust_info", "cst_marital_status", MARITAL_STATUS),
    ("crm_cust_info", "cst_gndr", CRM_GENDER),
    ("crm_prd_info", "prd_line", PRODUCT_LINE),
    ("erp_cust_az12", "gen", ERP_GENDER),
    ("erp_loc_a101", "cntry", COUNTRY),
]

SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
GENDERS = ["Male", "Female", NOT_DEFINED]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- raw-layer checks -------------------------------------------------------------


def dq_null_keys(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Raw customer rows without a customer id."""
    return q.null_keys(bronze["crm_cust_info"], ["cst_id"])


def dq_duplicate_keys(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Record ids that repeat, or are NULL, in the raw customers and products."""
    return _union([
        q.duplicate_keys(bronze[t], key).select(
            F.lit(t).alias("table"), F.col(key).cast("bigint").alias("key_value"),
            "duplicate_records_count")
        for t, key in (("crm_cust_info", "cst_id"), ("crm_prd_info", "prd_id"))])


def dq_superseded_rows(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Older customer rows that the latest-row rule discards."""
    older = q.superseded_versions(bronze["crm_cust_info"], "cst_id", "cst_create_date")
    return older.select(F.col("cst_id").alias("duplicate_ids"),
                        F.col("cst_create_date").alias("reference_date"))


def dq_whitespace(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Padded text values of the raw customers, products and categories."""
    return _union([
        q.padded_values(bronze[t], cols, empty_counts=(t == "crm_cust_info"))
         .select(F.lit(t).alias("table"), "column_name", "value", "row_count")
        for t, cols in PADDED_COLUMNS.items()])


def dq_domain_values(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct raw values of each code column, with their row counts."""
    return _union([
        q.value_counts(bronze[t], [c]).select(
            F.lit(t).alias("table"), "column_name", "value", "row_count")
        for t, c in CODE_COLUMNS])


def dq_mapping_coverage(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Each raw code value beside the label cleansing gives it."""
    return _union([
        q.mapping_coverage(bronze[t], c, lambda v, m=mapping: standardize(v, m), NOT_DEFINED)
         .select(F.lit(t).alias("table"), F.lit(c).alias("column_name"),
                 "raw_value", "label", "defaulted")
        for t, c, mapping in MAPPED_COLUMNS])


def dq_numeric_range(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Raw product versions whose cost is missing or negative."""
    p = bronze["crm_prd_info"]
    return p.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select(
        "prd_id", "prd_key", "prd_cost")


def dq_date_validity(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Raw sales lines with integer dates that cannot be valid, one row per
    line and column."""
    pairs = bronze["crm_sales_details"].select(
        "sls_ord_num", "sls_prd_key", *SALES_DATES).unpivot(
        ["sls_ord_num", "sls_prd_key"], SALES_DATES, "column_name", "raw_value")
    return pairs.where(q.invalid_yyyymmdd(F.col("raw_value"), LOWEST_INT_DATE, HIGHEST_INT_DATE))


def dq_birthdate_range(bronze: Mapping[str, DataFrame],
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Raw birthdates in the future or implausibly far in the past."""
    b = F.col("bdate")
    problem = (F.when(b < F.lit(OLDEST_BIRTHDATE), "too_old")
                .when(b > F.lit(as_of), "future"))
    return (bronze["erp_cust_az12"].withColumn("problem", problem)
            .where(F.col("problem").isNotNull()).select("cid", "bdate", "gen", "problem"))


def dq_measure_consistency(bronze: Mapping[str, DataFrame],
                           silver: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct sales/quantity/price triples that break the rule, before and
    after cleansing."""
    return _union([
        q.measure_violations(layer["crm_sales_details"], "sls_sales", "sls_quantity",
                             "sls_price").select(F.lit(name).alias("layer"), "sls_sales",
                                                 "sls_quantity", "sls_price")
        for name, layer in (("bronze", bronze), ("silver", silver))])


def dq_load_counts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each raw extract."""
    return q.row_counts(bronze)


# --- silver-layer checks -------------------------------------------------------------


def dq_date_order(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Cleansed sales ordered after they shipped or fell due, and raw product
    versions ending before they start."""
    s = silver["crm_sales_details"]
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    after_ship, after_due = order > ship, order > due
    sales = s.where(F.coalesce(after_ship, F.lit(False)) | F.coalesce(after_due, F.lit(False))
                    ).select(
        F.lit("sales").alias("source"), F.col("sls_ord_num").alias("record_id"),
        order.alias("earlier_date"),
        F.when(F.coalesce(after_ship, F.lit(False)), ship).otherwise(due).alias("later_date"))
    p = bronze["crm_prd_info"]
    products = p.where(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        F.lit("products").alias("source"), F.col("prd_id").cast("string").alias("record_id"),
        F.col("prd_start_dt").alias("earlier_date"), F.col("prd_end_dt").alias("later_date"))
    return sales.unionByName(products)


def dq_missing_references(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Sales product keys and customer ids with no product or customer record."""
    s = silver["crm_sales_details"]
    products = q.missing_references(s, F.col("sls_prd_key"), silver["crm_prd_info"],
                                    F.col("prd_key"))
    customers = q.missing_references(s, F.col("sls_cust_id").cast("string"),
                                     silver["crm_cust_info"], F.col("cst_id").cast("string"))
    return _union([
        frame.select(F.lit(ref).alias("reference"), F.col("_dq_key").alias("missing_key"),
                     "line_count")
        for ref, frame in (("product", products), ("customer", customers))])


def dq_reconcile_counts(bronze: Mapping[str, DataFrame],
                        silver: Mapping[str, DataFrame]) -> DataFrame:
    """Raw against cleansed row counts per table; cleansing must not add rows."""
    return q.reconcile_counts(bronze, {t: silver[t] for t in bronze}).select(
        "table", "bronze_count", "silver_count", "difference", "passed")


def dq_join_fanout(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Customers and products that the dimension joins repeat."""
    customers = q.join_fanout(silver["crm_cust_info"], "cst_id", [
        ("cst_key", silver["erp_cust_az12"], "cid"), ("cst_key", silver["erp_loc_a101"], "cid")]).select(
        F.lit("customers").alias("dimension"), F.col("cst_id").cast("string").alias("business_key"), "row_count")
    current = silver["crm_prd_info"].where(F.col("prd_end_dt").isNull())
    products = q.join_fanout(current, "prd_key", [("cat_id", silver["erp_px_cat_g1v2"], "id")]).select(
        F.lit("products").alias("dimension"), F.col("prd_key").alias("business_key"), "row_count")
    return customers.unionByName(products)


def gender_conflicts(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Customer rows whose CRM and ERP genders are both known and differ."""
    c = silver["crm_cust_info"].select("cst_key", "cst_gndr")
    d = silver["erp_cust_az12"].select(F.col("cid"), "gen")
    joined = c.join(d, F.col("cst_key") == F.col("cid"), "left")
    return joined.where(F.col("cst_gndr").isNotNull() & F.col("gen").isNotNull()
                        & (F.col("cst_gndr") != F.col("gen")))


def dq_source_conflicts(silver: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    """A sample of customers whose CRM and ERP genders disagree, with the
    gender the model keeps."""
    new_gen = F.when(F.col("cst_gndr") != F.lit(NOT_DEFINED), F.col("cst_gndr")).otherwise(
        F.col("gen"))
    return (gender_conflicts(silver).select("cst_gndr", "gen", new_gen.alias("new_gen"))
            .orderBy("cst_gndr", "gen").limit(n))


def dq_key_format(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Cleansed ERP customer ids that still lack the CRM key format."""
    demo = silver["erp_cust_az12"].where(F.col("cid").startswith(LEGACY_ID_PREFIX))
    loc = silver["erp_loc_a101"].where(F.col("cid").contains("-"))
    return _union([
        frame.groupBy("cid").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table"), "cid", "row_count")
        for t, frame in (("erp_cust_az12", demo), ("erp_loc_a101", loc))])


# --- gold-layer checks ------------------------------------------------------------------------


def dq_orphan_rows(star: Star) -> DataFrame:
    """Fact rows that did not resolve to a customer or a product."""
    return q.null_keys(star.fact, ["customer_key", "product_key"]).select(
        "order_number", "customer_key", "product_key")


# --- suites -------------------------------------------------------------------------------------


def _summary(rows: list[tuple[str, str, DataFrame]], informational: set[str] = frozenset()
             ) -> DataFrame:
    """``(check, table, violations, passed)`` from per-table ``(check, violations)`` frames."""
    frames = [frame.select(F.col("check"), F.lit(table).alias("table"),
                           F.col("violations").cast("bigint").alias("violations"))
              for _, table, frame in rows]
    out = _union(frames)
    return out.withColumn(
        "passed", F.when(F.col("check").isin(list(informational) or [""]), F.lit(True))
                   .otherwise(F.col("violations") == 0))


def _count(check: str, frame: DataFrame) -> DataFrame:
    return frame.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check).alias("check"), "violations")


def dq_suite_gold(silver: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Five gold checks: fan-out in both dimensions, source conflicts
    (informational), the gender domain, and orphan sales."""
    dc, dp = star.dim_customers, star.dim_products
    rows = [
        ("customer_fanout", "dim_customers", _count("customer_fanout", q.fanout(dc, "customer_id"))),
        ("product_fanout", "dim_products", _count("product_fanout", q.fanout(dp, "product_number"))),
        ("gender_conflicts", "dim_customers", _count("gender_conflicts", gender_conflicts(silver))),
        ("gender_domain", "dim_customers", q.rule_counts(
            dc, {"gender_domain": q.outside_domain(F.col("gender"), GENDERS)})),
        ("orphan_sales", "fact_sales", q.rule_counts(
            star.fact, {"orphan_sales": F.col("customer_key").isNull()
                        | F.col("product_key").isNull()})),
    ]
    return _summary(rows, informational={"gender_conflicts"})


def dq_suite_silver(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame],
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The thirty silver checks, summarised per check and table.

    Row rules of one table are counted in one scan; key, reference, domain and
    count checks have their own aggregations. ``lines_with_missing_keys`` counts
    each sales line once whose product or customer is NULL or has no record.
    """
    c, p, s = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    d, loc, k = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    padded_cust = None
    for col in ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]:
        rule = q.is_padded(F.col(col), empty_counts=True)
        padded_cust = rule if padded_cust is None else padded_cust | rule
    reconcile = finished(dq_reconcile_counts(bronze, silver))  # one row per table

    def reconciled(table: str) -> DataFrame:
        return reconcile.where(F.col("table") == table).select(
            F.lit("row_count_not_increased").alias("check"),
            F.when(F.col("difference") < 0, -F.col("difference")).otherwise(0).alias("violations"))

    # Keys that resolve to nothing: found once for three checks.
    missing = stored(dq_missing_references(silver), "missing-references")
    no_product, no_customer = (
        missing.where(F.col("reference") == ref).select(F.col("missing_key").alias(f"no_{ref}"))
        for ref in ("product", "customer"))
    product, customer = F.col("sls_prd_key"), F.col("sls_cust_id").cast("string")
    unresolved = (s.select("sls_prd_key", "sls_cust_id")
                  .join(no_product, product == F.col("no_product"), "left")
                  .join(no_customer, customer == F.col("no_customer"), "left")
                  .where(product.isNull() | customer.isNull() | F.col("no_product").isNotNull()
                         | F.col("no_customer").isNotNull()))
    cust_rules = q.rule_counts(c, {
        "null_ids": F.col("cst_id").isNull(),
        "padded_text": padded_cust,
        "gender_domain": q.outside_domain(F.col("cst_gndr"), GENDERS),
        "marital_status_domain": q.outside_domain(
            F.col("cst_marital_status"), ["Married", "Single", NOT_DEFINED]),
    })
    prd_rules = q.rule_counts(p, {
        "padded_text": q.is_padded(F.col("prd_nm")) | q.is_padded(F.col("prd_key"))
                       | q.is_padded(F.col("cat_id")),
        "cost_missing_or_negative": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
        "product_line_domain": q.outside_domain(
            F.col("prd_line"), list(dict.fromkeys(PRODUCT_LINE.values())) + [NOT_DEFINED]),
        "end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt"),
    })
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    low, high = F.lit(dt.date(1900, 1, 1)), F.lit(dt.date(2050, 1, 1))
    bad_date = None
    for dcol in (order, ship, due):
        rule = dcol.isNotNull() & ((dcol < low) | (dcol > high))
        bad_date = rule if bad_date is None else bad_date | rule
    sls_rules = q.rule_counts(s, {
        "padded_order_numbers": q.is_padded(F.col("sls_ord_num")),
        "dates_out_of_range": bad_date,
        "order_after_ship_or_due": (order > ship) | (order > due),
        "measures_inconsistent": F.col("sls_sales").isNull() | F.col("sls_quantity").isNull()
        | F.col("sls_price").isNull() | (F.col("sls_sales") <= 0) | (F.col("sls_quantity") <= 0)
        | (F.col("sls_price") <= 0)
        | (F.col("sls_sales") != F.col("sls_quantity") * F.col("sls_price")),
    })
    demo_rules = q.rule_counts(d, {
        "legacy_id_prefix": F.col("cid").startswith(LEGACY_ID_PREFIX),
        "future_birthdates": F.col("bdate") > F.lit(as_of),
        "gender_domain": q.outside_domain(F.col("gen"), GENDERS),
    })
    loc_rules = q.rule_counts(loc, {
        "country_domain": q.outside_domain(
            F.col("cntry"), list(dict.fromkeys(COUNTRY.values())) + [NOT_DEFINED]),
    })
    cat_rules = q.rule_counts(k, {
        "padded_text": q.is_padded(F.col("cat")) | q.is_padded(F.col("subcat"))
                       | q.is_padded(F.col("maintenance")),
    })
    loc_missing = loc.join(c.select(F.col("cst_key").alias("_k")), F.col("cid") == F.col("_k"),
                           "left_anti")
    rows = [
        ("", "crm_cust_info", cust_rules),
        ("", "crm_cust_info", _count("duplicate_ids", q.duplicate_keys(c, "cst_id"))),
        ("", "crm_cust_info", q.superseded_count(c, "cst_id").select(
            F.lit("superseded_ids").alias("check"), "violations")),
        ("", "crm_cust_info", reconciled("crm_cust_info")),
        ("", "crm_prd_info", prd_rules),
        ("", "crm_prd_info", _count("duplicate_or_null_ids", q.duplicate_keys(p, "prd_id"))),
        ("", "crm_prd_info", reconciled("crm_prd_info")),
        ("", "crm_sales_details", sls_rules),
        ("", "crm_sales_details", _count("lines_with_missing_keys", unresolved)),
        ("", "crm_sales_details", missing.where(F.col("reference") == "product").agg(
            F.count(F.lit(1)).alias("violations")).select(
            F.lit("missing_products").alias("check"), "violations")),
        ("", "crm_sales_details", missing.where(F.col("reference") == "customer").agg(
            F.count(F.lit(1)).alias("violations")).select(
            F.lit("missing_customers").alias("check"), "violations")),
        ("", "crm_sales_details", reconciled("crm_sales_details")),
        ("", "erp_cust_az12", demo_rules),
        ("", "erp_cust_az12", reconciled("erp_cust_az12")),
        ("", "erp_loc_a101", loc_rules),
        ("", "erp_loc_a101", _count("ids_missing_from_customers", loc_missing)),
        ("", "erp_loc_a101", reconciled("erp_loc_a101")),
        ("", "erp_px_cat_g1v2", cat_rules),
        ("", "erp_px_cat_g1v2", reconciled("erp_px_cat_g1v2")),
    ]
    return _summary(rows)


def dq_suite_bronze(bronze: Mapping[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF
                    ) -> DataFrame:
    """Twenty-four raw-layer profiling checks, summarised per check and table.

    Violations are expected in raw data (they are what cleansing repairs), so
    ``passed`` only records whether a check found nothing.
    """
    c, p, s = bronze["crm_cust_info"], bronze["crm_prd_info"], bronze["crm_sales_details"]
    d, loc, k = bronze["erp_cust_az12"], bronze["erp_loc_a101"], bronze["erp_px_cat_g1v2"]

    def padded_any(cols: list[str], empty: bool = False) -> Column:
        rule = None
        for col in cols:
            r = q.is_padded(F.col(col), empty_counts=empty)
            rule = r if rule is None else rule | r
        return rule

    def unmapped(col: str, mapping: dict[str, str]) -> Column:
        return standardize(F.col(col), mapping) == F.lit(NOT_DEFINED)

    invalid_int = None
    for dcol in SALES_DATES:
        r = q.invalid_yyyymmdd(F.col(dcol), LOWEST_INT_DATE, HIGHEST_INT_DATE)
        invalid_int = r if invalid_int is None else invalid_int | r
    a, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    order_d = F.try_to_date(F.col("sls_order_dt").cast("string"), "yyyyMMdd")
    ship_d = F.try_to_date(F.col("sls_ship_dt").cast("string"), "yyyyMMdd")
    due_d = F.try_to_date(F.col("sls_due_dt").cast("string"), "yyyyMMdd")
    # Sales keys are compared with product numbers as cleansing splits them.
    prd_numbers = p.select(product_number_expr("prd_key").alias("_p")).distinct()
    cats = k.select(F.col("id").alias("_k"))
    crm_keys = c.select(F.col("cst_key").alias("_c")).where(F.col("_c").isNotNull())
    rows = [
        ("", "crm_cust_info", q.rule_counts(c, {
            "padded_text": padded_any(PADDED_COLUMNS["crm_cust_info"], empty=True),
            "marital_status_unmapped": unmapped("cst_marital_status", MARITAL_STATUS),
            "gender_unmapped": unmapped("cst_gndr", CRM_GENDER),
        })),
        ("", "crm_cust_info", _count("duplicate_or_null_ids", q.duplicate_keys(c, "cst_id"))),
        ("", "crm_cust_info", q.superseded_count(c, "cst_id").select(
            F.lit("superseded_ids").alias("check"), "violations")),
        ("", "crm_prd_info", q.rule_counts(p, {
            "padded_text": padded_any(PADDED_COLUMNS["crm_prd_info"]),
            "cost_missing_or_negative": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "product_line_unmapped": unmapped("prd_line", PRODUCT_LINE),
            "end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt"),
        })),
        ("", "crm_prd_info", _count("duplicate_or_null_ids", q.duplicate_keys(p, "prd_id"))),
        ("", "crm_prd_info", _count("categories_missing", p.select(
            category_id_expr("prd_key").alias("_id")).distinct().join(
            cats, F.col("_id") == F.col("_k"), "left_anti"))),
        ("", "crm_sales_details", q.rule_counts(s, {
            "null_keys": F.col("sls_prd_key").isNull() | F.col("sls_cust_id").isNull(),
            "padded_order_numbers": q.is_padded(F.col("sls_ord_num")),
            "invalid_int_dates": invalid_int,
            "order_after_ship_or_due": (order_d > ship_d) | (order_d > due_d),
            "measures_inconsistent": a.isNull() | qty.isNull() | price.isNull() | (a <= 0)
            | (qty <= 0) | (price <= 0) | (a.cast("bigint") != qty.cast("bigint") * price),
        })),
        ("", "crm_sales_details", _count("missing_references", q.missing_references(
            s, F.col("sls_prd_key"), prd_numbers, F.col("_p")).select("line_count").union(q.missing_references(
                s, F.col("sls_cust_id"), c, F.col("cst_id")).select("line_count")))),
        ("", "erp_cust_az12", q.rule_counts(d, {
            "birthdate_out_of_range": (F.col("bdate") < F.lit(OLDEST_BIRTHDATE))
            | (F.col("bdate") > F.lit(as_of)),
            "gender_unmapped": unmapped("gen", ERP_GENDER),
        })),
        ("", "erp_cust_az12", _count("ids_missing_from_customers", d.select(
            F.when(F.col("cid").startswith(LEGACY_ID_PREFIX),
                   F.substring("cid", len(LEGACY_ID_PREFIX) + 1, 1 << 30))
             .otherwise(F.col("cid")).alias("_id")).join(
            crm_keys, F.col("_id") == F.col("_c"), "left_anti"))),
        ("", "erp_loc_a101", q.rule_counts(loc, {
            "country_unmapped": unmapped("cntry", COUNTRY),
        })),
        ("", "erp_loc_a101", _count("ids_missing_from_customers", loc.select(
            F.replace(F.col("cid"), F.lit("-"), F.lit("")).alias("_id")).join(
            crm_keys, F.col("_id") == F.col("_c"), "left_anti"))),
        ("", "erp_px_cat_g1v2", q.rule_counts(k, {
            "padded_text": padded_any(PADDED_COLUMNS["erp_px_cat_g1v2"]),
            "maintenance_domain": q.outside_domain(F.col("maintenance"), ["Yes", "No"]),
        })),
    ]
    return _summary(rows)
