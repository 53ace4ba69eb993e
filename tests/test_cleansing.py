"""Cleansing rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from strata.plans.silver import (
    silver_customers,
    silver_demographics,
    silver_locations,
    silver_products,
    silver_sales,
)
from strata.sources.schemas import (
    CRM_CUST_INFO,
    CRM_PRD_INFO,
    CRM_SALES_DETAILS,
    ERP_CUST_AZ12,
    ERP_LOC_A101,
)

D = dt.date


def sales_rows(spark, rows):
    full = [("SO1", "P-1", 1, 20200101, 20200105, 20200110, a, q, p) for a, q, p in rows]
    return silver_sales(spark.createDataFrame(full, CRM_SALES_DETAILS))


def test_measure_repair_truth_table(spark):
    cases = [  # raw sales, quantity, raw price -> sales, price
        ((100, 2, 50), (100, 50)),
        ((None, 2, 50), (100, 50)),
        ((0, 2, 50), (100, 50)),
        ((-100, 2, 50), (100, 50)),
        ((90, 2, 50), (100, 50)),
        ((100, 2, None), (100, 50)),
        ((100, 2, -50), (100, 50)),
        ((101, 2, None), (101, 50)),
        ((90, 2, -50), (100, 45)),
        ((100, 2, 0), (0, 50)),
        ((None, 2, -50), (100, None)),
        ((-101, 2, None), (None, -50)),
        ((None, 2, None), (None, None)),
        ((100, None, 50), (100, 50)),
        ((100, 0, 50), (0, 50)),
    ]
    got = sales_rows(spark, [c[0] for c in cases]).select("sls_sales", "sls_price").collect()
    assert [tuple(r) for r in got] == [c[1] for c in cases]


def test_order_dates_lenient_ship_dates_parsed(spark):
    rows = [("SO1", "P", 1, v, 20101230, 20110105, 10, 1, 10)
            for v in (20101229, 0, 12345, None, 20190231, 1234567, -2019010)]
    got = silver_sales(spark.createDataFrame(rows, CRM_SALES_DETAILS)).collect()
    assert [r.sls_order_dt for r in got] == [D(2010, 12, 29)] + [None] * 6
    assert {r.sls_ship_dt for r in got} == {D(2010, 12, 30)}
    assert {r.dwh_create_date for r in got} == {dt.datetime(2025, 1, 1)}


def test_latest_customer_row_null_date_wins(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee ", " s ", "f", D(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "M", "M", D(2021, 1, 1)),
        (1, "CU1", "Newest", None, "Married", "Male", None),
        (None, "CU9", "No", "Id", "M", "M", D(2020, 1, 1)),
        (2, "CU2 ", "\tTab", "", "", None, D(2020, 1, 1)),
    ]
    got = {r.cst_id: r for r in silver_customers(
        spark.createDataFrame(rows, CRM_CUST_INFO)).collect()}
    assert set(got) == {1, 2}
    assert got[1].cst_firstname == "Newest" and got[1].cst_lastname is None
    assert got[1].cst_marital_status == "Not Defined" and got[1].cst_gndr == "Not Defined"
    assert got[2].cst_key == "CU2 "
    assert got[2].cst_firstname == "\tTab"
    assert got[2].cst_marital_status == "Not Defined"


def test_customer_codes_trimmed_and_upper_cased(spark):
    rows = [(i, f"CU{i}", "a", "b", m, g, D(2020, 1, 1))
            for i, (m, g) in enumerate([(" s ", " f "), ("m", "M"), ("S", "x")])]
    got = sorted(silver_customers(spark.createDataFrame(rows, CRM_CUST_INFO)).collect())
    assert [(r.cst_marital_status, r.cst_gndr) for r in got] == [
        ("Single", "Female"), ("Married", "Male"), ("Single", "Not Defined")]


def test_product_split_cost_line_and_validity(spark):
    rows = [
        (1, "AB-CD-X-1", "one", None, "m ", D(2020, 1, 1), D(2019, 1, 1)),
        (2, "AB-CD-X-1", "two", -5, "s", D(2020, 3, 1), None),
        (3, "AB-CD-X-1", "three", 7, "", None, None),
        (4, "EF-GH-X-1", "four", 9, None, D(2021, 1, 1), D(2022, 1, 1)),
    ]
    got = {r.prd_id: r for r in silver_products(
        spark.createDataFrame(rows, CRM_PRD_INFO)).collect()}
    assert (got[1].cat_id, got[1].prd_key) == ("AB_CD", "X-1")
    assert got[1].prd_cost == 0 and got[2].prd_cost == -5
    assert got[1].prd_line == "Mountain" and got[2].prd_line == "Other Sales"
    assert got[3].prd_line == "Not Defined" and got[4].prd_line == "Not Defined"
    assert got[1].prd_end_dt == D(2020, 2, 29)
    assert got[2].prd_end_dt is None  # followed by a NULL start
    assert got[3].prd_end_dt is None and got[4].prd_end_dt is None


def test_demographics_prefix_future_and_gender(spark):
    rows = [("NASX1", D(2025, 1, 1), " male "), ("nasX1", D(2025, 1, 2), "FEMALE"),
            ("NASNASX1", D(1900, 1, 1), "x"), ("X2", None, None)]
    got = silver_demographics(spark.createDataFrame(rows, ERP_CUST_AZ12)).collect()
    assert [r.cid for r in got] == ["X1", "nasX1", "NASX1", "X2"]
    assert [r.bdate for r in got] == [D(2025, 1, 1), None, D(1900, 1, 1), None]
    assert [r.gen for r in got] == ["Male", "Female", "Not Defined", "Not Defined"]


def test_locations_dashes_and_countries(spark):
    rows = [("CU-1", " de "), ("CU-2-", "Spain"), ("CU3", "usa"), ("CU4", " "), ("CU5", None)]
    got = silver_locations(spark.createDataFrame(rows, ERP_LOC_A101)).collect()
    assert [r.cid for r in got] == ["CU1", "CU2", "CU3", "CU4", "CU5"]
    assert [r.cntry for r in got] == ["Germany", "Not Defined", "United States",
                                      "Not Defined", "Not Defined"]
