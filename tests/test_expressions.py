"""Calendar, rounding and text expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.expressions import (
    complete_months,
    complete_years,
    full_name,
    int_div,
    percent_text,
    ratio,
)

D = dt.date


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0].v


def test_complete_months(spark):
    pairs = [(D(2021, 1, 31), D(2021, 2, 28), 0), (D(2020, 2, 29), D(2021, 2, 28), 11),
             (D(2020, 1, 15), D(2021, 1, 15), 12), (D(2020, 1, 15), D(2021, 1, 14), 11)]
    for a, b, want in pairs:
        assert one(spark, complete_months(F.lit(a), F.lit(b))) == want


def test_complete_years_is_an_age(spark):
    as_of = F.lit(D(2025, 1, 1))
    assert one(spark, complete_years(F.lit(D(2005, 1, 1)), as_of)) == 20
    assert one(spark, complete_years(F.lit(D(2005, 1, 2)), as_of)) == 19


def test_int_div_truncates_and_tolerates_zero(spark):
    assert one(spark, int_div(F.lit(11), F.lit(4))) == 2
    assert one(spark, int_div(F.lit(-101), F.lit(2))) == -50
    assert one(spark, int_div(F.lit(7), F.lit(0))) is None


def test_ratio_rounds_half_away_from_zero(spark):
    assert one(spark, ratio(F.lit(1234549), F.lit(10000000), 5)) == Decimal("0.12345")
    assert one(spark, ratio(F.lit(1234549 - 10000000), F.lit(10000000), 2, times=100)) \
        == Decimal("-87.65")
    assert one(spark, ratio(F.lit(1), F.lit(8), 2, times=100)) == Decimal("12.50")
    assert one(spark, ratio(F.lit(-5), F.lit(1000), 2)) == Decimal("-0.01")
    assert one(spark, ratio(F.lit(5), F.lit(0), 2)) is None


def test_percent_text_and_names(spark):
    assert one(spark, percent_text(ratio(F.lit(1), F.lit(8), 2, times=100))) == "12.50%"
    assert one(spark, percent_text(ratio(F.lit(7), F.lit(10000), 2, times=100))) == "0.07%"
    assert one(spark, percent_text(F.lit(None).cast("decimal(38,2)"))) == "%"
    assert one(spark, full_name(F.lit(None).cast("string"), F.lit("Lee"))) == " Lee"
    assert one(spark, full_name(F.lit(None).cast("string"), F.lit(None).cast("string"))) == " "
