"""Column expressions shared by the cleansing rules, analyses and reports.

All are compositions of Spark's built-in functions, so they stay inside
whole-stage code generation. They pin down the arithmetic the warehouse
promises:

- Calendar months and years count *complete* periods: 31 January to
  28 February is 0 months.
- Integer division truncates toward zero, and any division by zero or NULL
  yields NULL instead of failing the query.
- Ratios are exact decimals rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_DEFINED = "Not Defined"

# Exact operand type for ratios: a decimal(19,0) quotient keeps 19 fraction
# digits, enough to round any ratio of 64-bit sums correctly.
_EXACT = "decimal(19,0)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complete_months(start: Column | str, end: Column | str) -> Column:
    """Number of complete calendar months from ``start`` to ``end``.

    12 * (year difference) + (month difference), less one when the end's day
    of month is before the start's.
    """
    a, b = col_(start), col_(end)
    return (F.lit(12) * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)
            - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0))


def complete_years(start: Column | str, end: Column | str) -> Column:
    """Number of complete years from ``start`` to ``end`` (an age)."""
    return F.floor(complete_months(start, end) / 12).cast("int")


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero, as bigint; NULL when dividing
    by 0 or NULL (``div`` truncates toward zero for integral operands).
    """
    return F.call_function("div", col_(numerator), F.nullif(col_(denominator), F.lit(0)))


def ratio(numerator: Column | str, denominator: Column | str, scale: int,
          times: int = 1) -> Column:
    """``numerator * times / denominator`` as an exact decimal rounded half
    away from zero to ``scale`` places; NULL when the denominator is 0 or NULL.
    """
    num = col_(numerator).cast(_EXACT)
    if times != 1:
        num = num * F.lit(times).cast("decimal(4,0)")
    den = F.nullif(col_(denominator).cast(_EXACT), F.lit(0).cast(_EXACT))
    return F.round(num / den, scale).cast(f"decimal(38,{scale})")


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``, reading a NULL part as an empty string."""
    return F.concat(F.coalesce(col_(first), F.lit("")), F.lit(" "),
                    F.coalesce(col_(last), F.lit("")))


def percent_text(share: Column | str) -> Column:
    """A decimal(…,2) percentage as text with two decimals and a '%' sign.

    NULL becomes a bare ``'%'``.
    """
    return F.concat(F.coalesce(col_(share).cast("decimal(38,2)").cast("string"), F.lit("")),
                    F.lit("%"))


def standardize(value: Column | str, mapping: Mapping[str, str],
                default: str = NOT_DEFINED) -> Column:
    """Map ``upper(trim(value))`` through ``mapping``; anything else, NULL and
    blanks included, becomes ``default``.

    Only the space character is trimmed, as the sources pad with spaces.
    """
    key = F.upper(F.trim(col_(value)))
    by_label: dict[str, list[str]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code.upper())
    expr = None
    for label, codes in by_label.items():
        cond = key.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def yyyymmdd_to_date(value: Column | str, lenient: bool = True) -> Column:
    """Convert a ``yyyymmdd`` integer to a date.

    With ``lenient`` a value that is NULL, not above 0, not exactly eight
    digits, or not a real calendar date becomes NULL. Without it the value is
    parsed as it is (an invalid value fails under ANSI mode).
    """
    raw = col_(value)
    if not lenient:
        return F.to_date(raw.cast("string"), "yyyyMMdd")
    # Integer arithmetic instead of text parsing: split the digits, check the
    # month and the day against the month's length, then build the date.
    year, month, day = F.floor(raw / 10000), F.floor(raw / 100) % 100, raw % 100
    eight_digits = raw.between(10000000, 99999999)
    plausible = eight_digits & month.between(1, 12) & (day >= 1)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day <= month_days, F.make_date(year, month, day)))
