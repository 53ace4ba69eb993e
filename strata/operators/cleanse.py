"""Cleansing and conforming operators.

Each operator is either a column expression builder (``*_expr``), for use
inside one ``select`` so every rule reads the *raw* input values, or a
``DataFrame -> DataFrame`` function. None needs a UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.expressions import NOT_DEFINED, col_, int_div

# --- row selection ---------------------------------------------------------


def latest_first_order(date: str, tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Ordering that puts the latest ``date`` first, a NULL date before every
    date, then ``tie_breakers`` ascending so the pick is deterministic."""
    return [F.col(date).desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_breakers]


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                name: str = "_rank") -> DataFrame:
    """Number the rows of each key group 1, 2, ... in ``order_by`` order."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(window))


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group in ``order_by`` order; rows with a
    NULL key are dropped.

    Spark plans ``row_number() == 1`` with a partial group limit before the
    shuffle, so even a key holding a large share of the rows is cut down to
    one row per map task before it moves.
    """
    not_null = df.na.drop(how="any", subset=list(keys))
    ranked = rank_within(not_null, keys, order_by, "_keep_rank")
    return ranked.where(F.col("_keep_rank") == 1).drop("_keep_rank")


# --- text --------------------------------------------------------------------


def trim_expr(value: Column | str) -> Column:
    """Strip leading and trailing space characters; other whitespace stays."""
    return F.trim(col_(value))


def strip_prefix_expr(value: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive); other values unchanged."""
    v = col_(value)
    return F.when(v.startswith(prefix), F.substring(v, len(prefix) + 1, 1 << 30)).otherwise(v)


def remove_chars_expr(value: Column | str, chars: str) -> Column:
    """Remove every occurrence of ``chars``."""
    return F.replace(col_(value), F.lit(chars), F.lit(""))


# --- keys and defaults ---------------------------------------------------------


def category_id_expr(composite_key: Column | str, width: int = 5) -> Column:
    """Characters 1..width of a composite product key, with '-' as '_'."""
    return F.replace(F.substring(col_(composite_key), 1, width), F.lit("-"), F.lit("_"))


def product_number_expr(composite_key: Column | str, start: int = 7) -> Column:
    """A composite product key from character ``start`` to the end."""
    return F.substring(col_(composite_key), start, 1 << 30)


def prefer_source_expr(master: Column | str, fallback: Column | str,
                       unknown: str = NOT_DEFINED) -> Column:
    """The master value unless it is ``unknown``; then the fallback; then ``unknown``."""
    m = col_(master)
    return F.coalesce(F.when(m != F.lit(unknown), m), col_(fallback), F.lit(unknown))


# --- dates ----------------------------------------------------------------------


def validity_end_expr(keys: Sequence[str], start: str, tie_breakers: Sequence[str] = ()) -> Column:
    """End of a version's validity: the next version's start minus one day.

    Versions of a key are ordered by ``start`` ascending with NULL last, then
    ``tie_breakers``. The last version, and one followed by a NULL start, gets
    NULL.
    """
    order = [F.col(start).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    window = Window.partitionBy(*keys).orderBy(*order)
    return F.date_sub(F.lead(F.col(start), 1).over(window), 1)


def null_after_expr(value: Column | str, as_of: Column) -> Column:
    """NULL for a date after ``as_of``; other dates, however old, unchanged."""
    v = col_(value)
    return F.when(v <= as_of, v)


# --- measures ----------------------------------------------------------------------


def repaired_amount_expr(amount: str, quantity: str, price: str) -> Column:
    """Sales amount repaired from quantity and price.

    ``quantity * |price|`` when the amount is NULL, not above zero, or differs
    from that product while the price is known; otherwise the amount. Reads
    the raw columns.
    """
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    expected = F.try_multiply(q, F.abs(p))
    broken = a.isNull() | (a <= 0) | (p.isNotNull() & (a != expected))
    return F.when(broken, expected).otherwise(a)


def repaired_price_expr(amount: str, quantity: str, price: str) -> Column:
    """Unit price repaired from amount and quantity.

    ``amount div quantity`` (truncated toward zero; NULL for a zero quantity)
    when the price is NULL or not above zero; otherwise the price. Reads the
    raw columns.
    """
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    return F.when(p.isNull() | (p <= 0), int_div(a, q).cast("int")).otherwise(p)
