"""Generic data-quality operators.

Each returns the offending rows or values, so a check "passes" when its
result is empty. They take column names and thresholds as arguments and
know nothing about the sales schemas.

To check many columns at once, columns are unpivoted into
``(column_name, value)`` pairs in one scan rather than one scan per column.
``rule_counts`` fuses any number of row rules over one table into a single
aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where any of ``keys`` is NULL, all columns unchanged."""
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return df.where(cond)


def duplicate_keys(df: DataFrame, key: str, count_name: str = "duplicate_records_count"
                   ) -> DataFrame:
    """Key values held by more than one row, and the NULL key if present,
    with their row counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
              .where((F.col(count_name) > 1) | F.col(key).isNull()))


def superseded_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """``(key, version)`` of each row that is not the latest of its key.

    A NULL version is the latest; rows with a NULL key are ignored. Rows are
    counted per version and input partition, one is taken off the latest, and
    the rest written out again, so that no task holds all rows of a key.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key, version, F.spark_partition_id().alias("_part"))
              .agg(F.count(F.lit(1)).alias("_n")))
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.col(version).desc_nulls_first(), "_part"))
    older = counts.withColumn("_older", F.col("_n") - (place == 1).cast("int")).where(F.col("_older") > 0)
    return older.select(key, version, F.explode(F.sequence(F.lit(1), F.col("_older")))).select(key, version)


def superseded_count(df: DataFrame, key: str) -> DataFrame:
    """One row with the number of ``violations``: rows beyond the first of each non-NULL key."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations")))


def melt(df: DataFrame, cols: Sequence[str], name: str = "column_name",
         value: str = "value", ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` (cast to text) into ``(ids..., name, value)`` rows."""
    as_text = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot(list(ids), list(cols), name, value)


def value_counts(df: DataFrame, cols: Sequence[str],
                 keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(column_name, value, row_count)`` for each distinct value of each
    column (NULL included), optionally only values where ``keep(value)``."""
    pairs = melt(df, cols)
    if keep is not None:
        pairs = pairs.where(keep(F.col("value")))
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def is_padded(value: Column, empty_counts: bool = False) -> Column:
    """The value has leading or trailing spaces (U+0020 only); with
    ``empty_counts`` the empty string is flagged too. NULL is never flagged."""
    padded = value.isNotNull() & (value != F.trim(value))
    if empty_counts:
        padded = padded | (value == F.lit(""))
    return F.coalesce(padded, F.lit(False))


def padded_values(df: DataFrame, cols: Sequence[str], empty_counts: bool = False) -> DataFrame:
    """Distinct padded values per column, with their row counts."""
    return value_counts(df, cols, lambda v: is_padded(v, empty_counts))


def outside_domain(value: Column, allowed: Sequence[str]) -> Column:
    """NULL-aware test that a value is not one of ``allowed`` (NULL is outside)."""
    return value.isNull() | ~value.isin(list(allowed))


def mapping_coverage(df: DataFrame, col: str, label: Callable[[Column], Column],
                     default: str) -> DataFrame:
    """Each distinct raw value beside the label a mapping gives it."""
    values = df.select(F.col(col).alias("raw_value")).distinct()
    labelled = values.withColumn("label", label(F.col("raw_value")))
    return labelled.withColumn("defaulted", F.col("label") == F.lit(default))


def invalid_yyyymmdd(value: Column, low: int, high: int) -> Column:
    """An integer date that cannot be valid: not above 0, not 8 digits long,
    or outside ``[low, high]``. NULL is not invalid."""
    return F.coalesce(
        (value <= 0) | (F.length(value.cast("string")) != 8) | (value < low) | (value > high),
        F.lit(False))


def measure_violations(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct ``(amount, quantity, price)`` triples breaking
    ``amount = quantity * price``, or with any of them NULL or not above 0."""
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    broken = (a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
              | (a.cast("bigint") != q.cast("bigint") * p.cast("bigint")))
    return df.where(broken).select(amount, quantity, price).distinct()


def missing_references(child: DataFrame, child_key: Column, parent: DataFrame,
                       parent_key: Column, count_name: str = "line_count") -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with how many child
    rows carry each. A NULL parent key never hides an orphan.

    The child is counted per key first (combined map-side), so only distinct
    keys meet the parent.
    """
    counts = (child.where(child_key.isNotNull()).groupBy(child_key.alias("_dq_key"))
                   .agg(F.count(F.lit(1)).alias(count_name)))
    parents = parent.select(parent_key.alias("_dq_pkey")).where(F.col("_dq_pkey").isNotNull())
    return counts.join(parents, F.col("_dq_key") == F.col("_dq_pkey"), "left_anti")


def row_counts(tables: Mapping[str, DataFrame], name: str = "table",
               count_name: str = "row_count") -> DataFrame:
    """One ``(table, row_count)`` row per table, in the given order."""
    frames = [df.agg(F.count(F.lit(1)).alias(count_name)).select(F.lit(t).alias(name), count_name)
              for t, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reconcile_counts(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
                     ) -> DataFrame:
    """Row counts before and after a step, per table; passes when rows were
    not added. A failing table still gives a row."""
    b = row_counts(before, count_name="bronze_count")
    a = row_counts(after, count_name="silver_count")
    return (b.join(a, "table", "full")
             .withColumn("difference", F.col("bronze_count") - F.col("silver_count"))
             .withColumn("passed", F.coalesce(F.col("difference") >= 0, F.lit(False))))


def fanout(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values appearing on more than one row."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def join_fanout(df: DataFrame, key: str, lookups: Sequence[tuple[str, DataFrame, str]],
                count_name: str = "row_count") -> DataFrame:
    """Key values that left joins would put on more than one row, without joining.

    ``lookups`` lists the joins as (column of ``df``, other table, its column).
    Matches are counted per value on each side and multiplied, so the work does
    not grow with the rows that a join would repeat.
    """
    columns = list(dict.fromkeys([key, *(column for column, *_ in lookups)]))
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
    for i, (column, other, other_key) in enumerate(lookups):
        matches = (other.where(F.col(other_key).isNotNull()).groupBy(F.col(other_key).alias(f"_key{i}"))
                   .agg(F.count(F.lit(1)).alias(f"_matches{i}")).where(F.col(f"_matches{i}") > 1))
        counts = counts.join(matches, F.col(column) == F.col(f"_key{i}"), "left").withColumn(
            count_name, F.col(count_name) * F.coalesce(f"_matches{i}", F.lit(1)))
    return (counts.groupBy(key).agg(F.sum(count_name).cast("bigint").alias(count_name))
            .where(F.col(count_name) > 1))


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``(check, violations)`` for many row rules over one table, in one scan."""
    agg = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name)
                   for name, rule in rules.items()])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("violations"))
        for name in rules])).alias("r"))
    return stacked.select("r.check", "r.violations")
