"""From the revenue that the source system sent to the revenue in the reports, step by step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.cleanse import repaired_amount_expr
from strata.session import stored


def _step(name: str, lines: Column, amount: Column) -> Column:
    return F.struct(F.lit(name).alias("step"), F.coalesce(lines, F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce(amount, F.lit(0)).cast("bigint").alias("amount"))


def _steps(totals: DataFrame) -> DataFrame:
    """One row for each step in the columns of a one-row aggregate."""
    return totals.select(F.explode(F.array(*totals.columns)).alias("s")).select("s.*")


def repeated_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` that it holds more than once, each once, with their number in ``lines``.

    Rows are first counted by a hash, which is all that is shuffled of most of
    them. Only those that share theirs are then compared in full.
    """
    row_hash = F.xxhash64(*df.columns)
    shared = stored(df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"),
                    "shared-hashes")
    return (df.join(shared, row_hash == F.col("_hash"), "left_semi").groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("lines")).where("lines > 1"))


def revenue_reconciliation(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and amount of each step between the raw sales lines and the reports.

    ``source`` and the repairs (``amount_missing``, ``amount_not_positive``,
    ``amount_mismatch``) and ``fanout`` (lines that match a customer or product
    held twice) add up to ``fact``; ``fact`` and ``undated`` to ``reports``.
    ``repeated`` tells how much of the source are lines sent again; they stay
    in. Missing amounts count as 0, and every step has its row.
    """
    sent, more = F.col("sls_sales"), F.col("lines") - 1
    clean = repaired_amount_expr("sls_sales", "sls_quantity", "sls_price").cast("int")
    raw_amount = F.coalesce(sent, F.lit(0)).cast("bigint")
    clean_amount = F.coalesce(clean, F.lit(0)).cast("bigint")

    def repair(name: str, which: Column) -> Column:
        return _step(name, F.count_if(which), F.sum(F.when(which, clean_amount - raw_amount))).alias(name)

    before = raw_sales.agg(
        _step("source", F.count(F.lit(1)), F.sum(raw_amount)).alias("source"),
        repair("amount_missing", sent.isNull()),
        repair("amount_not_positive", sent <= 0),
        repair("amount_mismatch", (sent > 0) & ~clean.eqNullSafe(sent)),
        _step("fanout", -F.count(F.lit(1)), -F.sum(clean_amount)).alias("fanout"))
    repeats = repeated_rows(raw_sales).agg(_step("repeated", F.sum(more), F.sum(raw_amount * more)).alias("repeated"))

    amount, undated = F.col("sales_amount").cast("bigint"), F.col("order_date").isNull()
    after = fact.agg(
        # With the lines before the joins taken off above, what the joins added is left.
        _step("fanout", F.count(F.lit(1)), F.sum(amount)).alias("fanout"),
        _step("fact", F.count(F.lit(1)), F.sum(amount)).alias("fact"),
        _step("undated", F.count_if(undated), -F.sum(F.when(undated, amount))).alias("undated"),
        _step("reports", F.count_if(~undated), F.sum(F.when(~undated, amount))).alias("reports"))
    return _steps(before).unionByName(_steps(repeats)).unionByName(_steps(after)).groupBy("step").agg(
        F.sum("line_count").alias("line_count"), F.sum("amount").alias("amount"))
