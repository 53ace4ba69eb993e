"""Column profiles: what each column of a table holds, counted over all rows.

Each column is first reduced to its distinct values with their counts. That
step reads one column, keeps its type, and adds up a frequent value in every
map task before it moves. No row is copied for other columns, and no task holds
all values of a column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_column(df: DataFrame, column: str) -> DataFrame:
    """One row on ``column``: NULLs, distinct values, range, most frequent value and longest text.

    Values are ordered as their type is (text by its bytes) and given as text.
    Equally frequent values: the smallest is named. A column without values has
    zero counts and NULL for the rest.
    """
    value, rows = F.col("value"), F.col("rows")
    found = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    longest = F.max(F.length(value)) if isinstance(df.schema[column].dataType, StringType) else F.lit(None)
    summary = found.agg(
        F.coalesce(F.sum(F.when(value.isNull(), rows)), F.lit(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        F.min(F.when(value.isNotNull(), F.struct((-rows).alias("fewer"), value))).alias("top"),
        longest.cast("int").alias("max_length"))
    return summary.select(
        F.lit(column).alias("column_name"), "null_count", "distinct_count", "min_value", "max_value",
        F.col("top.value").cast("string").alias("top_value"),
        F.coalesce(-F.col("top.fewer"), F.lit(0)).alias("top_count"), "max_length")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each table and column."""
    return reduce(DataFrame.unionByName, [
        profile_column(df, column).select(F.lit(name).alias("table"), "*")
        for name, df in tables.items() for column in df.columns])
