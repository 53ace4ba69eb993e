"""Bounded-memory summaries for very large tables.

- ``frequent_values``: values held by at least a given share of the rows.
  Spark's frequent-items aggregate (Karp, Schenker and Papadimitriou) keeps at
  most ``1 / support`` counters per task and returns a superset of the values
  above ``support``; a second pass counts just those candidates exactly, in
  one map-side combined aggregation, so the reported counts are exact and no
  qualifying value is missed.
- Distinct counts and quantiles use Spark's HyperLogLog++ and Greenwald-Khanna
  aggregates (``approx_count_distinct``, ``percentile_approx``) directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, share: float,
                    count_name: str = "row_count") -> DataFrame:
    """Values of ``column`` held by at least ``share`` of all rows, with their
    exact row counts.

    Candidates come from the frequent-items sketch at half the share, so a
    value at or above ``share`` is always among them; the candidate list is at
    most ``2 / share`` values long.
    """
    sketch = df.freqItems([column], support=share / 2).collect()[0][0]
    candidates = [v for v in sketch if v is not None]
    value = F.col(column)
    label = F.when(value.isin(candidates), value) if candidates else F.lit(None).cast(
        df.schema[column].dataType)
    counts = df.groupBy(label.alias(column)).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return (counts.withColumn("_total", total)
                  .where(F.col(column).isNotNull()
                         & (F.col(count_name) >= F.lit(share) * F.col("_total")))
                  .drop("_total"))
