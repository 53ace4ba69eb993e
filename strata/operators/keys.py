"""Dense surrogate keys and version selection.

Numbering rows 1..N in a global order is the one step a plain window cannot
do at scale: ``row_number()`` over an unpartitioned window moves the whole
table into one task. Instead the rows are range-partitioned on the sort key,
sorted within each partition and tagged with their position, and the result
is written to the shared checkpoint folder. The per-partition row counts (one
number per partition, so bounded by the partition count) are turned into
offsets on the driver, and each row's key is its partition's offset plus its
position. The written table fixes the sampled range bounds and positions, so
the counts and the keys always describe the same rows, even after an executor
is lost, and it tells Spark the size of whatever is joined to it later.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import stored

_POSITION = "_sk_position"
# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


@dataclass(frozen=True)
class Keyed:
    """A numbered table and its row count (known without another scan)."""

    frame: DataFrame
    rows: int


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[Column], name: str,
                          num_partitions: int | None = None) -> Keyed:
    """Number the rows of ``df`` 1..N in ``order_by`` order as column ``name``.

    ``order_by`` should end with enough columns to make the order total when
    the numbering must be reproducible; ties otherwise get distinct keys in
    an unspecified order. The key column comes first in the result.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = stored(df.repartitionByRange(parts, *order_by)
                    .sortWithinPartitions(*order_by)
                    .withColumn(_POSITION, F.monotonically_increasing_id()), "numbered-rows")
    partition = F.shiftright(F.col(_POSITION), _PARTITION_SHIFT).cast("int")
    counts = {row["p"]: row["n"] for row in
              tagged.groupBy(partition.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets = [0]
    for p in range(max(counts, default=-1) + 1):
        offsets.append(offsets[-1] + counts.get(p, 0))
    offset = F.array(*map(F.lit, offsets))[partition]
    key = (offset + F.col(_POSITION).bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("bigint")
    frame = tagged.select(key.alias(name), *[F.col(c) for c in df.columns])
    return Keyed(frame, offsets[-1])


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows still valid: their end date is NULL."""
    return df.where(F.col(end).isNull())
