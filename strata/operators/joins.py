"""Joining a large table to a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_lookup_key"


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                right_cols: Sequence[str]) -> DataFrame:
    """Left outer equi-join ``left[left_key] = right[right_key]``.

    Returns all columns of ``left`` followed by ``right_cols``. A left row
    matching several right rows is repeated once per match; an unmatched row,
    or one with a NULL key, gets NULLs.

    The plan is the same at every size: Spark broadcasts the lookup side when
    its stored size allows, and otherwise shuffles both sides once and splits
    keys that hold very many rows.
    """
    lookup = right.select(F.col(right_key).alias(_KEY), *[F.col(c) for c in right_cols])
    return (left.join(lookup, F.col(left_key) == F.col(_KEY), "left")
            .select(*[F.col(c) for c in left.columns], *[F.col(c) for c in right_cols]))
