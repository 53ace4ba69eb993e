"""The warehouse built from a folder of source extracts.

``Warehouse.from_extracts`` reads the six extracts, plans the silver tables
and builds the star (numbering the dimensions once). Everything downstream,
analyses, reports and checks, is lazy over it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans.gold import Star, build_star
from strata.plans.silver import LoadParams, build_silver
from strata.sources.extracts import read_extracts


@dataclass
class Warehouse:
    """Bronze (the extracts as read), silver and gold of one load."""

    bronze: dict[str, DataFrame]
    params: LoadParams = field(default_factory=LoadParams)

    @classmethod
    def from_extracts(cls, spark: SparkSession, source_dir: str,
                      params: LoadParams | None = None, fmt: str = "parquet") -> Warehouse:
        return cls(read_extracts(spark, source_dir, fmt), params or LoadParams())

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return build_silver(self.bronze, self.params)

    @cached_property
    def star(self) -> Star:
        return build_star(self.silver)
