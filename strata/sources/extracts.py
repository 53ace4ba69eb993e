"""Readers for the six source extracts.

Extracts arrive either as Parquet (one folder or file per extract) or as
headed CSV files. Both readers apply the declared schema, so a change in a
source's column types fails the load instead of silently changing a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.csv import ingest_csv
from strata.sources.schemas import SOURCES


def extract_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of one extract in a source folder."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_extract(spark: SparkSession, folder: str, name: str,
                 fmt: str = "parquet") -> DataFrame:
    """Read one extract with its declared schema.

    A Parquet extract must have exactly the declared columns and types, in any
    order. CSV files bind columns by position and fail on a value that does not
    fit its type or a row of another length (see ``ingest_csv``).
    """
    schema = SOURCES[name]
    path = extract_path(folder, name, fmt)
    if fmt == "parquet":
        found = spark.read.parquet(path)
        changed = set(found.dtypes) ^ {(f.name, f.dataType.simpleString()) for f in schema.fields}
        if changed:
            raise ValueError(f"columns of {path} differ from the declared ones: {sorted(changed)}")
        return found.select(schema.names)
    if fmt == "csv":
        return ingest_csv(spark, path, schema)
    raise ValueError(f"unknown extract format {fmt!r}")


def read_extracts(spark: SparkSession, folder: str,
                  fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six extracts of a source folder, by extract name."""
    return {name: read_extract(spark, folder, name, fmt) for name in SOURCES}
