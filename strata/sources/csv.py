"""Bulk load of a headed CSV extract into declared types.

The extracts are comma-separated with a header line that is skipped, not
matched: columns bind by position. Text may be quoted with double quotes, an
inner quote written twice. A field with nothing between the commas is NULL,
while a quoted empty field ``""`` is an empty string; both must survive the
load, as must leading and trailing spaces and non-ASCII text.

A quoted field may hold line breaks, so where a record begins depends on all
quotes before it. One large file is still read by many tasks: each counts the
quotes and lines of its byte range, a running sum over the ranges tells which
ranges begin inside a quoted field, and only then lines become records. The
counted lines are stored in between, so that the files are read once. Only records
of several lines are shuffled.

Spark's CSV parser splits every record into texts (``nullValue`` is set to a
character that never occurs, so only a truly empty field becomes NULL), then
each column is cast to its declared type. A non-empty value that does not
cast fails the whole read, naming the column and value, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.session import stored

# A character that never occurs in the extracts; used as the CSV null marker so
# that a quoted empty field stays an empty string.
_UNUSED_NULL_MARKER = "\u0000"


def _checked_cast(raw: Column, field: StructField) -> Column:
    """Cast a text column to the field's type, failing on values that do not fit."""
    if isinstance(field.dataType, StringType):
        return raw.alias(field.name)
    typed = raw.try_cast(field.dataType)
    bad = raw.isNotNull() & typed.isNull()
    message = F.concat(
        F.lit(f"value does not fit {field.dataType.simpleString()} column {field.name}: "),
        raw)
    return F.when(bad, F.raise_error(message)).otherwise(typed).alias(field.name)


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each byte range, and count its possible record starts so far.

    A line begins a record if the quotes before it are even in number. Whether
    the range itself begins after an odd number is not known yet, so the lines
    after an odd number of the range's own quotes are counted (``odd``); all
    others come after an even one. Of the quotes before a line (``before``) and in
    it (``quotes``), only whether they are odd in number is kept.
    """
    here, line, quotes, odd = None, 0, 0, 0
    for batch in batches:
        own = pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False)
        files, starts = batch.column("file").dictionary_encode(), batch.column("range").to_numpy()
        codes = files.indices.to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(own)]):
            if b == a:
                continue
            if here != (place := (files.dictionary[codes[a]].as_py(), starts[a])):
                here, line, quotes, odd = place, 0, 0, 0
            before = (quotes + np.cumsum(own[a:b]) - own[a:b]) % 2
            numbers, odds = line + np.arange(b - a), odd + np.cumsum(before)
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(a, b - a).columns, *(pa.array(x.astype(np.int64)) for x in (numbers, before, own[a:b] % 2, odds))],
                names=["value", "file", "range", "line", "before", "quotes", "odd"])
            line, quotes, odd = line + b - a, int(before[-1] + own[b - 1]), int(odds[-1])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as ``record``, without each file's header; one file may be read by many tasks."""
    lines = stored(spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range")).mapInArrow(
        _count_lines, "value string, file string, range bigint, line bigint, before bigint, quotes bigint, odd bigint"),
        "csv-lines", compression="zstd")
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    even = F.col("line") + 1 - F.col("odd")
    # Stored too, so that Spark knows how few ranges there are and sends them to the lines.
    ranges = stored(lines.groupBy("file", "range").agg(F.sum("quotes").alias("n"), F.max(even).alias("even"), F.max("odd").alias("odd"))
              .withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2)
              .withColumn("first", F.coalesce(F.sum(F.when(F.col("shift") == 0, F.col("even")).otherwise(F.col("odd"))).over(earlier), F.lit(0)))
              .select("file", "range", "shift", "first"), "csv-ranges")
    started = F.when(F.col("shift") == 0, even).otherwise(F.col("odd"))
    # Record 1 of a file is its header.
    placed = lines.join(ranges, ["file", "range"]).withColumn("number", F.col("first") + started).where("number > 1")
    inside, goes_on = (F.col("before") + F.col("shift")) % 2 == 1, (F.col("before") + F.col("shift") + F.col("quotes")) % 2 == 1
    long = (placed.where(inside | goes_on).groupBy("file", "number")
            .agg(F.sort_array(F.collect_list(F.struct("range", "line", "value"))).alias("lines"))
            .select(F.array_join("lines.value", "\n").alias("record")))
    records = placed.where(~inside & ~goes_on).select(F.col("value").alias("record")).union(long)
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record <> ''")


def ingest_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV file (or folder of files) by position into ``schema``.

    Quoted fields may hold line breaks. The order of rows is not kept. The lines are
    read when this is called; what they hold is checked when the rows are used.
    """
    text = ", ".join(f"`{f.name}` string" for f in schema.fields)
    options = {"quote": '"', "escape": '"', "nullValue": _UNUSED_NULL_MARKER, "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    raw = read_records(spark, path).select(F.from_csv("record", text, options).alias("r")).select("r.*")
    return raw.select([_checked_cast(F.col(f.name), f) for f in schema.fields])
