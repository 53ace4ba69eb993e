"""What the text operators share: words, case folding and batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def whole_text(name: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    # lower() is much the faster, and the same on texts of one-byte characters.
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with a ``row`` key of its own that stays the same whenever it is read.

    Rows of a Parquet table have their file and their place in it as key, so no
    text is copied. Rows that are computed are stored first.
    """
    if not _is_parquet_table(docs):
        docs = stored(docs, "numbered-documents")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return docs.select(place.alias("row"), F.struct("*").alias("doc"))


def _is_parquet_table(docs: DataFrame) -> bool:
    """Whether ``docs`` is a table as read, without any step that could repeat its rows."""
    if not docs._jdf.queryExecution().analyzed().children().isEmpty():
        return False
    try:
        return bool(docs.select("_metadata.row_index").columns)
    except AnalysisException:
        return False


def in_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
              most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most_bytes`` of text.

    Every row comes out once, in order; a longer text has a slice to itself.
    This bounds the working memory of a task whatever the lengths of its texts.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text)).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if i > start and held + (n or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if len(sizes) > start:
            yield batch.slice(start)
