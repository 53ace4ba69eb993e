"""Schemas, extract readers and layer-table writers."""

from strata.sources.csv import ingest_csv
from strata.sources.extracts import read_extract, read_extracts
from strata.sources.schemas import GOLD, SILVER, SOURCES
from strata.sources.tables import read_table, write_tables

__all__ = [
    "GOLD", "SILVER", "SOURCES", "ingest_csv", "read_extract", "read_extracts",
    "read_table", "write_tables",
]
