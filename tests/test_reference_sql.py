"""Each query with reference SQL returns exactly the reference's rows.

The reference statements run in DuckDB over the raw extracts; the Spark jobs
run over the same files. Both on the scale-0.01 tables and on the small copy
with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import duckdb
import pytest

from compare import diff
from conftest import data_dir
from strata import entrypoints
from strata.plans.reference import reference_queries, reference_sql
from strata.sources.schemas import SOURCES

# Columns holding values with an open order or rounding of an unexact mean,
# compared with fewer places.
FLOAT_PLACES = {"key_metrics": 6, "yearly_growth": 6, "report_products": 2}


def reference_rows(folder: str, name: str):
    con = duckdb.connect()
    for table in SOURCES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(reference_sql(name)).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_queries())
def test_matches_reference(spark, name, folder):
    path = data_dir(folder)
    got = getattr(entrypoints, name)(spark, path).collect()
    want = reference_rows(path, name)
    extra, missing = diff(got, want, FLOAT_PLACES.get(name, 6))
    assert not extra and not missing, (
        f"{name}: {sum(extra.values())} unexpected, {sum(missing.values())} missing; "
        f"e.g. {list(extra)[:3]} vs {list(missing)[:3]}")
