"""Column profiles on small tables worked out by hand."""

from __future__ import annotations

from strata.operators.profile import profile_tables


def test_types_ties_blanks_and_columns_without_values(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (10, 'b', DATE '2024-02-01', CAST(NULL AS STRING)), (9, '', DATE '2023-12-31', NULL),
        (-1, 'é ', NULL, NULL), (9, 'B', DATE '2024-02-01', NULL), (10, NULL, NULL, NULL) AS t(n, value, day, none)""")
    got = {r.column_name: tuple(r)[2:] for r in profile_tables({"t": rows}).collect()}
    assert got == {
        "n": (0, 3, "-1", "10", "9", 2, None),
        "value": (1, 4, "", "é ", "", 1, 2),
        "day": (2, 2, "2023-12-31", "2024-02-01", "2024-02-01", 2, None),
        "none": (5, 0, None, None, None, 0, None)}


def test_a_table_without_rows_has_a_row_for_each_column(spark):
    got = profile_tables({"t": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted(map(tuple, got)) == [("t", c, 0, 0, None, None, None, 0, None) for c in "ab"]
