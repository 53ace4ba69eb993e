"""strata: a layered (bronze, silver, gold) sales warehouse on Spark.

Six raw CRM and ERP extracts are loaded untouched into a bronze layer, cleansed
into a silver layer, and integrated into a customer/product/sales star schema
in a gold layer. Data-quality checks run at every layer, and a set of business
analyses and two reports read the star.

Every step is a DataFrame-to-DataFrame function built from Spark's built-in
expressions, so Catalyst prunes, pushes down and plans it, and it runs the same
way on one machine or on a cluster.

Subpackages:

- ``sources``: declared schemas, readers for the extracts (Parquet or CSV),
  and table writers for the layers.
- ``functions``: shared column expressions (calendar months, exact rounding,
  truncating division, code maps).
- ``operators``: reusable cleansing, keying, joining, quality and sketch
  operators, independent of the sales schemas.
- ``plans``: the sales warehouse itself: silver and gold tables, analyses,
  reports, check suites and load jobs.
- ``streaming``: incremental loading of sales lines with Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
