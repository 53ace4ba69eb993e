"""Layer load jobs: bronze, silver, gold, and the full refresh.

Every job writes a complete new run of its layer (see ``sources.tables``), with
the findings of the layer's checks beside the tables, and switches readers to it
last. Sales lines can also be delivered in between (``deliver_sales``); they are
kept in bronze, so that later silver loads take them in. Customers can be
erased (``erase_customers``); what arrives later is loaded without them.
Findings never stop a load. A failure (a changed extract, a value that does not
fit its type) raises, and leaves the layer at its last complete run; rerunning
from the start or from the failed layer gives what one clean run does.
What a job returns is finished and does not depend on later loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import Keyed
from strata.operators.quality import row_counts
from strata.plans import checks, reports
from strata.plans.erasure import ids_and_keys, without_buyers, without_customers
from strata.plans.gold import GOLD_TABLES, Star, build_star, with_order_month
from strata.plans.quarantine import sales_quarantine
from strata.plans.silver import LoadParams, build_silver, silver_sales_columns
from strata.sources.extracts import read_extracts
from strata.sources.schemas import ERASED, GOLD, PARTITIONED, SILVER, SOURCES, TEXT_WIDTH
from strata.sources.tables import (
    Current,
    current,
    finished,
    make_current,
    new_run,
    publish,
    read_table,
    unused_runs,
    write_tables,
)

REPORTS = ("report_customers", "report_products")
SALES = "crm_sales_details"
#: The table of check findings of each layer.
SUITES = {"bronze": "dq_suite_bronze", "silver": "dq_suite_silver", "gold": "dq_suite_gold"}


def _read_layer(spark: SparkSession, root: str, layer: str, schemas: dict, now: Current | None = None
                ) -> dict[str, DataFrame]:
    now = now or current(spark, root, layer)
    return {t: read_table(spark, root, layer, t, s, now) for t, s in schemas.items()}


def long_value_rows(df: DataFrame, width: int = TEXT_WIDTH) -> Column:
    """Count of rows holding a text value longer than ``width`` characters."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    too_long = None
    for c in text:
        cond = F.coalesce(F.length(c) > width, F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    return F.count_if(too_long if too_long is not None else F.lit(False))


def _write_bronze(tables: dict[str, DataFrame], root: str, run: str) -> dict[str, DataFrame]:
    bronze = write_tables(tables, root, "bronze", run, SOURCES)
    write_tables({SUITES["bronze"]: checks.dq_suite_bronze(bronze)}, root, "bronze", run)
    return bronze


def load_bronze(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet"
                ) -> DataFrame:
    """Load the six extracts untransformed into bronze tables.

    Each extract must have its declared columns and types (a difference, or a
    value that does not fit, fails the load) and is written whole. Output:
    ``(table, row_count, long_value_rows)``; values wider than the sources
    declare are loaded, and counted. Erased customers are left out.
    """
    run, extracts, gone = new_run(), read_extracts(spark, source_dir, fmt), erased_customers(spark, root)
    bronze = _write_bronze(without_customers(extracts, gone) if gone else extracts, root, run)
    out = finished(reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count"),
               long_value_rows(df).cast("bigint").alias("long_value_rows"))
        .select(F.lit(name).alias("table"), "row_count", "long_value_rows")
        for name, df in bronze.items()]))
    make_current(spark, root, "bronze", run)
    return out


def load_silver(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Cleanse the bronze tables into silver tables, stamped with the load
    time, then run the silver checks. Output: ``(table, row_count)``."""
    # Named before bronze is read: a delivery is either taken in, or stays beside this load as a later run.
    run = new_run()
    now = current(spark, root, "bronze")
    bronze = _read_layer(spark, root, "bronze", SOURCES, now)
    silver = write_tables(build_silver(bronze, params), root, "silver", run, SILVER)
    write_tables({SUITES["silver"]: checks.dq_suite_silver(bronze, silver, params.as_of)}, root, "silver", run)
    out = finished(row_counts(silver))
    make_current(spark, root, "silver", run, taken_in=[name for _, name in now.deliveries])
    return out


def deliver_sales(lines: DataFrame, root: str, delivery: str, params: LoadParams = LoadParams()) -> None:
    """Add raw sales ``lines`` to a loaded warehouse, without reloading what it holds.

    The lines go to bronze, and cleansed to silver. A delivery that is sent
    again under its name replaces its earlier copy: at once in bronze, and in
    silver too unless a silver load has taken the earlier copy in; then with the
    next one. A delivery that stopped halfway can be sent again. The next full
    bronze load replaces all deliveries, since its extracts are complete.
    """
    spark, run = lines.sparkSession, new_run()
    gone = erased_customers(spark, root)
    lines = without_buyers(lines, gone) if gone else lines
    raw = write_tables({SALES: lines}, root, "bronze", run, SOURCES)[SALES]
    make_current(spark, root, "bronze", run, delivery=delivery, table=SALES)
    run = new_run()
    write_tables({SALES: raw.select(silver_sales_columns(params))}, root, "silver", run, SILVER)
    make_current(spark, root, "silver", run, delivery=delivery, table=SALES)


def load_gold(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Build the dimensions, the fact and the two reports from silver in one
    run, write and check them, and make all five known by name.

    The join fan-out check runs on silver before anything is published. The
    stored fact has its files by ``order_month``.
    Output: ``(table, row_count)`` for the dimensions and the fact.
    """
    silver, run = _read_layer(spark, root, "silver", SILVER), new_run()
    write_tables({"dq_join_fanout": checks.dq_join_fanout(silver)}, root, "gold", run)
    built = build_star(silver)
    tables = {**built.tables(), "fact_sales": with_order_month(built.fact)}
    gold = write_tables(tables, root, "gold", run, GOLD, PARTITIONED)
    star = Star(Keyed(gold["dim_customers"], built.customers.rows),
                Keyed(gold["dim_products"], built.products.rows), gold["fact_sales"])
    write_tables({"report_customers": reports.report_customers(star, params.as_of),
                  "report_products": reports.report_products(star, params.as_of),
                  SUITES["gold"]: checks.dq_suite_gold(silver, star)}, root, "gold", run)
    out = finished(row_counts({name: gold[name] for name in GOLD_TABLES}))
    make_current(spark, root, "gold", run)
    publish_star(spark, root)
    return out


def publish_star(spark: SparkSession, root: str) -> None:
    """Make the star and the reports of a stored warehouse known by name, as a new application may need to."""
    publish(spark, root, "gold", [*GOLD_TABLES, *REPORTS])


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str,
                      params: LoadParams = LoadParams(), fmt: str = "parquet",
                      start_at: str = "bronze") -> DataFrame:
    """Run the bronze, silver and gold loads in order as one full refresh.

    ``start_at`` resumes a stopped refresh at a layer. Output: ``(layer,
    table, row_count)`` for every table of the warehouse.
    """
    steps = {"bronze": lambda: load_bronze(spark, source_dir, root, fmt),
             "silver": lambda: load_silver(spark, root, params),
             "gold": lambda: load_gold(spark, root, params)}
    if start_at not in steps:
        raise ValueError(f"unknown layer {start_at!r}")
    schemas = {"bronze": SOURCES, "silver": SILVER, "gold": GOLD}
    started, counts = False, []
    for layer, load in steps.items():
        started = started or layer == start_at
        rows = load() if started else row_counts(_read_layer(spark, root, layer, schemas[layer]))
        counts.append(rows.select(F.lit(layer).alias("layer"), "table", "row_count"))
    return finished(reduce(DataFrame.unionByName, counts))


def store_quarantine(spark: SparkSession, root: str, sales: DataFrame, star: Star) -> DataFrame:
    """Set aside the cleansed ``sales`` lines that stay unusable, in place of those set aside before."""
    run = new_run()
    lines = write_tables({"sales_quarantine": sales_quarantine(sales, star)}, root, "quarantine", run)
    make_current(spark, root, "quarantine", run)
    return lines["sales_quarantine"]


def erased_customers(spark: SparkSession, root: str) -> DataFrame | None:
    """Ids and keys of all customers erased from this warehouse, if there are any."""
    now = current(spark, root, "erasures")
    return read_table(spark, root, "erasures", "customers", ERASED, now) if now.runs("customers") else None


def erase_customers(spark: SparkSession, root: str, requests: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Erase the customers whose ``cst_id`` is in ``requests`` from all that readers of the warehouse get.

    Bronze loses their rows, and their sales lines lose the customer id but
    stay. Silver, gold, the reports and the quarantined lines are built anew
    from that. Later loads and deliveries leave these customers out too. An
    erasure that stopped can be run again. No load or delivery may run meanwhile.

    The replaced runs still hold the customers, and are not removed here:
    remove the folders that ``replaced_runs`` names to finish the erasure.

    Output: ``(table, erased_rows, remaining_rows)`` for the tables of bronze
    that hold customers; erased rows of the sales are lines that lost their id.
    """
    before = _read_layer(spark, root, "bronze", SOURCES)
    # Written first, so that no later load brings anyone back, even if this job stops here.
    run = new_run()
    write_tables({"customers": ids_and_keys(requests, before["crm_cust_info"])}, root, "erasures", run, {"customers": ERASED})
    make_current(spark, root, "erasures", run, delivery=run, table="customers")

    run = new_run()
    after = _write_bronze(without_customers(before, erased_customers(spark, root)), root, run)

    def rows(name: str, column: Column) -> DataFrame:
        held = before[name].select(column.alias("held"), F.lit(0).alias("now")).unionByName(
            after[name].select(column.alias("held"), F.lit(1).alias("now")))
        was, is_now = (F.count(F.when(F.col("now") == now, F.col("held"))) for now in (0, 1))
        return held.agg((was - is_now).alias("erased_rows"), F.count_if(F.col("now") == 1).alias("remaining_rows")
                        ).select(F.lit(name).alias("table"), "erased_rows", "remaining_rows")

    out = finished(reduce(DataFrame.unionByName, [
        rows("crm_cust_info", F.lit(1)), rows("erp_cust_az12", F.lit(1)), rows("erp_loc_a101", F.lit(1)),
        rows(SALES, F.col("sls_cust_id"))]))
    make_current(spark, root, "bronze", run)
    load_silver(spark, root, params)
    load_gold(spark, root, params)
    if current(spark, root, "quarantine").load:
        gold = _read_layer(spark, root, "gold", GOLD)
        customers, products = (Keyed(gold[t], gold[t].count()) for t in ("dim_customers", "dim_products"))
        store_quarantine(spark, root, read_table(spark, root, "silver", SALES, SILVER[SALES]),
                         Star(customers, products, gold["fact_sales"]))
    return out


def replaced_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of tables with customers or sales that readers no longer get, in all layers."""
    tables = {"bronze": SOURCES, "silver": SILVER, "gold": [*GOLD_TABLES, *REPORTS],
              "quarantine": ["sales_quarantine"] if current(spark, root, "quarantine").load else []}
    return [folder for layer, names in tables.items() for name in names
            for folder in unused_runs(spark, root, layer, name)]


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored reports with their rows and total sales."""
    return finished(reduce(DataFrame.unionByName, [
        read_table(spark, root, "gold", name).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("total_sales").cast("bigint").alias("total_sales"))
        .select(F.lit(name).alias("report"), "row_count", "total_sales") for name in REPORTS]))


def sales_by_shipping_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sales of the stored fact for each month of shipping, as ``yyyymm`` in ``delivery``."""
    month = F.date_format("shipping_date", "yyyyMM").cast("int")
    return finished(read_table(spark, root, "gold", "fact_sales", GOLD["fact_sales"]).groupBy(month.alias("delivery")).agg(
        F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("total_sales")))


def load_findings(spark: SparkSession, root: str) -> DataFrame:
    """What the checks of the current run of each layer found."""
    return finished(reduce(DataFrame.unionByName, [
        read_table(spark, root, layer, suite)
        .select(F.lit(layer).alias("layer"), "check", "table", "violations", "passed")
        for layer, suite in SUITES.items()]))


def bronze_contents(spark: SparkSession, root: str) -> DataFrame:
    """What the bronze tables hold: rows, NULLs, empty texts and characters of text."""
    def counts(name: str) -> DataFrame:
        df = read_table(spark, root, "bronze", name, SOURCES[name])
        text = [F.col(f.name) for f in df.schema.fields if f.dataType.simpleString() == "string"]

        def total(values: list[Column]) -> Column:
            return F.coalesce(F.sum(reduce(Column.__add__, values, F.lit(0))), F.lit(0)).cast("bigint")

        return df.agg(F.count(F.lit(1)).alias("row_count"),
                      total([F.col(c).isNull().cast("int") for c in df.columns]).alias("null_values"),
                      total([F.coalesce((c == "").cast("int"), F.lit(0)) for c in text]).alias("empty_texts"),
                      total([F.coalesce(F.length(c), F.lit(0)) for c in text]).alias("text_characters")).select(
            F.lit(name).alias("table"), "row_count", "null_values", "empty_texts", "text_characters")

    return finished(reduce(DataFrame.unionByName, map(counts, SOURCES)))
