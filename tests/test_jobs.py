"""Layer load jobs: counts, reruns, stops, changed extracts, stored reports and appended lines."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from strata.plans import jobs
from strata.plans.silver import build_silver
from strata.plans.warehouse import Warehouse
from strata.sources.extracts import read_extract
from strata.sources.schemas import CRM_SALES_DETAILS, GOLD, SILVER, SOURCES
from strata.sources.tables import read_table, unused_runs
from strata.streaming.sales import stream_silver_sales


def snapshot(spark, root):
    out = {}
    for layer, schemas in (("bronze", SOURCES), ("silver", SILVER), ("gold", GOLD)):
        for table, schema in schemas.items():
            rows = read_table(spark, root, layer, table, schema).collect()
            out[(layer, table)] = sorted(map(tuple, rows), key=repr)
    return out


def test_refresh_counts_reruns_reports_and_findings(spark, scratch):
    source = data_dir("sf0.001")
    first_result = jobs.refresh_warehouse(spark, source, scratch)
    report = {(r.layer, r.table): r.row_count for r in first_result.collect()}
    assert len(report) == 15
    raw = {t: spark.read.parquet(f"{source}/{t}.parquet").count() for t in SOURCES}
    assert {t: report[("bronze", t)] for t in SOURCES} == raw
    customers = spark.read.parquet(f"{source}/crm_cust_info.parquet")
    assert report[("silver", "crm_cust_info")] == customers.where("cst_id is not null").select(
        "cst_id").distinct().count()
    assert report[("gold", "fact_sales")] >= raw["crm_sales_details"]
    first, old_fact = snapshot(spark, scratch), read_table(spark, scratch, "gold", "fact_sales")
    jobs.refresh_warehouse(spark, source, scratch)
    assert snapshot(spark, scratch) == first
    # Tables and results of the earlier run can still be read.
    assert old_fact.count() == report[("gold", "fact_sales")]
    assert len(first_result.collect()) == 15

    other = spark.newSession()
    sales = read_table(spark, scratch, "gold", "fact_sales").where("order_date is not null").agg(
        F.sum("sales_amount")).first()[0]
    stored = {r.report: r for r in jobs.stored_reports(spark, scratch).collect()}
    for name in ("report_customers", "report_products"):
        assert other.table(name).count() == stored[name].row_count
        assert stored[name].total_sales == sales
    findings = jobs.load_findings(other, scratch).collect()
    assert len({(r.layer, r.check, r.table) for r in findings}) == len(findings)
    assert {layer: sum(r.layer == layer for r in findings) for layer in ("bronze", "silver", "gold")} == {
        "bronze": 24, "silver": 30, "gold": 5}


def test_one_month_of_the_stored_fact_reads_only_its_files(spark, scratch):
    source, schema = data_dir("sf0.001"), GOLD["fact_sales"]
    jobs.refresh_warehouse(spark, source, scratch)
    fact = read_table(spark, scratch, "gold", "fact_sales", schema)
    months = fact.groupBy("order_month", F.date_format("order_date", "yyyyMM").cast("int").alias("want")).count().collect()
    assert all(r.order_month == r.want for r in months) and len(months) > 2
    assert any(r.order_month is None for r in months)  # undated lines are kept
    assert sum(r["count"] for r in months) == Warehouse.from_extracts(spark, source).star.fact.count()
    month = max(r.order_month for r in months if r.order_month)
    for table in (fact, spark.table("fact_sales")):
        plan = table.where(F.col("order_month") == month)._jdf.queryExecution().executedPlan().toString()
        assert "(order_month#" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert {r.f.count(f"order_month={month}/") for r in fact.where(F.col("order_month") == month).select(
        F.col("_metadata.file_path").alias("f")).collect()} == {1}


def test_a_warehouse_without_sales_has_an_empty_fact(spark, scratch):
    for name, schema in SOURCES.items():
        table = spark.read.schema(schema).parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (table.limit(0) if name == jobs.SALES else table).write.parquet(f"{scratch}/none/{name}.parquet")
    for source in (f"{scratch}/none", data_dir("sf0.001"), f"{scratch}/none"):
        counts = {r.table: r.row_count for r in jobs.refresh_warehouse(spark, source, f"{scratch}/w").collect()}
        assert spark.table("fact_sales").count() == counts["fact_sales"]
    assert counts["fact_sales"] == 0


def test_bronze_counts_long_values(spark, scratch):
    got = {r.table: r for r in jobs.load_bronze(spark, data_dir("odd"), scratch).collect()}
    assert set(got) == set(SOURCES)
    prd = spark.read.parquet(f"{data_dir('odd')}/crm_prd_info.parquet")
    long_rows = prd.where("length(prd_key) > 50 or length(prd_nm) > 50 "
                          "or length(prd_line) > 50").count()
    assert got["crm_prd_info"].long_value_rows == long_rows


def test_a_load_stopped_between_tables_changes_nothing_and_can_be_rerun(spark, scratch, monkeypatch):
    source = data_dir("sf0.001")
    jobs.refresh_warehouse(spark, source, scratch)
    before = snapshot(spark, scratch)

    def damaged(bronze, params):
        silver = build_silver(bronze, params)
        broken = silver["erp_loc_a101"].withColumn("cntry", F.raise_error(F.lit("stopped for the test")).cast("string"))
        return {**silver, "erp_loc_a101": broken}

    monkeypatch.setattr(jobs, "build_silver", damaged)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.refresh_warehouse(spark, source, scratch)
    assert snapshot(spark, scratch) == before
    monkeypatch.undo()
    jobs.refresh_warehouse(spark, source, scratch, start_at="silver")
    assert snapshot(spark, scratch) == before


def test_changed_extracts_fail(spark, tmp_path):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/erp_loc_a101.parquet")
    changes = {"renamed": table.withColumnRenamed("cntry", "country"), "missing": table.drop("cntry"),
               "added": table.withColumn("x", F.lit(1)), "retyped": table.withColumn("cntry", F.lit(1))}
    for name, changed in changes.items():
        changed.write.parquet(f"{tmp_path}/{name}/erp_loc_a101.parquet")
        with pytest.raises(ValueError, match="differ from the declared"):
            read_extract(spark, f"{tmp_path}/{name}", "erp_loc_a101")


@pytest.mark.parametrize("line", ['"CU-1"', '"CU-1","US","more"'])
def test_csv_rows_of_another_length_fail(spark, tmp_path, line):
    (tmp_path / "erp_loc_a101.csv").write_text(f'cid,cntry\n"CU-0","a\nb ""q"" "\n{line}\n')  # made up for the test
    with pytest.raises(Exception, match="(?i)malformed"):
        read_extract(spark, str(tmp_path), "erp_loc_a101", "csv").collect()
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "erp_loc_a101.csv").write_text('any,header\n"CU-0","a\nb ""q"" "\n,""\n')
    rows = read_extract(spark, str(tmp_path / "good"), "erp_loc_a101", "csv").collect()
    assert sorted(map(tuple, rows), key=str) == [("CU-0", 'a\nb "q" '), (None, "")]


def test_streamed_lines_stay_once_through_silver_loads_and_replays(spark, scratch):
    source, root = data_dir("sf0.001"), f"{scratch}/w"
    jobs.load_bronze(spark, source, root)
    jobs.load_silver(spark, root)
    lines = spark.read.schema(CRM_SALES_DETAILS).parquet(f"{source}/crm_sales_details.parquet")

    def silver():
        return read_table(spark, root, "silver", "crm_sales_details", SILVER["crm_sales_details"]).count()

    def stream():
        stream_silver_sales(spark, f"{scratch}/landing/*", root, f"{scratch}/progress").awaitTermination()
        return silver()

    def forget_last_batch():  # as after a stop just before it was noted: it is replayed
        last = max(n for n in os.listdir(f"{scratch}/progress/commits") if n.isdigit())
        for name in (last, f".{last}.crc"):
            os.remove(f"{scratch}/progress/commits/{name}")

    loaded = silver()
    lines.limit(100).write.parquet(f"{scratch}/landing/1")
    assert stream() == loaded + 100
    forget_last_batch()
    assert stream() == loaded + 100
    jobs.load_silver(spark, root)
    assert silver() == loaded + 100
    lines.limit(30).write.parquet(f"{scratch}/landing/2")
    assert stream() == loaded + 130
    jobs.load_silver(spark, root)
    forget_last_batch()
    assert stream() == loaded + 130
    # Replaced runs can be removed: readers get none of them.
    for layer, schemas in (("bronze", SOURCES), ("silver", SILVER)):
        for folder in unused_runs(spark, root, layer, "crm_sales_details"):
            shutil.rmtree(folder)
        assert read_table(spark, root, layer, "crm_sales_details", schemas["crm_sales_details"]).count() == loaded + 130


def test_deliveries_in_any_order_equal_one_load_of_everything(spark, scratch):
    source = data_dir("sf0.001")
    jobs.refresh_warehouse(spark, source, f"{scratch}/whole")
    want = snapshot(spark, f"{scratch}/whole")
    for name, schema in SOURCES.items():
        table = spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
        if name == "crm_sales_details":
            sales, table = table, table.where("sls_ship_dt < 20240701")
        table.write.parquet(f"{scratch}/first/{name}.parquet")
    root = f"{scratch}/delivered"
    jobs.refresh_warehouse(spark, f"{scratch}/first", root)
    late = [sales.where("sls_ship_dt >= 20241001"), sales.where("sls_ship_dt BETWEEN 20240701 AND 20240930")]
    jobs.deliver_sales(late[1].where("sls_quantity > 1"), root, "b")
    jobs.load_silver(spark, root)
    for name, part in (("a", late[0]), ("b", late[1]), ("a", late[0])):
        jobs.deliver_sales(part, root, name)
    jobs.refresh_warehouse(spark, source, root, start_at="silver")
    assert snapshot(spark, root) == want


def test_all_names_switch_together_when_a_load_stops_before_they_are_made_again(spark, scratch, monkeypatch):
    source, names = data_dir("sf0.001"), [*GOLD, *jobs.REPORTS]
    jobs.refresh_warehouse(spark, source, scratch)
    before = {n: spark.table(n).count() for n in names}
    jobs.deliver_sales(spark.read.schema(CRM_SALES_DETAILS).parquet(f"{source}/crm_sales_details.parquet").limit(50),
                       scratch, "more")
    made = []

    def stopped(*args):
        made.append(args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(jobs, "publish", stopped)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        jobs.load_gold(spark, scratch)
    assert made
    for name in names:
        assert spark.table(name).count() == read_table(spark, scratch, "gold", name).count()
    assert spark.table("fact_sales").count() >= before["fact_sales"] + 50


APPLICATION = """
import sys
from strata import entrypoints
from strata.plans import jobs
from strata.session import build_session
warehouse, source, step = sys.argv[1:]
spark = build_session(master="local[4]", conf={
    "spark.sql.warehouse.dir": warehouse, "spark.checkpoint.dir": warehouse + "-scratch", "spark.sql.shuffle.partitions": "4"})
root = entrypoints.warehouse_root(spark, source)
if step == "load":
    entrypoints.refresh_warehouse(spark, source)
else:
    jobs.publish_star(spark, root)
reports = [spark.table(r).count() for r in jobs.REPORTS]
print("FOUND", reports, [r.row_count for r in jobs.stored_reports(spark, root).collect()], jobs.load_findings(spark, root).count())
if step == "resume":
    print("RESUMED", jobs.refresh_warehouse(spark, source, root, start_at="gold").count())
"""


def test_a_later_application_finds_reports_and_findings_and_resumes(scratch):
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}

    def run(step):
        done = subprocess.run([sys.executable, "-c", APPLICATION, f"{scratch}/warehouse", data_dir("sf0.001"), step],
                              capture_output=True, text=True, env=env, timeout=600)
        assert done.returncode == 0, done.stderr[-3000:]
        return [x for x in done.stdout.splitlines() if x.startswith(("FOUND", "RESUMED"))]

    first, later = run("load"), run("resume")
    assert later == [*first, "RESUMED 15"]
