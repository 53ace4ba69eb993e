"""Incremental sales loading with Structured Streaming.

Sales-line extracts land as files in a folder. Two streaming jobs read them:

- ``stream_silver_sales`` adds each micro-batch to the warehouse as a delivery of
  its own: the lines as they came to bronze, and cleansed with exactly the silver
  rules to silver. The checkpoint records which files each micro-batch read, and
  a replayed batch replaces its earlier copy; so every line lands exactly once,
  however often the job is stopped and restarted, and stays when silver is
  loaded anew.
- ``stream_monthly_sales`` keeps monthly totals of the cleansed lines. It
  uses no watermark on purpose: a line dated two years back still counts in
  its own month. The state is one row per calendar month, so it stays small
  without one. Each micro-batch replaces the output table with the complete
  result, which makes a replayed batch harmless.

Both run with the ``availableNow`` trigger by default: process everything
that has arrived, then stop. Scheduling the job (or using a processing-time
trigger) turns it into a continuous load.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.jobs import deliver_sales
from strata.plans.silver import LoadParams, silver_sales_columns
from strata.sources.schemas import CRM_SALES_DETAILS


def read_sales_stream(spark: SparkSession, landing_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales-line files arriving in ``landing_dir``, with the declared schema."""
    reader = spark.readStream.schema(CRM_SALES_DETAILS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def cleanse_sales_stream(lines: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """The silver cleansing of sales lines, applied line by line."""
    return lines.select(silver_sales_columns(params))


def stream_silver_sales(spark: SparkSession, landing_dir: str, root: str,
                        checkpoint: str, params: LoadParams = LoadParams(),
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add arriving sales lines to the warehouse at ``root``.

    Returns the started query; with ``available_now`` it stops by itself once
    every file that has arrived is processed.
    """
    arriving = read_sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    stream = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def deliver(batch: DataFrame, batch_id: int) -> None:
        deliver_sales(batch, root, f"{stream}-{batch_id}", params)

    writer = arriving.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_totals(cleansed: DataFrame) -> DataFrame:
    """Sales, quantity and line count per order month of cleansed lines;
    lines without an order date are left out."""
    dated = cleansed.where(F.col("sls_order_dt").isNotNull())
    return (dated.groupBy(F.year("sls_order_dt").alias("order_year"),
                          F.month("sls_order_dt").alias("order_month"))
            .agg(F.sum("sls_sales").cast("bigint").alias("total_sales"),
                 F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
                 F.count(F.lit(1)).alias("line_count")))


def stream_monthly_sales(spark: SparkSession, landing_dir: str, output_path: str,
                         checkpoint: str, params: LoadParams = LoadParams(),
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``output_path`` holding the monthly totals of every line so far."""
    totals = monthly_totals(cleanse_sales_stream(
        read_sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger), params))

    def replace_output(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(replace_output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
