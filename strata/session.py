"""Session settings and shared-folder helpers.

The warehouse relies on a few session properties:

- ``spark.sql.session.timeZone = UTC`` so that load timestamps are stable.
- Adaptive query execution, so Spark coalesces small shuffle partitions and
  splits skewed ones at run time.
- ``spark.checkpoint.dir``: a folder every executor can reach (HDFS, S3, or a
  shared mount). Materialised intermediate results (surrogate-key numbering,
  stream progress) live there, so that a lost executor never forces a
  recomputation that could disagree with what was already used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse's settings.

    ``conf`` entries override the defaults. The checkpoint folder is left to
    the cluster's own configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when the session has none, because materialising to a
    machine-local folder would not survive the loss of an executor.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder "
            "shared by all executors")
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Later steps read stored rows: nothing is computed twice, a lost executor
    costs no recomputation, and Spark knows the table's size in bytes. The
    table belongs to the checkpoint folder and is cleared with it.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
