"""Layer tables on storage: complete loads, deliveries in between, and the names that readers use.

Each table is a folder with one folder per run below it, and each layer has a
log. A run's files mean nothing until the log names it, and one line set in the
log switches readers of a whole layer at once::

    <root>/<layer>/<table>/run=<run>/...      <root>/<layer>/log/...

There are two kinds of runs. A *load* writes all tables of a layer anew. A
*delivery* adds rows to one table between loads; one that is sent again takes
the place of its earlier copy. A load lists the deliveries that it has taken in
from the layer below, so their rows count once, whichever was finished first.

Results read from an earlier run stay valid, because its files stay where they
are. ``unused_runs`` lists what can be removed once nobody reads it any more.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold", "quarantine", "erasures")
#: Tables of a layer that are written at the same time.
WRITERS = 4
#: Sales lines take a quarter less room than with Spark's default.
COMPRESSION = "zstd"
LOG = "run string, delivery string, `table` string, taken_in array<string>"


def new_run() -> str:
    """A name for a load; later loads have larger names."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, layer: str, table: str, run: str) -> str:
    """Location of a layer table's rows of one run."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return f"{root.rstrip('/')}/{layer}/{table}/run={run}"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, cast and check ``df`` against a declared table schema.

    Columns are matched by name; missing columns fail, extra ones are dropped.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_tables(frames: Mapping[str, DataFrame], root: str, layer: str, run: str,
                 schemas: Mapping[str, StructType] | None = None,
                 partitioned: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Write tables of a run, several at a time, and return them as stored.

    ``partitioned`` names the column by whose values a table's files are kept
    apart. Rows of one value go to few tasks, but to more than one if they are
    many, so the files are neither tiny nor written by a single task.
    """
    def write(name: str) -> DataFrame:
        df = conform(frames[name], schemas[name]) if schemas else frames[name]
        path = table_path(root, layer, name, run)
        by = (partitioned or {}).get(name)
        if by is None:
            df.write.parquet(path, compression=COMPRESSION)
        else:
            df.hint("rebalance", by).write.partitionBy(by).parquet(path, compression=COMPRESSION)
        found = df.sparkSession.read.schema(df.schema).parquet(path)
        if by is not None and found.isEmpty():
            # Without rows there is no file yet, and none to tell readers the columns.
            df.limit(0).drop(by).write.parquet(f"{path}/{by}=__HIVE_DEFAULT_PARTITION__")
        return found

    with ThreadPoolExecutor(WRITERS) as pool:
        return dict(zip(frames, pool.map(inheritable_thread_target(write), frames)))


def _log(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}/log"


def make_current(spark: SparkSession, root: str, layer: str, run: str, *, delivery: str | None = None,
                 table: str | None = None, taken_in: Sequence[str] = ()) -> None:
    """From now on, readers of the layer get this run: a load, or a ``delivery`` to one ``table``.

    ``taken_in`` are the deliveries that a load has read from the layer below.
    """
    entry = spark.range(1).select(
        F.lit(run).alias("run"), F.lit(delivery).cast("string").alias("delivery"),
        F.lit(table).cast("string").alias("table"), F.lit(list(taken_in)).cast("array<string>").alias("taken_in"))
    entry.coalesce(1).write.mode("append").json(_log(root, layer))


@dataclass(frozen=True)
class Current:
    """What readers of a layer get: the last load, and the run of each delivery to a table since."""

    load: str | None
    deliveries: dict[tuple[str, str], str]

    def runs(self, table: str) -> list[str]:
        return [r for r in [self.load] if r] + sorted(r for (t, _), r in self.deliveries.items() if t == table)

    def delivered(self, table: str) -> list[str]:
        """The names of the deliveries that the table holds beside its load."""
        return sorted(name for t, name in self.deliveries if t == table)


def current(spark: SparkSession, root: str, layer: str) -> Current:
    """The runs that the layer's log names and no later one replaces."""
    try:
        log = spark.read.schema(LOG).json(_log(root, layer))
    except AnalysisException:  # no load and no delivery yet
        return Current(None, {})
    load = log.where("delivery IS NULL").agg(F.max_by(F.struct("run", "taken_in"), "run")).first()[0]
    since = log.where(F.col("delivery").isNotNull())
    if load:
        since = since.where((F.col("run") > load["run"]) & ~F.col("delivery").isin(list(load["taken_in"])))
    last = since.groupBy("table", "delivery").agg(F.max("run")).collect()
    return Current(load["run"] if load else None, {(t, d): r for t, d, r in last})


def read_table(spark: SparkSession, root: str, layer: str, table: str, schema: StructType | None = None,
               now: Current | None = None) -> DataFrame:
    """Read a table of the layer as it is now (or as ``now`` has it), deliveries included."""
    runs = (now or current(spark, root, layer)).runs(table)
    if not runs:
        raise ValueError(f"layer {layer!r} has no finished load under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[table_path(root, layer, table, r) for r in runs])


def unused_runs(spark: SparkSession, root: str, layer: str, table: str) -> list[str]:
    """Folders of the table that readers no longer get: replaced runs, and loads that stopped.

    A load that is still running is among them until it is finished.
    """
    now = current(spark, root, layer).runs(table)
    found = spark.read.parquet(f"{root.rstrip('/')}/{layer}/{table}").select("run").distinct().collect()
    return sorted(table_path(root, layer, table, r) for r, in found if r not in now)


def load_time(loaded_at: dt.datetime | None) -> Column:
    """The load timestamp as a ``timestamp_ntz`` literal; the current local time when not given."""
    if loaded_at is None:
        return F.localtimestamp()
    return F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")


def publish(spark: SparkSession, root: str, layer: str, tables: Sequence[str]) -> None:
    """Make tables of a layer known by name in the current database.

    The names are views that look up the layer's last load in its log whenever
    they are read. Finishing a load therefore switches all of them at once, and
    they need to be made only once for each catalog. A catalog that ends with
    its application needs them again in the next one.
    """
    folder = f"{root.rstrip('/')}/{layer}"
    for name in tables:
        files = spark.read.parquet(f"{folder}/{name}")
        columns = ", ".join(f"`{c}`" for c in files.columns if c != "run")
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM parquet.`{folder}/{name}` "
                  f"WHERE run = (SELECT max(run) FROM json.`{folder}/log`)")


def finished(df: DataFrame) -> DataFrame:
    """A small result (one row per table or check), computed now and kept in memory."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
