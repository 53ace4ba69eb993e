"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight and a schedule that says how its weight changes from
the start (time 0) to the end (time 1) of training. The schedule's integral is
the source's cumulative demand for words. A source's documents stand in a fixed
pseudo-random order, repeated as often as its target asks for; where a document
begins in that sequence is a demand, and the time at which the integral reaches
this demand is the document's training position. Sorting by position gives the
training order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import WORD, numbered, whole_text
from strata.session import stored

#: Weight over time as (time, weight) corners; only the shape matters.
Schedule = tuple[tuple[float, float], ...]
RISING: Schedule = ((0.0, 0.5), (1.0, 1.5))
EVEN: Schedule = ((0.0, 1.0), (1.0, 1.0))
FALLING: Schedule = ((0.0, 1.5), (1.0, 0.5))


@dataclass(frozen=True)
class Mix:
    """Weights and schedules are dealt to the sources in order of name, null last, repeating."""

    weights: tuple[float, ...] = (5, 2, 1)
    schedules: tuple[Schedule, ...] = (RISING, EVEN, FALLING)
    #: Words in the mix, as a share of the words in all sources.
    share: float = 1.5
    #: No source, and so no document, is taken more often than this.
    most_repeats: int = 2


def targets(sizes: list[int], mix: Mix) -> list[float]:
    """Words to take from each source: by weight, within ``most_repeats`` times its size.

    What a full source cannot give is shared among the others by weight, until
    none is above its limit.
    """
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sizes))]
    result = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), min(mix.share, mix.most_repeats) * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= mix.most_repeats * sizes[i]}
        for i in full or open_:
            result[i] = float(mix.most_repeats * sizes[i]) if full else weights[i] * unit
        left -= sum(result[i] for i in full)
        open_ = open_ - full if full else set()
    return result


def integral(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """Pieces (demand so far, start, length, weight at start, at end), with total demand one."""
    pieces = [(t, u - t, w, v) for (t, w), (u, v) in zip(schedule, schedule[1:])]
    area = sum(n * (w + v) / 2 for _, n, w, v in pieces)
    result, so_far = [], 0.0
    for t, n, w, v in pieces:
        result.append((so_far, t, n, w / area, v / area))
        so_far += n * (w + v) / 2 / area
    return result


def _time_of(demand: Column, pieces: Column) -> Column:
    """The time at which the integral of a schedule reaches ``demand`` (0 to 1)."""
    piece = F.element_at(F.filter(pieces, lambda p: p["demand"] <= demand), -1)
    rest = demand - piece["demand"]
    slope = (piece["w1"] - piece["w0"]) * piece["length"]
    start = piece["w0"] * piece["length"]
    # The root of slope/2 x^2 + start x = rest, in the form that also holds for slope 0.
    root = start + F.sqrt(F.greatest(start * start + 2 * slope * rest, F.lit(0.0)))
    return piece["start"] + piece["length"] * F.when(root > 0, F.least(2 * rest / root, F.lit(1.0))).otherwise(0.0)


def plan_mix(docs: DataFrame, mix: Mix = Mix(), *, row: str = "doc_id") -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns one row per input row: ``doc_id`` (or the column that ``row`` names), ``size`` (its words),
    ``source_size``, ``target`` (both of its source), ``taken`` (its words in
    the mix, repeats counted) and ``passes``, an array with the ``words`` and
    the training ``position`` (0 to 1) of each time it is used. The words taken
    from a source add up to its target, rounded; to make that so, the last
    document used counts in part. The plan depends on the rows alone, so reruns agree.

    A null source is a source of its own; a null or blank text has size 0 and
    is never used. An empty table gives an empty result. Each source counts as
    one line of configuration: the list of sources is read by the driver.
    """
    # The text counts too, so that rows with a null or repeated doc_id have places of their own.
    sized = stored(docs.select(
        F.col(row).alias("row"), "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.col("doc_id").cast("string"), whole_text()).alias("place")), "document-sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(),
                    key=lambda r: (r[0] is None, r[0]))
    # The running sum over a source is made of two short ones: over its slots, and within a slot.
    slots = math.isqrt(sum(r[2] for r in totals)) + 1
    sources = docs.sparkSession.createDataFrame(
        [(r[0], i, r[1], t, integral(mix.schedules[i % len(mix.schedules)]))
         for i, (r, t) in enumerate(zip(totals, targets([r[1] for r in totals], mix)))],
        "source string, source_no int, source_size long, target double, "
        "pieces array<struct<demand:double,start:double,length:double,w0:double,w1:double>>")
    placed = (sized.join(F.broadcast(sources.withColumnRenamed("source", "name")),
                         F.col("source").eqNullSafe(F.col("name")))
              .withColumn("slot", F.pmod("place", F.lit(slots))))
    before_slot = Window.partitionBy("source_no").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    in_slot = Window.partitionBy("source_no", "slot").orderBy("place", "row", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source_no", "slot").agg(F.sum("size").alias("n"))
              .select("source_no", "slot", F.coalesce(F.sum("n").over(before_slot), F.lit(0)).alias("slot_start")))
    begins = F.coalesce(F.sum("size").over(in_slot), F.lit(0))
    placed = placed.withColumn("begins", begins).join(starts, ["source_no", "slot"])
    wanted = F.round("target").cast("long")

    def use(k: Column) -> Column:
        at = F.col("begins") + F.col("slot_start") + k * F.col("source_size")
        return F.struct(F.greatest(F.least(wanted - at, F.col("size")), F.lit(0)).alias("words"),
                        F.when(wanted > 0, _time_of(F.least(at / wanted, F.lit(1.0)), F.col("pieces")))
                        .alias("position"))

    passes = F.filter(F.transform(F.array(*map(F.lit, range(mix.most_repeats))), use), lambda p: p["words"] > 0)
    return (placed.withColumn("passes", passes)
            .select(F.col("row").alias(row), "size", "source_size", "target",
                    F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("taken"), "passes"))


def in_training_order(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` that ``plan`` uses, in training order: ``row``, ``position`` and ``doc``."""
    uses = plan.select("row", "size", F.explode("passes").alias("use")).where("2 * use.words >= size")
    # Positions lie between 0 and 1, so equal ranges need no sample, and the join runs once.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.least(F.floor(F.col("position") * parts), F.lit(parts - 1)).cast("int")
    return (rows.join(uses.select("row", "use.position"), "row")
            .repartitionById(parts, part).sortWithinPartitions("position", "doc.doc_id"))


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``.

    A document that the mix uses twice comes twice. All documents are whole: one
    that the plan counts in part comes if that is half of it or more, so each
    source is within half a document of its target. Each row is a document of
    its own, also where its doc_id is null or repeated.
    """
    rows = numbered(docs)
    plan = plan_mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), mix, row="row")
    return in_training_order(rows, plan).select("doc.*")


def mix_summary(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Mix the documents, and tell for each row of ``docs`` what the mix holds of it.

    Returns ``doc_id``, ``size``, ``source_size`` and ``target`` as planned,
    ``taken`` (its words in the mixed documents, repeats counted) and
    ``passes``, an array with the ``place``, the training ``position`` (0 to 1)
    and the ``words`` of each time it comes.
    Places grow along the training order, with gaps.
    """
    rows = numbered(docs)
    plan = stored(plan_mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), mix, row="row"), "mix-plan")
    # The places are those of the sorted documents, so these are really brought in order.
    came = stored(in_training_order(rows, plan).select(
        "row", F.regexp_count(whole_text("doc.text"), F.lit(WORD)).cast("long").alias("words"), "position",
        F.monotonically_increasing_id().alias("place")), "mixed-documents")
    passes = came.groupBy("row").agg(F.sum("words").alias("taken"),
                                     F.sort_array(F.collect_list(F.struct("place", "position", "words"))).alias("passes"))
    return (rows.select("row", "doc.doc_id").join(plan.drop("taken", "passes"), "row").join(passes, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("passes", F.array()).alias("passes")))
