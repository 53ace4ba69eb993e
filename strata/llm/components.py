"""Connected components of a graph given as a table of links.

The large-star and small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014): the work of a round is linear in the links, and
the number of rounds grows with the logarithm of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``least``, the smallest neighbour ``b`` of each ``a`` (or ``a`` itself).

    Both sides of the join are stored tables, so that Spark can split the links
    of a node that has very many.
    """
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return stored(_with_least(both).where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    tied = _with_least(links)
    return stored(tied.select("a", F.col("least").alias("b"))
                  .union(tied.select(F.col("b").alias("a"), F.col("least").alias("b")))
                  .where("a <> b").distinct(), "links")


def _contents(links: DataFrame) -> tuple:
    """Count and checksum of a set of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``: the smallest node reachable.

    Links have no direction; repeated links and links of a node to itself add
    nothing, and links with a null end are left out. No links, no rows.
    """
    links = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = _contents(links)
    while before[0]:
        links = _small_star(_large_star(links))
        after = _contents(links)
        if after == before:
            break
        before = after
    # Every node but the smallest is now tied to the smallest of its component.
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
