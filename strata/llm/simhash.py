"""SimHash near-duplicates found by multi-index hashing.

A fingerprint has 64 bits, one vote per word shingle and bit. Two fingerprints
that differ in at most three bits differ in at most one bit of one half, so each
half is a table index: a fingerprint is stored under its halves and looked up
under every half within one bit (a Hamming ball of 33 keys). What the lookup
fetches is checked on all 64 bits.

Equal fingerprints are one entry, whatever the number of documents. Where very
many different fingerprints share a half, comparing them two by two would cost
the square of their number; these entries are tied together by the words near
their other half instead, which finds the same groups at a cost that is fixed
for each entry.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.texts import LOWER, UPPER, WORD, in_slices
from strata.session import stored

SEED = 42
HALF = 32
MOST_DISTANCE = 3
_FOLD = str.maketrans(UPPER, LOWER)
_WORDS = re.compile(WORD)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if more than half of the shingles' XXH64 values have it. Fewer
    words than a shingle form one shingle; without words the result is zero.
    """
    words = _WORDS.findall((text or "").translate(_FOLD))
    if not words:
        return 0
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle)))) \
        if len(words) >= shingle else [" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _ball(half: Column, masks: list[int]) -> Column:
    """The keys that differ from ``half`` by one of the masks."""
    return F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: half.bitwiseXOR(m)))


def _index(prints: DataFrame) -> DataFrame:
    """Each fingerprint under both halves: ``side``, ``key`` and the ``other`` half."""
    low, high = F.col("f").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("f", HALF)
    return prints.select("f", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), high.alias("key"), low.alias("other")),
        F.struct(F.lit(1).alias("side"), low.alias("key"), high.alias("other")))).alias("x")
    ).select("f", "x.*")


def _lookups(index: DataFrame) -> DataFrame:
    """The keys one bit above each stored key.

    Of two keys one bit apart, one has the bit and the other lacks it. Looking
    up only the keys with one more bit finds each such pair once.
    """
    above = F.filter(F.transform(F.array(*(F.lit(1 << i) for i in range(HALF))),
                                 lambda m: F.col("key").bitwiseOR(m)),
                     lambda k: k != F.col("key"))
    return index.withColumn("key", F.explode(above))


def _pair_links(index: DataFrame, looked_up: DataFrame) -> DataFrame:
    """Links found by comparing the entries under each key."""
    rows = index.withColumn("home", F.lit(True)).union(looked_up.withColumn("home", F.lit(False)))
    right = index.select("side", "key", F.col("f").alias("g"))
    return (rows.join(right, ["side", "key"])
            .where((~F.col("home") | (F.col("f") < F.col("g")))
                   & (_bits_apart(F.col("f"), F.col("g")) <= MOST_DISTANCE))
            .select(F.col("f").alias("a"), F.col("g").alias("b")))


def _crowd_links(index: DataFrame, looked_up: DataFrame) -> DataFrame:
    """Links that join the same entries as ``_pair_links`` does, without pairs.

    Stored entries (equal halves) are put at every word within two bits of
    their other half, looked-up ones (halves one bit apart) at those within one
    bit. At a word, any entry is at most three bits from a stored entry within
    one bit of the word, so all are tied to the smallest such entry. Two linked
    entries always meet at a word like that. At most 529 stored and 1,056
    looked-up entries fit around one word, so no group grows with the data.
    """
    near = [0, *(1 << i for i in range(HALF))]
    far = [(1 << i) | (1 << j) for i, j in combinations(range(HALF), 2)]
    at = ["side", "key", "word"]
    put = (index.select("f", "side", "key", F.lit(True).alias("centre"), _ball(F.col("other"), near).alias("word"))
           .union(index.select("f", "side", "key", F.lit(False), _ball(F.col("other"), far)))
           .union(looked_up.select("f", "side", "key", F.lit(False), _ball(F.col("other"), near))))
    centres = put.where("centre").groupBy(at).agg(F.min("f").alias("b"))
    return (put.join(centres, at).where("f <> b")
            .select(F.col("f").alias("a"), "b").distinct())


def fingerprint_links(prints: DataFrame, crowded: int = 500) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``f`` at most three bits apart.

    Every link is between fingerprints at most three bits apart, and every two
    such fingerprints are connected by links. Keys with more than ``crowded``
    entries are handled without comparing pairs; the components are the same.
    """
    index = stored(_index(prints.select("f").distinct()), "fingerprint-index")
    crowds = stored(index.groupBy("side", "key").count().where(F.col("count") > crowded)
                    .select("side", "key"), "crowded-keys")
    looked_up = _lookups(index)
    if crowds.isEmpty():
        return _pair_links(index, looked_up)
    keys = ["side", "key"]
    return _pair_links(index.join(crowds, keys, "left_anti"),
                       looked_up.join(crowds, keys, "left_anti")).union(
        _crowd_links(index.join(crowds, keys, "left_semi"),
                     looked_up.join(crowds, keys, "left_semi")))


def near_duplicates(docs: DataFrame, *, shingle: int = 3, crowded: int = 500) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of three bits or fewer.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest doc_id of the group.

    Texts that are null or hold no word have fingerprint zero and are linked
    like any other. A null doc_id gets its group's component like other rows;
    repeated rows repeat in the result. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    firsts = stored(marked.groupBy(F.col("fingerprint").alias("f"))
                    .agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(firsts, crowded))
    members = firsts.join(groups, firsts.f == groups.node, "left").select(
        "f", "first_id", F.coalesce("component", "f").alias("component"))
    members = stored(members, "fingerprint-groups")
    least = stored(members.groupBy("component").agg(F.min("first_id").alias("component_id")), "first-documents")
    found = stored(members.join(least, "component").select("f", "component_id"), "fingerprint-components")
    return (marked.join(found, marked.fingerprint == found.f)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
