"""A manifest of a dataset: a tree of SHA-256 digests that proves what each document held.

A leaf is the digest of a document's fields. The leaves of a source stand in
order of doc_id; every ``FAN_OUT`` neighbours have a parent, the digest of their
digests, and so on up to the source's subroot. The subroots have a tree of the
same kind above them, whose top is the root.

A digest in hexadecimal is exactly one block of SHA-256, so the hash of a parent
passes through one state before each child. Parents keep these states. To see
what a changed document does to the root, each level takes the state before the
changed child and hashes on from there: the replacement and the children to its
right, but nothing to its left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import assign_surrogate_keys
from strata.session import stored

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bytes of a digest, and of a state.
SIZE = 32

# --- SHA-256 on many messages at once -------------------------------------------------


def _cube_root(n: int) -> int:
    low, high = 0, 1 << (n.bit_length() // 3 + 1)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle ** 3 <= n else (low, middle - 1)
    return low


_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, isqrt(p) + 1))]
#: The first 32 bits behind the point of the primes' square and cube roots.
_START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in _PRIMES[:8]], dtype=np.uint32)
_ADDED = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in _PRIMES[:64]], dtype=np.uint32)
_HEX = np.array([list(f"{b:02x}".encode()) for b in range(256)], dtype=np.uint8)


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> np.uint32(n)) | (x << np.uint32(32 - n))


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (8 words by column) after one more block (16 words by column) each."""
    w = list(blocks)
    for i in range(16, 64):
        a, b = w[i - 15], w[i - 2]
        w.append(w[i - 16] + w[i - 7] + (_turn(a, 7) ^ _turn(a, 18) ^ (a >> np.uint32(3)))
                 + (_turn(b, 17) ^ _turn(b, 19) ^ (b >> np.uint32(10))))
    a, b, c, d, e, f, g, h = states
    for added, word in zip(_ADDED, w):
        one = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + added + word
        two = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h])


def _words(data: np.ndarray) -> np.ndarray:
    """Bytes by row as big-endian words by column."""
    return np.ascontiguousarray(np.ascontiguousarray(data).view(">u4").astype(np.uint32).T)


def _bytes(words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(words.T).astype(">u4").view(np.uint8)


def _hex_block(digests: np.ndarray) -> np.ndarray:
    return _words(_HEX[digests].reshape(len(digests), 2 * SIZE))


def _end_block(blocks: np.ndarray) -> np.ndarray:
    """The padding after messages of so many whole blocks."""
    end = np.zeros((16, len(blocks)), dtype=np.uint32)
    end[0], end[15] = 0x80000000, blocks * 512
    return end


def hash_runs(children: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests of runs of child digests, and the state before each child.

    ``children`` is an array of (run, slot, byte); run i uses its first ``counts[i]`` slots.
    """
    state = np.repeat(_START[:, None], len(counts), axis=1)
    before = np.zeros(children.shape, dtype=np.uint8)
    for slot in range(children.shape[1]):
        used = np.flatnonzero(counts > slot)
        before[used, slot] = _bytes(state[:, used])
        state[:, used] = absorb(state[:, used], _hex_block(children[used, slot]))
    return _bytes(absorb(state, _end_block(counts))), before


def resume(before: np.ndarray, replacement: np.ndarray, right: np.ndarray, n_right: np.ndarray,
           counts: np.ndarray) -> np.ndarray:
    """Digests of parents in which one child is replaced.

    Starts from the state ``before`` that child, and hashes the replacement and
    the first ``n_right`` digests of ``right``.
    """
    state = absorb(_words(before), _hex_block(replacement))
    for slot in range(int(n_right.max(initial=0))):
        used = np.flatnonzero(n_right > slot)
        state[:, used] = absorb(state[:, used], _hex_block(right[used, slot]))
    return _bytes(absorb(state, _end_block(counts)))


# --- the tree -------------------------------------------------------------------------


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The digest of fields, each with its length before it, so that no two lists of fields read the same."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _padded(digests: list[bytes], most: int) -> np.ndarray:
    """Joined digests of each row as an array of (row, slot, byte)."""
    return np.frombuffer(b"".join(d.ljust(most * SIZE, b"\0") for d in digests), dtype=np.uint8).reshape(-1, most, SIZE)


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``digest`` and ``states`` to rows of joined ``children``; an only node of a tree stays as it is."""
    for whole in batches:
        for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
            children = batch.column("children").to_pylist()
            counts = np.array([len(c) // SIZE for c in children])
            digests, before = hash_runs(_padded(children, FAN_OUT), counts)
            alone = np.array(batch.column("n").to_pylist()) == 1
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, pa.binary()) for x in (
                [c if one else d.tobytes() for c, one, d in zip(children, alone, digests)],
                [b[:k].tobytes() for b, k in zip(before, counts)]))], names=[*batch.schema.names, "digest", "states"])


def _levels(nodes: DataFrame, carried: Sequence[str] = ()) -> list[DataFrame]:
    """The parents of ``nodes(tree, at, n, digest)``, their parents and so on, up to one node in each tree.

    ``n`` is the number of nodes that the tree has on the level. ``carried``
    columns of the lowest nodes are kept in lists beside them.
    """
    levels, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1 or not levels:
        members = F.sort_array(F.collect_list(F.struct("at", "digest", *carried)))
        runs = nodes.groupBy("tree", "n", F.expr(f"at div {FAN_OUT}").alias("at")).agg(members.alias("m")).select(
            "tree", "at", "n", F.expr("aggregate(m.digest, cast('' as binary), (a, b) -> concat(a, b))").alias("children"),
            *[F.col(f"m.{c}").alias(c) for c in carried])
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in runs.schema.fields)
        levels.append(stored(runs.mapInArrow(_hash_batches, f"{fields}, digest binary, states binary"), "manifest-level"))
        nodes, carried = _parents(levels[-1]), ()
        most = -(-most // FAN_OUT)
    return levels


def _parents(runs: DataFrame) -> DataFrame:
    return runs.select("tree", "at", F.expr(f"(n + {FAN_OUT - 1}) div {FAN_OUT}").alias("n"), "digest")


def _steps_down(runs: DataFrame) -> DataFrame:
    """The path from each child of ``runs`` to the root, given the ``path`` of its parent."""
    slots = F.posexplode(F.expr(f"sequence(1, length(children), {SIZE})")).alias("slot", "from")
    step = F.when(F.col("n") > 1, F.array(F.struct(
        F.expr(f"substring(states, from, {SIZE})").alias("state"),
        F.expr(f"concat(substring(children, 1, from - 1), substring(children, from + {SIZE}))").alias("siblings"),
        F.col("slot")))).otherwise(F.array())
    return runs.select("*", slots).select(
        "tree", (F.col("at") * FAN_OUT + F.col("slot")).alias("at"), F.concat(step, "path").alias("path"))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs with the ``path`` from their parent to the root; ``tops(tree, path)`` begins above each tree."""
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for runs in reversed(levels[1:]):
        above = _steps_down(runs.join(above, ["tree", "at"]))
    return levels[0].join(above, ["tree", "at"])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf of a run, the digest of its siblings up to the root, and the root that its replacement leads to."""
    for whole in batches:
        for batch in (whole.slice(i, 250) for i in range(0, whole.num_rows, 250)):
            rows = batch.to_pylist()
            counts = [len(r["children"]) // SIZE for r in rows]
            run = np.repeat(np.arange(len(rows)), counts)
            slot = np.concatenate([np.arange(c) for c in counts]) if rows else np.zeros(0, dtype=int)
            proofs, steps = [], []
            for r, count in zip(rows, counts):
                above = b"".join(s["siblings"] for s in r["path"]).hex().encode()
                for k in range(count):
                    at, path = k * SIZE, r["path"]
                    others = r["children"][:at] + r["children"][at + SIZE:]
                    proofs.append(hashlib.sha256(others.hex().encode() + above).hexdigest())
                    own = {"state": r["states"][at:at + SIZE], "siblings": others, "slot": k}
                    steps.append([own, *path] if r["n"] > 1 else path)
            digest = np.frombuffer(b"".join(d for r in rows for d in r["received"]), dtype=np.uint8).reshape(-1, SIZE).copy()
            for depth in range(max(map(len, steps), default=0)):
                some = np.array([i for i, s in enumerate(steps) if len(s) > depth])
                taken = [steps[i][depth] for i in some]
                right = [s["siblings"][s["slot"] * SIZE:] for s in taken]
                before = np.frombuffer(b"".join(s["state"] for s in taken), dtype=np.uint8).reshape(-1, SIZE)
                digest[some] = resume(before, digest[some], _padded(right, FAN_OUT - 1),
                                      np.array([len(x) // SIZE for x in right]),
                                      np.array([len(s["siblings"]) // SIZE + 1 for s in taken]))
            leaves = [r["children"][k * SIZE:(k + 1) * SIZE].hex() for r, c in zip(rows, counts) for k in range(c)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").flatten(), pa.array(leaves, pa.string()), pa.array([rows[i]["subroot"].hex() for i in run], pa.string()),
                 pa.array(proofs, pa.string()), pa.array([d.tobytes().hex() for d in digest], pa.string())],
                names=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def verify_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Check the texts ``received`` for ``docs`` against the manifest of ``docs``.

    Returns one row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its
    source), ``root``, ``proof_sha256`` (the digest of all siblings on the way
    to the root), ``folded_root`` (the root with the received text in the
    document's place) and ``verified``, whether both roots agree.

    Null fields differ from empty ones. A null source is a source of its own.
    Null doc_ids come first in their source; rows that share a doc_id are in
    order of their digests, and equal rows are leaves of their own. An empty
    table gives an empty result.
    """
    columns = [F.col(c) for c in FIELDS]
    leaves = stored(docs.select(
        "doc_id", "source", F.unhex(leaf_digest(columns)).alias("digest"),
        F.unhex(leaf_digest([received if c == "text" else F.col(c) for c in FIELDS])).alias("received")), "leaves")
    # Numbered over all sources: a place is also one in the source, counted from the source's first.
    placed = assign_surrogate_keys(
        leaves, [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "digest", "received")], "place").frame
    sources = stored(placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("n")), "sources")
    numbered = assign_surrogate_keys(sources, [F.col("first")], "tree")
    names = numbered.frame.select("tree", "first", "n", F.col("source").alias("name"))
    nodes = placed.join(names, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "n", "digest", "doc_id", "received")
    levels = _levels(nodes, ["doc_id", "received"])
    subroots = levels[-1].select("tree", "digest")
    upper = _levels(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"),
                                    F.lit(numbered.rows).cast("long").alias("n"), "digest"))
    top = upper[-1].select("digest").first()
    nothing = F.expr("cast(array() as array<struct<state:binary,siblings:binary,slot:int>>)")
    tops = _steps_down(_with_paths(upper, upper[-1].select("tree", nothing.alias("path"))))
    tops = stored(tops.select((F.col("at") + 1).alias("tree"), "path").join(
        subroots.withColumnRenamed("digest", "subroot"), "tree"), "subroot-paths")
    found = _with_paths(levels, tops.select("tree", "path")).join(tops.select("tree", "subroot"), "tree")
    kind = docs.schema["doc_id"].dataType.simpleString()
    proved = found.select("n", "children", "states", "doc_id", "received", "path", "subroot").mapInArrow(
        _prove, f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(top[0].hex() if top else None).cast("string")
    return proved.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
