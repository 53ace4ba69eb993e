"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are first cut into pieces: contractions, runs of letters, of digits and of
other characters, each with one space before it, and white space. A small
machine over classes of characters finds the cuts. Each class acts on the
machine's states as a function; functions compose associatively, so blocks of
text are composed independently and joined by a scan, all in whole-array steps.
Pieces are then merged pair by pair, lowest rank first, and remembered.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import in_slices

# --- cutting a text into pieces -------------------------------------------------------

#: Letters and digits that Unicode 16 added, which older character tables lack.
NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
NEW_DIGITS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"

LETTER, DIGIT, OTHER, SPACE, BLANK = range(5)
#: Classes that depend on what follows: white space before a character that is none, and the
#: apostrophe of a contraction with one or two letters. The last class stands between texts.
LAST_SPACE, LAST_BLANK, SHORT, LONG, BREAK = range(5, 10)
#: States: a piece has just ended; inside a run of letters, digits, others or white space;
#: after a space that belongs to the next piece; one or two letters before a contraction's end.
FRESH, LETTERS, DIGITS, OTHERS, BLANKS, JOINED, ONE_MORE, TWO_MORE = range(8)


def _members(ranges: str) -> np.ndarray:
    ends = [[int(x, 16) for x in r.split("-")] for r in ranges.split()]
    return np.concatenate([np.arange(e[0], e[-1] + 1) for e in ends])


@cache
def classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[_members(NEW_LETTERS)], table[_members(NEW_DIGITS)] = LETTER, DIGIT
    table[_members(WHITE_SPACE)] = BLANK
    table[0x20] = SPACE
    return table


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins with this character."""
    if kind == BREAK:
        return FRESH, True
    if state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if kind in (SPACE, BLANK):
        return BLANKS, state != BLANKS
    if kind in (LAST_SPACE, LAST_BLANK):
        return (JOINED if kind == LAST_SPACE else FRESH), True
    if kind in (SHORT, LONG) and state not in (JOINED, OTHERS):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    run = {LETTER: LETTERS, DIGIT: DIGITS}.get(kind, OTHERS)
    return run, state not in (run, JOINED)


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions on states that a text can have: the classes' and their compositions.

    Returns what each function does to each state, the function that any two
    compose to, the function of each class, and for each class and state
    whether a piece begins.
    """
    steps = [[_step(s, k) for s in range(8)] for k in range(10)]
    known = list(dict.fromkeys(tuple(s for s, _ in row) for row in steps))
    first = [known.index(tuple(s for s, _ in row)) for row in steps]
    number = {f: i for i, f in enumerate(known)}
    for f in known:
        for g in [known[i] for i in first]:
            if (h := tuple(g[s] for s in f)) not in number:
                number[h] = len(known)
                known.append(h)
    together = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], dtype=np.uint16)
    begins = np.array([[b for _, b in row] for row in steps])
    return np.array(known, dtype=np.uint8), together, np.array(first, dtype=np.uint16), begins


def _states_before(acts: np.ndarray, block: int = 64) -> np.ndarray:
    """The state before each character, given the function of each: an exclusive scan.

    Blocks are composed side by side, their results scanned in the same way, and
    the states then carried through all blocks side by side.
    """
    known, together, *_ = _functions()
    padded = np.zeros(-(-len(acts) // block) * block, dtype=np.uint16)
    padded[:len(acts)] = acts
    rows = np.ascontiguousarray(padded.reshape(-1, block).T)
    if rows.shape[1] == 1:
        states = np.zeros(1, dtype=np.uint8)
    else:
        whole = rows[0]
        for row in rows[1:]:
            whole = together[whole, row]
        states = _states_before(whole)
    before = np.empty(rows.shape, dtype=np.uint8)
    for i, row in enumerate(rows):
        before[i] = states
        states = known[row, states]
    return before.T.ravel()[:len(acts)]


def piece_starts(texts: list[str]) -> list[np.ndarray]:
    """Where the pieces of each text begin, in characters, with the text's length at the end."""
    if not texts:
        return []
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = classes()[codes]
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[breaks] = BREAK
    after, second = np.append(codes[1:], 0), np.append(codes[2:], [0, 0])
    follows = np.append(kinds[1:], BREAK)
    last = follows < SPACE
    at = np.flatnonzero(codes == ord("'"))
    kinds[at[np.isin(after[at], [ord(x) for x in "stmd"])]] = SHORT
    for a, b in ("re", "ve", "ll"):
        kinds[at[(after[at] == ord(a)) & (second[at] == ord(b))]] = LONG
    kinds[(kinds == SPACE) & last] = LAST_SPACE
    kinds[(kinds == BLANK) & last] = LAST_BLANK
    *_, of_class, begins = _functions()
    before = _states_before(of_class[kinds])
    starts = np.flatnonzero(begins[kinds, before])
    cuts = np.searchsorted(starts, breaks, side="right")
    return [starts[a:b] - s for a, b, s in zip(np.append(0, cuts[:-1]), cuts, np.append(0, breaks[:-1] + 1))]


# --- merging pairs --------------------------------------------------------------------


class Vocabulary:
    """Byte strings by rank, read from lines of a base64 string and its rank."""

    def __init__(self, lines: bytes, remembered: int = 250_000) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.remembered = remembered
        self.known: dict[str, tuple[int, ...]] = {}
        strings = sorted(self.ranks, key=self.ranks.get)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        self.lengths[[self.ranks[s] for s in strings]] = [len(s) for s in strings]
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none is in the vocabulary."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._merge_long(piece) if len(piece) > 100 else self._merge_short(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        """Search all pairs for the lowest each time, which is fastest for a word."""
        rank, none = self.ranks.get, len(self.lengths)
        cuts = list(range(len(piece) + 1))
        pairs = [rank(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(piece[cuts[i]:cuts[i + 2]], none)
            if i:
                pairs[i - 1] = rank(piece[cuts[i - 1]:cuts[i + 1]], none)
        return [rank(piece[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Keep the pairs in a heap, so that a very long run takes no quadratic time."""
        ranks = self.ranks
        ends = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        pairs = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, at, end = heapq.heappop(pairs)
            middle = ends[at]
            # A pair is out of date once either part has been merged into another.
            if middle <= at or middle >= end or ends[middle] != end:
                continue
            ends[at], ends[middle] = end, -1
            if end < len(piece):
                before[end] = at
                if (r := ranks.get(piece[at:ends[end]])) is not None:
                    heapq.heappush(pairs, (r, at, ends[end]))
            if (left := before[at]) >= 0 and (r := ranks.get(piece[left:end])) is not None:
                heapq.heappush(pairs, (r, left, end))
        result, at = [], 0
        while at < len(piece):
            result.append(ranks[piece[at:ends[at]]])
            at = ends[at]
        return result

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        known, result = self.known, []
        for text, starts in zip(texts, piece_starts(texts)):
            ids: list[int] = []
            cuts = starts.tolist()
            for piece in [text[a:b] for a, b in zip(cuts, cuts[1:])]:
                found = known.get(piece)
                if found is None:
                    found = tuple(self.merge(piece.encode("utf-8", "surrogatepass")))
                    if len(piece) <= 40:
                        if len(known) >= self.remembered:
                            known.clear()
                        known[piece] = found
                ids += found
            result.append(np.array(ids, dtype=np.int32))
        return result

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token begins."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of the tokens, each written at its offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        shift = np.repeat(self.places[ids] - offsets, lengths)
        return self.bytes[np.arange(offsets[0], offsets[0] + len(shift)) + shift].tobytes()


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> Vocabulary:
    """The vocabulary of a rank file, made once in each Python worker."""
    return Vocabulary(lines)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.array([])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` (the byte where each token begins) of each row.

    ``rank_file`` is read by the driver and sent along with the tasks. A null
    text counts as empty and has no tokens.
    """
    with open(rank_file, "rb") as f:
        lines = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines)
        for batch in in_slices(batches, most_bytes=1_000_000):
            ids = words.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(ids), _lists([words.offsets(x) for x in ids])],
                names=["doc_id", "ids", "offsets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, offsets array<int>")


def decode_tokens(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` and ``offsets`` stand for."""
    with open(rank_file, "rb") as f:
        lines = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines)
        for whole in batches:
            for batch in (whole.slice(i, 64) for i in range(0, whole.num_rows, 64)):
                pairs = zip(batch.column("ids"), batch.column("offsets"))
                texts = [words.decode(*(x.values.to_numpy() for x in p)) for p in pairs]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                                 names=["doc_id", "ids", "offsets", "decoded"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids", "offsets").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, offsets array<int>, decoded binary")


def encoding_summary(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of what they decode to."""
    return decode_tokens(encode_texts(docs, rank_file), rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
