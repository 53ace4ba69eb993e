"""Token counts from a tokenizer compiled to a finite-state transducer.

Byte-pair merges depend on their surroundings only through neighbouring tokens:
a sequence of tokens is the tokenizer's own if each two neighbours would come out
of their joined bytes unchanged. The last token of every prefix of a text can
therefore be found from the prefixes before it, and a state needs to hold just
the vocabulary entries that the text may be inside of, each with the token before
it. Reading a byte leads to one next state and changes the number of tokens by a
fixed amount, which is written on the transition.

States and transitions are compiled when a text first needs them. A stretch of
text is a map from the state before it to the state after it and the tokens it
adds. Every piece of the tokenizer's split (found by a scan that composes such
maps for blocks of text) starts in the same state, so the map of a short piece is
one number, and the counts of a text are differences of a running sum over all
pieces.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.byte_bpe import piece_starts
from strata.llm.texts import in_slices, whole_text

#: An entry that the text may be inside of: its trie node, the token before it (or None), tokens before it.
Open = tuple[int, "int | None", int]
START: tuple[Open, ...] = ((0, None, 0),)
#: Characters of a stretch whose map is remembered.
STRETCH = 32


def _byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Transducer:
    """The compiled tokenizer: ``advance`` reads bytes, ``count`` whole pieces."""

    def __init__(self, definition: bytes, most_transitions: int = 500_000) -> None:
        parts = json.loads(definition)
        model, cut = parts["model"], parts.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") \
                or parts.get("normalizer") or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters = _byte_letters()
        number = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(letters[c] for c in x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[number[a], number[b]] = (rank, number[a + b])
        #: The two tokens that each token is made of, and the rank of that merge.
        self.parts = {t: (a, b, rank) for (a, b), (rank, t) in self.merges.items()}
        # An entry whose own string would be cut otherwise never comes out. Halves come before the whole.
        whole = {i for i in number.values() if i not in self.parts}
        for t, (a, b, rank) in self.parts.items():
            if a in whole and b in whole and self.apart(a, b, rank):
                whole.add(t)
        self.children: list[dict[int, int]] = [{}]
        self.entry: list[int | None] = [None]
        for text, i in number.items():
            at = 0
            for byte in text:
                if byte not in self.children[at]:
                    self.children[at][byte] = len(self.children)
                    self.children.append({})
                    self.entry.append(None)
                at = self.children[at][byte]
            self.entry[at] = i if i in whole else None
        #: Strings that are one token wherever they occur.
        self.special = [t["content"] for t in parts.get("added_tokens", []) if t.get("special")]
        self.most_transitions = most_transitions
        self.forget()

    def forget(self) -> None:
        """Drop what was compiled; it is compiled again when needed."""
        self.number: dict[tuple[Open, ...], int] = {START: 0}
        self.states = [START]
        self.transitions: dict[int, tuple[int, int]] = {}
        self.maps: dict[str, int] = {}

    def apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether two tokens side by side stay apart in all merges of a rank below ``before``.

        Parts that touch where the tokens meet are merged if that comes before the merges that use them up.
        """
        a, a_until = left, before
        while True:
            b, b_until = right, before
            while True:
                rank, _ = self.merges.get((a, b), (math.inf, 0))
                # Of equal merges the left one comes first.
                if rank < a_until and rank <= b_until:
                    return False
                if b not in self.parts:
                    break
                b, _, b_until = self.parts[b]
            if a not in self.parts:
                return True
            _, a, a_until = self.parts[a]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from a state on a byte: the next state, and how the number of tokens changes."""
        inside = [(child, before, n) for node, before, n in self.states[state]
                  if (child := self.children[node].get(byte)) is not None]
        last, tokens = next((self.entry[node], n + 1) for node, before, n in inside
                            if self.entry[node] is not None and (before is None or self.apart(before, self.entry[node])))
        after = (*((node, before, n - tokens) for node, before, n in inside if self.children[node]), (0, last, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        found = self.transitions[state << 8 | byte] = self.number[after], tokens
        return found

    def advance(self, state: int, data: bytes) -> tuple[int, int]:
        """The state after ``data``, and the tokens that it adds."""
        known, total = self.transitions, 0
        for byte in data:
            found = known.get(state << 8 | byte) or self.compile(state, byte)
            state = found[0]
            total += found[1]
        return state, total

    def count(self, piece: str) -> int:
        """The number of tokens of a piece."""
        if len(piece) <= STRETCH:
            found = self.maps[piece] = self.advance(0, piece.encode())[1]
            return found
        state = total = 0
        for i in range(0, len(piece), STRETCH):
            if len(self.transitions) >= self.most_transitions:
                here = self.states[state]
                self.forget()
                state = self.number.setdefault(here, len(self.states))
                self.states += [here] if state else []
            state, added = self.advance(state, piece[i:i + STRETCH].encode())
            total += added
        return total

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; a special string counts as one and cuts the text."""
        parts, owner = texts, np.arange(len(texts))
        special = np.zeros(len(texts), dtype=np.int64)
        for mark in self.special:
            cut = [p.split(mark) for p in parts]
            np.add.at(special, owner, [len(c) - 1 for c in cut])
            owner = np.repeat(owner, [len(c) for c in cut])
            parts = [p for c in cut for p in c]
        counts, ends = [0], [0]
        for text, starts in zip(parts, piece_starts(parts)):
            if len(self.transitions) >= self.most_transitions:
                self.forget()
            if len(self.maps) >= self.most_transitions:
                self.maps.clear()
            cuts = starts.tolist()
            pieces = [text[a:b] for a, b in zip(cuts, cuts[1:])]
            counts += [n or self.count(p) for p, n in zip(pieces, map(self.maps.get, pieces))]
            ends.append(len(counts) - 1)
        so_far = np.cumsum(counts)[ends]
        return special + np.bincount(owner, weights=np.diff(so_far), minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def transducer(definition: bytes) -> Transducer:
    """The transducer of a tokenizer file, made once in each Python worker."""
    return Transducer(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, *, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (in UTF-8), ``n_tokens`` and ``over_limit`` of each row.

    ``tokenizer_file`` is the JSON definition of a byte-level BPE tokenizer; the
    driver reads it and sends it along with the tasks. Its special strings count
    as one token each, and no others are added. A null text counts as empty and
    has no tokens; rows that repeat come out as often. An empty table gives an
    empty result.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(definition)
        for batch in in_slices(batches, most_bytes=1_000_000):
            counts = machine.count_texts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", whole_text().alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return (sized.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
