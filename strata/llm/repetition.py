"""Quality rules on words, lines and repeated passages.

Repeated passages are found with a suffix array over the words of a text:
suffixes that share a beginning stand side by side, and the longest common
prefix of neighbours tells how long each passage is. Every place is covered by
the longest passage that begins there and occurs elsewhere too, so the union of
these spans is the union of all maximal repeated passages.

Many texts are handled in one array. The words of different texts are different
symbols, so no passage reaches from one text into another.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import WORD, in_slices

_WORDS = re.compile(WORD)
_LINES = re.compile(r"[^\n]+")
_SPACES, _SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
#: Marks neighbouring suffixes that no round has parted yet; larger than any length.
_TIED = np.int32(2**31 - 1)


@dataclass(frozen=True)
class Limits:
    """A text beyond any of these is not kept."""

    least_words: int = 50
    #: Percent of words in three-word windows that occur twice or more.
    most_window_percent: int = 50
    #: Shortest repeated passage that counts, in words.
    passage_words: int = 8
    #: Share of the words that repeated passages may cover.
    most_covered: float = 0.4
    #: Words in the longest passage that may occur twice.
    longest_passage: int = 100


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:last + 1]`` for each pair, from minima of ever wider blocks."""
    first, end, least = first.copy(), last + 1, np.full(len(first), _TIED, dtype=np.int32)
    while True:
        odd = np.flatnonzero((first < end) & (first & 1 == 1))
        least[odd] = np.minimum(least[odd], values[first[odd]])
        first[odd] += 1
        odd = np.flatnonzero((first < end) & (end & 1 == 1))
        end[odd] -= 1
        least[odd] = np.minimum(least[odd], values[end[odd]])
        if not (first < end).any():
            return least
        first >>= 1
        end >>= 1
        if len(values) % 2:
            values = np.append(values, _TIED)
        values = np.minimum(values[::2], values[1::2])


def common_prefixes(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest passage from there that also begins elsewhere.

    The suffix array is built by doubling: each round sorts suffixes by twice as
    many symbols as the one before. Where a round parts two neighbours, they
    share the symbols of the round before and what the suffixes behind those
    share, which is the least of the lengths already found between the two. Only
    the last round's ranks are kept, some 40 bytes for each symbol at most.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    # What the suffixes in a place and the one before it share; _TIED until a round parts them.
    shared = np.zeros(n, dtype=np.int32)
    shared[1:][symbols[order[1:]] == symbols[order[:-1]]] = _TIED
    rank, length = np.empty(n, dtype=np.int32), 1
    while (tied := shared == _TIED).any():
        # A rank is the place of the first suffix that has it.
        rank[order] = np.maximum.accumulate(np.where(tied, np.int32(0), np.arange(n, dtype=np.int32)))
        # Only suffixes that still share their rank need sorting again.
        places = tied.copy()
        places[:-1] |= tied[1:]
        places = np.flatnonzero(places).astype(np.int32)
        some = order[places]
        after = np.full(len(some), -1, dtype=np.int32)
        inside = some < n - length
        after[inside] = rank[some[inside] + length]
        by = np.lexsort((after, rank[some]))
        order[places], after = some[by], after[by]
        del some, inside, by
        parted = np.flatnonzero(tied[places[1:]] & (after[1:] != after[:-1]))
        left, right = after[parted], after[parted + 1]
        more = np.zeros(len(parted), dtype=np.int32)
        more[left >= 0] = _least(shared, left[left >= 0] + 1, right[left >= 0])
        shared[places[parted + 1]] = length + more
        length *= 2
    longest = np.zeros(n, dtype=np.int32)
    longest[order] = shared
    longest[order[:-1]] = np.maximum(longest[order[:-1]], shared[1:])
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which places lie in a repeated passage of ``least`` words or more."""
    places = np.arange(len(longest), dtype=np.int32)
    return np.maximum.accumulate(np.where(longest >= least, places + longest, 0)) > places


class _Numbers(dict):
    """A number for each different word, from ``first`` on."""

    def __init__(self, first: int):
        self.first = first

    def __missing__(self, word: str) -> int:
        number = self[word] = self.first + len(self)
        return number


def measure(texts: list[str], passage_words: int) -> pd.DataFrame:
    """Counts of words, symbols, repeated lines and repeated passages of each text."""
    symbols, repeated, used = [], [], 0
    for t in texts:
        # One word or line at a time: lists of them would take far more memory than the text.
        numbers = _Numbers(used)
        symbols.append(np.fromiter(map(numbers.__getitem__, map(re.Match.group, _WORDS.finditer(t))), np.int32))
        used += len(numbers)
        lines = Counter(filter(_WORDS.search, map(re.Match.group, _LINES.finditer(t))))
        repeated.append(lines.total() - len(lines))
    counts = np.array([len(s) for s in symbols], dtype=np.int64)
    longest = common_prefixes(np.concatenate([*symbols, np.zeros(0, np.int32)]))
    ends = np.cumsum(counts)

    def per_text(values: np.ndarray, total: Callable[[np.ndarray], int]) -> list[int]:
        return [int(total(values[end - n:end])) if n else 0 for n, end in zip(counts, ends)]

    return pd.DataFrame({
        "n_words": counts, "word_chars": [len(t) - sum(map(t.count, _SPACES)) for t in texts],
        "n_symbols": [sum(map(t.count, _SYMBOLS)) for t in texts],
        "n_dup_lines": repeated,
        "n_repeat_words": per_text(_covered(longest, 3), np.count_nonzero),
        "n_passage_words": per_text(_covered(longest, passage_words), np.count_nonzero),
        "longest_repeat": per_text(longest, np.max)})


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words", "longest_repeat"]


def apply_quality_rules(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Measure each text and decide whether to keep it.

    Returns one row per input row: ``doc_id``, the counts, ``base_failed`` (too
    few words, or too many in repeated three-word windows) and ``kept``, which
    also needs repeated passages to stay within the limits.

    Null, empty and blank texts have no words and fail. An empty table gives an
    empty result, and repeated rows are measured each by itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, most_bytes=2_000_000):
            found = measure([t or "" for t in batch.column("text").to_pylist()], limits.passage_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in COUNTS)], names=["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(
        run, ", ".join([f"doc_id {kind}", *(f"{c} bigint" for c in COUNTS)]))
    base_failed = ((F.col("n_words") < limits.least_words)
                   | (100 * F.col("n_repeat_words") > limits.most_window_percent * F.col("n_words")))
    repetitive = ((F.col("n_passage_words") > limits.most_covered * F.col("n_words"))
                  | (F.col("longest_repeat") > limits.longest_passage))
    return measured.withColumns({"base_failed": base_failed, "kept": ~base_failed & ~repetitive})
