"""Scan texts for secrets with one automaton for all rules.

The automaton reads a text once, from its end, and tells at each byte which
rules have a match that begins there. Only from these places does a rule's own
automaton run forward, to the end of its longest match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.automaton import Automaton, compile_patterns, parse
from strata.llm.texts import in_slices


@dataclass(frozen=True)
class Rule:
    """Finds ``lead`` followed by ``value``, and drops matches whose value is shorter than ``least``."""

    kind: str
    value: str
    lead: str = ""
    least: int = 0
    any_case: bool = False


#: Base rules first: assignments to secret-like names, cloud access keys, long hexadecimal strings.
RULES = (
    Rule("assign", "[A-Za-z0-9+/_.=-]+", least=6, any_case=True,
         lead=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", least=40),
    Rule("slack", "xox[abeoprs]-[A-Za-z0-9-]+", least=20),
    Rule("google", "AIza[A-Za-z0-9_-]+", least=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = tuple(r.kind for r in RULES[:3])


@dataclass
class Scanner:
    """The compiled rules."""

    rules: tuple[Rule, ...] = RULES
    starts: Automaton = field(init=False)
    whole: list[Automaton] = field(init=False)
    leads: list[Automaton | None] = field(init=False)

    def __post_init__(self) -> None:
        patterns = [parse(r.lead + r.value, r.any_case) for r in self.rules]
        self.starts = compile_patterns(patterns, anywhere=True, backward=True)
        self.whole = [compile_patterns([p]) for p in patterns]
        self.leads = [compile_patterns([parse(r.lead, r.any_case)]) if r.lead else None for r in self.rules]

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of the leftmost, longest matches of each rule, by start.

        Matches of one rule do not overlap; a match dropped for its length still
        uses up its characters. Positions count characters.
        """
        data = text.encode("utf-8", "surrogatepass")
        moves, first, state, last = self.starts.moves, self.starts.first_accepting, 0, len(data) - 1
        begins = [(i, state) for i, kind in enumerate(data.translate(self.starts.kinds)[::-1])
                  if (state := moves[state + kind]) >= first]
        found = []
        free = [0] * len(self.rules)
        for i, state in reversed(begins):
            at = last - i
            which = self.starts.accepts[state]
            for k, rule in enumerate(self.rules):
                if which >> k & 1 and at >= free[k]:
                    free[k] = end = self.whole[k].longest(data, at)
                    value = self.leads[k].longest(data, at) if self.leads[k] else at
                    if end - value >= rule.least:
                        found.append((at, k, end))
        if found and len(data) != len(text):
            before = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
            found = [(int(before[a]), k, int(before[b])) for a, k, b in found]
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) by start, then by order of the rules.

    Positions count characters from 0, ``end`` exclusive. A null text counts as
    empty; a text without secrets has an empty array. One result row per row.
    """
    scanner = Scanner(rules)
    kinds = pa.array([r.kind for r in rules])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [scanner.scan(t or "") for t in batch.column("text").to_pylist()]
            flat = np.array([x for f in found for x in f], dtype=np.int64).reshape(-1, 3)
            spans = pa.StructArray.from_arrays([kinds.take(pa.array(flat[:, 1])), pa.array(flat[:, 0]), pa.array(flat[:, 2])],
                                               names=["kind", "start", "end"])
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, spans)],
                                             names=["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of their spans, and all spans."""
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                                     span_list(F.col("secrets")).alias("spans"))
