"""Phrases whose words keep company: the best-scoring collocations of each language.

A phrase is cut in two, and its score says how much more often the parts stand
together than their own counts suggest; the worst cut counts. Texts are read
twice. The first pass counts words and, by 64-bit keys, pairs of neighbours. The
frequent pairs fill a bit table of fixed size, and the second pass counts only
phrases made of pairs found there. A pair that is in the table by chance costs a
little work and is dropped by its exact count.

Scoring is a best-first search over beginnings of phrases. A phrase that begins
with a word of count c scores at most 1000 n / c, whatever follows. The search
grows phrases from the words of highest bound first, and a language is settled
once its last place scores more than anything that is left could.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import in_slices, whole_text
from strata.session import stored

_TOKENS = re.compile(r"[.,;:!?\x0A-\x0D]|[^\x20\x09.,;:!?\x0A-\x0D]+")
_BREAKS = ".,;:!?\n\x0b\x0c\r"
#: Bits in a row of Spark's bitmap aggregate.
_ROW_BITS = 32768
#: Words that a task reads before it sends their counts on.
_HELD_WORDS = 1_000_000
#: Rows that a task sends on at once.
_SENT_ROWS = 50_000
#: Bytes of text that a task takes apart at once. Its words and phrases take up to a hundred times as much.
_SLICE = 1_000_000


@dataclass(frozen=True)
class Phrases:
    """What counts as a phrase, and how many each language gets."""

    least: int = 100
    longest: int = 5
    places: int = 2000
    #: Size of the table of frequent pairs, in bits; sent to every worker.
    table_bits: int = 1 << 26


class _Keys(dict):
    """A key for each word; zero for a break between pieces."""

    def __missing__(self, word: str) -> int:
        # Signed, and odd, so that no word has the key of a break.
        key = self[word] = (xxhash.xxh64_intdigest(word) | 1) - (1 << 63)
        return key


def _read(text: str, keys: _Keys, most: int = 300_000) -> tuple[list[str], np.ndarray]:
    """The words of a text with the breaks between them, and their keys."""
    if len(keys) > most:
        keys.clear()
    keys.update(dict.fromkeys(_BREAKS, 0))
    # Lower case for bytes changes A-Z only.
    words = _TOKENS.findall(text.encode().lower().decode())
    return words, np.fromiter(map(keys.__getitem__, words), np.int64, len(words)).view(np.uint64)


def _pair_keys(keys: np.ndarray, language: int) -> np.ndarray:
    """A key for each word and the next; zero where a piece ends between them."""
    a, b = keys[:-1], keys[1:]
    mixed = (a * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(language)) + b
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.where((a != 0) & (b != 0), mixed | np.uint64(1), np.uint64(0))


def _languages(batch: pa.RecordBatch) -> Iterator[tuple[str, int, str]]:
    """Texts with their language: one long text for many short ones, kept apart by line breaks."""
    texts: dict[str, list[str]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        texts.setdefault(lang, []).append(text)
    for lang, found in texts.items():
        yield lang, xxhash.xxh64_intdigest(lang), "\n".join(found)


def _sent(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that neither side has to hold a copy of the whole."""
    return (batch.slice(i, _SENT_ROWS) for i in range(0, batch.num_rows, _SENT_ROWS))


def count_words_and_pairs(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, pair, n)`` of each word (as ``phrase``) and each pair key that occurs ``least`` times.

    The row of a language with neither has the number of all its words.
    """
    def rows(lang: str, words: Counter[str], keys: list[np.ndarray]) -> pa.RecordBatch:
        for mark in _BREAKS:
            del words[mark]
        # Key 0 belongs to no pair, and takes the number of words instead.
        pairs, times = np.unique(np.concatenate([np.zeros(1, np.uint64), *keys]), return_counts=True)
        times[0] = words.total()
        n, m = len(words), len(pairs)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * (n + m), pa.string()), pa.array([*words, *[None] * m], pa.string()),
             pa.array(np.concatenate([np.zeros(n, np.int64), pairs.view(np.int64)])),
             pa.array(np.concatenate([np.fromiter(words.values(), np.int64, n), times.astype(np.int64)]))],
            names=["lang", "phrase", "pair", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, counts, pairs = _Keys(), 0, defaultdict(Counter), defaultdict(list)
        for batch in in_slices(batches, most_bytes=_SLICE):
            for lang, seed, text in _languages(batch):
                words, keys = _read(text, known)
                counts[lang].update(words)
                pairs[lang].append(_pair_keys(keys, seed))
                held += len(words)
            if held > _HELD_WORDS:
                for lang in list(counts):
                    yield from _sent(rows(lang, counts.pop(lang), pairs.pop(lang)))
                held = 0
        for lang in list(counts):
            yield from _sent(rows(lang, counts.pop(lang), pairs.pop(lang)))

    return stored(docs.mapInArrow(run, "lang string, phrase string, pair bigint, n bigint")
                  .groupBy("lang", "phrase", "pair").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= least) | (F.col("phrase").isNull() & (F.col("pair") == 0))), "frequent-words")


def pair_table(pairs: DataFrame, bits: int) -> np.ndarray:
    """A table with a bit for each ``pair`` key. Its size is fixed, however many pairs there are."""
    rows = (pairs.select((F.pmod("pair", F.lit(bits)) + 1).alias("place"))
            .groupBy(F.expr("bitmap_bucket_number(place)").alias("row"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))")).collect())
    table = np.zeros((-(-bits // _ROW_BITS), _ROW_BITS // 8), dtype=np.uint8)
    for row, bitmap in rows:
        table[row - 1] = np.frombuffer(bitmap, dtype=np.uint8)
    return table.ravel()


def longest_candidates(docs: DataFrame, table: np.ndarray, rules: Phrases) -> DataFrame:
    """``(lang, phrase, size)`` of the longest phrase made of frequent pairs that begins at each word.

    The shorter ones that begin there are its beginnings, so there is at most
    one row for each word of the texts, however many phrases are frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    bits = rules.table_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequent = _Keys(), shared.value
        for batch in in_slices(batches, most_bytes=_SLICE):
            for lang, seed, text in _languages(batch):
                words, keys = _read(text, known)
                pairs = _pair_keys(keys, seed)
                # Spark's pmod takes keys as signed numbers, which is the same for a power of two.
                place = pairs & np.uint64(bits - 1)
                starts = np.flatnonzero((pairs != 0) & (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)) & 1 == 1))
                pair_at = np.zeros(len(keys) + rules.longest, dtype=bool)
                pair_at[starts] = True
                sizes, grows = np.full(len(starts), 2, np.int32), np.ones(len(starts), dtype=bool)
                for n in range(1, rules.longest - 1):
                    grows &= pair_at[starts + n]
                    sizes += grows
                for i in range(0, len(starts), _SENT_ROWS):
                    size = sizes[i:i + _SENT_ROWS]
                    ends = zip(starts[i:i + _SENT_ROWS].tolist(), (starts[i:i + _SENT_ROWS] + size).tolist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(lang, pa.string()), len(size)),
                         pa.array([" ".join(words[a:b]) for a, b in ends], pa.string()), pa.array(size)],
                        names=["lang", "phrase", "size"])

    return docs.mapInArrow(run, "lang string, phrase string, size int")


def count_phrases(docs: DataFrame, table: np.ndarray, rules: Phrases) -> DataFrame:
    """``(lang, phrase, n)`` of each phrase of two words or more that occurs often enough."""
    return (longest_candidates(docs, table, rules)
            .select("lang", "phrase", F.explode(F.sequence(F.lit(2), "size")).alias("k"))
            .groupBy("lang", F.expr("substring_index(phrase, ' ', k)").alias("phrase"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= rules.least))


# --- scoring --------------------------------------------------------------------------


def _rest(phrase: str, first: Column) -> Column:
    """What follows the beginning ``first`` of a phrase."""
    return F.substring(F.col(phrase), F.length(first) + 2, F.length(phrase))


def not_inside_others(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that only occur inside one longer phrase."""
    words = F.size(F.split("phrase", " "))
    parts = F.array(F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"), _rest("phrase", F.substring_index("phrase", " ", 1)))
    longer = (phrases.where(words > 2).select("lang", F.explode(parts).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    return (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") < F.col("n"))).drop("longer"))


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the worst cut of each phrase, given the ``counts`` of all parts."""
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)"))).withColumn(
        "left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", _rest("phrase", F.col("left")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Exact for counts of up to 15 digits.
    score = F.expr("""(1000 * (CAST(n AS DECIMAL(15,0)) * CAST(total AS DECIMAL(15,0))))
                      div (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))""")
    return (cuts.groupBy("lang", "phrase", "n", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("s"))
            .select("lang", "phrase", "n", "total", "s.l", "s.r", "s.score"))


def _first_places(scored: DataFrame, places: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)


def mine_phrases(docs: DataFrame, rules: Phrases = Phrases()) -> DataFrame:
    """The best phrases of each language, in order.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (those of the parts at its worst cut), ``n`` (all words of the language) and
    ``score``. A phrase that only occurs inside one longer phrase is left out.

    A-Z are read as lower case. A null language is ``und``, a null text is
    empty, and repeated rows count each time. A language without frequent
    phrases has no rows; an empty table gives an empty result. The driver reads
    a few lines for each language, and the table of pairs.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text"))
    counted = count_words_and_pairs(texts, rules.least)
    table = pair_table(counted.where("phrase IS NULL AND pair <> 0"), rules.table_bits)
    words = counted.where("phrase IS NOT NULL").select("lang", "phrase", "n")
    phrases = stored(count_phrases(texts, table, rules), "frequent-phrases")
    counts = words.union(phrases)

    # The beginnings of phrases by the power of two of their first word's count: the lower, the higher the bound.
    totals = counted.where("phrase IS NULL AND pair = 0").select("lang", F.col("n").alias("total"))
    firsts = words.select("lang", F.col("phrase").alias("first"), F.col("n").alias("first_n"))
    grown = stored(not_inside_others(phrases).withColumn("first", F.substring_index("phrase", " ", 1))
                   .join(firsts, ["lang", "first"]).join(totals, "lang")
                   .withColumn("step", F.floor(F.log2("first_n")).cast("int")), "phrase-beginnings")
    waiting: dict[str, list] = {}
    for row in (grown.groupBy("lang", "step").agg(F.count("*").alias("phrases"), F.expr("1000 * max(total) div min(first_n)"))
                .orderBy("lang", "step").collect()):
        waiting.setdefault(row[0], []).append(row[1:])
    best = None
    wanted = rules.places
    while waiting or best is None:
        wanted, ranges = 2 * wanted, []
        for lang, steps in waiting.items():
            taken = [steps.pop(0)]
            while steps and sum(n for _, n, _ in taken) < wanted:
                taken.append(steps.pop(0))
            ranges.append((lang, taken[0][0], taken[-1][0]))
        now = docs.sparkSession.createDataFrame(ranges, "lang string, from int, to int")
        scored = score_phrases(grown.join(now, "lang").where("step BETWEEN from AND to")
                               .select("lang", "phrase", "n", "total"), counts)
        best = stored(_first_places(scored.union(best.drop("rank")) if best else scored, rules.places), "best-phrases")
        last = dict(best.where(F.col("rank") == rules.places).select("lang", "score").collect())
        # What is left could still tie with the last place if its bound is as high.
        waiting = {lang: steps for lang, steps in waiting.items() if steps and steps[0][2] >= last.get(lang, 0)}
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
                       F.col("total").alias("n"), "score")
