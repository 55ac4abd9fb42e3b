"""Phrase mining by best-first branch and bound.

A phrase scores by how much more often its words follow each other than stand apart. Words grow to pairs
and pairs to triples. No triple can score above the share of its first word's occurrences that its first
pair makes up, so these prefix counts bound what a pair can still grow into. Pairs are expanded from the
best bound downwards, and a language is settled when no pair left could change its best phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.llm.corpus import marks, read, whole_text
from rarecast.session import stored

# Lower-cases ASCII letters, ends a piece at punctuation and line ends, and leaves spaces between words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
READING = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(PIECE_ENDS))

MILLION = 1_000_000
MARK_BITS = 24
MOST_COUNTERS = 400_000

# The first frontier reaches down to the score of this many pairs for each phrase wanted; later ones to
# as many times more.
DEEPER = 4
GROUPS = 256


def counted(found: Iterable[tuple[str, list[bytes]]], most: int = MOST_COUNTERS) -> Iterator[tuple[str, Counter]]:
    """Counts of the phrases found in each language, handed on in parts.

    When all languages together have more than ``most`` counters, the one with the most hands its own on.
    """
    counts: dict[str, Counter] = {}
    held = 0
    for lang, phrases in found:
        own = counts.setdefault(lang, Counter())
        held -= len(own)
        own.update(phrases)
        held += len(own)
        if held > most:
            fullest = max(counts, key=lambda name: len(counts[name]))
            held -= len(counts[fullest])
            yield fullest, counts.pop(fullest)
    yield from counts.items()


def count_phrases(texts: DataFrame, words: int, known: bytes = b"", frontier: bytes = b"") -> DataFrame:
    """(lang, phrase, n): occurrences of the phrases of ``words`` words in (lang, text).

    Longer phrases are counted only where both parts that lack one end word are marked in ``known`` and
    one of them also in ``frontier``. Tasks count before they hand on, and hold a bounded number of
    counters over all languages.
    """
    shared = texts.sparkSession.sparkContext.broadcast((known, frontier))
    shift = 32 - MARK_BITS

    def phrases(text: bytes, seed: int) -> Iterator[list[bytes]]:
        known, frontier = shared.value
        for piece in text.translate(READING).split(b"\n"):
            parts = ends = piece.split()
            if words > 1 and len(parts) >= words:
                for n in range(2, words):
                    parts = [a + b" " + b for a, b in zip(parts, ends[n - 1:])]
                places = [crc32(part, seed) >> shift for part in parts]
                yield [part + b" " + end for part, end, a, b in zip(parts, ends[words - 1:], places, places[1:])
                       if known[a] and known[b] and (frontier[a] or frontier[b])]
            elif words == 1:
                yield parts

    def handed_on(lang: str, counts: Counter) -> pa.RecordBatch:
        columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["lang"].to_pylist(), batch["text"]))
        found = ((lang, piece) for lang, text in rows for piece in phrases(text.as_py(), crc32(lang.encode())))
        for lang, counts in counted(found):
            yield handed_on(lang, counts)

    found = texts.mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def marked(phrases: DataFrame) -> bytes:
    return marks(phrases.select(F.encode(F.concat("lang", "phrase"), "UTF-8").alias("key")), "key", MARK_BITS)


def part(first: int, last: int) -> Column:
    """Some words of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def share(a: Column, b: Column) -> Column:
    """Millionths that ``a`` is of ``b``, rounded down, exact beyond 64 bits."""
    return F.call_function("div", a * F.lit(MILLION).cast("decimal(7,0)"), b)


def scored(phrases: DataFrame, shorter: DataFrame, words: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) by the cut with the lowest score, the first of equal ones.

    ``shorter`` has the counts of all parts.
    """
    rows, cuts = phrases.withColumnRenamed("n", "a"), []
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    for k in range(1, words):
        for name, text in ((f"l{k}", part(1, k)), (f"r{k}", part(k + 1, words))):
            counts = shorter.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
            rows = rows.withColumn("part", text).join(counts, ["lang", "part"]).drop("part")
        cuts.append(F.struct(share(wide("a") * wide("a"), wide(f"l{k}") * wide(f"r{k}")).alias("score"), F.lit(k).alias("cut"),
                             F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    lowest = rows.withColumn("lowest", F.least(*cuts) if len(cuts) > 1 else cuts[0])
    return lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def floors_of(phrases: DataFrame, depth: int) -> DataFrame:
    """(lang, floor): the score of each language's phrase at ``depth``, or 0 if it has fewer.

    Only one count for each score is ordered, so a language may have any number of phrases.
    """
    downwards = Window.partitionBy("lang").orderBy(F.desc("score"))
    counts = phrases.groupBy("lang", "score").agg(F.count("*").alias("n"))
    return counts.withColumn("above", F.sum("n").over(downwards)).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("above") >= depth, F.col("score"))), F.lit(0)).alias("floor"))


def best(phrases: DataFrame, n: int) -> DataFrame:
    """The first ``n`` phrases of each language, with their rank.

    Each language is first dealt into groups that keep their own first ``n``, so the last ranking has a
    bounded number of rows.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    dealt = phrases.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)))
    for by in (["lang", "group"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= n)
    return dealt.drop("group")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", n: int = 2000,
                 least: int = 10, covered: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``n`` best phrases of two and three words by language.

    Phrases need ``least`` occurrences. A pair is dropped where a triple around it has at least
    ``covered`` percent of its occurrences. A null text is empty, and a null language ``und``. Repeated
    rows count each.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.encode(whole_text(text_col), "UTF-8").alias("text"))
    words = stored(count_phrases(texts, 1), "words")
    frequent = marked(words.where(F.col("n") >= least))
    pairs = stored(count_phrases(texts, 2, frequent, frequent).where(F.col("n") >= least), "pairs")
    known = marked(pairs)
    rated = stored(scored(pairs, words, 2).withColumn("bound", share(F.col("a").cast("decimal(38,0)"), F.col("l"))), "rated-pairs")
    settled, depth = [], n * DEEPER
    while True:
        # Down to this score all phrases are known once the frontier is expanded.
        floors = stored(floors_of(rated, depth), "floors")
        open_pairs = stored(rated.join(floors, "lang"), "open-pairs")
        frontier = marked(open_pairs.where("bound >= floor"))
        triples = stored(count_phrases(texts, 3, known, frontier).where(F.col("n") >= least), "triples")
        around = triples.select("lang", F.explode(F.array(part(1, 2), part(2, 3))).alias("phrase"), "n").groupBy(
            "lang", "phrase").agg(F.max("n").alias("around"))
        left = open_pairs.join(around, ["lang", "phrase"], "left").where(
            F.coalesce(F.col("around") * 100 < F.col("a") * covered, F.lit(True)))
        grown = scored(triples, words.union(pairs), 3).join(floors, "lang")
        found = stored(best(left.select(grown.columns).union(grown).where("score >= floor"), n), "best-phrases")
        done = floors.join(found.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left").where(
            (F.col("floor") == 0) | (F.col("found") == n)).select("lang")
        settled.append(found.join(done, "lang", "left_semi"))
        rated = stored(rated.join(done, "lang", "left_anti"), "rated-pairs")
        if rated.isEmpty():
            break
        texts = texts.join(rated.select("lang").distinct(), "lang", "left_semi")
        depth *= DEEPER
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return reduce(DataFrame.union, settled).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return collocations(read(spark, folder, "documents"))
