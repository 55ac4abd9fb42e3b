"""Document fingerprints as invertible Bloom lookup sketches of paragraph digests.

Each paragraph's digest is added to one cell in each of three parts of a small table. Subtracting the
tables of two versions cancels the paragraphs they share. Cells left with a single digest give it
away, and removing it from its other cells frees more (peeling). When a difference is too large for
the table, a larger table is tried, and if that fails too the digests are compared directly.

Paragraphs are cut and digested by Spark's own functions. Sketches stay in their row, as arrays that a
worker fills, subtracts and peels for many rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.llm.corpus import read, whole_text

PARTS = 3
SMALL = 16

# Where words start. Characters of scripts without capitals count as words, and so does each further
# character of a very long run of letters or of marks.
WORD_START = (r"(?<=[^\p{Lu}\p{Ll}])(?=[^\s\p{Punct}])|(?<=[\p{Lu}\p{Ll}]{24})|(?<=[\s\p{Punct}]{24})")
REACH = 2
CUT = "\x01"

PART_ROWS = 500


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of the paragraphs, which end at words whose hash is the least nearby.

    Only the ``REACH`` words on either side count, so equal passages are cut alike wherever they stand
    and however long their texts are. Repeated words are cut each time.
    """
    def ends(hashes: Column, i: Column) -> Column:
        near = F.slice(hashes, F.greatest(i + 1 - REACH, F.lit(1)), F.least(i, F.lit(REACH)) + 1 + REACH)
        return F.get(hashes, i) == F.array_min(near)

    cut = bound(F.split(text, WORD_START), lambda words: bound(
        F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
            words, lambda w, i: F.when(ends(hashes, i), F.concat(w, F.lit(CUT))).otherwise(w))))
    filled = F.filter(F.split(F.array_join(cut, ""), CUT), lambda p: p != "")
    return F.array_distinct(F.transform(filled, lambda p: F.xxhash64(p)))


def mixed(digests: np.ndarray) -> np.ndarray:
    """A second hash of each digest, by which a cell shows that it holds one alone."""
    x = digests * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Sketches:
    """One sketch for each of many rows, with room for ``size`` digests in each part, a power of two."""

    def __init__(self, size: np.ndarray):
        self.size = size.astype(np.int64)
        self.start = np.cumsum(PARTS * self.size) - PARTS * self.size
        self.row = np.repeat(np.arange(len(size)), PARTS * self.size)
        self.part = (np.arange(len(self.row)) - self.start[self.row]) // self.size[self.row]
        self.n = np.zeros(len(self.row), np.int64)
        self.key = np.zeros(len(self.row), np.uint64)
        self.check = np.zeros(len(self.row), np.uint64)

    def add(self, row: np.ndarray, digests: np.ndarray, n: np.ndarray | int) -> None:
        """Adds each digest ``n`` times to one cell in each part of its row's sketch; -1 takes it out."""
        size, start, check = self.size[row], self.start[row], mixed(digests)
        for part in range(PARTS):
            place = (digests >> np.uint64(20 * part)).astype(np.int64) & size - 1
            cell = start + part * size + place
            np.add.at(self.n, cell, n)
            np.bitwise_xor.at(self.key, cell, digests)
            np.bitwise_xor.at(self.check, cell, check)

    def peel(self) -> np.ndarray:
        """The number of digests recovered from each row's sketch, or -1 where some remain.

        A step takes the single digests of one part, so none is taken twice, out of all parts.
        """
        found, idle, part = np.zeros(len(self.size), np.int64), 0, 0
        while idle < PARTS:
            single = np.flatnonzero((self.part == part) & (np.abs(self.n) == 1))
            single = single[self.check[single] == mixed(self.key[single])]
            row = self.row[single]
            self.add(row, self.key[single], -self.n[single])
            np.add.at(found, row, 1)
            idle = 0 if len(single) else idle + 1
            part = (part + 1) % PARTS
        found[self.row[(self.n != 0) | (self.key != 0)]] = -1
        return found


def flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(row, digest) for each digest of each row."""
    digests = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64).view(np.uint64)
    return np.repeat(np.arange(len(lists)), [len(d) for d in lists]), digests


def different(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many digests only one of each two sets has.

    Starts with small sketches. Differences that do not peel get sketches with room for all digests, and
    what is left then is compared directly.
    """
    result = np.full(len(left), -1)
    digests = np.array([len(a) + len(b) for a, b in zip(left, right)], float)
    for size in (np.full(len(left), SMALL), 2 ** np.ceil(np.log2(digests * 0.6 + 8)).astype(int)):
        rest = np.flatnonzero(result < 0)
        sketches = Sketches(size[rest])
        sketches.add(*flat([left[i] for i in rest]), 1)
        sketches.add(*flat([right[i] for i in rest]), -1)
        result[rest] = sketches.peel()
    for i in np.flatnonzero(result < 0):
        result[i] = len(np.setxor1d(left[i], right[i]))
    return result


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The share of all digests of two sets that both have; 1 for two empty sets."""
    apart = different(left, right)
    either = (np.array([len(a) + len(b) for a, b in zip(left, right)]) + apart) / 2
    return np.where(either == 0, 1.0, (either - apart) / np.maximum(either, 1))


def written(lists: list[np.ndarray]) -> list[str]:
    """The small sketch of each row as text: place, count and digests of each filled cell in hexadecimal."""
    sketches = Sketches(np.full(len(lists), SMALL))
    sketches.add(*flat(lists), 1)
    cells: list[list[str]] = [[] for _ in lists]
    filled = np.flatnonzero(sketches.n)
    for row, place, n, key in zip(*(a.tolist() for a in (
            sketches.row[filled], filled % (PARTS * SMALL), sketches.n[filled], sketches.key[filled]))):
        cells[row].append(f"{place:02x}-{n:x}-{key:x}")
    return [".".join(c) for c in cells]


def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replaces the digests of a text, its edited version and the next text by sketches and likeness."""
    for batch in batches:
        for at in range(0, len(batch), PART_ROWS):
            rows = batch.iloc[at:at + PART_ROWS]
            text, edited, following = (list(rows[c]) for c in ("digests", "edited_digests", "next_digests"))
            yield rows[["id", "n_chars", "edited_sha256"]].assign(
                fingerprint=written(text), edited_fingerprint=written(edited),
                near_edited=likeness(text, edited), near_next=likeness(text, following))


def listed(numbers: list[int]) -> Column:
    """The numbers as one constant, which keeps plans small."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>") if numbers else F.array().cast("array<long>")


def range_of(key: Column, edges: list[int]) -> Column:
    """How many of the ascending edges are at most ``key``: first by every few edges, then among those between."""
    step = isqrt(len(edges)) + 1
    block = F.size(F.filter(listed(edges[step - 1::step]), lambda e: e <= key))
    return bound(block, lambda b: b * step + F.size(F.filter(F.slice(listed(edges), b * step + 1, step), lambda e: e <= key)))


def with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """The rows of (id, text, digests) with those of their successor by descending id; the last one's is the first.

    Rows are dealt into ranges of ids. The first row of each range is copied to the end of the range
    before it, so each range finds its successors alone. Rows of one id follow in order of their text,
    and a null id comes last.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("id", F.lit(-2 ** 63))
    steps = [i / ranges for i in range(1, ranges)]
    edges = docs.select(key.alias("key")).agg(F.percentile_approx("key", steps, 10 * ranges)).first()[0] or []
    edges = sorted(set(edges))
    keyed = docs.withColumn("key", key).withColumn("range", range_of(F.col("key"), edges))
    # One row for each range.
    heads = keyed.groupBy("range").agg(F.max("key").alias("key"))
    down = Window.orderBy(F.desc("range"))
    whole = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("key", F.coalesce(F.lag("range").over(down), F.last("range").over(whole)).alias("before"))
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("copy")),
                     F.struct(F.col("before").alias("range"), F.lit(True).alias("copy")))
    dealt = keyed.join(F.broadcast(heads), "key", "left").select("id", "key", "text", "digests", F.inline(places)).where("range is not null")
    order = Window.partitionBy("range").orderBy("copy", F.desc("key"), "text")
    return (dealt.withColumn("next", F.lead(F.struct("text", "digests")).over(order)).where("not copy")
            .select("id", "text", "digests", F.col("next.text").alias("next_text"), F.col("next.digests").alias("next_digests")))


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited version, and their likeness.

    The edit replaces the last half of a text by the start of the next document. A null text is
    empty. A lone row is its own successor. Each text is digested once.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    rows = with_next(texts.withColumn("digests", paragraph_digests(F.col("text"))))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    versions = rows.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    # As text, an id stays exact beside missing ones.
    digested = versions.select(F.col("id").cast("string").alias("id"), n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "digests",
                               paragraph_digests(F.col("edited")).alias("edited_digests"), "next_digests")
    return digested.mapInPandas(compared, "id string, n_chars long, edited_sha256 string, fingerprint string, "
                                          "edited_fingerprint string, near_edited double, near_next double").withColumn("id", F.col("id").cast("long"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited version and to the next one."""
    return edited_likeness(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
