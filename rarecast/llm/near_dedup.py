"""Near duplicates by SimHash: a hierarchical index over fingerprints in Gray order.

Fingerprints within a few bits of each other agree on whole bands of bits, so tables keyed by two of
six bands bring them together. In each task the fingerprints of a key are sorted by their rank in the
Gray code, where neighbours differ in few bits. Runs of neighbours form nodes that hold the bits all
members share; runs of nodes form nodes above. The search compares node with node from the top and
leaves out every pair whose shared bits already differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.llm.components import components, saved
from rarecast.llm.corpus import read, whole_text

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BANDS = 6
FANOUT = 8
BLOCK = 16_384
BUFFER = 65_536


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles, as a signed integer.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(parts) - words + 1)
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in
                        zip(starts[:last].tolist(), ends[-last:].tolist())])
    counts = np.zeros(64, np.int64)
    for at in range(0, len(digests), 8 << 12):
        bits = np.unpackbits(np.frombuffer(digests[at:at + (8 << 12)], np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last).view(">i8")[0])


def fingerprint(text: Column) -> Column:
    """The SimHash of a text column."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t) for t in texts], dtype="int64")

    return hashed(text)


def gray_rank(value: Column) -> Column:
    """Place of a 64-bit word in the reflected Gray code, shifted to sort as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value.bitwiseXOR(F.lit(-2 ** 63))


def band_masks(bands: int, fixed: int) -> list[int]:
    """Masks of every choice of ``fixed`` among ``bands`` equal parts of 64 bits."""
    edges = [64 * i // bands for i in range(bands + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, fixed)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_groups(group: np.ndarray, prints: np.ndarray, limit: int) -> np.ndarray:
    """For each fingerprint the position of the first one linked to it, directly or through others.

    Both arrays are sorted by group and then by Gray rank. Only members of one group are compared.
    """
    levels = [(np.arange(len(prints)), np.ones(len(prints), np.int64), prints, np.full(len(prints), ~np.uint64(0)))]
    owner = group
    while (owner[1:] == owner[:-1]).any():
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        starts = np.flatnonzero(place % FANOUT == 0)
        _, _, shared, mask = levels[-1]
        every, some = np.bitwise_and.reduceat(shared, starts), np.bitwise_or.reduceat(shared, starts)
        mask = np.bitwise_and.reduceat(mask, starts) & ~(every ^ some)
        levels.append((starts, np.diff(starts, append=len(owner)), every & mask, mask))
        owner = owner[starts]
    labels = np.arange(len(prints))
    roots = np.arange(len(owner))
    work = [(len(levels) - 1, part, part) for part in np.array_split(roots, len(roots) // 4096 + 1)]
    while work:
        level, left, right = work.pop()
        if level == 0:
            join(labels, left, right)
            continue
        starts, sizes, _, _ = levels[level]
        _, _, shared, mask = levels[level - 1]
        each = sizes[left] * sizes[right]
        pair = np.repeat(np.arange(len(left)), each)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
        a = starts[left][pair] + place // sizes[right][pair]
        b = starts[right][pair] + place % sizes[right][pair]
        apart = np.bitwise_count((shared[a] ^ shared[b]) & mask[a] & mask[b])
        kept = (apart <= limit) & ((a < b) if level == 1 else (a <= b))
        a, b = a[kept], b[kept]
        for at in range(0, len(a), 16_384):
            work.append((level - 1, a[at:at + 16_384], b[at:at + 16_384]))
    return labels


def join(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Gives linked positions one label, the smallest of theirs."""
    while True:
        left, right = labels[left], labels[right]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def links_in_batches(limit: int):
    """Finds the links of whole groups, a bounded number of rows at a time."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(columns=["group", "print", "node"], dtype="int64")
        for batch in batches:
            held = pd.concat([held, batch])
            if len(held) < BUFFER:
                continue
            whole = held["group"].to_numpy() != held["group"].iloc[-1]
            if whole.any():
                yield linked(held[whole], limit)
                held = held[~whole]
        if len(held):
            yield linked(held, limit)

    return find


def linked(rows: pd.DataFrame, limit: int) -> pd.DataFrame:
    labels = close_groups(rows["group"].to_numpy(), rows["print"].to_numpy().view(np.uint64), limit)
    nodes = rows["node"].to_numpy()
    moved = labels != np.arange(len(labels))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[labels[moved]]})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, bands: int = BANDS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct fingerprints ``print``, each with an integer ``node``. A key with more
    than ``BLOCK`` fingerprints is cut into blocks, and each pair of blocks is searched on its own.
    """
    masks = band_masks(bands, bands - max_bits)
    keyed = prints.select("print", "node", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(signed(m))) for m in masks])).alias("table", "key"))
    same = Window.partitionBy("table", "key")
    block = ((F.row_number().over(same.orderBy(gray_rank(F.col("print")))) - 1) / BLOCK).cast("int")
    placed = (keyed.withColumn("size", F.count("*").over(same)).withColumn("block", block)
              .where("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")))
    other = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), i -> i != block))"))
    dealt = placed.withColumn("other", other).select("print", "node", F.xxhash64(
        "table", "key", F.least("block", "other"), F.greatest("block", "other")).alias("group"))
    ordered = dealt.repartition("group").sortWithinPartitions("group", gray_rank(F.col("print")))
    return ordered.select("group", "print", "node").mapInPandas(links_in_batches(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(id, print, component_id): documents linked by fingerprints, directly or through others.

    Documents with equal fingerprints are linked; so are all without words. A component is named by
    its smallest id. Repeated rows and ids stay; a null id has its own fingerprint's component.
    """
    printed = saved(docs.select(F.col(id_col).cast("long").alias("id"),
                                fingerprint(whole_text(text_col)).alias("print")))
    distinct = saved(printed.groupBy("print").agg(F.min("id").alias("node")))
    groups = components(fingerprint_links(distinct.where("node is not null"), max_bits))
    named = (distinct.join(groups, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return printed.join(named, "print").select("id", "print", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
