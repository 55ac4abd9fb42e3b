"""Exact duplicates through an extendible-hash index on shared files.

Texts are grouped by a 64-bit key and then by their bytes, so texts whose keys collide stay apart.
Equal copies are combined where they are read, before any shuffle. The index has one entry per
distinct text. Its directory starts with one bucket and doubles while a bucket is overfull; only
overfull buckets split. Each owner task writes the entries of a range of buckets to the shared
folder. The directory leads every document to its bucket, where it finds its entry by key and digest.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.components import saved
from rarecast.llm.corpus import read, whole_text
from rarecast.session import fresh_folder

CAPACITY = 4096
CELL_BITS = 16

# What the query on the documents table returns. Equal texts are equal in every code point.
DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def directory(sizes: dict[int, int], capacity: int = CAPACITY, bits: int = CELL_BITS) -> list[int]:
    """The bucket of each directory entry, named by the first hash cell that it covers.

    ``sizes`` holds the entries per cell, a cell being the first ``bits`` bits of the key. With all
    bits in use a bucket is filled beyond its capacity.
    """
    before = list(accumulate((sizes.get(c, 0) for c in range(1 << bits)), initial=0))
    buckets, width = [0], 1 << bits
    while width > 1:
        overfull = {b for b in buckets if before[b + width] - before[b] > capacity}
        if not overfull:
            break
        width //= 2
        buckets = [b + half if b in overfull else b for b in buckets for half in (0, width)]
    return buckets


def cell(key: str = "key") -> Column:
    return F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int")


def write_index(docs: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, Column]:
    """Stores (bucket, key, digest, keep_id, group_size) for each distinct text of (id, text).

    The second result is the directory: the bucket of a row's ``key``.
    """
    chains = docs.groupBy(F.xxhash64("text").alias("key"), "text").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = saved(chains.select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"))
    sizes = {r.cell: r.n for r in entries.groupBy(cell().alias("cell")).agg(F.count("*").alias("n")).collect()}
    buckets = directory(sizes, capacity)
    listed = F.split(F.lit(",".join(map(str, buckets))), ",").cast("array<int>")
    bucket = F.get(listed, F.shiftright(cell(), CELL_BITS - (len(buckets).bit_length() - 1)))
    folder = fresh_folder(docs.sparkSession, "exact-index")
    (entries.withColumn("bucket", bucket).repartitionByRange("bucket", "key")
     .sortWithinPartitions("bucket", "key", "digest").write.parquet(folder))
    return docs.sparkSession.read.parquet(folder), bucket


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row.

    The largest id of equal texts is kept. A null text equals an empty one. Rows that repeat the
    kept id and its text are all marked as kept; a null id is kept only if all its copies have none.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    index, bucket = write_index(texts, capacity)
    rows = texts.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest"))
    return rows.withColumn("bucket", bucket).join(index, ["bucket", "key", "digest"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays and the size of its group."""
    return exact_duplicates(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
