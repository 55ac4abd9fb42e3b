"""Packing by power-of-two decomposition: no sequence holds two documents, and none is padded.

A document's tokens are cut into as many full sequences as fit and then into the binary digits of
the rest, largest first. Sequences are stored by length: each bucket is a folder of files that hold one
length, from which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm import wordpieces
from rarecast.llm.corpus import read, whole_text
from rarecast.session import fresh_folder

END_OF_DOCUMENT = 2


def id_encoder(vocabulary: str, end: int = END_OF_DOCUMENT):
    """A column function from text to its token ids and ``end``, as packed 32-bit integers."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_text = wordpieces.encoder(vocabulary).encode_text
        for texts in batches:
            yield pd.Series([encode_text(t) + end.to_bytes(4, "little") for t in texts], dtype=object)

    return encode


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4096,
         vocabulary: str | None = None) -> DataFrame:
    """One row per sequence: (id, start, length, ids, doc_tokens, sequence_id, offset).

    ``length`` must be a power of two. ``ids`` holds little-endian 32-bit integers. An empty or null
    text gives one sequence with the end mark alone. Repeated rows are packed each.
    """
    encode = id_encoder(vocabulary or wordpieces.vocabulary())
    n = F.octet_length("ids") / 4
    coded = (docs.select(F.col(id_col).alias("doc_id"), encode(whole_text(text_col)).alias("ids"))
             .withColumn("doc_tokens", n.cast("long")))
    digits = [2 ** k for k in reversed(range(length.bit_length() - 1))]
    pieces = coded.select("doc_id", "doc_tokens", F.expr(f"""
        transform(
            concat(
                transform(slice(sequence(0L, doc_tokens div {length}), 1, int(doc_tokens div {length})),
                          i -> struct(i * {length} as start, {length}L as length)),
                transform(filter(array({', '.join(f'{d}L' for d in digits)}), d -> doc_tokens & d != 0),
                          d -> struct(doc_tokens - (doc_tokens & (2 * d - 1)) as start, d as length))),
            p -> struct(p.start as start, p.length as length,
                        substring(ids, int(p.start * 4 + 1), int(p.length * 4)) as ids))""").alias("pieces"))
    # The outer form adds no filter on the pieces, which would encode every text a second time.
    return (pieces.select("doc_id", "doc_tokens", F.inline_outer("pieces"))
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def stored_by_length(sequences: DataFrame) -> DataFrame:
    """The sequences, stored in a folder for each length and read back.

    Every task writes its own files, so a length that most sequences have is spread over all tasks.
    """
    folder = fresh_folder(sequences.sparkSession, "sequences")
    sequences.write.partitionBy("length").parquet(folder)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(folder).select(sequences.columns)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return stored_by_length(pack(read(spark, folder, "documents"))).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
