"""Token counts by lookup: frequent words from a broadcast table, others from worker memos.

The table comes from a bounded sample of whole texts. Every text is then counted where it lies, so no word
moves between tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm import wordpieces
from rarecast.llm.corpus import Memo, read, whole_text


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = 32_768, texts: int = 4096) -> DataFrame:
    """About the ``size`` most frequent words (word, n) in a random sample of about ``texts`` texts.

    One task reads the sample. It keeps at most 16 x ``size`` counters, dropping the rarer half when they are
    full. Which words are in the table affects speed alone, since the others are encoded where they occur.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(wordpieces.words(text))
                if len(counts) > 16 * size:
                    counts = Counter(dict(counts.most_common(8 * size)))
        top = [(w, n) for w, n in counts.most_common(size) if n > 1 and len(w) <= 64]
        yield pd.DataFrame(top, columns=["word", "n"])

    share = min(1.0, texts / max(1, docs.count()))
    sample = docs.select(whole_text(text_col).alias("text")).sample(share, seed=42)
    return sample.repartition(1).mapInPandas(summarise, "word string, n long")


def token_counter(spark: SparkSession, frequent: DataFrame, vocabulary: str):
    """A column function from text to its number of tokens."""
    encode = wordpieces.encoder(vocabulary).encode
    table = {r.word: len(encode(r.word)) // 4 for r in frequent.toLocalIterator()}
    shared = spark.sparkContext.broadcast((vocabulary, table))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        content, known = shared.value
        encode = wordpieces.encoder(content).encode
        lengths = Memo(lambda word: len(encode(word)) // 4, known=known)
        for texts in batches:
            yield pd.Series([sum(map(lengths.__getitem__, wordpieces.words(t))) for t in texts], dtype="int64")

    return count


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    A null or empty text has no tokens. Repeated rows are counted each.
    """
    docs = read(spark, folder, "documents")
    count = token_counter(spark, frequent_words(docs), wordpieces.vocabulary())
    text = whole_text()
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
