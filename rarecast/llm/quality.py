"""Quality classifier: logistic regression on hashed word n-grams, trained online.

Features are hashed n-grams of words as written and of word forms: case, repetition, digits and
symbol runs. Forms carry over to words that training never saw. Weights follow the regularised
leader (FTRL-proximal), one document at a time. A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.corpus import read, whole_text

BITS = 18
TRAINING_ROWS = 8_000

SPACE, LETTER, DIGIT, SYMBOL = range(4)
KIND = np.full(256, SYMBOL, np.uint8)
KIND[[9, 11, 12, 13, 32]] = SPACE
KIND[48:58] = DIGIT
KIND[65:91] = KIND[97:123] = KIND[128:] = LETTER
UPPER = np.zeros(256, np.int64)
UPPER[65:91] = 1
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
MIX = np.uint64(0xD6E8FEB86659FD93)


def chain(parts: list[np.ndarray], salt: int) -> np.ndarray:
    """Buckets of the n-grams whose k-th members are ``parts[k]``."""
    value = np.full(len(parts[0]), salt, np.uint64)
    for part in parts:
        value = (value ^ part) * MIX
        value ^= value >> np.uint64(32)
    return (value * MIX >> np.uint64(64 - BITS)).astype(np.int64)


def ngrams(text: str) -> np.ndarray:
    """Bucket of every n-gram occurrence: one or two words, and one to three word forms."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return np.empty(0, np.int64)
    kinds = KIND[data]
    starts = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1])
    sizes = np.diff(starts, append=len(data))
    place = (np.arange(len(data)) - np.repeat(starts, sizes)) & 63
    words = np.add.reduceat(LOWER[data] * POWERS[place], starts) * MIX
    capitals = np.add.reduceat(UPPER[data], starts)
    kept = kinds[starts] != SPACE
    words, capitals, sizes, kind = words[kept], capitals[kept], sizes[kept], kinds[starts][kept]
    forms = np.where(capitals == 0, 1, np.where((capitals == sizes) & (sizes > 1), 3, 2)).astype(np.uint64)
    forms = np.where(kind == SYMBOL, words, np.where(kind == DIGIT, np.uint64(4), forms))
    forms[1:][(words[1:] == words[:-1]) & (kind[1:] == LETTER)] = 5
    return np.concatenate([
        chain([words], 1), chain([words[:-1], words[1:]], 2), chain([forms], 3),
        chain([forms[:-1], forms[1:]], 4), chain([forms[:-2], forms[1:-1], forms[2:]], 5)])


def train(examples: Iterable[tuple[str, int]], alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02,
          l2: float = 0.1, passes: int = 3) -> np.ndarray:
    """Weights by bucket, with the intercept last. Without examples all are zero."""
    rows = []
    for text, label in examples:
        buckets, counts = np.unique(ngrams(text), return_counts=True)
        values = counts / np.sqrt(max(1, counts.sum()))
        rows.append((np.append(buckets, 1 << BITS).astype(np.int32), np.append(values, 1.0).astype(np.float32), label))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(zi, ni):
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    for _ in range(passes):
        for buckets, values, label in rows:
            w = weights(z[buckets], n[buckets])
            slope = (probability(w @ values) - label) * values
            root = np.sqrt(n[buckets])
            n[buckets] += slope ** 2
            z[buckets] += slope - (np.sqrt(n[buckets]) - root) / alpha * w
    return weights(z, n).astype(np.float32)


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from at most ``rows`` labelled documents, drawn by a hash of their ids."""
    drawn = (labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "quality").limit(rows))
    found = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(drawn), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "quality", "text"))
    return train((r.text, r.quality) for r in found.toLocalIterator())


def scorer(spark: SparkSession, weights: np.ndarray):
    """A column function from text to the probability of good quality."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score_text(shared.value, t) for t in texts], dtype="float64")

    return score


def score_text(weights: np.ndarray, text: str) -> float:
    buckets = ngrams(text)
    return probability(weights[buckets].sum(dtype=np.float64) / np.sqrt(max(1, len(buckets))) + weights[-1])


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.

    An empty or null text gets the score of the intercept. Without any label every score is 0.5.
    """
    docs = read(spark, folder, "documents")
    score = scorer(spark, fit(docs, read(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
