"""Vector compression by product codes, with pivots that spare most distance evaluations.

A vector is cut into parts, and each part is replaced by the index of the nearest entry of a codebook.
The distances of all parts to a few fixed pivots are computed once and stored. In every round only the
distances between pivots and entries are new. The difference of the two bounds the distance of a part
to an entry from below, so entries are tried nearest bound first, and those whose bound exceeds the best
distance so far are never evaluated. All evaluations are exact, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.corpus import read
from rarecast.operators.skew import hot_keys, join_splitting_hot_keys
from rarecast.session import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
PIVOTS = 4

# Far above the rounding error of a root and far below the least difference that matters.
SLACK = 1e-3


def squared(parts: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to one point."""
    apart = parts - point
    return np.einsum("ij,ij->i", apart, apart)


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of integer rows to each point."""
    return np.sqrt(np.stack([squared(parts, p) for p in points], axis=1).astype(float))


def far_apart(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """``n`` of the points: the first, then always the one farthest from those chosen."""
    chosen, nearest = [0], squared(points, points[0])
    while len(chosen) < min(n, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(points, points[chosen[-1]]))
    return points[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, the lowest on ties, and its squared distance."""
    bounds = np.zeros((len(entries), len(parts)))
    for pivot in range(to_pivots.shape[1]):
        np.maximum(bounds, np.abs(from_pivots[:, pivot, None] - to_pivots[None, :, pivot]), out=bounds)
    bounds -= SLACK
    index = bounds.argmin(axis=0)
    apart = parts - entries[index]
    best = np.einsum("ij,ij->i", apart, apart)
    reach = np.sqrt(best.astype(float))
    # Entries with the smallest bounds lower the reach of most rows, so they come first.
    for entry in np.argsort(bounds.mean(axis=1)):
        rows = np.flatnonzero(bounds[entry] <= reach)
        found = squared(parts[rows], entries[entry])
        better = (found < best[rows]) | (found == best[rows]) & (entry < index[rows])
        rows, found = rows[better], found[better]
        index[rows], best[rows], reach[rows] = entry, found, np.sqrt(found.astype(float))
    return index, best


def matrix(column: pa.Array, *shape: int) -> np.ndarray:
    """A list column as an array of (rows, parts, width); all lists have equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """(id, label, values) of each vector without missing or non-finite components, and a part's width.

    Values are integers. Shorter vectors, and those that the parts do not divide, end in zeros.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where(finite)
    width = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 1) // PARTS)
    # Squared distances then fit 64 bits.
    most = isqrt(2 ** 61 // width) // 2
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(most))), F.lit(float(-most)))))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), PARTS * width - F.size("vector")))
    return kept.select("id", "label", filled.alias("values")), width


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(id, label, indexes, error) of every whole vector, and the codebooks by part, entry and position.

    Rows whose vector is null or has null or non-finite components are left out. Codebooks start as the
    vectors with the smallest ids; with fewer vectors than entries they are shorter. Components beyond
    about 2^28 / ``SCALE`` count as that bound. Repeated rows are coded each.
    """
    rows, width = whole_vectors(vectors, id_col, vector_col, label_col)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "values").limit(ENTRIES).select("values").collect()
    books = np.array([r[0] for r in first], np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)
    if not first:
        return rows.select("id", "label", F.array().cast("array<int>").alias("indexes"), F.lit(0).cast("long").alias("error")), books
    pivots = [far_apart(book) for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = matrix(batch["values"], PARTS, width)
            far = np.concatenate([distances(parts[:, p], pivots[p]) for p in range(PARTS)], axis=1)
            yield batch.append_column("far", pa.array(list(far), pa.list_(pa.float64())))

    label_type = rows.schema["label"].dataType.simpleString()
    id_type = rows.schema["id"].dataType.simpleString()
    measured = stored(rows.mapInArrow(
        measure, f"id {id_type}, label {label_type}, values array<long>, far array<double>"), "measured-vectors")
    for _ in range(ROUNDS):
        books = moved(measured, books, pivots)

    assign = assigner(books, pivots)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, error = assign(batch)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(list(index), pa.list_(pa.int32())),
                                              pa.array(error.sum(axis=1))], ["id", "label", "indexes", "error"])

    return measured.mapInArrow(code, f"id {id_type}, label {label_type}, indexes array<int>, error long"), books


def assigner(books: np.ndarray, pivots: list[np.ndarray]):
    """A function from a batch of measured vectors to (indexes, squared distances), by row and part."""
    from_pivots = [distances(book, points) for book, points in zip(books, pivots)]

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        parts = matrix(batch["values"], PARTS, books.shape[2])
        far = matrix(batch["far"], PARTS, len(pivots[0]))
        found = [nearest_entries(np.ascontiguousarray(parts[:, p]), far[:, p], books[p], from_pivots[p]) for p in range(PARTS)]
        return np.stack([i for i, _ in found], axis=1), np.stack([e for _, e in found], axis=1)

    return assign


def moved(measured: DataFrame, books: np.ndarray, pivots: list[np.ndarray]) -> np.ndarray:
    """The codebooks with each used entry replaced by the mean of its parts, rounded down.

    Tasks add up their parts by entry, so only sums are shuffled, and one per entry reaches the driver.
    """
    assign = assigner(books, pivots)
    _, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS * entries, width + 1), np.int64)
        for batch in batches:
            index, _ = assign(batch)
            parts = matrix(batch["values"], PARTS, width)
            counted = np.concatenate([parts, np.ones((len(parts), PARTS, 1), np.int64)], axis=2)
            np.add.at(sums, index + np.arange(PARTS) * entries, counted)
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["entry", "sums"])

    added = measured.mapInArrow(add, "entry long, sums array<long>").groupBy("entry").agg(
        F.array(*[F.sum(F.get("sums", i)) for i in range(width + 1)]).alias("sums"))
    books = books.copy()
    for entry, sums in added.collect():
        books[entry // entries, entry % entries] = [s // sums[-1] for s in sums[:-1]]
    return books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    coded, books = compress(read(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = stored(coded.select(
        F.col("id").alias("vec_id"), F.lower(F.array_join(F.transform("indexes", lambda i: F.lpad(F.hex(i), 2, "0")), "")).alias("code"),
        "error", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")).alias("key")), "vector-codes")
    # One label may hold a large share of the vectors.
    errors = rows.groupBy("key").agg(F.sum("error").alias("label_error"))
    return join_splitting_hot_keys(rows, errors, "key", "inner", hot_keys(rows, "key")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
