"""Profiling operators: counts, nulls, cardinality, frequencies, ranks, medians and modes.

Many-column profiles run as one pass: the columns are unpivoted into
``(column_name, value)`` pairs and grouped once, instead of one job per column.
Grouping combines map-side, and top-n cuts use a ranked window followed by a
filter, which Spark turns into a per-task group limit before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.functions.parse import to_number

NAME = "column_name"
VALUE = "value"


def as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols])


def unpivot_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per input row and column: ``(column_name, value)`` with text values."""
    return as_text(df, cols).unpivot([], cols, NAME, VALUE)


def value_counts(df: DataFrame, cols: list[str], keep_nulls: bool = False,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """``(column_name, value, n)`` for every value of every listed column.

    Null values are dropped unless ``keep_nulls``; then they form one group.
    ``extra`` adds further aggregates per group, computed in the same pass.
    """
    extra = extra or {}
    base = as_text(df, cols)
    carry = []
    if extra:
        base = df.select(*[F.col(c).cast("string").alias(c) for c in cols],
                         *[e.alias(f"_x_{k}") for k, e in extra.items()])
        carry = [f"_x_{k}" for k in extra]
    long = base.unpivot(carry, cols, NAME, VALUE) if carry else base.unpivot([], cols, NAME, VALUE)
    if not keep_nulls:
        long = long.where(F.col(VALUE).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f"_x_{k}").alias(k) for k in extra]
    return long.groupBy(NAME, VALUE).agg(*aggs)


def rank_within(counts: DataFrame, top: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Rank values within each column by count descending, then value ascending."""
    w = Window.partitionBy(NAME).orderBy(F.col("n").desc(), F.col(VALUE).asc_nulls_last())
    ranked = counts.withColumn(rank_col, F.row_number().over(w))
    if top is not None:
        ranked = ranked.where(F.col(rank_col) <= top)
    return ranked


def top_values(df: DataFrame, cols: list[str], n: int) -> DataFrame:
    """The ``n`` most frequent non-null values of each column, ties by ascending text."""
    return rank_within(value_counts(df, cols), n)


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column_name, n_missing)``: nulls only, in one aggregation."""
    cols = cols or df.columns
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return row.unpivot([], cols, NAME, "n_missing")


def non_null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or df.columns
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in cols])
    return row.unpivot([], cols, NAME, "n_non_null")


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column, in one aggregation."""
    cols = cols or df.columns
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    return row.unpivot([], cols, NAME, "n_distinct")


def medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact medians of numeric readings (the mean of the middle two when even).

    Columns are read leniently as numbers. Spark's exact percentile keeps one
    counter per distinct value, which suits coded columns; use
    ``narrowed_medians`` or ``approx_medians`` for continuous ones.
    """
    row = df.agg(*[F.median(to_number(c)).alias(c) for c in cols])
    return row.unpivot([], cols, NAME, "median")


BUCKETS = 1000
FEW_ROWS = 100_000


def narrowed_medians(df: DataFrame, cols: list[str], few_rows: int = FEW_ROWS) -> DataFrame:
    """``medians`` for columns with any number of distinct values, such as measurements.

    Each pass cuts the range around a column's middle into equal buckets and counts their rows, which
    leaves the bucket that holds the middle. Once few rows are left, or one value, the middle is read from
    those. Only bucket counts reach Spark's driver, and no task holds all values.
    """
    values = df.select(*[to_number(c).alias(c) for c in cols]).unpivot([], cols, NAME, VALUE).where(f"{VALUE} IS NOT NULL")
    ends = values.groupBy(NAME).agg(F.count("*").alias("n"), F.min(VALUE).alias("low"), F.max(VALUE).alias("high"))
    # Of each column: both middle ranks (from 0), the range they are in, and the rows below and in it.
    found: dict[tuple[str, int], float] = {}
    ranges = {(r[NAME], rank): (r.low, r.high, 0, r.n) for r in ends.collect() for rank in {(r.n - 1) // 2, r.n // 2}}
    while ranges:
        found |= {k: low for k, (low, high, *_) in ranges.items() if low == high}
        ranges = {k: r for k, r in ranges.items() if k not in found}
        few = {k: r for k, r in ranges.items() if r[3] <= few_rows}
        for row in _within(values, few).groupBy(NAME, "rank").agg(F.array_sort(F.collect_list(VALUE)).alias("held")).collect() if few else []:
            key = row[NAME], row["rank"]
            found[key] = row.held[key[1] - few[key][2]]
        ranges = {k: r for k, r in ranges.items() if k not in few}
        if ranges:
            # Halves are added apart, since the width of a range may exceed the largest number.
            part = (F.col(VALUE) / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
            counts = _within(values, ranges).groupBy(NAME, "rank", F.floor(part * BUCKETS).alias("bucket")).agg(
                F.count("*").alias("n"), F.min(VALUE).alias("low"), F.max(VALUE).alias("high"))
            below = {k: r[2] for k, r in ranges.items()}
            for row in sorted(counts.collect(), key=lambda r: r.bucket):
                key = row[NAME], row["rank"]
                if below[key] <= key[1] < below[key] + row.n:
                    ranges[key] = row.low, row.high, below[key], row.n
                below[key] += row.n
    middle = {c: [v for (name, _), v in found.items() if name == c] for c in cols}
    rows = [(c, sum(m) / len(m) if m else None) for c, m in middle.items()]
    return df.sparkSession.createDataFrame(rows, f"{NAME} string, median double")


def _within(values: DataFrame, ranges: dict[tuple[str, int], tuple]) -> DataFrame:
    """The values inside each range, with the range's column, rank and ends. There are at most two a column."""
    listed = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(rank).cast("long").alias("rank"), F.lit(low).alias("low"),
                                F.lit(high).alias("high")) for (name, rank), (low, high, *_) in ranges.items()])
    here = F.filter(listed, lambda r: (r["name"] == F.col(NAME)) & F.col(VALUE).between(r["low"], r["high"]))
    return values.select(NAME, VALUE, F.inline(here)).drop("name")


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Medians within a rank error of about 1/accuracy of the row count."""
    row = df.agg(*[F.percentile_approx(to_number(c), 0.5, accuracy).cast("double").alias(c)
                   for c in cols])
    return row.unpivot([], cols, NAME, "median_approx")


def modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, mode, n)``: most frequent non-null value, ties to the smallest.

    A column with no values gives a null mode and n = 0.
    """
    counts = value_counts(df, cols)
    best = counts.groupBy(NAME).agg(
        F.min(F.struct((-F.col("n")).alias("_n"), F.col(VALUE).alias("mode"))).alias("_b"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{NAME} string")
    out = names.join(F.broadcast(best), NAME, "left")
    return out.select(NAME, F.col("_b.mode").alias("mode"),
                      F.coalesce(-F.col("_b._n"), F.lit(0)).cast("bigint").alias("n"))


# White space at either end, no-break spaces and line separators included.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def standard_spellings(counts: DataFrame) -> DataFrame:
    """Add ``standard`` to ``(column_name, value, n)``: the spelling to use for all equal values of a column.

    Values are equal when they differ only in case and in outer white space. The standard has no outer
    white space and is the text with the most rows, the smaller one on ties.
    """
    bare = counts.withColumn("bare", F.regexp_replace(VALUE, OUTER_SPACE, "")).withColumn("same", F.lower("bare"))
    spelled = bare.groupBy(NAME, "same", "bare").agg(F.sum("n").alias("n"))
    chosen = spelled.groupBy(NAME, "same").agg(
        F.min(F.struct((-F.col("n")).alias("fewer"), "bare"))["bare"].alias("standard"))
    return bare.join(chosen, [NAME, "same"]).select(NAME, VALUE, "n", "standard")


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: rows beyond the first of each key (null counts as a key), and rows that repeat one in full.

    Equal rows share a key, so one pass counts them, and their counts give those of the keys.
    """
    equal = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = equal.groupBy(key).agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_repeats"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("n_extra"),
                       F.coalesce(F.sum("_repeats"), F.lit(0)).alias("n_exact_repeats"))


def shape_row(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` for one table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))


def scalar_row(*rows: DataFrame) -> DataFrame:
    """Combine one-row aggregates into a single row without a join.

    Each value is tagged with its column's name, the values are unioned, and one aggregation spreads them
    into columns.
    """
    parts = [r.select(*[F.col(c).cast("bigint").alias(c) for c in r.columns]).unpivot([], r.columns, "_k", "_v") for r in rows]
    names = [c for r in rows for c in r.columns]
    return reduce(DataFrame.union, parts).agg(*[F.max(F.when(F.col("_k") == k, F.col("_v"))).alias(k) for k in names])
