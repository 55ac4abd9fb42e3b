"""Approximate profiles and seeded samples for quick looks at very large inputs.

These trade exactness for bounded memory and one pass: HyperLogLog distinct
counts, quantile sketches for medians, a frequent-items sketch for heavy
hitters, and a hash-based sample that keeps each accident independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.operators import profile as P
from rarecast.plans import recipe as R
from rarecast.plans.ingest import current_accidents, stored_wide_table, wide_table
from rarecast.plans.profiling import MEDIAN_COLUMNS, numeric_readings
from rarecast.sources.tables import Tables

SKETCH_SIZE = 14


def approx_distinct_counts(df: DataFrame, cols: list[str], size: int = SKETCH_SIZE) -> DataFrame:
    """Distinct non-null values per column by theta sketches, in one pass.

    A sketch holds 2^``size`` hashes and is exact for columns with fewer values.
    """
    long = P.unpivot_values(df, cols).where(F.col(P.VALUE).isNotNull())
    found = long.groupBy(P.NAME).agg(F.theta_sketch_estimate(
        F.theta_sketch_agg(P.VALUE, size)).alias("n_distinct_approx"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{P.NAME} string")
    return names.join(found, P.NAME, "left").select(
        P.NAME, F.coalesce("n_distinct_approx", F.lit(0)).cast("bigint").alias("n_distinct_approx"))


def approx_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct non-null values of every wide-table column."""
    wide = wide_table(Tables(spark, tables_dir))
    return approx_distinct_counts(wide, wide.columns)


def approx_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of the numeric wide columns (rank error about 0.01%)."""
    wide = wide_table(Tables(spark, tables_dir))
    return P.approx_medians(numeric_readings(wide), MEDIAN_COLUMNS)


HEAVY_COLUMNS = ["lga_name", "dca_code", "road_type"]


def heavy_hitters(df: DataFrame, cols: list[str], support: float = 0.02, top: int = 10) -> DataFrame:
    """Up to ``top`` most frequent values per column, among all values above ``support``.

    A frequent-items sketch finds a bounded candidate list per column (every
    value above the support is in it); one filtered pass then counts the
    candidates exactly.
    """
    found = df.stat.freqItems(cols, support).first()
    candidate = F.lit(False)
    for c in cols:
        candidate |= (F.col(P.NAME) == c) & F.col(P.VALUE).isin([str(v) for v in found[f"{c}_freqItems"] or []])
    out = (P.unpivot_values(df, cols).where(candidate).groupBy(P.NAME, P.VALUE)
           .agg(F.count(F.lit(1)).alias("n_approx")))
    w = Window.partitionBy("column_name").orderBy(F.col("n_approx").desc(), "value")
    return out.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).drop("_r")


def approx_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate most frequent values of the high-cardinality categories."""
    return heavy_hitters(stored_wide_table(spark, tables_dir, HEAVY_COLUMNS), HEAVY_COLUMNS)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key independently with probability ``fraction``; the same seed
    keeps the same keys whatever the partitioning."""
    scale = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.where(h < F.lit(int(round(fraction * scale))))


def sampled_class_shares(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                         seed: int = 42) -> DataFrame:
    """Severity shares estimated from a seeded 1% sample of current accidents."""
    acc = current_accidents(Tables(spark, tables_dir))
    sample = hash_sample(acc, R.KEY, fraction, seed).where(F.col(R.LABEL).isNotNull())
    counts = sample.groupBy(R.LABEL).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(R.LABEL, (100.0 * F.col("n") / F.sum("n").over(Window.partitionBy()))
                         .alias("pct_est"))
