"""Exact, repeatable stratified split without a window over a whole class.

Every row gets a hash ``md5('<seed>:<key>')``. Within each label, rows are
ordered by (hash, key) and the first ``quota`` go to the test part. Ranking a
whole class in one window would put nearly all rows of the majority class in
one task, so instead:

1. one aggregation counts rows per (label, hash bucket), where a bucket is the
   first four hex digits of the hash: a table of at most labels x 65,536 rows;
2. the driver walks each label's buckets in order to find the bucket where the
   quota is reached and how many rows of it are still needed;
3. one sorted read of that single bucket per label finds the last test row;
4. a projection then marks every row with a comparison, with no shuffle.

Membership depends only on the seed and the keys, never on partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_DIGITS = 4


def hash_order(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_quotas(counts: dict, test_share) -> dict:
    """Test rows per label: ceil(share * n) in total, shared by largest remainder.

    Each label gets the floor of its proportional share; the rows left over go
    to the labels with the largest fractional parts, equal parts favouring the
    smaller label. Arithmetic is exact.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    share = Fraction(str(test_share))
    total = math.ceil(share * n)
    exact = {k: Fraction(total * c, n) for k, c in counts.items()}
    quota = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, label: str, key: str, test_share=0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each label's share in both parts."""
    return split_with_sizes(df, label, key, test_share, seed, split_col)[0]


def split_with_sizes(df: DataFrame, label: str, key: str, test_share=0.2, seed: int = 42,
                     split_col: str = "split") -> tuple[DataFrame, dict]:
    """``stratified_split`` plus the exact part sizes, known without another pass."""
    h = hash_order(key, seed)
    tagged = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, BUCKET_DIGITS))
    # At most 16^BUCKET_DIGITS rows per label reach the driver.
    per_bucket = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict = {}
    buckets: dict = {}
    for row in per_bucket:
        counts[row[label]] = counts.get(row[label], 0) + row["n"]
        buckets.setdefault(row[label], []).append((row["_b"], row["n"]))
    quotas = split_quotas(counts, test_share)

    is_test = F.lit(False)
    for lab, quota in quotas.items():
        if quota <= 0:
            continue
        seen = 0
        for b, n in sorted(buckets[lab]):
            if seen + n >= quota:
                cut, need = b, quota - seen
                break
            seen += n
        lab_match = F.col(label).isNull() if lab is None else (F.col(label) == F.lit(lab))
        last = (tagged.where(lab_match & (F.col("_b") == cut))
                .select("_h", key).orderBy("_h", key).offset(need - 1).limit(1).first())
        within = (F.col("_b") < cut) | ((F.col("_b") == cut) & (
            (F.col("_h") < last["_h"]) | ((F.col("_h") == last["_h"]) & (F.col(key) <= F.lit(last[key])))))
        is_test = is_test | (lab_match & within)
    out = tagged.withColumn(split_col, F.when(is_test, "test").otherwise("train"))
    n_test = sum(quotas.values())
    sizes = {"train": sum(counts.values()) - n_test, "test": n_test}
    return out.drop("_h", "_b"), sizes
