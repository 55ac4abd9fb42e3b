"""Joins that split out hot keys.

A key that holds a large share of one side's rows lands in a single task of a
shuffle join. Here such keys are found first with a frequent-items sketch (one
map-side pass, at most 1/support candidates), and rows with a hot key join
through a broadcast of just the matching rows of the other side; all other
rows take the ordinary shuffle join. Each row of the large side goes to
exactly one branch, so the union equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(sample_source: DataFrame, key: str, support: float = 0.01) -> list:
    """Keys that may hold more than ``support`` of the rows (a superset, at most 1/support)."""
    found = sample_source.select(key).stat.freqItems([key], support).first()[0] or []
    return [k for k in found if k is not None]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                            hot: list | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys joined by broadcast.

    ``small`` must be unique on ``key``, so the broadcast part holds at most one row per hot key.
    """
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_part = big.where(F.coalesce(~is_hot, F.lit(True))).join(small, key, how)
    return cold_part.unionByName(hot_part)
