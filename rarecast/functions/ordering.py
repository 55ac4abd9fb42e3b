"""Ordering keys that let an aggregate pick one whole row per key.

``min`` over a struct compares its fields in order, so a struct built from
``(is_null, value)`` pairs orders ascending with nulls last. Picking a row with
``min(struct)`` is a declarative aggregate: Spark combines it map-side before
the shuffle, so a key that holds a large share of the rows costs one partial
row per task instead of one oversized window partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last(col: Column | str) -> list[Column]:
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]
