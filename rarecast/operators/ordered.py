"""Running totals over a global order without moving all rows into one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in a single task.
Instead, rows are dealt into as many ranges of the full order as the session
has shuffle partitions, so even rows that tie on the first order column are
spread. Each range is ordered in its own window task, and the totals of the
earlier ranges (one small row per range) are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.session import stored


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column],
                   inclusive: bool = True) -> DataFrame:
    """Add, for each row, the totals of ``sums`` over rows that come before it in ``order``.

    With ``inclusive`` the row itself is counted. Adds one column per entry of
    ``sums``, named by its key.
    """
    # Ranges are sampled, so they are stored before they are used twice.
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    ranged = ranged.withColumns({f"_s_{k}": expr for k, expr in sums.items()})
    totals = ranged.groupBy("_range").agg(*[F.sum(f"_s_{k}").alias(f"_s_{k}") for k in sums])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.sum(f"_s_{k}").over(earlier).alias(f"_b_{k}") for k in sums])
    before = (Window.partitionBy("_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    out = ranged.withColumns({k: F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)) for k in sums})
    # One row per range, so at most as many as shuffle partitions.
    return (out.join(F.broadcast(offsets), "_range")
            .withColumns({k: F.col(k) + F.coalesce(f"_b_{k}", F.lit(0)) for k in sums})
            .select(*df.columns, *sums))
