"""What was known when: counts from the accident versions that had arrived by a given time.

A later version can change an accident's severity or date, so counts that look back must use only the
versions that had arrived by then. Each accident is first reduced to one row per period in which a
version arrived. Its changes are then summed by place or month, so a busy place costs one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.functions.parse import parse_date
from rarecast.operators.assemble import first_link, latest_versions
from rarecast.plans import recipe as R
from rarecast.plans.ingest import NEWEST_FIRST, with_current, with_wide
from rarecast.session import stored
from rarecast.sources.tables import Tables

_DAY_SQL = ("CASE WHEN regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "THEN try_strptime(accident_date, '%Y-%m-%d') END")


def arrivals(accidents: DataFrame, period: Column) -> DataFrame:
    """(accident_no, period, fatal, newly_known, newly_fatal, accident_day) per accident and period.

    There is a row for each period in which a version arrived. ``fatal`` is 1 if the newest version by
    then is fatal, ``newly_known`` is 1 in the first period, and ``newly_fatal`` is the change of ``fatal``.
    ``accident_day`` is that of the current version, null where it is no real date.
    """
    rows = accidents.withColumn("arrival", F.struct(R.KEY, period.alias("period"))).drop(R.KEY)
    newest = latest_versions(rows, "arrival", R.VERSION).select(
        "arrival.*", "accident_date", F.coalesce(F.col(R.LABEL) == R.FATAL_CODE, F.lit(False)).cast("long").alias("fatal"))
    in_order = Window.partitionBy(R.KEY).orderBy("period")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return newest.select(
        R.KEY, "period", "fatal", (F.row_number().over(in_order) == 1).cast("long").alias("newly_known"),
        (F.col("fatal") - F.lag("fatal", 1, 0).over(in_order)).alias("newly_fatal"),
        parse_date(F.last("accident_date").over(whole)).alias("accident_day"))


LOCATION_HISTORY_SQL = with_wide(f"""
WITH asked AS (SELECT a.accident_no, l.node_id, {_DAY_SQL} AS day
               FROM current_accidents a LEFT JOIN first_links l ON a.accident_no = l.accident_no),
known AS (SELECT q.accident_no, o.accident_no AS other, first(v.severity ORDER BY {NEWEST_FIRST}) AS known_severity
          FROM asked q JOIN first_links o ON q.node_id = o.node_id AND q.accident_no <> o.accident_no
          JOIN accidents v ON v.accident_no = o.accident_no AND v.load_ts < q.day GROUP BY 1, 2)
SELECT q.accident_no, q.node_id, CASE WHEN q.node_id IS NOT NULL AND q.day IS NOT NULL THEN count(other) END AS n_known,
       CASE WHEN q.node_id IS NOT NULL AND q.day IS NOT NULL
            THEN count(other) FILTER (WHERE known_severity = '1') END AS n_known_fatal
FROM asked q LEFT JOIN known k ON q.accident_no = k.accident_no GROUP BY q.accident_no, q.node_id, q.day""")


def location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each accident, the other accidents at its location that were known before its day.

    ``n_known_fatal`` counts those that were fatal as far as known then. Nothing that arrives on the day or
    later has an influence, so both counts can serve as features. They are null without a location or a
    real date.
    """
    t = Tables(spark, tables_dir)
    places = first_link(t.accident_node, R.KEY, "node_id", "road_type").select(R.KEY, "node_id")
    located = stored(arrivals(t.accidents, F.to_date(R.VERSION)).join(places, R.KEY, "left"), "arrivals")
    earlier = F.col("period") < F.col("accident_day")
    asked = located.groupBy(R.KEY, "node_id").agg(
        F.first("accident_day").alias("day"), F.max(F.when(earlier, 1).otherwise(0)).alias("own"),
        F.coalesce(F.max_by("fatal", F.when(earlier, F.col("period"))), F.lit(0)).alias("own_fatal"))
    changes = located.select("node_id", F.col("period").alias("day"), "newly_known", "newly_fatal")
    # Days that are only asked about get a row without changes.
    days = (changes.union(asked.select("node_id", "day", F.lit(0), F.lit(0))).where("node_id IS NOT NULL AND day IS NOT NULL")
            .groupBy("node_id", "day").agg(F.sum("newly_known").alias("known"), F.sum("newly_fatal").alias("fatal")))
    before = Window.partitionBy("node_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = days.select("node_id", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("known", "fatal")])
    return asked.join(record, ["node_id", "day"], "left").select(
        R.KEY, "node_id", (F.col("known") - F.col("own")).alias("n_known"),
        (F.col("fatal") - F.col("own_fatal")).alias("n_known_fatal"))


REPORTING_DELAY_SQL = with_current(f"""
WITH dated AS (SELECT accident_no, date_trunc('month', {_DAY_SQL}) AS month FROM current_accidents
               WHERE {_DAY_SQL} IS NOT NULL),
totals AS (SELECT month, count(*) AS n FROM dated GROUP BY month),
versions AS (SELECT d.month, date_diff('month', d.month, CAST(a.load_ts AS TIMESTAMP)) AS lag, a.*
             FROM accidents a JOIN dated d ON a.accident_no = d.accident_no),
known AS (SELECT l.month, l.lag, v.accident_no, first(v.severity ORDER BY {NEWEST_FIRST}) AS known_severity
          FROM (SELECT DISTINCT month, lag FROM versions) l JOIN versions v ON v.month = l.month AND v.lag <= l.lag
          GROUP BY 1, 2, 3)
SELECT strftime(k.month, '%Y-%m') AS month, CAST(k.lag AS INT) AS lag, count(*) AS n_known,
       count(*) FILTER (WHERE known_severity = '1') AS n_known_fatal, 100.0 * count(*) / t.n AS known_pct
FROM known k JOIN totals t ON k.month = t.month GROUP BY k.month, k.lag, t.n""")


def reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accidents of each month, and how many fatal ones, were known after each month of waiting.

    ``lag`` is the number of calendar months from the accident's month to the one in which a version
    arrived. Shows from which age on accidents are complete enough to train on.
    """
    months = lambda day: F.year(day) * 12 + F.month(day)
    known = arrivals(Tables(spark, tables_dir).accidents, months(F.col(R.VERSION))).where("accident_day IS NOT NULL")
    changes = known.groupBy(F.date_format("accident_day", "yyyy-MM").alias("month"),
                            (F.col("period") - months(F.col("accident_day"))).alias("lag")).agg(
        F.sum("newly_known").alias("known"), F.sum("newly_fatal").alias("fatal"))
    month = Window.partitionBy("month")
    so_far = month.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("month", "lag", F.sum("known").over(so_far).alias("n_known"),
                          F.sum("fatal").over(so_far).alias("n_known_fatal"),
                          (100.0 * F.sum("known").over(so_far) / F.sum("known").over(month)).alias("known_pct"))
