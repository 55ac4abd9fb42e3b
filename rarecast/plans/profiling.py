"""Profiling jobs over the raw accidents, the links and the wide table.

They answer the questions asked before modelling: how many rows and keys,
which values are missing or invalid, how skewed the codes are, and whether the
assembly kept one row per accident. Each job has a SQL statement beside it
that states the same result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.functions.parse import hour_of, month_of, to_number, year_of
from rarecast.operators import profile as P
from rarecast.operators.assemble import WIDE_COLUMNS, decode
from rarecast.operators.cleaning import known_speed
from rarecast.plans import recipe as R
from rarecast.plans.ingest import current_accidents, wide_table, with_current, with_wide
from rarecast.sources.tables import ACCIDENTS, Tables

KEY = R.KEY


def _unpivot_sql(source: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, severity FROM {source}"
        for c in cols)


def _agg_unpivot_sql(source: str, cols: list[str], agg: str, out: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({agg.format(c=c)} AS {out}) FROM {source}" for c in cols)


# ---- links ------------------------------------------------------------------

LOCATION_HOTSPOTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_accidents DESC, node_id) AS INT) AS rank, node_id, n_accidents
FROM (SELECT node_id, count(DISTINCT accident_no) AS n_accidents FROM accident_node GROUP BY node_id)
ORDER BY n_accidents DESC, node_id LIMIT 5"""


def location_hotspots(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` road nodes linked to the most distinct accidents."""
    links = Tables(spark, tables_dir).accident_node
    per_node = (links.select("node_id", KEY).distinct()
                .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_accidents")))
    top = per_node.orderBy(F.col("n_accidents").desc(), "node_id").limit(k)
    w = Window.orderBy(F.col("n_accidents").desc(), "node_id")
    return top.select(F.row_number().over(w).alias("rank"), "node_id", "n_accidents")


# ---- grain and integrity ----------------------------------------------------

WIDE_GRAIN_CHECK_SQL = with_wide("""
SELECT d.distinct_accidents, w.wide_rows, w.duplicate_keys, r.accidents_with_repeats,
       m.multi_link_accidents,
       (w.wide_rows = d.distinct_accidents AND w.duplicate_keys = 0) AS grain_ok
FROM (SELECT count(DISTINCT accident_no) AS distinct_accidents FROM accidents) d,
     (SELECT count(*) AS wide_rows, count(*) - count(DISTINCT accident_no) AS duplicate_keys FROM wide) w,
     (SELECT count(*) AS accidents_with_repeats FROM
        (SELECT accident_no FROM accidents GROUP BY 1 HAVING count(*) > 1)) r,
     (SELECT count(*) AS multi_link_accidents FROM
        (SELECT accident_no FROM accident_node
         WHERE accident_no IN (SELECT accident_no FROM accidents)
         GROUP BY 1 HAVING count(DISTINCT node_id) >= 2)) m""")


def wide_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Did assembly keep exactly one wide row per distinct accident?"""
    t = Tables(spark, tables_dir)
    acc = t.accidents.select(KEY)
    per_key = acc.groupBy(KEY).agg(F.count(F.lit(1)).alias("c"))
    wide = wide_table(t)
    keys = per_key.select(KEY)
    links = (t.accident_node.select(KEY, "node_id").distinct()
             .groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
             .join(keys, KEY, "left_semi"))
    row = P.scalar_row(
        per_key.agg(F.count(F.lit(1)).alias("distinct_accidents"), F.count_if(F.col("c") > 1).alias("accidents_with_repeats")),
        wide.groupBy(KEY).agg(F.count(F.lit(1)).alias("c")).agg(
            F.coalesce(F.sum("c"), F.lit(0)).alias("wide_rows"),
            F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("duplicate_keys")),
        links.agg(F.count(F.lit(1)).alias("multi_link_accidents")))
    row = row.select("distinct_accidents", "wide_rows", "duplicate_keys", "accidents_with_repeats", "multi_link_accidents")
    return row.withColumn("grain_ok", (F.col("wide_rows") == F.col("distinct_accidents"))
                          & (F.col("duplicate_keys") == 0))


REFERENTIAL_INTEGRITY_CHECK_SQL = """
SELECT 'link_without_accident' AS "check", count(*) AS n_rows FROM accident_node
  WHERE accident_no NOT IN (SELECT accident_no FROM accidents)
UNION ALL SELECT 'link_without_node', count(*) FROM accident_node
  WHERE node_id NOT IN (SELECT node_id FROM road_node)
UNION ALL SELECT 'vehicle_without_accident', count(*) FROM vehicle_info
  WHERE accident_no NOT IN (SELECT accident_no FROM accidents)
UNION ALL SELECT 'person_without_accident', count(*) FROM person_info
  WHERE accident_no NOT IN (SELECT accident_no FROM accidents)
UNION ALL SELECT 'accident_without_link', count(DISTINCT accident_no) FROM accidents
  WHERE accident_no NOT IN (SELECT accident_no FROM accident_node)
UNION ALL SELECT 'accident_without_vehicle', count(DISTINCT accident_no) FROM accidents
  WHERE accident_no NOT IN (SELECT accident_no FROM vehicle_info)
UNION ALL SELECT 'accident_without_person', count(DISTINCT accident_no) FROM accidents
  WHERE accident_no NOT IN (SELECT accident_no FROM person_info)"""


def _orphans(child: DataFrame, key: str, parent_keys: DataFrame, name: str) -> DataFrame:
    """Child rows whose key is absent from the parent keys.

    Children are first counted per key, so a key that owns a large share of the
    rows crosses the shuffle as one partial count per task.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    missing = per_key.join(parent_keys, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows")) \
        .select(F.lit(name).alias("check"), "n_rows")


def _childless(parent_keys: DataFrame, child: DataFrame, key: str, name: str) -> DataFrame:
    child_keys = child.select(key).distinct()
    return parent_keys.join(child_keys, key, "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("check"), "n_rows")


def referential_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link and child rows whose keys match nothing, and accidents with no children."""
    t = Tables(spark, tables_dir)
    acc_keys = t.accidents.select(KEY).distinct()
    node_keys = t.road_node.select("node_id").distinct()
    parts = [
        _orphans(t.accident_node, KEY, acc_keys, "link_without_accident"),
        _orphans(t.accident_node, "node_id", node_keys, "link_without_node"),
        _orphans(t.vehicle_info, KEY, acc_keys, "vehicle_without_accident"),
        _orphans(t.person_info, KEY, acc_keys, "person_without_accident"),
        _childless(acc_keys, t.accident_node, KEY, "accident_without_link"),
        _childless(acc_keys, t.vehicle_info, KEY, "accident_without_vehicle"),
        _childless(acc_keys, t.person_info, KEY, "accident_without_person"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPES_SQL = with_wide("""
SELECT 'accidents' AS table_name, count(*) AS n_rows, 13 AS n_columns FROM accidents
UNION ALL SELECT 'accident_node', count(*), 3 FROM accident_node
UNION ALL SELECT 'road_node', count(*), 4 FROM road_node
UNION ALL SELECT 'vehicle_info', count(*), 4 FROM vehicle_info
UNION ALL SELECT 'person_info', count(*), 4 FROM person_info
UNION ALL SELECT 'accident_type_desc', count(*), 2 FROM accident_type_desc
UNION ALL SELECT 'road_geometry', count(*), 2 FROM road_geometry
UNION ALL SELECT 'wide', count(*), 19 FROM wide""")


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the seven source tables and of the wide table."""
    t = Tables(spark, tables_dir)
    names = ["accidents", "accident_node", "road_node", "vehicle_info", "person_info",
             "accident_type_desc", "road_geometry"]
    parts = [P.shape_row(t[n], n) for n in names] + [P.shape_row(wide_table(t), "wide")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- raw accidents ----------------------------------------------------------

ACCIDENT_DATE_RANGE_SQL = """
SELECT min(accident_date) AS first_date, max(accident_date) AS last_date,
       count(DISTINCT accident_no) AS n_accidents, count(*) AS n_rows
FROM accidents"""


def accident_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest crash date (as text), distinct accidents and rows."""
    acc = Tables(spark, tables_dir).accidents
    return acc.agg(F.min("accident_date").alias("first_date"),
                   F.max("accident_date").alias("last_date"),
                   F.count_distinct(KEY).alias("n_accidents"),
                   F.count(F.lit(1)).alias("n_rows"))


ACCIDENT_NULL_COUNTS_SQL = ("SELECT * FROM (" + _agg_unpivot_sql(
    "accidents", [f.name for f in ACCIDENTS.fields], "count(*) - count({c})", "BIGINT")
    + ") t(column_name, n_missing) ORDER BY n_missing, column_name")


def accident_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the raw accidents table, fewest first."""
    acc = Tables(spark, tables_dir).accidents
    return P.null_counts(acc).orderBy("n_missing", "column_name")


YEARLY_SEVERITY_TREND_SQL = with_current("""
SELECT year, severity, n, 100.0 * n / sum(n) OVER (PARTITION BY year) AS pct_of_year
FROM (SELECT CAST(year(try_strptime(accident_date, '%Y-%m-%d')) AS INT) AS year, severity, count(*) AS n
      FROM current_accidents
      WHERE regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_strptime(accident_date, '%Y-%m-%d') IS NOT NULL AND severity IS NOT NULL
      GROUP BY 1, 2)""")


def yearly_severity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per year and severity, with each severity's share of its year."""
    acc = current_accidents(Tables(spark, tables_dir))
    counts = (acc.select(year_of("accident_date").alias("year"), R.LABEL)
              .where(F.col("year").isNotNull() & F.col(R.LABEL).isNotNull())
              .groupBy("year", R.LABEL).agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("year")
    return counts.select("year", R.LABEL, "n",
                         (100.0 * F.col("n") / F.sum("n").over(w)).alias("pct_of_year"))


PARSE_DATE_TIME_PARTS_SQL = with_current(r"""
SELECT accident_no,
  CAST(CASE WHEN regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN year(try_strptime(accident_date, '%Y-%m-%d')) END AS INT) AS year,
  CAST(CASE WHEN regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN month(try_strptime(accident_date, '%Y-%m-%d')) END AS INT) AS month,
  CAST(CASE WHEN regexp_full_match(accident_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}')
       THEN split_part(accident_time, ':', 1) END AS INT) AS hour
FROM current_accidents""")


def parse_date_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and hour of each current accident; unparsable text gives null."""
    acc = current_accidents(Tables(spark, tables_dir))
    return acc.select(KEY, year_of("accident_date").alias("year"),
                      month_of("accident_date").alias("month"),
                      hour_of("accident_time").alias("hour"))


ACCIDENTS_BY_SEVERITY_SQL = with_current("""
SELECT severity, count(*) AS n_accidents FROM current_accidents
WHERE severity IS NOT NULL GROUP BY severity""")


def accidents_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accidents per severity code."""
    acc = current_accidents(Tables(spark, tables_dir))
    return (acc.where(F.col(R.LABEL).isNotNull()).groupBy(R.LABEL)
            .agg(F.count(F.lit(1)).alias("n_accidents")))


_YEAR_SQL = ("CAST(year(try_strptime(accident_date, '%Y-%m-%d')) AS INT)")
_DATE_OK_SQL = ("regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "AND try_strptime(accident_date, '%Y-%m-%d') IS NOT NULL")

ACCIDENTS_BY_YEAR_SQL = with_current(f"""
SELECT {_YEAR_SQL} AS year, count(*) AS n_accidents FROM current_accidents
WHERE {_DATE_OK_SQL} GROUP BY 1""")


def accidents_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accidents per calendar year of the crash date."""
    acc = current_accidents(Tables(spark, tables_dir))
    return (acc.select(year_of("accident_date").alias("year")).where("year IS NOT NULL")
            .groupBy("year").agg(F.count(F.lit(1)).alias("n_accidents")))


FATAL_BY_YEAR_SQL = with_current(f"""
SELECT {_YEAR_SQL} AS year, count(*) AS n_fatal FROM current_accidents
WHERE {_DATE_OK_SQL} AND severity = '1' GROUP BY 1""")


def fatal_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal current accidents per calendar year; years without one are absent."""
    acc = current_accidents(Tables(spark, tables_dir)).where(F.col(R.LABEL) == R.FATAL_CODE)
    return (acc.select(year_of("accident_date").alias("year")).where("year IS NOT NULL")
            .groupBy("year").agg(F.count(F.lit(1)).alias("n_fatal")))


FATAL_BY_HOUR_SQL = with_current(r"""
SELECT CAST(split_part(accident_time, ':', 1) AS INT) AS hour, count(*) AS n_fatal
FROM current_accidents
WHERE severity = '1'
  AND regexp_full_match(accident_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}')
GROUP BY 1 ORDER BY 1""")


def fatal_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal current accidents per hour of day, by hour."""
    acc = current_accidents(Tables(spark, tables_dir)).where(F.col(R.LABEL) == R.FATAL_CODE)
    return (acc.select(hour_of("accident_time").alias("hour")).where("hour IS NOT NULL")
            .groupBy("hour").agg(F.count(F.lit(1)).alias("n_fatal")).orderBy("hour"))


ACCIDENTS_BY_TYPE_DESC_SQL = with_current("""
SELECT t.accident_type_desc, count(*) AS n_accidents
FROM current_accidents a JOIN accident_type_desc t ON a.accident_type = t.accident_type
GROUP BY 1 ORDER BY n_accidents, accident_type_desc""")

ACCIDENTS_BY_GEOMETRY_DESC_SQL = with_current("""
SELECT g.road_geometry_desc, count(*) AS n_accidents
FROM current_accidents a JOIN road_geometry g ON a.road_geometry = g.road_geometry
GROUP BY 1 ORDER BY n_accidents, road_geometry_desc""")


def _count_by_description(spark, tables_dir, code, lookup_name, desc):
    t = Tables(spark, tables_dir)
    acc = current_accidents(t).select(code)
    # Count per code first: the lookup join then sees one row per code.
    per_code = acc.where(F.col(code).isNotNull()).groupBy(code).agg(F.count(F.lit(1)).alias("n"))
    joined = decode(per_code, t[lookup_name], code)
    return (joined.where(F.col(desc).isNotNull()).groupBy(desc)
            .agg(F.sum("n").cast("bigint").alias("n_accidents"))
            .orderBy("n_accidents", desc))


def accidents_by_type_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accidents per accident-type description, smallest count first."""
    return _count_by_description(spark, tables_dir, "accident_type", "accident_type_desc",
                                 "accident_type_desc")


def accidents_by_geometry_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accidents per road-geometry description, smallest count first."""
    return _count_by_description(spark, tables_dir, "road_geometry", "road_geometry",
                                 "road_geometry_desc")


# ---- wide table -------------------------------------------------------------

SENTINEL_CHECKS = [
    ("day_of_week_zero", "day_of_week = '0'"),
    ("speed_sentinel", "speed_zone IN ('777', '888', '999')"),
    ("police_unknown", "police_attended = '9'"),
    ("damage_unknown", "max_vehicle_damage = '9'"),
    ("damage_not_number", "max_vehicle_damage IS NOT NULL AND "
                          "(TRY_CAST(max_vehicle_damage AS DOUBLE) IS NULL "
                          "OR isnan(TRY_CAST(max_vehicle_damage AS DOUBLE)))"),
    ("no_vehicles", "total_vehicles = 0"),
    ("no_persons", "total_persons = 0"),
    ("road_type_missing", "road_type IS NULL"),
    ("fatal", "severity = '1'"),
]

SENTINEL_COUNTS_SQL = with_wide("\nUNION ALL ".join(
    f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE {cond}) AS n FROM wide"
    for name, cond in SENTINEL_CHECKS))


def sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid and placeholder codes in the wide table that cleaning must handle."""
    wide = wide_table(Tables(spark, tables_dir))
    dmg = F.col("max_vehicle_damage")
    checks = {
        "day_of_week_zero": F.col("day_of_week") == R.DAY_INVALID,
        "speed_sentinel": F.col("speed_zone").isin(R.SPEED_SENTINELS),
        "police_unknown": F.col("police_attended") == R.POLICE_UNKNOWN,
        "damage_unknown": dmg == "9",
        "damage_not_number": dmg.isNotNull() & to_number(dmg).isNull(),
        "no_vehicles": F.col("total_vehicles") == 0,
        "no_persons": F.col("total_persons") == 0,
        "road_type_missing": F.col("road_type").isNull(),
        "fatal": F.col(R.LABEL) == R.FATAL_CODE,
    }
    row = wide.agg(*[F.count_if(c).alias(k) for k, c in checks.items()])
    return row.unpivot([], list(checks), "check", "n")


FATAL_RATE_COLUMNS = R.SEGMENTS

FATAL_RATE_BY_CATEGORY_SQL = with_wide(f"""
SELECT column_name, value, count(*) AS n, count(*) FILTER (WHERE severity = '1') AS n_fatal,
       100.0 * count(*) FILTER (WHERE severity = '1') / count(*) AS fatal_pct
FROM ({_unpivot_sql('wide', FATAL_RATE_COLUMNS)}) GROUP BY 1, 2""")


def fatal_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal share of wide rows per value (nulls as one value) of each category."""
    wide = wide_table(Tables(spark, tables_dir))
    fatal = (F.col(R.LABEL) == R.FATAL_CODE).cast("long")
    fatal = F.coalesce(fatal, F.lit(0))
    counts = P.value_counts(wide, FATAL_RATE_COLUMNS, keep_nulls=True, extra={"n_fatal": fatal})
    return counts.select(P.NAME, P.VALUE, "n", F.col("n_fatal").cast("bigint").alias("n_fatal"),
                         (100.0 * F.col("n_fatal") / F.col("n")).alias("fatal_pct"))


WIDE_NULL_COUNTS_SQL = with_wide("SELECT * FROM (" + _agg_unpivot_sql(
    "wide", WIDE_COLUMNS, "count(*) - count({c})", "BIGINT")
    + ") t(column_name, n_missing) ORDER BY n_missing, column_name")


def wide_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per wide-table column, fewest first."""
    wide = wide_table(Tables(spark, tables_dir))
    return P.null_counts(wide).orderBy("n_missing", "column_name")


COLUMN_CARDINALITY_SQL = with_wide("SELECT * FROM (" + _agg_unpivot_sql(
    "wide", WIDE_COLUMNS, "count(DISTINCT {c})", "BIGINT") + ") t(column_name, n_distinct)")


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values of every wide-table column."""
    return P.distinct_counts(wide_table(Tables(spark, tables_dir)))


DUPLICATE_ACCIDENT_COUNT_SQL = with_wide("""
SELECT 'accidents' AS table_name, (SELECT count(*) - count(DISTINCT accident_no) FROM accidents) AS n_extra,
       (SELECT count(*) FROM accidents) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accidents)) AS n_exact_repeats
UNION ALL
SELECT 'wide', (SELECT count(*) - count(DISTINCT accident_no) FROM wide),
       (SELECT count(*) FROM wide) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wide))""")


def _duplicates(df: DataFrame, name: str) -> DataFrame:
    return P.duplicate_counts(df, KEY).select(F.lit(name).alias("table_name"), "n_extra", "n_exact_repeats")


def duplicate_accident_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows beyond the first per accident, and exact repeats, raw and wide."""
    t = Tables(spark, tables_dir)
    return _duplicates(t.accidents, "accidents").unionByName(_duplicates(wide_table(t), "wide"))


VALUE_FREQUENCY_COLUMNS = ["severity", "road_type", "dca_code", "lga_name", "deg_urban_name",
                           "speed_zone", "max_vehicle_damage", "accident_type", "day_of_week",
                           "road_geometry", "light_condition", "police_attended", "node_type"]

VALUE_FREQUENCIES_SQL = with_wide(f"""
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INT) AS rank
FROM (SELECT column_name, value, count(*) AS n
      FROM ({_unpivot_sql('wide', VALUE_FREQUENCY_COLUMNS)}) WHERE value IS NOT NULL GROUP BY 1, 2)""")


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null value of each categorical wide column with its count and rank."""
    wide = wide_table(Tables(spark, tables_dir))
    return P.rank_within(P.value_counts(wide, VALUE_FREQUENCY_COLUMNS)) \
        .select(P.NAME, P.VALUE, "n", "rank")


SEVERITY_SHARES_SQL = with_wide("""
SELECT severity, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM wide WHERE severity IS NOT NULL GROUP BY severity""")


def severity_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each severity code's percentage of wide rows that have a severity."""
    wide = wide_table(Tables(spark, tables_dir))
    counts = wide.where(F.col(R.LABEL).isNotNull()).groupBy(R.LABEL) \
        .agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct code: the grand total is a window over a tiny result.
    return counts.select(R.LABEL, "n", (100.0 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("pct"))


def frequent_values(df: DataFrame, col: str, more_than: float) -> DataFrame:
    """Non-null values of ``col`` seen strictly more than ``more_than`` times."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > F.lit(more_than)).orderBy(F.col("n").desc(), col)


def frequent_road_types(spark: SparkSession, tables_dir: str, more_than: int = 1000) -> DataFrame:
    """Road types seen more than ``more_than`` times."""
    return frequent_values(wide_table(Tables(spark, tables_dir)), "road_type", more_than)


FREQUENT_ROAD_TYPES_SQL = with_wide("""
SELECT road_type, count(*) AS n FROM wide WHERE road_type IS NOT NULL
GROUP BY road_type HAVING count(*) > 1000 ORDER BY n DESC, road_type""")


COVERAGE_CUTS = [("lga_name", 10), ("dca_code", 10), ("road_type", 10), ("dca_code", 25)]

TOP_N_COVERAGE_SQL = with_wide(" UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST({n} AS INT) AS n,
       100.0 * (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM wide WHERE {c} IS NOT NULL
                GROUP BY {c} ORDER BY k DESC, {c} LIMIT {n})) / (SELECT count(*) FROM wide) AS coverage_pct"""
    for c, n in COVERAGE_CUTS))


def top_n_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all wide rows (nulls included) held by each column's top values."""
    wide = wide_table(Tables(spark, tables_dir))
    cols = sorted({c for c, _ in COVERAGE_CUTS})
    counts = P.value_counts(wide, cols, keep_nulls=True)
    # Nulls sort after every value, so they never take a top place; they
    # still count in the row total.
    w = Window.partitionBy(P.NAME).orderBy(F.col(P.VALUE).isNull(), F.col("n").desc(),
                                           F.col(P.VALUE))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    cuts = spark.createDataFrame(COVERAGE_CUTS, f"{P.NAME} string, cut int")
    held = F.when(F.col(P.VALUE).isNotNull() & (F.col("rank") <= F.col("cut")), F.col("n"))
    return (ranked.join(F.broadcast(cuts), P.NAME)
            .groupBy(P.NAME, "cut")
            .agg((100.0 * F.coalesce(F.sum(held), F.lit(0)) / F.sum("n")).alias("coverage_pct"))
            .select(P.NAME, F.col("cut").alias("n"), "coverage_pct"))


MISSING_BY_SEVERITY_SQL = with_wide("""
SELECT 'road_type' AS column_name, severity, count(*) AS n FROM wide
WHERE road_type IS NULL AND severity IS NOT NULL GROUP BY severity
UNION ALL
SELECT 'deg_urban_name', severity, count(*) FROM wide
WHERE deg_urban_name IS NULL AND severity IS NOT NULL GROUP BY severity""")


def missing_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity counts among wide rows whose road type or urban class is missing."""
    wide = wide_table(Tables(spark, tables_dir)).select("road_type", "deg_urban_name", R.LABEL)
    long = wide.select(
        F.explode(F.array(
            F.when(F.col("road_type").isNull(), F.lit("road_type")),
            F.when(F.col("deg_urban_name").isNull(), F.lit("deg_urban_name")))).alias(P.NAME),
        R.LABEL)
    return (long.where(F.col(P.NAME).isNotNull() & F.col(R.LABEL).isNotNull())
            .groupBy(P.NAME, R.LABEL).agg(F.count(F.lit(1)).alias("n")))


PROFILE_COLUMNS = ["lga_name", "dca_code", "road_type"]

CATEGORICAL_PROFILE_SQL = with_wide(f"""
WITH counts AS (
  SELECT column_name, value, count(*) AS n
  FROM ({_unpivot_sql('wide', PROFILE_COLUMNS)}) WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INT) AS rank,
         count(*) OVER (PARTITION BY column_name) AS n_distinct
  FROM counts)
SELECT column_name, rank, value, n, n_distinct FROM ranked WHERE rank <= 10""")


def categorical_profile(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Cardinality and the top ten values of the high-cardinality categories."""
    wide = wide_table(Tables(spark, tables_dir))
    counts = P.value_counts(wide, PROFILE_COLUMNS)
    w = Window.partitionBy(P.NAME)
    ranked = P.rank_within(counts.withColumn("n_distinct", F.count(F.lit(1)).over(w)), top)
    return ranked.select(P.NAME, "rank", P.VALUE, "n", "n_distinct")


SCHEMA_PROFILE_SQL = with_wide(" UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INT) AS position, '{c}' AS column_name, "
    f"'{t}' AS data_type, count({c}) AS n_non_null FROM wide"
    for i, (c, t) in enumerate(zip(WIDE_COLUMNS, ["string"] * 4 + ["int"] + ["string"] * 11
                                   + ["bigint", "string", "bigint"]))))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, Spark type name and non-null count of every wide column."""
    wide = wide_table(Tables(spark, tables_dir))
    types = spark.createDataFrame(
        [(i + 1, c, t) for i, (c, t) in enumerate(wide.dtypes)],
        "position int, column_name string, data_type string")
    counts = P.non_null_counts(wide)
    return types.join(F.broadcast(counts), P.NAME).select(
        "position", P.NAME, "data_type", "n_non_null").orderBy("position")


MEDIAN_COLUMNS = ["speed_zone", "max_vehicle_damage", "no_of_vehicles", "total_vehicles",
                  "total_persons"]

_NUM_SQL = ("CASE WHEN isnan(TRY_CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL "
            "ELSE TRY_CAST(CAST({c} AS VARCHAR) AS DOUBLE) END")
_SPEED_NUM_SQL = ("CASE WHEN TRY_CAST(speed_zone AS DOUBLE) IN (777, 888, 999) THEN NULL ELSE "
                  + _NUM_SQL.format(c="speed_zone") + " END")

COLUMN_MEDIANS_SQL = with_wide(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(median({_SPEED_NUM_SQL if c == 'speed_zone' else _NUM_SQL.format(c=c)}) AS DOUBLE) AS median FROM wide"
    for c in MEDIAN_COLUMNS))


def numeric_readings(wide: DataFrame) -> DataFrame:
    """The median columns read as numbers, speed sentinels made missing."""
    return wide.select(known_speed().alias("speed_zone"),
                       *[c for c in MEDIAN_COLUMNS if c != "speed_zone"])


def column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians of the numeric wide columns, ignoring missing values."""
    wide = wide_table(Tables(spark, tables_dir))
    return P.medians(numeric_readings(wide), MEDIAN_COLUMNS)


MODE_COLUMNS = ["police_attended", "node_type", "deg_urban_name", "road_type", "dca_code"]

COLUMN_MODES_SQL = with_wide(" UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT {c} FROM wide WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode,
       coalesce((SELECT count(*) FROM wide WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), 0) AS n"""
    for c in MODE_COLUMNS))


def column_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent non-null value of selected wide columns, ties to the smallest."""
    return P.modes(wide_table(Tables(spark, tables_dir)), MODE_COLUMNS)


PREVIEW_ROWS_SQL = with_wide("SELECT * FROM wide ORDER BY accident_no LIMIT 5")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` wide rows by accident number; only those accidents are assembled."""
    tables = Tables(spark, tables_dir)
    first = tables.accidents.select(KEY).distinct().orderBy(KEY).limit(n)
    last = first.agg(F.max(KEY)).first()[0]
    wanted = F.col(KEY).isNull() | (F.col(KEY) <= F.lit(last))
    return wide_table(tables).where(wanted).orderBy(KEY).limit(n)


# ---- who and what is involved ------------------------------------------------

FATAL_SHARE_BY_VEHICLE_TYPE_SQL = with_current("""
SELECT vehicle_types, count(*) AS n_accidents, count(*) FILTER (WHERE severity = '1') AS n_fatal,
       100.0 * count(*) FILTER (WHERE severity = '1') / count(*) AS fatal_pct
FROM (SELECT a.accident_no, any_value(a.severity) AS severity,
             coalesce(list(DISTINCT v.vehicle_type ORDER BY v.vehicle_type)
                        FILTER (WHERE v.vehicle_type IS NOT NULL), []) AS vehicle_types
      FROM current_accidents a LEFT JOIN vehicle_info v ON a.accident_no = v.accident_no
      WHERE a.severity IS NOT NULL GROUP BY a.accident_no)
GROUP BY vehicle_types""")


def fatal_share_by_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal share of accidents by the set of vehicle types involved, to find the most dangerous mixes.

    Repeated vehicle rows change nothing, and an accident without a known type has an empty set. An
    accident's types are made distinct before they are collected, so none gathers a long list.
    """
    t = Tables(spark, tables_dir)
    types = (t.vehicle_info.where("vehicle_type IS NOT NULL").select(KEY, "vehicle_type").distinct()
             .groupBy(KEY).agg(F.array_sort(F.collect_list("vehicle_type")).alias("vehicle_types")))
    known = current_accidents(t).where(F.col(R.LABEL).isNotNull()).select(KEY, R.LABEL)
    mixes = known.join(types, KEY, "left").groupBy(
        F.coalesce("vehicle_types", F.array().cast("array<string>")).alias("vehicle_types")).agg(
        F.count("*").alias("n_accidents"), F.count_if(F.col(R.LABEL) == R.FATAL_CODE).alias("n_fatal"))
    return mixes.withColumn("fatal_pct", 100.0 * F.col("n_fatal") / F.col("n_accidents"))


PERSONS_BY_AGE_GROUP_AND_OUTCOME_SQL = with_current("""
SELECT age_group, sex, count(*) FILTER (WHERE severity = '1') AS n_in_fatal,
       count(*) FILTER (WHERE severity <> '1') AS n_in_non_fatal
FROM (SELECT DISTINCT accident_no, person_id, age_group, sex FROM person_info WHERE person_id IS NOT NULL)
JOIN current_accidents USING (accident_no) WHERE severity IS NOT NULL GROUP BY age_group, sex""")


def persons_by_age_group_and_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons per age group and sex in fatal and in other accidents; nulls are values of their own.

    Persons are counted per accident and group first, so an accident with very many of them joins as few
    rows.
    """
    t = Tables(spark, tables_dir)
    groups = ["age_group", "sex"]
    persons = (t.person_info.where("person_id IS NOT NULL").select(KEY, "person_id", *groups).distinct()
               .groupBy(KEY, *groups).agg(F.count("*").alias("n")))
    known = current_accidents(t).where(F.col(R.LABEL).isNotNull()).select(KEY, R.LABEL)
    fatal = F.col(R.LABEL) == R.FATAL_CODE
    return persons.join(known, KEY).groupBy(*groups).agg(
        F.sum(F.when(fatal, F.col("n")).otherwise(0)).alias("n_in_fatal"),
        F.sum(F.when(fatal, 0).otherwise(F.col("n"))).alias("n_in_non_fatal"))


SPELLED_COLUMNS = ["lga_name", "road_type", "dca_code"]

_BARE = r"regexp_replace(value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')"

MERGED_CATEGORY_SPELLINGS_SQL = with_wide(f"""
WITH counted AS (SELECT column_name, value, count(*) AS n, {_BARE} AS bare
                 FROM ({_unpivot_sql('wide', SPELLED_COLUMNS)}) WHERE value IS NOT NULL GROUP BY 1, 2),
spelled AS (SELECT column_name, lower(bare) AS same, bare, sum(n) AS n FROM counted GROUP BY 1, 2, 3),
chosen AS (SELECT column_name, same, bare AS standard FROM spelled
           QUALIFY row_number() OVER (PARTITION BY column_name, same ORDER BY n DESC, bare) = 1)
SELECT c.column_name, c.value, c.n, s.standard
FROM counted c JOIN chosen s ON c.column_name = s.column_name AND lower(c.bare) = s.same""")


def merge_category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of the areas, road types and crash codes, with the one to use instead."""
    return P.standard_spellings(P.value_counts(wide_table(Tables(spark, tables_dir)), SPELLED_COLUMNS))
