"""Ingestion jobs: current accident versions, per-accident rollups and the wide table.

Each job takes the session and the folder holding the crash tables as Parquet.
The SQL constants state, in plain DuckDB SQL over the same tables, what each job
returns; the tests compare the jobs with them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.operators.assemble import (
    WIDE_COLUMNS, assemble_wide, attach_location, child_summary, decode, latest_versions,
)
from rarecast.session import fresh_folder, stored
from rarecast.sources.tables import Tables, read_table, table_path

log = logging.getLogger(__name__)

KEY = "accident_no"
VERSION = "load_ts"

# SQL fragments shared by the statements below.
NEWEST_FIRST = """load_ts DESC,
        accident_type ASC NULLS LAST, day_of_week ASC NULLS LAST, dca_code ASC NULLS LAST,
        no_of_vehicles ASC NULLS LAST, police_attended ASC NULLS LAST,
        road_geometry ASC NULLS LAST, light_condition ASC NULLS LAST,
        speed_zone ASC NULLS LAST, severity ASC NULLS LAST,
        accident_date ASC NULLS LAST, accident_time ASC NULLS LAST"""

CURRENT_ACCIDENTS_CTE = f"""
current_accidents AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY accident_no
      ORDER BY {NEWEST_FIRST}) AS _rn
    FROM accidents)
  WHERE _rn = 1)"""

WIDE_CTES = CURRENT_ACCIDENTS_CTE + """,
first_links AS (
  SELECT accident_no, node_id, road_type FROM (
    SELECT accident_no, node_id, road_type, row_number() OVER (
      PARTITION BY accident_no ORDER BY node_id ASC, road_type ASC NULLS LAST) AS _rn
    FROM accident_node)
  WHERE _rn = 1),
vehicle_rollup AS (
  SELECT accident_no, count(DISTINCT vehicle_id) AS total_vehicles,
         max(level_of_damage) AS max_vehicle_damage
  FROM vehicle_info GROUP BY accident_no),
person_rollup AS (
  SELECT accident_no, count(DISTINCT person_id) AS total_persons
  FROM person_info GROUP BY accident_no),
wide AS (
  SELECT a.accident_no, a.accident_type, a.day_of_week, a.dca_code, a.no_of_vehicles,
         a.police_attended, a.road_geometry, a.light_condition, a.speed_zone, a.severity,
         a.accident_date, a.accident_time, n.node_type, n.deg_urban_name, n.lga_name,
         l.road_type, CAST(coalesce(v.total_vehicles, 0) AS BIGINT) AS total_vehicles,
         v.max_vehicle_damage, CAST(coalesce(p.total_persons, 0) AS BIGINT) AS total_persons
  FROM current_accidents a
  LEFT JOIN first_links l ON a.accident_no = l.accident_no
  LEFT JOIN road_node n ON l.node_id = n.node_id
  LEFT JOIN vehicle_rollup v ON a.accident_no = v.accident_no
  LEFT JOIN person_rollup p ON a.accident_no = p.accident_no)"""


def _with(ctes: str, select: str) -> str:
    body = select.lstrip()
    if body.upper().startswith("WITH "):
        return "WITH " + ctes + ",\n" + body[5:]
    return "WITH " + ctes + "\n" + select


def with_current(select: str) -> str:
    return _with(CURRENT_ACCIDENTS_CTE, select)


def with_wide(select: str) -> str:
    return _with(WIDE_CTES, select)


CURRENT_ACCIDENT_VERSIONS_SQL = with_current("SELECT * FROM current_accidents")

WIDE_TABLE_SQL = with_wide("SELECT * FROM wide")

VEHICLES_PER_ACCIDENT_SQL = """
SELECT accident_no, count(DISTINCT vehicle_id) AS n_vehicles, max(level_of_damage) AS max_damage
FROM vehicle_info GROUP BY accident_no"""

PERSONS_PER_ACCIDENT_SQL = """
SELECT accident_no, count(DISTINCT person_id) AS n_persons
FROM person_info GROUP BY accident_no"""

ACCIDENT_LOCATION_SQL = """
WITH keys AS (SELECT DISTINCT accident_no FROM accidents),
ranked AS (
  SELECT accident_no, node_id, road_type, row_number() OVER (
    PARTITION BY accident_no ORDER BY node_id ASC, road_type ASC NULLS LAST) AS _rn
  FROM accident_node),
counts AS (SELECT accident_no, count(DISTINCT node_id) AS n_links FROM accident_node GROUP BY 1)
SELECT k.accident_no, r.node_id, r.road_type, n.node_type, n.deg_urban_name, n.lga_name,
       CAST(coalesce(c.n_links, 0) AS BIGINT) AS n_links
FROM keys k
LEFT JOIN ranked r ON k.accident_no = r.accident_no AND r._rn = 1
LEFT JOIN road_node n ON r.node_id = n.node_id
LEFT JOIN counts c ON k.accident_no = c.accident_no"""

DECODED_ACCIDENT_CODES_SQL = with_current("""
SELECT a.accident_no, a.accident_type, t.accident_type_desc, a.road_geometry, g.road_geometry_desc
FROM current_accidents a
LEFT JOIN accident_type_desc t ON a.accident_type = t.accident_type
LEFT JOIN road_geometry g ON a.road_geometry = g.road_geometry""")


def current_accidents(tables: Tables) -> DataFrame:
    return latest_versions(tables.accidents, KEY, VERSION)


def wide_table(tables: Tables) -> DataFrame:
    """The 19-column wide table over current accident versions (lazy)."""
    return assemble_wide(current_accidents(tables), tables.accident_node, tables.road_node,
                         tables.spread("vehicle_info", KEY, "vehicle_id"),
                         tables.spread("person_info", KEY, "person_id"), KEY).select(*WIDE_COLUMNS)


def stored_wide_table(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The wide table, or some of its columns, written once and read back.

    Jobs that pass over the wide table several times (statistics, then the
    output) read the stored columns instead of repeating the assembly.
    """
    return stored(wide_table(Tables(spark, tables_dir)).select(*(columns or WIDE_COLUMNS)), "wide")


def write_wide_table(wide: DataFrame, path: str) -> tuple[int, int]:
    """Write the wide table as Parquet, replacing earlier output; return its shape."""
    wide.write.mode("overwrite").parquet(path)
    stored = wide.sparkSession.read.parquet(path)
    shape = (stored.count(), len(stored.columns))
    log.info("wide table: %d rows, %d columns -> %s", shape[0], shape[1], path)
    return shape


# ---- named jobs -------------------------------------------------------------

def dedupe_accident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each accident: greatest load_ts, ties by column order."""
    return current_accidents(Tables(spark, tables_dir))


def vehicles_per_accident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles and the highest damage code (as text) per accident."""
    t = Tables(spark, tables_dir)
    return child_summary(t.spread("vehicle_info", KEY, "vehicle_id"), KEY, "vehicle_id", "n_vehicles",
                         "level_of_damage", "max_damage")


def persons_per_accident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null persons per accident that has person rows."""
    t = Tables(spark, tables_dir)
    return child_summary(t.spread("person_info", KEY, "person_id"), KEY, "person_id", "n_persons")


def accident_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One location per accident through its link with the smallest node id."""
    t = Tables(spark, tables_dir)
    keys = t.accidents.select(KEY).distinct()
    out = attach_location(keys, t.accident_node, t.road_node, KEY, "node_id", "road_type",
                          ["node_type", "deg_urban_name", "lga_name"])
    return out.select(KEY, "node_id", "road_type", "node_type", "deg_urban_name", "lga_name",
                      F.col("n_links").cast("bigint").alias("n_links"))


def decode_accident_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident type and road geometry descriptions for each current accident."""
    t = Tables(spark, tables_dir)
    acc = current_accidents(t).select(KEY, "accident_type", "road_geometry")
    acc = decode(acc, t.accident_type_desc, "accident_type")
    acc = decode(acc, t.road_geometry, "road_geometry")
    return acc.select(KEY, "accident_type", "accident_type_desc", "road_geometry",
                      "road_geometry_desc")


def build_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main ingestion job: write the wide table and return it as stored.

    The table goes to a new ``wide_table`` folder under the shared root.
    """
    path = fresh_folder(spark, "wide_table")
    write_wide_table(wide_table(Tables(spark, tables_dir)), path)
    return spark.read.parquet(path)


CRASH_TABLES = ["accidents", "accident_node", "road_node", "vehicle_info", "person_info"]


def import_exports(spark: SparkSession, exports_dir: str, store_dir: str) -> DataFrame:
    """Load the crash tables from delimited exports and assemble the wide table from them.

    ``exports_dir`` holds a folder or file ``<table>.csv`` for each of ``CRASH_TABLES``. The tables are
    stored in ``store_dir`` as Parquet with their declared types, where every other job can read them,
    and the wide table beside them. Earlier output is replaced. Rows without an accident number are left
    out.
    """
    for name in CRASH_TABLES:
        rows = read_table(spark, exports_dir, name, "csv")
        if KEY in rows.columns:
            rows = rows.where(F.col(KEY).isNotNull())
        rows.write.mode("overwrite").parquet(table_path(store_dir, name))
    path = table_path(store_dir, "wide_table")
    write_wide_table(wide_table(Tables(spark, store_dir, "parquet")), path)
    return spark.read.parquet(path)
