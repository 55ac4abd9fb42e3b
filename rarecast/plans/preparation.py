"""Preparation jobs: clean and label the wide table, split it, fit the feature encoder.

Cleaning statistics use every row that survives the weekday filter; the
encoder is fitted on training rows only. Each stage writes its output under
the shared folder, and a rerun replaces it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.functions.parse import strict_int
from rarecast.operators.cleaning import (
    Cleaner, CleanerModel, binary_label, bucket_rare, exclude_value, known_speed, replace_code,
)
from rarecast.operators.columns import column_roles
from rarecast.operators.encode import FeatureEncoder, FeatureEncoderModel
from rarecast.operators.profile import modes, top_values as ranked_top_values
from rarecast.operators.split import split_with_sizes, stratified_split as split_rows
from rarecast.plans import recipe as R
from rarecast.plans.ingest import current_accidents, stored_wide_table, with_current, with_wide
from rarecast.session import fresh_folder, stored
from rarecast.sources.tables import Tables

log = logging.getLogger(__name__)
KEY = R.KEY

# ---- SQL statements of what each job returns --------------------------------

_NUM = ("CASE WHEN isnan(TRY_CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL "
        "ELSE TRY_CAST(CAST({c} AS VARCHAR) AS DOUBLE) END")
_DATE_OK = ("regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')")

READINGS_CTES = f"""
kept AS (SELECT * FROM wide WHERE day_of_week IS DISTINCT FROM '0'),
readings AS (
  SELECT accident_no,
    {_NUM.format(c='accident_type')} AS accident_type,
    {_NUM.format(c='day_of_week')} AS day_of_week,
    {_NUM.format(c='no_of_vehicles')} AS no_of_vehicles,
    {_NUM.format(c='police_attended')} AS police_attended,
    {_NUM.format(c='road_geometry')} AS road_geometry,
    {_NUM.format(c='light_condition')} AS light_condition,
    CASE WHEN {_NUM.format(c='speed_zone')} NOT IN (777, 888, 999) THEN {_NUM.format(c='speed_zone')} END AS speed_zone,
    {_NUM.format(c='total_vehicles')} AS total_vehicles,
    {_NUM.format(c='max_vehicle_damage')} AS max_vehicle_damage,
    {_NUM.format(c='total_persons')} AS total_persons,
    CAST(CASE WHEN {_DATE_OK} THEN year(try_strptime(accident_date, '%Y-%m-%d')) END AS DOUBLE) AS year,
    CAST(CASE WHEN {_DATE_OK} THEN month(try_strptime(accident_date, '%Y-%m-%d')) END AS DOUBLE) AS month,
    CAST(split_part(accident_time, ':', 1) AS DOUBLE) AS hour,
    dca_code,
    coalesce(node_type, 'UNKNOWN') AS node_type,
    coalesce(deg_urban_name, 'UNKNOWN') AS deg_urban_name,
    coalesce(road_type, 'UNKNOWN') AS road_type,
    CASE WHEN CAST(severity AS INT) = 1 THEN 1 ELSE 0 END AS severity
  FROM kept)"""


def _cleaning_ctes(fitted: str) -> str:
    """Cleaned rows, with the cleaning statistics of the rows in ``fitted``."""
    return f"""
clean_stats AS (SELECT median(speed_zone) AS speed_m, median(max_vehicle_damage) AS damage_m FROM {fitted}),
police_mode AS (SELECT police_attended AS v FROM {fitted} WHERE police_attended IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
top_road AS (SELECT road_type AS v FROM {fitted} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
top_dca AS (SELECT dca_code AS v FROM {fitted} WHERE dca_code IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 25),
cleaned AS (
  SELECT accident_no, accident_type, day_of_week, no_of_vehicles,
    CASE WHEN police_attended = 9 THEN (SELECT v FROM police_mode) ELSE police_attended END AS police_attended,
    road_geometry, light_condition,
    coalesce(speed_zone, (SELECT speed_m FROM clean_stats)) AS speed_zone,
    total_vehicles,
    coalesce(max_vehicle_damage, (SELECT damage_m FROM clean_stats)) AS max_vehicle_damage,
    total_persons, year, month, hour,
    CASE WHEN dca_code IN (SELECT v FROM top_dca) THEN dca_code ELSE 'OTHER' END AS dca_code,
    node_type, deg_urban_name,
    CASE WHEN road_type IN (SELECT v FROM top_road) THEN road_type ELSE 'OTHER' END AS road_type,
    CAST(severity AS INT) AS severity
  FROM readings)"""


CLEANED_CTES = READINGS_CTES + "," + _cleaning_ctes("readings")

CLEANED_WIDE_TABLE_SQL = with_wide("WITH " + CLEANED_CTES + "\nSELECT * FROM cleaned")

CLEAN_SPEED_ZONE_SQL = with_wide("WITH " + CLEANED_CTES + "\nSELECT accident_no, speed_zone FROM cleaned")

REPLACE_POLICE_CODE_SQL = with_wide("""
WITH kept AS (SELECT * FROM wide WHERE day_of_week IS DISTINCT FROM '0'),
m AS (SELECT police_attended AS v FROM kept WHERE police_attended IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT accident_no, CASE WHEN police_attended = '9' THEN (SELECT v FROM m) ELSE police_attended END
  AS police_attended
FROM kept""")

BUCKET_RARE_CATEGORIES_SQL = with_wide("""
WITH kept AS (SELECT accident_no, coalesce(road_type, 'UNKNOWN') AS road_type, dca_code
              FROM wide WHERE day_of_week IS DISTINCT FROM '0'),
top_road AS (SELECT road_type AS v FROM kept GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
top_dca AS (SELECT dca_code AS v FROM kept WHERE dca_code IS NOT NULL GROUP BY 1
            ORDER BY count(*) DESC, 1 LIMIT 25)
SELECT accident_no,
  CASE WHEN road_type IN (SELECT v FROM top_road) THEN road_type ELSE 'OTHER' END AS road_type,
  CASE WHEN dca_code IN (SELECT v FROM top_dca) THEN dca_code ELSE 'OTHER' END AS dca_code
FROM kept""")

TOP_VALUES_SQL = with_wide("""
WITH prepared AS (
  SELECT coalesce(road_type, 'UNKNOWN') AS road_type, dca_code FROM wide
  WHERE day_of_week IS DISTINCT FROM '0'),
counts AS (
  SELECT 'road_type' AS column_name, road_type AS value, count(*) AS n FROM prepared GROUP BY 2
  UNION ALL
  SELECT 'dca_code', dca_code, count(*) FROM prepared WHERE dca_code IS NOT NULL GROUP BY 2),
ranked AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INT) AS rank,
         value, n FROM counts)
SELECT * FROM ranked
WHERE (column_name = 'road_type' AND rank <= 10) OR (column_name = 'dca_code' AND rank <= 25)""")

SEVERITY_LABEL_SQL = with_current("""
SELECT accident_no, CASE WHEN CAST(severity AS INT) = 1 THEN 1 ELSE 0 END AS label
FROM current_accidents""")

def _split_ctes(rows: str) -> str:
    return f"""
hashed AS (SELECT accident_no, severity, md5('42:' || accident_no) AS h FROM {rows}),
label_counts AS (SELECT severity, count(*) AS n FROM hashed GROUP BY 1),
total AS (SELECT sum(n) AS n_all, CAST(ceil(sum(n) * 0.2) AS BIGINT) AS t FROM label_counts),
shares AS (SELECT severity, (t * n) // n_all AS base, (t * n) % n_all AS rem FROM label_counts, total),
leftover AS (SELECT t - sum(base) AS r FROM shares, total GROUP BY t),
quotas AS (SELECT severity, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, severity)
                                        <= (SELECT r FROM leftover) THEN 1 ELSE 0 END AS quota
           FROM shares),
ranked AS (SELECT h.*, row_number() OVER (PARTITION BY severity ORDER BY h, accident_no) AS rk
           FROM hashed h),
split AS (SELECT r.accident_no, r.severity, CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
          FROM ranked r JOIN quotas q ON r.severity = q.severity)"""


SPLIT_CTES = _split_ctes("cleaned")

STRATIFIED_SPLIT_SQL = with_wide("WITH " + CLEANED_CTES + "," + SPLIT_CTES + "\nSELECT * FROM split")

CLASS_WEIGHTS_SQL = with_wide("WITH " + CLEANED_CTES + "," + SPLIT_CTES + """
SELECT severity, count(*) AS n,
       (SELECT count(*) FROM split WHERE split = 'train') * 1.0
         / ((SELECT count(DISTINCT severity) FROM split WHERE split = 'train') * count(*)) AS weight
FROM split WHERE split = 'train' GROUP BY severity""")


def _encoder_profile_sql(source: str) -> str:
    num = [f"""SELECT CAST({i + 1} AS INT) AS position, '{c}' AS feature, 'numeric' AS kind,
       (SELECT median({c}) FROM {source}) AS median,
       (SELECT avg(coalesce({c}, (SELECT median({c}) FROM {source}))) FROM {source}) AS mean,
       (SELECT CASE WHEN coalesce(stddev_pop(coalesce({c}, (SELECT median({c}) FROM {source}))), 0) = 0
               THEN 1.0 ELSE stddev_pop(coalesce({c}, (SELECT median({c}) FROM {source}))) END
        FROM {source}) AS scale,
       CAST(NULL AS VARCHAR) AS mode, CAST(NULL AS VARCHAR[]) AS categories"""
           for i, c in enumerate(R.NUMERIC_FEATURES)]
    base = len(R.NUMERIC_FEATURES)
    cat = [f"""SELECT CAST({base + i + 1} AS INT), '{c}', 'categorical', NULL, NULL, NULL,
       (SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
       (SELECT list(DISTINCT {c} ORDER BY {c}) FROM {source} WHERE {c} IS NOT NULL)"""
           for i, c in enumerate(R.CATEGORICAL_FEATURES)]
    return "\nUNION ALL ".join(num + cat)


FIT_PREPROCESSOR_SQL = with_wide("WITH " + CLEANED_CTES + "\n" + _encoder_profile_sql("cleaned"))


def _encoder_stats_sql(source: str) -> str:
    """One row of training statistics: median, mean, scale per number; mode, vocabulary per category."""
    parts = []
    for c in R.NUMERIC_FEATURES:
        med = f"(SELECT median({c}) FROM {source})"
        sd = f"(SELECT stddev_pop(coalesce({c}, {med})) FROM {source})"
        parts += [f"{med} AS med_{c}",
                  f"(SELECT avg(coalesce({c}, {med})) FROM {source}) AS mean_{c}",
                  f"CASE WHEN coalesce({sd}, 0) = 0 THEN 1.0 ELSE {sd} END AS scale_{c}"]
    for c in R.CATEGORICAL_FEATURES:
        parts += [f"(SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY 1 "
                  f"ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_{c}",
                  f"(SELECT list(DISTINCT {c} ORDER BY {c}) FROM {source} WHERE {c} IS NOT NULL) "
                  f"AS vocab_{c}"]
    return "SELECT " + ",\n  ".join(parts)


def _features_sql() -> str:
    """The encoded feature array of a row ``s`` joined to the statistics row ``e``."""
    num = [f"CAST((coalesce(s.{c}, e.med_{c}) - e.mean_{c}) / e.scale_{c} AS DOUBLE)"
           for c in R.NUMERIC_FEATURES]
    cats = [f"list_transform(e.vocab_{c}, lambda x: CASE WHEN x = coalesce(s.{c}, e.mode_{c}) "
            f"THEN 1.0 ELSE 0.0 END)" for c in R.CATEGORICAL_FEATURES]
    return "list_concat([" + ", ".join(num) + "], " + ", ".join(cats) + ")"


_ENCODED_ROWS_SQL = """,
labelled AS (SELECT c.*, s.split FROM cleaned c JOIN split s USING (accident_no)),
train_rows AS (SELECT * FROM labelled WHERE split = 'train'),
enc AS (""" + _encoder_stats_sql("train_rows") + """)
SELECT s.accident_no, s.split, s.severity, """ + _features_sql() + """ AS features
FROM labelled s, enc e"""

PREPARED_TRAINING_DATA_SQL = with_wide("WITH " + CLEANED_CTES + "," + SPLIT_CTES + _ENCODED_ROWS_SQL)

PREPARED_WITHOUT_LEAKAGE_SQL = with_wide("WITH " + READINGS_CTES + "," + _split_ctes("readings") + """,
train_readings AS (SELECT r.* FROM readings r JOIN split s USING (accident_no) WHERE s.split = 'train'),"""
                                         + _cleaning_ctes("train_readings") + _ENCODED_ROWS_SQL)


# ---- jobs -------------------------------------------------------------------

def fit_cleaner(wide: DataFrame) -> CleanerModel:
    return Cleaner().fit(wide)


def training_rows(wide: DataFrame) -> DataFrame:
    """The rows that ``prepare`` trains on. The split needs only keys and labels, so no statistics."""
    split = split_rows(CleanerModel().transform(wide).select(KEY, R.LABEL), R.LABEL, KEY, 0.2, 42)
    return wide.join(split.where("split = 'train'").select(KEY), KEY, "left_semi")


def clean(wide: DataFrame, cleaner: CleanerModel | None = None) -> DataFrame:
    """The cleaned, labelled table: 13 numeric features, 4 categories, severity 0/1."""
    cleaner = cleaner or fit_cleaner(wide)
    return cleaner.transform(wide)


def clean_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the wide table into the cleaned, labelled feature table."""
    return clean(stored_wide_table(spark, tables_dir))


def clean_speed_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown speed codes replaced by the exact median of known zones."""
    rows = exclude_value(current_accidents(Tables(spark, tables_dir)), "day_of_week", R.DAY_INVALID)
    speed = known_speed()
    readings = rows.select(KEY, speed.alias("speed_zone"))
    median = readings.agg(F.median("speed_zone")).first()[0]
    return readings.select(KEY, F.coalesce("speed_zone", F.lit(median).cast("double"))
                           .alias("speed_zone"))


def replace_police_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unknown police code replaced by the most frequent code (as text)."""
    rows = exclude_value(current_accidents(Tables(spark, tables_dir)), "day_of_week", R.DAY_INVALID)
    mode = modes(rows, ["police_attended"]).first()["mode"]
    col = F.col("police_attended")
    if mode is not None:
        col = replace_code(col, R.POLICE_UNKNOWN, mode)
    return rows.select(KEY, col.alias("police_attended"))


def _bucket_input(spark, tables_dir):
    wide = stored_wide_table(spark, tables_dir, [KEY, "day_of_week", "road_type", "dca_code"])
    wide = exclude_value(wide, "day_of_week", R.DAY_INVALID)
    return wide.select(KEY, F.coalesce("road_type", F.lit(R.UNKNOWN)).alias("road_type"),
                       "dca_code")


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent road types (10) and classification codes (25), as bucketing cuts."""
    prepared = _bucket_input(spark, tables_dir)
    ranked = ranked_top_values(prepared, ["road_type", "dca_code"], R.TOP_DCA_CODES)
    keep = (F.col("column_name") == "dca_code") | (F.col("rank") <= R.TOP_ROAD_TYPES)
    return ranked.where(keep).select("column_name", "rank", "value", "n")


def bucket_rare_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road types and classification codes outside the top values folded into OTHER."""
    prepared = _bucket_input(spark, tables_dir)
    rows = ranked_top_values(prepared, ["road_type", "dca_code"], R.TOP_DCA_CODES) \
        .select("column_name", "value", "rank").collect()
    road = [v for c, v, k in rows if c == "road_type" and k <= R.TOP_ROAD_TYPES]
    dca = [v for c, v, k in rows if c == "dca_code"]
    return prepared.select(KEY, bucket_rare("road_type", road).alias("road_type"),
                           bucket_rare("dca_code", dca).alias("dca_code"))


def severity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary fatal label of each current accident; a bad severity fails the query."""
    acc = current_accidents(Tables(spark, tables_dir))
    return acc.select(KEY, binary_label(strict_int("severity", "severity")).alias("label"))


def cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table written once under the shared folder and read back.

    Splitting and fitting read it several times; reading stored Parquet is
    cheaper than recomputing the assembly, and survives lost executors.
    """
    return stored(clean_wide_table(spark, tables_dir), "cleaned")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the cleaned rows that keeps the fatal share."""
    cleaned = cleaned_table(spark, tables_dir)
    return split_rows(cleaned, R.LABEL, KEY, 0.2, 42).select(KEY, R.LABEL, "split")


def fit_encoder(train: DataFrame) -> FeatureEncoderModel:
    numeric, categorical = column_roles(train, R.LABEL, exclude=[KEY, "split"])
    return FeatureEncoder(numericCols=numeric, categoricalCols=categorical).fit(train)


PROFILE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("mode", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])


def fit_preprocessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the encoder on all cleaned rows, save it, and list its statistics."""
    cleaned = cleaned_table(spark, tables_dir)
    model = fit_encoder(cleaned)
    model.write().overwrite().save(fresh_folder(spark, "fitted_encoder"))
    return spark.createDataFrame(model.profile_rows(), PROFILE_SCHEMA)


def class_weight_table(train: DataFrame, label: str = R.LABEL) -> DataFrame:
    """Balanced weights: rows / (labels present x rows of the label)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return counts.select(label, "n", (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n")))
                         .alias("weight"))


def prepare(spark: SparkSession, cleaned: DataFrame, out_dir: str, seed: int = 42,
            test_share=0.2):
    """Split, fit the encoder on the training rows, encode and write both parts.

    Writes ``train/``, ``test/`` and ``encoder/`` under ``out_dir``; returns the
    stored splits, the fitted encoder and the part sizes.
    """
    split, sizes = split_with_sizes(cleaned, R.LABEL, KEY, test_share, seed)
    train = split.where(F.col("split") == "train")
    encoder = fit_encoder(train)
    encoder.write().overwrite().save(f"{out_dir}/encoder")
    cols = [KEY, "split", R.LABEL, "features"]
    for part in ("train", "test"):
        rows = split.where(F.col("split") == part)
        encoder.transform(rows).select(*cols).write.mode("overwrite").parquet(f"{out_dir}/{part}")
    train = spark.read.parquet(f"{out_dir}/train")
    test = spark.read.parquet(f"{out_dir}/test")
    log.info("split sizes: train %d, test %d", sizes["train"], sizes["test"])
    return train, test, encoder, sizes


def prepare_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split 80/20 by class, encode with train-fitted statistics, write both splits."""
    cleaned = cleaned_table(spark, tables_dir)
    train, test, _, _ = prepare(spark, cleaned, fresh_folder(spark, "prepared"))
    return train.unionByName(test)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the training split."""
    cleaned = cleaned_table(spark, tables_dir)
    split = split_rows(cleaned, R.LABEL, KEY, 0.2, 42)
    return class_weight_table(split.where(F.col("split") == "train"))
