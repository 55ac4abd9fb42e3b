"""Evaluation jobs on a stand-in score, so the metrics can be checked without a model.

The stand-in score is a fixed rule over current accident versions with a
severity: a base of 0.0625, plus 0.5 in a 100 or 110 speed zone, 0.25 before
6 am, and 0.125 in dark light conditions (codes 3, 4 and 5). It has few
distinct values and many ties, which exercises the inclusive threshold and the
half credit for ties in ROC AUC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.parse import hour_of
from rarecast.operators import evaluate as E
from rarecast.plans import recipe as R
from rarecast.plans.ingest import current_accidents, with_current
from rarecast.sources.tables import Tables

THRESHOLD = 0.5

_HOUR_SQL = (r"CASE WHEN regexp_full_match(accident_time, "
             r"'([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') "
             r"THEN CAST(split_part(accident_time, ':', 1) AS INT) END")

STAND_IN_SCORES_CTE = f""",
scored AS (
  SELECT accident_no, CASE WHEN severity = '1' THEN 1 ELSE 0 END AS label,
    0.0625 + CASE WHEN speed_zone IN ('100', '110') THEN 0.5 ELSE 0 END
           + CASE WHEN {_HOUR_SQL} < 6 THEN 0.25 ELSE 0 END
           + CASE WHEN light_condition IN ('3', '4', '5') THEN 0.125 ELSE 0 END AS score
  FROM current_accidents WHERE severity IS NOT NULL),
cells AS (
  SELECT count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
  FROM scored)"""


def _with_scores(select: str) -> str:
    body = select.lstrip()
    if body.upper().startswith("WITH "):
        return with_current("WITH " + STAND_IN_SCORES_CTE.lstrip(",\n") + ",\n" + body[5:])
    return with_current("WITH " + STAND_IN_SCORES_CTE.lstrip(",\n") + "\n" + select)


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) * 1.0 / ({b}) END"


# The pairwise definition of ROC AUC, over per-score counts of each class.
ROC_AUC_SQL_PART = """
(SELECT CASE WHEN (SELECT count(*) FROM scored WHERE label = 1) * (SELECT count(*) FROM scored WHERE label = 0) = 0
             THEN 0.0 ELSE
        sum(p.c * q.c * CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END)
        / ((SELECT count(*) FROM scored WHERE label = 1) * (SELECT count(*) FROM scored WHERE label = 0)) END
 FROM (SELECT score, count(*) AS c FROM scored WHERE label = 1 GROUP BY 1) p,
      (SELECT score, count(*) AS c FROM scored WHERE label = 0 GROUP BY 1) q)"""

EVALUATE_FIXED_SCORE_SQL = _with_scores(f"""
SELECT tp, fn, fp, tn, {_div('tp', 'tp + fn')} AS recall, {_div('tp', 'tp + fp')} AS precision,
       {_div('2 * tp', '2 * tp + fp + fn')} AS f1, {_div('tp + tn', 'tp + fn + fp + tn')} AS accuracy,
       {ROC_AUC_SQL_PART} AS roc_auc
FROM cells""")

CONFUSION_MATRIX_SQL = _with_scores("""
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM cells
UNION ALL SELECT 0, 1, fp FROM cells
UNION ALL SELECT 1, 0, fn FROM cells
UNION ALL SELECT 1, 1, tp FROM cells""")

CLASSIFICATION_REPORT_SQL = _with_scores(f"""
, r AS (
  SELECT tp, fn, fp, tn, tp + fn AS s1, tn + fp AS s0, tp + fn + fp + tn AS n,
    {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1, {_div('2 * tp', '2 * tp + fp + fn')} AS f1,
    {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, {_div('2 * tn', '2 * tn + fn + fp')} AS f0,
    {_div('tp + tn', 'tp + fn + fp + tn')} AS acc
  FROM cells)
SELECT 'Non-Fatal' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM r
UNION ALL SELECT 'Fatal', p1, r1, f1, s1 FROM r
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM r
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM r
UNION ALL SELECT 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
          {_div('f0 * s0 + f1 * s1', 'n')}, n FROM r""".replace("\n, r AS", "WITH r AS", 1))

THRESHOLD_SWEEP_SQL = _with_scores(f"""
, t AS (SELECT DISTINCT score AS threshold FROM scored),
c AS (
  SELECT t.threshold,
    (SELECT count(*) FROM scored s WHERE s.score >= t.threshold) AS pp,
    (SELECT count(*) FROM scored s WHERE s.score >= t.threshold AND s.label = 1) AS tp,
    (SELECT count(*) FROM scored s WHERE s.label = 1) AS p
  FROM t)
SELECT threshold, pp AS predicted_pos, {_div('tp', 'p')} AS recall, {_div('tp', 'pp')} AS precision,
       {_div('2 * tp', 'pp + p')} AS f1
FROM c ORDER BY threshold DESC""".replace("\n, t AS", "WITH t AS", 1))


def stand_in_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(accident_no, label, score)`` for current accidents with a severity."""
    acc = current_accidents(Tables(spark, tables_dir)).where(F.col(R.LABEL).isNotNull())
    hour = hour_of("accident_time")
    score = (F.lit(0.0625)
             + F.when(F.col("speed_zone").isin("100", "110"), 0.5).otherwise(0.0)
             + F.when(hour < 6, 0.25).otherwise(0.0)
             + F.when(F.col("light_condition").isin("3", "4", "5"), 0.125).otherwise(0.0))
    return acc.select(R.KEY, (F.col(R.LABEL) == R.FATAL_CODE).cast("int").alias("label"),
                      score.cast("double").alias("score"))


def evaluate_fixed_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal-class metrics of the stand-in score at threshold 0.5."""
    return E.evaluate(stand_in_scores(spark, tables_dir), "label", "score", THRESHOLD)


def _predicted(spark, tables_dir):
    s = stand_in_scores(spark, tables_dir)
    return s.withColumn("prediction", E.predict(F.col("score"), THRESHOLD))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted class counts of the stand-in score, four cells."""
    return E.confusion_matrix(_predicted(spark, tables_dir), "label", "prediction")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report of the stand-in score with accuracy and averages."""
    return E.classification_report(_predicted(spark, tables_dir), "label", "prediction",
                                   R.CLASS_NAMES)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall, precision and F1 of the stand-in score at every distinct threshold."""
    return E.threshold_sweep(stand_in_scores(spark, tables_dir), "label", "score")
