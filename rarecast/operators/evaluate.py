"""Evaluation of a score column against a 0/1 label: counts, ratios, ROC AUC, sweeps.

Confusion counts come from one aggregation with four conditional counts, so an
empty cell is 0. ROC AUC is exact: scores are first reduced to one row per
distinct value with its positive and negative counts, then the negatives
ranked below each score come from distributed running totals. A tie between a
positive and a negative counts half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.operators.ordered import running_totals
from rarecast.session import shared_root


def ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def predict(score: Column, threshold: float) -> Column:
    """1 when the score is at least the threshold (inclusive), else 0."""
    return (score >= F.lit(threshold)).cast("int")


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                   F.count_if((y == 1) & (p == 0)).alias("fn"),
                   F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 0) & (p == 0)).alias("tn"))


def rates(tp: Column, fn: Column, fp: Column, tn: Column) -> dict[str, Column]:
    return {
        "recall": ratio(tp, tp + fn),
        "precision": ratio(tp, tp + fp),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
        "accuracy": ratio(tp + tn, tp + fn + fp + tn),
    }


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct score: positives and negatives holding it."""
    y = F.col(label)
    return df.groupBy(score).agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def stored_score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per-score counts, computed once and checkpointed.

    Every later pass (ranges, totals, cells) reads this small table instead
    of recomputing the scored rows' lineage.
    """
    shared_root(df.sparkSession)
    return score_counts(df, label, score).checkpoint()


def auc_from_counts(counts: DataFrame, score: str) -> DataFrame:
    below = running_totals(counts, [F.col(score).asc()], {"neg_below": F.col("neg")}, inclusive=False)
    return below.agg(
        ratio(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))),
              F.sum("pos") * F.sum("neg")).alias("roc_auc"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row ``roc_auc``: the chance that a random positive outscores a random negative."""
    return auc_from_counts(stored_score_counts(df, label, score), score)


def evaluate(df: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """One row: tp, fn, fp, tn, recall, precision, f1, accuracy and roc_auc.

    The scored rows are reduced once to per-score counts; the confusion cells
    and the AUC both come from them.
    """
    counts = stored_score_counts(df, label, score)
    hit = F.col(score) >= F.lit(threshold)
    cells = counts.agg(
        F.coalesce(F.sum(F.when(hit, F.col("pos"))), F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce(F.sum(F.when(~hit, F.col("pos"))), F.lit(0)).cast("bigint").alias("fn"),
        F.coalesce(F.sum(F.when(hit, F.col("neg"))), F.lit(0)).cast("bigint").alias("fp"),
        F.coalesce(F.sum(F.when(~hit, F.col("neg"))), F.lit(0)).cast("bigint").alias("tn"))
    r = rates(*(F.col(c) for c in ("tp", "fn", "fp", "tn")))
    row = cells.select("tp", "fn", "fp", "tn", *[v.alias(k) for k, v in r.items()])
    auc = auc_from_counts(counts, score).first()["roc_auc"]
    return row.withColumn("roc_auc", F.lit(auc).cast("double"))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Four rows ``(actual, predicted, n)``, one per cell, empty cells included."""
    c = confusion_counts(df, label, prediction)
    def cell(actual, predicted, n):
        return F.struct(F.lit(actual).alias("actual"), F.lit(predicted).alias("predicted"),
                        F.col(n).alias("n"))

    return c.select(F.inline(F.array(cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"),
                                     cell(1, 1, "tp"))))


def classification_report(df: DataFrame, label: str, prediction: str,
                          names: dict[int, str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    c = confusion_counts(df, label, prediction)
    tp, fn, fp, tn = (F.col(x) for x in ("tp", "fn", "fp", "tn"))
    pos = rates(tp, fn, fp, tn)
    neg = rates(tn, fp, fn, tp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = pos["accuracy"]

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    macro = [(neg[k] + pos[k]) / 2 for k in ("precision", "recall", "f1")]
    weighted = [ratio(neg[k] * s0 + pos[k] * s1, n) for k in ("precision", "recall", "f1")]
    none = F.lit(None).cast("double")
    return c.select(F.inline(F.array(
        row(names[0], neg["precision"], neg["recall"], neg["f1"], s0),
        row(names[1], pos["precision"], pos["recall"], pos["f1"], s1),
        row("accuracy", none, none, acc, n),
        row("macro avg", *macro, n),
        row("weighted avg", *weighted, n))))


def threshold_sweep(df: DataFrame, label: str, score: str) -> DataFrame:
    """Recall, precision and F1 at every distinct score taken as an inclusive threshold."""
    counts = stored_score_counts(df, label, score)
    cum = running_totals(counts, [F.col(score).desc()],
                         {"tp": F.col("pos"), "pp": F.col("pos") + F.col("neg")})
    positives = counts.agg(F.sum("pos")).first()[0] or 0
    tp, pp, P = F.col("tp"), F.col("pp"), F.lit(positives)
    return cum.select(
        F.col(score).cast("double").alias("threshold"), pp.cast("bigint").alias("predicted_pos"),
        ratio(tp, P).alias("recall"), ratio(tp, pp).alias("precision"),
        ratio(2 * tp, pp + P).alias("f1")).orderBy(F.col("threshold").desc())
