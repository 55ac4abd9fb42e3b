"""Logistic regressions of several feature subsets, fitted in the same passes."""

import numpy as np
from pyspark.sql import functions as F

from rarecast.operators import newton
from rarecast.operators import train as M

SETTINGS = {"model": "logistic_regression", "class_weight": "balanced"}


def rows_of(spark, n=4000):
    """Made-up rows: three numbers of which two decide the label."""
    x = [F.rand(i) * 2 - 1 for i in (1, 2, 3)]
    rows = spark.range(0, n, 1, 4).select("id", F.array(*x).alias("features"))
    chance = 1 / (1 + F.exp(2 - 3 * F.col("features")[0] + F.col("features")[1]))
    return rows.withColumn("label", (F.rand(4) < chance).cast("int")).localCheckpoint()


def gradient(rows, model, keep, weights):
    got = rows.select("label", "features").toPandas()
    x, y = np.stack(got.features)[:, keep], got.label.to_numpy()
    b = model.coefficients.toArray()
    error = got.label.map(weights).to_numpy() * (1 / (1 + np.exp(-model.intercept - x @ b)) - y)
    return np.append(error.sum(), error @ x + b)


def test_subsets_share_few_passes_and_reach_their_minimum(spark, monkeypatch):
    rows, passes, sums_at = rows_of(spark), [], newton.sums_at
    monkeypatch.setattr(newton, "sums_at", lambda points: passes.append(len(points)) or sums_at(points))
    keeps = [None, [0, 2], [1]]
    fits = M.fit_subsets(rows, SETTINGS, "label", keeps, 3)
    assert passes[0] == 3 and len(passes) < 10
    for keep, (model, _, weights) in zip(keeps, fits):
        assert np.abs(gradient(rows, model, keep or [0, 1, 2], weights)).max() < 1e-5


def test_start_from_some_rows_has_the_same_minimum(spark, monkeypatch):
    rows = rows_of(spark)
    monkeypatch.setattr(newton, "FIRST_ROWS", 200)
    model, _, weights = M.fit(rows, SETTINGS, "label", None, 3)
    assert np.abs(gradient(rows, model, [0, 1, 2], weights)).max() < 1e-5


def test_unfinished_search_is_left_to_spark(spark, monkeypatch):
    rows = rows_of(spark)
    monkeypatch.setattr(newton, "MOST_PASSES", 1)
    model, _, weights = M.fit(rows, SETTINGS, "label", None, 3)
    assert np.abs(gradient(rows, model, [0, 1, 2], weights)).max() < 1
