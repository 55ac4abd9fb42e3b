"""Weighted L2 logistic regression by Newton's method, for any number of feature subsets at once.

Each pass over the rows adds up the gradient and the curvature of every model that is not finished, so a
fit takes a few passes, where gradients alone take a hundred or more. The rows are read once a pass
however many models there are. A model has one number for each pair of its features; tasks return only
these sums, and Spark adds them up before they reach its driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Wider models have too many pairs of features.
MOST_FEATURES = 500
MOST_PASSES = 15
# A task multiplies few rows at a time, so that they stay in the processor's cache.
ROWS_AT_ONCE = 1000
# About so many rows of each label give the point from which a search over a large table starts.
FIRST_ROWS = 50_000


def sums_at(points: dict[int, np.ndarray]):
    """Adds up gradient, curvature and loss of each model at its point: the intercept and all coefficients."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {m: np.zeros((len(b) + 1, len(b))) for m, b in points.items()}
        loss = dict.fromkeys(points, 0.0)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                features, label, weight = batch.slice(first, ROWS_AT_ONCE).columns
                y, w = label.to_numpy(zero_copy_only=False), weight.to_numpy(zero_copy_only=False)
                x = np.hstack([np.ones((len(y), 1)), features.flatten().to_numpy().reshape(len(y), -1)])
                for m, b in points.items():
                    z = x @ b
                    above = np.logaddexp(0, z)
                    p = np.exp(z - above)
                    scaled = x * np.sqrt(w * p * (1 - p))[:, None]
                    total[m][0] += (w * (p - y)) @ x
                    total[m][1:] += scaled.T @ scaled
                    loss[m] += w @ (above - y * z)
        for m, t in total.items():
            values = np.append(t.ravel(), loss[m])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), m)), pa.array(np.arange(len(values))), pa.array(values)], ["model", "place", "value"])

    return sums


def minimisers(rows: DataFrame, features: Column, label: str, weight: str, counts: dict, subsets: list[list[int]],
               n_features: int, c: float, max_iter: int, tol: float) -> list[np.ndarray | None]:
    """For each subset of positions: intercept and coefficients with the least C x (weighted log loss) + 1/2 ||w||^2.

    ``features`` is an array, and ``counts`` holds the rows of each label. The intercept has no penalty. In a
    large table the search starts from the minimum of some random rows, which saves passes over all rows but
    does not move the minimum. A model that few passes don't finish is None: far outliers can make steps
    overshoot time and again.
    """
    # Place 0 is the intercept. Coefficients outside a model's subset stay 0.
    kept = [np.array([0, *(i + 1 for i in s)]) for s in subsets]
    start = [np.zeros(n_features + 1) for _ in kept]
    rows = rows.select(features.alias("features"), F.col(label).alias("label"), F.col(weight).cast("double").alias("weight"))
    if max(counts.values()) > 4 * FIRST_ROWS:
        shares = {value: min(1.0, FIRST_ROWS / n) for value, n in counts.items()}
        share = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair])[F.col("label")]
        some = rows.sampleBy("label", shares, seed=42).withColumn("weight", F.col("weight") / share).persist()
        start = [s if b is None else b for b, s in zip(descend(some, kept, start, c, max_iter, tol), start)]
        some.unpersist()
    return [None if b is None else b[k] for b, k in zip(descend(rows, kept, start, c, max_iter, tol), kept)]


def descend(rows: DataFrame, kept: list[np.ndarray], start: list[np.ndarray], c: float, max_iter: int,
            tol: float) -> list[np.ndarray | None]:
    """Newton steps from ``start``, None where they do not finish. A step that raises the objective is halved.

    A step about squares the distance that remains, so a model is finished with a step under the root of ``tol``.
    """
    rows = rows.withColumn("label", F.col("label").cast("double"))
    best, least, step = list(start), [np.inf] * len(kept), [np.zeros(len(b)) for b in start]
    unfinished = set(range(len(kept)))
    for _ in range(min(max_iter, MOST_PASSES)):
        points = {m: best[m] + step[m] for m in unfinished}
        summed = rows.mapInArrow(sums_at(points), "model long, place long, value double").groupBy("model", "place").agg(
            F.sum("value").alias("value")).toPandas().sort_values(["model", "place"])
        for m, found in summed.groupby("model"):
            values, point, k = found["value"].to_numpy(), points[m], kept[m]
            objective = c * values[-1] + point[1:] @ point[1:] / 2
            if objective > least[m] * (1 + 1e-9):
                step[m] = step[m] / 2
                continue
            sums = c * values[:-1].reshape(len(point) + 1, len(point))
            penalty = np.append(0.0, np.ones(len(k) - 1))
            best[m], least[m], step[m] = point, objective, np.zeros(len(point))
            step[m][k] = -np.linalg.lstsq(sums[1:][np.ix_(k, k)] + np.diag(penalty), sums[0][k] + penalty * point[k], rcond=None)[0]
            if np.abs(step[m]).max() <= tol ** 0.5:
                best[m] = point + step[m]
                unfinished.discard(m)
        if not unfinished:
            break
    return [None if m in unfinished else b for m, b in enumerate(best)]


def as_model(found: np.ndarray, like: LogisticRegression, spark: SparkSession) -> LogisticRegressionModel:
    """Spark's own model with this intercept and these coefficients, and the settings of ``like``.

    Spark makes such models only by training, so it trains on two rows with every coefficient held in place.
    """
    intercept, coefficients = Vectors.dense(found[:1]), DenseMatrix(1, len(found) - 1, found[1:])
    held = {like.lowerBoundsOnIntercepts: intercept, like.upperBoundsOnIntercepts: intercept,
            like.lowerBoundsOnCoefficients: coefficients, like.upperBoundsOnCoefficients: coefficients}
    columns = [like.getLabelCol(), like.getFeaturesCol()] + ([like.getWeightCol()] if like.isSet(like.weightCol) else [])
    rows = [(float(v), Vectors.dense(np.full(len(found) - 1, float(v))), 1.0)[:len(columns)] for v in (0, 1)]
    model = like.fit(spark.createDataFrame(rows, columns), held)
    for bound in held:
        model.clear(model.getParam(bound.name))
    return model
