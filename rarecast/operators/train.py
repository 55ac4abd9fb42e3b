"""Training and scoring with Spark ML classifiers, with class weights and feature ablation.

Three model kinds are offered, named as in the experiment settings:

- ``logistic_regression``: weighted logistic regression minimising
  C x (weighted log loss) + 1/2 ||w||^2 with an unpenalised intercept. Spark
  averages the weighted loss, so the same minimiser is reached with
  ``regParam = 1 / (C x sum of weights)`` and no internal standardisation.
  It is found by Newton's method, or by Spark's own search when there are very many features
  or far outliers.
- ``random_forest``: weighted forest with sqrt(features) per split.
- ``gradient_boosting``: unweighted boosting of depth-3 trees, rate 0.1.

Each fit is a sequence of distributed passes over the training rows; only the
model parameters return to the driver.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.operators.newton import MOST_FEATURES, as_model, minimisers

log = logging.getLogger(__name__)

FEATURES = "features"
VECTOR = "features_vec"
WEIGHT = "weight"


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class label."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def weights_from_counts(counts: dict, mode) -> dict:
    """``balanced``: n / (classes x class count); a mapping passes through; None gives 1."""
    if mode is None:
        return {}
    if isinstance(mode, dict):
        return {int(k): float(v) for k, v in mode.items()}
    if mode != "balanced":
        raise ValueError(f"unknown class_weight: {mode!r}")
    n = sum(counts.values())
    return {k: n / (len(counts) * c) for k, c in counts.items()}


def class_weights(df: DataFrame, label: str, mode) -> dict:
    """Class weights of ``df`` for the given mode (see ``weights_from_counts``)."""
    if mode is None or isinstance(mode, dict):
        return weights_from_counts({}, mode)
    return weights_from_counts(class_counts(df, label), mode)


def weight_column(label: str, weights: dict) -> Column:
    if not weights:
        return F.lit(1.0)
    mapping = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(mapping[F.col(label)], F.lit(1.0))


def keep_features(names: list[str], sources: list[str], drop) -> list[int]:
    """Positions of the features that remain after dropping ``drop``.

    A name can be a source column (all its indicators go), an encoded name
    such as ``road_type=ROAD``, or a position. Unknown names are ignored with a
    warning.
    """
    drop = list(drop or [])
    gone = set()
    for d in drop:
        hit = False
        for i, (n, s) in enumerate(zip(names, sources)):
            if d == n or d == s or (isinstance(d, int) and d == i) or (str(d).isdigit() and int(d) == i):
                gone.add(i)
                hit = True
        if not hit:
            log.warning("drop_columns: unknown feature %r ignored", d)
    return [i for i in range(len(names)) if i not in gone]


def with_vector(df: DataFrame, keep: list[int] | None, n_features: int) -> DataFrame:
    """The feature array as an ML vector, restricted to the kept positions."""
    arr = F.col(FEATURES)
    if keep is not None and len(keep) != n_features:
        arr = F.array(*[arr.getItem(i) for i in keep])
    return df.withColumn(VECTOR, array_to_vector(arr))


def estimator(settings: dict, label: str, weight_sum: float):
    """The configured estimator and its display name."""
    name = settings.get("model", "logistic_regression")
    seed = int(settings.get("random_state", 42))
    weighted = settings.get("class_weight") is not None
    common = dict(featuresCol=VECTOR, labelCol=label, predictionCol="model_prediction")
    if name == "logistic_regression":
        c = float(settings.get("C", 1.0))
        est = LogisticRegression(maxIter=int(settings.get("max_iter", 1000)),
                                 regParam=1.0 / (c * weight_sum), elasticNetParam=0.0,
                                 standardization=False, fitIntercept=True,
                                 tol=float(settings.get("tol", 1e-9)), **common)
        if weighted:
            est.setWeightCol(WEIGHT)
        return est, "Logistic Regression"
    if name == "random_forest":
        est = RandomForestClassifier(numTrees=int(settings.get("n_estimators", 100)),
                                     featureSubsetStrategy="sqrt",
                                     maxDepth=int(settings.get("max_depth", 12)),
                                     # Each row's place in every tree is kept, not looked up from the root for
                                     # each level. Kept in the cache alone, as checkpoints would write it all.
                                     cacheNodeIds=True, checkpointInterval=-1,
                                     seed=seed, **common)
        if weighted:
            est.setWeightCol(WEIGHT)
        return est, "Random Forest"
    if name == "gradient_boosting":
        est = GBTClassifier(maxIter=int(settings.get("n_estimators", 100)), maxDepth=3,
                            stepSize=0.1, seed=seed, **common)
        return est, "Gradient Boosting"
    raise ValueError(f"Unknown model: {name}")


def fit(train: DataFrame, settings: dict, label: str, keep: list[int] | None, n_features: int):
    """Fit the configured classifier; returns (model, display name, class weights)."""
    return fit_subsets(train, settings, label, [keep], n_features)[0]


def fit_subsets(train: DataFrame, settings: dict, label: str, keeps: list[list[int] | None], n_features: int) -> list[tuple]:
    """``fit`` for several lists of kept positions. Logistic regressions are fitted in the same passes over the rows."""
    counts = class_counts(train, label)
    fits = [None] * len(keeps)
    if by_newton(settings, counts, n_features):
        fits = fit_logistic(train, F.col(FEATURES), settings, label, counts,
                            [range(n_features) if keep is None else keep for keep in keeps], n_features)
    return [fit or fit_classifier(with_vector(train, keep, n_features), settings, label, counts)
            for fit, keep in zip(fits, keeps)]


def fit_vectors(train: DataFrame, settings: dict, label: str):
    """``fit`` on rows that hold their feature vector, dense or sparse."""
    counts = class_counts(train, label)
    size = len(train.first()[VECTOR]) if counts else 0
    fit = None
    if by_newton(settings, counts, size):
        fit = fit_logistic(train, vector_to_array(VECTOR), settings, label, counts, [range(size)], size)[0]
    return fit or fit_classifier(train, settings, label, counts)


def by_newton(settings: dict, counts: dict, n_features: int) -> bool:
    """Whether Newton's method suits: a logistic regression of two classes that is not too wide."""
    return settings.get("model", "logistic_regression") == "logistic_regression" and len(counts) == 2 and (
        0 < n_features <= MOST_FEATURES)


def weighted(train: DataFrame, settings: dict, label: str, counts: dict):
    """The rows with their weight, the configured estimator, its display name and the class weights."""
    weights = weights_from_counts(counts, settings.get("class_weight"))
    # The weight total follows from the class counts; no extra pass is needed.
    weight_sum = sum(c * weights.get(k, 1.0) for k, c in counts.items()) or 1.0
    return train.withColumn(WEIGHT, weight_column(label, weights)), *estimator(settings, label, weight_sum), weights


def fit_classifier(train: DataFrame, settings: dict, label: str, counts: dict):
    rows, est, name, weights = weighted(train, settings, label, counts)
    return est.fit(rows), name, weights


def fit_logistic(train: DataFrame, features: Column, settings: dict, label: str, counts: dict, keeps: list,
                 n_features: int) -> list[tuple | None]:
    """``fit`` by Newton's method for each list of positions; None where it does not finish."""
    rows, est, name, weights = weighted(train, settings, label, counts)
    found = minimisers(rows, features, label, WEIGHT, counts, keeps, n_features, float(settings.get("C", 1.0)),
                       est.getMaxIter(), est.getTol())
    return [None if f is None else (as_model(f, est, train.sparkSession), name, weights) for f in found]


def score(model, df: DataFrame, keep: list[int] | None, n_features: int,
          score_col: str = "score") -> DataFrame:
    """Add the positive-class probability of each row."""
    return score_vectors(model, with_vector(df, keep, n_features), score_col)


def score_vectors(model, df: DataFrame, score_col: str = "score") -> DataFrame:
    """``score`` on rows that hold their feature vector."""
    out = model.transform(df)
    return out.withColumn(score_col, vector_to_array(F.col("probability")).getItem(1)) \
        .drop(VECTOR, "probability", "rawPrediction", "model_prediction")
