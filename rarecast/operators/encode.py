"""Feature encoding fitted on training rows: impute, standardise, one-hot, assemble.

``FeatureEncoder`` fits in three aggregation jobs: the medians; the value
counts of the categorical columns (giving modes and vocabularies); and the means
and population deviations of the median-filled values. It suits columns with few
categories; ``operators.indicators`` takes any number. Only these statistics reach the driver. The fitted
``FeatureEncoderModel`` builds the feature array with built-in expressions, so
encoding stays inside whole-stage code generation.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric inputs, in order",
                        TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical inputs, in order",
                            TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature array column",
                      TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "feature vector column ('' for none)",
                      TypeConverters.toString)
    state = Param(Params._dummy(), "state", "fitted statistics as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], outputCol="features",
                         vectorCol="features_vec", state="{}")


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Encodes rows with fitted medians, means, scales, modes and vocabularies."""

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol=None, vectorCol=None,
                 state=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @property
    def stats(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def feature_names(self) -> list[str]:
        s = self.stats
        names = list(self.getOrDefault(self.numericCols))
        for c in self.getOrDefault(self.categoricalCols):
            names += [f"{c}={v}" for v in s["categorical"][c]["categories"]]
        return names

    def source_of(self) -> list[str]:
        """The source column of each encoded feature, in encoded order."""
        s = self.stats
        src = list(self.getOrDefault(self.numericCols))
        for c in self.getOrDefault(self.categoricalCols):
            src += [c] * len(s["categorical"][c]["categories"])
        return src

    def profile_rows(self) -> list[tuple]:
        """``(position, feature, kind, median, mean, scale, mode, categories)`` rows."""
        s = self.stats
        rows = []
        pos = 1
        for c in self.getOrDefault(self.numericCols):
            st = s["numeric"][c]
            rows.append((pos, c, "numeric", st["median"], st["mean"], st["scale"], None, None))
            pos += 1
        for c in self.getOrDefault(self.categoricalCols):
            st = s["categorical"][c]
            rows.append((pos, c, "categorical", None, None, None, st["mode"], st["categories"]))
            pos += 1
        return rows

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.stats
        parts = []
        for c in self.getOrDefault(self.numericCols):
            st = s["numeric"][c]
            filled = F.coalesce(F.col(c).cast("double"), F.lit(st["median"]).cast("double"))
            # A column with no training values encodes as 0.
            parts.append(F.coalesce((filled - F.lit(st["mean"])) / F.lit(st["scale"]), F.lit(0.0)))
        for c in self.getOrDefault(self.categoricalCols):
            st = s["categorical"][c]
            filled = F.coalesce(F.col(c).cast("string"), F.lit(st["mode"]).cast("string"))
            for v in st["categories"]:
                parts.append(F.when(filled == F.lit(v), 1.0).otherwise(0.0))
        arr = F.array(*[p.cast("double") for p in parts]) if parts else F.array().cast(
            T.ArrayType(T.DoubleType()))
        out = df.withColumn(self.getOrDefault(self.outputCol), arr)
        vec = self.getOrDefault(self.vectorCol)
        if vec:
            out = out.withColumn(vec, array_to_vector(F.col(self.getOrDefault(self.outputCol))))
        return out


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median-impute and standardise numeric columns; mode-impute and one-hot categories.

    Standardisation uses the population deviation of the median-filled values;
    a constant column gets scale 1. Categories are the distinct training
    values in ascending order; an unseen value encodes as all zeros.
    """

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol="features",
                 vectorCol="features_vec"):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _vocabularies(self, df: DataFrame, cols: list[str]) -> dict[str, list[tuple[str, int]]]:
        """Distinct non-null values with their counts, per categorical column (one pass)."""
        if not cols:
            return {}
        long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], cols, "_col", "_val").where(F.col("_val").isNotNull())
        rows = long.groupBy("_col", "_val").agg(F.count(F.lit(1)).alias("_n")).collect()
        out: dict[str, list[tuple[str, int]]] = {}
        for r in rows:
            out.setdefault(r["_col"], []).append((r["_val"], r["_n"]))
        return out

    def _fit(self, df: DataFrame) -> FeatureEncoderModel:
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        first = [F.median(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(num)]
        r1 = df.agg(*first).first() if first else {}
        medians = [r1[f"m{i}"] for i in range(len(num))]
        vocab = self._vocabularies(df, cat)
        second = []
        for i, c in enumerate(num):
            filled = F.coalesce(F.col(c).cast("double"), F.lit(medians[i]).cast("double"))
            second += [F.avg(filled).alias(f"a{i}"), F.stddev_pop(filled).alias(f"s{i}")]
        r2 = df.agg(*second).first() if second else {}
        state = {"numeric": {}, "categorical": {}}
        for i, c in enumerate(num):
            sd, mean = r2[f"s{i}"], r2[f"a{i}"]
            state["numeric"][c] = {"median": medians[i], "mean": 0.0 if mean is None else mean,
                                   "scale": 1.0 if not sd else sd}
        for c in cat:
            counts = vocab.get(c, [])
            mode = min(counts, key=lambda vc: (-vc[1], vc[0]))[0] if counts else None
            state["categorical"][c] = {"mode": mode, "categories": sorted(v for v, _ in counts)}
        return FeatureEncoderModel(numericCols=num, categoricalCols=cat,
                                   outputCol=self.getOrDefault(self.outputCol),
                                   vectorCol=self.getOrDefault(self.vectorCol),
                                   state=json.dumps(state))
