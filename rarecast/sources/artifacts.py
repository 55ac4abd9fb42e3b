"""Stored artefacts: stage completeness checks, the run record table, fitted stages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession
from pyspark.sql import types as T

RUN_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("metrics", T.StructType([
        T.StructField("recall_fatal", T.DoubleType()),
        T.StructField("precision_fatal", T.DoubleType()),
        T.StructField("f1_fatal", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ])),
    T.StructField("dropped_columns", T.ArrayType(T.StringType())),
    T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
    T.StructField("run_id", T.StringType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete(spark: SparkSession, path: str) -> bool:
    """A written table is complete when its commit marker exists."""
    return exists(spark, f"{path}/_SUCCESS")


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the completely written folders under ``path``, in alphabetical order."""
    fs, p = _fs(spark, path)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    return [n for n in names if complete(spark, f"{path}/{n}")]


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a one-line commit marker after every part of a stage is stored."""
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    if not complete(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return json.loads(rows[0][0]) if rows else None


def append_run(spark: SparkSession, path: str, model_name: str, metrics: dict,
               dropped: list, parameters: dict, run_id: str) -> dict:
    """Append one run record; the record table gains a row per completed run."""
    record = {
        "timestamp": dt.datetime.now().strftime("%Y_%m_%d_%H_%M_%S"),
        "model_name": model_name,
        "metrics": metrics,
        "dropped_columns": [str(d) for d in dropped],
        "parameters": {str(k): str(v) for k, v in parameters.items()},
        "run_id": run_id,
    }
    spark.createDataFrame([record], RUN_SCHEMA).coalesce(1).write.mode("append").json(path)
    return record
