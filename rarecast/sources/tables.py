"""Declared schemas of the crash tables and readers that apply them.

Codes are stored as text, exactly as the records office exports them; only
``node_id`` is an integer identifier. Reading with a declared schema (never
inference) keeps the types stable from one delivery to the next, and lets the
Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rarecast.sources.artifacts import exists
from rarecast.sources.text import read_csv

S = T.StringType()

ACCIDENTS = T.StructType([
    T.StructField("accident_no", S, False),
    T.StructField("accident_type", S),
    T.StructField("day_of_week", S),
    T.StructField("dca_code", S),
    T.StructField("no_of_vehicles", T.IntegerType()),
    T.StructField("police_attended", S),
    T.StructField("road_geometry", S),
    T.StructField("light_condition", S),
    T.StructField("speed_zone", S),
    T.StructField("severity", S),
    T.StructField("accident_date", S),
    T.StructField("accident_time", S),
    T.StructField("load_ts", T.TimestampType(), False),
])

ACCIDENT_NODE = T.StructType([
    T.StructField("accident_no", S, False),
    T.StructField("node_id", T.LongType(), False),
    T.StructField("road_type", S),
])

ROAD_NODE = T.StructType([
    T.StructField("node_id", T.LongType(), False),
    T.StructField("node_type", S),
    T.StructField("deg_urban_name", S),
    T.StructField("lga_name", S),
])

VEHICLE_INFO = T.StructType([
    T.StructField("accident_no", S, False),
    T.StructField("vehicle_id", S, False),
    T.StructField("level_of_damage", S),
    T.StructField("vehicle_type", S),
])

PERSON_INFO = T.StructType([
    T.StructField("accident_no", S, False),
    T.StructField("person_id", S),
    T.StructField("age_group", S),
    T.StructField("sex", S),
])

ACCIDENT_TYPE_DESC = T.StructType([
    T.StructField("accident_type", S, False),
    T.StructField("accident_type_desc", S, False),
])

ROAD_GEOMETRY = T.StructType([
    T.StructField("road_geometry", S, False),
    T.StructField("road_geometry_desc", S, False),
])

SCHEMAS: dict[str, T.StructType] = {
    "accidents": ACCIDENTS,
    "accident_node": ACCIDENT_NODE,
    "road_node": ROAD_NODE,
    "vehicle_info": VEHICLE_INFO,
    "person_info": PERSON_INFO,
    "accident_type_desc": ACCIDENT_TYPE_DESC,
    "road_geometry": ROAD_GEOMETRY,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as files are read."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


FORMATS = ("parquet", "csv")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def found_format(spark: SparkSession, folder: str, name: str) -> str:
    """The format in which a folder holds a table: Parquet, or CSV where only that exists."""
    parquet, csv = (exists(spark, table_path(folder, name, fmt)) for fmt in FORMATS)
    return "csv" if csv and not parquet else "parquet"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one table from ``folder/<name>.<fmt>`` with its declared schema.

    Without ``fmt`` the table is read in the format that the folder holds.
    ``parquet`` files or folders are read directly. ``csv`` folders are read as
    header-first text with the missing-value tokens of ``sources.text`` and
    cast to the declared types.
    """
    schema = nullable(SCHEMAS[name])
    fmt = fmt or found_format(spark, folder, name)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(folder, name, fmt))
    if fmt == "csv":
        return read_csv(spark, table_path(folder, name, fmt), schema)
    raise ValueError(f"unknown table format: {fmt!r} (expected one of {FORMATS})")


class Tables:
    """Lazy access to the crash tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name, self.fmt)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.fmt)

    def spread(self, name: str, *keys: str) -> DataFrame:
        """A table's rows, dealt by ``keys`` to all shuffle partitions.

        For grouping by keys that hardly repeat. Combining such rows where they are read saves nothing, and
        holds as many groups in memory as a part of a file has rows.
        """
        return self[name].repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *keys)


def load_tables(spark: SparkSession, folder: str, names=None,
                fmt: str | None = None) -> dict[str, DataFrame]:
    """Read the named tables and register each as a temporary view for SQL."""
    out = {}
    for name in names or SCHEMAS:
        df = read_table(spark, folder, name, fmt)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out
