"""Delimited text with a header: writing, and reading back with declared types.

Values that contain the delimiter, a quote or a line break are quoted, and
quotes inside them are doubled. Leading and trailing spaces are kept, and
timestamps keep their microseconds. Reading never infers types: every field is
read as text, the missing-value tokens become null, and each column is cast to
its declared type. Columns go by the header of their own file, so files of one
folder may order them differently and hold further ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing.
MISSING_TOKENS = ["", "NA", "NULL"]

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as header-first CSV files, replacing earlier output. ``read_csv`` reads compressed files too."""
    df.write.mode("overwrite").options(**_OPTIONS, **_TIME_FORMATS).option("emptyValue", "").csv(path, compression=compression)


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header; only the first line of each is read. Empty files are left out."""
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda f: tuple(spark.read.options(**_OPTIONS).csv(f).columns), files)
        found: dict[tuple[str, ...], list[str]] = {}
        for header, file in zip(headers, files):
            found.setdefault(header, []).append(file)
    found.pop((), None)
    return found


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             missing: list[str] | None = None) -> DataFrame:
    """Read header-first CSV files with a declared schema and missing-value tokens.

    A file that lacks a declared column is an error. Other columns are ignored.
    """
    missing = MISSING_TOKENS if missing is None else missing

    def part(header: tuple[str, ...], files: list[str]) -> DataFrame:
        lacking = [f.name for f in schema.fields if f.name not in header]
        if lacking:
            raise ValueError(f"{files[0]} has no column {', '.join(lacking)}")
        # Named by position, since ignored columns may share a name.
        text = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(header))])
        raw = spark.read.options(**_OPTIONS).option("multiLine", "true").schema(text).csv(files)
        cols = []
        for f in schema.fields:
            c = F.col(f"_{header.index(f.name)}")
            value = F.when(~c.isin(missing), c) if missing else c
            cols.append(value.cast(f.dataType).alias(f.name))
        return raw.select(*cols)

    parts = [part(*item) for item in files_by_header(spark, path).items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)
