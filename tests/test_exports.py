import datetime as dt

import pytest
from pyspark.sql import types as T

from oracle import data_dir
from rarecast.plans import ingest
from rarecast.sources.tables import SCHEMAS, Tables, table_path
from rarecast.sources.text import read_csv, write_csv


def test_columns_go_by_the_header_of_their_file(spark, tmp_path):
    # Made-up files of one table: other column orders, further columns, one without rows and one empty.
    files = {"a": "a,b\n1,x\n", "b": "b,c,a\ny,9,2\n\"two\nlines\",9,3\n", "c": "x,x,b,a\n,,NA,4\n", "d": "b,a\n", "e": ""}
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    found = sorted(tuple(r) for r in read_csv(spark, str(tmp_path), schema).collect())
    assert found == [(1, "x"), (2, "y"), (3, "two\nlines"), (4, None)]
    (tmp_path / "f.csv").write_text("a\n5\n")
    with pytest.raises(ValueError, match="no column b"):
        read_csv(spark, str(tmp_path), schema)


def test_timestamps_keep_their_microseconds(spark, tmp_path):
    schema = T.StructType([T.StructField("t", T.TimestampType()), T.StructField("n", T.TimestampNTZType())])
    times = (dt.datetime(2020, 1, 2, 3, 4, 5, 123456), dt.datetime(2020, 1, 2, 3, 4, 5, 654321))
    write_csv(spark.createDataFrame([times], schema), str(tmp_path / "t"))
    assert tuple(read_csv(spark, str(tmp_path / "t"), schema).first()) == times


def test_compressed_files_hold_the_same_rows(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    rows = [("a,b", 1), ('say "x"', 2), ("two\nlines", None)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "t.csv"), "gzip")
    assert list((tmp_path / "t.csv").glob("*.csv.gz")) and not list((tmp_path / "t.csv").glob("*.csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t.csv"), schema).collect())) == sorted(rows)


def test_import_of_shuffled_exports(spark, tmp_path):
    tables, exports = Tables(spark, data_dir("sf0.001")), str(tmp_path / "exports")
    for name in ingest.CRASH_TABLES:
        table = tables[name]
        unnamed = spark.createDataFrame([(None,) * len(table.columns)], T.StructType([
            T.StructField(f.name, f.dataType) for f in SCHEMAS[name]]))
        shuffled = table.union(unnamed) if "accident_no" in table.columns else table
        write_csv(shuffled.select(*reversed(table.columns)), table_path(exports, name, "csv"))
    for _ in range(2):
        wide = ingest.import_exports(spark, exports, str(tmp_path / "store"))
    expected = ingest.wide_table(tables)
    assert wide.dtypes == expected.dtypes
    assert sorted(map(str, wide.collect())) == sorted(map(str, expected.collect()))
    assert Tables(spark, str(tmp_path / "store")).accidents.count() == tables.accidents.count()
