import datetime as dt
import pathlib

import pytest

from oracle import data_dir
from rarecast.sources.tables import Tables


def test_tables_by_accident_join_in_place(spark):
    from rarecast.operators.assemble import child_summary
    from rarecast.plans.ingest import current_accidents, wide_table
    from rarecast.sources.keyed import KeyedTables
    plain = Tables(spark, data_dir("sf0.001"))
    tables = KeyedTables(plain, 4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = (current_accidents(tables)
                  .join(child_summary(tables.vehicle_info, "accident_no", "vehicle_id", "vehicles"), "accident_no", "left")
                  .join(child_summary(tables.person_info, "accident_no", "person_id", "persons"), "accident_no", "left"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(str, wide_table(tables).collect())) == sorted(map(str, wide_table(plain).collect()))


def test_csv_keeps_awkward_text(spark, tmp_path):
    from pyspark.sql import types as T
    from rarecast.sources.text import read_csv, write_csv
    # Made-up values with delimiters, quotes, line breaks, spaces and tokens.
    rows = [("a,b", 1), ('say "hi"', 2), ("two\nlines", 3), ("  padded  ", 4), ("NA", 5),
            ("", 6), (None, 7)]
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.IntegerType())])
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = dict((r.n, r.s) for r in read_csv(spark, path, schema).collect())
    assert back == {1: "a,b", 2: 'say "hi"', 3: "two\nlines", 4: "  padded  ", 5: None, 6: None,
                    7: None}


def test_tables_read_from_csv_equal_parquet(spark, tmp_path):
    from rarecast.plans.ingest import wide_table
    from rarecast.sources.tables import SCHEMAS, Tables, load_tables
    from rarecast.sources.text import write_csv
    parquet = Tables(spark, data_dir("sf0.001"))
    folder = str(tmp_path / "csv_tables")
    for name in SCHEMAS:
        write_csv(parquet[name], f"{folder}/{name}.csv")
    csv = Tables(spark, folder, "csv")
    a = sorted(map(tuple, wide_table(parquet).collect()), key=str)
    b = sorted(map(tuple, wide_table(csv).collect()), key=str)
    assert a == b
    views = load_tables(spark, folder, ["accidents"], "csv")
    assert spark.sql("SELECT count(*) FROM accidents").first()[0] == views["accidents"].count()
