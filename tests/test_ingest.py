import pytest

from oracle import assert_same, data_dir, duck
from rarecast.operators.assemble import assemble_wide, latest_versions
from rarecast.plans import ingest

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (ingest.dedupe_accident_versions, ingest.CURRENT_ACCIDENT_VERSIONS_SQL),
    (ingest.vehicles_per_accident, ingest.VEHICLES_PER_ACCIDENT_SQL),
    (ingest.persons_per_accident, ingest.PERSONS_PER_ACCIDENT_SQL),
    (ingest.accident_location, ingest.ACCIDENT_LOCATION_SQL),
    (ingest.decode_accident_codes, ingest.DECODED_ACCIDENT_CODES_SQL),
    (ingest.build_wide_table, ingest.WIDE_TABLE_SQL),
])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_wide_table_schema(spark):
    wide = ingest.wide_table(ingest.Tables(spark, data_dir("sf0.001")))
    assert len(wide.columns) == 19
    types = dict(wide.dtypes)
    assert types["no_of_vehicles"] == "int"
    assert types["total_vehicles"] == "bigint" and types["total_persons"] == "bigint"
    assert types["max_vehicle_damage"] == "string"


def _facts(spark, rows):
    return spark.createDataFrame(rows, "accident_no string, severity string, load_ts timestamp")


def test_latest_version_tie_rule(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    df = _facts(spark, [("a", "3", t1), ("a", "2", t2), ("a", None, t2), ("a", "4", t2),
                        ("b", None, t1), ("b", None, t1), ("c", "1", t1)])
    got = {r.accident_no: r.severity for r in latest_versions(df, "accident_no", "load_ts").collect()}
    assert got == {"a": "2", "b": None, "c": "1"}


def test_hand_worked_wide_rows(spark):
    import datetime as dt
    t = dt.datetime(2020, 1, 1)
    facts = spark.createDataFrame(
        [("A1", "1", t), ("A2", "2", t)], "accident_no string, severity string, load_ts timestamp")
    links = spark.createDataFrame([("A1", 7, "ROAD"), ("A1", 3, None), ("A1", 3, "LANE")],
                                  "accident_no string, node_id bigint, road_type string")
    nodes = spark.createDataFrame([(3, "I", "METRO", "X"), (7, "N", "RURAL", "Y")],
                                  "node_id bigint, node_type string, deg_urban_name string, lga_name string")
    vehicles = spark.createDataFrame([("A1", "A", "2"), ("A1", "B", "5"), ("A1", "B", "5"),
                                      ("A1", "C", "10"), ("Z9", "A", "9")],
                                     "accident_no string, vehicle_id string, level_of_damage string")
    persons = spark.createDataFrame([("A1", "01"), ("A1", "02"), ("A1", "03"), ("A1", None)],
                                    "accident_no string, person_id string")
    wide = {r.accident_no: r for r in
            assemble_wide(facts, links, nodes, vehicles, persons).collect()}
    assert set(wide) == {"A1", "A2"}
    a1 = wide["A1"]
    assert (a1.node_type, a1.road_type, a1.total_vehicles, a1.max_vehicle_damage,
            a1.total_persons) == ("I", "LANE", 3, "5", 3)
    a2 = wide["A2"]
    assert (a2.node_type, a2.road_type, a2.total_vehicles, a2.max_vehicle_damage,
            a2.total_persons) == (None, None, 0, None, 0)


def test_hot_key_holding_a_third_of_rows(spark):
    """One accident owns a third of the child and version rows; results stay exact."""
    import datetime as dt
    from pyspark.sql import functions as F
    from rarecast.operators.assemble import child_summary
    n = 30000
    persons = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("A%05d", F.col("id") % 5000))
        .alias("accident_no"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") % 4000).cast("string"))
        .alias("person_id")).repartition(8)
    got = {r.accident_no: r.n for r in child_summary(persons, "accident_no", "person_id", "n").collect()}
    rows = persons.collect()
    brute = {}
    for r in rows:
        brute.setdefault(r.accident_no, set())
        if r.person_id is not None:
            brute[r.accident_no].add(r.person_id)
    assert got == {k: len(v) for k, v in brute.items()}
    base = dt.datetime(2020, 1, 1)
    versions = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("A%05d", F.col("id")))
        .alias("accident_no"),
        (F.col("id") % 7).cast("string").alias("severity"),
        (F.lit(base) + F.make_interval(secs=(F.col("id") % 11).cast("int"))).alias("load_ts"))
    hot = latest_versions(versions, "accident_no", "load_ts").where("accident_no = 'HOT'").first()
    cand = [r for r in versions.where("accident_no = 'HOT'").collect()]
    best_ts = max(r.load_ts for r in cand)
    assert hot.load_ts == best_ts
    assert hot.severity == min(r.severity for r in cand if r.load_ts == best_ts)


def test_hot_key_join_equals_plain_join(spark):
    from pyspark.sql import functions as F
    from rarecast.operators.skew import hot_keys, join_splitting_hot_keys
    big = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise(F.col("id") % 400).cast("long").alias("node_id"), F.col("id"))
    small = spark.range(0, 300).select(F.col("id").alias("node_id"),
                                       F.format_string("n%d", F.col("id")).alias("name"))
    hot = hot_keys(big, "node_id")
    assert 7 in hot
    got = sorted(map(tuple, join_splitting_hot_keys(big, small, "node_id", "left", hot=hot)
                     .select("id", "node_id", "name").collect()))
    exp = sorted(map(tuple, big.join(small, "node_id", "left").select("id", "node_id", "name").collect()))
    assert got == exp


def test_command_line_profile(spark, capsys):
    from rarecast.__main__ import main
    main(["profile", data_dir("sf0.001"), "accidents_by_severity"])
    out = capsys.readouterr().out
    assert "n_accidents" in out and "severity" in out
    assert spark.range(1).count() == 1


def _read_schemas(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    import re
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_scans_read_only_needed_columns(spark):
    from rarecast.plans import profiling
    folder = data_dir("sf0.001")
    persons = _read_schemas(ingest.persons_per_accident(spark, folder))
    assert persons == ["struct<accident_no:string,person_id:string>"]
    vehicles = _read_schemas(ingest.vehicles_per_accident(spark, folder))
    assert vehicles == ["struct<accident_no:string,vehicle_id:string,level_of_damage:string>"]
    hot = _read_schemas(profiling.location_hotspots(spark, folder))
    assert hot == ["struct<accident_no:string,node_id:bigint>"]


def test_child_rows_are_dealt_out_before_they_are_grouped(spark):
    """Tasks that read the files hold no groups, so their memory does not grow with a file's rows."""
    folder = data_dir("sf0.001")
    for job in (ingest.persons_per_accident, ingest.vehicles_per_accident):
        plan = job(spark, folder)._jdf.queryExecution().sparkPlan().toString()
        read_first = plan[plan.rindex("Aggregate("):]
        assert "Exchange hashpartitioning(accident_no" in read_first
