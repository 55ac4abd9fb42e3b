import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from rarecast.plans import profiling as Q

JOBS = [
    (Q.fatal_share_by_vehicle_type, Q.FATAL_SHARE_BY_VEHICLE_TYPE_SQL, False),
    (Q.persons_by_age_group_and_outcome, Q.PERSONS_BY_AGE_GROUP_AND_OUTCOME_SQL, False),
    (Q.merge_category_spellings, Q.MERGED_CATEGORY_SPELLINGS_SQL, False),
    (Q.location_hotspots, Q.LOCATION_HOTSPOTS_SQL, True),
    (Q.wide_grain_check, Q.WIDE_GRAIN_CHECK_SQL, False),
    (Q.referential_integrity_check, Q.REFERENTIAL_INTEGRITY_CHECK_SQL, False),
    (Q.table_shapes, Q.TABLE_SHAPES_SQL, False),
    (Q.accident_date_range, Q.ACCIDENT_DATE_RANGE_SQL, False),
    (Q.accident_null_counts, Q.ACCIDENT_NULL_COUNTS_SQL, True),
    (Q.yearly_severity_trend, Q.YEARLY_SEVERITY_TREND_SQL, False),
    (Q.parse_date_time_parts, Q.PARSE_DATE_TIME_PARTS_SQL, False),
    (Q.accidents_by_severity, Q.ACCIDENTS_BY_SEVERITY_SQL, False),
    (Q.accidents_by_year, Q.ACCIDENTS_BY_YEAR_SQL, False),
    (Q.fatal_by_year, Q.FATAL_BY_YEAR_SQL, False),
    (Q.fatal_by_hour, Q.FATAL_BY_HOUR_SQL, True),
    (Q.accidents_by_type_desc, Q.ACCIDENTS_BY_TYPE_DESC_SQL, True),
    (Q.accidents_by_geometry_desc, Q.ACCIDENTS_BY_GEOMETRY_DESC_SQL, True),
    (Q.sentinel_counts, Q.SENTINEL_COUNTS_SQL, False),
    (Q.fatal_rate_by_category, Q.FATAL_RATE_BY_CATEGORY_SQL, False),
    (Q.wide_null_counts, Q.WIDE_NULL_COUNTS_SQL, True),
    (Q.column_cardinality, Q.COLUMN_CARDINALITY_SQL, False),
    (Q.duplicate_accident_count, Q.DUPLICATE_ACCIDENT_COUNT_SQL, False),
    (Q.value_frequencies, Q.VALUE_FREQUENCIES_SQL, False),
    (Q.severity_shares, Q.SEVERITY_SHARES_SQL, False),
    (Q.top_n_coverage, Q.TOP_N_COVERAGE_SQL, False),
    (Q.missing_by_severity, Q.MISSING_BY_SEVERITY_SQL, False),
    (Q.categorical_profile, Q.CATEGORICAL_PROFILE_SQL, False),
    (Q.schema_profile, Q.SCHEMA_PROFILE_SQL, True),
    (Q.column_medians, Q.COLUMN_MEDIANS_SQL, False),
    (Q.column_modes, Q.COLUMN_MODES_SQL, False),
    (Q.preview_rows, Q.PREVIEW_ROWS_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profiling_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    failures = []
    for job, sql, ordered in JOBS:
        try:
            assert_same(job(spark, folder), con, sql, ordered=ordered)
        except Exception as e:
            failures.append(f"{job.__name__}: {e}")
    assert not failures, "\n".join(failures)


@pytest.mark.parametrize("more_than", [1, 10])
def test_frequent_road_types(spark, more_than):
    folder = data_dir("sf0.01")
    assert_same(Q.frequent_road_types(spark, folder, more_than), duck(folder),
                Q.FREQUENT_ROAD_TYPES_SQL.replace("> 1000", f"> {more_than}"), ordered=True)


def test_small_profiles(spark):
    from rarecast.operators import profile as P
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert P.duplicate_counts(df, "k").first().n_extra == 3
    nums = spark.createDataFrame([("1",), ("2",), ("3",), ("10",), (None,)], "x string")
    assert P.medians(nums, ["x"]).first().median == 2.5
    cats = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    m = P.modes(cats, ["c"]).first()
    assert (m.mode, m.n) == ("a", 2)
    empty = spark.createDataFrame([(None,)], "c string")
    m = P.modes(empty, ["c"]).first()
    assert (m.mode, m.n) == (None, 0)


def test_spellings_share_one_stable_standard(spark):
    from rarecast.operators import profile as P
    rows = [("Road", 3), ("ROAD ", 2), ("\tROAD", 2), ("road\u00a0", 1), ("Bøur", 1), ("BØUR", 1), ("Bour", 5), ("old road", 9), (" \n", 1)]
    counts = spark.createDataFrame([("c", v, n) for v, n in rows], "column_name string, value string, n long")
    standard = {r.value: r.standard for r in P.standard_spellings(counts).collect()}
    assert standard == {"Road": "ROAD", "ROAD ": "ROAD", "\tROAD": "ROAD", "road\u00a0": "ROAD", "Bøur": "BØUR", "BØUR": "BØUR",
                        "Bour": "Bour", "old road": "old road", " \n": ""}
    merged = counts.replace(standard, subset="value").groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    assert all(r.value == r.standard for r in P.standard_spellings(merged).collect())


def test_narrowed_medians_equal_exact_ones(spark):
    from rarecast.operators import profile as P
    draw = random.Random(1)
    values = [[draw.gauss(0, 1), draw.choice([5.0, 7.0]), 10.0 ** draw.randint(-300, 300), None, draw.choice([1.0, 2.0, None])]
              for _ in range(3001)] + [[1.5, 5.0, -1e308, None, 3.0]]
    df = spark.createDataFrame(values, "a double, b double, c double, d double, e double")
    exact = {r.column_name: r.median for r in P.medians(df, df.columns).collect()}
    for few_rows in (1, 50, 100_000):
        assert {r.column_name: r.median for r in P.narrowed_medians(df, df.columns, few_rows).collect()} == exact
