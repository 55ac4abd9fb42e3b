import pytest

from oracle import assert_same, data_dir, duck
from rarecast.operators.split import stratified_split, split_quotas
from rarecast.plans import preparation as Q

JOBS = [
    (Q.clean_wide_table, Q.CLEANED_WIDE_TABLE_SQL),
    (Q.clean_speed_zone, Q.CLEAN_SPEED_ZONE_SQL),
    (Q.replace_police_code, Q.REPLACE_POLICE_CODE_SQL),
    (Q.bucket_rare_categories, Q.BUCKET_RARE_CATEGORIES_SQL),
    (Q.top_values, Q.TOP_VALUES_SQL),
    (Q.severity_label, Q.SEVERITY_LABEL_SQL),
    (Q.stratified_split, Q.STRATIFIED_SPLIT_SQL),
    (Q.class_weights, Q.CLASS_WEIGHTS_SQL),
    (Q.fit_preprocessor, Q.FIT_PREPROCESSOR_SQL),
    (Q.prepare_training_data, Q.PREPARED_TRAINING_DATA_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_preparation_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    failures = []
    for job, sql in JOBS:
        try:
            assert_same(job(spark, folder), con, sql)
        except Exception as e:
            failures.append(f"{job.__name__}: {str(e)[:500]}")
    assert not failures, "\n".join(failures)


def test_missing_severity_fails_cleaning(spark):
    with pytest.raises(Exception):
        Q.clean_wide_table(spark, data_dir("odd")).collect()
    with pytest.raises(Exception):
        Q.severity_label(spark, data_dir("odd")).collect()


def test_quotas_largest_remainder():
    assert split_quotas({0: 14450, 1: 244}, 0.2) == {0: 2890, 1: 49}
    assert split_quotas({0: 90, 1: 11}, 0.2) == {0: 19, 1: 2}
    # Equal remainders favour the smaller label.
    assert split_quotas({0: 5, 1: 5}, 0.1) == {0: 1, 1: 0}


def test_split_is_stable_under_repartitioning(spark):
    rows = [(f"K{i:05d}", 1 if i % 9 == 0 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, y int")
    a = {r.k: r.split for r in stratified_split(df, "y", "k").collect()}
    b = {r.k: r.split for r in stratified_split(df.repartition(7), "y", "k").collect()}
    assert a == b
    test = [k for k, s in a.items() if s == "test"]
    assert len(test) == 600
    pos = sum(1 for k in test if int(k[1:]) % 9 == 0)
    assert pos == split_quotas({0: 3000 - 334, 1: 334}, 0.2)[1]


def test_encoder_hand_cases(spark):
    from rarecast.operators.encode import FeatureEncoder
    train = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "c"), (10.0, None)],
                                  "x double, c string")
    model = FeatureEncoder(numericCols=["x"], categoricalCols=["c"]).fit(train)
    st = model.stats["numeric"]["x"]
    assert st["median"] == 2.5 and st["mean"] == 4.0
    assert abs(st["scale"] - 3.535534) < 1e-6
    test = spark.createDataFrame([(None, "a"), (4.0, "c"), (4.0, "z")], "x double, c string")
    got = [r.features for r in model.transform(test).collect()]
    assert [g[1:] for g in got] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]
    assert abs(got[0][0] - (2.5 - 4.0) / 3.5355339) < 1e-6


def test_encoder_all_missing_numeric_column(spark):
    from rarecast.operators.encode import FeatureEncoder
    train = spark.createDataFrame([(None, "a"), (None, "b")], "x double, c string")
    model = FeatureEncoder(numericCols=["x"], categoricalCols=["c"]).fit(train)
    got = [r.features for r in model.transform(train).collect()]
    assert sorted(got) == [[0.0, 0.0, 1.0], [0.0, 1.0, 0.0]]


def test_cleaned_roles_match_recipe(spark):
    from rarecast.operators.columns import column_roles
    from rarecast.plans import recipe as R
    cleaned = Q.clean_wide_table(spark, data_dir("sf0.001"))
    num, cat = column_roles(cleaned, R.LABEL, exclude=[R.KEY])
    assert num == R.NUMERIC_FEATURES and cat == R.CATEGORICAL_FEATURES


def test_single_column_jobs_read_accidents_alone(spark):
    for job in (Q.clean_speed_zone, Q.replace_police_code):
        files = job(spark, data_dir("sf0.001")).inputFiles()
        assert files and all("/accidents.parquet" in f for f in files)
