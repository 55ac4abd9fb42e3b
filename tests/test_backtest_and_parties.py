import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from rarecast.plans import experiment, preparation
from rarecast.plans.ingest import stored_wide_table


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    return experiment.Experiment(spark, data_dir("sf0.001"), out_dir=str(tmp_path_factory.mktemp("run")))


def test_training_data_without_leakage(spark):
    folder = data_dir("sf0.001")
    assert_same(experiment.prepare_without_leakage(spark, folder), duck(folder), preparation.PREPARED_WITHOUT_LEAKAGE_SQL)


def test_test_rows_change_no_cleaning_statistic(spark):
    wide = stored_wide_table(spark, data_dir("sf0.001"))
    in_training = preparation.training_rows(wide).select("accident_no", F.lit(True).alias("trained"))
    changed = wide.join(in_training, "accident_no", "left").withColumns({
        c: F.when(F.col("trained"), F.col(c)).otherwise(F.lit(v))
        for c, v in {"speed_zone": "110", "road_type": "TRACK", "dca_code": "999", "police_attended": "2"}.items()}).drop("trained")
    before, after = (preparation.fit_cleaner(preparation.training_rows(w)).extractParamMap().values() for w in (wide, changed))
    assert list(before) == list(after)


def test_segments_add_up_to_the_whole_split(spark):
    rows = experiment.metrics_by_segment(spark, data_dir("sf0.001")).collect()
    columns = {r.column_name for r in rows}
    sums = {tuple(np.sum([r[2:6] for r in rows if r.column_name == c], axis=0)) for c in columns}
    exp = experiment.Experiment(spark, data_dir("sf0.001"))
    scored = exp.scored().collect()
    caught, alarms = (sum(r.label == y and r.score >= 0.5 for r in scored) for y in (1, 0))
    assert len(columns) == 7 and sums == {(len(scored), sum(r.label for r in scored), caught, alarms)}


def test_scoring_uses_its_own_threshold(spark, run):
    run.evaluate_many([{"threshold": 0.7}, {"threshold": 0.3}])
    for settings in (None, {"threshold": 0.7}):
        limit = (settings or {"threshold": 0.5})["threshold"]
        assert all(r.prediction == (r.score >= limit) for r in experiment.score_rows(run, run.ingest(), settings).collect())
