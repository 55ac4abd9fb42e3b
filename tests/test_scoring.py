import pytest

from oracle import assert_same, data_dir, duck
from rarecast.operators import evaluate as E
from rarecast.plans import experiment, scoring as Q

JOBS = [
    (Q.evaluate_fixed_score, Q.EVALUATE_FIXED_SCORE_SQL, False),
    (Q.confusion_matrix, Q.CONFUSION_MATRIX_SQL, False),
    (Q.classification_report, Q.CLASSIFICATION_REPORT_SQL, False),
    (Q.threshold_sweep, Q.THRESHOLD_SWEEP_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scoring_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    failures = []
    for job, sql, ordered in JOBS:
        try:
            assert_same(job(spark, folder), con, sql, ordered=ordered)
        except Exception as e:
            failures.append(f"{job.__name__}: {str(e)[:400]}")
    assert not failures, "\n".join(failures)


def _hand_scores(spark):
    rows = [(1, 0.9), (1, 0.5), (1, 0.2), (0, 0.6), (0, 0.5), (0, 0.3), (0, 0.1), (0, 0.1)]
    return spark.createDataFrame(rows, "label int, score double")


def test_hand_worked_metrics(spark):
    r = E.evaluate(_hand_scores(spark), "label", "score", 0.5).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (2, 1, 2, 3)
    assert round(r.recall, 6) == 0.666667 and r.precision == 0.5
    assert round(r.f1, 6) == 0.571429 and r.accuracy == 0.625
    assert round(r.roc_auc, 6) == 0.7


def test_zero_denominators(spark):
    r = E.evaluate(_hand_scores(spark), "label", "score", 0.95).first()
    assert r.precision == 0.0 and r.f1 == 0.0


def test_auc_matches_pairwise_count_on_many_ranges(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.random() < 0.2 and 1 or 0, round(rng.random(), 2)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    got = E.roc_auc(df, "label", "score").first()[0]
    assert abs(got - brute) < 1e-12


def test_sweep_recall_never_falls(spark):
    rows = E.threshold_sweep(_hand_scores(spark), "label", "score").collect()
    recalls = [r.recall for r in rows]
    assert recalls == sorted(recalls)
    assert [r.predicted_pos for r in rows] == [1, 2, 4, 5, 6, 8]


def test_scoring_reads_the_stored_wide_table(spark, monkeypatch):
    folder = data_dir("sf0.001")
    accidents = experiment.Experiment(spark, folder).ingest().count()
    # A second assembly would fail.
    monkeypatch.setattr(experiment, "wide_table", None)
    assert experiment.score_accidents(spark, folder).count() == accidents
    assert sum(r.n for r in experiment.score_drift_by_year(spark, folder).collect()) <= accidents
