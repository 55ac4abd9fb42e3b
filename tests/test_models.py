import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from rarecast.operators import train as M
from rarecast.plans import experiment as X


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("experiment"))
    exp = X.Experiment(spark, data_dir("sf0.001"), out_dir=out)
    exp.evaluate({}, show=False)
    return exp


def _newton(x, y, w, c=1.0, iters=50):
    """Minimise c * sum(w * logloss) + 0.5 * ||beta||^2 with a free intercept."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        grad = c * xa.T @ (w * (p - y)) + pen @ beta
        hess = c * (xa * (w * p * (1 - p))[:, None]).T @ xa + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_matches_newton_solver(spark, run):
    train, _ = run.splits()
    rows = train.select("features", "severity").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.severity for r in rows], dtype=float)
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    beta = _newton(x, y, w)
    model = run.model({})
    got = np.concatenate([[model.intercept], model.coefficients.toArray()])
    assert np.allclose(got, beta, rtol=1e-4, atol=1e-6)


def test_saved_state_rescores_identically(spark, run):
    info = run.fit({})
    saved = {r.accident_no: r.score for r in run.scored({}).collect()}
    cleaned = spark.read.parquet(f"{run.prepared}/cleaned")
    test_keys = spark.read.parquet(f"{run.prepared}/test").select("accident_no")
    rows = cleaned.join(test_keys, "accident_no", "left_semi")
    from rarecast.operators import train as M
    again = M.score(run.model({}), run.encoder().transform(rows), info["keep"], info["n_features"])
    for r in again.collect():
        assert abs(saved[r.accident_no] - r.score) < 1e-12


def test_resume_reuses_stages_and_logs_each_run(spark, run):
    before = spark.read.json(f"{run.out}/runs").count()
    again = X.Experiment(spark, run.tables_dir, out_dir=run.out)
    row = again.evaluate({}, show=False)
    assert row["model_name"] == "Logistic Regression"
    assert spark.read.json(f"{run.out}/runs").count() == before + 1


def test_unknown_model_is_an_error(spark, run):
    with pytest.raises(ValueError):
        run.evaluate({"model": "svm"}, show=False)


def test_drop_columns_by_source_and_unknown(spark, run):
    from rarecast.operators.train import keep_features
    enc = run.encoder()
    names, sources = enc.feature_names(), enc.source_of()
    keep = keep_features(names, sources, ["road_type", "no_such_column"])
    assert all(sources[i] != "road_type" for i in keep)
    assert len(keep) == len(names) - sources.count("road_type")


def test_deciles_sizes(spark):
    rows = [(f"K{i:03d}", i % 7 == 0 and 1 or 0, float(i % 13)) for i in range(103)]
    df = spark.createDataFrame(rows, "accident_no string, label int, score double")
    got = X.deciles(df, "accident_no").collect()
    assert [r.n for r in got] == [11, 11, 11, 10, 10, 10, 10, 10, 10, 10]
    assert sum(r.n_fatal for r in got) == sum(1 for r in rows if r[1] == 1)
    assert got[0].max_score == 12.0


def test_deciles_split_equal_scores(spark):
    rows = [(f"K{i:04d}", 0, 0.5 if i % 2 else i / 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "accident_no string, label int, score double")
    got = {r.accident_no: r.decile for r in X.decile_of(df, "accident_no").collect()}
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert got == {r[0]: i // 100 + 1 for i, r in enumerate(order)}


@pytest.fixture(scope="module")
def run01(spark):
    exp = X.Experiment(spark, data_dir("sf0.01"))
    exp.prepare()
    return exp


def test_forest_keeps_the_place_of_each_row(run):
    train = M.with_vector(run.splits()[0], None, 0)
    est, _ = M.estimator({"model": "random_forest", "n_estimators": 3}, "severity", 1.0)
    assert est.getCacheNodeIds()
    looked_up = est.copy({est.cacheNodeIds: False})
    trees = lambda model: model.toDebugString.split("\n", 1)[1]
    assert trees(est.fit(train)) == trees(looked_up.fit(train))


@pytest.mark.parametrize("model", ["logistic_regression", "random_forest", "gradient_boosting"])
def test_models_beat_chance_on_held_out_rows(spark, run01, model):
    row = run01.evaluate({"model": model}, show=False)
    assert row["roc_auc"] > 0.6
    assert 0.0 <= row["recall_fatal"] <= 1.0 and 0.0 <= row["accuracy"] <= 1.0


def test_threshold_settings_share_one_model(spark, run01):
    rows = run01.evaluate_many([{"threshold": t} for t in (0.3, 0.5, 0.7)])
    assert len({r["roc_auc"] for r in rows}) == 1
    recalls = [r["recall_fatal"] for r in rows]
    assert recalls == sorted(recalls, reverse=True)


def test_scoring_raw_rows_reproduces_evaluation_scores(spark, run01):
    from rarecast.plans.ingest import Tables, wide_table
    wide = wide_table(Tables(spark, data_dir("sf0.01")))
    scored = {r.accident_no: r for r in X.score_rows(run01, wide).collect()}
    assert len(scored) == wide.count()
    for r in run01.scored({}).collect():
        assert abs(scored[r.accident_no].score - r.score) < 1e-12
        assert scored[r.accident_no].label == r.label
    again = {r.accident_no: r.score for r in X.score_rows(run01, wide).collect()}
    assert all(again[k] == v.score for k, v in scored.items())
    assert all(0.0 <= v.score <= 1.0 and v.prediction == int(v.score >= 0.5)
               for v in scored.values())


def test_interrupted_run_resumes_without_appending(spark, tmp_path):
    import os
    out = str(tmp_path / "run")
    first = X.Experiment(spark, data_dir("sf0.001"), out_dir=out)
    first.ingest()
    marker = os.path.join(out, "_ingest_done", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    # Leftover rows from an interrupted preparation, made up for the test.
    spark.createDataFrame([("LEFTOVER", "train", 0, [0.0])],
                          "accident_no string, split string, severity int, features array<double>") \
        .write.parquet(os.path.join(out, "prepared", "train"))
    again = X.Experiment(spark, data_dir("sf0.001"), out_dir=out)
    row = again.evaluate({}, show=False)
    assert os.path.getmtime(marker) == stamp
    train, test = again.splits()
    assert train.where("accident_no = 'LEFTOVER'").count() == 0
    assert train.count() + test.count() == spark.read.parquet(f"{out}/prepared/cleaned").count()
    assert row["model_name"] == "Logistic Regression"


def test_stage_failure_names_the_stage(spark, tmp_path):
    bad = X.Experiment(spark, str(tmp_path / "no_tables"), out_dir=str(tmp_path / "run"))
    with pytest.raises(X.StageError) as err:
        bad.ingest()
    assert err.value.stage == "ingest"


def test_calibration_and_drift_tables(spark, run):
    cal = X.calibration_table(spark, data_dir("sf0.001"))
    rows = cal.collect()
    assert len(rows) == 10
    test_n = run.scored({}).count()
    assert sum(r.n for r in rows) == test_n
    means = [r.mean_score for r in rows]
    assert means == sorted(means, reverse=True)
    drift = X.score_drift_by_year(spark, data_dir("sf0.001")).collect()
    assert all(0.0 <= r.mean_score <= 1.0 for r in drift)
    assert sum(r.n for r in drift) <= ingest_rows(spark)


def ingest_rows(spark):
    from rarecast.plans.ingest import Tables, wide_table
    return wide_table(Tables(spark, data_dir("sf0.001"))).count()


def test_fatal_recall_evaluator(spark):
    from pyspark.ml.linalg import Vectors
    rows = [(1, Vectors.dense([0.5, 0.5])), (1, Vectors.dense([0.8, 0.2])),
            (0, Vectors.dense([0.1, 0.9])), (1, Vectors.dense([0.3, 0.7]))]
    df = spark.createDataFrame(rows, ["severity", "probability"])
    assert abs(X.FatalRecall().evaluate(df) - 2 / 3) < 1e-12


def test_experiment_reads_csv(spark, run, tmp_path):
    from rarecast.sources.tables import Tables
    from rarecast.sources.text import write_csv
    folder = str(tmp_path / "csv")
    for name in X.INPUT_TABLES:
        write_csv(Tables(spark, run.tables_dir)[name], f"{folder}/{name}.csv")
    row = X.Experiment(spark, folder).evaluate({}, show=False)
    assert row == run.evaluate({}, show=False)


def test_cleaning_statistics_from_training_rows(spark, tmp_path):
    from rarecast.plans.ingest import stored_wide_table
    from rarecast.plans.preparation import fit_cleaner, training_rows
    exp = X.Experiment(spark, data_dir("sf0.001"), out_dir=str(tmp_path / "run"), clean_by_training_rows=True)
    train, test = exp.prepare()
    wide = stored_wide_table(spark, data_dir("sf0.001"))
    keys = {r[0] for r in train.select("accident_no").collect()}
    assert {r[0] for r in training_rows(wide).select("accident_no").collect()} == keys
    # Other speeds in the test rows leave the statistics as they are.
    changed = wide.withColumn("speed_zone", F.when(F.col("accident_no").isin(list(keys)), F.col("speed_zone"))
                              .otherwise("10"))
    saved = exp.cleaner()
    fitted = fit_cleaner(training_rows(changed))
    assert {p.name: v for p, v in fitted.extractParamMap().items()} == {
        p.name: v for p, v in saved.extractParamMap().items()}


def test_model_comparison_and_sweep(spark):
    folder = data_dir("sf0.001")
    models = X.compare_models(spark, folder).collect()
    assert len(models) == 3 and sum(r.best for r in models) == 1
    assert next(r for r in models if r.best).roc_auc == max(r.roc_auc for r in models)
    sweep = X.config_sweep(spark, folder).collect()
    assert len(sweep) == 9
    for m in models:
        rows = sorted((r for r in sweep if r.model_name == m.model_name), key=lambda r: r.threshold)
        assert [r.threshold for r in rows] == X.SWEEP_THRESHOLDS and {r.roc_auc for r in rows} == {m.roc_auc}
        assert [r.recall_fatal for r in rows] == sorted((r.recall_fatal for r in rows), reverse=True)
        assert rows[1].recall_fatal == m.recall_fatal


def test_reloaded_model_and_its_coefficients(spark):
    folder = data_dir("sf0.001")
    scores = X.reload_and_rescore(spark, folder).collect()
    assert scores and all(abs(r.score_saved - r.score_reloaded) < 1e-12 for r in scores)
    rows = X.train_logistic(spark, folder).collect()
    assert [r.position for r in rows] == list(range(len(rows))) and rows[0].feature == "intercept"
    assert [r.feature for r in rows[1:]] == X.Experiment(spark, folder).encoder().feature_names()


def test_ablation_has_a_row_for_each_column(spark):
    from rarecast.plans import recipe as R
    rows = X.feature_ablation(spark, data_dir("sf0.001")).collect()
    assert [r.dropped_column for r in rows] == [None, *R.FEATURES] and len(rows) == 18
    assert all(abs(r.roc_auc_change - (r.roc_auc - rows[0].roc_auc)) < 1e-12 for r in rows)
    assert any(r.roc_auc_change != 0 for r in rows)


def test_search_trains_each_tree_once(spark, monkeypatch):
    rows = spark.createDataFrame([([float(i % 7), float(i % 3)], int(i % 7 > 4), 1.0) for i in range(200)],
                                 "features array<double>, severity int, weight double")
    fit, forests = M.fit, []
    monkeypatch.setattr(M, "fit", lambda *args: forests.append(fit(*args)[0]) or (forests[-1], None, None))
    settings = X.settings_with_defaults({"model": "random_forest"})
    scored = X.grid_scores(rows, rows.limit(1), settings, "n_estimators", [1, 3], 2)
    assert [f.getNumTrees for f in forests] == [1, 2]
    small, large = (s.first() for s in scored)
    assert small.probability[1] == small._score0
    assert abs(large.probability[1] - (large._score0 + 2 * large._score1) / 3) < 1e-12


def test_search_flags_the_best_setting_of_each_model(spark):
    rows = X.hyperparameter_search(spark, data_dir("sf0.001"), folds=2).collect()
    assert len(rows) == 6
    for name in {r.model_name for r in rows}:
        own = [r for r in rows if r.model_name == name]
        assert [r.cv_score for r in own if r.best] == [max(r.cv_score for r in own)]
