"""The experiment: ingest, prepare, then train and evaluate, handing over stored outputs.

Each stage writes its outputs under one run folder and finishes by writing a
commit marker. A rerun reuses a stage whose marker exists and redoes, from
scratch and with overwrite, a stage whose marker is missing, so an interrupted
run resumes without appending to half-written output. A run folder belongs to
one input folder. Any stage failure is raised as one ``StageError`` naming the
stage.

Trained models are kept per training settings (everything but the threshold),
so runs that differ only in threshold share one fitted model. The threshold
stays with the run: its settings and its run record hold it.
"""

from __future__ import annotations

import hashlib
import json
import logging
import pathlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    GBTClassificationModel, LogisticRegressionModel, RandomForestClassificationModel,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.operators import evaluate as E
from rarecast.operators.ordered import running_totals
from rarecast.operators import train as M
from rarecast.operators.cleaning import CleanerModel
from rarecast.operators.encode import FeatureEncoderModel
from rarecast.operators.profile import value_counts
from rarecast.plans import recipe as R
from rarecast.plans.ingest import wide_table
from rarecast.plans.preparation import fit_cleaner, prepare, training_rows
from rarecast.session import shared_root, stored
from rarecast.sources import artifacts as A
from rarecast.sources.tables import Tables, found_format, table_path

log = logging.getLogger(__name__)

MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "gradient_boosting": GBTClassificationModel,
}
METRICS = ["recall_fatal", "precision_fatal", "f1_fatal", "roc_auc", "accuracy"]
METRIC_COLUMNS = ["model_name", *METRICS, "threshold"]


class StageError(RuntimeError):
    """A stage of the experiment failed; ``stage`` names it."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
        self.cause = cause


def settings_with_defaults(settings: dict | None) -> dict:
    merged = dict(R.DEFAULT_SETTINGS)
    merged.update(settings or {})
    if merged["model"] not in R.MODEL_NAMES:
        raise ValueError(f"Unknown model: {merged['model']}")
    return merged


def training_key(settings: dict) -> str:
    """Identity of a fitted model: every setting except the threshold."""
    core = {k: v for k, v in settings.items() if k != "threshold"}
    return hashlib.md5(json.dumps(core, sort_keys=True, default=str).encode()).hexdigest()[:16]


RUN_ROOT_SETTING = "spark.rarecast.runRoot"
INPUT_TABLES = ["accidents", "accident_node", "road_node", "vehicle_info", "person_info"]


def code_fingerprint() -> str:
    """Digest of the source that experiments run, so changed code never reuses old stage outputs."""
    package = pathlib.Path(__file__).resolve().parents[1]
    h = hashlib.md5()
    for folder in ("functions", "operators", "plans", "sources"):
        for path in sorted((package / folder).glob("*.py")):
            h.update(path.read_bytes())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Digest of the input tables' sizes and modification times (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in INPUT_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name, found_format(spark, tables_dir, name)))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append(f"{name}:missing")
            continue
        summary = fs.getContentSummary(p)
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:"
                     f"{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.md5("|".join(parts).encode()).hexdigest()


def run_folder(spark: SparkSession, tables_dir: str) -> str:
    """The run folder of an input folder, the input files and the library code.

    It lies under ``spark.rarecast.runRoot`` when that is set, else under the
    shared root, so a rerun in a new session finds and resumes earlier stages,
    while changed inputs or changed code start a new folder.
    """
    ident = "|".join([tables_dir.rstrip("/"), input_fingerprint(spark, tables_dir),
                      code_fingerprint()])
    tag = hashlib.md5(ident.encode()).hexdigest()[:16]
    root = spark.conf.get(RUN_ROOT_SETTING, None) or f"{shared_root(spark)}/runs"
    return f"{root.rstrip('/')}/{tag}"


def rounded_metrics(row, settings: dict) -> dict:
    """The reported metrics of an evaluation row, with the run's threshold."""
    return {name: round(row[name.removesuffix("_fatal")], 4) for name in METRICS} | {"threshold": float(settings["threshold"])}


class Experiment:
    """The three stages over one input folder, with resumable stored outputs."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 resume: bool = True, clean_by_training_rows: bool = False):
        """With ``clean_by_training_rows`` test rows have no part in the cleaning statistics."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.clean_by_training_rows = clean_by_training_rows
        self.out = (out_dir or run_folder(spark, tables_dir)).rstrip("/")
        if clean_by_training_rows:
            self.out += "/clean-by-training-rows"
        self.resume = resume

    def _stage(self, name: str, marker: str, work):
        if self.resume and A.complete(self.spark, marker):
            log.info("stage %s: reusing %s", name, marker)
            return A.read_marker(self.spark, marker)
        try:
            payload = work() or {}
            A.write_marker(self.spark, marker, payload)
            return payload
        except StageError:
            raise
        except Exception as e:
            raise StageError(name, e) from e

    # ---- stage 1 ----
    @property
    def wide_path(self) -> str:
        return f"{self.out}/wide"

    def ingest(self) -> DataFrame:
        def work():
            wide = wide_table(Tables(self.spark, self.tables_dir))
            wide.write.mode("overwrite").parquet(self.wide_path)
            stored = self.spark.read.parquet(self.wide_path)
            shape = {"rows": stored.count(), "columns": len(stored.columns)}
            log.info("wide table: %(rows)d rows, %(columns)d columns", shape)
            return shape
        self._stage("ingest", f"{self.out}/_ingest_done", work)
        return self.spark.read.parquet(self.wide_path)

    # ---- stage 2 ----
    @property
    def prepared(self) -> str:
        return f"{self.out}/prepared"

    def prepare(self):
        wide = self.ingest()

        def work():
            cleaner = fit_cleaner(training_rows(wide) if self.clean_by_training_rows else wide)
            cleaner.write().overwrite().save(f"{self.prepared}/cleaner")
            cleaner.transform(wide).write.mode("overwrite").parquet(f"{self.prepared}/cleaned")
            cleaned = self.spark.read.parquet(f"{self.prepared}/cleaned")
            _, _, _, sizes = prepare(self.spark, cleaned, self.prepared)
            return sizes
        sizes = self._stage("prepare", f"{self.out}/_prepare_done", work)
        log.info("split sizes: %s", sizes)
        return self.splits()

    def splits(self):
        train = self.spark.read.parquet(f"{self.prepared}/train")
        test = self.spark.read.parquet(f"{self.prepared}/test")
        return train, test

    def cleaner(self) -> CleanerModel:
        return CleanerModel.load(f"{self.prepared}/cleaner")

    def encoder(self) -> FeatureEncoderModel:
        return FeatureEncoderModel.load(f"{self.prepared}/encoder")

    # ---- stage 3 ----
    def model_dir(self, settings: dict) -> str:
        return f"{self.out}/models/{training_key(settings)}"

    def keep(self, settings: dict) -> tuple[list[int], int]:
        """The positions of the features that these settings use, and the number of all."""
        enc = self.encoder()
        names = enc.feature_names()
        return M.keep_features(names, enc.source_of(), settings.get("drop_columns")), len(names)

    def fit(self, settings: dict | None = None, fitted: tuple | None = None) -> dict:
        """Fit (or reuse) the model of these training settings and score the test split.

        ``fitted`` is what ``train.fit`` returned for them, if it has run.
        """
        settings = settings_with_defaults(settings)
        train, test = self.prepare()
        folder = self.model_dir(settings)

        def work():
            keep, n_features = self.keep(settings)
            model, name, weights = fitted or M.fit(train, settings, R.LABEL, keep, n_features)
            model.write().overwrite().save(f"{folder}/model")
            scored = M.score(model, test, keep, n_features).select(
                R.KEY, F.col(R.LABEL).alias("label"), "score")
            scored.write.mode("overwrite").parquet(f"{folder}/scored")
            params = {p.name: v for p, v in model.extractParamMap().items()}
            return {"model": settings["model"], "model_name": name, "keep": keep,
                    "n_features": n_features, "weights": {str(k): v for k, v in weights.items()},
                    "parameters": {k: str(v) for k, v in params.items()}}
        return self._stage("train", f"{folder}/_done", work)

    def model(self, settings: dict | None = None):
        settings = settings_with_defaults(settings)
        return MODEL_CLASSES[settings["model"]].load(f"{self.model_dir(settings)}/model")

    def scored(self, settings: dict | None = None) -> DataFrame:
        settings = settings_with_defaults(settings)
        return self.spark.read.parquet(f"{self.model_dir(settings)}/scored")

    def evaluate(self, settings: dict | None = None, log_run: bool = True,
                 show: bool = True) -> dict:
        """Metrics of the fitted model on the test split at the settings' threshold."""
        settings = settings_with_defaults(settings)
        info = self.fit(settings)
        threshold = float(settings["threshold"])
        try:
            return self._report(info, settings, threshold, log_run, show)
        except Exception as e:
            raise StageError("evaluate", e) from e

    def _report(self, info: dict, settings: dict, threshold: float, log_run: bool, show: bool) -> dict:
        scored = self.scored(settings)
        row = E.evaluate(scored, "label", "score", threshold).first()
        metrics = rounded_metrics(row, settings)
        if show:
            print(f"{info['model_name']}, threshold {threshold}")
            pred = scored.withColumn("prediction", E.predict(F.col("score"), threshold))
            E.confusion_matrix(pred, "label", "prediction").show()
            E.classification_report(pred, "label", "prediction", R.CLASS_NAMES).show()
        if log_run:
            A.append_run(self.spark, f"{self.out}/runs", info["model_name"], metrics,
                         settings.get("drop_columns") or [], info["parameters"],
                         training_key(settings))
        return {"model_name": info["model_name"], **metrics}

    def fit_many(self, settings_list: list[dict], workers: int = 4) -> list[dict]:
        """Fit distinct models as concurrent Spark jobs. Settings that share a training key share one fit."""
        full = [settings_with_defaults(s) for s in settings_list]
        self.prepare()
        distinct = {training_key(s): s for s in full}
        together = self._fit_together(distinct)
        with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
            fitted = dict(zip(distinct, pool.map(lambda k: self.fit(distinct[k], together.get(k)), distinct)))
        return [fitted[training_key(s)] for s in full]

    def _fit_together(self, distinct: dict[str, dict]) -> dict[str, tuple]:
        """Fits of the logistic regressions that differ only in the columns dropped, by training key."""
        groups: dict[str, list[str]] = {}
        for key, s in distinct.items():
            done = self.resume and A.complete(self.spark, f"{self.model_dir(s)}/_done")
            if s["model"] == "logistic_regression" and not done:
                groups.setdefault(training_key({**s, "drop_columns": []}), []).append(key)
        fits = {}
        try:
            for keys in groups.values():
                if len(keys) > 1:
                    keeps, sizes = zip(*[self.keep(distinct[k]) for k in keys])
                    fits |= zip(keys, M.fit_subsets(self.splits()[0], distinct[keys[0]], R.LABEL, list(keeps), sizes[0]))
        except Exception as e:
            raise StageError("train", e) from e
        return fits

    def evaluate_many(self, settings_list: list[dict], workers: int = 4) -> list[dict]:
        """Evaluate several settings after fitting their models together.

        Run records are appended one at a time, in the order given.
        """
        self.fit_many(settings_list, workers)
        return [self.evaluate(s, show=False) for s in settings_list]

    def run(self, settings: dict | None = None) -> DataFrame:
        """All three stages; the single metrics row."""
        result = self.evaluate(settings)
        return metrics_frame(self.spark, [result])


def metrics_frame(spark: SparkSession, rows: list[dict], columns=None) -> DataFrame:
    columns = columns or METRIC_COLUMNS
    schema = ", ".join(f"{c} {'string' if c == 'model_name' else 'double'}" for c in columns)
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)


# ---- named jobs -------------------------------------------------------------

def run_experiment_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, prepare, train and evaluate with the default settings."""
    return Experiment(spark, tables_dir).run()


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default classifier on the encoded training split and evaluate it."""
    return Experiment(spark, tables_dir).run(R.DEFAULT_SETTINGS)


def _single_model(spark, tables_dir, model):
    row = Experiment(spark, tables_dir).evaluate({"model": model, "threshold": 0.5})
    return metrics_frame(spark, [row], METRIC_COLUMNS[:-1])


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted forest of 100 trees, evaluated on the test split."""
    return _single_model(spark, tables_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted boosting of 100 depth-3 stages, evaluated on the test split."""
    return _single_model(spark, tables_dir, "gradient_boosting")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression, intercept at position 0."""
    exp = Experiment(spark, tables_dir)
    settings = settings_with_defaults({"model": "logistic_regression"})
    info = exp.fit(settings)
    model = exp.model(settings)
    names = exp.encoder().feature_names()
    kept = [names[i] for i in info["keep"]]
    coef = model.coefficients.toArray().tolist()
    rows = [(0, "intercept", float(model.intercept))]
    rows += [(i + 1, n, float(c)) for i, (n, c) in enumerate(zip(kept, coef))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three model kinds on one shared split, side by side; the best AUC flagged."""
    exp = Experiment(spark, tables_dir)
    rows = exp.evaluate_many([{"model": m, "threshold": 0.5} for m in R.MODEL_NAMES])
    best = sorted(rows, key=lambda r: (-r["roc_auc"], r["model_name"]))[0]["model_name"]
    for r in rows:
        r["best"] = r["model_name"] == best
    return spark.createDataFrame(
        [tuple(r[c] for c in METRIC_COLUMNS[:-1]) + (r["best"],) for r in rows],
        "model_name string, recall_fatal double, precision_fatal double, f1_fatal double, "
        "roc_auc double, accuracy double, best boolean")


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the default model without each source column in turn."""
    exp = Experiment(spark, tables_dir)
    results = exp.evaluate_many([{}] + [{"drop_columns": [c]} for c in R.FEATURES])
    base = results[0]
    rows = [(None, base["roc_auc"], base["recall_fatal"], base["precision_fatal"], 0.0)]
    for col, r in zip(R.FEATURES, results[1:]):
        rows.append((col, r["roc_auc"], r["recall_fatal"], r["precision_fatal"],
                     r["roc_auc"] - base["roc_auc"]))
    return spark.createDataFrame(rows, "dropped_column string, roc_auc double, recall_fatal double, "
                                       "precision_fatal double, roc_auc_change double")


SWEEP_THRESHOLDS = [0.3, 0.5, 0.7]


def config_sweep(spark: SparkSession, tables_dir: str, settings_list: list[dict] | None = None) -> DataFrame:
    """Metrics for several settings; settings that differ only in threshold share a model."""
    exp = Experiment(spark, tables_dir)
    if settings_list is None:
        settings_list = [{"model": m, "threshold": t} for m in R.MODEL_NAMES for t in SWEEP_THRESHOLDS]
    rows = exp.evaluate_many(settings_list)
    return metrics_frame(spark, rows)


def prepare_without_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training data whose cleaning statistics and encoder come from training rows alone.

    Test rows then have no part in any number that training sees, so the test metrics are honest. Both
    splits, the cleaning statistics and the encoder are stored in the run folder.
    """
    train, test = Experiment(spark, tables_dir, clean_by_training_rows=True).prepare()
    return train.unionByName(test).select(R.KEY, "split", R.LABEL, "features")


def metrics_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows, fatal ones, those caught and false alarms for each value of each category.

    Values are those before cleaning, and null is one of them. Shows where the default model misses fatal
    accidents or raises false alarms.
    """
    exp = Experiment(spark, tables_dir)
    settings = settings_with_defaults(None)
    exp.fit(settings)
    fatal = F.col("label") == 1
    flagged = E.predict(F.col("score"), float(settings["threshold"])) == 1
    rows = exp.scored(settings).join(exp.ingest().select(R.KEY, *R.SEGMENTS), R.KEY)
    counts = value_counts(rows, R.SEGMENTS, keep_nulls=True, extra={
        name: condition.cast("long") for name, condition in (
            ("n_fatal", fatal), ("n_caught", fatal & flagged), ("n_false_alarms", ~fatal & flagged))})
    caught, alarms = F.col("n_caught"), F.col("n_false_alarms")
    return counts.select("*", E.ratio(caught, F.col("n_fatal")).alias("recall_fatal"),
                         E.ratio(caught, caught + alarms).alias("precision_fatal"))


# ---- scoring with saved state -------------------------------------------------

def score_rows(exp: "Experiment", wide: DataFrame, settings: dict | None = None, also: tuple = ()) -> DataFrame:
    """Score wide rows with the saved cleaning state, encoder and model of a run.

    Cleaning runs in scoring mode: rows with an invalid weekday or severity are
    kept, the saved statistics fill gaps, and the label is null when the
    severity is not a valid integer. The settings' threshold decides the prediction.
    ``also`` names further columns of the cleaned rows to return.
    """
    settings = settings_with_defaults(settings)
    info = exp.fit(settings)
    cleaner = exp.cleaner().scoring()
    encoder = exp.encoder()
    model = exp.model(settings)
    encoded = encoder.transform(cleaner.transform(wide))
    scored = M.score(model, encoded, info["keep"], info["n_features"])
    threshold = float(settings["threshold"])
    return scored.select(R.KEY, F.col(R.LABEL).cast("int").alias("label"), "score",
                         E.predict(F.col("score"), threshold).alias("prediction"), *also)


def score_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal probability and prediction for every current accident, from saved state."""
    exp = Experiment(spark, tables_dir)
    out = f"{exp.out}/scores"
    score_rows(exp, exp.ingest()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reload_and_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the test rows at evaluation time against scores from reloaded state."""
    exp = Experiment(spark, tables_dir)
    settings = settings_with_defaults(None)
    info = exp.fit(settings)
    saved = exp.scored(settings).select(R.KEY, F.col("score").alias("score_saved"))
    cleaned = spark.read.parquet(f"{exp.prepared}/cleaned")
    test_keys = spark.read.parquet(f"{exp.prepared}/test").select(R.KEY)
    rows = cleaned.join(test_keys, R.KEY, "left_semi")
    encoder = FeatureEncoderModel.load(f"{exp.prepared}/encoder")
    model = MODEL_CLASSES[settings["model"]].load(f"{exp.model_dir(settings)}/model")
    again = M.score(model, encoder.transform(rows), info["keep"], info["n_features"])
    return saved.join(again.select(R.KEY, F.col("score").alias("score_reloaded")), R.KEY)


def decile_of(scored: DataFrame, key: str, score: str = "score", groups: int = 10) -> DataFrame:
    """Add ``decile``: rows ordered by score (descending, ties by key) cut into equal groups.

    Group sizes differ by at most one, the larger groups first. Ranks come from
    distributed running totals, not a single-task window.
    """
    n = scored.count()
    ranked = running_totals(scored, [F.col(score).desc(), F.col(key).asc()], {"_rank": F.lit(1)})
    q, rem = divmod(n, groups)
    r = F.col("_rank")
    big = rem * (q + 1)
    decile = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(
        F.floor((r - big - 1) / F.lit(max(q, 1))) + rem + 1)
    return ranked.withColumn("decile", decile.cast("int")).drop("_rank")


def deciles(scored: DataFrame, key: str, label: str = "label", score: str = "score",
            groups: int = 10) -> DataFrame:
    """Per decile of score: rows, fatal rows and the score range."""
    return (decile_of(scored, key, score, groups)
            .groupBy("decile").agg(F.count(F.lit(1)).alias("n"),
                                   F.count_if(F.col(label) == 1).alias("n_fatal"),
                                   F.min(score).alias("min_score"), F.max(score).alias("max_score"))
            .orderBy("decile"))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles of test-split scores with the fatal count in each."""
    exp = Experiment(spark, tables_dir)
    exp.fit(None)
    return deciles(exp.scored(None), R.KEY)


class FatalRecall(Evaluator):
    """Recall of class 1 when the positive probability is at least ``threshold``."""

    def __init__(self, labelCol: str = R.LABEL, threshold: float = 0.5):
        super().__init__()
        self.labelCol = labelCol
        self.threshold = threshold

    def _evaluate(self, dataset: DataFrame) -> float:
        p = vector_to_array(F.col("probability")).getItem(1)
        y = F.col(self.labelCol)
        row = dataset.agg(F.count_if((y == 1) & (p >= self.threshold)).alias("tp"),
                          F.count_if(y == 1).alias("pos")).first()
        return row["tp"] / row["pos"] if row["pos"] else 0.0

    def isLargerBetter(self) -> bool:
        return True


# Tree counts ascend.
SEARCH_GRID = {
    "logistic_regression": {"C": [0.1, 1.0, 10.0]},
    "random_forest": {"n_estimators": [25, 50, 100]},
}


def grid_scores(train: DataFrame, test: DataFrame, settings: dict, param: str, values: list, n_features: int) -> list[DataFrame]:
    """The test rows with the ``probability`` that each value's model gives them.

    A larger forest is the next smaller one with further trees, so no tree is trained twice. Its
    probability is the mean over all its trees.
    """
    out, grown, total = [], 0, F.lit(0.0)
    for i, value in enumerate(values):
        own = {**settings, param: value}
        if param == "n_estimators":
            own |= {param: value - grown, "random_state": settings["random_state"] + grown}
        model, _, _ = M.fit(train, own, R.LABEL, None, n_features)
        test = M.score(model, test, None, n_features, f"_score{i}")
        p = F.col(f"_score{i}")
        if param == "n_estimators":
            total += p * (value - grown)
            grown, p = value, total / value
        out.append(test.withColumn("probability", array_to_vector(F.array(1 - p, p))))
    return out


def hyperparameter_search(spark: SparkSession, tables_dir: str, folds: int = 3,
                          metric: str = "roc_auc") -> DataFrame:
    """Cross-validate penalty strength and tree counts on the training split.

    Folds are a seeded split of the training rows. Each setting's mean fold
    score is reported, by ROC AUC (``metric='roc_auc'``) or by fatal recall at
    the 0.5 inclusive threshold (``metric='recall_fatal'``), and the best
    setting per model kind is flagged.
    """
    if metric == "roc_auc":
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability",
                                                  labelCol=R.LABEL, weightCol=M.WEIGHT,
                                                  metricName="areaUnderROC", numBins=0)
    elif metric == "recall_fatal":
        evaluator = FatalRecall(R.LABEL, 0.5)
    else:
        raise ValueError(f"unknown metric: {metric}")
    exp = Experiment(spark, tables_dir)
    train, _ = exp.prepare()
    n_features = len(exp.encoder().feature_names())
    weights = M.class_weights(train, R.LABEL, "balanced")
    rows = stored(train.withColumn(M.WEIGHT, M.weight_column(R.LABEL, weights))
                  .withColumn("_fold", F.floor(F.rand(42) * folds)), "folds")
    fold_weight = (rows.agg(F.sum(M.WEIGHT)).first()[0] or 1.0) * (folds - 1) / folds

    def fold_metrics(job: tuple[str, int]) -> list[float]:
        kind, fold = job
        (param, values), = SEARCH_GRID[kind].items()
        settings = settings_with_defaults({"model": kind, "class_weight": weights})
        part, held = rows.where(F.col("_fold") != fold), rows.where(F.col("_fold") == fold)
        if param == "C":
            # All folds have the same penalty, that of their average weight.
            share = fold_weight / (part.agg(F.sum(M.WEIGHT)).first()[0] or 1.0)
            values = [c * share for c in values]
        scored = grid_scores(part, held, settings, param, values, n_features)
        return [evaluator.evaluate(s) for s in scored]

    jobs = [(kind, fold) for kind in SEARCH_GRID for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=2) as pool:
        found = dict(zip(jobs, pool.map(fold_metrics, jobs)))
    out = []
    for kind, grid in SEARCH_GRID.items():
        (param, values), = grid.items()
        means = [sum(found[kind, fold][i] for fold in range(folds)) / folds for i in range(len(values))]
        best = max(range(len(values)), key=lambda i: (means[i], -i))
        out += [(R.MODEL_NAMES[kind], param, float(v), metric, means[i], i == best) for i, v in enumerate(values)]
    return spark.createDataFrame(out, "model_name string, parameter string, value double, "
                                      "metric string, cv_score double, best boolean")


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fatal score against the observed fatal share in each score decile of the test split.

    Well-calibrated scores have a mean close to the observed share; class
    weighting pushes scores up, which this table makes visible.
    """
    exp = Experiment(spark, tables_dir)
    exp.fit(None)
    return (decile_of(exp.scored(None), R.KEY)
            .groupBy("decile").agg(F.count(F.lit(1)).alias("n"),
                                   F.avg("score").alias("mean_score"),
                                   F.avg("label").alias("fatal_share"))
            .orderBy("decile"))


def score_drift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fatal score, predicted fatal share and observed fatal share per crash year.

    Scores every current accident with the saved state of the default run, so
    a model that holds up over time shows stable gaps between years.
    """
    exp = Experiment(spark, tables_dir)
    scored = score_rows(exp, exp.ingest(), also=("year",)).where(F.col(R.KEY).isNotNull())
    return (scored.withColumn("year", F.col("year").cast("int"))
            .where(F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("n"),
                                 F.avg("score").alias("mean_score"),
                                 F.avg("prediction").alias("predicted_fatal_share"),
                                 F.avg("label").alias("fatal_share"))
            .orderBy("year"))
