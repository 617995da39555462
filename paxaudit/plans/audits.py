"""Named jobs: tuning searches, learning curve, holdout audits and the whole training run."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as au
from ..operators import cv_logs as cv
from ..operators import evaluation as ev
from ..operators import fairness as fa
from ..operators import features as fe
from ..operators import knn
from ..operators import models as mo
from ..operators import profile as pr
from ..operators import roc
from ..operators import sampling as sm
from ..operators import tuning as tu
from ..session import read_table, scratch_path
from .modeling import MODEL_CONFIGS, holdout_rows
from .profiling import training_rows

SEED = 42


def _lr_model(spark: SparkSession, data_dir: str):
    return mo.fit_model(training_rows(spark, data_dir), MODEL_CONFIGS["logistic_regression"])


def permutation_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw features ranked by the holdout macro-F1 drop when shuffled (logistic regression)."""
    model = _lr_model(spark, data_dir)
    return au.permutation_importance(model.pipeline, holdout_rows(spark, data_dir), repeats=5, n_samples=5000, seed=SEED)


def _robustness(spark: SparkSession, data_dir: str, model, train: DataFrame, holdout: DataFrame) -> DataFrame:
    ratings = [r.column_name for r in pr.rating_columns(train).collect() if r.is_rating]
    flags = [c for c in holdout.columns if c.endswith("_is_applicable")]
    cats = pr.categorical_features(holdout)
    domains = pr.category_domains(train, cats)
    return au.robustness_report(model.pipeline, holdout, ratings, flags, cats, domains, seed=SEED)


def robustness_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of the logistic regression under 13 perturbation scenarios."""
    train = training_rows(spark, data_dir)
    model = mo.fit_model(train, MODEL_CONFIGS["logistic_regression"])
    return _robustness(spark, data_dir, model, train, holdout_rows(spark, data_dir))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir)


def grid_search_cv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold scores of seven logistic-regression strengths; the best is refitted and saved."""
    scores, best, model = tu.search(_train(spark, data_dir), tu.logistic_grid(), k=5, seed=SEED)
    path = scratch_path(spark, "grid-search")
    scores.write.mode("error").parquet(f"{path}/fold_scores")
    model.save(f"{path}/model")
    return spark.read.parquet(f"{path}/fold_scores")


def _random_search(spark: SparkSession, data_dir: str, grid: list[tu.Candidate], draws: int, name: str) -> DataFrame:
    """Five-fold scores of seeded draws from a grid; writes them and the refitted best model."""
    scores, best, model = tu.search(_train(spark, data_dir), tu.draw_candidates(grid, draws, SEED), k=5, seed=SEED)
    path = scratch_path(spark, name)
    scores.write.mode("error").parquet(f"{path}/fold_scores")
    model.save(f"{path}/model")
    return spark.read.parquet(f"{path}/fold_scores")


def random_search_cv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold scores of 10 seeded draws from a 27-point boosted-trees grid; best refitted."""
    return _random_search(spark, data_dir, tu.boosted_grid(), 10, "random-search")


def random_forest_random_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold scores of 50 seeded draws from the forest grid; best refitted."""
    return _random_search(spark, data_dir, tu.forest_grid(), 50, "forest-search")


def mlp_random_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold scores of 20 seeded draws from the neural network grid; best refitted."""
    return _random_search(spark, data_dir, tu.network_grid(), 20, "network-search")


def decision_tree_grid_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold scores of 80 single-tree settings; writes them and the refitted best model."""
    train, cands, path = _train(spark, data_dir), tu.tree_grid(), scratch_path(spark, "tree-search")
    tu.tree_fold_scores(train, cands, k=5, seed=SEED).write.mode("error").parquet(f"{path}/fold_scores")
    scores = spark.read.parquet(f"{path}/fold_scores")
    mo.fit_model(train, cands[tu.best_candidate(scores)[0]].config).save(f"{path}/model")
    return scores


def knn_grid_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold scores of 24 nearest-neighbour settings.

    The best one is refitted, which means written down: its settings, the preparation fitted on all
    training rows and their vectors.
    """
    train, cands = _train(spark, data_dir), tu.knn_grid()
    path = scratch_path(spark, "knn-search")
    tu.knn_fold_scores(train, cands, k=5, seed=SEED).write.mode("error").parquet(f"{path}/fold_scores")
    scores = spark.read.parquet(f"{path}/fold_scores")
    best = cands[tu.best_candidate(scores)[0]]
    preparation = fe.feature_pipeline(fe.fit_feature_spec(train))
    preparation.write().save(f"{path}/model/preparation")
    knn.knn_inputs(preparation, train, train)[0].withColumn("params", F.lit(best.params_json)).write.mode("error").parquet(f"{path}/model/neighbours")
    return scores


def nested_cv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-fold quality of a 3-fold inner logistic-regression search, 5 outer folds."""
    res = tu.nested_cv(_train(spark, data_dir), tu.logistic_grid(), 5, 3, SEED, 123).cache()
    # Final parameters by vote over the outer winners (most folds won, then higher inner score).
    votes = res.select(
        F.lit(0).cast("long").alias("run_id"),
        F.lit("logistic_regression").alias("model"),
        "candidate",
        F.col("best_params").alias("params"),
        "fold",
        F.lit("f1_macro").alias("metric"),
        F.col("best_inner_score").alias("value"),
    )
    cv.vote_params(votes).write.mode("error").parquet(scratch_path(spark, "nested-cv-vote"))
    return res.drop("candidate")


def learning_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation macro F1 of the logistic regression at 10 training sizes."""
    return tu.learning_curve(_train(spark, data_dir), MODEL_CONFIGS["logistic_regression"], k=5, seed=SEED)


def audit_holdout(spark: SparkSession, model, train: DataFrame, holdout: DataFrame, out: str, name: str) -> DataFrame:
    """Write every holdout report of a fitted model below ``out``; return ``(report, rows, path)``."""
    scored = mo.score(model.pipeline, holdout, keep=["liked", *fa.DEFAULT_ATTRIBUTES])
    scored = scored.withColumnRenamed("liked", "y_true").withColumn("model", F.lit(name)).cache()
    reports = {
        "binary_metrics": ev.binary_metrics(scored),
        "confusion_matrix": ev.confusion_matrix(scored),
        "classification_report": ev.classification_report(scored),
        "bootstrap_intervals": ev.bootstrap_intervals(scored, 1000, 0.95, SEED),
        "threshold_sweep": ev.threshold_sweep(scored),
        "roc_curve": roc.roc_curve(scored),
        "roc_auc": roc.roc_auc(scored),
        "error_analysis": ev.error_analysis(scored),
        "fairness_by_group": fa.fairness_by_group(scored),
        "permutation_importance": au.permutation_importance(model.pipeline, holdout, 5, 5000, SEED),
    }
    reports["best_threshold"] = ev.best_threshold(reports["threshold_sweep"])
    reports["fairness_gaps"] = fa.fairness_gaps(reports["fairness_by_group"])
    ratings = [r.column_name for r in pr.rating_columns(train).collect() if r.is_rating]
    flags = [c for c in holdout.columns if c.endswith("_is_applicable")]
    cats = pr.categorical_features(holdout)
    reports["robustness"] = au.robustness_report(model.pipeline, holdout, ratings, flags, cats, pr.category_domains(train, cats), SEED)
    rows = []
    for key, df in reports.items():
        path = f"{out}/{key}"
        df.write.mode("error").parquet(path)
        rows.append((key, spark.read.parquet(path).count(), path))
    scored.unpersist()
    return spark.createDataFrame(rows, "report string, n_rows long, path string")


def holdout_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout report of the logistic regression, written out; one row per report."""
    train = training_rows(spark, data_dir)
    model = mo.fit_model(train, MODEL_CONFIGS["logistic_regression"])
    return audit_holdout(spark, model, train, holdout_rows(spark, data_dir), scratch_path(spark, "holdout-audit"), "logistic_regression")


def model_training_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, split 90/10, search, refit, record CV performance and learning curve, audit."""
    out = scratch_path(spark, "training-run")
    rows = read_table(spark, data_dir, "model_rows")
    split = sm.stratified_split(rows, 0.1, "liked", "row_id", SEED).cache()
    tuning = split.filter(F.col("split") == "train").drop("split")
    holdout = split.filter(F.col("split") == "test").drop("split")
    started = time.time()
    scores, best, model = tu.search(tuning, tu.logistic_grid(), k=5, seed=SEED)
    run_id = int(started * 1000)
    log = scores.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit("logistic_regression").alias("model"),
        "candidate",
        "params",
        "fold",
        "metric",
        "value",
        F.lit(None).cast("double").alias("fit_seconds"),
        F.lit(None).cast("double").alias("score_seconds"),
        F.current_timestamp().alias("finished_at"),
    )
    log.write.mode("error").parquet(f"{out}/fold_scores")
    perf = cv.run_performance(spark.read.parquet(f"{out}/fold_scores"))
    perf.write.mode("error").parquet(f"{out}/performance")
    model.save(f"{out}/model")
    tu.learning_curve(tuning, best.config, k=5, seed=SEED).write.mode("error").parquet(f"{out}/learning_curve")
    audit_holdout(spark, model, tuning, holdout, f"{out}/audit", "logistic_regression")
    return spark.read.parquet(f"{out}/performance")
