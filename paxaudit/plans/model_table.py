"""Named jobs over the model table and the tuning log: sampling, perturbation, CV logs, recourse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cv_logs as cv
from ..operators import perturb as pt
from ..operators import profile as pr
from ..operators import recourse as rc
from ..operators import sampling as sm
from ..session import read_table, scratch_path
from .profiling import training_rows

SEED = 42
PERTURB_RATE = 0.05
NOISE_LEVEL = 0.05


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_rows")


def class_balancing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both label classes undersampled to the minority size; the balanced table is written out."""
    balanced = sm.balance_classes(_rows(spark, data_dir), "liked", "row_id", SEED)
    path = scratch_path(spark, "balanced")
    balanced.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def stratified_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20% class-stratified sample with exact per-class sizes."""
    return sm.stratified_sample(_rows(spark, data_dir), 0.2, "liked", "row_id", SEED)


def holdout_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 90/10 tuning/holdout split; the two parts are written as tables."""
    split = sm.stratified_split(_rows(spark, data_dir), 0.1, "liked", "row_id", SEED)
    path = scratch_path(spark, "split")
    split.write.mode("error").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("row_id", "liked", "split")


def stratified_folds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled, label-stratified folds (seed 42)."""
    return sm.stratified_folds(_rows(spark, data_dir), 5, "liked", "row_id", SEED).select("row_id", "liked", "fold")


def random_subsample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform sample of at most 5,000 rows."""
    return sm.sample_n(_rows(spark, data_dir), 5000, "row_id", SEED)


def _rating_cols(df: DataFrame) -> list[str]:
    return [r.column_name for r in pr.rating_columns(df).collect() if r.is_rating]


def rating_shift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-to-5 ratings moved one step with probability 0.05, before and after."""
    df = _rows(spark, data_dir)
    cols = _rating_cols(df)
    return pt.before_after_long(df, {c: pt.shift_rating(c, PERTURB_RATE, SEED) for c in cols})


def binary_flip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicability flags flipped with probability 0.05, before and after."""
    df = _rows(spark, data_dir)
    cols = [c for c in df.columns if c.endswith("_is_applicable")]
    return pt.before_after_long(df, {c: pt.flip_binary(c, PERTURB_RATE, SEED) for c in cols})


def missing_injection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature cell blanked with probability 0.05: was and is NULL."""
    df = _rows(spark, data_dir)
    cols = pr.feature_columns(df)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).isNull().alias("was_null"),
            pt.inject_missing(c, PERTURB_RATE, SEED).isNull().alias("is_null"),
        )
        for c in cols
    ]
    return df.select("row_id", F.explode(F.array(*items)).alias("s")).select("row_id", "s.*")


def category_replacement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical cells replaced with probability 0.05 by a uniform training category."""
    df = _rows(spark, data_dir)
    cats = pr.categorical_features(df)
    train = training_rows(spark, data_dir)
    domains = pr.category_domains(train, cats)
    return pt.replace_categories_long(df, domains, cats, PERTURB_RATE, SEED)


def numeric_stds(train: DataFrame, cols: list[str]) -> dict[str, float]:
    """Population standard deviation of each column over the training rows."""
    if not cols:
        return {}
    row = train.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in cols}


def numeric_noise_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous features with Gaussian noise of 0.05 training standard deviations."""
    df = _rows(spark, data_dir)
    cols = [c for c in pr.numeric_features(df) if not c.endswith("_is_applicable")]
    stds = numeric_stds(training_rows(spark, data_dir), cols)
    return pt.before_after_long(df, {c: pt.add_noise(c, NOISE_LEVEL, stds[c], SEED) for c in cols})


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_scores")


def cv_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, candidate and metric: mean, population std, rank and the run's winner."""
    return cv.cv_summary(_scores(spark, data_dir))


CV_SUMMARY_SQL = """
WITH a AS (
  SELECT run_id, candidate, metric, first(model) AS model, first(params) AS params, count(*)::INTEGER AS n_folds,
    CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN avg(value) END AS mean_value,
    CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN stddev_pop(value) END AS std_value,
    avg(fit_seconds) AS mean_fit_seconds, avg(score_seconds) AS mean_score_seconds
  FROM fold_scores GROUP BY run_id, candidate, metric),
r AS (
  SELECT *, CASE WHEN mean_value IS NOT NULL THEN
      (1 + (SELECT count(*) FROM a b WHERE b.run_id = a.run_id AND b.metric = a.metric AND b.mean_value > a.mean_value))::INTEGER END AS rank
  FROM a),
w AS (
  SELECT run_id, candidate AS best FROM (
    SELECT run_id, candidate, row_number() OVER (PARTITION BY run_id ORDER BY mean_value DESC, candidate) AS k
    FROM a WHERE metric = 'f1_macro' AND mean_value IS NOT NULL) WHERE k = 1)
SELECT r.run_id, candidate, metric, model, params, n_folds, mean_value, std_value, rank, mean_fit_seconds, mean_score_seconds,
  coalesce(candidate = w.best, false) AS is_best
FROM r LEFT JOIN w ON r.run_id = w.run_id
"""


def param_vote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the candidate that wins the most folds on macro F1."""
    return cv.vote_params(_scores(spark, data_dir))


PARAM_VOTE_SQL = """
WITH s AS (SELECT * FROM fold_scores WHERE metric = 'f1_macro' AND value IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, fold ORDER BY value DESC, candidate) AS k FROM s) WHERE k = 1),
t AS (SELECT run_id, candidate, first(model) AS model, first(params) AS params, count(*)::INTEGER AS wins, avg(value) AS mean_winning_f1
      FROM w GROUP BY run_id, candidate)
SELECT run_id, model, candidate, params, wins, mean_winning_f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY wins DESC, mean_winning_f1 DESC, candidate) AS k FROM t) WHERE k = 1
"""


def performance_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One performance row per model from its latest run, written to a new location."""
    table = cv.latest_performance(cv.run_performance(_scores(spark, data_dir)))
    path = scratch_path(spark, "performance")
    table.write.mode("error").parquet(path)
    return spark.read.parquet(path)


PERFORMANCE_UPSERT_SQL = f"""
WITH s AS ({CV_SUMMARY_SQL}),
b AS (SELECT * FROM s WHERE is_best),
p AS (SELECT run_id, first(model) AS model, first(candidate) AS candidate, first(params) AS params,
        max(mean_value) FILTER (WHERE metric = 'accuracy') AS mean_cv_accuracy,
        max(mean_value) FILTER (WHERE metric = 'balanced_accuracy') AS mean_cv_balanced_accuracy,
        max(mean_value) FILTER (WHERE metric = 'f1_macro') AS mean_cv_f1_macro,
        max(mean_value) FILTER (WHERE metric = 'f1_weighted') AS mean_cv_f1_weighted,
        max(mean_value) FILTER (WHERE metric = 'precision_macro') AS mean_cv_precision_macro,
        max(mean_value) FILTER (WHERE metric = 'recall_macro') AS mean_cv_recall_macro
      FROM b GROUP BY run_id),
f AS (SELECT run_id, max(finished_at) AS finished_at FROM fold_scores GROUP BY run_id),
j AS (SELECT p.model, p.run_id, f.finished_at, p.candidate, p.params, mean_cv_accuracy, mean_cv_balanced_accuracy,
        mean_cv_f1_macro, mean_cv_f1_weighted, mean_cv_precision_macro, mean_cv_recall_macro
      FROM p JOIN f ON p.run_id = f.run_id)
SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY finished_at DESC, run_id DESC) AS k FROM j) WHERE k = 1
"""


def model_performance_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and run, the winner's mean CV metrics in finish order, with the macro-F1 change per run."""
    return cv.performance_history(cv.run_performance(_scores(spark, data_dir)))


MODEL_PERFORMANCE_HISTORY_SQL = (
    PERFORMANCE_UPSERT_SQL[: PERFORMANCE_UPSERT_SQL.rindex("SELECT * EXCLUDE (k)")]
    + """SELECT *, (row_number() OVER h)::INTEGER AS run_seq, mean_cv_f1_macro - lag(mean_cv_f1_macro) OVER h AS f1_macro_change
FROM j WINDOW h AS (PARTITION BY model ORDER BY finished_at, run_id)
"""
)

RECOURSE_FEATURES = ("restrooms", "signage", "staff_courtesy")


def cheapest_recourse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per respondent, the cheapest chain of rating changes that makes the rule-based scorer positive."""
    df = _rows(spark, data_dir)
    transitions = read_table(spark, data_dir, "transitions")
    return rc.cheapest_recourse(df, list(RECOURSE_FEATURES), transitions, rc.sum_at_least(12.0))
