"""Named evaluation jobs over the holdout predictions table.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns
the report as a DataFrame. The ``*_SQL`` constants state the same reports in DuckDB SQL over
views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluation as ev
from ..operators import fairness as fa
from ..operators import roc
from ..operators.calibration import score_reliability
from ..session import read_table
from .sqlparts import METRIC_SQL, PER_CLASS_SQL, counts_sql


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def confusion_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth-by-prediction counts per model, zero cells kept."""
    return ev.confusion_matrix(_predictions(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH c AS ({counts_sql('predictions', 'model')})
SELECT model, 0 AS y_true, tn AS pred_0, fp AS pred_1 FROM c
UNION ALL
SELECT model, 1 AS y_true, fn AS pred_0, tp AS pred_1 FROM c
"""


def binary_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard binary metrics of each model's holdout predictions."""
    return ev.binary_metrics(_predictions(spark, data_dir))


BINARY_METRICS_SQL = (
    f"WITH c AS ({counts_sql('predictions', 'model')}), d AS ({PER_CLASS_SQL.format(rel='c')}) SELECT model, n::BIGINT AS n, "
    + ", ".join(f"{METRIC_SQL[k]} AS {k}" for k in ev.BINARY_METRICS)
    + " FROM d"
)


def classification_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted rows."""
    return ev.classification_report(_predictions(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({counts_sql('predictions', 'model')}), d AS ({PER_CLASS_SQL.format(rel='c')})
SELECT model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM d WHERE pr0 > 0
UNION ALL SELECT model, '1', p1, r1, f1, s1::BIGINT FROM d WHERE pr1 > 0
UNION ALL SELECT model, 'accuracy', {METRIC_SQL['accuracy']}, {METRIC_SQL['accuracy']}, {METRIC_SQL['accuracy']}, n::BIGINT FROM d
UNION ALL SELECT model, 'macro avg', {METRIC_SQL['precision_macro']}, {METRIC_SQL['recall_macro']}, {METRIC_SQL['f1_macro']}, n::BIGINT FROM d
UNION ALL SELECT model, 'weighted avg', {METRIC_SQL['precision_weighted']}, {METRIC_SQL['recall_weighted']}, {METRIC_SQL['f1_weighted']}, n::BIGINT FROM d
"""


def threshold_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen measures at 19 thresholds from 0.05 to 0.95, per model."""
    return ev.threshold_sweep(_predictions(spark, data_dir))


_THRESHOLD_LIST = ", ".join(f"'{t!r}'::DOUBLE" for t in ev.sweep_thresholds())
_SWEEP_SQL_MEASURES = {
    "accuracy": METRIC_SQL["accuracy"],
    "balanced_accuracy": METRIC_SQL["balanced_accuracy"],
    "f1_macro": METRIC_SQL["f1_macro"],
    "f1_weighted": METRIC_SQL["f1_weighted"],
    "precision_macro": METRIC_SQL["precision_macro"],
    "recall_macro": METRIC_SQL["recall_macro"],
    "sensitivity": "r1",
    "specificity": "r0",
    "precision_not_liked": "p0",
    "recall_not_liked": "r0",
    "precision_liked": "p1",
    "recall_liked": "r1",
    "pred_positive_rate": METRIC_SQL["pred_positive_rate"],
}
THRESHOLD_SWEEP_SQL = (
    "WITH t AS (SELECT unnest([" + _THRESHOLD_LIST + "]) AS threshold), "
    "x AS (SELECT model, threshold, y_true, CASE WHEN score >= threshold THEN 1 ELSE 0 END AS y_pred FROM predictions, t), "
    f"c AS ({counts_sql('x', 'model, threshold')}), d AS ({PER_CLASS_SQL.format(rel='c')}) "
    "SELECT model, threshold, " + ", ".join(f"{v} AS {k}" for k, v in _SWEEP_SQL_MEASURES.items()) + " FROM d"
)


def best_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's best threshold: highest macro F1, then balanced accuracy, then lowest."""
    return ev.best_threshold(ev.threshold_sweep(_predictions(spark, data_dir)))


BEST_THRESHOLD_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL})
SELECT model, threshold, f1_macro, balanced_accuracy, sensitivity, specificity FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1_macro DESC, balanced_accuracy DESC, threshold ASC) AS r FROM s
) WHERE r = 1
"""


def error_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prediction: error type, class-1 probability and confidence."""
    return ev.error_analysis(_predictions(spark, data_dir))


ERROR_ANALYSIS_SQL = """
SELECT row_id, model, y_true, y_pred, y_true <> y_pred AS is_error,
  CASE WHEN y_true = y_pred THEN 'correct'
       WHEN y_true = 0 AND y_pred = 1 THEN 'false_positive'
       WHEN y_true = 1 AND y_pred = 0 THEN 'false_negative'
       ELSE 'other_error' END AS error_type,
  score AS proba_satisfied, greatest(score, 1 - score) AS confidence
FROM predictions
"""


def bootstrap_intervals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap intervals of eight holdout metrics from 1,000 resamples, per model."""
    return ev.bootstrap_intervals(_predictions(spark, data_dir), b=1000, level=0.95, seed=42)


def roc_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's ROC curve over its distinct scores, collinear interior points dropped."""
    return roc.roc_curve(_predictions(spark, data_dir))


ROC_CURVE_SQL = """
WITH s AS (SELECT model, score, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg
           FROM predictions GROUP BY model, score),
t AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY model HAVING sum(pos) > 0 AND sum(neg) > 0),
c AS (SELECT model, score,
        sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tps,
        sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fps FROM s),
d AS (SELECT *, lag(fps) OVER w AS pf, lead(fps) OVER w AS nf, lag(tps) OVER w AS pt, lead(tps) OVER w AS nt
      FROM c WINDOW w AS (PARTITION BY model ORDER BY score DESC)),
k AS (SELECT * FROM d WHERE pf IS NULL OR nf IS NULL OR nf - 2 * fps + pf <> 0 OR nt - 2 * tps + pt <> 0)
SELECT k.model, (row_number() OVER (PARTITION BY k.model ORDER BY score DESC))::INTEGER AS point,
       score AS threshold, fps / N AS false_positive_rate, tps / P AS true_positive_rate
FROM k JOIN t ON k.model = t.model
UNION ALL
SELECT model, 0, 'inf'::DOUBLE, 0.0, 0.0 FROM t
"""


def roc_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's exact ROC AUC on the holdout."""
    return roc.roc_auc(_predictions(spark, data_dir))


ROC_AUC_SQL = """
WITH pairs AS (
  SELECT p.model, avg(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM predictions p JOIN predictions q ON p.model = q.model AND p.y_true = 1 AND q.y_true = 0
  GROUP BY p.model)
SELECT pairs.model, roc_auc, n FROM pairs JOIN (SELECT model, count(*)::BIGINT AS n FROM predictions GROUP BY model) c
  ON pairs.model = c.model
"""


def _scored_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _predictions(spark, data_dir)
    rows = read_table(spark, data_dir, "model_rows").select("row_id", *fa.DEFAULT_ATTRIBUTES)
    return preds.join(rows, on="row_id", how="inner")


def fairness_by_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality per model and traveller group."""
    return fa.fairness_by_group(_scored_with_attributes(spark, data_dir))


_FAIR_UNION = " UNION ALL ".join(
    f"SELECT model, y_true, y_pred, '{a}' AS attribute, "
    + (f"coalesce(CAST({a} AS VARCHAR), 'Unknown')" if a == "age_group" else f"CAST({a} AS VARCHAR)")
    + " AS grp FROM predictions JOIN model_rows USING (row_id)"
    for a in fa.DEFAULT_ATTRIBUTES
)
FAIRNESS_BY_GROUP_SQL = (
    f"WITH x AS ({_FAIR_UNION}), c AS ({counts_sql('x', 'model, attribute, grp')}), d AS ({PER_CLASS_SQL.format(rel='c')}) "
    "SELECT model, attribute, grp AS \"group\", n::BIGINT AS n_objects, "
    f"{METRIC_SQL['error_rate']} AS error_rate, {METRIC_SQL['f1_weighted']} AS f1_weighted, {METRIC_SQL['f1_macro']} AS f1_macro, "
    "p1 AS precision_positive, r1 AS recall_positive, "
    f"{METRIC_SQL['pred_positive_rate']} AS pred_positive_rate, s1 / n AS true_positive_rate_base FROM d"
)


def fairness_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest between-group gaps per model and attribute, groups of 30+ rows."""
    return fa.fairness_gaps(fa.fairness_by_group(_scored_with_attributes(spark, data_dir)), min_size=30)


FAIRNESS_GAPS_SQL = f"""
WITH g AS ({FAIRNESS_BY_GROUP_SQL})
SELECT model, attribute, 'f1_macro' AS metric, 30 AS min_group_size,
  count(*)::INTEGER AS n_groups_total,
  count(*) FILTER (WHERE n_objects >= 30)::INTEGER AS n_groups_used,
  max(f1_macro) FILTER (WHERE n_objects >= 30) - min(f1_macro) FILTER (WHERE n_objects >= 30) AS f1_gap,
  max(error_rate) FILTER (WHERE n_objects >= 30) - min(error_rate) FILTER (WHERE n_objects >= 30) AS error_rate_gap,
  max(recall_positive) FILTER (WHERE n_objects >= 30) - min(recall_positive) FILTER (WHERE n_objects >= 30) AS recall_positive_gap
FROM g GROUP BY model, attribute HAVING count(*) FILTER (WHERE n_objects >= 30) >= 2
"""


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any two models differ in holdout accuracy by more than chance, on the rows both scored."""
    return ev.compare_models(read_table(spark, data_dir, "predictions"))


def score_reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's corrected probabilities by score range, with its miscalibration."""
    return score_reliability(read_table(spark, data_dir, "predictions"))
