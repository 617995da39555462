"""Evaluation reports match their SQL statements and the documented metric conventions."""

from __future__ import annotations

import math

import pytest
from paxaudit.plans import evaluation as plans
from tests.oracle import assert_same_rows

CASES = [
    (plans.confusion_matrix_report, plans.CONFUSION_MATRIX_SQL),
    (plans.binary_metrics_report, plans.BINARY_METRICS_SQL),
    (plans.classification_report_table, plans.CLASSIFICATION_REPORT_SQL),
    (plans.threshold_sweep_report, plans.THRESHOLD_SWEEP_SQL),
    (plans.best_threshold_report, plans.BEST_THRESHOLD_SQL),
    (plans.error_analysis_report, plans.ERROR_ANALYSIS_SQL),
    (plans.roc_curve_report, plans.ROC_CURVE_SQL),
    (plans.roc_auc_report, plans.ROC_AUC_SQL),
    (plans.fairness_by_group_report, plans.FAIRNESS_BY_GROUP_SQL),
    (plans.fairness_gaps_report, plans.FAIRNESS_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), sql, odd)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, row_id long, y_true int, y_pred int, score double")


def test_comparison_has_every_pair(spark, small_dir):
    rows = plans.model_comparison_report(spark, small_dir).collect()
    assert len(rows) == 15 and all(r.model_a < r.model_b and r.n_shared == r[3] + r[4] + r[5] + r[6] and 0 <= r.p_value <= 1 for r in rows)
