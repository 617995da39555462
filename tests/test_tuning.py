"""Searches and learning curves: the shared Newton fits, and the laws of each report."""

from __future__ import annotations

import numpy as np
import pytest

from paxaudit.functions.metrics import CV_METRICS
from paxaudit.plans import audits


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 4))
    y = (x @ [1.5, -1.0, 0.5, 0.0] + 0.3 + rng.logistic(size=600) > 0).astype(float)
    rows = [(xi.tolist(), float(yi), i + 1) for i, (xi, yi) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "x array<double>, y double, rank long").repartition(5).cache()


def test_nested_search_has_every_outer_fold(spark, mid_dir):
    rows = audits.nested_cv_table(spark, mid_dir).collect()
    assert sorted(r.fold for r in rows) == list(range(5))
    assert all(0.70 <= r.outer_f1_macro <= 1 and 0 <= r.best_inner_score <= 1 for r in rows)


def test_learning_curve_has_every_size(spark, mid_dir):
    rows = sorted(audits.learning_curve_table(spark, mid_dir).collect())
    sizes = [r.train_size for r in rows]
    assert len(sizes) == 10 and sizes[0] == sizes[-1] // 10
    assert all(0 <= v <= 1 for r in rows for v in r[1:])
    assert rows[0].train_mean_f1_macro > rows[0].valid_mean_f1_macro
    assert rows[-1].valid_mean_f1_macro > rows[0].valid_mean_f1_macro


def test_grid_search_scores_every_candidate_fold_and_metric(spark, small_dir):
    rows = audits.grid_search_cv_table(spark, small_dir).collect()
    assert {(r.candidate, r.fold, r.metric) for r in rows} == {(c, f, m) for c in range(7) for f in range(5) for m in CV_METRICS}
    assert len(rows) == 7 * 5 * len(CV_METRICS) and all(0 <= r.value <= 1 for r in rows)
