"""Tree learners: node sizes, leaf shares, saved models and quality."""

from __future__ import annotations
from paxaudit.operators import models as mo
from paxaudit.plans import audits
from paxaudit.plans.modeling import MODEL_CONFIGS, holdout_rows
from paxaudit.plans.profiling import training_rows


class _Tree:
    """A stand-in with a known shape: the left child of the root holds two leaves."""

    toDebugString = (
        "DecisionTreeRegressionModel: depth=2, numNodes=5\n"
        "  If (feature 0 <= 0.5)\n   If (feature 1 <= 0.5)\n    Predict: 0.1\n   Else (feature 1 > 0.5)\n    Predict: 0.5\n"
        "  Else (feature 0 > 0.5)\n   Predict: 0.9\n"
    )


def test_nodes_below_the_minimum_become_leaves():
    counts = {0: (100, 10.0), 1: (100, 50.0), 2: (200, 180.0)}
    assert mo.leaf_shares(_Tree, counts, 200) == [0.1, 0.5, 0.9]
    assert mo.leaf_shares(_Tree, counts, 300) == [0.3, 0.3, 0.9]
    assert mo.leaf_shares(_Tree, counts, 401) == [0.6, 0.6, 0.6]


def test_tree_search_scores_every_setting(spark, mid_dir):
    rows = audits.decision_tree_grid_search_table(spark, mid_dir).toPandas()
    assert len(rows) == 80 * 5 * 6 == len(rows.drop_duplicates(["candidate", "fold", "metric"])) and rows.value.between(0, 1).all()
    assert set(rows[rows.candidate == 17].params) == {'{"max_depth": 16, "min_samples_leaf": 10, "min_samples_split": 200}'}
    assert rows[rows.metric == "f1_macro"].groupby("candidate").value.mean().max() >= 0.70


def test_forest_scores_average_its_leaf_shares(spark, small_dir):
    train = training_rows(spark, small_dir)
    cfg = mo.ModelConfig("random_forest", {"n_estimators": 20, "max_depth": 5})
    got = mo.score(mo.fit_model(train, cfg), holdout_rows(spark, small_dir)).toPandas()
    assert got.score.between(0, 1).all() and got.score.nunique() > 10
    assert (got.y_pred == (got.score >= 0.5)).all()
