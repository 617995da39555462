"""Random forests: cuts of grown trees, blocks of rows, quality and the search."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from paxaudit.functions.metrics import count_columns
from paxaudit.operators import forest as fo
from paxaudit.operators import models as mo
from paxaudit.operators.boosting import BinnedRows, Bins
from paxaudit.plans import audits


def _rows(n: int = 400) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.integers(1, 6, (n, 6)), rng.random((n, 8)) < 0.2], axis=1).astype(float)
    return x, (x[:, 0] + x[:, 1] + rng.normal(0, 1, n) > 6).astype(float)


def _frame(spark, x, y):
    df = spark.createDataFrame([(row.tolist(), float(v)) for row, v in zip(x, y)], "x array<double>, liked double")
    return df.select(array_to_vector("x").alias("features"), "liked")


def test_every_split_is_the_best_of_the_drawn_features():
    x, y = _rows(60)
    bins = Bins.learn(x)
    codes = bins.codes(x)
    fit = fo.Forest(depth=1, leaf=5, features=1.0)
    for number in range(20):
        tree = fo.grow_tree(BinnedRows(bins, codes), y, fit, number)
        seed = fo._mixed(np.array([fit.seed * 1_000_003 + number + 1], np.uint64))
        drawn = np.random.default_rng(int(seed[0])).integers(60, size=60)
        c, t = codes[drawn], y[drawn]
        errors = {}
        for f in range(x.shape[1]):
            for cut in range(bins.sizes[f] - 1):
                low = c[:, f] <= cut
                if min(low.sum(), (~low).sum()) >= 5:
                    errors[f, cut] = sum(((part - part.mean()) ** 2).sum() for part in (t[low], t[~low]))
        chosen = (int(tree.feature[0]), int(tree.cut[0]))
        assert errors[chosen] <= min(errors.values()) + 1e-9
        low = c[:, chosen[0]] <= chosen[1]
        assert np.allclose(tree.value, [t.mean(), t[low].mean(), t[~low].mean()]) and tree.rows.tolist() == [60, low.sum(), (~low).sum()]


def test_cut_trees_equal_trees_grown_alone():
    x, y = _rows()
    bins = Bins.learn(x)
    rows = BinnedRows(bins, bins.codes(x))
    cuts = [(3, 10), (12, 60), (5, 30)]
    for number in range(5):
        large = fo.grow_tree(rows, y, fo.Forest(depth=12, split=10), number).shares(rows.codes, cuts)
        for answer, (depth, split) in zip(large, cuts):
            alone = fo.grow_tree(rows, y, fo.Forest(depth=depth, split=split), number)
            assert (answer == alone.shares(rows.codes, [(30, 0)])[0]).all()


def test_searched_settings_count_like_forests_fitted_alone(spark, monkeypatch):
    x, y = _rows()
    train, held = _frame(spark, x[:300], y[:300]).cache(), _frame(spark, x[300:], y[300:]).cache()
    fits = [fo.Forest(9, 3, 5, 20), fo.Forest(20, 8, 5, 10, 0.4), fo.Forest(14, 8, 5, 40, 0.4), fo.Forest(5, 6, 10)]
    for block_rows in (100_000, 80):
        monkeypatch.setattr(fo, "BLOCK_ROWS", block_rows)
        for fit, counts in zip(fits, fo.search_forests(train, held, fits), strict=True):
            scored = mo.score(fo.fit_forest(train, fit), held.withColumn("row_id", F.lit(1)), keep=["liked"])
            assert counts == tuple(scored.agg(*count_columns(F.col("liked"), F.col("y_pred"))).first())
            assert sum(counts) == 100


def test_forest_search_scores_every_draw(spark, mid_dir):
    rows = audits.random_forest_random_search_table(spark, mid_dir).toPandas()
    assert len(rows) == 50 * 5 * 6 == len(rows.drop_duplicates(["candidate", "fold", "metric"])) and rows.value.between(0, 1).all()
    for index, params in set(zip(rows.candidate, rows.params)):
        p = json.loads(params)
        place = (500, 700, 900).index(p["n_estimators"])
        for name, values in (
            ("max_depth", (6, 8, 10, 12, 14, 16)), ("min_samples_split", (10, 20, 50, 100)),
            ("min_samples_leaf", (5, 10, 15, 20, 30)), ("max_features", (0.2, 0.3, 0.4, "sqrt")),
        ):
            place = place * len(values) + values.index(p[name])
        assert index == place
    assert rows[rows.metric == "f1_macro"].groupby("candidate").value.mean().max() >= 0.70
