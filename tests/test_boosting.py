"""Boosted trees: the same trees in one task and over many, penalties, saved models, quality and the search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from paxaudit.functions.metrics import CV_METRICS
from paxaudit.operators import boosting as bo
from paxaudit.plans import audits


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    x = np.hstack([rng.integers(1, 6, (400, 3)), rng.normal(size=(400, 2)), np.ones((400, 1))])
    y = (x[:, 0] * (x[:, 3] > 0) + rng.normal(size=400) > 1.5).astype(float)
    rows = [(xi.tolist(), float(yi), i) for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x array<double>, liked double, rank long").repartition(5)
    return df.withColumn("features", array_to_vector("x")).cache()


def scores(model, vectors):
    return np.array([r.p for r in model.transform(vectors).orderBy("rank").select(vector_to_array("probability")[1].alias("p")).collect()])


def test_rows_in_one_task_and_spread_rows_grow_the_same_trees(vectors, monkeypatch):
    fits = [bo.Boost(rounds=4, depth=3, rate=0.3), bo.Boost(rounds=3, depth=2, rate=0.3, l1=0.5, l2=2.0), bo.Boost(rounds=2, depth=3, rows=199)]
    one = [scores(m, vectors) for m in bo.boost(vectors, fits)]
    monkeypatch.setattr(bo, "TASK_ROWS", 10)
    monkeypatch.setattr(bo, "ROUNDS_PER_WRITE", 2)
    for a, b in zip(one, bo.boost(vectors, fits)):
        assert np.allclose(a, scores(b, vectors), atol=1e-9) and len(np.unique(a)) > 3


def test_a_split_and_its_leaves_follow_the_formula():
    bins = bo.Bins.learn(np.array([[0.0], [1.0], [2.0], [3.0]]))
    fit = bo.Boost(depth=1, l1=0.25, l2=1.0, min_curvature=0.0)
    growing = bo.grow(bins, fit)
    next(growing)
    g, h = np.array([1.0, 1.0, -1.0, -1.5]), np.ones(4)
    with pytest.raises(StopIteration) as end:
        growing.send(bo.BinnedRows(bins, np.array([[0], [1], [2], [3]], np.uint8)).sums(np.zeros(4, int), 1, g, h))
    tree = end.value.value
    assert (tree.feature[0], tree.cut[0]) == (0, 1)
    assert tree.value.tolist() == pytest.approx([0.25 / 5, -1.75 / 3, 2.25 / 3])


def test_shorter_fits_begin_longer_ones(vectors):
    short, long = bo.boost(vectors, [bo.Boost(rounds=2, depth=2), bo.Boost(rounds=5, depth=2)])
    assert len(bo.Scorer(short.getOrDefault("trees")).trees) == 2
    assert np.allclose(scores(short, vectors), scores(bo.boost(vectors, [bo.Boost(rounds=2, depth=2)])[0], vectors))
    assert not np.allclose(scores(short, vectors), scores(long, vectors))


def test_one_label_gives_one_score(vectors):
    model = bo.boost(vectors.withColumn("liked", F.lit(1.0)), [bo.Boost(rounds=3)])[0]
    assert scores(model, vectors).min() > 0.99


def test_random_search_scores_every_draw(spark, small_dir):
    rows = audits.random_search_cv_table(spark, small_dir).collect()
    drawn = {r.candidate for r in rows}
    assert len(drawn) == 10 and drawn < set(range(27))
    assert {(r.candidate, r.fold, r.metric) for r in rows} == {(c, f, m) for c in drawn for f in range(5) for m in CV_METRICS}
    assert len(rows) == 300 and all(0 <= r.value <= 1 for r in rows)
