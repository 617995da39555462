"""Recourse on fitted classifiers against an exhaustive search of small rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paxaudit.operators import model_recourse as mr
from paxaudit.operators import models as mo
from paxaudit.plans import modeling

RATINGS = ["comfort", "queue", "signs"]
EDGES = [("comfort", "1", "3", 1.0), ("comfort", "3", "5", 1.5), ("comfort", "1", "5", 4.0), ("comfort", "5", "5", 0.0), ("queue", "1", "2", 2.0),
         ("queue", "2", "4", 0.5), ("queue", "2", "4", 3.0), ("queue", "4", "1", 0.0), ("signs", "2", "5", 2.5), ("other", "1", "2", 0.1)]


@pytest.fixture(scope="module")
def survey(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(1, 6, (300, 3)).astype(float)
    liked = (values @ [1.0, 0.8, 0.5] + rng.normal(size=300) > 7).astype(int)
    cells = [[None if rng.random() < 0.1 else float(v) for v in row] for row in values]
    rows = [(i, *row, int(rng.random() < 0.8), int(y)) for i, (row, y) in enumerate(zip(cells, liked))]
    names = "row_id long, comfort double, queue double, signs double, queue_is_applicable int, liked int"
    return spark.createDataFrame(rows, names).cache(), spark.createDataFrame(EDGES, "feature string, from_value string, to_value string, cost double")


def exhaustive(model, rows):
    """Least cost per row over every reachable combination of values, each scored by the model."""
    cost = {f: {v: {v: 0.0} for v in map(str, range(1, 6))} for f in RATINGS}
    for f, table in cost.items():
        for _ in range(5):
            for (g, a, b, c), start in itertools.product(EDGES, table):
                if g == f and a in table[start]:
                    table[start][b] = min(table[start].get(b, np.inf), table[start][a] + c)
    states = []
    for row in rows.collect():
        still = {f: row[f] is None or f == "queue" and row.queue_is_applicable == 0 for f in RATINGS}
        moves = [[(row[f], 0.0)] if still[f] else [(float(v), c) for v, c in cost[f][str(int(row[f]))].items()] for f in RATINGS]
        states += [(row.row_id, *(v for v, _ in combo), row.queue_is_applicable, row.liked, sum(c for _, c in combo)) for combo in itertools.product(*moves)]
    scored = mo.score(model, rows.sparkSession.createDataFrame(states, T.StructType([*rows.schema, T.StructField("cost", T.DoubleType())])), keep=["cost"])
    return {r.row_id: r.cost for r in scored.where("score >= 0.5").groupBy("row_id").agg(F.min("cost").alias("cost")).collect()}


@pytest.mark.parametrize("kind, params, additive", [("logistic_regression", {}, True), ("logistic_regression", {}, False), ("decision_tree", {"max_depth": 3}, False)])
def test_costs_equal_an_exhaustive_search(survey, kind, params, additive):
    rows, transitions = survey
    model = mo.fit_model(rows, mo.ModelConfig(kind, params)).pipeline
    want, got = exhaustive(model, rows), mr.model_recourse(model, rows, transitions, additive).collect()
    assert len(got) == rows.count() and {r.status for r in got} == {"already_positive", "found", "unreachable"}
    start = {r.row_id: r for r in rows.collect()}
    for row in got:
        assert row.cost == (pytest.approx(want[row.row_id]) if row.row_id in want else None)
        assert (row.status == "already_positive") == (row.start_score >= 0.5)
        assert (row.end_score is None) == (row.changes is None) == (row.status == "unreachable")
        now = {f: start[row.row_id][f] for f in RATINGS}
        for step in row.changes or []:
            assert float(step.from_value) == now[step.feature] and (step.feature, step.from_value, step.to_value, step.cost) in EDGES
            now[step.feature] = float(step.to_value)
        assert row.end_score is None or row.end_score >= 0.5 - 1e-9


def test_every_respondent_gets_an_answer(spark, small_dir):
    rows = modeling.fitted_model_recourse_table(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/model_rows.parquet").count()
    assert all(r.end_score is None or r.end_score >= 0.5 - 1e-9 for r in rows)
    assert all(r.cost == pytest.approx(sum(s.cost for s in r.changes)) for r in rows if r.changes is not None)
