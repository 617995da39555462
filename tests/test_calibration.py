"""Corrected probabilities against the closed form of the best rising function."""

from __future__ import annotations

import random

import pytest

from paxaudit.operators.calibration import score_reliability
from paxaudit.plans import evaluation


def best_rising(rows):
    """Corrected value per distinct score: the largest over starts of the smallest mean over ends."""
    scores = sorted({s for s, _ in rows})
    mean = lambda a, b: (lambda own: sum(own) / len(own))([y for s, y in rows if scores[a] <= s <= scores[b]])
    return {s: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_corrections_equal_the_closed_form(spark):
    draw = random.Random(6)
    rows = [(i, m, draw.randint(0, 15) / 15) for m in "ab" for i in range(80)]
    rows = [(i, m, s, int(draw.random() < s * s)) for i, m, s in rows]
    rows += [(1, "c", 0.2, 0), (2, "c", 0.4, 1), (3, "c", 0.6, 0)]
    got = score_reliability(spark.createDataFrame(rows + rows[:9], "row_id long, model string, score double, y_true int").repartition(5)).collect()
    assert sorted((r.score_from, r.score_to, r.corrected) for r in got if r.model == "c") == [(0.2, 0.2, 0.0), (0.4, 0.6, 0.5)]
    for m in "abc":
        own, steps = [(s, y) for _, n, s, y in rows if n == m], sorted(r for r in got if r.model == m)
        want = best_rising(own)
        assert all(a.score_to < b.score_from and a.corrected < b.corrected for a, b in zip(steps, steps[1:]))
        assert all([r.corrected for r in steps if r.score_from <= s <= r.score_to] == [pytest.approx(v)] for s, v in want.items())
        off = sum((s - y) ** 2 - (want[s] - y) ** 2 for s, y in own) / len(own)
        assert all(r.miscalibration == pytest.approx(off) for r in steps) and sum(r.n_rows for r in steps) == len(own)


def test_report_covers_all_predictions(spark, small_dir):
    rows = evaluation.score_reliability_report(spark, small_dir).toPandas()
    given = spark.read.parquet(f"{small_dir}/predictions.parquet").dropDuplicates(["model", "row_id"]).count()
    assert rows.n_rows.sum() == given and rows.model.nunique() == 6 and (rows.miscalibration >= 0).all()
