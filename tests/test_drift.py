"""Answer drift between quarters against a plain count."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from paxaudit.operators.drift import answer_drift
from paxaudit.plans import profiling


def test_distances_equal_a_plain_count(spark):
    draw = random.Random(8)
    rows = [(draw.choice([1, 2, 2, 3, None]), draw.choice(["Sim", "sim", "Não", None, f"x{i % 9}"]), draw.choice(["4", "4.0", " 4", "5", "NS", "ns"])) for i in range(120)]
    rows += [(4, None, "4")] * 3 + [(5, "sim", "7")]
    got = {(r.column_name, r.period): r for r in answer_drift(spark.createDataFrame(rows, "q int, a string, b string"), F.col("q"), ["a"], ["b"]).collect()}
    read = lambda name, v: None if v is None else float(v) if name == "b" and v.strip()[0].isdigit() else v.lower()
    assert len(got) == 10
    for (name, q), row in got.items():
        answers = [(p, read(name, v[name == "b"])) for p, *v in rows if p]
        now = collections.Counter(v for p, v in answers if p == q and v is not None)
        then = collections.Counter(v for p, v in answers if p < q and v is not None)
        n, e = now.total(), then.total()
        distance = sum(abs(now[v] / n - then[v] / e) for v in now | then) / 2 if n and e else None
        assert (row.n_rows, row.n_answers, row.n_earlier, row.new_answers) == (sum(p == q for p, _ in answers), n, e, len(now.keys() - then.keys()))
        assert row.distance == (None if distance is None else pytest.approx(distance))


def test_answers_are_counted_once(spark):
    rows = spark.createDataFrame([(1, "sim", "4"), (2, "SIM", "4.0")], "q int, a string, b string")
    result = answer_drift(rows, F.col("q"), ["a"], ["b"])
    assert "Generate" not in result._jdf.queryExecution().toString() and {r.distance for r in result.collect()} == {None, 0.0}


def test_every_question_has_every_quarter(spark, small_dir):
    rows = profiling.answer_drift_table(spark, small_dir).toPandas()
    assert list(rows.columns) == ["column_name", "quarter", "n_rows", "n_answers", "n_earlier", "distance", "new_answers"]
    assert len(rows) == rows.column_name.nunique() * rows.quarter.nunique() and rows.distance.dropna().between(0, 1 + 1e-9).all()
