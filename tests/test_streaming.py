"""Labelling of delivered survey rows reads no more than it needs."""

from __future__ import annotations

import pytest

from paxaudit.streaming import responses as st


@pytest.mark.parametrize("job", [st.label_rows, st.month_totals])
def test_other_answers_are_not_read(spark, tmp_path, job):
    rows = [("a", 1, 1, "GRU", "Embarque", "01/02/2024", " 5 ", "x"), ("a", 2, 1, "GRU", None, None, " ", "y"), ("a", 3, 1, None, None, None, None, None)]
    names = "source_file string, row_no int, loaded_at int, airport string, process string, survey_date string, overall_satisfaction string, parking string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/rows")
    found = job(spark.read.parquet(f"{tmp_path}/rows"))
    assert [r.liked for r in found.collect()] == [1]
    assert "parking" not in found._jdf.queryExecution().executedPlan().toString()
