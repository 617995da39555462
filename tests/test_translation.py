"""Translation jobs: post-editing matches SQL; lookups follow glossary-then-cache precedence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from paxaudit.plans import translation as plans
from paxaudit.session import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_post_edit_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(plans.translation_post_edit_table(spark, d), plans.TRANSLATION_POST_EDIT_SQL, d)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coverage_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(plans.translation_coverage_table(spark, d), plans.TRANSLATION_COVERAGE_SQL, d)


def test_value_translation_precedence(spark, small_dir):
    g = {r.source: r.target for r in read_table(spark, small_dir, "glossary").collect()}
    c = {r.source: r.target for r in read_table(spark, small_dir, "translation_cache").collect()}
    raw = read_table(spark, small_dir, "responses").toPandas()
    got = plans.value_translation_table(spark, small_dir).toPandas()
    kinds = {r.name: r.kind for r in read_table(spark, small_dir, "questionnaire").collect()}
    raw = raw.sort_values(["source_file", "row_no"]).reset_index(drop=True)
    got = got.sort_values(["source_file", "row_no"]).reset_index(drop=True)
    for col in raw.columns:
        for a, b in zip(raw[col], got[col]):
            if kinds.get(col) in ("category", "text") and isinstance(a, str):
                k = a.strip()
                want = g.get(k, c.get(k, a))
            else:
                want = a
            assert (want is None and b is None) or want == b or (want != want and b != b)


def test_cell_translation_counts(spark, small_dir):
    cells = plans.cell_translation_table(spark, small_dir)
    assert cells.filter(~F.col("is_candidate") & F.col("changed")).count() == 0
    wl = sorted(plans.translation_worklist_table(spark, small_dir).collect(), key=lambda r: r.position)
    assert [r.position for r in wl] == list(range(1, len(wl) + 1))
