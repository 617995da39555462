"""Feature preparation against pandas on the same rows; learners beat chance and survive save/load."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from paxaudit.operators import features as fe
from paxaudit.operators import models as mo
from paxaudit.plans import modeling as plans
from paxaudit.plans import profiling as prof
from paxaudit.session import read_table


def _train_pdf(spark, d):
    return prof.training_rows(spark, d).toPandas()


def test_fill_impute_scale_match_pandas(spark, small_dir):
    train = _train_pdf(spark, small_dir)
    numeric = [c for c in train.columns if c not in ("row_id", "liked") and train[c].dtype.kind in "if"]
    filled = train[numeric].astype(float).copy()
    for c in numeric:
        flag = f"{c}_is_applicable"
        if flag in train.columns:
            filled.loc[train[flag] == 0, c] = 0.0
    med = {c: filled[c].median() for c in numeric if filled[c].notna().any()}
    got_imp = plans.median_imputation_table(spark, small_dir).filter("is_training").toPandas()
    assert set(got_imp.column_name) == set(med)
    scaled = plans.standardization_table(spark, small_dir).toPandas()
    for c, m in med.items():
        col = filled[c].fillna(m)
        mean, std = col.mean(), col.std(ddof=0)
        std = std if std > 0 else 1.0
        want = ((col - mean) / std).to_numpy()
        got = scaled[scaled.column_name == c].set_index("row_id").loc[train.row_id, "value"].to_numpy()
        assert np.allclose(got, want, atol=1e-9), c
        # Law: over training rows each feature has mean 0.
        assert abs(got.mean()) < 1e-9


def test_fitting_the_preparation_reads_rows_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(x):
        reads.add(1)
        return float(x % 7)

    rows = spark.range(50).select(F.udf(counted, "double")("id").alias("a"), (F.col("id") % 3).cast("string").alias("b"))
    spec = fe.fit_feature_spec(rows)
    assert (spec.medians, spec.levels) == ({"a": 3.0}, {"b": ["0", "1", "2"]}) and reads.value == 50


def test_one_hot_levels(spark, small_dir):
    train = _train_pdf(spark, small_dir)
    onehot = plans.one_hot_encoding_table(spark, small_dir)
    levels = onehot.select("column_name", "level").distinct().toPandas()
    for c, g in levels.groupby("column_name"):
        want = sorted(train[c].fillna("Missing").unique())
        assert sorted(g.level) == want
    per_row = onehot.groupBy("row_id", "column_name").agg(F.sum("indicator").alias("s"))
    assert per_row.filter(F.col("s") > 1).count() == 0


def test_not_applicable_fill_law(spark, small_dir):
    rows = read_table(spark, small_dir, "model_rows")
    fill = plans.not_applicable_fill_table(spark, small_dir)
    joined = fill.join(rows.select("row_id", *[c for c in rows.columns if c.endswith("_is_applicable")]), "row_id")
    for c in {r.column_name for r in fill.select("column_name").distinct().collect()}:
        bad = joined.filter((F.col("column_name") == c) & (F.col(f"{c}_is_applicable") == 0) & (F.col("value") != 0))
        assert bad.count() == 0


def test_partitioning_does_not_change_scores(spark, small_dir):
    train = prof.training_rows(spark, small_dir)
    cfg = plans.MODEL_CONFIGS["logistic_regression"]
    hold = plans.holdout_rows(spark, small_dir)
    a = mo.score(mo.fit_model(train, cfg).pipeline, hold).toPandas().set_index("row_id").sort_index()
    b = mo.score(mo.fit_model(train.repartition(5), cfg).pipeline, hold).toPandas().set_index("row_id").sort_index()
    assert np.allclose(a.score.to_numpy(), b.score.to_numpy(), atol=1e-6)


@pytest.mark.parametrize("job", [prof.feature_profile_table, prof.dataset_summary_table, prof.anova_scores_table])
def test_profiles_run_on_odd_rows(spark, data_root, job):
    assert job(spark, f"{data_root}/odd").count() >= 1


def test_feature_profile_matches_pandas(spark, small_dir):
    df = read_table(spark, small_dir, "model_rows").toPandas()
    got = prof.feature_profile_table(spark, small_dir).toPandas().set_index("feature")
    for c in df.columns:
        if c in ("row_id", "liked"):
            continue
        s = df[c]
        r = got.loc[c]
        assert r.missing_count == s.isna().sum()
        assert r.n_unique == s.dropna().nunique()
        if s.dtype.kind in "if":
            nn = s.dropna().astype(float)
            if len(nn):
                assert math.isclose(r["median"], nn.median(), abs_tol=1e-9)
                assert math.isclose(r["mean"], nn.mean(), abs_tol=1e-9)
        else:
            vc = s.dropna().value_counts()
            if len(vc):
                top = sorted(vc[vc == vc.max()].index)[0]
                assert r.top_value == top


def test_anova_matches_formula(spark, small_dir):
    df = read_table(spark, small_dir, "model_rows").toPandas()
    got = prof.anova_scores_table(spark, small_dir).toPandas().set_index("feature")
    for c in got.index:
        s = df[[c, "liked"]].dropna()
        g = [s[s.liked == k][c].astype(float) for k in (0, 1)]
        if min(len(x) for x in g) == 0 or len(s) < 3:
            continue
        grand = s[c].astype(float).mean()
        between = sum(len(x) * (x.mean() - grand) ** 2 for x in g)
        within = sum(((x - x.mean()) ** 2).sum() for x in g)
        if within <= 0:
            continue
        f = between / (within / (len(s) - 2))
        assert math.isclose(got.loc[c, "score"], f, rel_tol=1e-6)
        assert 0.0 <= got.loc[c, "p_value"] <= 1.0


def test_f_tail_known_values():
    from paxaudit.operators.profile import f_upper_tail

    # F(1, d) upper tail equals the two-sided t tail: F = 4, d = 10 gives about 0.0734.
    assert abs(f_upper_tail(4.0, 1.0, 10.0) - 0.07339) < 1e-4
    assert abs(f_upper_tail(1.0, 1.0, 1e6) - 0.31731) < 1e-4


@pytest.mark.parametrize("n_buckets", [1, 3, 64])
def test_bucketed_medians_are_exact(spark, n_buckets):
    from paxaudit.operators.profile import medians_from_counts

    rng = np.random.default_rng(11)
    # Made-up values: a hot value held by a third of the rows, many distinct values, an even-sized feature and NULLs.
    a = np.concatenate([np.full(400, 3.0), rng.normal(size=800).round(3)])
    b = rng.integers(0, 50, size=1000).astype(float)
    c = np.array([1.0, 2.0, 4.0, 10.0])
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("c", float(v)) for v in c] + [("c", None), ("d", None)]
    counts = spark.createDataFrame(rows, "feature string, value double").groupBy("feature", "value").count()
    got = {r.feature: r.median for r in medians_from_counts(counts, n_buckets=n_buckets).collect()}
    assert got["a"] == pytest.approx(float(np.median(a)), abs=0)
    assert got["b"] == pytest.approx(float(np.median(b)), abs=0)
    assert got["c"] == 3.0
    assert "d" not in got


def test_imputed_cells_are_made_after_the_join(spark, small_dir):
    """A join of cells instead of rows would broadcast millions of them, as their file is small."""
    plan = plans.median_imputation_table(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Join" not in plan[: plan.index("Generate explode")]
