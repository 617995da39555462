"""Sampling sizes, perturbation laws, CV-log SQL and recourse against a brute-force search."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from paxaudit.operators import recourse as rc
from paxaudit.operators import sampling as sm
from paxaudit.plans import model_table as mt
from paxaudit.session import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (mt.cv_summary_table, mt.CV_SUMMARY_SQL),
        (mt.param_vote_table, mt.PARAM_VOTE_SQL),
        (mt.performance_upsert_table, mt.PERFORMANCE_UPSERT_SQL),
        (mt.model_performance_history_table, mt.MODEL_PERFORMANCE_HISTORY_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cv_logs_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), sql, d)


def test_sampling_sizes_are_exact_and_stable(spark, small_dir):
    rows = read_table(spark, small_dir, "model_rows")
    counts = sm.class_counts(rows, "liked")
    m = min(counts.values())
    bal = sm.balance_classes(rows, seed=3)
    got = sm.class_counts(bal, "liked")
    assert got == {k: m for k in counts}
    again = sm.balance_classes(rows.repartition(7), seed=3)
    assert sorted(r.row_id for r in bal.collect()) == sorted(r.row_id for r in again.collect())

    samp = sm.class_counts(sm.stratified_sample(rows, 0.3, seed=1), "liked")
    assert samp == {k: round(0.3 * n) for k, n in counts.items()}

    split = sm.stratified_split(rows, 0.1, seed=5)
    n = sum(counts.values())
    assert split.filter("split = 'test'").count() == math.ceil(0.1 * n)

    folds = sm.stratified_folds(rows, 5, seed=42)
    per = folds.groupBy("liked", "fold").count().collect()
    for k in counts:
        sizes = [r["count"] for r in per if r.liked == k]
        assert max(sizes) - min(sizes) <= 1
    assert folds.count() == n

    sub = sm.sample_n(rows, 100, seed=2)
    assert sub.count() == 100 and sub.select("row_id").distinct().count() == 100
    assert sm.sample_n(rows, 10**9).count() == n


def test_balancing_needs_two_classes(spark):
    df = spark.createDataFrame([(1, 1), (2, 1)], "row_id long, liked int")
    with pytest.raises(ValueError):
        sm.balance_classes(df)


def test_holdout_quota_largest_remainder():
    assert sm.holdout_quotas({0: 5, 1: 5}, 0.1) == {0: 1, 1: 0}
    assert sum(sm.holdout_quotas({0: 7, 1: 13}, 0.25).values()) == 5


def test_perturbation_laws(spark, small_dir):
    shift = mt.rating_shift_table(spark, small_dir)
    assert shift.filter(F.abs(F.col("value_after") - F.col("value_before")) > 1).count() == 0
    assert shift.filter((F.col("value_after") < 1) | (F.col("value_after") > 5)).count() == 0
    miss = mt.missing_injection_table(spark, small_dir)
    assert miss.filter(F.col("was_null") & ~F.col("is_null")).count() == 0
    rate = miss.filter(~F.col("was_null") & F.col("is_null")).count() / miss.count()
    assert 0.03 < rate < 0.07
    flips = mt.binary_flip_table(spark, small_dir)
    assert flips.filter(F.col("value_after").isNotNull() & ~F.col("value_after").isin(0, 1)).count() == 0
    rep = mt.category_replacement_table(spark, small_dir)
    dom = mt.pr.category_domains(mt.training_rows(spark, small_dir), mt.pr.categorical_features(read_table(spark, small_dir, "model_rows")))
    bad = rep.filter(F.col("value_after") != F.col("value_before")).join(
        dom, (rep.column_name == dom.column_name) & (rep.value_after == dom.value), "left_anti"
    )
    assert bad.count() == 0
    noise = mt.numeric_noise_table(spark, small_dir)
    assert noise.filter(F.col("value_before").isNull() != F.col("value_after").isNull()).count() == 0


def _brute(state, edges):
    return rc.brute_force_recourse(state, edges, lambda s: sum(float(v) for v in s) >= 12)


def test_recourse_matches_dijkstra(spark, small_dir):
    got = mt.cheapest_recourse_table(spark, small_dir).collect()
    rows = {r.row_id: r for r in read_table(spark, small_dir, "model_rows").collect()}
    feats = list(mt.RECOURSE_FEATURES)
    edges = [
        (feats.index(t.feature), t.from_value, t.to_value, t.cost)
        for t in read_table(spark, small_dir, "transitions").collect()
        if t.feature in feats
    ]
    assert got
    for r in got:
        start = [str(int(rows[r.row_id][f])) for f in feats]
        cost, path = _brute(start, edges)
        if cost is None:
            assert r.status == "unreachable" and r.cost is None
        else:
            assert abs(r.cost - cost) < 1e-9
            assert sum(float(v) for v in r.path[-1]) >= 12
            assert r.path[0] == start
            total = 0.0
            for a, b in zip(r.path, r.path[1:]):
                diff = [i for i in range(3) if a[i] != b[i]]
                assert len(diff) == 1
                total += min(e[3] for e in edges if e[0] == diff[0] and e[1] == a[diff[0]] and e[2] == b[diff[0]])
            assert abs(total - r.cost) < 1e-9


def test_recourse_cheap_steps_beat_one_dear_step(spark, scratch_dir):
    # Made-up two-feature case: one direct jump costs 20, three cheap steps cost 9.
    df = spark.createDataFrame([(1, "1", "1")], "row_id long, a string, b string")
    tr = spark.createDataFrame(
        [("a", "1", "5", 20.0), ("a", "1", "2", 3.0), ("a", "2", "3", 3.0), ("a", "3", "4", 3.0), ("b", "1", "1", 0.0)],
        "feature string, from_value string, to_value string, cost double",
    )

    def scorer(vals):
        return vals[0].cast("double") >= 4

    r = rc.cheapest_recourse(df, ["a", "b"], tr, scorer).first()
    assert r.status == "found" and r.cost == 9.0 and len(r.path) == 4
    unreachable = rc.cheapest_recourse(df, ["a", "b"], tr, lambda v: v[1].cast("double") >= 4).first()
    assert unreachable.status == "unreachable" and unreachable.path is None
    already = rc.cheapest_recourse(df, ["a", "b"], tr, lambda v: v[0].cast("double") >= 1).first()
    assert already.status == "already_positive" and already.cost == 0.0 and already.path == [["1", "1"]]


def test_performance_history_ends_in_the_upserted_table(spark, small_dir):
    hist = mt.model_performance_history_table(spark, small_dir).toPandas()
    latest = mt.performance_upsert_table(spark, small_dir).toPandas().set_index("model").sort_index()
    last = hist.sort_values("run_seq").groupby("model").tail(1).set_index("model").sort_index()
    assert (last.run_id == latest.run_id).all()
    for _, g in hist.groupby("model"):
        assert sorted(g.run_seq) == list(range(1, len(g) + 1))
        assert g.sort_values("run_seq").f1_macro_change.isna().iloc[0]
