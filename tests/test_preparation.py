"""Cleaning, labelling, routing and typing jobs match SQL statements and stated laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paxaudit.functions.text import NOT_APPLICABLE
from paxaudit.operators import cleaning as cl
from paxaudit.operators import routing as rt
from paxaudit.plans import preparation as prep
from paxaudit.plans import profiling as prof
from paxaudit.session import read_table
from tests.oracle import assert_same_rows

CASES = [
    (prep.blank_cleaning_table, prep.BLANK_CLEANING_SQL),
    (prep.refusal_unification_table, prep.REFUSAL_UNIFICATION_SQL),
    (prep.satisfaction_label_table, prep.SATISFACTION_LABEL_SQL),
    (prep.target_coercion_table, prep.TARGET_COERCION_SQL),
    (prep.text_normalization_table, prep.TEXT_NORMALIZATION_SQL),
    (prep.duration_range_seconds_table, prep.DURATION_RANGE_SECONDS_SQL),
    (prof.class_distribution_table, prof.CLASS_DISTRIBUTION_SQL),
    (prof.age_bucketing_table, prof.AGE_BUCKETING_SQL),
    (prof.category_domains_table, prof.CATEGORY_DOMAINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), sql, d)


def test_blank_cleaning_keeps_inner_spaces(spark):
    df = spark.createDataFrame(
        [("f", 1, None, "  a  b ", " "), ("f", 2, None, " ", None)],
        "source_file string, row_no int, loaded_at timestamp, x string, y string",
    )
    rows = cl.clean_blanks(df).collect()
    assert [(r.x, r.y) for r in rows] == [("a  b", None)]


def test_refusals_idempotent(spark, small_dir):
    once = prep.refusal_unification_table(spark, small_dir)
    assert once.exceptAll(cl.unify_refusals(once)).count() == 0


def test_routing_idempotent_and_masks(spark, small_dir):
    routed = prep.questionnaire_routing_table(spark, small_dir)
    rules = rt.rules_from_questionnaire(read_table(spark, small_dir, "questionnaire"))
    again = rt.apply_routing(routed, rules)
    assert routed.exceptAll(again).count() == 0 and again.exceptAll(routed).count() == 0
    # Desembarque rows never keep boarding-only answers.
    bad = routed.filter(F.lower(F.trim("process")) == "desembarque").filter(F.col("checkin_process") != NOT_APPLICABLE)
    assert bad.count() == 0


def test_routing_matches_row_by_row_rules(spark, small_dir):
    import pandas as pd

    q = read_table(spark, small_dir, "questionnaire").toPandas()
    raw = cl.clean_blanks(read_table(spark, small_dir, "responses")).toPandas()
    got = prep.questionnaire_routing_table(spark, small_dir).toPandas()

    def key(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v).strip().lower()

    def num(v):
        try:
            return float(str(v).strip())
        except (TypeError, ValueError):
            return None

    rules = {r["name"]: r for r in q.to_dict("records")}
    expected = raw.copy()
    done = set()

    def route(name):
        if name in done:
            return
        r = rules[name]
        if r["parent"]:
            route(r["parent"])
        for i in range(len(expected)):
            row = expected.iloc[i]
            ok = True
            p = key(row["process"])
            if r["branch"]:
                ok &= p == r["branch"].strip().lower()
            g = r["gate"]
            if g == "local_origin":
                ok &= p == "embarque" and key(row["connection"]) == "embarcado no aeroporto"
            elif g == "connecting":
                ok &= p == "embarque" and key(row["connection"]) == "em conexão"
            elif g == "disability":
                ok &= key(row["has_disability"]) not in (None, "", "nenhuma", "nan", "none")
            elif g == "parking":
                ok &= p == "embarque" and key(row["used_parking"]) == "sim"
            if r["parent"]:
                ok &= num(expected.iloc[i][r["parent"]]) in (1.0, 2.0, 3.0)
            if not ok:
                expected.iat[i, expected.columns.get_loc(name)] = NOT_APPLICABLE
        done.add(name)

    for name in rules:
        if name in expected.columns and (rules[name]["branch"] or rules[name]["gate"] or rules[name]["parent"]):
            route(name)
    cols = [c for c in expected.columns if c != "loaded_at"]
    a = expected[cols].astype(object).where(expected[cols].notna(), None).sort_values(["source_file", "row_no"]).reset_index(drop=True)
    b = got[cols].astype(object).where(got[cols].notna(), None).sort_values(["source_file", "row_no"]).reset_index(drop=True)
    assert a.equals(b)


def test_numeric_inference_and_flags(spark, small_dir):
    inf = {r.column_name: r for r in prep.numeric_inference_table(spark, small_dir).collect()}
    assert inf["checkin_process"].is_numeric and not inf["gender"].is_numeric
    flags = prep.applicability_flags_table(spark, small_dir)
    assert flags.filter((F.col("is_applicable") == 0) & F.col("value").isNotNull()).count() == 0


def test_followup_ratings_shape(spark, small_dir):
    df = prep.process_followup_ratings_table(spark, small_dir)
    assert df.filter(F.col("asked") > F.col("respondents")).count() == 0
    assert df.filter(F.col("answered") > F.col("asked")).count() == 0


def test_category_domains_numbers_in_code_point_order(spark):
    from paxaudit.operators import profile as pr

    # Odd values: empty string, repeats, NULL, shared and one-byte prefixes, multibyte text.
    a = ["", "A", "A", "AB", "AB c", "B", None, "Zürich", "Z", "ü", "€", "😀", "a", "ab", "Ab"]
    b = [None, "x", "x", "x", "y", "x", None, "y", "x", "x", "x", "x", "x", "x", "x"]
    df = spark.createDataFrame(list(zip(a, b)), "a string, b string")
    got = {(r.column_name, r.value, r.idx) for r in pr.category_domains(df, ["a", "b"]).collect()}
    want = set()
    for name, vals in (("a", a), ("b", b)):
        ordered = sorted({v for v in vals if v is not None}, key=lambda v: v.encode("utf-8"))
        want |= {(name, v, i) for i, v in enumerate(ordered, start=1)}
    assert got == want
