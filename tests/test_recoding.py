"""Recoding through a dictionary of distinct answers equals recoding every cell directly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paxaudit.functions import recode as rc
from paxaudit.functions.text import NOT_APPLICABLE
from paxaudit.operators import recoding as rd
from paxaudit.plans import dataset
from paxaudit.session import read_table


def _direct(r, recoders):
    parts = [
        r.select("source_file", "row_no", F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), fn(F.col(c)).alias("recoded"))
        for c, fn in recoders.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bag(df):
    return sorted((tuple("\0" if v is None else str(v) for v in row) for row in df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_category_recode_equals_direct(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    r = read_table(spark, d, "responses")
    recoders = rc.recoders_for(r.columns)
    got = dataset.category_recode_table(spark, d)
    assert got.count() == r.count() * len(recoders)
    assert _bag(got.select("source_file", "row_no", "column_name", "raw_value", "recoded")) == _bag(_direct(r, recoders))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,column,fn",
    [
        (dataset.trip_purpose_recode_table, "trip_purpose", rc.trip_purpose),
        (dataset.transport_mode_recode_table, "transport_to_airport", rc.transport_mode),
    ],
)
def test_free_text_recode_equals_direct(spark, data_root, folder, job, column, fn):
    d = f"{data_root}/{folder}"
    r = read_table(spark, d, "responses")
    want = r.select("source_file", "row_no", F.col(column).alias("raw_value"), fn(F.col(column)).alias("recoded"))
    assert _bag(job(spark, d)) == _bag(want)


def test_dictionary_recode_keeps_repeats_nulls_and_unknown_columns(spark):
    # Made-up answers: a repeated row, a NULL, the sentinel and a column without a recoder.
    long = spark.createDataFrame(
        [
            ("f", 1, "gender", "Masculino"),
            ("f", 1, "gender", "Masculino"),
            ("f", 2, "gender", None),
            ("f", 3, "gender", NOT_APPLICABLE),
            ("f", 4, "gender", " feminino. "),
            ("f", 5, "comments", "anything"),
        ],
        "source_file string, row_no int, column_name string, raw_value string",
    )
    got = rd.recode_distinct(long, {"gender": lambda c: rc.recoders_for(["gender"])["gender"](c)})
    rows = sorted((r.row_no, r.recoded) for r in got.collect())
    assert rows == [(1, "Male"), (1, "Male"), (2, None), (3, NOT_APPLICABLE), (4, "Female"), (5, None)]


#: Answers as passengers give them, and the class each belongs to.
EXPECTED = {
    "trip_purpose": {
        "Trabalho": "Work", "trabalho.": "Work", "lazer e trabalho": "Work and leisure", "turismo": "Leisure",
        "Visita a parentes": "Visiting relatives", "visitar amigos": "Visiting friends", "casamento": "Wedding",
        "retorno para casa": "Returning home", "concurso": "Competitive exam", "curso": "Study", "NS": "Unknown/no answer",
        "xyz": "Other", " ": None,
    },
    "transport_to_airport": {
        "Carro próprio": "Own car", "Carro alugado": "Rental car", "99": "Ride-hailing app", "Táxi": "Taxi",
        "mototaxi": "Motorcycle taxi", "ônibus executivo": "Executive coach", "Ônibus": "Bus", "bicicleta": "Bicycle",
        "a pé": "On foot", "NS": "Unknown/no answer", "Outros.": "Other", "Not applicable": NOT_APPLICABLE,
    },
    "ticket_purchase_channel": {
        "Site da cia.": "Airline website", "Site/App": "Website or app", "agência de viagem online": "Online travel agency",
        "Agência de viagens": "Travel agency", "outro: comprado por parente": "Bought by someone else",
    },
    "uses_assistive_device": {"Não utiliza": "None", "nenhum.": "None", "Cão-guia": "Guide dog"},
    "requested_special_assistance": {
        "Não": "No", "Sim": "Yes", "Sim, com 48h de antecedência": "Yes, in advance", "Sim, sem aviso prévio": "Yes, without notice",
    },
    "disembarkation_method_used": {"escada + ônibus": "Stairs and bus", "Ônibus até o terminal": "Bus", "Ponte": "Jet bridge"},
    "checkin_method": {"Totem + balcão": "Kiosk and counter", "Internet e balcão": "Online and counter", "internet.": "Online"},
    "household_income": {
        "De 4 a 10 salários mínimos": "4 to 10 minimum wages", "entre 4 e 10 SM": "4 to 10 minimum wages",
        "Até 2 salários mínimos": "Up to 2 minimum wages", "Acima de 20 salários mínimos": "Over 20 minimum wages",
        "Prefiro não responder": "Unknown/no answer",
    },
    "age_group": {"25 a 34 anos": "25 to 34 years", "60 anos ou mais": "60 years or more", "Até 17 anos": "Up to 17 years"},
    "gender": {"M": "Male", "F": "Female", "Feminino": "Female", "Outro": "Other"},
    "used_parking": {"S": "Yes", "NAO": "No"},
    "terminal": {"TPS2": "Terminal 2", "T2": "Terminal 2", "Único": "Single terminal"},
    "month": {"MARÇO": "March", "julho": "July"},
}


def test_answers_get_their_own_class(spark):
    recoders = rc.recoders_for(EXPECTED) | {"trip_purpose": rc.trip_purpose, "transport_to_airport": rc.transport_mode}
    long = spark.createDataFrame([(c, v) for c, known in EXPECTED.items() for v in known], "column_name string, raw_value string")
    got = {(r.column_name, r.raw_value): r.recoded for r in rd.recode_distinct(long, recoders).collect()}
    assert got == {(c, v): label for c, known in EXPECTED.items() for v, label in known.items()}


def test_only_answers_without_a_class_become_other(spark, data_root):
    d = f"{data_root}/sf0.01"
    recoded = [dataset.category_recode_table(spark, d).select("column_name", "raw_value", "recoded")]
    recoded += [job(spark, d).select(F.lit("free"), "raw_value", "recoded") for job in (dataset.trip_purpose_recode_table, dataset.transport_mode_recode_table)]
    others = {r.raw_value.strip(" .").lower() for part in recoded for r in part.filter("recoded = 'Other'").distinct().collect()}
    assert others <= {"outro", "outros", "xyz"}


@pytest.mark.parametrize("limit", [rd.BROADCAST_DICTIONARY_LIMIT, 1])
def test_columns_are_recoded_in_place(spark, monkeypatch, limit):
    monkeypatch.setattr(rd, "BROADCAST_DICTIONARY_LIMIT", limit)
    # made-up answers
    rows = [(1, "Táxi", "a trabalho", 7), (2, None, " Lazer ", None), (2, None, " Lazer ", None), (3, "táxi", "Táxi", 1), (4, "", "\u3000", 0)]
    df = spark.createDataFrame(rows, "row_id int, transport_to_airport string, trip_purpose string, other int")
    recoders = {"trip_purpose": rc.trip_purpose, "transport_to_airport": rc.transport_mode}
    got = rd.recode_columns(df, recoders)
    assert got.columns == df.columns
    assert _bag(got) == _bag(df.withColumns({c: fn(F.col(c)) for c, fn in recoders.items()}))


def test_build_matches_keyword_rules_with_distinct_answers_only(spark, small_dir):
    rows = read_table(spark, small_dir, "responses").select("source_file", "row_no", "checkin_method", "gender")
    words = spark.createDataFrame([], "source string, target string")
    typed, _ = dataset.finalize(rows, words, words, [])
    assert "totem" not in typed._jdf.queryExecution().optimizedPlan().toString()
