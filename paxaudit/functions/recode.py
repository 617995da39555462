"""English classes for the survey's closed and free-text answers.

Answers are compared as whole words without accents (:func:`classify`), and the first class that
matches wins, so narrower classes stand before wider ones. Income, age and terminal classes are
read from the numbers in the answer. An answer without a class of its own becomes ``Other``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import classify, map_category, plain_words

NO_ANSWER = ("Unknown/no answer", "ns|nr|prefiro nao")

TRIP_PURPOSES = (
    NO_ANSWER,
    ("Work and leisure", "lazer e trabalho|trabalho e lazer"),
    ("Work", "trabalho|negocios|reuniao"),
    ("Leisure", "lazer|turismo|ferias|passeio"),
    ("Visiting relatives", "parentes?|familia|familiares"),
    ("Visiting friends", "amig[ao]s?"),
    ("Returning home", "retorno|volta|casa"),
    ("Health treatment", "saude|tratamento|consulta"),
    ("Competitive exam", "concurso|prova"),
    ("Study", "estudos?|estudar|cursos?"),
    ("Conference", "congresso|seminario"),
    ("Sports event", "esportiv[ao]|campeonato"),
    ("Wedding", "casamento"),
    ("Moving home", "mudanca"),
    ("Shopping", "compras"),
    ("Religion", "religios[ao]|romaria"),
)

TRANSPORT_MODES = (
    NO_ANSWER,
    ("Rental car", "carro alugado"),
    ("Own car", "carro"),
    ("Motorcycle taxi", "mototaxi|moto taxi"),
    ("Ride-hailing app", "uber|99|aplicativo"),
    ("Taxi", "taxi"),
    ("Executive coach", "onibus executivo"),
    ("Bus", "onibus"),
    ("Lift from someone", "carona"),
    ("Hotel shuttle", "hotel"),
    ("Company transfer", "transfer"),
    ("Metro or train", "metro|trem"),
    ("On foot", "a pe|andando"),
    ("Bicycle", "bicicleta"),
)

#: Classes of the other answer columns that passengers or interviewers phrase freely.
ANSWER_CLASSES = {
    "ticket_purchase_channel": (
        NO_ANSWER,
        ("Online travel agency", "agencia de viage(?:m|ns) online"),
        ("Travel agency", "agencia"),
        ("Bought by the employer", "empresa"),
        ("Bought by someone else", "parente|amig[ao]"),
        ("Miles programme", "milhas"),
        ("Airport counter", "balcao"),
        ("Telephone", "telefone"),
        ("Website or app", "site app"),
        ("Airline website", "site"),
        ("Airline app", "aplicativo|app"),
    ),
    "uses_assistive_device": (
        NO_ANSWER,
        ("Powered wheelchair", "cadeira de rodas motorizada"),
        ("Manual wheelchair", "cadeira de rodas"),
        ("Hearing aid", "aparelho auditivo"),
        ("Cane", "bengala"),
        ("Crutches", "muletas?"),
        ("Walker", "andador"),
        ("Guide dog", "cao guia"),
        ("None", "nao|nenhum|nenhuma"),
    ),
    "requested_special_assistance": (
        NO_ANSWER,
        ("Yes, without notice", "sim sem aviso"),
        ("Yes, in advance", "sim com .*antecedencia"),
        ("Yes", "sim"),
        ("No", "nao"),
    ),
    "disembarkation_method_used": (
        NO_ANSWER,
        ("Stairs and bus", "escada e? ?onibus"),
        ("Jet bridge", "ponte"),
        ("Bus", "onibus"),
        ("Stairs", "escada"),
        ("Ambulift", "ambulift"),
    ),
    "checkin_method": (
        NO_ANSWER,
        ("No check-in", "nao fez"),
        ("Online and counter", "internet e balcao"),
        ("Kiosk and counter", "totem e? ?balcao"),
        ("Online", "internet"),
        ("App", "aplicativo"),
        ("Kiosk", "totem"),
        ("Counter", "balcao"),
    ),
    "process": (
        NO_ANSWER,
        ("Boarding", "embarque"),
        ("Disembarkation", "desembarque"),
        ("Connection", "conexao"),
    ),
    "flight_type": (NO_ANSWER, ("Domestic", "domestico"), ("International", "internacional")),
    "connection": (NO_ANSWER, ("Connecting", "conexao"), ("Boarded at the airport", "embarcado")),
    "has_disability": (
        NO_ANSWER,
        ("None", "nenhuma|none"),
        ("Physical", "fisica"),
        ("Visual", "visual"),
        ("Hearing", "auditiva"),
        ("Reduced mobility", "mobilidade reduzida"),
        ("Intellectual", "intelectual"),
    ),
    "used_parking": (NO_ANSWER, ("Yes", "sim|s"), ("No", "nao|n")),
    "nationality": (NO_ANSWER, ("Brazilian", "brasileir[ao]"), ("Foreign", "estrangeir[ao]")),
    "gender": (NO_ANSWER, ("Male", "masculino|m"), ("Female", "feminino|f")),
    "education": (
        NO_ANSWER,
        ("Postgraduate", "pos graduacao"),
        ("Higher education, unfinished", "superior incompleto"),
        ("Higher education", "superior"),
        ("Secondary", "medio"),
        ("Primary", "fundamental"),
    ),
}

MONTHS = {
    "janeiro": "January",
    "fevereiro": "February",
    "março": "March",
    "abril": "April",
    "maio": "May",
    "junho": "June",
    "julho": "July",
    "agosto": "August",
    "setembro": "September",
    "outubro": "October",
    "novembro": "November",
    "dezembro": "December",
}


def trip_purpose(c: str | Column) -> Column:
    return classify(c, TRIP_PURPOSES)


def transport_mode(c: str | Column) -> Column:
    return classify(c, TRANSPORT_MODES)


def number_band(c: str | Column, unit: str) -> Column:
    """``"De 4 a 10 ..."`` is ``4 to 10 <unit>``; one number is a lower or an upper bound by its words.

    Answers without a number are classified as refusals or ``Other``.
    """
    words = plain_words(c)
    first, second = F.regexp_extract(words, "([0-9]+)", 1), F.regexp_extract(words, "[0-9]+[^0-9]+([0-9]+)", 1)
    return (
        F.when(second != "", F.concat_ws(" ", first, F.lit("to"), second, F.lit(unit)))
        .when((first != "") & words.rlike(r"\bou mais\b"), F.concat(first, F.lit(f" {unit} or more")))
        .when((first != "") & words.rlike(r"\b(acima|mais)\b"), F.concat(F.lit("Over "), first, F.lit(f" {unit}")))
        .when((first != "") & words.rlike(r"\bate\b"), F.concat(F.lit("Up to "), first, F.lit(f" {unit}")))
        .otherwise(classify(c, (NO_ANSWER,)))
    )


def income_band(c: str | Column) -> Column:
    return number_band(c, "minimum wages")


def age_band(c: str | Column) -> Column:
    return number_band(c, "years")


def terminal(c: str | Column) -> Column:
    """``TPS2``, ``T2`` and ``Terminal 2`` are one terminal."""
    number = F.regexp_extract(plain_words(c), r"^(?:tps|t|terminal) ?([0-9]+)$", 1)
    named = classify(c, (NO_ANSWER, ("Single terminal", "unico")))
    return F.when(number != "", F.concat(F.lit("Terminal "), number)).otherwise(named)


def month(c: str | Column) -> Column:
    return map_category(c, MONTHS)


def recoders_for(columns) -> dict:
    """Column -> recoding expression builder, for the columns present."""
    by_rule = {"household_income": income_band, "age_group": age_band, "terminal": terminal, "month": month}
    by_class = {name: lambda c, classes=classes: classify(c, classes) for name, classes in ANSWER_CLASSES.items()}
    known = by_rule | by_class
    return {c: known[c] for c in columns if c in known}
