"""Named jobs that clean, label, route and type the merged survey answers.

Each job takes ``(spark, data_dir)`` and returns one DataFrame. ``*_SQL`` constants state the
same result in DuckDB SQL over views named like the tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import NOT_APPLICABLE, parse_number
from ..operators import cleaning as cl
from ..operators import numeric_types as nt
from ..operators import routing as rt
from ..session import read_table, tune_for_wide_rows

_LINEAGE_SQL = "source_file, row_no, loaded_at"
_ANSWERS_SQL = "COLUMNS(* EXCLUDE (source_file, row_no, loaded_at))"
#: Leading/trailing white space (RE2 classes: ASCII space characters and Unicode separators).
_EDGE_WS_SQL = r"'^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$'"
_NUMBER_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, {_EDGE_WS_SQL}, '', 'g')"


def _num_sql(x: str) -> str:
    t = _trim_sql(x)
    return f"CASE WHEN regexp_matches({t}, {_NUMBER_SQL}) THEN CAST({t} AS DOUBLE) END"


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_wide_rows(spark)
    return read_table(spark, data_dir, "responses")


def blank_cleaning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers with blanks as NULL and text trimmed; rows with no answers dropped."""
    return cl.clean_blanks(_responses(spark, data_dir))


BLANK_CLEANING_SQL = f"""
SELECT * EXCLUDE (_any) FROM (
  SELECT *, coalesce(*COLUMNS(* EXCLUDE (source_file, row_no, loaded_at))) AS _any FROM (
    SELECT {_LINEAGE_SQL}, nullif({_trim_sql(_ANSWERS_SQL)}, '') FROM responses)
) WHERE _any IS NOT NULL
"""


def refusal_unification_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers with the refusal codes NS and NS/NR/NA rewritten to NS/NR."""
    return cl.unify_refusals(_responses(spark, data_dir))


REFUSAL_UNIFICATION_SQL = f"""
SELECT {_LINEAGE_SQL},
  CASE WHEN {_ANSWERS_SQL} IN ('NS', 'NS/NR/NA') THEN 'NS/NR' ELSE {_ANSWERS_SQL} END
FROM responses
"""


def schema_alignment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers conformed to the questionnaire's columns in code-point order."""
    names = sorted(r.name for r in read_table(spark, data_dir, "questionnaire").select("name").collect())
    return cl.align_columns(_responses(spark, data_dir), names)


#: The questionnaire's answer columns in code-point order.
QUESTION_NAMES = (
    "age_group", "airline", "airport", "airport_internet", "arrival_lead_time", "baggage_claim_process",
    "baggage_claim_time", "boarding_lounge_comfort", "checkin_method", "checkin_process", "checkin_queue_wait_time",
    "comments", "connection", "connection_wait_time", "customs_control", "customs_queue_wait_time",
    "disembarkation_method_used", "education", "flight", "flight_type", "food_beverage_outlets",
    "food_beverage_price_quality", "gender", "has_disability", "household_income", "internet_connection_speed",
    "location_and_movement", "month", "nationality", "overall_airport_cleanliness", "overall_satisfaction", "parking",
    "parking_value_for_money", "process", "reason", "requested_special_assistance", "respondent_key",
    "restroom_cleanliness", "restroom_maintenance", "restrooms", "security_queue_wait_time",
    "security_screening_process", "security_staff_service", "signage", "staff_courtesy", "survey_date", "terminal",
    "terminal_accessibility", "thermal_comfort", "ticket_purchase_channel", "transport_to_airport", "trip_purpose",
    "used_parking", "uses_assistive_device",
)
SCHEMA_ALIGNMENT_SQL = "SELECT source_file, row_no, " + ", ".join(QUESTION_NAMES) + " FROM responses"


def satisfaction_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a numeric overall score, labelled liked for exactly 4 or 5."""
    return cl.satisfaction_label(cl.clean_blanks(_responses(spark, data_dir)))


SATISFACTION_LABEL_SQL = f"""
WITH c AS ({BLANK_CLEANING_SQL}), s AS (
  SELECT source_file, row_no, airport, process, {_num_sql('overall_satisfaction')} AS satisfaction FROM c)
SELECT source_file, row_no, airport, process, satisfaction, CAST(satisfaction IN (4.0, 5.0) AS INTEGER) AS liked
FROM s WHERE satisfaction IS NOT NULL
"""


def target_coercion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The liked label for every answer row: 1 for a score of exactly 4 or 5, else 0."""
    return cl.coerce_target(_responses(spark, data_dir))


TARGET_COERCION_SQL = f"""
SELECT source_file, row_no, CAST(coalesce({_num_sql('overall_satisfaction')} IN (4.0, 5.0), false) AS INTEGER) AS liked
FROM responses
"""

TEXT_COLUMNS = ("ticket_purchase_channel", "transport_to_airport", "trip_purpose", "household_income")


def text_normalization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per free-text column and distinct raw value: the normalized matching key and row count."""
    return cl.text_value_counts(_responses(spark, data_dir), TEXT_COLUMNS)


TEXT_NORMALIZATION_SQL = (
    "WITH x AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw_value FROM responses" for c in TEXT_COLUMNS)
    + "), g AS (SELECT column_name, raw_value, count(*) AS n_rows FROM x GROUP BY ALL) "
    + "SELECT column_name, raw_value, "
    + f"regexp_replace(lower({_trim_sql('coalesce(raw_value, ' + chr(39) * 2 + ')')})"
    + r", '[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+', ' ', 'g') AS normalized, n_rows FROM g"
)


def duration_range_seconds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration answers as seconds at the range midpoint, with the not-asked flag."""
    return cl.duration_seconds(_responses(spark, data_dir))


_DUR_KEY = (
    r"regexp_replace(regexp_replace(lower("
    + _trim_sql("coalesce(raw_value, '')")
    + r"), '[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+', ' ', 'g'), '\.+$', '')"
)
DURATION_RANGE_SECONDS_SQL = (
    "WITH x AS ("
    + " UNION ALL ".join(
        f"SELECT source_file, row_no, '{c}' AS column_name, {c} AS raw_value FROM responses"
        for c in ("arrival_lead_time", "connection_wait_time")
    )
    + "), m AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{k}', {v})" for k, v in cl.DURATION_SECONDS.items())
    + ") AS t(k, seconds)) "
    + f"SELECT source_file, row_no, column_name, raw_value, m.seconds, {_DUR_KEY} = 'not applicable' AS is_not_applicable "
    + f"FROM x LEFT JOIN m ON m.k = {_DUR_KEY}"
)


def _routed(spark: SparkSession, data_dir: str, df: DataFrame | None = None) -> DataFrame:
    rules = rt.rules_from_questionnaire(read_table(spark, data_dir, "questionnaire"))
    base = cl.clean_blanks(_responses(spark, data_dir)) if df is None else df
    return rt.apply_routing(base, rules)


def questionnaire_routing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned answers with every question not put to the respondent marked Not applicable."""
    return _routed(spark, data_dir)


def numeric_inference_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed answer column: real answers, numeric share and the 90% decision."""
    return nt.infer_numeric(_routed(spark, data_dir)).drop("has_not_applicable", "_order")


def applicability_flags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric answers typed as numbers with a 0/1 asked flag, long form."""
    routed = _routed(spark, data_dir)
    numeric, flagged = nt.numeric_plan(nt.infer_numeric(routed))
    return nt.applicability_long(routed, numeric, flagged)


def process_followup_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asked share and mean follow-up rating of satisfied and unsatisfied passengers, per process."""
    questionnaire = read_table(spark, data_dir, "questionnaire")
    rules = rt.rules_from_questionnaire(questionnaire)
    cleaned = cl.clean_blanks(_responses(spark, data_dir))
    labelled = cleaned.withColumn("_sat", parse_number("overall_satisfaction")).filter(F.col("_sat").isNotNull())
    labelled = labelled.withColumn("_liked", F.col("_sat").isin(4.0, 5.0).cast("int"))
    routed = rt.apply_routing(labelled, rules)
    followups = [r.name for r in rules if r.parent and r.name in routed.columns]
    return followup_summary(routed, followups)


def followup_summary(routed: DataFrame, followups: list[str], process: str = "process", liked: str = "_liked") -> DataFrame:
    """One wide partial aggregate per (process, liked), then one row per follow-up question."""
    key = F.lower(cl.trimmed(F.col(process))).alias("process")
    aggs = [F.count("*").alias("respondents")]
    for i, q in enumerate(followups):
        asked = ~F.col(q).eqNullSafe(NOT_APPLICABLE)
        val = F.when(asked, parse_number(q))
        aggs += [F.count_if(asked).alias(f"a{i}"), F.count(val).alias(f"n{i}"), F.avg(val).alias(f"m{i}")]
    wide = routed.groupBy(key, F.col(liked).alias("liked")).agg(*aggs)
    return wide.select(
        "process",
        "liked",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(q).alias("question"),
                        F.col(f"a{i}").alias("asked"),
                        F.col(f"n{i}").alias("answered"),
                        F.col(f"m{i}").alias("mean_rating"),
                    )
                    for i, q in enumerate(followups)
                ]
            )
        ).alias("q"),
        "respondents",
    ).select(
        "process",
        "liked",
        "q.question",
        F.col("respondents").cast("long").alias("respondents"),
        F.col("q.asked").cast("long").alias("asked"),
        (F.col("q.asked") / F.col("respondents")).alias("asked_share"),
        F.col("q.answered").cast("long").alias("answered"),
        F.col("q.mean_rating").alias("mean_rating"),
    )
