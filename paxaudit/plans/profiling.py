"""Named jobs that profile the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as pr
from ..operators.cleaning import clean_blanks
from ..operators.drift import answer_drift
from ..session import read_table, tune_for_wide_rows
from ..streaming.responses import survey_month


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_rows")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows whose row_id appears nowhere in the holdout predictions."""
    held = read_table(spark, data_dir, "predictions").select("row_id")
    return _rows(spark, data_dir).join(held, on="row_id", how="left_anti")


def class_distribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label class."""
    return pr.class_distribution(_rows(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT liked, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM model_rows GROUP BY liked
"""


def feature_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: type, gaps, distinct values, numeric moments, categorical mode."""
    return pr.feature_profile(_rows(spark, data_dir))


def dataset_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the model table."""
    return pr.dataset_summary(_rows(spark, data_dir))


def top_cardinality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 categorical features with the most distinct values."""
    return pr.top_cardinality(_rows(spark, data_dir), k=20)


def category_domains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed distinct training values of each categorical feature."""
    train = training_rows(spark, data_dir)
    return pr.category_domains(train, pr.categorical_features(train, exclude=()))


def anova_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features ranked by one-way ANOVA F between the label classes; top 22 selected."""
    return pr.anova_scores(_rows(spark, data_dir), k=22)


def rating_column_detection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which numeric features are 1-to-5 ratings."""
    return pr.rating_columns(_rows(spark, data_dir))


def approx_feature_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts and medians of every feature."""
    return pr.approx_feature_profile(_rows(spark, data_dir))


def age_bucketing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traveller age and flight distance in the fixed report groups."""
    from ..functions.bins import bucketize

    reviews = read_table(spark, data_dir, "trip_reviews")
    return reviews.select(
        "review_id",
        bucketize(F.col("age"), [0, 18, 30, 45, 60, float("inf")], ["0-18", "19-30", "31-45", "46-60", "61+"]).alias(
            "age_group"
        ),
        bucketize(
            F.col("flight_distance"), [0, 500, 1500, 3000, float("inf")], ["short", "medium", "long", "very_long"]
        ).alias("distance_group"),
    )


AGE_BUCKETING_SQL = """
SELECT review_id,
  CASE WHEN age < 0 THEN NULL WHEN age <= 18 THEN '0-18' WHEN age <= 30 THEN '19-30' WHEN age <= 45 THEN '31-45'
       WHEN age <= 60 THEN '46-60' WHEN age > 60 THEN '61+' END AS age_group,
  CASE WHEN flight_distance < 0 THEN NULL WHEN flight_distance <= 500 THEN 'short' WHEN flight_distance <= 1500 THEN 'medium'
       WHEN flight_distance <= 3000 THEN 'long' WHEN flight_distance > 3000 THEN 'very_long' END AS distance_group
FROM trip_reviews
"""

CATEGORY_DOMAINS_SQL = """
WITH train AS (SELECT * FROM model_rows WHERE row_id NOT IN (SELECT row_id FROM predictions)),
v AS (UNPIVOT (SELECT process, flight_type, gender, age_group, nationality, education, household_income, trip_purpose,
                      transport_to_airport, checkin_method, month FROM train)
      ON COLUMNS(*) INTO NAME column_name VALUE value),
d AS (SELECT DISTINCT column_name, value FROM v WHERE value IS NOT NULL)
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value)::INTEGER AS idx FROM d
"""


_STRING_COLUMNS = (
    "process", "flight_type", "gender", "age_group", "nationality", "education", "household_income", "trip_purpose",
    "transport_to_airport", "checkin_method", "month",
)
_MEASURE_COLUMNS = (
    "arrival_lead_time", "connection_wait_time", "checkin_process", "checkin_queue_wait_time", "staff_courtesy",
    "security_screening_process", "security_queue_wait_time", "customs_control", "customs_queue_wait_time",
    "food_beverage_outlets", "parking", "location_and_movement", "signage", "boarding_lounge_comfort", "restrooms",
    "restroom_cleanliness", "overall_airport_cleanliness", "baggage_claim_process",
)

TOP_CARDINALITY_SQL = (
    "WITH u AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, count(DISTINCT {c}) AS n_unique FROM model_rows" for c in _STRING_COLUMNS)
    + ") SELECT * FROM (SELECT (row_number() OVER (ORDER BY n_unique DESC, feature))::INTEGER AS rank, feature, "
    "n_unique::BIGINT AS n_unique FROM u) WHERE rank <= 20"
)

RATING_COLUMN_DETECTION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_values, "
    f"count({c}) > 0 AND coalesce(bool_and(abs({c} - round({c})) <= 1e-8 + 1e-5 * abs({c}) "
    f"AND round({c}) BETWEEN 1 AND 5), false) AS is_rating FROM model_rows"
    for c in _MEASURE_COLUMNS
)


def rating_satisfaction_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of satisfied passengers at each rating of each 1-to-5 rating question."""
    rows = _rows(spark, data_dir)
    ratings = [r.column_name for r in pr.rating_columns(rows).collect() if r.is_rating]
    return pr.rating_satisfaction_profile(rows, ratings)


RATING_SATISFACTION_PROFILE_SQL = (
    "WITH r AS ("
    + RATING_COLUMN_DETECTION_SQL
    + "), v AS (UNPIVOT (SELECT liked, "
    + ", ".join(_MEASURE_COLUMNS)
    + " FROM model_rows) ON "
    + ", ".join(_MEASURE_COLUMNS)
    + " INTO NAME column_name VALUE x) "
    "SELECT v.column_name, round(x)::INTEGER AS rating, count(*)::BIGINT AS n_rows, avg(liked::DOUBLE) AS liked_share "
    "FROM v JOIN r ON v.column_name = r.column_name AND r.is_rating WHERE x IS NOT NULL GROUP BY ALL"
)


def answer_drift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question and quarter, how far the answers depart from all earlier quarters."""
    tune_for_wide_rows(spark)
    rows = clean_blanks(read_table(spark, data_dir, "responses").dropDuplicates(["source_file", "row_no"]))
    kinds = {r["name"]: r.kind for r in read_table(spark, data_dir, "questionnaire").select("name", "kind").collect()}
    asked = lambda *wanted: [c for c in rows.columns if kinds.get(c) in wanted]
    quarter = F.trunc(survey_month(F.col("survey_date")), "quarter")
    return answer_drift(rows, quarter, asked("category", "duration"), asked("rating", "label")).withColumnRenamed("period", "quarter")
