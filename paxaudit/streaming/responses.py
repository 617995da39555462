"""Structured Streaming jobs over newly delivered survey rows.

Survey files are delivered in batches (a landing folder of Parquet files, in load order).
Both jobs are restartable: progress and aggregation state live in a checkpoint folder, so a
stopped job resumes where it left off, without loss and without counting a row twice.

* :func:`run_incremental_labelling` cleans and labels each new row and appends it to a
  Parquet table through the file sink, whose commit log makes the appends exactly-once.
* :func:`run_airport_month_totals` keeps per-airport, per-survey-month totals in the
  streaming state store. There is no watermark: survey months are few per airport, and a row
  whose survey date lies long before its load time must still update its month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import parse_number, strip_ws
from ..operators.cleaning import clean_blanks

LABELLED_COLUMNS = ("source_file", "row_no", "loaded_at", "airport", "process", "satisfaction", "liked")


def label_rows(rows: DataFrame) -> DataFrame:
    """Clean and label answer rows (batch or streaming): rows without a numeric score dropped.

    A row with a score has an answer, so no other columns are read to find empty rows.
    """
    cleaned = clean_blanks(rows.select("source_file", "row_no", "loaded_at", "airport", "process", "overall_satisfaction"))
    sat = parse_number("overall_satisfaction")
    return (
        cleaned.select("source_file", "row_no", "loaded_at", "airport", "process", sat.alias("satisfaction"))
        .filter(F.col("satisfaction").isNotNull())
        .withColumn("liked", F.col("satisfaction").isin(4.0, 5.0).cast("int"))
    )


def survey_month(c: Column) -> Column:
    """First day of the survey month from ``dd/mm/yyyy``, ``dd/mm/yy`` (2000+yy) or ``yyyy-mm-dd``."""
    s = strip_ws(c)
    long_year = F.try_to_date(s, "d/M/yyyy")
    short_year = F.try_to_date(s, "d/M/yy")
    iso = F.try_to_date(s, "yyyy-M-d")
    d = (
        F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), long_year)
        .when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), short_year)
        .when(s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), iso)
    )
    return F.trunc(d, "month")


def month_rows(rows: DataFrame) -> DataFrame:
    """Labelled rows keyed by normalized airport and survey month."""
    cleaned = clean_blanks(rows.select("airport", "survey_date", "overall_satisfaction"))
    sat = parse_number("overall_satisfaction")
    return (
        cleaned.select(
            F.upper(strip_ws(F.col("airport"))).alias("airport"),
            survey_month(F.col("survey_date")).alias("survey_month"),
            sat.alias("satisfaction"),
        )
        .filter(F.col("satisfaction").isNotNull())
        .select("airport", "survey_month", F.col("satisfaction").isin(4.0, 5.0).cast("long").alias("liked"))
    )


def month_totals(rows: DataFrame) -> DataFrame:
    """Per airport and survey month: respondents, liked and liked share (batch or streaming)."""
    return month_rows(rows).groupBy("airport", "survey_month").agg(
        F.count("*").alias("respondents"), F.sum("liked").cast("long").alias("liked")
    )


def _stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def run_incremental_labelling(
    spark: SparkSession, landing: str, schema: T.StructType, output: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Process every file now in ``landing`` (resuming from ``checkpoint``) and stop."""
    query = (
        label_rows(_stream(spark, landing, schema, files_per_trigger))
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_airport_month_totals(
    spark: SparkSession, landing: str, schema: T.StructType, output: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Update the per-airport, per-month totals with every file now in ``landing`` and stop.

    Each micro-batch writes the full current totals to ``<output>/batch=<id>``; a re-run of a
    batch after a failure rewrites the same folder with the same content, and
    :func:`read_latest_totals` reads the newest complete snapshot.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    query = (
        month_totals(_stream(spark, landing, schema, files_per_trigger))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The newest totals snapshot, with the liked share."""
    snaps = spark.read.parquet(output)
    latest = snaps.agg(F.max("batch").alias("batch"))
    return snaps.join(latest, on="batch", how="left_semi").select(
        "airport",
        "survey_month",
        "respondents",
        "liked",
        (F.col("liked") / F.col("respondents")).alias("liked_share"),
    )
