"""How far a question's answers in a period depart from all earlier periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import parse_number
from ..session import scratch_path


def answer_drift(rows: DataFrame, period: Column, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """Compare each question's shares of answers in a period with those of all earlier ones together.

    Returns ``column_name, period, n_rows, n_answers, n_earlier, distance, new_answers``: ``distance`` is
    half the sum of absolute differences between the shares, NULL without answers on either side.
    Answers compare lower-cased, those of ``numbers`` columns as numbers where they are. Rows without a
    period are left out. Rows are counted per answer first and the counts written down; all later steps,
    reading numbers included, see distinct answers only.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("answer")) for c in [*texts, *numbers]]))
    dated = rows.select(period.alias("period"), *texts, *numbers).where("period IS NOT NULL")
    found = dated.select("period", cells.alias("c")).groupBy("c.column_name", "period", "c.answer").agg(F.count("*").alias("n"))
    number = F.when(F.col("column_name").isin(list(numbers)), parse_number("answer").cast("string"))
    path = scratch_path(rows.sparkSession, "answer-counts")
    found.groupBy("column_name", "period", F.coalesce(number, F.lower("answer")).alias("answer")).agg(F.sum("n").alias("n")).write.parquet(path)
    counts = rows.sparkSession.read.parquet(path)
    given = F.when(F.col("answer").isNotNull(), F.col("n"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("column_name", "period").agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum(given), F.lit(0)).alias("n_answers"))
    totals = totals.withColumn("n_earlier", F.coalesce(F.sum("n_answers").over(before("column_name")), F.lit(0)))
    seen = counts.where("answer IS NOT NULL").withColumn("earlier", F.coalesce(F.sum("n").over(before("column_name", "answer")), F.lit(0)))
    now, then = F.col("n") / F.nullif("n_answers", F.lit(0)), F.col("earlier") / F.nullif("n_earlier", F.lit(0))
    # earlier answers that the period lacks differ by their whole share
    distance = (F.sum(F.abs(now - then)) + 1 - F.sum(then)) / 2
    compared = seen.join(totals, ["column_name", "period"]).groupBy("column_name", "period").agg(
        F.when(distance > 1, 1.0).when(distance < 0, 0.0).otherwise(distance).alias("distance"), F.count_if(F.col("earlier") == 0).alias("new_answers"))
    return totals.join(compared, ["column_name", "period"], "left").withColumn("new_answers", F.coalesce("new_answers", F.lit(0)))
