"""Row-local cleaning of merged survey answers: blanks, refusals, labels, column layout.

Every operator here is a single projection or filter, so it fuses into the scan's
whole-stage code and works unchanged on streaming input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, normalize_key, normalize_text, parse_number, strip_ws

#: Columns that record where a row came from; they never count as answers.
LINEAGE = ("source_file", "row_no", "loaded_at")


def answer_columns(df: DataFrame, lineage: Sequence[str] = LINEAGE) -> list[str]:
    return [c for c in df.columns if c not in set(lineage)]


def clean_blanks(df: DataFrame, lineage: Sequence[str] = LINEAGE) -> DataFrame:
    """Blank or white-space-only answers become NULL, others are trimmed; empty rows dropped."""
    answers = answer_columns(df, lineage)
    cleaned = df.select(*[blank_to_null(c).alias(c) if c in answers else F.col(c) for c in df.columns])
    if not answers:
        return cleaned
    return cleaned.filter(F.coalesce(*[F.col(c) for c in answers]).isNotNull())


def unify_refusals(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    mapping: Mapping[str, str] | None = None,
    lineage: Sequence[str] = LINEAGE,
) -> DataFrame:
    """Exact refusal codes are rewritten to one spelling (default: NS and NS/NR/NA to NS/NR)."""
    mapping = dict(mapping or {"NS": "NS/NR", "NS/NR/NA": "NS/NR"})
    cols = set(columns) if columns is not None else set(answer_columns(df, lineage))
    expr_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])

    def fix(c: str):
        return F.coalesce(F.try_element_at(expr_map, F.col(c)), F.col(c)).alias(c)

    return df.select(*[fix(c) if c in cols else F.col(c) for c in df.columns])


def align_columns(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ("source_file", "row_no")) -> DataFrame:
    """Conform to ``keep`` then ``names`` (as strings): missing names become NULL, extras dropped."""
    present = set(df.columns)
    return df.select(
        *[F.col(k) for k in keep],
        *[F.col(n).cast("string").alias(n) if n in present else F.lit(None).cast("string").alias(n) for n in names],
    )


def satisfaction_label(
    df: DataFrame,
    score_col: str = "overall_satisfaction",
    positive: Sequence[float] = (4.0, 5.0),
    keep: Sequence[str] = ("source_file", "row_no", "airport", "process"),
) -> DataFrame:
    """Parsed satisfaction score and the 0/1 ``liked`` label; rows without a number dropped."""
    sat = parse_number(score_col)
    return (
        df.select(*[F.col(k) for k in keep], sat.alias("satisfaction"))
        .filter(F.col("satisfaction").isNotNull())
        .withColumn("liked", F.col("satisfaction").isin(*[float(p) for p in positive]).cast("int"))
    )


def coerce_target(
    df: DataFrame,
    score_col: str = "overall_satisfaction",
    positive: Sequence[float] = (4.0, 5.0),
    keep: Sequence[str] = ("source_file", "row_no"),
) -> DataFrame:
    """The ``liked`` label for every row: 1 for a score of exactly 4 or 5, else 0."""
    liked = F.coalesce(parse_number(score_col).isin(*[float(p) for p in positive]), F.lit(False)).cast("int")
    return df.select(*[F.col(k) for k in keep], liked.alias("liked"))


def text_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and distinct raw value (NULL included): normalized text and row count.

    Rows are counted per value first (partial aggregation), so normalization runs once per
    distinct value.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.raw_value")
    counts = long.groupBy("column_name", "raw_value").agg(F.count("*").alias("n_rows"))
    return counts.select("column_name", "raw_value", normalize_text("raw_value").alias("normalized"), "n_rows")


#: Durations written as ranges, in Portuguese and English, mapped to the range midpoint in seconds.
DURATION_SECONDS = {
    "30min a 1h": 2700.0,
    "30 min to 1 h": 2700.0,
    "1h a 1h30min": 4500.0,
    "1 h to 1 h 30 min": 4500.0,
    "1h30min a 2h": 6300.0,
    "1 h 30 min to 2 h": 6300.0,
    "2h a 2h30min": 8100.0,
    "2 h to 2 h 30 min": 8100.0,
    "2h30min a 3h": 9900.0,
    "2 h 30 min to 3 h": 9900.0,
    "mais de 3h": 10800.0,
    "more than 3 h": 10800.0,
}


def range_to_seconds(c, mapping: Mapping[str, float] = DURATION_SECONDS):
    """Seconds at the midpoint of a duration range, looked up by normalized key; else NULL."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, normalize_key(c))


def duration_seconds(df: DataFrame, columns: Sequence[str] = ("arrival_lead_time", "connection_wait_time")) -> DataFrame:
    """Long form per row and duration column: raw value, seconds and the not-asked flag."""
    long = df.select(
        "source_file",
        "row_no",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        ).alias("kv"),
    ).select("source_file", "row_no", "kv.column_name", "kv.raw_value")
    return long.select(
        "source_file",
        "row_no",
        "column_name",
        "raw_value",
        range_to_seconds(F.col("raw_value")).alias("seconds"),
        (normalize_key("raw_value") == "not applicable").alias("is_not_applicable"),
    )


def trimmed(c):
    return strip_ws(c)
