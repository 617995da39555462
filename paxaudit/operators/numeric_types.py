"""Content-based typing of survey answers and the "was this asked" flags.

One wide aggregate scans the table once and decides, per column, whether at least 90% of its
real answers read as numbers and whether it ever holds the ``Not applicable`` sentinel. Only
that per-column summary (a few dozen rows) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import NOT_APPLICABLE, NUMBER_PATTERN, REFUSALS, parse_number, strip_ws
from .cleaning import LINEAGE, answer_columns

IGNORED_FOR_TYPING = (NOT_APPLICABLE,) + REFUSALS


def infer_numeric(
    df: DataFrame,
    threshold: float = 0.9,
    lineage: Sequence[str] = LINEAGE,
    ignored: Sequence[str] = IGNORED_FOR_TYPING,
) -> DataFrame:
    """Per answer column: ``n_values``, numeric ``share``, ``is_numeric`` and ``has_not_applicable``.

    Cells are unpivoted to ``(column, value)`` and counted with one partial aggregate keyed by
    column: small expressions that stay in generated code, and a tiny shuffle.
    """
    cols = answer_columns(df, lineage)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.v")
    t = strip_ws(F.col("v"))
    real = F.col("v").isNotNull() & ~t.isin(*ignored)
    counts = long.groupBy("column_name").agg(
        F.count_if(real).alias("n_values"),
        F.count_if(real & t.rlike(NUMBER_PATTERN)).alias("n_numeric"),
        F.count_if(F.col("v") == NOT_APPLICABLE).alias("n_not_applicable"),
    )
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    share = F.when(F.col("n_values") > 0, F.col("n_numeric") / F.col("n_values"))
    return counts.select(
        "column_name",
        F.col("n_values").cast("long").alias("n_values"),
        share.alias("share"),
        ((F.col("n_values") > 0) & (share >= threshold)).alias("is_numeric"),
        (F.col("n_not_applicable") > 0).alias("has_not_applicable"),
        F.element_at(order, F.col("column_name")).alias("_order"),
    )


def numeric_plan(inferred: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric columns, numeric columns that get an applicability flag), in table order."""
    rows = sorted(inferred.collect(), key=lambda r: r["_order"])
    numeric = [r.column_name for r in rows if r.is_numeric]
    flagged = [r.column_name for r in rows if r.is_numeric and r.has_not_applicable]
    return numeric, flagged


def applicability_long(
    df: DataFrame, numeric: Sequence[str], flagged: Sequence[str], keys: Sequence[str] = ("source_file", "row_no")
) -> DataFrame:
    """Long form per row and numeric column: parsed value and 0/1 asked flag (NULL if unflagged)."""
    flagged = set(flagged)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            parse_number(F.col(c)).alias("value"),
            (
                F.when(F.col(c).eqNullSafe(NOT_APPLICABLE), F.lit(0)).otherwise(F.lit(1))
                if c in flagged
                else F.lit(None).cast("int")
            ).alias("is_applicable"),
        )
        for c in numeric
    ]
    if not items:
        return df.sparkSession.createDataFrame(
            [], "source_file string, row_no int, column_name string, value double, is_applicable int"
        )
    return df.select(*keys, F.explode(F.array(*items)).alias("s")).select(*keys, "s.*")


def add_applicability(df: DataFrame, numeric: Sequence[str], flagged: Sequence[str], suffix: str = "_is_applicable") -> DataFrame:
    """Wide form: numeric columns typed as doubles, and a flag column appended for each flagged one."""
    numeric_set = set(numeric)
    base = [parse_number(F.col(c)).alias(c) if c in numeric_set else F.col(c) for c in df.columns]
    flags = [
        F.when(F.col(c).eqNullSafe(NOT_APPLICABLE), F.lit(0)).otherwise(F.lit(1)).alias(f"{c}{suffix}") for c in flagged
    ]
    return df.select(*base, *flags)
