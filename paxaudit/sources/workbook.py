"""Survey workbooks given as cells ``(workbook, sheet, row, col, value)``.

Workbook parsing itself is a per-file job (unzip and read the sheet XML); once cells are in a
table, choosing the data sheet, finding the header row and turning rows into long answers are
plain DataFrame operations, the same as for delimited files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .delimited import HEADER_WINDOW, MARKERS

SKIP_SHEETS = ("LEGENDA",)


def data_sheets(cells: DataFrame, skip: Sequence[str] = SKIP_SHEETS) -> DataFrame:
    """Per workbook, the first sheet (by name, as sheet order is not stored) not in ``skip``."""
    sheets = cells.select("workbook", "sheet").distinct().filter(~F.upper(F.col("sheet")).isin(*skip))
    w = Window.partitionBy("workbook").orderBy("sheet")
    return sheets.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def scan_workbooks(cells: DataFrame, markers: Sequence[str] = MARKERS, window: int = HEADER_WINDOW) -> DataFrame:
    """Long answers ``(workbook, sheet, row, column_name, value)`` of each workbook's data sheet.

    The header row is the first of the first ``window`` rows holding a marker cell, else the
    row with most non-empty cells (earliest on ties); names are trimmed, blanks become
    ``Unnamed`` and repeats get ``.1``, ``.2`` suffixes in column order.
    """
    picked = cells.join(data_sheets(cells), on=["workbook", "sheet"], how="left_semi")
    picked = picked.withColumn("value", strip_ws(F.col("value")))
    rows = picked.groupBy("workbook", "sheet", "row").agg(
        F.max(F.col("value").isin(*markers).cast("int")).alias("marked"), F.count_if(F.col("value") != "").alias("filled")
    )
    wr = Window.partitionBy("workbook", "sheet").orderBy("row")
    rows = rows.withColumn("_pos", F.row_number().over(wr)).filter(F.col("_pos") <= window)
    wh = Window.partitionBy("workbook", "sheet").orderBy(
        F.col("marked").desc(), F.when(F.col("marked") == 1, F.col("row")), F.col("filled").desc(), F.col("row")
    )
    header = rows.withColumn("_r", F.row_number().over(wh)).filter(F.col("_r") == 1).select(
        "workbook", "sheet", F.col("row").alias("header_row")
    )
    names = picked.join(header, on=["workbook", "sheet"]).filter(F.col("row") == F.col("header_row"))
    base = F.when(F.col("value") == "", F.lit("Unnamed")).otherwise(F.col("value"))
    names = names.withColumn("_base", base)
    wn = Window.partitionBy("workbook", "sheet", "_base").orderBy("col")
    n = F.row_number().over(wn) - 1
    names = names.select(
        "workbook",
        "sheet",
        "col",
        F.when(n == 0, F.col("_base")).otherwise(F.concat("_base", F.lit("."), n.cast("string"))).alias("column_name"),
    )
    data = picked.join(header, on=["workbook", "sheet"]).filter((F.col("row") > F.col("header_row")) & (F.col("value") != ""))
    return data.join(names, on=["workbook", "sheet", "col"], how="inner").select("workbook", "sheet", "row", "column_name", "value")
