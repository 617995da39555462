"""Named jobs that read raw survey files, the open-data catalogue and survey workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import catalogue as ca
from ..sources import delimited as dl
from ..sources import workbook as wb
from ..session import read_table, scratch_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_lines")


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questionnaire").filter(F.col("alias").isNotNull()).select("alias", "header")


def header_detection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: delimiter, header line, whether a marker decided, header cell count."""
    return dl.detect_headers(_lines(spark, data_dir)).drop("raw_cells")


def header_normalization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file and header position: raw and merge-ready names."""
    return dl.normalize_headers(dl.detect_headers(_lines(spark, data_dir)), _aliases(spark, data_dir))


def schema_fingerprint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: ordered header names and their short SHA-256 layout key."""
    return dl.schema_fingerprints(_lines(spark, data_dir))


def ingest_survey_files(lines: DataFrame, aliases: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(long answers, rejected files) of the .csv files among ``lines``."""
    csv = lines.filter(dl.is_csv_name(F.col("source_file")))
    headers = dl.detect_headers(csv)
    names = dl.normalize_headers(headers, aliases)
    answers = dl.long_answers(csv, headers, names)
    return answers, dl.rejected_files(lines, headers, answers)


def survey_file_ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All answers of all CSV survey files, one row per line and column; written as a table.

    The rejected-file list is written beside it, decided from the written answers so the raw
    lines are split only once.
    """
    lines = _lines(spark, data_dir)
    answers, _ = ingest_survey_files(lines, _aliases(spark, data_dir))
    path = scratch_path(spark, "answers")
    answers.write.mode("error").parquet(f"{path}/answers")
    written = spark.read.parquet(f"{path}/answers")
    headers = dl.detect_headers(lines.filter(dl.is_csv_name(F.col("source_file"))))
    dl.rejected_files(lines, headers, written).write.mode("error").parquet(f"{path}/rejected")
    return written


def rejected_survey_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files that give no answers, with the reason, so deliveries can be chased."""
    _, rejected = ingest_survey_files(_lines(spark, data_dir), _aliases(spark, data_dir))
    return rejected


def column_rename_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """English output names for the merged Portuguese column names, flags included."""
    answers, _ = ingest_survey_files(_lines(spark, data_dir), _aliases(spark, data_dir))
    names = answers.select("column_name").distinct()
    q = read_table(spark, data_dir, "questionnaire").select(F.col("header"), F.col("name"))
    return rename_columns(names, q)


def rename_columns(names: DataFrame, questionnaire: DataFrame, flag_suffix: str = " is applicable") -> DataFrame:
    """``(column_name, output_name, is_mapped)`` from a header -> name dictionary."""
    direct = questionnaire.select(F.col("header").alias("column_name"), F.col("name").alias("_direct")).dropDuplicates(["column_name"])
    base = F.when(F.col("column_name").endswith(flag_suffix), F.expr(f"substring(column_name, 1, length(column_name) - {len(flag_suffix)})"))
    staged = names.withColumn("_base", base).join(direct, on="column_name", how="left")
    flagmap = questionnaire.select(F.col("header").alias("_base"), F.col("name").alias("_flagged")).dropDuplicates(["_base"])
    staged = staged.join(flagmap, on="_base", how="left")
    out = (
        F.when(F.col("_direct").isNotNull(), F.col("_direct"))
        .when(F.col("_base").isNotNull(), F.concat(F.coalesce("_flagged", "_base"), F.lit("_is_applicable")))
        .otherwise(F.col("column_name"))
    )
    mapped = F.col("_direct").isNotNull() | (F.col("_base").isNotNull() & F.col("_flagged").isNotNull())
    return staged.select("column_name", out.alias("output_name"), mapped.alias("is_mapped"))


def _resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resources")


def resource_filter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records that are spreadsheets or CSV files by declared format or URL suffix."""
    return ca.filter_resources(_resources(spark, data_dir))


RESOURCE_FILTER_SQL = r"""
SELECT * FROM resources
WHERE regexp_replace(lower(coalesce(format, '')), '^\.+|\.+$', '', 'g') IN ('csv', 'xlsx', 'xls')
   OR (CASE WHEN string_split(split_part(url, '?', 1), '/')[-1] LIKE '%.%'
            THEN lower(string_split(string_split(split_part(url, '?', 1), '/')[-1], '.')[-1]) ELSE '' END) IN ('csv', 'xlsx', 'xls')
"""


def layout_grouping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue survey files grouped by header layout; the report is also written as JSON."""
    report = ca.resource_report(_resources(spark, data_dir), dl.schema_fingerprints(_lines(spark, data_dir)))
    groups = ca.schema_groups(report)
    path = scratch_path(spark, "layouts")
    groups.write.mode("error").json(f"{path}/groups")
    report.drop("columns").write.mode("error").json(f"{path}/records")
    return spark.read.schema(groups.schema).json(f"{path}/groups")


def layout_resource_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue record that names a fingerprinted survey file: the file, the record and its layout key."""
    return ca.resource_report(_resources(spark, data_dir), dl.schema_fingerprints(_lines(spark, data_dir)))


def workbook_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of each workbook's first data sheet, in long form, header detected as for CSV."""
    return wb.scan_workbooks(read_table(spark, data_dir, "sheet_cells"))
