"""The open-data catalogue: which records are survey files, and how files group by layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLE_FORMATS = ("csv", "xlsx", "xls")


def url_path(url: Column) -> Column:
    """The URL cut at its first ``?``."""
    return F.substring_index(url, "?", 1)


def url_file_name(url: Column) -> Column:
    """Last path segment of the URL (query string removed)."""
    return F.substring_index(url_path(url), "/", -1)


def url_suffix(url: Column) -> Column:
    """Lower-cased text after the final dot of the URL's last segment; empty without a dot."""
    seg = url_file_name(url)
    return F.when(seg.contains("."), F.lower(F.substring_index(seg, ".", -1))).otherwise(F.lit(""))


def declared_format(fmt: Column) -> Column:
    """Declared format lower-cased with dots stripped from both ends; NULL counts as empty."""
    return F.regexp_replace(F.lower(F.coalesce(fmt, F.lit(""))), r"^\.+|\.+$", "")


def filter_resources(resources: DataFrame, formats: Sequence[str] = TABLE_FORMATS) -> DataFrame:
    """Records whose declared format or URL suffix is one of ``formats``."""
    keep = declared_format(F.col("format")).isin(*formats) | url_suffix(F.col("url")).isin(*formats)
    return resources.filter(keep)


def resource_report(resources: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Per kept record pointing at a fingerprinted file: file, name, format, url, columns, key."""
    kept = filter_resources(resources).withColumn("file", url_file_name(F.col("url")))
    fp = fingerprints.withColumnRenamed("source_file", "file")
    return kept.join(fp, on="file", how="inner").select(
        "resource_id", "file", "name", "format", "url", "n_columns", "schema_key", "columns"
    )


def schema_groups(report: DataFrame) -> DataFrame:
    """Groups of files sharing a layout key, ranked by file count then key, named ``group_NN_<key>``."""
    w_low = Window.partitionBy("schema_key").orderBy("resource_id")
    firsts = report.withColumn("_r", F.row_number().over(w_low)).filter(F.col("_r") == 1).select(
        "schema_key", F.col("columns").alias("g_columns"), F.col("n_columns").alias("g_n_columns")
    )
    groups = report.groupBy("schema_key").agg(
        F.count("*").cast("int").alias("n_files"), F.sort_array(F.collect_list("file")).alias("files")
    )
    groups = groups.join(firsts, on="schema_key", how="inner")
    w = Window.orderBy(F.col("n_files").desc(), F.col("schema_key").asc())
    numbered = groups.withColumn("_n", F.row_number().over(w))
    return numbered.select(
        F.concat(F.lit("group_"), F.format_string("%02d", F.col("_n")), F.lit("_"), F.col("schema_key")).alias("group_name"),
        "schema_key",
        "n_files",
        F.col("g_n_columns").cast("int").alias("n_columns"),
        "files",
        F.col("g_columns").alias("columns"),
    )
