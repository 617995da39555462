"""Model tables kept as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\ufeff"


def read_model_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header line as the columns of ``schema``, found by name in any order.

    Only an empty field, quoted or not, is NULL; texts such as ``None`` or ``NA`` are categories like
    any other. Line breaks, quotes, commas and outer white space inside quoted fields are kept. A field
    that doesn't read as its column's number is an error. One task reads a file, as a field may hold line
    breaks; so keep large tables in many files, the way Spark writes them.
    """
    raw = spark.read.csv(
        path, header=True, multiLine=True, escape='"', nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, encoding="UTF-8"
    )
    raw = raw.toDF(*[c.removeprefix(BYTE_ORDER_MARK) for c in raw.columns])
    return raw.select(*[F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema])
