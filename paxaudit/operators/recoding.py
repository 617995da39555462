"""Recoding long ``(column, value)`` answer tables through a dictionary of distinct answers.

Survey answers repeat heavily: a column holds a few hundred distinct spellings over millions of
rows. Each distinct ``(column, value)`` pair is recoded once, and the dictionary is joined back
to the rows, so the keyword rules run over the dictionary instead of over every cell.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Largest dictionary (distinct pairs) joined by broadcast; larger ones use a shuffled join.
BROADCAST_DICTIONARY_LIMIT = 1_000_000


def recode_distinct(
    long: DataFrame,
    recoders: Mapping[str, Callable[[Column], Column]],
    name: str = "column_name",
    value: str = "raw_value",
    out: str = "recoded",
) -> DataFrame:
    """Add ``out``: ``recoders[name](value)`` for every row of ``long``.

    Distinct non-NULL pairs come from a partial aggregate (a value held by a third of all rows
    costs one row per task), are recoded by one expression over the column name and joined back
    on ``(name, value)``. Every recoder maps NULL to NULL, so unmatched rows stay NULL. Columns
    without a recoder get NULL.
    """
    dictionary = _dictionary(long, recoders, name, value, out)
    if dictionary.count() <= BROADCAST_DICTIONARY_LIMIT:
        dictionary = F.broadcast(dictionary)
    return long.join(dictionary, on=[name, value], how="left").select(*long.columns, out)


def _dictionary(long: DataFrame, recoders: Mapping[str, Callable[[Column], Column]], name: str, value: str, out: str) -> DataFrame:
    """Every distinct non-NULL ``(name, value)`` with its recoded text ``out``."""
    pairs = long.select(name, value).filter(F.col(value).isNotNull()).distinct()
    expr = None
    for c, fn in recoders.items():
        branch = fn(F.col(value))
        expr = F.when(F.col(name) == c, branch) if expr is None else expr.when(F.col(name) == c, branch)
    recoded = F.lit(None).cast("string") if expr is None else expr
    return pairs.select(name, value, recoded.alias(out))


def recode_columns(df: DataFrame, recoders: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Recode text columns in place, each distinct answer once.

    The dictionary is written down and sent to every task, so wide rows are neither shuffled nor matched
    against keyword rules. One with too many distinct answers to be sent gains nothing: rows are then recoded as they stand.
    """
    if not recoders:
        return df
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in recoders]))
    long = df.select(cells.alias("cell")).select("cell.*")
    dictionary = cut_lineage(_dictionary(long, recoders, "column_name", "raw_value", "recoded"))
    if dictionary.count() > BROADCAST_DICTIONARY_LIMIT:
        return df.withColumns({c: fn(F.col(c)) for c, fn in recoders.items()})
    out = df
    for c in recoders:
        answers = dictionary.filter(F.col("column_name") == c).select(F.col("raw_value").alias(c), F.col("recoded").alias(f"_new_{c}"))
        out = out.join(F.broadcast(answers), on=c, how="left")
    return out.select(*[F.col(f"_new_{c}").alias(c) if c in recoders else F.col(c) for c in df.columns])
