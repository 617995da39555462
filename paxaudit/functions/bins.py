"""Right-closed binning as a Column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the bin ``(edges[i], edges[i+1]]``, the lowest edge included; else NULL.

    Spark ML's ``Bucketizer`` is left-closed, so the bins are written as a ``CASE`` chain.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    x = c.cast("double")
    expr = F.when(x.isNull() | (x < edges[0]), F.lit(None).cast("string"))
    for hi, label in zip(edges[1:], labels):
        expr = expr.when(x <= hi, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
