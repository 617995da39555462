"""Distributed running sums and ranks without a single-partition window.

A window partitioned only by a handful of groups (a label, a model) puts every row of a group
into one task. The operators here split each group into ordered *buckets* (a monotone function
of the sort key), run the window inside ``(group, bucket)`` partitions, and add per-bucket
offsets that come from a small aggregated table (groups x buckets rows). Results equal a
global window over the group, while each task only sees one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.random import uniform

BUCKET = "_bucket"


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def bucketed_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    sums: dict[str, str | Column],
    bucket_descending: bool = False,
) -> DataFrame:
    """Add inclusive running sums over each ``keys`` group in ``order``.

    ``bucket`` must be an integer column that is non-decreasing along ``order`` (or
    non-increasing when ``bucket_descending``). ``sums`` maps an output name to the value
    summed; each output is the sum over all rows of the group up to and including the row.
    """
    keys = list(keys)
    vals = {name: (F.col(v) if isinstance(v, str) else v) for name, v in sums.items()}
    staged = df.withColumn(BUCKET, bucket)
    for name, v in vals.items():
        staged = staged.withColumn(f"_v_{name}", v)

    totals = staged.groupBy(*keys, BUCKET).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in vals]
    )
    border = F.col(BUCKET).desc() if bucket_descending else F.col(BUCKET).asc()
    wb = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        BUCKET,
        *[F.coalesce(F.sum(f"_t_{name}").over(wb), F.lit(0)).alias(f"_o_{name}") for name in vals],
    )
    w = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = staged.select(
        "*", *[F.sum(f"_v_{name}").over(w).alias(f"_l_{name}") for name in vals]
    )
    joined = local.join(offsets, on=[*keys, BUCKET], how="inner")
    out = joined.select(
        *[c for c in df.columns],
        BUCKET,
        *[(F.col(f"_l_{name}") + F.col(f"_o_{name}")).alias(name) for name in vals],
    )
    return out


def hash_rank(
    df: DataFrame,
    by: Sequence[str],
    key: str | Sequence[str],
    seed: int,
    tag: str = "rank",
    n_buckets: int = 64,
    rank_col: str = "_rank",
    u_col: str = "_u",
) -> DataFrame:
    """Rank rows 1..n inside each ``by`` group in a seeded random order.

    The order is the uniform hash ``u(seed, tag, key)`` with ties broken by the key, so it is
    identical under any partitioning. Buckets are ranges of ``u``; the hash spreads rows evenly
    over them, so no task holds more than about ``1 / n_buckets`` of a group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    u = uniform(seed, tag, *keys)
    staged = df.withColumn(u_col, u)
    bucket = F.least(F.floor(F.col(u_col) * n_buckets).cast("int"), F.lit(n_buckets - 1))
    ranked = bucketed_running_sums(
        staged,
        by,
        bucket,
        [F.col(u_col), *[F.col(k) for k in keys]],
        {rank_col: F.lit(1)},
    )
    return ranked.drop(BUCKET).withColumn(rank_col, F.col(rank_col).cast("long"))


def buckets_for(rows: int, target_rows_per_bucket: int = 200_000, cap: int = 1 << 16) -> int:
    """How many rank buckets a group of ``rows`` rows needs."""
    return int(max(1, min(cap, -(-rows // target_rows_per_bucket))))
