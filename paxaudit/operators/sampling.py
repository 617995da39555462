"""Exact-size, seeded sampling and splitting.

Rows are ordered inside each class by the seeded hash ``u(seed, tag, row_id)`` (ties by the
key), ranked with bucketed windows (:func:`hash_rank`), and kept by comparing the rank with
a per-class quota. Quotas come from class counts, the only numbers that reach the driver.
Results are exact in size and identical under any partitioning or re-execution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import buckets_for, hash_rank


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}


def _quota_col(label: str, quotas: dict) -> F.Column:
    expr = None
    for k, q in quotas.items():
        cond = F.col(label).isNull() if k is None else (F.col(label) == F.lit(k))
        expr = F.when(cond, F.lit(int(q))) if expr is None else expr.when(cond, F.lit(int(q)))
    return (expr if expr is not None else F.lit(0)).otherwise(F.lit(0))


def _ranked(df: DataFrame, by: Sequence[str], key: str, seed: int, tag: str, largest: int) -> DataFrame:
    return hash_rank(df, by, key, seed, tag=tag, n_buckets=buckets_for(largest))


def balance_classes(df: DataFrame, label: str = "liked", key: str = "row_id", seed: int = 42) -> DataFrame:
    """Undersample to exactly the minority class size in each of the two classes."""
    counts = class_counts(df, label)
    if len(counts) != 2:
        raise ValueError(f"class balancing needs exactly two label values, found {sorted(counts, key=str)}")
    m = min(counts.values())
    ranked = _ranked(df, [label], key, seed, "balance", max(counts.values()))
    return ranked.filter(F.col("_rank") <= m).select(*df.columns)


def stratified_sample(df: DataFrame, fraction: float, label: str = "liked", key: str = "row_id", seed: int = 42) -> DataFrame:
    """Keep ``round-half-even(fraction * n)`` rows of each class."""
    if not (0.0 < fraction <= 1.0):
        raise ValueError("fraction must lie in (0, 1]")
    counts = class_counts(df, label)
    quotas = {k: round(fraction * n) for k, n in counts.items()}
    ranked = _ranked(df, [label], key, seed, "sample", max(counts.values(), default=1))
    return ranked.filter(F.col("_rank") <= _quota_col(label, quotas)).select(*df.columns)


def holdout_quotas(counts: dict, test_size: float) -> dict:
    """Largest-remainder split of ``ceil(test_size * N)`` holdout rows over the classes."""
    n = sum(counts.values())
    h = math.ceil(test_size * n)
    base = {k: (h * c) // n for k, c in counts.items()}
    rem = {k: (h * c) % n for k, c in counts.items()}
    left = h - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rem[k], str(k)))[:left]:
        base[k] += 1
    return base


def stratified_split(
    df: DataFrame, test_size: float = 0.1, label: str = "liked", key: str = "row_id", seed: int = 42, split_col: str = "split"
) -> DataFrame:
    """Add ``split`` = ``test`` for a stratified holdout of ``ceil(test_size * N)`` rows, else ``train``."""
    counts = class_counts(df, label)
    quotas = holdout_quotas(counts, test_size)
    ranked = _ranked(df, [label], key, seed, "split", max(counts.values(), default=1))
    return ranked.select(
        *df.columns, F.when(F.col("_rank") <= _quota_col(label, quotas), "test").otherwise("train").alias(split_col)
    )


def stratified_folds(
    df: DataFrame, k: int = 5, label: str = "liked", key: str = "row_id", seed: int = 42, fold_col: str = "fold"
) -> DataFrame:
    """Deal each class's shuffled rows round-robin into ``k`` folds."""
    counts = class_counts(df, label)
    ranked = _ranked(df, [label], key, seed, f"folds{k}", max(counts.values(), default=1))
    return ranked.select(*df.columns, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int").alias(fold_col))


def sample_n(df: DataFrame, n: int = 5000, key: str = "row_id", seed: int = 42) -> DataFrame:
    """All rows if there are at most ``n``, else exactly ``n`` drawn uniformly."""
    total = df.count()
    if total <= n:
        return df
    ranked = _ranked(df.withColumn("_all", F.lit(0)), ["_all"], key, seed, "subsample", total)
    return ranked.filter(F.col("_rank") <= n).select(*df.columns)
