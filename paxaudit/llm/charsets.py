"""Sets of hashed character n-grams of whole texts, and bounded training samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class GramSets:
    """The distinct character n-grams of a text, hashed to ``2 ** bits`` features."""

    def __init__(self, sizes: tuple[int, ...], bits: int):
        self.sizes, self.shift = sizes, np.uint32(32 - bits)
        self.slots = np.zeros(1 << bits, np.int32)

    def __call__(self, text: str) -> np.ndarray:
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        found, mixed = [], np.zeros(len(codes), np.uint32)
        for n in range(1, max(self.sizes) + 1):
            if len(codes) < n:
                break
            mixed = (mixed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
            if n in self.sizes:
                found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> self.shift)
        features = np.concatenate(found) if found else np.zeros(0, np.uint32)
        order = np.arange(len(features), dtype=np.int32)
        self.slots[features] = order
        return features[self.slots[features] == order]


def label_sample(rows: DataFrame, label: str, bound: int, seed: int) -> DataFrame:
    """About ``bound`` rows per value of ``label``, or all where there are fewer.

    Rows are drawn by a seeded hash of ``doc_id``, so the sample is the same on every run.
    """
    sizes = rows.groupBy(label).count().withColumn("_rate", F.lit(float(bound)) / F.col("count")).drop("count")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return rows.join(F.broadcast(sizes), label).where(draw < F.col("_rate")).drop("_rate")
