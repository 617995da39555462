"""Seeded, partition-independent random draws as Column expressions.

A draw is a pure function of ``(seed, tag, key...)`` computed with the JVM's 64-bit xxHash, so the
same seed and input give the same values on any partitioning, after any executor loss and on
any re-execution. Use a different ``tag`` for every column, scenario and repeat so that draws
are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash64(seed: int, tag: str, *keys: str | Column) -> Column:
    """A 64-bit hash of the seed, a tag and key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(str(tag)), *[_as_col(k) for k in keys])


def uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """A uniform double in [0, 1) derived from the seed, the tag and the key columns."""
    return F.shiftrightunsigned(hash64(seed, tag, *keys), 11).cast("double") / F.lit(_TWO_53)


def normal(seed: int, tag: str, *keys: str | Column) -> Column:
    """A standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = uniform(seed, f"{tag}#bm1", *keys)
    u2 = uniform(seed, f"{tag}#bm2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
