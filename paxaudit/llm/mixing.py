"""Mix document sources to target token weights, by thresholds on a hash of the document.

Each source gets a budget of tokens. Whole passes over the source use up most of a budget above
its size; the rest is taken from the documents whose hash lies below a threshold. A histogram of
tokens per source and hash bucket finds the bucket that holds the threshold, and only that bucket
is refined, so nothing is sorted and the work per level is one small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved, spread_join

#: Buckets of one histogram level, as bits, and the number of nested levels.
LEVEL_BITS, LEVELS = 10, 4


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_passes: float) -> DataFrame:
    """Targets per source from ``sizes(source, source_size)``: ``source, source_size, target``.

    Sources in code-point order (NULL last) take the weights in turn and share ``total_share`` of
    all tokens. No target exceeds ``max_passes`` times its source; what is above goes to the
    others by weight. With sources ordered by the level at which they fill up, the common level is
    the first one at which the source in turn is not yet full.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(every) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    budget = F.sum("source_size").over(whole) * F.lit(float(total_share))
    used = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (budget - used) / open_weight).withColumn("turn", F.row_number().over(fill))
    open_turn = F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("turn"))
    level = F.min_by("level", open_turn).over(whole)
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def _hash(columns: Sequence[str], seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 64 - LEVEL_BITS * LEVELS)


def _passes(max_passes: float) -> Column:
    more = (F.col("_hash") < F.col("_threshold")) & (F.col("_full") < F.lit(max_passes))
    return F.col("_full") + more.cast("int")


def mix(
    docs: DataFrame, weights: Sequence[float], total_share: float = 1.5, max_passes: float = 2.0, seed: int = 11
) -> DataFrame:
    """How often each document is taken so that sources meet their token targets.

    Returns ``doc_id, source, size, source_size, target, passes`` for every row. ``passes`` counts
    the copies to take. The same seed gives the same mix on any cluster; rows with equal doc_id
    are taken alike. Texts without words have size 0 and count as taken when their hash is. An
    empty table gives an empty result.
    """
    sized = saved(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash(["doc_id"], seed).alias("_hash")),
        "document-sizes",
    )
    taken = spread_join(sized, _thresholds(sized, weights, total_share, max_passes), ["source"], "doc_id")
    return taken.select("doc_id", "source", "size", "source_size", "target", _passes(max_passes).alias("passes"))


def take(
    docs: DataFrame, weights: Sequence[float], total_share: float = 1.5, max_passes: float = 2.0, seed: int = 11
) -> DataFrame:
    """The rows of ``docs`` that meet the sources' token targets, repeats as repeated rows.

    Each row is drawn by a hash of all its columns, so rows without a doc_id or with a doc_id that
    others share are drawn on their own.
    """
    hashed = docs.withColumn("_hash", _hash(docs.columns, seed))
    sized = saved(hashed.select("source", word_count(F.col("text")).alias("size"), "_hash"), "document-sizes")
    thresholds = _thresholds(sized, weights, total_share, max_passes).select("source", "_full", "_threshold")
    drawn = spread_join(hashed, thresholds, ["source"], "_hash").withColumn("_passes", _passes(max_passes)).where("_passes > 0")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_passes").cast("int")))).select(*docs.columns)


def _thresholds(sized: DataFrame, weights: Sequence[float], total_share: float, max_passes: float) -> DataFrame:
    """Whole passes ``_full`` over each source, and the hash ``_threshold`` below which a row is taken once more."""
    targets = budgets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_passes)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # open: tokens still to take below the threshold; prefix: hash of the boundary bucket so far
    bounds = targets.withColumn("full", full.cast("int")).withColumn("open", F.col("target") - F.col("full") * F.col("source_size"))
    bounds = saved(bounds.withColumn("prefix", F.lit(0).cast("long")), "budgets")
    for level in range(1, LEVELS + 1):
        # only rows of the boundary bucket go on; the bounds hold one row a source
        edges = bounds.select(F.col("source").alias("s"), "prefix", "open")
        above = F.shiftright("_hash", LEVEL_BITS * (LEVELS - level + 1))
        left = sized.join(edges, F.col("source").eqNullSafe(F.col("s")) & (above == F.col("prefix")))
        bucket = F.shiftright("_hash", LEVEL_BITS * (LEVELS - level))
        inside = left.groupBy("source", bucket.alias("bucket"), "open").agg(F.sum("size").alias("tokens"))
        below = F.coalesce(F.sum("tokens").over(
            Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        edge = inside.withColumn("below", below).where("below <= open").groupBy("source").agg(
            F.max_by(F.struct("bucket", "below", "tokens"), "bucket").alias("edge"))
        bounds = saved(
            bounds.join(edge.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "full",
                (F.col("open") - F.coalesce("edge.below", F.lit(0))).alias("open"),
                F.coalesce("edge.bucket", F.shiftleft("prefix", LEVEL_BITS)).alias("prefix"),
                F.coalesce("edge.tokens", F.lit(0)).alias("edge_tokens")),
            "budgets",
        )
    # the last bucket is taken whole if that comes nearer to the target
    threshold = F.col("prefix") + F.when(2 * F.col("open") >= F.col("edge_tokens"), 1).otherwise(0)
    return bounds.select("source", "source_size", "target", F.col("full").alias("_full"), threshold.alias("_threshold"))
