"""Whether scores can be taken as probabilities, and the rising step function that corrects them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = "model string, score_from double, score_to double, n_rows long, liked long, score_sum double, squares double"


def pool(steps: Iterable[tuple]) -> Iterator[tuple]:
    """Merge neighbouring steps ``(model, from, to, n, liked, ...sums)`` until the share of likes rises strictly.

    The steps come in order of score. Any range may be merged on its own first; the result is the same.
    """
    for _, own in groupby(steps, itemgetter(0)):
        done: list[tuple] = []
        for step in own:
            while done and done[-1][4] * step[3] >= step[4] * done[-1][3]:
                last = done.pop()
                step = (*last[:2], step[2], *(a + b for a, b in zip(last[3:], step[3:])))
            done.append(step)
        yield from done


def score_reliability(predictions: DataFrame) -> DataFrame:
    """Per model the corrected probability of each score range, and how far its scores are off on average.

    Repeated predictions count once. Distinct scores are sorted over all tasks and merged within each;
    one task a model then joins what is left, which is a small part of its distinct scores.
    """
    rows = predictions.dropDuplicates(["model", "row_id"])
    score, truth = F.col("score"), F.col("y_true")
    steps = rows.groupBy("model", "score").agg(F.count("*").alias("n_rows"), F.sum(truth).cast("long").alias("liked"), F.sum((score - truth) ** 2).alias("squares"))
    steps = steps.select("model", score.alias("score_from"), score.alias("score_to"), "n_rows", "liked", (score * F.col("n_rows")).alias("score_sum"), "squares")
    ordered = steps.repartitionByRange("model", "score_from").sortWithinPartitions("model", "score_from")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged, schema = [], None
        for batch in batches:
            schema = batch.schema
            merged = list(pool([*merged, *zip(*(c.to_pylist() for c in batch.columns))]))
        if merged:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*merged), schema)], schema=schema)

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("score_from")
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pool(zip(*(c.to_pylist() for c in table.columns)))), table.schema)], schema=table.schema)

    found = ordered.mapInArrow(merge, FIELDS).groupBy("model").applyInArrow(join, FIELDS)
    share = F.col("liked") / F.col("n_rows")
    # a step's squared differences from its own share add up to n * share * (1 - share)
    off = found.groupBy("model").agg((F.sum(F.col("squares") - F.col("liked") * (1 - share)) / F.sum("n_rows")).alias("miscalibration"))
    return found.join(off, "model").select(
        "model", "score_from", "score_to", "n_rows", "liked", (F.col("score_sum") / F.col("n_rows")).alias("mean_score"), share.alias("corrected"),
        F.greatest("miscalibration", F.lit(0.0)).alias("miscalibration"))
