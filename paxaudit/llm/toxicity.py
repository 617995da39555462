"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each feature is the presence of a hashed n-gram, multiplied by the log ratio of its smoothed
frequency in toxic and in other texts. A logistic regression on these features gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .charsets import GramSets, label_sample
from .common import with_text_values

SIZES, BITS = (4, 5, 6, 7), 20


@dataclass
class ToxicityModel:
    """A weight per n-gram feature and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        """A function from text to a score between 0 and 1."""
        table, grams = np.zeros(1 << BITS), GramSets(SIZES, BITS)
        table[self.features] = self.weights
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.intercept + table[grams(text or "")].sum(), -500, 500))))


def telling_grams(texts: DataFrame, drawn: dict[int, int], features: int, smoothing: float) -> DataFrame:
    """``(gram, ratio)`` of the n-grams whose log-count ratios between the classes stand out most.

    ``texts`` has ``doc_id, _toxic, text`` and ``drawn`` its rows a class. Every task counts its own
    texts first, so one row per task and n-gram is shuffled.
    """
    schema = pa.schema([("gram", pa.int32()), ("clean", pa.int32()), ("toxic", pa.int32())])

    def run(batches):
        grams, found = GramSets(SIZES, BITS), np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for side, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                found[side][grams(text.as_py() or "")] += 1
        seen = np.flatnonzero(found.any(axis=0)).astype(np.int32)
        for part in (seen[k : k + 65_536] for k in range(0, len(seen), 65_536)):
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(n[part]) for n in found)], schema=schema)

    counts = texts.mapInArrow(run, "gram int, clean int, toxic int").groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = {side: (F.col(name) + smoothing) / (2 * smoothing + drawn.get(side, 0)) for side, name in ((0, "clean"), (1, "toxic"))}
    ratio = F.log(share[1] / share[0])
    rank = F.abs(ratio) * F.sqrt(F.col("clean") + F.col("toxic"))
    return counts.select("gram", ratio.alias("ratio"), rank.alias("_rank")).orderBy(F.desc("_rank"), "gram").limit(features).drop("_rank")


def gram_columns(texts: DataFrame, picked: np.ndarray) -> DataFrame:
    """``(doc_id, toxic, columns_held)``: which of the ``picked`` n-grams each text holds, as 32-bit positions."""
    schema = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("columns_held", pa.binary())])

    def run(batches):
        grams, column = GramSets(SIZES, BITS), np.full(1 << BITS, -1, np.int32)
        column[picked] = np.arange(len(picked))
        for batch in batches:
            held = (column[grams(t.as_py() or "")] for t in batch.column(2))
            sets = [h[h >= 0].tobytes() for h in held]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())], schema=schema)

    return texts.mapInArrow(run, "doc_id long, toxic int, columns_held binary")


def fit(
    docs: DataFrame, labels: DataFrame, per_class: int = 1500, features: int = 20_000, smoothing: float = 0.5,
    penalty: float = 1e-3, seed: int = 5,
) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most about ``per_class`` labelled texts a class are used, and the ``features`` n-grams whose
    log-count ratios stand out most. Rows without a label are ignored. With one class only, every
    text gets that class's share as its score; without labels, 0.
    """
    marked = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("_toxic"))
    marked = docs.select("doc_id").distinct().join(marked, "doc_id")
    sizes = {r["_toxic"]: r["count"] for r in marked.groupBy("_toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 50.0 if 1 in sizes else -50.0)
    chosen = F.broadcast(label_sample(marked, "_toxic", per_class, seed))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id").select("doc_id", "_toxic", "text")
    drawn = {r["_toxic"]: r["count"] for r in texts.groupBy("_toxic").count().collect()}
    telling = telling_grams(texts, drawn, features, smoothing).toPandas().sort_values("gram")
    picked, scale = telling.gram.to_numpy(np.int64), telling.ratio.to_numpy(float)
    sample = gram_columns(texts, picked).toPandas().sort_values("doc_id")
    toxic = sample.toxic.to_numpy() == 1
    sets = [np.frombuffer(g, np.int32) for g in sample.columns_held]
    rows, columns = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    # classes keep their share of all labelled texts, however many of each were drawn
    weight = np.where(toxic, sizes[1] / max(toxic.sum(), 1), sizes[0] / max((~toxic).sum(), 1))
    weight = weight / weight.sum()
    w, b = np.zeros(len(picked)), float(np.log(weight[toxic].sum() / weight[~toxic].sum()))
    step_w, step_b = np.zeros(len(picked)), 0.0
    for k in range(1, 301):  # Adagrad on the full sample
        p = 1 / (1 + np.exp(-np.clip(b + np.bincount(rows, (w * scale)[columns], len(sets)), -500, 500)))
        off = weight * (p - toxic)
        slope = scale * np.bincount(columns, off[rows], len(picked)) + penalty * w
        step_w, step_b = step_w + slope**2, step_b + off.sum() ** 2
        w -= 0.1 * slope / (np.sqrt(step_w) + 1e-9)
        b -= 0.1 * off.sum() / (np.sqrt(step_b) + 1e-9)
    return ToxicityModel(picked, w * scale, b)


def score_texts(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Append the score of every whole text; only the text is looked at, NULL counts as empty."""

    def make():
        score = model.scorer()
        return lambda texts: [(score(text),) for text in texts]

    return with_text_values(docs, make, [(name, "double", pa.float64())])
