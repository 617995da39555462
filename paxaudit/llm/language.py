"""Language identification with string kernels.

The kernel of two texts is the cosine of their sets of character n-grams of length 1 to 3 (the
blended spectrum, by presence). A Nystrom map onto landmark texts makes kernel ridge regression,
one language against the rest, linear in the number of texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .charsets import GramSets, label_sample
from .common import with_text_values

SIZES, BITS = (1, 2, 3), 17
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: Texts scored by one matrix product.
BATCH_TEXTS = 256


@dataclass
class LanguageModel:
    """``features`` are the landmarks' n-grams; ``weights`` has a row for each and a column per language."""

    languages: list[str]
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and confidence from 0 to 1 of each text; ``und`` and 0 without letters."""
        out = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.languages:
            return out
        grams, present = GramSets(SIZES, BITS), np.zeros(1 << BITS, np.float32)
        rows = [k for k, t in enumerate(texts) if t and _LETTER.search(t)]
        for at in range(0, len(rows), BATCH_TEXTS):
            part = rows[at : at + BATCH_TEXTS]
            matrix = np.empty((len(part), len(self.features)), np.float32)
            for row, k in enumerate(part):
                found = grams(texts[k])
                present[found] = len(found) ** -0.5
                matrix[row] = present[self.features]
                present[found] = 0
            values = matrix @ self.weights
            for k, best, value in zip(part, values.argmax(axis=1), values.max(axis=1)):
                out[k] = self.languages[best], float(min(max((value + 1) / 2, 0.0), 1.0))
        return out


def fit(labelled: DataFrame, per_language: int = 400, landmarks: int = 48, ridge: float = 1e-3, seed: int = 3) -> LanguageModel:
    """Learn languages from ``labelled(doc_id, text, lang)``.

    At most about ``per_language`` texts a language are used, the first ``landmarks`` of them as
    landmarks. Rows without a language or without letters are ignored; texts that share a doc_id all
    count for each of its languages. Without any labelled text the model knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    known = labelled.select("doc_id", "lang")
    chosen = F.broadcast(label_sample(known, "lang", per_language, seed).select("doc_id", F.col("lang").alias("_lang")))
    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("grams", pa.binary())])

    def run(batches):
        grams = GramSets(SIZES, BITS)
        for batch in batches:
            rows = [(i, lang, grams(text).tobytes()) for i, lang, text in zip(*(c.to_pylist() for c in batch.columns)) if _LETTER.search(text)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else ([], [], []), schema)], schema=schema)

    texts = labelled.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id").select("doc_id", "_lang", "text")
    sample = texts.mapInArrow(run, "doc_id long, lang string, grams binary").toPandas().sort_values(["lang", "doc_id"])
    languages = sorted(sample.lang.unique())
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    sets = [np.frombuffer(g, np.uint32) for g in sample.grams]
    marks = np.flatnonzero(sample.groupby("lang").cumcount().to_numpy() < landmarks)
    features = np.unique(np.concatenate([sets[k] for k in marks]))
    column = np.full(1 << BITS, len(features))
    column[features] = np.arange(len(features))

    def rows(which) -> np.ndarray:
        matrix = np.zeros((len(which), len(features) + 1), np.float32)
        for row, k in enumerate(which):
            matrix[row, column[sets[k]]] = len(sets[k]) ** -0.5
        return matrix[:, :-1]

    anchors = rows(marks)
    kernel = np.concatenate([rows(range(k, min(k + BATCH_TEXTS, len(sets)))) @ anchors.T for k in range(0, len(sets), BATCH_TEXTS)]).astype(float)
    target = np.where(sample.lang.to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    inner = kernel.T @ kernel + ridge * len(sets) * (anchors @ anchors.T).astype(float) + 1e-6 * np.eye(len(marks))
    weights = anchors.T @ np.linalg.solve(inner, kernel.T @ target).astype(np.float32)
    return LanguageModel(languages, features.astype(np.int64), weights)


def identify(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Append the language of every whole text and its confidence; only the text is looked at.

    Repeated rows get equal answers, other columns pass through, and an empty table stays empty.
    """
    fields = [(names[0], "string", pa.string()), (names[1], "double", pa.float64())]
    return with_text_values(docs, lambda: model.predict, fields, BATCH_TEXTS)
