"""Quality measures of whole texts and a short-circuit cascade of quality rules.

Everything is a column expression, so no text leaves the JVM. The cascade times each rule and
counts its rejections on a sample, then asks the rules in the order of rejections per second; a
text that one rule rejects is not shown to the next.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved

SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
WINDOW = 5
#: Texts on which rules are timed, at most about.
SAMPLE_TEXTS = 500


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: ``doc_id, text`` and

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line) and ``n_repeat_words`` (words in five-word windows that
    occur twice or more in the text). A NULL text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE + "+"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    out = docs.select("doc_id", "text", words.alias("_words"), lines.alias("_lines"))
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get("_words", i + k) for k in range(1, WINDOW)]),
    )
    out = out.select(
        "doc_id", "text", F.size("_words").cast("long").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    # only texts with a repeated window are looked at further: sort windows, keep positions of equal neighbours
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(repeated, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    out = out.withColumn("_placed", placed).drop("_windows")
    same = lambda x, k: F.coalesce(x["h"] == F.get("_placed", k)["h"], F.lit(False))
    equal = F.filter("_placed", lambda x, k: same(x, k + 1) | ((k > 0) & same(x, F.greatest(k - 1, F.lit(0)))))
    out = out.withColumn("_starts", F.array_sort(F.transform(equal, lambda x: x["i"]))).drop("_placed")
    covered = F.transform("_starts", lambda i, k: F.least(F.coalesce(F.get("_starts", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_starts")


def default_rules() -> dict[str, Column]:
    """Conditions on ``text`` under which a text is rejected."""
    text = F.coalesce("text", F.lit(""))
    words = F.greatest(F.regexp_count(text, F.lit(WORD + "+")), F.lit(1))
    return {
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")) > 0.15 * words,
        "shouting": F.regexp_count(text, F.lit("!!")) > 0.15 * words,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}{2}")) > 0.3 * words,
        "no_letters": ~text.rlike(r"\p{L}"),
        "long_words": F.length(text) > 40 * words,
    }


def ordered_rules(docs: DataFrame, rules: dict[str, Column], seed: int = 23) -> list[str]:
    """Rule names by rejections per second on a hash sample of ``docs``; free rejections first."""
    total = docs.select("doc_id").count()
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    sample = saved(docs.where(draw <= SAMPLE_TEXTS / max(total, 1)).select("doc_id", "text"), "rule-sample")
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda n: (-worth[n], n))


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects the text, or NULL if all let it pass."""
    return reduce(lambda chain, name: chain.when(rules[name], F.lit(name)), order[1:], F.when(rules[order[0]], F.lit(order[0])))


def judge(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Measure every whole text and judge it: the measures, ``base_failed``, ``rejected_by``, ``kept``.

    ``base_failed`` marks texts of fewer than ten words or with more than a fifth of repeated
    words; the rules are asked about the others only. One row per input row.
    """
    rules = rules or default_rules()
    order = ordered_rules(docs, rules)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = text_measures(docs).withColumn("base_failed", failed)
    judged = measured.withColumn("rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(cascade(rules, order)))
    return judged.withColumn("kept", F.col("rejected_by").isNull()).drop("text")
