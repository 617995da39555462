"""Allow or block web pages by rules on their address and, where no rule fits, by a classifier.

The classifier is a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of character n-grams and the number of hashed features.
SIZES, FEATURES = (3, 4, 5), 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for NULL."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def _grams(letters: Column, prefix: str) -> list[Column]:
    """Arrays of n-grams of an array of characters, one for each length."""

    def joined(n: int) -> Column:
        whole = F.transform(letters, lambda c, i: F.concat(F.lit(prefix), c, *[F.get(letters, i + k) for k in range(1, n)]))
        return F.array_compact(whole)

    return [joined(n) for n in SIZES]


def features(pages: DataFrame) -> DataFrame:
    """Append ``_features``: which hashed n-grams ``host`` and ``path`` hold."""
    # the characters are columns of their own, so that each text is split once and not for every n-gram
    letters = {f"_{name}": F.split(F.concat(F.lit(" "), name, F.lit(" ")), "") for name in ("host", "path")}
    grams = F.concat(*_grams(F.col("_host"), "h"), *_grams(F.col("_path"), "p"))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return hashed.transform(pages.withColumns(letters).withColumn("_grams", grams)).drop("_grams", *letters)


def fit(labelled: DataFrame, penalty: float = 0.002) -> LogisticRegressionModel:
    """Learn from a small table ``labelled(url, unwanted)`` with labels 0 and 1.

    Rows without a label are ignored; repeated rows count each time. With one class only, every
    page gets that class. An empty table is an error.
    """
    host, path = host_and_path(F.col("url"))
    rows = features(labelled.where("unwanted IS NOT NULL").select(host.alias("host"), path.alias("path"), F.col("unwanted").cast("double")))
    learner = LogisticRegression(featuresCol="_features", labelCol="unwanted", regParam=penalty, standardization=False)
    return learner.fit(rows.coalesce(1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, rule)`` pairs that fits, as a struct ``rule, verdict``; else NULL.

    A rule such as ``example.org/news/`` fits its host and all subdomains where the path starts like
    the rule's. Of equally long rules the first in code-point order wins, and ``block`` over ``allow``.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), [-ord(c) for c in r[1]], r[0] == "block")):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], model: LogisticRegressionModel) -> DataFrame:
    """Append ``host, path, rule, score, verdict`` to every page by its ``url``.

    ``verdict`` is the longest fitting rule's (``rule``), or else ``block`` where ``score``, the
    classifier's probability of an unwanted page, is 0.5 or more. ``rules`` is a short list that
    every address is compared with. Columns of these names are replaced, the others pass through.
    Repeated rows are judged alike; an address that is NULL or has no host is judged as empty text.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.drop("rule", "score", "verdict").withColumns({"host": host, "path": path})
    scored = model.transform(features(split)).withColumn("score", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    judged = scored.withColumn("_rule", rule).withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", verdict)})
    return judged.drop("_rule", "_features", "rawPrediction", "probability", "prediction")
