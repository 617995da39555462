"""Model input preparation fitted on training rows only.

Steps, in order: *not-asked fill* (a feature whose ``<x>_is_applicable`` flag is 0 becomes 0),
*exact median imputation* (medians of the filled training values; all-NULL columns dropped),
*standardization* (training mean and population standard deviation, zero deviation counts as 1,
indicators included) and *one-hot encoding* (NULL becomes ``Missing``; levels are the sorted
distinct training values; unseen values are all zeros).

Fitting scans the training rows once and bakes the fitted constants into a
``SQLTransformer`` statement, followed by a ``VectorAssembler``. The result is an ordinary
Spark ML ``PipelineModel``: it runs as generated JVM code, needs no Python at scoring time,
and saves and loads with the standard ML writers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .profile import categorical_features, medians_from_counts, numeric_features

FLAG_SUFFIX = "_is_applicable"
MISSING_LEVEL = "Missing"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def flag_pairs(columns: Sequence[str], suffix: str = FLAG_SUFFIX) -> dict[str, str]:
    """Base column -> its applicability flag, for flags whose base column exists."""
    cols = set(columns)
    return {c[: -len(suffix)]: c for c in columns if c.endswith(suffix) and c[: -len(suffix)] in cols}


def fill_not_applicable(df: DataFrame, suffix: str = FLAG_SUFFIX) -> DataFrame:
    """Where ``<x>_is_applicable`` is 0, set ``x`` to 0; a NULL flag changes nothing."""
    pairs = flag_pairs(df.columns, suffix)
    return df.withColumns(
        {x: F.when(F.col(f) == 0, F.lit(0).cast(df.schema[x].dataType)).otherwise(F.col(x)) for x, f in pairs.items()}
    )


def filled_expr(df_columns: Sequence[str], c: str, suffix: str = FLAG_SUFFIX) -> Column:
    pairs = flag_pairs(df_columns, suffix)
    x = F.col(c).cast("double")
    return F.when(F.col(pairs[c]) == 0, F.lit(0.0)).otherwise(x) if c in pairs else x


@dataclass
class FeatureSpec:
    """Fitted constants of the preparation."""

    numeric: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    categorical: list[str]
    levels: dict[str, list[str]]
    flags: dict[str, str]

    def output_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.numeric]
        for c in self.categorical:
            names += [f"cat__{c}__{i}" for i in range(len(self.levels[c]))]
        return names

    def feature_labels(self) -> list[tuple[str, str | None]]:
        """(source column, level or None) for each vector slot, in order."""
        out: list[tuple[str, str | None]] = [(c, None) for c in self.numeric]
        for c in self.categorical:
            out += [(c, lv) for lv in self.levels[c]]
        return out

    def statement(self) -> str:
        """The SQLTransformer statement that applies the fitted preparation."""
        parts = []
        for c in self.numeric:
            x = f"CAST({_q(c)} AS DOUBLE)"
            if c in self.flags:
                x = f"CASE WHEN {_q(self.flags[c])} = 0 THEN 0.0 ELSE {x} END"
            x = f"COALESCE({x}, {_lit(self.medians[c])})"
            parts.append(f"(({x}) - {_lit(self.means[c])}) / {_lit(self.stds[c])} AS {_q('num__' + c)}")
        for c in self.categorical:
            v = f"COALESCE(CAST({_q(c)} AS STRING), {_lit(MISSING_LEVEL)})"
            for i, lv in enumerate(self.levels[c]):
                parts.append(f"CASE WHEN {v} = {_lit(lv)} THEN 1.0 ELSE 0.0 END AS {_q(f'cat__{c}__{i}')}")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__" if parts else "SELECT * FROM __THIS__"


def fit_feature_spec(
    train: DataFrame, exclude: Sequence[str] = ("row_id", "liked"), suffix: str = FLAG_SUFFIX
) -> FeatureSpec:
    """Fit medians, moments and one-hot levels on the training rows, in one scan.

    Training cells are unpivoted to ``(feature, number, text)`` and counted per distinct value
    with a partial aggregate, so only distinct values are shuffled. These counts are kept while they
    are read several times, so that the rows are read once. Medians come from running
    counts over each feature's distinct numbers. Imputed cells equal the median, so the mean and
    population deviation of the imputed column are taken about the median from the same counts.
    Levels are the distinct texts. One small table (a row per numeric feature and per level)
    reaches the driver.
    """
    numeric = numeric_features(train, exclude)
    cats = categorical_features(train, exclude)
    flags = {x: f for x, f in flag_pairs(train.columns, suffix).items() if x in numeric}
    if not numeric and not cats:
        return FeatureSpec([], {}, {}, {}, [], {}, {})
    no_text = F.lit(None).cast("string")
    items = [F.struct(F.lit(c).alias("feature"), filled_expr(train.columns, c, suffix).alias("num"), no_text.alias("txt")) for c in numeric]
    items += [
        F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("num"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)).alias("txt"))
        for c in cats
    ]
    counts = train.select(F.explode(F.array(*items)).alias("kv")).groupBy("kv.feature", "kv.num", "kv.txt").count().cache()
    nums = counts.filter(F.col("txt").isNull())
    med = medians_from_counts(nums, "num")
    d = F.col("num") - F.col("median")
    moments = (
        nums.join(med, on="feature")
        .groupBy("feature", "median")
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.coalesce(d * F.col("count"), F.lit(0.0))).alias("s1"),
            F.sum(F.coalesce(d * d * F.col("count"), F.lit(0.0))).alias("s2"),
        )
        .select("feature", "median", "n", "s1", "s2", F.lit(None).cast("string").alias("level"))
    )
    levels_long = counts.filter(F.col("txt").isNotNull()).select(
        "feature", *[F.lit(None).cast(t).alias(c) for c, t in (("median", "double"), ("n", "long"), ("s1", "double"), ("s2", "double"))],
        F.col("txt").alias("level"),
    )
    medians: dict[str, float] = {}
    means: dict[str, float] = {}
    stds: dict[str, float] = {}
    levels: dict[str, list[str]] = {c: [] for c in cats}
    try:
        found = moments.unionByName(levels_long).collect()
    finally:
        counts.unpersist()
    for r in found:
        if r.level is not None:
            levels[r.feature].append(r.level)
        elif r.median is not None:
            mean_shift = r.s1 / r.n
            var = max(r.s2 / r.n - mean_shift * mean_shift, 0.0)
            medians[r.feature] = float(r.median)
            means[r.feature] = float(r.median) + mean_shift
            std = math.sqrt(var)
            stds[r.feature] = std if std > 0 else 1.0
    kept = [c for c in numeric if c in medians]
    levels = {c: sorted(v) for c, v in levels.items()}
    return FeatureSpec(kept, medians, means, stds, cats, levels, {c: flags[c] for c in kept if c in flags})


def feature_pipeline(spec: FeatureSpec, output: str = "features") -> PipelineModel:
    """A fitted ``PipelineModel`` that appends the prepared vector column ``output``."""
    sql = SQLTransformer(statement=spec.statement())
    assembler = VectorAssembler(inputCols=spec.output_names(), outputCol=output, handleInvalid="keep")
    return PipelineModel(stages=[sql, assembler])


def prepared_long(spec: FeatureSpec, df: DataFrame, stage: str, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Long-form view of one preparation stage: ``fill``, ``impute``, ``scale`` or ``onehot``; each cell has the columns ``keep``."""
    if stage == "onehot":
        items = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(lv).alias("level"),
                (F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)) == F.lit(lv)).cast("int").alias("indicator"),
            )
            for c in spec.categorical
            for lv in spec.levels[c]
        ]
        return df.select(*keep, F.explode(F.array(*items)).alias("s")).select(*keep, "s.*")
    items = []
    for c in spec.numeric:
        x = filled_expr(df.columns, c)
        if stage in ("impute", "scale"):
            x = F.coalesce(x, F.lit(spec.medians[c]))
        if stage == "scale":
            x = (x - F.lit(spec.means[c])) / F.lit(spec.stds[c])
        items.append(F.struct(F.lit(c).alias("column_name"), x.alias("value")))
    return df.select(*keep, F.explode(F.array(*items)).alias("s")).select(*keep, "s.*")
