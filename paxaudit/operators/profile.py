"""Model-table profiling: class balance, per-feature profile, summary, domains, cardinality, ANOVA.

Profiles are computed with one wide aggregate per statistic family, so a table with a few
hundred features is scanned a small, fixed number of times; per-value counts (modes,
domains) go through one long-form aggregate keyed by ``(feature, value)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordering import bucketed_running_sums

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def feature_columns(df: DataFrame, exclude: Sequence[str] = ("row_id", "liked")) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def numeric_features(df: DataFrame, exclude: Sequence[str] = ("row_id", "liked")) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in set(exclude) and isinstance(f.dataType, NUMERIC_TYPES)]


def categorical_features(df: DataFrame, exclude: Sequence[str] = ("row_id", "liked")) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in set(exclude) and isinstance(f.dataType, T.StringType)]


def class_distribution(df: DataFrame, label: str = "liked") -> DataFrame:
    """Rows and share per label value."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (F.col("n") / total).alias("share"))


def _long_values(df: DataFrame, columns: Sequence[str], as_type: str = "string") -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(as_type).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.feature", "kv.value")


def feature_profile(df: DataFrame, exclude: Sequence[str] = ("row_id", "liked"), indicator_suffix: str = "_is_applicable") -> DataFrame:
    """One row per feature: type, gaps, distinct count, numeric moments, categorical mode."""
    feats = feature_columns(df, exclude)
    dtypes = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    numeric = set(numeric_features(df, exclude))
    spark = df.sparkSession

    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(feats):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"m{i}")]
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [
                F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"std{i}"),
                F.min(x).alias(f"min{i}"),
                F.max(x).alias(f"max{i}"),
            ]
    wide = df.agg(*aggs)

    def num(i, c, name):
        return F.col(f"{name}{i}") if c in numeric else F.lit(None).cast("double")

    base = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(dtypes[c]).alias("dtype"),
                        F.lit("numeric" if c in numeric else "categorical").alias("feature_type"),
                        F.col(f"m{i}").cast("long").alias("missing_count"),
                        (F.col(f"m{i}") / F.col("_rows")).alias("missing_rate"),
                        F.lit(c.endswith(indicator_suffix)).alias("is_applicability_indicator"),
                        num(i, c, "mean").alias("mean"),
                        num(i, c, "std").alias("std"),
                        num(i, c, "min").alias("min"),
                        F.lit(None).cast("double").alias("median"),
                        num(i, c, "max").alias("max"),
                    )
                    for i, c in enumerate(feats)
                ]
            )
        ).alias("p")
    ).select("p.*")

    cats = [c for c in feats if c not in numeric]
    all_vc = value_counts(df, feats)
    uniques = all_vc.groupBy("feature").agg(F.count("*").cast("long").alias("n_unique"))
    base = base.join(uniques, on="feature", how="left").withColumn("n_unique", F.coalesce("n_unique", F.lit(0).cast("long")))
    if cats:
        vc = all_vc.filter(F.col("feature").isin(*cats))
        w = Window.partitionBy("feature")
        ranked = vc.withColumn("nonnull", F.sum("count").over(w)).withColumn(
            "_r", F.row_number().over(w.orderBy(F.col("count").desc(), F.col("value").asc()))
        )
        mode = ranked.filter(F.col("_r") == 1).select(
            "feature", F.col("value").alias("top_value"), (F.col("count") / F.col("nonnull")).alias("top_value_share")
        )
    else:
        mode = spark.createDataFrame([], "feature string, top_value string, top_value_share double")
    medians = exact_medians(df, [c for c in feats if c in numeric])
    base = base.drop("median").join(medians, on="feature", how="left")
    return base.join(mode, on="feature", how="left").select(
        "feature",
        "dtype",
        "feature_type",
        "missing_count",
        "missing_rate",
        "n_unique",
        "is_applicability_indicator",
        "mean",
        "std",
        "min",
        "median",
        "max",
        "top_value",
        "top_value_share",
    )


def dataset_summary(df: DataFrame, label: str = "liked", exclude: Sequence[str] = ("row_id", "liked"), indicator_suffix: str = "_is_applicable") -> DataFrame:
    """One row: size, feature kinds, indicators, class counts and shares, missing values."""
    feats = feature_columns(df, exclude)
    numeric = numeric_features(df, exclude)
    cats = categorical_features(df, exclude)
    aggs = [F.count("*").alias("n_rows")] + [F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(feats)]
    wide = df.agg(*aggs)
    missing = [F.col(f"m{i}") for i in range(len(feats))]
    total_missing = sum(missing[1:], missing[0]) if missing else F.lit(0)
    with_missing = sum([F.when(m > 0, 1).otherwise(0) for m in missing[1:]], F.when(missing[0] > 0, 1).otherwise(0)) if missing else F.lit(0)
    max_rate = F.greatest(*[m / F.col("n_rows") for m in missing]) if len(missing) > 1 else (missing[0] / F.col("n_rows"))
    summary = wide.select(
        F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(len(feats)).alias("n_features"),
        F.lit(len(numeric)).alias("n_numeric_features"),
        F.lit(len(cats)).alias("n_categorical_features"),
        F.lit(sum(1 for c in feats if c.endswith(indicator_suffix))).alias("n_applicability_indicators"),
        total_missing.cast("long").alias("total_missing_values"),
        with_missing.cast("int").alias("features_with_missing_values"),
        max_rate.cast("double").alias("max_missing_rate"),
    )
    classes = class_distribution(df, label).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(label).cast("string"), F.col("n")))).alias("target_counts"),
        F.map_from_entries(F.collect_list(F.struct(F.col(label).cast("string"), F.col("share")))).alias("target_shares"),
    )
    return summary.join(classes, how="inner", on=F.lit(True)).select(
        "n_rows",
        "n_features",
        "n_numeric_features",
        "n_categorical_features",
        "n_applicability_indicators",
        "target_counts",
        "target_shares",
        "total_missing_values",
        "features_with_missing_values",
        "max_missing_rate",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, value, count)`` over non-NULL cells, values as text; one partial aggregate."""
    return _long_values(df, columns).filter(F.col("value").isNotNull()).groupBy("feature", "value").count()


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Exact distinct non-NULL counts per column, from the long-form value counts."""
    if not columns:
        return {}
    got = {r.feature: r.n for r in value_counts(df, columns).groupBy("feature").agg(F.count("*").alias("n")).collect()}
    return {c: int(got.get(c, 0)) for c in columns}


#: Rank buckets per feature for exact medians.
MEDIAN_BUCKETS = 64


def medians_from_counts(counts: DataFrame, value: str = "value", n_buckets: int = MEDIAN_BUCKETS) -> DataFrame:
    """Exact interpolated median per ``feature`` from ``(feature, value, count)`` rows.

    Rows are distinct values with their multiplicity (NULL values ignored); the middle one or
    two values are found from running counts over each feature's sorted distinct values. The
    running counts are bucketed: approximate quantiles of each feature's distinct values cut it
    into ``n_buckets`` ranges, so a feature with many distinct values is ranked by many tasks.
    The buckets only spread the work; the counts, and so the medians, are exact.
    """
    vc = counts.filter(F.col(value).isNotNull())
    # One row per feature.
    totals = F.broadcast(vc.groupBy("feature").agg(F.sum("count").alias("n")))
    if n_buckets > 1:
        cuts = [i / n_buckets for i in range(1, n_buckets)]
        bounds = F.broadcast(vc.groupBy("feature").agg(F.percentile_approx(value, cuts, 1000).alias("_bounds")))
        staged = vc.join(bounds, on="feature")
        bucket = F.size(F.filter("_bounds", lambda b: b <= F.col(value)))
    else:
        staged, bucket = vc, F.lit(0)
    cum = bucketed_running_sums(staged, ["feature"], bucket, [F.col(value)], {"upto": F.col("count")})
    cum = cum.join(totals, on="feature")
    # 1-based ranks of the lower and upper middle values.
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)

    def covers(r):
        return (F.col("upto") >= r) & (F.col("upto") - F.col("count") < r)

    picked = cum.select(
        "feature", F.when(covers(lo), F.col(value)).alias("lo_v"), F.when(covers(hi), F.col(value)).alias("hi_v")
    )
    return picked.groupBy("feature").agg(((F.max("lo_v") + F.max("hi_v")) / 2.0).alias("median"))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact interpolated median of each column's non-NULL values: ``(feature, median)``.

    Values are first counted per ``(feature, value)`` with partial aggregation, so only
    distinct values are shuffled and ranked.
    """
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "feature string, median double")
    vc = _long_values(df, columns, "double").filter(F.col("value").isNotNull()).groupBy("feature", "value").count()
    return medians_from_counts(vc)


def category_domains(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL training values per column, indexed 1.. in code-point order.

    Indexes are running counts over buckets keyed by a value's first two UTF-8 bytes (zero
    padded), which never decrease along byte-wise (code-point) order, so a column with many
    distinct values is numbered across many tasks instead of one.
    """
    vals = _long_values(train, columns).filter(F.col("value").isNotNull()).distinct()
    prefix = F.rpad(F.hex(F.substring(F.encode(F.col("value"), "UTF-8"), 1, 2)), 4, "0")
    bucket = F.conv(prefix, 16, 10).cast("int")
    ranked = bucketed_running_sums(vals, ["feature"], bucket, [F.col("value").asc()], {"idx": F.lit(1)})
    return ranked.select(F.col("feature").alias("column_name"), "value", F.col("idx").cast("int").alias("idx"))


def top_cardinality(df: DataFrame, k: int = 20, exclude: Sequence[str] = ("row_id", "liked")) -> DataFrame:
    """The ``k`` categorical features with the most distinct non-NULL values."""
    cats = categorical_features(df, exclude)
    spark = df.sparkSession
    counted = value_counts(df, cats).groupBy("feature").agg(F.count("*").cast("long").alias("n_unique"))
    names = spark.createDataFrame([(c,) for c in cats], "feature string")
    long = names.join(counted, on="feature", how="left").select(
        "feature", F.coalesce("n_unique", F.lit(0).cast("long")).alias("n_unique")
    )
    w = Window.orderBy(F.col("n_unique").desc(), F.col("feature").asc())
    return long.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "n_unique").filter(F.col("rank") <= k)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F(d1, d2) > f), via the regularized incomplete beta function."""
    if f is None or not math.isfinite(f):
        return 0.0 if f == math.inf else float("nan")
    if f <= 0:
        return 1.0
    x = d2 / (d2 + d1 * f)
    return _betainc(d2 / 2.0, d1 / 2.0, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(math.log(x) * a + math.log1p(-x) * b + lbeta)
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-15:
            break
    return front * (f - 1.0) / a


def anova_scores(df: DataFrame, label: str = "liked", k: int = 22, exclude: Sequence[str] = ("row_id", "liked")) -> DataFrame:
    """One-way ANOVA F between the label classes for each numeric feature, ranked.

    Per-class count, sum and sum of squares come from one aggregate grouped by the label,
    so the scan is a single pass with map-side partial aggregation.
    """
    feats = numeric_features(df, exclude)
    aggs = []
    for i, c in enumerate(feats):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.sum(x).alias(f"s{i}"), F.sum(x * x).alias(f"q{i}")]
    per_class = df.groupBy(label).agg(*aggs).collect()

    rows = []
    for i, c in enumerate(feats):
        groups = [(r[f"n{i}"], r[f"s{i}"] or 0.0, r[f"q{i}"] or 0.0) for r in per_class if r[label] is not None]
        groups = [g for g in groups if g[0] > 0]
        n_total = sum(g[0] for g in groups)
        score = p = None
        if len(groups) == 2 and n_total >= 3:
            grand = sum(g[1] for g in groups) / n_total
            between = sum(g[0] * (g[1] / g[0] - grand) ** 2 for g in groups)
            within = sum(g[2] - g[1] * g[1] / g[0] for g in groups)
            if within > 1e-12 * max(1.0, sum(g[2] for g in groups)):
                score = (between / 1.0) / (within / (n_total - 2))
                p = f_upper_tail(score, 1.0, n_total - 2.0)
        rows.append((c, score, p))
    spark = df.sparkSession
    scores = spark.createDataFrame(rows, "feature string, score double, p_value double")
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("feature").asc())
    return scores.select(
        F.row_number().over(w).cast("int").alias("rank"), "feature", "score", "p_value"
    ).select("rank", "feature", "score", "p_value", (F.col("rank") <= k).alias("selected"))


def rating_columns(df: DataFrame, exclude: Sequence[str] = ("row_id", "liked"), indicator_suffix: str = "_is_applicable") -> DataFrame:
    """Numeric columns whose non-NULL values are all (close to) integers in 1..5."""
    cands = [c for c in numeric_features(df, exclude) if not c.endswith(indicator_suffix)]
    aggs = []
    for i, c in enumerate(cands):
        x = F.col(c).cast("double")
        r = F.round(x)
        ok = (F.abs(x - r) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(x)) & (r >= 1) & (r <= 5)
        aggs += [F.count(x).alias(f"n{i}"), F.bool_and(F.when(x.isNotNull(), ok)).alias(f"ok{i}")]
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").cast("long").alias("n_values"),
                        ((F.col(f"n{i}") > 0) & F.coalesce(F.col(f"ok{i}"), F.lit(False))).alias("is_rating"),
                    )
                    for i, c in enumerate(cands)
                ]
            )
        ).alias("s")
    ).select("s.*")


def approx_feature_profile(
    df: DataFrame, exclude: Sequence[str] = ("row_id", "liked"), rsd: float = 0.02, accuracy: int = 10000, exact_below: int = 100
) -> DataFrame:
    """Cheap distinct counts (HyperLogLog++) and medians (Greenwald-Khanna) of every feature.

    Cells are unpivoted to ``(feature, text, number)`` and both sketches are built per feature by
    one partial aggregate; sketches merge across tasks, so nothing per value is shuffled.
    Features whose estimate is small get an exact distinct count (cheap: few values), so
    counts below ``exact_below`` are exact.
    """
    feats = feature_columns(df, exclude)
    numeric = set(numeric_features(df, exclude))
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(c).cast("string").alias("s"),
                        (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("x"),
                    )
                    for c in feats
                ]
            )
        ).alias("kv")
    ).select("kv.*")
    sketches = long.groupBy("feature").agg(
        F.approx_count_distinct("s", rsd).cast("long").alias("approx_n_unique"),
        F.percentile_approx("x", 0.5, accuracy).alias("approx_median"),
    ).collect()
    got = {r.feature: r for r in sketches}
    small = [c for c in feats if c in got and got[c].approx_n_unique < exact_below * 2]
    exact = distinct_counts(df, small)
    spark = df.sparkSession
    rows = [
        (
            c,
            int(exact[c]) if c in exact else (int(got[c].approx_n_unique) if c in got else 0),
            float(got[c].approx_median) if c in got and c in numeric and got[c].approx_median is not None else None,
        )
        for c in feats
    ]
    return spark.createDataFrame(rows, "feature string, approx_n_unique bigint, approx_median double")


def rating_satisfaction_profile(df: DataFrame, ratings: Sequence[str], label: str = "liked") -> DataFrame:
    """Per rating question and rating value: respondents who gave it and the share of them labelled 1.

    Ratings are unpivoted and counted with one partial aggregate keyed by question and value, so
    only a few rows per task are shuffled, however many rows hold one popular rating.
    """
    if not ratings:
        return df.sparkSession.createDataFrame([], "column_name string, rating int, n_rows bigint, liked_share double")
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in ratings]
    long = df.select(F.col(label).cast("double").alias("_y"), F.explode(F.array(*items)).alias("kv"))
    long = long.select("kv.column_name", F.round("kv.v").cast("int").alias("rating"), "_y").filter(F.col("rating").isNotNull())
    return long.groupBy("column_name", "rating").agg(F.count("*").alias("n_rows"), F.avg("_y").alias("liked_share"))
