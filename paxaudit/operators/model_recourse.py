"""Cheapest changes after which a fitted classifier calls a respondent satisfied.

A model is *additive* if moving one feature between two values shifts its log-odds equally in every
row, as a logistic regression does. The shifts are then measured once, on probe rows, and each
respondent's best combination follows from cost-and-gain frontiers that are merged feature by
feature. Any other classifier is searched state by state, scoring all new states of a round at once;
that suits a few movable features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from ..session import cut_lineage
from .features import FLAG_SUFFIX
from .recourse import cheapest_recourse, number_text

STEP = "struct<feature:string,from_value:string,to_value:string,cost:double>"


def _share(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("_p", vector_to_array("probability")[1])


def _movable(columns: Sequence[str], feature: str) -> Column:
    """The feature's value as text, or NULL where it is missing or the question was not asked."""
    flag = f"{feature}{FLAG_SUFFIX}"
    asked = F.coalesce(F.col(flag) != 0, F.lit(True)) if flag in columns else F.lit(True)
    return F.when(asked, number_text(F.col(feature)))


def cheapest_chains(transitions: DataFrame) -> DataFrame:
    """``(feature, from_value, to_value, cost, steps)``: the cheapest chain between any two values.

    Chains double in length each round, so a feature with n values takes about log2(n) rounds.
    """
    step = F.struct("feature", "from_value", "to_value", F.col("cost").cast("double").alias("cost"))
    edges = transitions.where("from_value <> to_value")
    chains = edges.select("feature", "from_value", "to_value", F.col("cost").cast("double").alias("cost"), F.array(step).alias("steps"))
    best = Window.partitionBy("feature", "from_value", "to_value").orderBy("cost", F.size("steps"), "steps")
    chains, known = cut_lineage(chains.withColumn("_r", F.row_number().over(best)).where("_r = 1").drop("_r")), None
    while known != (known := chains.agg(F.count("*"), F.sum("cost")).first()):
        on = chains.select("feature", F.col("from_value").alias("to_value"), F.col("to_value").alias("_to"), F.col("cost").alias("_cost"), F.col("steps").alias("_steps"))
        longer = chains.join(on, ["feature", "to_value"]).where("from_value <> _to").select(
            "feature", "from_value", F.col("_to").alias("to_value"), (F.col("cost") + F.col("_cost")).alias("cost"), F.concat("steps", "_steps").alias("steps"))
        chains = cut_lineage(chains.unionByName(longer).withColumn("_r", F.row_number().over(best)).where("_r = 1").drop("_r"))
    return chains


def _with_value(rows: DataFrame, feature: Column, value: Column, features: Sequence[str]) -> DataFrame:
    """Set the column that ``feature`` names to ``value`` and its flag to asked."""
    new = {}
    for f in features:
        new[f] = F.when(feature == f, value.cast(rows.schema[f].dataType)).otherwise(F.col(f))
        if (flag := f"{f}{FLAG_SUFFIX}") in rows.columns:
            new[flag] = F.when(feature == f, F.lit(1)).otherwise(F.col(flag))
    return rows.withColumns(new)


def value_shifts(model, rows: DataFrame, chains: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, from_value, to_value, gain)``: how far each move shifts an additive model's log-odds."""
    values = chains.select("feature", "from_value").union(chains.select("feature", "to_value")).distinct()
    listed = values.agg(F.collect_list(F.struct("feature", F.col("from_value").alias("value"))).alias("_values"))
    probe = rows.limit(1).withColumn("_one", F.lit(1)).join(listed.withColumn("_one", F.lit(1)), "_one")
    probes = probe.withColumn("_v", F.explode("_values")).drop("_values", "_one")
    scored = _share(model, _with_value(probes, F.col("_v.feature"), F.col("_v.value"), features))
    odds = cut_lineage(scored.select("_v.feature", "_v.value", F.log(F.col("_p") / (1 - F.col("_p"))).alias("odds")))
    start, end = (odds.select("feature", F.col("value").alias(f"{side}_value"), F.col("odds").alias(side)) for side in ("from", "to"))
    moves = chains.select("feature", "from_value", "to_value").join(start, ["feature", "from_value"]).join(end, ["feature", "to_value"])
    return moves.select("feature", "from_value", "to_value", (F.col("to") - F.col("from")).alias("gain"))


def cheapest_combination(need: float, features: Sequence[str], costs: np.ndarray, gains: np.ndarray) -> list[int] | None:
    """Positions of at most one move a feature whose gains reach ``need`` at the least cost.

    The frontier holds every combination that no cheaper one outdoes. Gains count up to ``need`` only,
    so one of its ends is the answer.
    """
    features = np.asarray(features)
    cost, gain, chosen = np.zeros(1), np.zeros(1), [()]
    for feature in np.unique(features):
        moves = np.flatnonzero((features == feature) & (gains > 0))
        all_costs = np.concatenate([cost, (cost[:, None] + costs[moves]).ravel()])
        all_gains = np.minimum(np.concatenate([gain, (gain[:, None] + gains[moves]).ravel()]), need)
        order = np.lexsort((-all_gains, all_costs))
        best_before = np.maximum.accumulate(np.concatenate([[-np.inf], all_gains[order][:-1]]))
        order = order[all_gains[order] > best_before]
        old, move = np.divmod(order - len(cost), max(len(moves), 1))
        chosen = [chosen[k] if k < len(cost) else (*chosen[o], int(moves[m])) for k, o, m in zip(order, old, move)]
        cost, gain = all_costs[order], all_gains[order]
    return list(chosen[-1]) if gain[-1] >= need - 1e-12 else None


@pandas_udf(ArrayType(IntegerType()))
def _combination(need: pd.Series, moves: pd.Series) -> pd.Series:
    def best(need: float, moves) -> list[int] | None:
        names, costs, gains = [m["feature"] for m in moves], np.array([m["cost"] for m in moves]), np.array([m["gain"] for m in moves])
        return cheapest_combination(need, names, costs, gains)

    return pd.Series([best(n, m) for n, m in zip(need, moves)])


def _additive(model, rows: DataFrame, scored: DataFrame, features: Sequence[str], transitions: DataFrame, key: str) -> DataFrame:
    """``(key, changes)`` of rows that aren't satisfied yet; ``changes`` is NULL if nothing helps."""
    chains = cheapest_chains(transitions)
    moves = cut_lineage(chains.join(value_shifts(model, rows, chains, features), ["feature", "from_value", "to_value"]).where("gain > 0"))
    held = F.array(*[F.struct(F.lit(f).alias("feature"), _movable(rows.columns, f).alias("from_value")) for f in features])
    open_rows = scored.where("_p < 0.5").select(key, (-F.log(F.col("_p") / (1 - F.col("_p")))).alias("need"), F.explode(held).alias("v"))
    open_rows = open_rows.select(key, "need", "v.feature", "v.from_value")
    options = open_rows.join(moves, ["feature", "from_value"], "left").groupBy(key).agg(
        F.first("need").alias("need"), F.collect_list(F.when(F.col("gain").isNotNull(), F.struct("feature", "to_value", "cost", "gain", "steps"))).alias("moves"))
    slim = F.transform("moves", lambda m: F.struct(m["feature"].alias("feature"), m["cost"].alias("cost"), m["gain"].alias("gain")))
    picked = options.withColumn("_picked", _combination("need", slim))
    return picked.select(key, F.flatten(F.transform("_picked", lambda i: F.get("moves", i)["steps"])).alias("changes"))


def _searched(model, rows: DataFrame, scored: DataFrame, features: Sequence[str], transitions: DataFrame, key: str) -> DataFrame:
    """As :func:`_additive`, for any classifier: every state that may lead on is scored."""
    states = scored.where("_p < 0.5").select(F.col(key).alias("_row"), *[F.coalesce(_movable(rows.columns, f), F.lit("")).alias(f) for f in features])

    def mark(found: DataFrame) -> DataFrame:
        own = rows.withColumn("_row", number_text(F.col(key)))
        joined = found.withColumn("_row", F.element_at("state", -1)).join(own, "_row")
        value = lambda k, f: F.when(F.col("state")[k] != "", F.col("state")[k].cast(rows.schema[f].dataType)).otherwise(F.col(f))
        changed = joined.withColumns({f: value(k, f) for k, f in enumerate(features)})
        return _share(model, changed).select(*found.columns, (F.col("_p") >= 0.5).alias("pos"))

    found = cheapest_recourse(states, [*features, "_row"], transitions, mark=mark, key="_row")
    costs = transitions.where("from_value <> to_value").groupBy("feature", "from_value", "to_value").agg(F.min("cost").cast("double").alias("cost"))
    names = F.array(*[F.lit(f) for f in features])
    steps = found.where("path IS NOT NULL").select("_row", F.posexplode(F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("a"), F.slice("path", 2, F.size("path") - 1).alias("b"))).alias("turn", "s"))
    at = F.array_position(F.zip_with("s.a", "s.b", lambda a, b: a != b), True).cast("int")
    steps = steps.select("_row", "turn", F.element_at(names, at).alias("feature"), F.element_at("s.a", at).alias("from_value"), F.element_at("s.b", at).alias("to_value"))
    steps = steps.join(costs, ["feature", "from_value", "to_value"]).groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.struct("feature", "from_value", "to_value", "cost").alias("step")))).alias("turns"))
    return found.select("_row").join(steps, "_row", "left").select(F.col("_row").alias(key), F.col("turns.step").alias("changes"))


def model_recourse(model, rows: DataFrame, transitions: DataFrame, additive: bool, key: str = "row_id") -> DataFrame:
    """For every row the cheapest chain of changes after which ``model`` gives label 1 half a chance or more.

    ``model`` is any fitted pipeline that appends ``probability``. ``transitions`` lists moves
    ``(feature, from_value, to_value, cost)`` with costs of 0 or more; missing features and questions
    not asked stay. Returns the key, ``status`` (already_positive, found, unreachable), ``cost``,
    ``changes``, ``start_score`` and ``end_score``, the model's score of the changed row.
    """
    features = sorted({r.feature for r in transitions.select("feature").distinct().collect()} & set(rows.columns))
    transitions = transitions.where(F.col("feature").isin(features))
    scored = cut_lineage(_share(model, rows).select(*rows.columns, "_p"))
    answers = cut_lineage((_additive if additive else _searched)(model, rows, scored, features, transitions, key))
    none = F.array().cast(f"array<{STEP}>")
    out = scored.join(answers, key, "left").withColumn("changes", F.when(F.col("_p") >= 0.5, none).otherwise(F.col("changes")))
    # a feature may be changed more than once: its last step counts
    last = lambda f: F.try_element_at(F.filter("changes", lambda s: s["feature"] == f), F.lit(-1))["to_value"]
    new = {f: F.coalesce(last(f).cast(rows.schema[f].dataType), F.col(f)) for f in features}
    ended = out.withColumnRenamed("_p", "start_score").withColumns(new)
    status = F.when(F.col("start_score") >= 0.5, "already_positive").when(F.col("changes").isNull(), "unreachable").otherwise("found")
    total = F.aggregate("changes", F.lit(0.0), lambda sum_, s: sum_ + s["cost"])
    return _share(model, ended).select(
        key, status.alias("status"), total.alias("cost"), "changes", "start_score", F.when(F.col("changes").isNotNull(), F.col("_p")).alias("end_score"))
