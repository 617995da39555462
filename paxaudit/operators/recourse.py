"""Cheapest recourse: the least-cost chain of single-feature changes that makes a scorer positive.

The search runs once per *distinct* start state, as an iterative, distributed relaxation:

* states are arrays of feature values; edges ``(feature, from_value, to_value, cost)`` come from
  a transition table (self-loops dropped, repeated edges reduced to their cheapest cost);
* each round joins the frontier (states whose cost improved) with the edges of every feature,
  keeps the cheapest candidate per ``(start, state)`` and merges it into the best-known table;
* positive states are never expanded, and a state is not expanded once its cost is no lower
  than the best positive cost already found for its start (nothing cheaper can follow, since
  costs are non-negative);
* the loop stops when no cost improves; each round's table is checkpointed to the shared
  checkpoint folder so lineage stays short and a lost executor does not replay the search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Largest transition table joined by broadcast (rows).
BROADCAST_EDGE_LIMIT = 5_000_000

Scorer = Callable[[list[Column]], Column]


def sum_at_least(threshold: float) -> Scorer:
    """A scorer that is positive when the numeric feature values sum to ``threshold`` or more."""

    def score(values: list[Column]) -> Column:
        total = values[0].cast("double")
        for v in values[1:]:
            total = total + v.cast("double")
        return total >= threshold

    return score


def _state_cols(state: str, n: int) -> list[Column]:
    return [F.col(state)[i] for i in range(n)]


def number_text(x: Column) -> Column:
    """A value as text, whole numbers without a decimal part."""
    num = x.try_cast("double")
    return F.when(num.isNotNull() & (num == F.floor(num)), num.cast("long").cast("string")).otherwise(x.cast("string"))


def clean_edges(transitions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Edges of the listed features, self-loops dropped, the cheapest of repeated edges kept."""
    if transitions.filter(F.col("cost") < 0).limit(1).count() > 0:
        raise ValueError("transition costs must be non-negative")
    idx = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    return (
        transitions.filter(F.col("from_value") != F.col("to_value"))
        .withColumn("pos", F.try_element_at(idx, F.col("feature")))
        .filter(F.col("pos").isNotNull())
        .groupBy("pos", "from_value", "to_value")
        .agg(F.min("cost").alias("step_cost"))
    )


def cheapest_recourse(
    df: DataFrame,
    features: Sequence[str],
    transitions: DataFrame,
    scorer: Scorer | None = None,
    key: str = "row_id",
    max_rounds: int = 10_000,
    mark: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per row with a complete state: ``status``, ``cost`` and ``path`` (list of states).

    ``features`` columns are read as text (whole numbers without a decimal part). Status is
    ``already_positive`` (cost 0, path of the start), ``found`` or ``unreachable``. In place of a
    ``scorer``, ``mark`` appends ``pos`` to a whole table of states.
    """
    n = len(features)
    spark = df.sparkSession

    rows = df.select(key, F.array(*[number_text(F.col(c)) for c in features]).alias("start"))
    rows = rows.filter(F.forall("start", lambda v: v.isNotNull()))
    starts = rows.select("start").distinct()

    edges = clean_edges(transitions, features)
    # Edge tables up to BROADCAST_EDGE_LIMIT rows are broadcast; larger ones use shuffled joins.
    if edges.count() <= BROADCAST_EDGE_LIMIT:
        edges = F.broadcast(edges)

    def marked(states: DataFrame) -> DataFrame:
        return mark(states) if mark else states.withColumn("pos", F.coalesce(scorer(_state_cols("state", n)), F.lit(False)))

    best = starts.select(
        "start",
        F.col("start").alias("state"),
        F.lit(0.0).alias("cost"),
        F.array(F.col("start")).alias("path"),
    )
    best = cut_lineage(marked(best))
    frontier = best.filter(~F.col("pos"))

    for _ in range(max_rounds):
        bound = best.filter("pos").groupBy("start").agg(F.min("cost").alias("bound"))
        expandable = frontier.join(bound, on="start", how="left").filter(
            F.col("bound").isNull() | (F.col("cost") < F.col("bound"))
        )
        steps = expandable.select(
            "start", "state", "cost", "path", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("pos_")
        )
        moved = steps.join(
            edges,
            (steps["pos_"] == edges["pos"]) & (F.element_at(steps["state"], steps["pos_"] + 1) == edges["from_value"]),
            "inner",
        )
        new_state = F.transform(
            F.col("state"), lambda v, i: F.when(i == F.col("pos_"), F.col("to_value")).otherwise(v)
        )
        cand = moved.select(
            "start",
            new_state.alias("state"),
            (F.col("cost") + F.col("step_cost")).alias("cost"),
            F.concat(F.col("path"), F.array(new_state)).alias("path"),
        )
        w = Window.partitionBy("start", "state").orderBy(F.col("cost").asc(), F.col("path").asc())
        cand = cand.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
        joined = cand.alias("c").join(best.alias("b"), on=["start", "state"], how="left")
        improved = joined.filter(F.col("b.cost").isNull() | (F.col("c.cost") < F.col("b.cost"))).select(
            "start", "state", F.col("c.cost").alias("cost"), F.col("c.path").alias("path")
        )
        improved = cut_lineage(marked(improved))
        if improved.limit(1).count() == 0:
            break
        best = cut_lineage(
            best.join(improved.select("start", "state"), on=["start", "state"], how="left_anti").unionByName(improved)
        )
        frontier = improved.filter(~F.col("pos"))
    else:
        raise RuntimeError("recourse search did not converge")

    wb = Window.partitionBy("start").orderBy(F.col("cost").asc(), F.col("state").asc())
    answers = (
        best.filter("pos")
        .withColumn("_r", F.row_number().over(wb))
        .filter("_r = 1")
        .select("start", F.col("cost").alias("best_cost"), F.col("path").alias("best_path"))
    )
    out = rows.join(answers, on="start", how="left")
    status = (
        F.when(F.col("best_cost").isNull(), "unreachable")
        .when(F.col("best_cost") == 0.0, F.when(F.size("best_path") == 1, "already_positive").otherwise("found"))
        .otherwise("found")
    )
    return out.select(
        key,
        status.alias("status"),
        F.col("best_cost").alias("cost"),
        F.col("best_path").alias("path"),
    ).withColumn("status", F.col("status").cast("string"))


def brute_force_recourse(start, edges, scorer, max_cost=float("inf")):
    """Dijkstra over one start state in plain Python; a reference for tests on tiny inputs."""
    import heapq

    adj = {}
    for pos, frm, to, cost in edges:
        if frm == to:
            continue
        k = (pos, frm, to)
        adj[k] = min(cost, adj.get(k, float("inf")))
    start = tuple(start)
    if scorer(start):
        return 0.0, [list(start)]
    dist = {start: 0.0}
    prev = {}
    heap = [(0.0, start)]
    while heap:
        d, s = heapq.heappop(heap)
        if d > dist.get(s, float("inf")):
            continue
        if scorer(s):
            path = [s]
            while path[-1] in prev:
                path.append(prev[path[-1]])
            return d, [list(p) for p in reversed(path)]
        for (pos, frm, to), c in adj.items():
            if s[pos] == frm:
                t = tuple(to if i == pos else v for i, v in enumerate(s))
                if d + c < dist.get(t, float("inf")):
                    dist[t] = d + c
                    prev[t] = s
                    heapq.heappush(heap, (d + c, t))
    return None, None
