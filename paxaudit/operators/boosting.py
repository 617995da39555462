"""Gradient-boosted trees on binned features, many fits at a time.

Features are cut into bins once. A tree grows level by level from sums of gradients and curvatures
per node and bin, which give the gain of every split and, with L1 and L2 penalties, the leaf values.

Where a fit's rows are few, one task holds them and grows all of its trees; the fits of a search run
side by side. Above ``TASK_ROWS`` the rows stay where they are: every task adds up its own rows'
sums for the open nodes of all fits, and the added sums come back, one pass a level. Both ways grow
the same trees.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from ..session import scratch_path

#: Most rows that one task trains on alone.
TASK_ROWS = 250_000
#: Rows that the bin edges are learned from, and bins a feature.
EDGE_ROWS, BINS = 20_000, 64
#: Rounds after which the rows' margins are written down, when rows stay spread.
ROUNDS_PER_WRITE = 10
LEAF = 255


@dataclass(frozen=True)
class Boost:
    """Settings of one fit; training rows are those with ``rank <= rows``."""

    rounds: int = 800
    depth: int = 5
    rate: float = 0.05
    row_share: float = 0.8
    l1: float = 0.0
    l2: float = 1.0
    min_curvature: float = 1.0
    seed: int = 42
    rows: int = 2**62

    def drawn(self, keys: np.ndarray, number: int) -> np.ndarray:
        """Which rows take part in a round: a seeded hash of each row's key."""
        x = keys.astype(np.uint64) ^ np.uint64((self.seed * 1_000_003 + number) * 0x9E3779B97F4A7C15 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) < np.uint64(self.row_share * float((1 << 64) - 2048))

    def strength(self, g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best value of a leaf with gradient and curvature sums ``g`` and ``h``, and what it gains."""
        pull = np.sign(g) * np.maximum(np.abs(g) - self.l1, 0.0)
        return -pull / (h + self.l2), pull * pull / (h + self.l2)


class Bins:
    """Bin edges of each feature; a value's code is the number of edges below it."""

    def __init__(self, edges: list[np.ndarray], usual: np.ndarray):
        self.edges, self.usual = edges, usual
        self.sizes = np.array([len(e) + 1 for e in edges])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.total = int(self.sizes.sum())

    @classmethod
    def learn(cls, x: np.ndarray) -> Bins:
        edges = []
        for column in x.T:
            values = np.unique(column)
            if len(values) > BINS:
                values = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1), method="lower")[1:])
            edges.append((values[:-1] + values[1:]) / 2)
        bins = cls(edges, np.zeros(x.shape[1], np.uint8))
        bins.usual = np.array([np.bincount(c).argmax() if len(c) else 0 for c in bins.codes(x).T], np.uint8)
        return bins

    def codes(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)], axis=1).astype(np.uint8)


class BinnedRows:
    """Codes of some rows, with those that differ from a feature's usual bin listed for summing."""

    def __init__(self, bins: Bins, codes: np.ndarray):
        self.bins, self.codes = bins, codes
        self.row, column = np.nonzero(codes != bins.usual)
        self.bin = bins.starts[column] + codes[self.row, column]

    def sums(self, node: np.ndarray, nodes: int, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Gradients and curvatures per node and bin, shape ``(2, nodes, bins)``; node -1 is left out."""
        b, inside = self.bins, node >= 0
        listed = inside[self.row]
        row, cell = self.row[listed], node[self.row[listed]] * b.total + self.bin[listed]
        out = np.empty((2, nodes, b.total))
        for part, weight in zip(out, (g, h)):
            part[:] = np.bincount(cell, weight[row], nodes * b.total).reshape(nodes, -1)
            all_rows = np.bincount(node[inside], weight[inside], nodes)
            part[:, b.starts + b.usual] = all_rows[:, None] - np.add.reduceat(part, b.starts, axis=1)
        return out


@dataclass
class Tree:
    """Nodes in the order of their making. A row goes from node i to ``child[i]``, or one further on
    where its code exceeds ``cut[i]``; a leaf leads to itself."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def step(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.child[at] + (codes[np.arange(len(at)), self.feature[at]] > self.cut[at])

    def find(self, codes: np.ndarray, levels: int) -> np.ndarray:
        at = np.zeros(len(codes), np.int64)
        for _ in range(levels):
            at = self.step(codes, at)
        return at


def _leaves(first: int, values: np.ndarray) -> Tree:
    n = len(values)
    return Tree(np.zeros(n, np.int16), np.full(n, LEAF, np.uint8), np.arange(first, first + n, dtype=np.int32), values.astype(np.float32))


def grow(bins: Bins, fit: Boost) -> Generator[tuple[Tree, int, int, int], np.ndarray, Tree]:
    """Grow one tree: yields ``(tree, level, first open node, open nodes)``, wants their sums back."""
    last = np.zeros(bins.total, bool)
    last[bins.starts + bins.sizes - 1] = True
    column = np.repeat(np.arange(len(bins.sizes)), bins.sizes)
    tree, first, count = _leaves(0, np.zeros(1)), 0, 1
    for level in range(fit.depth):
        sums = yield tree, level, first, count
        whole = sums[:, :, : bins.sizes[0]].sum(axis=2)
        if level == 0:
            tree.value[0] = fit.strength(*whole)[0][0]
        left = np.cumsum(sums, axis=2)
        before = left[:, :, bins.starts] - sums[:, :, bins.starts]
        left -= before[:, :, column]
        right = whole[:, :, None] - left
        gain = fit.strength(*left)[1] + fit.strength(*right)[1] - fit.strength(*whole)[1][:, None]
        gain[(left[1] < fit.min_curvature) | (right[1] < fit.min_curvature) | last] = 0
        # equal splits differ by rounding only: the first one is taken in any order of summing
        best = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
        nodes = np.arange(count)
        split = np.flatnonzero(gain[nodes, best] > 1e-9)
        if not len(split):
            break
        at, best, made = first + split, best[split], first + count
        tree.feature[at], tree.cut[at] = column[best], best - bins.starts[column[best]]
        tree.child[at] = made + 2 * np.arange(len(split))
        values = [fit.strength(*side[:, split, best])[0] for side in (left, right)]
        new = _leaves(made, np.stack(values, axis=1).ravel())
        tree = Tree(*(np.concatenate([getattr(t, n) for t in (tree, new)]) for n in ("feature", "cut", "child", "value")))
        first, count = made, 2 * len(split)
    return tree


def _slopes(fit: Boost, number: int, margin: np.ndarray, y: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log loss for the rows drawn in a round."""
    p, use = 0.5 * (1 + np.tanh(0.5 * margin)), fit.drawn(keys, number)
    return (p - y) * use, p * (1 - p) * use


def boost_in_task(bins: Bins, codes: np.ndarray, y: np.ndarray, keys: np.ndarray, fit: Boost, start: float) -> list[Tree]:
    """All trees of a fit whose rows lie in memory."""
    rows, trees, margin = BinnedRows(bins, codes), [], np.full(len(y), start)
    for number in range(fit.rounds):
        g, h = _slopes(fit, number, margin, y, keys)
        growing, at, depth = grow(bins, fit), np.zeros(len(y), np.int64), 0
        try:
            tree, level, first, count = next(growing)
            while True:
                tree, level, first, count = growing.send(rows.sums(np.where(at >= first, at - first, -1), count, g, h))
                at, depth = tree.step(codes, at), level
        except StopIteration as done:
            tree = done.value
        margin = margin + fit.rate * tree.value[tree.step(codes, at)]
        trees.append(tree)
    return trees


def _binned(batch: pa.RecordBatch, bins: Bins) -> tuple[np.ndarray, ...]:
    """``(codes, labels, ranks, keys)`` of a batch with columns x, y, rank and key."""
    x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return bins.codes(x), *(batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2, 3))


def _fits_in_tasks(rows: DataFrame, bins: Bins, fits: Sequence[Boost], starts: Sequence[float]) -> list[list[Tree]]:
    """Send each fit its rows; every fit is a task of its own."""
    schema = pa.schema([("fit", pa.int32()), ("trees", pa.binary())])

    def train(table: pa.Table) -> pa.Table:
        i = table["fit"][0].as_py()
        codes, y, _, keys = _binned(table.sort_by("key").combine_chunks().to_batches()[0], bins)
        return pa.table([pa.array([i], pa.int32()), pa.array([pack_trees(boost_in_task(bins, codes, y, keys, fits[i], starts[i]))], pa.binary())], schema=schema)

    chosen = F.array(*[F.when(F.col("rank") <= fit.rows, F.lit(i)) for i, fit in enumerate(fits)])
    dealt = rows.select("*", F.explode(F.array_compact(chosen)).alias("fit")).repartition(len(fits), "fit")
    found = {r.fit: unpack_trees(bytes(r.trees)) for r in dealt.groupBy("fit").applyInArrow(train, "fit int, trees binary").collect()}
    return [found.get(i, []) for i in range(len(fits))]


def _fits_over_tasks(rows: DataFrame, bins: Bins, fits: Sequence[Boost], starts: Sequence[float]) -> list[list[Tree]]:
    """Grow all fits together from sums that every task takes over its own rows."""
    spark, trees = rows.sparkSession, [[] for _ in fits]
    rows = rows.withColumn("margins", F.array(*[F.lit(float(s)) for s in starts]))

    def margins(batch: pa.RecordBatch, codes: np.ndarray, recent: list[list[Tree]]) -> np.ndarray:
        known = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T.copy()
        for margin, fit, new in zip(known, fits, recent):
            for tree in new:
                margin += fit.rate * tree.value[tree.find(codes, fit.depth)]
        return known

    def written(recent: list[list[Tree]]) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    new = pa.array(list(margins(batch, _binned(batch, bins)[0], recent).T), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([*batch.columns[:4], new], names=batch.schema.names)

        path = scratch_path(spark, "boosting-margins")
        rows.mapInArrow(add, rows.schema).write.parquet(path)
        return spark.read.parquet(path)

    def level_sums(number: int, recent: list[list[Tree]], asked: dict[int, tuple[Tree, int, int, int]]) -> dict[int, np.ndarray]:
        shapes = {i: (2, count, bins.total) for i, (_, _, _, count) in asked.items()}
        edges = np.cumsum([0, *(int(np.prod(s)) for s in shapes.values())])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(edges[-1])
            for batch in batches:
                if not batch.num_rows:
                    continue
                codes, y, rank, keys = _binned(batch, bins)
                binned, now = BinnedRows(bins, codes), margins(batch, codes, recent)
                for k, (i, (tree, level, first, count)) in enumerate(asked.items()):
                    at = tree.find(codes, level)
                    node = np.where((at >= first) & (rank <= fits[i].rows), at - first, -1)
                    total[edges[k] : edges[k + 1]] += binned.sums(node, count, *_slopes(fits[i], number, now[i], y, keys)).ravel()
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        parts = rows.mapInArrow(add, "sums binary").rdd.map(lambda r: np.frombuffer(bytes(r.sums)))
        whole = parts.treeReduce(np.add)
        return {i: part.reshape(shape) for (i, shape), part in zip(shapes.items(), np.split(whole, edges[1:-1]))}

    recent: list[list[Tree]] = [[] for _ in fits]
    for number in range(max(fit.rounds for fit in fits)):
        if number % ROUNDS_PER_WRITE == 0:
            rows, recent = written(recent), [[] for _ in fits]
        growing = {i: grow(bins, fit) for i, fit in enumerate(fits) if number < fit.rounds}
        asked = {i: next(g) for i, g in growing.items()}
        done: dict[int, Tree] = {}
        while asked:
            answers, asked = level_sums(number, recent, asked), {}
            for i, sums in answers.items():
                try:
                    asked[i] = growing[i].send(sums)
                except StopIteration as end:
                    done[i] = end.value
        for i, tree in done.items():
            trees[i].append(tree)
            recent[i].append(tree)
    return trees


def boost(prepared: DataFrame, fits: Sequence[Boost], label: str = "liked") -> list[BoostedTrees]:
    """Fit boosted trees to ``prepared(features, label)``; a ``rank`` column limits each fit's rows.

    Bin edges come from about ``EDGE_ROWS`` rows drawn by a hash. Fits that differ only in their
    rounds are trained once, as the shorter one is the beginning of the longer one.
    """
    rank = F.col("rank").cast("long") if "rank" in prepared.columns else F.lit(0).cast("long")
    rows = prepared.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"), rank.alias("rank"))
    rows = rows.withColumn("key", F.xxhash64("x", "y"))
    kinds: dict[Boost, int] = {}
    for fit in fits:
        kind = Boost(**{**fit.__dict__, "rounds": 0})
        kinds[kind] = max(kinds.get(kind, 0), fit.rounds)
    longest = [Boost(**{**kind.__dict__, "rounds": n}) for kind, n in kinds.items()]
    counts = rows.agg(F.count("*"), *[f(F.when(F.col("rank") <= k.rows, v)) for k in longest for f, v in ((F.count, F.lit(1)), (F.sum, F.col("y")))]).first()
    share = F.shiftrightunsigned(F.xxhash64("key", F.lit("edges")), 11) / F.lit(float(1 << 53))
    drawn = rows.where(share < EDGE_ROWS / max(counts[0], 1)).select("x").toPandas()
    bins = Bins.learn(np.stack(drawn.x))
    starts = [float(np.log((ones + 0.5) / (n - ones + 0.5))) for n, ones in ((n, ones or 0.0) for n, ones in zip(counts[1::2], counts[2::2]))]
    train = _fits_in_tasks if counts[0] <= TASK_ROWS else _fits_over_tasks
    trees = dict(zip(kinds, zip(train(rows, bins, longest, starts), starts)))
    out = []
    for fit in fits:
        grown, start = trees[Boost(**{**fit.__dict__, "rounds": 0})]
        out.append(BoostedTrees(trees=_text(bins, grown[: fit.rounds], fit.rate, fit.depth, start)))
    return out


def pack_trees(trees: Sequence[Tree]) -> bytes:
    held = io.BytesIO()
    fields = {n: np.concatenate([getattr(t, n) for t in trees] or [np.zeros(0)]) for n in ("feature", "cut", "child", "value")}
    np.savez_compressed(held, sizes=np.array([len(t.value) for t in trees], np.int64), **fields)
    return held.getvalue()


def unpack_trees(data: bytes) -> list[Tree]:
    held = np.load(io.BytesIO(data))
    edges = np.cumsum(held["sizes"])[:-1]
    return [Tree(*parts) for parts in zip(*(np.split(held[n], edges) for n in ("feature", "cut", "child", "value")))] if len(held["sizes"]) else []


def _text(bins: Bins, trees: Sequence[Tree], rate: float, depth: int, start: float) -> str:
    held = io.BytesIO()
    np.savez_compressed(held, trees=np.frombuffer(pack_trees(trees), np.uint8), edges=np.concatenate([*bins.edges, np.zeros(0)]), sizes=bins.sizes, scale=np.array([rate, depth, start]))
    return base64.b64encode(held.getvalue()).decode()


class Scorer:
    """Probability of label 1 for vectors, from the stored text of a model."""

    def __init__(self, text: str):
        held = np.load(io.BytesIO(base64.b64decode(text)))
        self.bins = Bins(np.split(held["edges"], np.cumsum(held["sizes"] - 1)[:-1]), np.zeros(len(held["sizes"]), np.uint8))
        self.trees = unpack_trees(held["trees"].tobytes())
        self.rate, self.depth, self.start = held["scale"]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        codes, margin = self.bins.codes(x), np.full(len(x), self.start)
        for tree in self.trees:
            margin += self.rate * tree.value[tree.find(codes, int(self.depth))]
        return 0.5 * (1 + np.tanh(0.5 * margin))


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model as a pipeline stage: appends ``probability`` to rows with ``features``."""

    trees = Param(Params._dummy(), "trees", "bin edges and trees as packed text", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, trees: str | None = None):
        super().__init__()
        if trees is not None:
            self._set(trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = self.getOrDefault(self.trees)

        @pandas_udf("array<double>")
        def shares(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            score = Scorer(text)
            for part in parts:
                p = score(np.stack(part)) if len(part) else np.zeros(0)
                yield pd.Series(list(np.stack([1 - p, p], axis=1)))

        return dataset.withColumn("probability", array_to_vector(shares(vector_to_array("features"))))
