"""Random forests on binned features, many settings at a time.

A tree grows on a bootstrap of its rows and looks at a seeded draw of features in each node. The draw
depends on the tree and the node only, so a tree with a smaller depth or a larger split minimum is the
top of a larger one: settings that share leaf size and feature share are answered by one forest.

Trees don't need each other, so tasks grow them side by side. Up to ``BLOCK_ROWS`` rows, every tree sees
all rows. Above that, rows are dealt to blocks in turn, each tree grows on one block, and every block
grows its share of the trees, so all rows are used and no task holds more than a block.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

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

from .boosting import EDGE_ROWS, BinnedRows, Bins

#: Most rows that a tree grows on, in one task.
BLOCK_ROWS = 100_000
#: Tasks that share the trees of a block.
TASKS_PER_BLOCK = 16
#: More than the rows of a block.
ONES = float(1 << 18)
FIELDS = ("feature", "cut", "child", "value", "rows")


@dataclass(frozen=True)
class Forest:
    """Settings of a forest; ``features`` is a share of the features, or ``sqrt``."""

    trees: int = 700
    depth: int = 14
    leaf: int = 5
    split: int = 2
    features: float | str = "sqrt"
    seed: int = 42

    def drawn_features(self, total: int) -> int:
        return max(1, int(total**0.5 if self.features == "sqrt" else total * float(self.features)))


@dataclass
class GrownTree:
    """Nodes in the order of their making; a row goes to ``child`` or, above ``cut``, one further on.
    ``child`` is 0 in leaves. ``value`` is a node's share of 1s among its ``rows`` bootstrapped rows."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def shares(self, codes: np.ndarray, cuts: Sequence[tuple[int, int]]) -> np.ndarray:
        """Each row's share of 1s for every ``(depth, split minimum)``, shape ``(cuts, rows)``."""
        out = np.empty((len(cuts), len(codes)))
        at, every = np.zeros(len(codes), np.int64), np.arange(len(codes))
        deepest = max(depth for depth, _ in cuts)
        for level in range(deepest + 1):
            value, rows = self.value[at], self.rows[at]
            for answer, (depth, split) in zip(out, cuts):
                if level == 0:
                    answer[:] = value
                elif level <= depth:
                    # a row moves on only where its parent was large enough; sizes shrink on the way down
                    np.copyto(answer, value, where=parent_rows >= split)
            parent_rows, child = rows, self.child[at]
            if not child.any():
                break
            at = np.where(child > 0, child + (codes[every, self.feature[at]] > self.cut[at]), at)
        return out


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of unsigned integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def grow_tree(rows: BinnedRows, y: np.ndarray, fit: Forest, number: int) -> GrownTree:
    """Grow tree ``number`` of a forest on a bootstrap of the rows, level by level."""
    bins, codes = rows.bins, rows.codes
    start = _mixed(np.array([fit.seed * 1_000_003 + number + 1], np.uint64))
    weight = np.bincount(np.random.default_rng(int(start[0])).integers(len(y), size=len(y)), minlength=len(y))
    # a row's draws and its 1s are summed as one exact number, 1s in units of ONES
    weight = weight * (1 + ONES * y)
    # the unusual cells of each row, with what they add to a sum
    inside = weight[rows.row] > 0
    row, bin_ = rows.row[inside], rows.bin[inside]
    adds, listed = weight[row], weight.sum()
    width, draws = len(bins.sizes), fit.drawn_features(len(bins.sizes))
    salt = _mixed(np.arange(1, width + 1, dtype=np.uint64))

    node, path, first = np.where(weight > 0, 0, -1), start, 0
    n, s = (np.array([part]) for part in np.divmod(weight.sum(), ONES)[::-1])
    levels = []
    for level in range(fit.depth + 1):
        count = len(n)
        feature, cut, child = np.zeros(count, np.int32), np.zeros(count, np.uint8), np.zeros(count, np.int32)
        levels.append((feature, cut, child, s / n, n))
        open_ = np.flatnonzero((n >= max(fit.split, 2 * fit.leaf)) & (s > 0) & (s < n))
        if level == fit.depth or not len(open_):
            break
        # open nodes are numbered anew; the last place stands for rows outside
        place = np.full(count + 1, -1)
        place[open_] = np.arange(len(open_))
        node = place[node]
        # cells of closed nodes are summed apart, and dropped once they are most of all
        if weight[node >= 0].sum() < 0.5 * listed:
            listed, keep = weight[node >= 0].sum(), np.flatnonzero(node[row] >= 0)
            row, bin_, adds = row[keep], bin_[keep], adds[keep]
        offset = np.where(node >= 0, node, len(open_)) * bins.total
        sums = np.bincount(offset[row] + bin_, adds, (len(open_) + 1) * bins.total)

        # the drawn features' bins, laid out end to end for all nodes
        lots = _mixed(path[open_][:, None] + salt)
        chosen = np.sort(np.argpartition(lots, draws - 1, axis=1)[:, :draws], axis=1) if draws < width else np.tile(np.arange(width), (len(open_), 1))
        drawn = chosen.ravel()
        sizes = bins.sizes[drawn]
        ends = np.cumsum(sizes)
        begins = ends - sizes
        owner = np.repeat(np.arange(len(open_)), np.add.reduceat(sizes, np.arange(0, len(sizes), draws)))
        left = sums[owner * bins.total + np.repeat(bins.starts[drawn] - begins, sizes) + np.arange(ends[-1])]
        # every feature of a node sums up to the whole node: what is missing lies in the usual bin
        whole = np.repeat(n[open_] + ONES * s[open_], draws)
        left[begins + bins.usual[drawn]] += whole - np.add.reduceat(left, begins)
        left = np.cumsum(left)
        left -= np.repeat(np.cumsum(whole) - whole, sizes)
        left_s = np.floor(left / ONES)
        left_n = left - ONES * left_s
        all_n, all_s = n[open_][owner], s[open_][owner]
        right_n, right_s = all_n - left_n, all_s - left_s
        fits = (left_n >= fit.leaf) & (right_n >= fit.leaf)
        gain = fits * (left_s * left_s / np.maximum(left_n, 1) + right_s * right_s / np.maximum(right_n, 1) - all_s * all_s / all_n)
        edges = begins[::draws]
        top = np.maximum.reduceat(gain, edges)
        # equal splits differ by rounding only: the first one is taken
        tied = np.flatnonzero(gain >= top[owner] * (1 - 1e-9))
        best = tied[np.searchsorted(tied, edges)]
        split = np.flatnonzero(top > 1e-9)
        if not len(split):
            break
        best, parents = best[split], open_[split]
        slot = np.searchsorted(ends, best, "right")
        feature[parents], cut[parents] = drawn[slot], best - begins[slot]
        first += count
        child[parents] = first + 2 * np.arange(len(split))

        n = np.stack([left_n[best], right_n[best]], axis=1).ravel()
        s = np.stack([left_s[best], right_s[best]], axis=1).ravel()
        path = _mixed(np.stack([path[parents] * np.uint64(2), path[parents] * np.uint64(2) + np.uint64(1)], axis=1)).ravel()
        moving = np.flatnonzero(node >= 0)
        parent = open_[node[moving]]
        node[moving] = np.where(child[parent] > 0, child[parent] - first + (codes[moving, feature[parent]] > cut[parent]), -1)
    return GrownTree(*(np.concatenate(parts) for parts in zip(*levels)))


def pack(trees: Sequence[GrownTree]) -> bytes:
    held = io.BytesIO()
    types = (np.int32, np.uint8, np.int32, np.float64, np.int32)
    fields = {f: np.concatenate([getattr(t, f) for t in trees] or [np.zeros(0)]).astype(kind) for f, kind in zip(FIELDS, types)}
    np.savez_compressed(held, sizes=np.array([len(t.value) for t in trees], np.int64), **fields)
    return held.getvalue()


def unpack(data: bytes) -> list[GrownTree]:
    held = np.load(io.BytesIO(data))
    edges = np.cumsum(held["sizes"])[:-1]
    return [GrownTree(*parts) for parts in zip(*(np.split(held[f], edges) for f in FIELDS))] if len(held["sizes"]) else []


def count_and_bin(prepared: DataFrame) -> tuple[int, Bins]:
    """The number of rows, and bin edges from about ``EDGE_ROWS`` distinct vectors drawn by a hash."""
    x = prepared.select(vector_to_array("features").alias("x"))
    n, distinct = x.agg(F.count("*"), F.approx_count_distinct(F.xxhash64("x"))).first()
    share = F.shiftrightunsigned(F.xxhash64("x", F.lit("edges")), 11) / F.lit(float(1 << 53))
    return n, Bins.learn(np.stack(x.where(share < EDGE_ROWS / distinct).distinct().toPandas().x))


def grow_forests(prepared: DataFrame, bins: Bins, n: int, fits: Sequence[Forest], label: str = "liked") -> list[list[bytes]]:
    """Packed trees of every forest, a list of parts for each.

    A part holds the trees whose number leaves one remainder; :func:`first_trees` puts them back in order.
    """
    blocks = -(-n // BLOCK_ROWS)
    parts = min(TASKS_PER_BLOCK, max(-(-fit.trees // blocks) for fit in fits))
    schema = pa.schema([("forest", pa.int32()), ("part", pa.int32()), ("trees", pa.binary())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in bins.codes(x)], pa.binary()), batch.column(1)], ["codes", "y"])

    def grow(table: pa.Table) -> pa.Table:
        part, block = table["part"][0].as_py(), table["block"][0].as_py()
        table = table.sort_by([("codes", "ascending"), ("y", "ascending")])
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
        binned, y, found = BinnedRows(bins, codes), table["y"].to_numpy(), []
        for i, fit in enumerate(fits):
            numbers = range(part, -(-fit.trees // blocks), parts)
            # trees of different blocks take different numbers, and so different draws
            trees = [grow_tree(binned, y, fit, number * blocks + block) for number in numbers]
            found.append((i, block * parts + part, pack(trees)))
        return pa.table([pa.array(column, f.type) for column, f in zip(zip(*found), schema)], schema=schema)

    rows = prepared.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y")).mapInArrow(coded, "codes binary, y double")
    # equal rows may lie in different blocks, so one answer that many rows share can't fill a block
    block = F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int") if blocks > 1 else F.lit(0)
    dealt = rows.withColumn("block", block).withColumn("part", F.explode(F.array(*[F.lit(p) for p in range(parts)])))
    grown = dealt.repartition(blocks * parts, "block", "part").groupBy("block", "part").applyInArrow(grow, "forest int, part int, trees binary")
    found = sorted((r.forest, r.part, bytes(r.trees)) for r in grown.collect())
    return [[trees for forest, _, trees in found if forest == i] for i in range(len(fits))]


def first_trees(parts: Sequence[bytes], n: int, blocks: int) -> list[GrownTree]:
    """The first ``n`` trees of a forest, rounded up to as many from every block."""
    unpacked, each = [unpack(p) for p in parts], -(-n // blocks)
    per_block = len(parts) // blocks
    taken = [(number, b) for number in range(each) for b in range(blocks)]
    return [unpacked[b * per_block + number % per_block][number // per_block] for number, b in taken]


def fit_forest(prepared: DataFrame, fit: Forest, label: str = "liked") -> ForestModel:
    """Fit one forest to ``prepared(features, label)``."""
    n, bins = count_and_bin(prepared)
    [parts] = grow_forests(prepared, bins, n, [fit], label)
    return ForestModel(trees=_text(bins, first_trees(parts, fit.trees, -(-n // BLOCK_ROWS)), fit.depth))


def search_forests(prepared: DataFrame, held: DataFrame, fits: Sequence[Forest], label: str = "liked") -> list[tuple[int, int, int, int]]:
    """``(tp, fp, fn, tn)`` on ``held`` for every setting.

    One forest is grown for each leaf size and feature share, as large as its settings need. Each setting
    takes the first trees and cuts them at its depth and split minimum.
    """
    n, bins = count_and_bin(prepared)
    blocks = -(-n // BLOCK_ROWS)
    kinds: dict[tuple, list[int]] = {}
    for i, fit in enumerate(fits):
        kinds.setdefault((fit.leaf, fit.features, fit.seed), []).append(i)
    largest = [
        replace(fits[group[0]], trees=max(fits[i].trees for i in group), depth=max(fits[i].depth for i in group), split=min(fits[i].split for i in group))
        for group in kinds.values()
    ]
    grown = held.sparkSession.sparkContext.broadcast(grow_forests(prepared, bins, n, largest, label))
    groups = list(kinds.values())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests: dict[int, list[GrownTree]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = bins.codes(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
            y, kind = batch.column(2).to_numpy() > 0.5, batch.column(0).to_numpy()
            for k in np.unique(kind):
                mine, group = kind == k, groups[k]
                sums, cuts = np.zeros((len(group), mine.sum())), [(fits[i].depth, fits[i].split) for i in group]
                sizes = np.array([-(-fits[i].trees // blocks) * blocks for i in group])
                if k not in forests:
                    forests = {k: first_trees(grown.value[k], largest[k].trees, blocks)}
                for number, tree in enumerate(forests[k]):
                    sums += tree.shares(codes[mine], cuts) * (number < sizes)[:, None]
                said, truth = sums / sizes[:, None] >= 0.5, y[mine]
                cells = [(said & truth), (said & ~truth), (~said & truth), (~said & ~truth)]
                columns = [pa.array(group, pa.int32()), *(pa.array(c.sum(axis=1), pa.int64()) for c in cells)]
                yield pa.RecordBatch.from_arrays(columns, ["fit", "tp", "fp", "fn", "tn"])

    slice_ = F.pmod(F.xxhash64("x"), F.lit(1 + held.count() // BLOCK_ROWS))
    asked = held.select(
        F.explode(F.array(*[F.lit(k) for k in range(len(groups))])).alias("kind"), vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y")
    ).repartition("kind", slice_)
    counted = asked.mapInArrow(count, "fit int, tp long, fp long, fn long, tn long")
    found = {r.fit: tuple(r)[1:] for r in counted.groupBy("fit").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")]).collect()}
    grown.unpersist()
    return [found.get(i, (0, 0, 0, 0)) for i in range(len(fits))]


def _text(bins: Bins, trees: Sequence[GrownTree], depth: int) -> str:
    held = io.BytesIO()
    np.savez_compressed(held, trees=np.frombuffer(pack(trees), np.uint8), edges=np.concatenate([*bins.edges, np.zeros(0)]), sizes=bins.sizes, depth=depth)
    return base64.b64encode(held.getvalue()).decode()


class ForestModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A grown forest as a pipeline stage: appends ``probability``, the trees' mean share of 1s."""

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
            held = np.load(io.BytesIO(base64.b64decode(text)))
            bins = Bins(np.split(held["edges"], np.cumsum(held["sizes"] - 1)[:-1]), np.zeros(len(held["sizes"]), np.uint8))
            trees, cuts = unpack(held["trees"].tobytes()), [(int(held["depth"]), 0)]
            for part in parts:
                p = np.zeros(len(part))
                if len(part):
                    codes = bins.codes(np.stack(part))
                    p = sum(tree.shares(codes, cuts)[0] for tree in trees) / len(trees)
                yield pd.Series(list(np.stack([1 - p, p], axis=1)))

        return dataset.withColumn("probability", array_to_vector(shares(vector_to_array("features"))))
