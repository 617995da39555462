"""Near-duplicate embeddings by an inverted multi-index.

Unit vectors are cut into halves, each with its own codebook; the pairs of codewords form a grid
of cells. A vector lives in its nearest cell and visits further cells in order of distance until
the target share of links would be met; candidates are verified by exact cosine. How many visits
that takes is learned from the links between a sample and the whole table. Where these are too few
to tell, partners made exactly at the threshold make up for the missing ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import blocks, saved
from .components import connected_components, merge_labels

#: Vectors that codebooks are fitted on and whose links are looked up in the whole table, at most about.
SAMPLE_VECTORS = 8192
#: Residents or visitors of one cell that one task compares at once.
BLOCK_ROWS = 10_000


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Cells ``i * len(second) + j`` by increasing ``first[i] + second[j]``, found one by one.

    Multi-sequence traversal: a cell enters the queue when its neighbours nearer in both halves
    have been visited.
    """
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    queue, reached = [(float(first[a[0]] + second[b[0]]), 0, 0)], [0] * (len(a) + 1)
    while queue:
        _, i, j = heapq.heappop(queue)
        yield a[i] * len(b) + b[j]
        reached[i] = j + 1
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(queue, (float(first[a[i + 1]] + second[b[j]]), i + 1, j))
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(queue, (float(first[a[i]] + second[b[j + 1]]), i, j + 1))


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """K-means centres of the sample's half vectors."""
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        near = _distances(points, centres).argmin(axis=1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


@dataclass
class MultiIndex:
    """Codebooks of both halves and how many cells each vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 8

    def _halves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _distances(units[:, :half], self.first), _distances(units[:, half:], self.second)

    def cells(self, units: np.ndarray, limit: int) -> list[list[int]]:
        return [[cell for cell, _ in zip(nearest_cells(*pair), range(limit))] for pair in zip(*self._halves(units))]

    def homes(self, units: np.ndarray) -> np.ndarray:
        """The nearest cell of each vector."""
        first, second = self._halves(units)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)

    def ranks(self, unit: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells the vector visits before each of ``cells``."""
        first, second = self._halves(unit[None])
        far = (first[0][:, None] + second[0]).ravel()
        return np.searchsorted(np.sort(far), far[cells], side="right") - 1


def fit_index(sample: np.ndarray, vectors: int, seed: int = 17) -> MultiIndex:
    """Codebooks for a number of cells that grows with ``sqrt(vectors)``."""
    rng, half = np.random.default_rng(seed), sample.shape[1] // 2
    size = max(2, int(np.ceil(2 * vectors**0.25)))
    return MultiIndex(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng))


def link_ranks(classes: DataFrame, index: MultiIndex, nodes: np.ndarray, sample: np.ndarray, threshold: float) -> DataFrame:
    """Links of the sampled vectors by the rank at which they are found: ``rank, links, groups``.

    The sample (``nodes`` ascending) is compared with the whole table, each vector with those of
    smaller id, whose cells it visits. In ``groups`` a vector's links weigh one over their number
    together, so that a large group weighs about as much as a small one. In each slice of rows,
    a vector's first link stands for all of its links there.
    """
    found = pa.schema([("query", pa.int32()), ("cell", pa.int32()), ("links", pa.int64())])
    ranked = pa.schema([("rank", pa.int64()), ("links", pa.int64()), ("groups", pa.float64())])
    queries = sample.astype(np.float32).T

    def look_up(batches):
        for batch in batches:
            for part in (batch.slice(k, 2048) for k in range(0, batch.num_rows, 2048)):
                units, ids = _units(part.column(1)), part.column(0).to_numpy()
                near = units.astype(np.float32) @ queries >= threshold
                some = np.flatnonzero(near.any(axis=1))
                near = near[some] & (ids[some, None] < nodes)
                query = np.flatnonzero(near.any(axis=0))
                if len(query):
                    cells = index.homes(units[some])[near[:, query].argmax(axis=0)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query, pa.int32()), pa.array(cells, pa.int32()), pa.array(near[:, query].sum(axis=0), pa.int64())], schema=found)

    def rank(table: pa.Table) -> pa.Table:
        links = table["links"].to_numpy()
        ranks = index.ranks(sample[table["query"][0].as_py()], table["cell"].to_numpy())
        return pa.Table.from_arrays([pa.array(ranks), pa.array(links), pa.array(links / links.sum() ** 2.0)], schema=ranked)

    seen = classes.select("node", "embedding").mapInArrow(look_up, "query int, cell int, links long")
    each = seen.groupBy("query").applyInArrow(rank, "rank long, links long, groups double")
    return each.groupBy("rank").agg(F.sum("links").alias("links"), F.sum("groups").alias("groups"))


def partner_ranks(index: MultiIndex, sample: np.ndarray, threshold: float, seed: int = 17) -> np.ndarray:
    """Ranks at which sampled vectors find partners made exactly at the threshold.

    Each partner is turned away from its vector towards another vector of the sample.
    """
    rng = np.random.default_rng(seed)
    units, towards = (sample[rng.integers(0, len(sample), 4096)] for _ in range(2))
    aside = towards - (towards * units).sum(axis=1, keepdims=True) * units
    length = np.linalg.norm(aside, axis=1)
    units, aside = units[length > 1e-6], (aside / np.maximum(length, 1e-6)[:, None])[length > 1e-6]
    homes = index.homes(threshold * units + np.sqrt(max(0.0, 1 - threshold**2)) * aside)
    return np.array([index.ranks(unit, home) for unit, home in zip(units, homes)], np.int64)


def visits_needed(ranks: pa.Table, index: MultiIndex, sample: np.ndarray, threshold: float, recall: float) -> int:
    """Visits that find ``recall`` of the links, counted by link and also by group; at least 8.

    A share of 0.995 shows only in 200 groups or more; made partners stand in for missing groups.
    """
    all_cells = len(index.first) * len(index.second)
    rank, links, groups = (ranks[name].to_numpy() for name in ("rank", "links", "groups"))
    missing = 1 / max(1 - recall, 1e-9) - groups.sum()
    if missing > 0:
        made = partner_ranks(index, sample, threshold)
        if not len(made):
            return all_cells
        rank, links = np.append(rank, made), np.append(links, np.zeros(len(made)))
        groups = np.append(groups, np.full(len(made), missing / len(made)))
    order, needed = np.argsort(rank), index.visits
    for weight in (links[order], groups[order]):
        reached = np.cumsum(weight)
        needed = max(needed, int(rank[order][np.argmax(reached >= recall * reached[-1])]) + 1)
    return min(needed, all_cells)


def _units(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(len(column), -1).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.9, recall: float = 0.995) -> DataFrame:
    """Link vectors with cosine of at least ``threshold``: ``vec_id, n_links, component_id, kept``.

    One row per input row. ``component_id`` is the smallest vec_id reachable by links, ``kept``
    marks it. NULL or zero vectors, vectors with NULL or non-finite components and vectors whose
    length is not the most frequent one link with nothing. Equal vectors are compared once.
    """
    vectors = rows.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    lengths = vectors.where(sound).groupBy(F.size("embedding").alias("n")).count()
    length = lengths.orderBy(F.desc("count"), "n").limit(1).collect()
    alone = (F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not length or length[0]["n"] < 2:
        return vectors.select("vec_id", *alone)
    sound = F.coalesce(sound & (F.size("embedding") == length[0]["n"]), F.lit(False))
    keys = [F.xxhash64("embedding"), F.xxhash64("embedding", F.lit(1))]
    keyed = vectors.where(sound).select("vec_id", keys[0].alias("k1"), keys[1].alias("k2"), "embedding")
    classes = saved(
        keyed.groupBy("k1", "k2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "vector-classes",
    )
    total = classes.count()
    draw = F.shiftrightunsigned(F.xxhash64("node", F.lit("sample")), 11) / F.lit(float(1 << 53))
    sample = classes.where(draw <= SAMPLE_VECTORS / total).orderBy("node").select("node", "embedding").toArrow()
    if len(sample) < 2:
        sample = classes.orderBy("node").limit(2).select("node", "embedding").toArrow()
    nodes, units = sample["node"].to_numpy(), _units(sample["embedding"].combine_chunks())
    index = fit_index(units, total)
    index.visits = visits_needed(link_ranks(classes, index, nodes, units, threshold).toArrow(), index, units, threshold, recall)
    links = saved(_links(classes, index, threshold), "vector-links")
    found = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = classes.join(found, "node", "left").join(groups, "node", "left").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = keyed.drop("embedding").join(joined, ["k1", "k2"]).select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return linked.unionByName(vectors.where(~sound).select("vec_id", *alone))


def _links(classes: DataFrame, index: MultiIndex, threshold: float) -> DataFrame:
    """Partial results per cell: ``node``, a ``root`` it is linked to, and its number of ``links``.

    A pair is looked at only where the vector with the larger id visits the other one's cell, so
    each link counts once.
    """
    vector = pa.list_(pa.float32())
    visit = pa.schema([("cell", pa.int32()), ("node", pa.int64()), ("copies", pa.int64()), ("home", pa.bool_()), ("embedding", vector)])

    def visits(batches):
        for batch in batches:
            for part in (batch.slice(k, 2048) for k in range(0, batch.num_rows, 2048)):
                cells = np.array(index.cells(_units(part.column(2)), index.visits), np.int32)
                at = pa.array(np.repeat(np.arange(len(cells)), cells.shape[1]))
                home = np.tile(np.arange(cells.shape[1]) == 0, len(cells))
                node, copies, embedding = (c.take(at) for c in part.columns)
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), node, copies, pa.array(home), embedding.cast(vector)], schema=visit)

    schema = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, home = (table[n].to_numpy() for n in ("node", "copies", "home"))
        units = _units(table["embedding"].combine_chunks())
        here, there = np.flatnonzero(home), np.flatnonzero(~home)
        label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        step = max(1, (1 << 21) // max(1, len(here)))
        for k in range(0, len(there) if len(here) else 0, step):
            part = there[k : k + step]
            near = (units[part] @ units[here].T >= threshold) & (ids[here] < ids[part][:, None])
            links[part] += near @ copies[here]
            links[here] += copies[part] @ near
            i, j = np.nonzero(near)
            label = merge_labels(label, part[i], here[j])
        some = np.flatnonzero(links)
        return pa.Table.from_arrays([pa.array(ids[some]), pa.array(ids[label[some]]), pa.array(links[some])], schema=schema)

    sent = classes.select("node", "copies", F.col("embedding").cast("array<float>")).mapInArrow(
        visits, "cell int, node long, copies long, home boolean, embedding array<float>")
    return blocks(saved(sent, "cell-visits"), "cell", BLOCK_ROWS).groupBy("cell", "i", "j").applyInArrow(compare, "node long, root long, links long")
