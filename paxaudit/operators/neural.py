"""Neural networks with two ReLU layers, trained by Adam on mini-batches, many at a time.

Rows are dealt into blocks of bounded size. In each pass every task trains one network on one block,
starting from the network's shared weights, and the blocks' weights are averaged by their rows. A
network whose rows fill one block only has nothing to average, so one pass runs all of its epochs.
Blocks are packed and dealt to tasks once, and kept there for all passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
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

#: Most rows that one task trains on.
BLOCK_ROWS = 250_000
#: Rows of a block that are packed together.
PACKED_ROWS = 8_192


@dataclass(frozen=True)
class Network:
    """Layer sizes and training settings."""

    hidden: tuple[int, int] = (32, 64)
    dropout: tuple[float, float] = (0.0, 0.0)
    epochs: int = 80
    batch: int = 1024
    rate: float = 0.0002
    decay: float = 0.0001
    seed: int = 42

    def shapes(self, inputs: int) -> list[tuple[int, ...]]:
        sizes = [inputs, *self.hidden, 2]
        return [shape for a, b in zip(sizes, sizes[1:]) for shape in ((a, b), (b,))]

    def start(self, inputs: int) -> np.ndarray:
        """Seeded first state: the weights, then Adam's two running means and its step count."""
        draw = np.random.default_rng(self.seed)
        layers = [draw.normal(0, np.sqrt(2 / s[0]), s).ravel() if len(s) == 2 else np.zeros(s) for s in self.shapes(inputs)]
        weights = np.concatenate(layers)
        return np.concatenate([weights, np.zeros(2 * len(weights) + 1)])

    def layers(self, weights: np.ndarray, inputs: int) -> list[np.ndarray]:
        shapes = self.shapes(inputs)
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        return [part.reshape(s) for part, s in zip(np.split(weights[: ends[-1]], ends[:-1]), shapes)]

    def train(self, state: np.ndarray, x: np.ndarray, y: np.ndarray, epochs: range, block: int) -> np.ndarray:
        """Run ``epochs`` over the rows of one block and return the new state."""
        size = len(state) // 3
        weights, mean, square, steps = state[:size].copy(), state[size : 2 * size].copy(), state[2 * size : 3 * size].copy(), state[-1]
        for epoch in epochs:
            draw = np.random.default_rng((self.seed, epoch, block))
            order = draw.permutation(len(y))
            for rows in (order[k : k + self.batch] for k in range(0, len(y), self.batch)):
                slope = self._slope(weights, x[rows], y[rows], draw) + self.decay * weights
                steps += 1
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weights -= self.rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
        return np.concatenate([weights, mean, square, [steps]])

    def _slope(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, draw: np.random.Generator) -> np.ndarray:
        """Gradient of the mean cross-entropy, with units dropped at random."""
        w1, b1, w2, b2, w3, b3 = self.layers(weights, x.shape[1])
        keep = [(draw.random((len(y), n)) >= p) / (1 - p) if p else 1.0 for n, p in zip(self.hidden, self.dropout)]
        h1 = np.maximum(x @ w1 + b1, 0) * keep[0]
        h2 = np.maximum(h1 @ w2 + b2, 0) * keep[1]
        d3 = (softmax(h2 @ w3 + b3) - np.eye(2)[y]) / len(y)
        d2 = d3 @ w3.T * (h2 > 0) * keep[1]
        d1 = d2 @ w2.T * (h1 > 0) * keep[0]
        return np.concatenate([part.ravel() for a, d in ((x, d1), (h1, d2), (h2, d3)) for part in (a.T @ d, d.sum(axis=0))])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _packed(rows: DataFrame) -> DataFrame:
    """The rows of each ``block`` in the order of their keys, as few compressed pieces."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        x, y = table["x"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1), table["y"].to_numpy()
        starts = range(0, len(y), PACKED_ROWS)
        pieces = [pa.compress(x[k : k + PACKED_ROWS].tobytes(), codec="zstd", asbytes=True) for k in starts]
        labels = [y[k : k + PACKED_ROWS].tolist() for k in starts]
        columns = [pa.array([table["block"][0].as_py()] * len(pieces), pa.int32()), pa.array(starts, pa.int32()), pa.array(pieces, pa.binary()), pa.array(labels, pa.list_(pa.int32()))]
        return pa.table(columns, names=["block", "start", "x", "y"])

    return rows.groupBy("block").applyInArrow(pack, "block int, start int, x binary, y array<int>")


def train_networks(prepared: DataFrame, networks: Sequence[Network], label: str = "liked") -> list[NetworkModel]:
    """Fit every network to ``prepared(features, label)``, all in the same passes."""
    rows = prepared.select(vector_to_array("features").alias("x"), F.col(label).cast("int").alias("y"))
    rows = rows.withColumn("key", F.xxhash64("x", "y"))
    count, inputs = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    blocks = max(1, -(-count // BLOCK_ROWS))
    dealt = rows.withColumn("block", F.pmod(F.monotonically_increasing_id() if blocks > 1 else F.lit(0), F.lit(blocks)).cast("int"))
    dealt = _packed(dealt).withColumn("net", F.explode(F.array(*[F.lit(i) for i in range(len(networks))])))
    # more parts than blocks, so that few blocks meet in one task
    dealt = dealt.repartition(4 * len(networks) * blocks, "net", "block").persist()
    schema = pa.schema([("net", pa.int32()), ("n", pa.int64()), ("state", pa.binary())])

    def one_pass(states: list[np.ndarray], epochs: list[range]) -> list[np.ndarray]:
        def train(table: pa.Table) -> pa.Table:
            net, block = table["net"][0].as_py(), table["block"][0].as_py()
            pieces = [(p["x"], np.array(p["y"], np.int32)) for p in table.sort_by("start").to_pylist()]
            x = np.concatenate([np.frombuffer(pa.decompress(data, 8 * inputs * len(y), "zstd")).reshape(len(y), inputs) for data, y in pieces])
            y = np.concatenate([y for _, y in pieces])
            state = networks[net].train(states[net], x, y, epochs[net], block)
            return pa.table([pa.array([v], f.type) for v, f in zip((net, len(y), state.tobytes()), schema)], schema=schema)

        done = dealt.groupBy("net", "block").applyInArrow(train, "net int, n long, state binary")
        # weighted sums are merged in a tree, so the driver receives one state for each network
        sums = done.rdd.map(lambda r: (r.net, (r.n, r.n * np.frombuffer(bytes(r.state))))).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        return [total / n for _, (n, total) in sorted(sums.collect())]

    states = [net.start(inputs) for net in networks]
    try:
        if blocks == 1:
            states = one_pass(states, [range(net.epochs) for net in networks])
        else:
            for epoch in range(max(net.epochs for net in networks)):
                states = one_pass(states, [range(epoch, min(epoch + 1, net.epochs)) for net in networks])
    finally:
        dealt.unpersist()
    return [NetworkModel(hidden=list(net.hidden), weights=state[: len(state) // 3].tolist()) for net, state in zip(networks, states)]


class NetworkModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A trained network as a pipeline stage: appends ``probability`` to rows with ``features``."""

    hidden = Param(Params._dummy(), "hidden", "units of the two hidden layers", TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "weights and offsets, layer by layer", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, hidden: list[int] | None = None, weights: list[float] | None = None):
        super().__init__()
        if hidden is not None:
            self._set(hidden=hidden, weights=weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network, weights = Network(hidden=tuple(self.getOrDefault(self.hidden))), np.array(self.getOrDefault(self.weights))

        @pandas_udf("array<double>")
        def shares(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in parts:
                x = np.stack(part)
                w1, b1, w2, b2, w3, b3 = network.layers(weights, x.shape[1])
                hidden = np.maximum(np.maximum(x @ w1 + b1, 0) @ w2 + b2, 0)
                yield pd.Series(list(softmax(hidden @ w3 + b3)))

        return dataset.withColumn("probability", array_to_vector(shares(vector_to_array("features"))))
