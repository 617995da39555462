"""ReLU networks: gradients, blocks of rows, saved models, quality and the search."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from paxaudit.operators import neural as ne


def test_slopes_equal_differences_of_the_loss():
    rng, net = np.random.default_rng(1), ne.Network(hidden=(4, 3))
    x, y = rng.normal(size=(6, 5)), rng.integers(0, 2, 6)
    weights = net.start(5)[: len(net.start(5)) // 3]

    def loss(w):
        w1, b1, w2, b2, w3, b3 = net.layers(w, 5)
        shares = ne.softmax(np.maximum(np.maximum(x @ w1 + b1, 0) @ w2 + b2, 0) @ w3 + b3)
        return -np.log(shares[np.arange(6), y]).mean()

    slope, step = net._slope(weights, x, y, rng), 1e-6 * np.eye(len(weights))
    assert np.allclose(slope, [(loss(weights + s) - loss(weights - s)) / 2e-6 for s in step], atol=1e-6)


def test_blocks_learn_as_one_does(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 3))
    rows = [(i, v.tolist(), int(v[0] * v[1] > 0)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, x array<double>, liked int").repartition(4).withColumn("features", array_to_vector("x")).cache()
    nets = [ne.Network(hidden=(16, 8), epochs=12, batch=16, rate=0.01), ne.Network(hidden=(8, 8), epochs=2, batch=16, rate=0.01)]

    def right():
        models = ne.train_networks(df, nets)
        said = models[0].transform(df).select("liked", (vector_to_array("probability")[1] >= 0.5).cast("int").alias("said"))
        return said.where("said = liked").count() / 600, len(models[1].getOrDefault("weights"))

    one = right()
    monkeypatch.setattr(ne, "BLOCK_ROWS", 250)
    spread = right()
    assert one[0] > 0.9 and spread[0] > 0.85 and one[1] == spread[1] == 3 * 8 + 8 + 64 + 8 + 16 + 2


def test_rows_are_prepared_once_for_all_passes(spark, monkeypatch):
    monkeypatch.setattr(ne, "BLOCK_ROWS", 30)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def prepared(i):
        seen.add(1)
        return [float(i), 1.0]

    df = spark.range(60).select(array_to_vector(prepared("id")).alias("features"), (F.col("id") % 2).alias("liked"))
    [model] = ne.train_networks(df, [ne.Network(hidden=(2, 2), epochs=8, batch=16)])
    assert len(model.getOrDefault("weights")) == 18 and seen.value <= 3 * 60
