"""Classifiers on the prepared feature vector, scored as ``(row_id, score, y_pred)``.

Forests, boosted trees and neural networks are fitted by :mod:`.forest`, :mod:`.boosting` and
:mod:`.neural`, the other learners are Spark ML estimators.

The single tree is a regression tree on the 0/1 label. Variance chooses the same splits as Gini
impurity, and a leaf predicts its share of 1s; a classification tree would merge neighbouring leaves
that lean to the same class and so blur the scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import Boost, boost
from .features import FeatureSpec, feature_pipeline, fit_feature_spec
from .forest import Forest, fit_forest
from .neural import Network, train_networks


@dataclass
class ModelConfig:
    """A learner and its parameters."""

    kind: str
    params: dict = field(default_factory=dict)
    seed: int = 42


def make_estimator(cfg: ModelConfig, n_train: int, n_features: int, label: str = "liked"):
    p = cfg.params
    common = dict(featuresCol="features", labelCol=label)
    if cfg.kind == "logistic_regression":
        c = float(p.get("C", 1.0))
        # sklearn minimizes C * sum(log-loss) + |w|^2 / 2; Spark minimizes mean(log-loss) + reg/2 |w|^2.
        return LogisticRegression(
            regParam=1.0 / (c * max(n_train, 1)),
            elasticNetParam=0.0,
            maxIter=int(p.get("max_iter", 1000)),
            tol=float(p.get("tol", 1e-6)),
            standardization=False,
            fitIntercept=True,
            **common,
        )
    if cfg.kind == "decision_tree":
        return DecisionTreeRegressor(
            maxDepth=int(p.get("max_depth", 16)),
            minInstancesPerNode=int(p.get("min_samples_leaf", 20)),
            impurity="variance",
            maxBins=int(p.get("max_bins", 64)),
            leafCol="leaf",
            seed=cfg.seed,
            **common,
        )
    raise ValueError(f"unknown model kind {cfg.kind!r}")


def boost_settings(cfg: ModelConfig, rows: int = 2**62) -> Boost:
    """Settings of a boosted fit on the training rows ranked up to ``rows``."""
    p = cfg.params
    return Boost(
        rounds=int(p.get("n_estimators", 800)),
        depth=int(p.get("max_depth", 5)),
        rate=float(p.get("learning_rate", 0.05)),
        row_share=float(p.get("subsample", 0.8)),
        l1=float(p.get("reg_alpha", 0.0)),
        l2=float(p.get("reg_lambda", 1.0)),
        seed=cfg.seed,
        rows=rows,
    )


def forest_settings(cfg: ModelConfig) -> Forest:
    p = cfg.params
    return Forest(
        trees=int(p.get("n_estimators", 700)),
        depth=int(p.get("max_depth", 14)),
        leaf=int(p.get("min_samples_leaf", 5)),
        split=int(p.get("min_samples_split", 2)),
        features=p.get("max_features", "sqrt"),
        seed=cfg.seed,
    )


def network_settings(cfg: ModelConfig) -> Network:
    p = cfg.params
    return Network(
        hidden=(int(p.get("hidden1", 32)), int(p.get("hidden2", 64))),
        dropout=(float(p.get("dropout1", 0.0)), float(p.get("dropout2", 0.0))),
        epochs=int(p.get("epochs", 80)),
        batch=int(p.get("batch_size", 1024)),
        rate=float(p.get("lr", 0.0002)),
        decay=float(p.get("weight_decay", 0.0001)),
        seed=cfg.seed,
    )


def leaf_shares(tree: DecisionTreeRegressionModel, counts: dict[int, tuple[int, float]], min_split: int, max_depth: int = 30) -> list[float]:
    """The share of 1s for each leaf, after turning nodes at ``max_depth`` or below ``min_split`` rows into leaves.

    ``counts`` holds ``(rows, ones)`` per leaf number. Trees grow from the top, so cutting a small
    node's branches equals never splitting it; its leaves then all carry the node's own share.
    Leaves are numbered from left to right, and their depths in that order give the tree's shape.
    """
    lines = tree.toDebugString.splitlines()[1:]
    indents = [len(line) - len(line.lstrip()) for line in lines if line.strip()]
    depths = [i - min(indents) for i, line in zip(indents, filter(str.strip, lines)) if line.lstrip().startswith("Predict")]
    shares = [0.0] * len(depths)

    def settle(first: int, depth: int) -> tuple[int, int, float]:
        """``(next leaf, rows, ones)`` of the node at ``depth`` whose leftmost leaf is ``first``."""
        if depths[first] == depth:
            after, (rows, ones) = first + 1, counts.get(first, (0, 0.0))
        else:
            middle, left_rows, left_ones = settle(first, depth + 1)
            after, right_rows, right_ones = settle(middle, depth + 1)
            rows, ones = left_rows + right_rows, left_ones + right_ones
        if rows and (after == first + 1 or rows < min_split or depth >= max_depth):
            shares[first:after] = [ones / rows] * (after - first)
        return after, rows, ones

    settle(0, 0)
    return shares


def fit_learner(cfg: ModelConfig, prepared: DataFrame, n_train: int, n_features: int, label: str = "liked") -> PipelineModel:
    """Fit the learner on prepared vectors; the result appends a ``probability`` vector."""
    if cfg.kind == "boosted_trees":
        return PipelineModel(stages=boost(prepared, [boost_settings(cfg)], label))
    if cfg.kind == "random_forest":
        return PipelineModel(stages=[fit_forest(prepared, forest_settings(cfg), label)])
    if cfg.kind == "mlp":
        return PipelineModel(stages=train_networks(prepared, [network_settings(cfg)], label))
    fitted = make_estimator(cfg, n_train, n_features, label).fit(prepared)
    if cfg.kind != "decision_tree":
        return PipelineModel(stages=[fitted])
    per_leaf = fitted.transform(prepared).groupBy("leaf").agg(F.count("*").alias("n"), F.sum(label).alias("ones"))
    counts = {int(r.leaf): (r.n, r.ones) for r in per_leaf.collect()}
    shares = leaf_shares(fitted, counts, int(cfg.params.get("min_samples_split", 2)))
    share = f"element_at(array({', '.join(f'{x!r}D' for x in shares)}), CAST(leaf AS INT) + 1)"
    split = SQLTransformer(statement=f"SELECT *, 1 - {share} AS share_0, {share} AS share_1 FROM __THIS__")
    return PipelineModel(stages=[fitted, split, VectorAssembler(inputCols=["share_0", "share_1"], outputCol="probability")])


@dataclass
class FittedModel:
    spec: FeatureSpec
    pipeline: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)

    def save(self, path: str) -> None:
        self.pipeline.write().save(path)


def fit_model(train: DataFrame, cfg: ModelConfig, label: str = "liked", exclude=("row_id", "liked")) -> FittedModel:
    """Fit the preparation and the learner on ``train``; both live in one ``PipelineModel``."""
    spec = fit_feature_spec(train, exclude)
    prep = feature_pipeline(spec)
    prepared = prep.transform(train).select("features", F.col(label).cast("double").alias(label))
    n_train = train.count()
    fitted = fit_learner(cfg, prepared, n_train, len(spec.output_names()), label)
    return FittedModel(spec, PipelineModel(stages=prep.stages + fitted.stages))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model, df: DataFrame, key: str = "row_id", threshold: float = 0.5, keep=()) -> DataFrame:
    """``key, score, y_pred`` (+ ``keep`` columns): class-1 probability and ``score >= threshold``."""
    out = model.transform(df)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select(
        key,
        *keep,
        p1.alias("score"),
        (p1 >= threshold).cast("int").alias("y_pred"),
    )
