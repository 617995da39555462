"""Named jobs that prepare features, fit classifiers and score the holdout.

Holdout rows are the model rows whose ``row_id`` appears in the predictions table; all other
rows are training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as fe
from ..operators import model_recourse as mr
from ..operators import models as mo
from ..session import read_table, scratch_path
from .profiling import training_rows

MODEL_CONFIGS = {
    "logistic_regression": mo.ModelConfig("logistic_regression", {"C": 0.03, "max_iter": 1000}),
    "decision_tree": mo.ModelConfig("decision_tree", {"max_depth": 16, "min_samples_leaf": 20, "min_samples_split": 300}),
    "random_forest": mo.ModelConfig(
        "random_forest", {"n_estimators": 700, "max_depth": 14, "min_samples_leaf": 5, "max_features": "sqrt"}
    ),
    "boosted_trees": mo.ModelConfig(
        "boosted_trees", {"n_estimators": 800, "max_depth": 5, "learning_rate": 0.05, "subsample": 0.8}
    ),
    "mlp": mo.ModelConfig("mlp", {"hidden1": 32, "hidden2": 64, "epochs": 80, "batch_size": 1024, "lr": 0.0002}),
}


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows whose row_id appears in the predictions table."""
    held = read_table(spark, data_dir, "predictions").select("row_id").distinct()
    return read_table(spark, data_dir, "model_rows").join(held, on="row_id", how="left_semi")


def fit_and_score(spark: SparkSession, data_dir: str, kind: str, save: bool = True) -> DataFrame:
    """Fit ``kind`` on the training rows, save it, reload it and score the holdout."""
    model = mo.fit_model(training_rows(spark, data_dir), MODEL_CONFIGS[kind])
    scorer = model.pipeline
    if save:
        path = scratch_path(spark, f"model-{kind}")
        model.save(path)
        scorer = mo.load_model(path)
    return mo.score(scorer, holdout_rows(spark, data_dir))


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 0.03) on training rows; holdout scores."""
    return fit_and_score(spark, data_dir, "logistic_regression")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single Gini tree (depth 16, leaf 20) on training rows; holdout scores."""
    return fit_and_score(spark, data_dir, "decision_tree")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """700 bootstrapped trees (depth 14, leaf 5, sqrt features); holdout scores."""
    return fit_and_score(spark, data_dir, "random_forest")


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-loss gradient boosting, 800 rounds of depth-5 trees; holdout scores."""
    return fit_and_score(spark, data_dir, "boosted_trees")


def mlp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network with two ReLU layers (32 and 64 units); holdout scores."""
    return fit_and_score(spark, data_dir, "mlp")


def fitted_model_recourse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every respondent the cheapest rating changes after which the logistic regression says satisfied."""
    model = mo.fit_model(training_rows(spark, data_dir), MODEL_CONFIGS["logistic_regression"])
    rows, transitions = (read_table(spark, data_dir, name) for name in ("model_rows", "transitions"))
    return mr.model_recourse(model.pipeline, rows, transitions, additive=True)


def not_applicable_fill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged feature set to 0 where its flag says the question was not asked."""
    rows = read_table(spark, data_dir, "model_rows")
    pairs = fe.flag_pairs(rows.columns)
    items = [F.struct(F.lit(x).alias("column_name"), fe.filled_expr(rows.columns, x).alias("value")) for x in pairs]
    return rows.select("row_id", F.explode(F.array(*items)).alias("s")).select("row_id", "s.*")


def _spec(spark: SparkSession, data_dir: str) -> fe.FeatureSpec:
    return fe.fit_feature_spec(training_rows(spark, data_dir))


def _with_training_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    held = read_table(spark, data_dir, "predictions").select("row_id").distinct().withColumn("_held", F.lit(True))
    return read_table(spark, data_dir, "model_rows").join(held, on="row_id", how="left").withColumn(
        "is_training", F.col("_held").isNull()
    ).drop("_held")


def median_imputation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with NULLs filled by the exact training median (after the not-asked fill)."""
    spec = _spec(spark, data_dir)
    rows = _with_training_flag(spark, data_dir)
    # The flag joins whole rows: their cells are many times more, and too many to send to every executor.
    flagged = rows.drop("is_training").join(rows.select("row_id", "is_training"), on="row_id", how="inner")
    return fe.prepared_long(spec, flagged, "impute", ("row_id", "is_training")).select(
        "row_id", "column_name", "value", "is_training"
    )


def standardization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed numeric features centred and scaled with training mean and population deviation."""
    spec = _spec(spark, data_dir)
    return fe.prepared_long(spec, read_table(spark, data_dir, "model_rows"), "scale")


def one_hot_encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the training levels of each categorical feature (NULL as Missing)."""
    spec = _spec(spark, data_dir)
    return fe.prepared_long(spec, read_table(spark, data_dir, "model_rows"), "onehot")


def feature_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled model input vector of every model row, as an array, with the label."""
    from pyspark.ml.functions import vector_to_array

    spec = _spec(spark, data_dir)
    pipe = fe.feature_pipeline(spec)
    out = pipe.transform(read_table(spark, data_dir, "model_rows"))
    return out.select("row_id", "liked", vector_to_array("features").alias("features"))


def _knn_frames(spark: SparkSession, data_dir: str):
    from ..operators import knn

    train = training_rows(spark, data_dir)
    spec = fe.fit_feature_spec(train)
    return knn.knn_inputs(fe.feature_pipeline(spec), train, holdout_rows(spark, data_dir))


def knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform vote of the 51 nearest training rows (Euclidean, prepared features)."""
    from ..operators import knn

    tr, qr = _knn_frames(spark, data_dir)
    return knn.exact_knn(qr, tr, k=51)


def approx_knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 51-neighbour vote over an inverted-file (k-means cell) search."""
    from ..operators import knn

    tr, qr = _knn_frames(spark, data_dir)
    return knn.approximate_knn(qr, tr, k=51, n_probe=3)


# The model table's columns, as the SQL statements below list them.
MODEL_CATEGORICAL = (
    "process", "flight_type", "gender", "age_group", "nationality", "education", "household_income", "trip_purpose",
    "transport_to_airport", "checkin_method", "month",
)
MODEL_MEASURES = (
    "arrival_lead_time", "connection_wait_time", "checkin_process", "checkin_queue_wait_time", "staff_courtesy",
    "security_screening_process", "security_queue_wait_time", "customs_control", "customs_queue_wait_time",
    "food_beverage_outlets", "parking", "location_and_movement", "signage", "boarding_lounge_comfort", "restrooms",
    "restroom_cleanliness", "overall_airport_cleanliness", "baggage_claim_process",
)
MODEL_FLAGS = tuple(f"{c}_is_applicable" for c in MODEL_MEASURES)

_TRAIN_SQL = "SELECT * FROM model_rows WHERE row_id NOT IN (SELECT row_id FROM predictions)"


def _filled_sql(c: str) -> str:
    flag = f"{c}_is_applicable"
    if c in MODEL_MEASURES:
        return f"CASE WHEN {flag} = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) END"
    return f"CAST({c} AS DOUBLE)"


NOT_APPLICABLE_FILL_SQL = " UNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name, {_filled_sql(c)} AS value FROM model_rows" for c in MODEL_MEASURES
)

_FILLED_LONG = " UNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name, {_filled_sql(c)} AS x FROM model_rows" for c in MODEL_MEASURES + MODEL_FLAGS
)
_IMPUTE_CTE = (
    f"f AS ({_FILLED_LONG}), "
    f"m AS (SELECT column_name, median(x) AS med FROM f WHERE row_id NOT IN (SELECT row_id FROM predictions) "
    f"GROUP BY column_name HAVING count(x) > 0), "
    f"i AS (SELECT f.row_id, f.column_name, coalesce(f.x, m.med) AS value FROM f JOIN m ON f.column_name = m.column_name)"
)
MEDIAN_IMPUTATION_SQL = (
    f"WITH {_IMPUTE_CTE} SELECT row_id, column_name, value, "
    f"row_id NOT IN (SELECT row_id FROM predictions) AS is_training FROM i"
)
STANDARDIZATION_SQL = (
    f"WITH {_IMPUTE_CTE}, s AS (SELECT column_name, avg(value) AS mu, stddev_pop(value) AS sd FROM i "
    f"WHERE row_id NOT IN (SELECT row_id FROM predictions) GROUP BY column_name) "
    f"SELECT i.row_id, i.column_name, (i.value - s.mu) / CASE WHEN s.sd > 0 THEN s.sd ELSE 1.0 END AS value "
    f"FROM i JOIN s ON i.column_name = s.column_name"
)
_CAT_LONG = " UNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name, coalesce({c}, 'Missing') AS v FROM model_rows" for c in MODEL_CATEGORICAL
)
ONE_HOT_ENCODING_SQL = (
    f"WITH c AS ({_CAT_LONG}), "
    f"lv AS (SELECT DISTINCT column_name, v AS level FROM c WHERE row_id NOT IN (SELECT row_id FROM predictions)) "
    f"SELECT c.row_id, c.column_name, lv.level, CAST(c.v = lv.level AS INTEGER) AS indicator "
    f"FROM c JOIN lv ON c.column_name = lv.column_name"
)
