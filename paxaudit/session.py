"""Session-level helpers: table loading and the shared checkpoint folder."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut long lineage with ``DataFrame.checkpoint()`` or by writing a table under this
    folder, so that a lost executor never forces a recomputation from the raw files. When the
    session names no checkpoint folder, a folder below the (shared) warehouse directory is used.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/_paxaudit_checkpoints"
            log.warning("spark.checkpoint.dir is not set; using %s", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the shared checkpoint folder for intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/paxaudit-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and return the truncated plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Settings for plans over wide survey rows (dozens of rewritten text columns).

    Catalyst's constraint propagation re-derives every filter constraint through every
    aliased column of each projection; over ~60 rewritten columns that inference grows
    combinatorially and dominates planning time, while it buys nothing here (no joins on
    the rewritten columns). It is switched off for the session.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
