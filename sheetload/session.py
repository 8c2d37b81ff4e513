"""Session helpers: shared work folders and the checkpoint directory.

Jobs that persist intermediate tables or streaming progress write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder. Only when that setting is unset (a local
session, as in tests) does :func:`work_root` fall back to the warehouse
folder, and it then also registers the folder as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, configuring one if the session has none."""
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse.rstrip("/"), "_sheetload_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """Folder for tables and stream state this library writes."""
    return posixpath.join(checkpoint_root(spark), "sheetload")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run."""
    return posixpath.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def run_dir(spark: SparkSession, purpose: str, *identity: str) -> str:
    """The folder under the work root of the run that ``identity`` names; the same on every call."""
    digest = hashlib.sha256("\0".join(identity).encode()).hexdigest()[:16]
    return posixpath.join(work_root(spark), f"{purpose}-{digest}")


def written(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """``df`` written to a fresh folder under the work root and read back.

    Later readers get only the columns and, with ``partition_by``, the
    partitions that they ask for.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives lost executors, unlike a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
