"""Session helpers: scratch locations that live in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and stream checkpoints go below it, never to a
    machine-local temporary folder.  A session without that setting uses a
    folder below its configured warehouse location instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = _warehouse(spark) + "/_basketlens_scratch"
    return root.rstrip("/")


def _warehouse(spark: SparkSession) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
        while warehouse.startswith("//"):
            warehouse = warehouse[1:]
    return warehouse.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Folder for the tables the jobs write: ``<spark.sql.warehouse.dir>/basketlens``."""
    return _warehouse(spark) + "/basketlens"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, in place of what was there, and read back; its schema is known, so no file is opened for it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    This cuts the lineage (a lost executor re-reads the files rather than
    re-running the shuffles) and lets later passes prune columns and push
    filters into the scan.
    """
    return written(df, scratch_path(spark, name))
