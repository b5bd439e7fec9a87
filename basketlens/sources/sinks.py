"""Table sinks: partition replacement so that a rerun replaces only its own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_partition(df: DataFrame, path: str, partition_col: str, value) -> None:
    """Write ``df`` (all rows with ``partition_col == value``) into the table at ``path``.

    Dynamic partition overwrite replaces that partition's folder only; rows of
    other partitions stay untouched.  The folder is swapped when the job
    commits, so a run that fails midway leaves the earlier rows in place.
    Without rows there is nothing to swap in, so an empty file with the schema
    takes the place of the earlier ones.
    """
    if df.isEmpty():
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
        return
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)
