"""Documents as packed rows, so that no column of theirs can clash with working columns.

A document is known by its doc_id and a digest of its text: rows that repeat an id with
another text, or have no id, stay apart.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def packed(docs: DataFrame) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``doc_id``, ``digest`` and ``text``."""
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(docs["text"]).alias("digest"),
        docs["text"].alias("text"),
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["digest"] == right["digest"])


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again, in their order."""
    return rows.select(*[F.col("row").getField(c).alias(c) for c in columns])


def with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The documents with another text; a column ``n_chars`` follows it."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in columns])
