"""The training corpus from raw documents: quality, repeated lines, near duplicates, benchmark text, mixture.

Run all stages with ``run(spark, data_dir)``; ``data_dir`` holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import cotraining, decontaminate, line_dedup, mixing, simhash_dedup
from basketlens.llm.rows import table
from basketlens.session import materialize


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of low quality and toxic ones go."""
    return cotraining.good_documents(spark, docs, table(spark, data_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that repeat or resemble an earlier one go, and with them documents that keep no other."""
    return line_dedup.remove_repeated_lines(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash_dedup.one_of_each_group(spark, docs, shingle=3, max_bits=2)


def benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with passages of benchmark items go."""
    return decontaminate.without_benchmark_text(spark, docs, table(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are drawn, some of them twice, so that sources have their target weights."""
    return mixing.taken_documents(spark, docs)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near dedup", near_duplicates),
    ("benchmark decontamination", benchmark_text),
    ("mixture", mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table documents; each one's result is written and read again by the next."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
