"""Staged lines and panel builds per source layout, reused within a session.

Staging reads a layout with its declared schema, standardises it, drops
incomplete lines where the layout calls for it, keeps each line_id once and
writes the result below the checkpoint root.  Every later pass (quantiles,
calendar, aggregation) reads that columnar copy, so the deduplication shuffle
runs once per input version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.cleaning import dedupe_lines
from basketlens.operators.panel import PanelBuild, build_panel
from basketlens.session import materialize
from basketlens.sources.layouts import LAYOUTS, drop_incomplete, read_standard, table_path

_STAGED: dict = {}
_BUILDS: dict = {}


def file_signature(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (summary.getLength(), summary.getFileCount(), status.getModificationTime())


def _key(spark: SparkSession, data_dir: str, dataset: str, extra=()):
    path = table_path(data_dir, LAYOUTS[dataset].table)
    return (spark.sparkContext.applicationId, path, file_signature(spark, path), dataset, extra)


def complete_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Standard lines of a layout, incomplete lines dropped where the layout calls for it (lazy)."""
    lines = read_standard(spark, data_dir, dataset)
    if LAYOUTS[dataset].drop_incomplete:
        lines = drop_incomplete(lines)
    return lines


def staged_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Complete, deduplicated standard lines, written once per input version."""
    key = _key(spark, data_dir, dataset)
    if key not in _STAGED:
        _STAGED[key] = materialize(spark, dedupe_lines(complete_lines(spark, data_dir, dataset)), f"lines-{dataset}")
    return _STAGED[key]


def panel_build(spark: SparkSession, data_dir: str, dataset: str) -> PanelBuild:
    """The panel build of a layout, computed once per input version and session."""
    key = _key(spark, data_dir, dataset)
    if key not in _BUILDS:
        _BUILDS[key] = build_panel(spark, staged_lines(spark, data_dir, dataset))
    return _BUILDS[key]
