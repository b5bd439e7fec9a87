"""Trim thresholds kept from a tail table agree with a full scan after every batch."""

import tempfile

import numpy as np
from pyspark.sql import functions as F

from basketlens.operators.cleaning import REVENUE, trim_thresholds
from basketlens.streaming.panel_store import batch_summary, batch_trims

SCHEMA = f"line_id bigint, customer_code bigint, period_code int, date_code int, {REVENUE} double, quantity_sold double, redeemer_latest_ind int"


def _batch(rng, start, n, scale):
    rows = []
    for i in range(n):
        rev = float(np.round(rng.lognormal(2, 1) * scale, 1))  # rounded: ties at the thresholds
        qty = float(np.round(rng.lognormal(0, 1), 1))
        rows.append((start + i, int(rng.integers(1, 50)), int(rng.integers(1, 5)), 20230101, rev, qty, 0))
    # made-up odd lines: missing and NaN values, zero and negative revenue
    rows += [(start + n, 1, 1, 20230101, None, 2.0, 0), (start + n + 1, 2, 2, 20230102, float("nan"), 1.0, 0),
             (start + n + 2, 3, 3, 20230103, 5.0, None, 0), (start + n + 3, 4, 4, 20230104, 0.0, 3.0, 0),
             (start + n + 4, 5, 1, 20230105, -4.0, float("nan"), 0)]
    return rows


def test_tail_thresholds_match_full_scan(spark):
    rng = np.random.default_rng(11)
    root = tempfile.mkdtemp(prefix="basketlens-tail-")
    scales = [1, 1, 1, 40, 1, 1]  # the fourth batch moves the tail: the bounds must be rebuilt
    rows, prev, rebuilds = [], None, []
    for b, scale in enumerate(scales):
        new_rows = _batch(rng, 10_000 * b, 1500, scale)
        rows += new_rows
        new = spark.createDataFrame(new_rows, SCHEMA)
        lines = spark.createDataFrame(rows, SCHEMA)
        _, new_counts = batch_summary(new, prev["bounds"][0] if prev else None)
        trims, _, state, rebuilt = batch_trims(spark, b, root, lines, new, prev, new_counts)
        rebuilds.append(rebuilt)
        assert trims == trim_thresholds(lines)
        prev = {"bounds": state[:2], "counts": state[2], "tail_from": state[3]}
    assert rebuilds[0] and rebuilds[3]
    assert not all(rebuilds[1:3] + rebuilds[4:])


def test_tail_thresholds_without_valid_revenue(spark):
    root = tempfile.mkdtemp(prefix="basketlens-tail-")
    # made-up lines whose revenue is missing or NaN: no threshold exists yet
    rows = [(1, 1, 1, 20230101, None, 1.0, 1), (2, 1, 2, 20230101, float("nan"), 2.0, 1)]
    lines = spark.createDataFrame(rows, SCHEMA)
    _, counts = batch_summary(lines, None)
    trims, tail, state, rebuilt = batch_trims(spark, 0, root, lines, lines, None, counts)
    assert trims == trim_thresholds(lines)
    assert trims.revenue_threshold is None and tail.count() == 0
    later = spark.createDataFrame([(3, 2, 1, 20230101, 7.0, 1.0, 1)], SCHEMA)
    prev = {"bounds": state[:2], "counts": state[2], "tail_from": state[3]}
    _, counts = batch_summary(later, prev["bounds"][0])
    both = lines.unionByName(later)
    trims, _, _, _ = batch_trims(spark, 1, root, both, later, prev, counts)
    assert trims == trim_thresholds(both)
    assert trims.revenue_threshold == 7.0 and both.filter(F.col(REVENUE) < trims.revenue_threshold).count() == 0
