"""Panel rules on small made-up tables with the awkward cases, checked against the reference SQL."""

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketlens.plans import panel_sql, panels
from tests.compare import duck, duck_rows, spark_rows

PERIOD_START = {1: dt.date(2023, 1, 2), 2: dt.date(2023, 5, 22), 3: dt.date(2023, 10, 9), 4: dt.date(2024, 2, 26)}


def code(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def made_up_lines(skip_period=None):
    """Made-up purchase lines: 60 ordinary customers plus the edge cases."""
    rng = np.random.default_rng(9)
    rows = []
    line = [0]

    def add(cust, period, rev, qty, status, day_offset=5):
        line[0] += 1
        day = PERIOD_START[period] + dt.timedelta(days=day_offset)
        rows.append((line[0], cust, period, code(day), float(rev), float(qty), status,
                     dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=3)))

    for c in range(60):
        for p in (1, 2, 3, 4):
            if p == skip_period:
                continue
            for _ in range(int(rng.integers(1, 4))):
                add(2600000000000 + c, p, round(float(rng.uniform(1, 40)), 2), float(rng.choice([0.4, 1, 2, 3])),
                    int(c % 3 == 0), int(rng.integers(0, 100)))
    add(2700000000001, 2, 12.5, 2.0, 0)                       # one purchase in period 2 only
    add(2700000000002, 4, 30.0, 1.0, 1)                       # programme period only: no history
    add(2700000000003, 1, 20.0, 1.0, 0)                       # both statuses on different lines
    add(2700000000003, 2, 25.0, 0.5, 1)
    add(2700000000003, 4, 10.0, 3.0, 0)
    for _ in range(3):
        add(2700000000004, 1, 10000.0, 1.0, 0)                # ties at the top revenue value
    add(2700000000005, 3, -8.0, 1.0, 0)                       # a return
    add(2700000000005, 3, 0.0, 0.0, 0)                        # a free item
    add(2700000000005, 1, 5.0, 1.0, 0)
    rows.append(rows[5])                                       # a line loaded twice
    return rows


def write_layout(folder, table, rows, customer="customer_code", status="redeemer_latest_ind"):
    cols = list(zip(*rows))
    schema = pa.schema([("line_id", pa.int64()), (customer, pa.int64()), ("period_code", pa.int32()),
                        ("date_code", pa.int32()), ("revenue_after_discount_incl_vat", pa.float64()),
                        ("quantity_sold", pa.float64()), (status, pa.int32()), ("ingested_at", pa.timestamp("us"))])
    # no column statistics: DuckDB would read NaN-free min/max statistics as "no NaN in this column"
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                   os.path.join(folder, f"{table}.parquet"), write_statistics=False)


@pytest.fixture(scope="module")
def edge_dir():
    folder = tempfile.mkdtemp(prefix="basketlens-edges-")
    write_layout(folder, "purchase_lines", made_up_lines())
    # second layout: period 3 coded 0, some incomplete lines
    rows = made_up_lines()
    rows = [(r[0], r[1], 0 if r[2] == 3 else r[2], *r[3:]) for r in rows]
    rows[7] = (rows[7][0], None, *rows[7][2:])
    rows[9] = (*rows[9][:4], float("nan"), *rows[9][5:])
    rows[11] = (*rows[11][:6], None, rows[11][7])
    write_layout(folder, "card_lines", rows, "customer_card_number", "Redeemer_ind")
    # third layout without any period-3 line
    write_layout(folder, "basket_lines", made_up_lines(skip_period=3), "customer_card_number")
    return folder


def test_first_layout_panel_matches_reference_sql(spark, edge_dir):
    got = spark_rows(panels.panel_dataset1(spark, edge_dir))
    assert got == duck_rows(duck(edge_dir), panel_sql.PANEL_DATASET1_SQL)


def test_second_and_third_layout_panels_match_reference_sql(spark, edge_dir):
    assert spark_rows(panels.panel_dataset2(spark, edge_dir)) == duck_rows(duck(edge_dir), panel_sql.PANEL_DATASET2_SQL)
    assert spark_rows(panels.panel_dataset3(spark, edge_dir)) == duck_rows(duck(edge_dir), panel_sql.PANEL_DATASET3_SQL)


def test_edge_customers(spark, edge_dir):
    panel = {(r["customer_code"], r["period_code"]): r for r in panels.panel_dataset1(spark, edge_dir).collect()}
    # one purchase in period 2: the other periods are empty cells
    for p in (1, 3, 4):
        cell = panel[(2700000000001, p)]
        assert (cell.total_revenue, cell.frequency, cell.recency, cell.churner) == (0.0, 0, 140, 1)
        assert cell.recency_last_date is None and cell.average_price == 0.0
    # programme period only: dropped
    assert not any(k[0] == 2700000000002 for k in panel)
    # both statuses: status 0.5, every line counted twice, never treated
    mixed = panel[(2700000000003, 2)]
    assert mixed.redeemer_latest_ind == 0.5 and mixed.frequency == 2 and mixed.total_revenue == 50.0
    assert panel[(2700000000003, 4)].sdid_treatment == 0
    # quantity below one is floored before the mean
    assert mixed.average_quantity_sold == 1.0
    # the tied top revenues are all at the threshold and all go; the customer then has no line at all
    assert not any(k[0] == 2700000000004 for k in panel)
    # a balanced grid
    customers = {k[0] for k in panel}
    assert len(panel) == 4 * len(customers)


def test_missing_period_gives_three_period_grid(spark, edge_dir):
    panel = panels.panel_dataset3(spark, edge_dir)
    assert sorted(r[0] for r in panel.select("period_code").distinct().collect()) == [1, 2, 4]


def test_segment_bounds_belong_to_medium(spark):
    from pyspark.sql import functions as F

    from basketlens.operators.panel import segment_level

    df = spark.createDataFrame([(1.0,), (5.0,), (9.0,), (4.0,)], "x double")
    got = [r[0] for r in df.select(segment_level(F.col("x"), 4.0, 5.0)).collect()]
    assert got == [1, 2, 3, 2]
