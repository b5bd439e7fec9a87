"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["purchase_lines", "card_lines", "basket_lines", "telco_customers", "summary_sheet"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(os.path.join(data_dir, f"{t}.parquet")):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 1e-7, 4)
    if hasattr(v, "isoformat"):
        text = v.isoformat()[:19]
        return text[:10] if text.endswith("T00:00:00") else text
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def normalized(rows) -> list:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    frame = con.sql(sql).df()
    rows = []
    for r in frame.itertuples(index=False):
        rows.append(tuple(None if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))
                          else (v.item() if hasattr(v, "item") else v) for v in r))
    return normalized(rows)
