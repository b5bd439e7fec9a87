"""A stored panel that new purchase lines bring up to date, without reading the earlier lines again.

Lines come in numbered deliveries, some of them months late, some twice.  Nothing is dropped for lateness: the trims,
segment bounds and recency calendar are global, so a late line can change any cell.  The store holds:

* every line once, by delivery;
* the tail: lines with so high a revenue or quantity that a trim may reach them, about 0.4 % of all.  The exact
  trims come from the tail and from counts (``tail_trims``);
* per customer, the sums of all lines below the tail, which are clean under every trim, so that sums only ever grow, and
  these sums together with the tail lines that are clean now;
* the panel made from them.

A delivery changes customers with a new line, and those with a tail line between an old and a new trim.  Only they are
recomputed, from sums and tail.  Panel rows of all others stay as they are, unless a segment bound, a period or its
latest date has moved; then all rows are made anew from the customers' sums.  The stored lines are read only
when the tail no longer reaches a trim, and to tell whether a line came before.

Every table is written as a new version, and a numbered commit makes all versions of a delivery count at once.  A
delivery that was taken in already changes nothing, and one that stopped midway is taken in from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import date_from_code, day_number
from basketlens.operators.cleaning import QUANTITY, REVENUE, TrimResult
from basketlens.operators.panel import (PANEL_COLUMNS, clean_lines, customer_sums, explode_panel, finish_customers, merge_customer_sums,
                                       panel_from_customers, panel_schema, sum_columns)
from basketlens.session import written
from basketlens.sources.layouts import STANDARD_COLUMNS
from basketlens.sources.versions import commit, commits, read_commit
from basketlens.streaming.tail_trims import (TailCounts, count_columns, counts_of, in_tail, rebuild_bounds,
                                              thresholds_from_tail)

# key lists up to this many rows are broadcast; larger ones use a shuffled join
BROADCAST_ROWS = 2_000_000
TAIL_COLUMNS = ["customer_code", "period_code", "date_code", REVENUE, QUANTITY, "redeemer_latest_ind"]
# explicit, so that a tail without any line (no valid revenue yet) still reads as an empty table
TAIL_SCHEMA = (f"customer_code bigint, period_code int, date_code int, {REVENUE} double, {QUANTITY} double, redeemer_latest_ind int, "
               "batch_id int")


def take_in(spark: SparkSession, lines: DataFrame, number: int, root: str) -> dict:
    """Bring the store at ``root`` up to date with delivery ``number``; returns what it changed.

    The state has ``recomputed``, the number of customers recomputed, and ``moved``, what made the other customers' rows follow:
    trims, segments, periods or dates.  Deliveries are numbered upwards, not necessarily by one.
    """
    log = f"{root}/commits"
    done = commits(spark, log)
    if number in done:
        return read_commit(spark, log, number)
    before = [n for n in done if n < number]
    state = _updated(spark, lines, number, root, read_commit(spark, log, before[-1]) | {"number": before[-1]} if before else None)
    commit(spark, log, number, state)
    return state


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel after the last delivery taken in; without one, an empty panel."""
    done = commits(spark, f"{root}/commits")
    if not done:
        return spark.createDataFrame([], panel_schema())
    return spark.read.schema(panel_schema()).parquet(f"{root}/panel/{done[-1]}")


def _updated(spark: SparkSession, delivery: DataFrame, number: int, root: str, prev: dict | None) -> dict:
    store = f"{root}/store"
    store_batch(spark, delivery, number, store, prev is not None)
    stored = spark.read.schema(_store_schema(delivery)).parquet(store)
    lines, new_lines = (stored.filter(part).select(*STANDARD_COLUMNS) for part in (F.col("batch_id") <= number, F.col("batch_id") == number))

    days, new_counts = batch_summary(new_lines, prev["bounds"][0] if prev else None)
    calendar = {int(p): day for p, day in prev["calendar"].items()} if prev else {}
    for r in days:
        if r["last_day_number"] is not None:
            calendar[r["period_code"]] = max(calendar.get(r["period_code"], r["last_day_number"]), r["last_day_number"])
    domain = sorted(set(prev["domain"] if prev else []) | {r["period_code"] for r in days})
    trims, tail, (*bounds, counts, tail_from), rebuilt = batch_trims(spark, number, root, lines, new_lines, _tail_state(prev), new_counts)

    added = customer_sums(clean_lines((lines if rebuilt else new_lines).filter(~in_tail(*bounds)), trims), domain)
    if rebuilt:
        customers = written(_customers(added, tail, trims, domain), f"{root}/customers/{number}")
    else:
        touched = new_lines.select("customer_code").union(band_customers(tail, TrimResult(*prev["trims"]), trims)).distinct().persist()
        n_touched = touched.count()
        earlier = spark.read.parquet(f"{root}/customers/{prev['number']}")
        below = _semi(earlier, touched, n_touched, "left_semi").where("below is not null").select("customer_code", *_period_columns(prev["domain"], domain, "below."))
        sums = merge_customer_sums(below.unionByName(added), domain)
        recomputed = _customers(sums, _semi(tail, touched, n_touched, "left_semi"), trims, domain)
        rest = _semi(earlier, touched, n_touched, "left_anti")
        if domain != prev["domain"]:
            below = F.when(F.col("below").isNotNull(), F.struct(*_period_columns(prev["domain"], domain, "below.")))
            rest = finish_customers(rest.select("customer_code", *_period_columns(prev["domain"], domain), below.alias("below")), domain)
        customers = written(recomputed.unionByName(rest), f"{root}/customers/{number}")

    build = panel_from_customers(spark, lines, calendar, trims, domain, customers)
    state = {
        "trims": [trims.revenue_threshold, trims.revenue_lines, trims.quantity_threshold, trims.quantity_lines],
        "domain": domain, "calendar": calendar, "bounds": bounds, "tail_from": tail_from,
        "counts": [counts.revenue_valid, counts.positive_with_quantity, counts.tail_revenue],
        "segments": [build.q80, build.q95], "periods": build.periods, "dates": [calendar.get(p) for p in build.periods],
        "recomputed": customers.count() if rebuilt else n_touched,
    }
    state["moved"] = [name for name in ("segments", "periods", "dates") if prev is None or prev[name] != state[name]]
    if prev is None or [prev["trims"][0], prev["trims"][2]] != [trims.revenue_threshold, trims.quantity_threshold]:
        state["moved"].insert(0, "trims")
    panel = build.panel
    if not rebuilt and build.kept_customers and not {"segments", "periods", "dates"} & set(state["moved"]):
        changed = _semi(customers.filter("has_history"), touched, n_touched, "left_semi")
        panel = _semi(spark.read.parquet(f"{root}/panel/{prev['number']}"), touched, n_touched, "left_anti").unionByName(
            explode_panel(changed, build.periods, calendar, build.q80, build.q95).select(*PANEL_COLUMNS))
    panel.select(*PANEL_COLUMNS).write.mode("overwrite").parquet(f"{root}/panel/{number}")
    if not rebuilt:
        touched.unpersist()
    return state


def _customers(sums: DataFrame, tail: DataFrame, trims: TrimResult, domain: list) -> DataFrame:
    """The customers' table from their sums below the tail, kept in ``below``, and the tail lines that are clean."""
    whole = merge_customer_sums(sums.unionByName(customer_sums(clean_lines(tail, trims), domain)), domain)
    kept = sums.select("customer_code", F.struct(*sum_columns(domain)).alias("below"))
    return finish_customers(whole, domain).join(kept, "customer_code", "left")


def _store_schema(lines: DataFrame) -> T.StructType:
    """Explicit, so that a store without any line reads as an empty table."""
    return T.StructType([*lines.select(*STANDARD_COLUMNS).schema.fields, T.StructField("batch_id", T.IntegerType())])


def _tail_state(prev: dict | None) -> dict | None:
    return prev and {"bounds": prev["bounds"], "counts": TailCounts(*prev["counts"]), "tail_from": prev["tail_from"]}


def _period_columns(before: list, periods: list, prefix: str = "") -> list[Column]:
    """The sum columns of ``periods``, empty for those that were not there ``before``."""
    missing = {name: F.lit(None).cast(kind) for p in periods if p not in before
               for name, kind in ((f"rev_{p}", "double"), (f"qty_{p}", "double"), (f"n_{p}", "bigint"), (f"last_{p}", "int"))}
    missing |= {name: F.lit(0).cast("bigint") for name in missing if name.startswith("n_")}
    return [missing[c].alias(c) if c in missing else F.col(prefix + c).alias(c) for c in sum_columns(periods)]


def _write_version(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def store_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store_path: str, stored: bool) -> None:
    """Append the batch's new line_ids to the store under ``batch_id`` (idempotent).

    ``stored`` tells whether there is an earlier batch.

    The batch's ids look themselves up in the store: the id range is pushed
    into the Parquet scan (row groups outside it are skipped), the ids are
    broadcast when their count allows, so the store is filtered map-side and
    never shuffled; only the copies found are shuffled otherwise.
    """
    new = batch.select(*STANDARD_COLUMNS).dropDuplicates(["line_id"])
    if stored:
        new = new.cache()
        r = new.agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("lo"), F.max("line_id").alias("hi")).first()
        if r["n"] > 0:
            ids = new.select("line_id")
            earlier = spark.read.schema(_store_schema(batch)).parquet(store_path).filter(
                (F.col("batch_id") < batch_id) & F.col("line_id").between(r["lo"], r["hi"])).select("line_id")
            # the copies found are a subset of the batch's ids, so the same bound covers them
            seen = earlier.join(F.broadcast(ids) if r["n"] <= BROADCAST_ROWS else ids, "line_id", "left_semi")
            seen = F.broadcast(seen) if r["n"] <= BROADCAST_ROWS else seen
            _write_version(new.join(seen, "line_id", "left_anti"), store_path, batch_id)
        else:
            _write_version(new, store_path, batch_id)
        new.unpersist()
        return
    _write_version(new, store_path, batch_id)


def _semi(df: DataFrame, keys: DataFrame, n_keys: int, how: str) -> DataFrame:
    keys = F.broadcast(keys) if n_keys <= BROADCAST_ROWS else keys
    return df.join(keys, "customer_code", how)


def _band(column: str, old, new):
    if old is None or new is None:
        return F.lit(True)
    if old == new:
        return F.lit(False)
    lo, hi = min(old, new), max(old, new)
    return F.col(column).between(F.lit(lo), F.lit(hi))


def band_customers(lines: DataFrame, old: TrimResult, new: TrimResult) -> DataFrame:
    """Customers with a stored line that can be clean under one threshold pair and not the other."""
    rev = F.col(REVENUE)
    crossing = _band(REVENUE, old.revenue_threshold, new.revenue_threshold) | (
        (rev > 0) & _band(QUANTITY, old.quantity_threshold, new.quantity_threshold)
    )
    return lines.filter(crossing).select("customer_code").distinct()


def batch_summary(new_lines: DataFrame, revenue_bound):
    """Per-period last purchase day of the batch and its additive tail counts, in one pass."""
    d = date_from_code(F.col("date_code"))
    rows = new_lines.groupBy("period_code").agg(
        day_number(F.max(d)).alias("last_day_number"),
        *count_columns(revenue_bound),
    ).collect()
    return [r for r in rows if r["period_code"] is not None], counts_of(rows)


def batch_trims(spark: SparkSession, batch_id: int, root: str, lines: DataFrame, new_lines: DataFrame, prev,
                new_counts: TailCounts):
    """Exact trims after ``batch_id`` and the tail state to carry on: ``(trims, tail, state, rebuilt)``."""
    tail_path = f"{root}/tail"
    if prev is not None:
        revenue_bound, quantity_bound = prev["bounds"]
        counts = prev["counts"] + new_counts
        _write_version(new_lines.filter(in_tail(revenue_bound, quantity_bound)).select(*TAIL_COLUMNS), tail_path,
                       batch_id)
        tail = spark.read.schema(TAIL_SCHEMA).parquet(tail_path).filter(
            F.col("batch_id").between(prev["tail_from"], batch_id))
        trims = thresholds_from_tail(tail, counts, revenue_bound, quantity_bound)
        if trims is not None:
            return trims, tail, (revenue_bound, quantity_bound, counts, prev["tail_from"]), False
    trims, revenue_bound, quantity_bound, counts = rebuild_bounds(lines)
    _write_version(lines.filter(in_tail(revenue_bound, quantity_bound)).select(*TAIL_COLUMNS), tail_path, batch_id)
    tail = spark.read.schema(TAIL_SCHEMA).parquet(tail_path).filter(F.col("batch_id") == batch_id)
    counts.tail_revenue = tail.filter(in_tail(revenue_bound, None)).count()
    return trims, tail, (revenue_bound, quantity_bound, counts, batch_id), True
