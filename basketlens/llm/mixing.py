"""Mixing sources to target weights: a flow routes words of documents, repeated where needed, to the sources' quotas."""

from __future__ import annotations

from collections import deque
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.rows import table
from basketlens.session import materialize

WEIGHTS = (3, 1, 2)
SHARE, MOST_COPIES = 1.5, 2
WORD = r"[^\x20\x09-\x0D]+"
#: Documents are drawn in the order of a 64-bit hash; its highest bits give this many ranges.
RANGE_BITS = 12
#: Stands for no source, as None is one.
NONE = object()


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of every document, next to its source's size and target."""
    docs = table(spark, data_dir, "documents")
    mixed, sources = mix(spark, docs, F.array("source"))
    own = F.col("source").eqNullSafe(F.col("name"))
    return mixed.join(F.broadcast(sources), own).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def taken_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents in the mix; ``copies`` tells how often each is to be seen."""
    mixed, _ = mix(spark, docs, F.array("source"))
    return mixed.where("copies > 0").select(*docs.columns, "copies")


def mix(spark: SparkSession, docs: DataFrame, sources: Column, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most_copies: int = MOST_COPIES, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``size`` (words) and ``copies``; and for each source ``name``, ``source_size`` and ``target``.

    ``sources`` is the array of the sources a document belongs to; null is a source like others.  In the order of their
    names, null last, sources have the ``weights``, again and again, and share ``share`` times all words.  A target
    ends at ``most_copies`` times its source's size.  Only sums by set of sources reach the Spark driver.  Documents are
    drawn whole, by a seeded hash of doc_id and text, so that another run gives the same mix; rows repeated exactly
    share one fate.  A source meets its target within about one document.  Null texts have size 0.
    """
    columns = docs.columns
    text, doc_id = docs["text"], docs["doc_id"]
    measured = docs.select(
        *[docs[c] for c in columns], F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s"))).alias("_pattern"),
        F.xxhash64(F.lit(seed), doc_id, text).alias("_draw"))
    narrow = materialize(spark, measured.select(
        F.col("_size").alias("size"), F.col("_pattern").alias("pattern"), F.col("_draw").alias("draw"),
        F.shiftright("_draw", 64 - RANGE_BITS).alias("range")), "sizes")
    names = F.from_json("pattern", "s array<string>")["s"].alias("names")
    sums = narrow.groupBy("pattern").agg(F.sum("size").alias("size")).select("pattern", names, "size").collect()
    sums.sort(key=lambda r: r.pattern)
    sizes: dict[str | None, int] = {}
    for r in sums:
        for name in r.names:
            sizes[name] = sizes.get(name, 0) + r.size
    targets = source_targets(sizes, sum(r.size for r in sums), weights, share, most_copies)
    flow = route([(r.size, r.names) for r in sums], targets, most_copies)
    whole = [(r.pattern, *(divmod(f, r.size) if r.size else (1, 0))) for r, f in zip(sums, flow, strict=True)]
    plan = materialize(spark, _last_drawn(narrow, spark.createDataFrame(whole, "pattern string, whole long, rest long")), "plan")
    extra = (F.shiftright("_draw", 64 - RANGE_BITS) < F.col("range")) | (F.col("_draw") <= F.coalesce("last", F.lit(-(1 << 63))))
    mixed = measured.join(plan.withColumnRenamed("pattern", "_plan"), F.col("_pattern") == F.col("_plan")).select(
        *[measured[c] for c in columns if c not in ("size", "copies")], F.col("_size").alias("size"),
        (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")).alias("copies"))
    rows = [(name, sizes[name], float(targets[name])) for name in sizes]
    return mixed, spark.createDataFrame(rows, "name string, source_size long, target double")


def source_targets(sizes: dict, total: int, weights: tuple[float, ...], share: float, most_copies: int) -> dict:
    """Words wanted of each source: in proportion to the weights, but for those that have too few."""
    ordered = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(ordered, cycle(weights)))
    left, open_, targets = share * total, set(ordered), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most_copies * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: most_copies * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(patterns: list[tuple[int, list]], targets: dict, most_copies: int) -> list[int]:
    """Words to take of each pattern, a set of sources that share documents: a flow of least cost into the targets.

    The n-th copy of a document costs n - 1, so the flow is first made as large as it can be with one copy of each,
    then with two, and so on: units that are routed stay routed when dearer ones are added.
    """
    room = {s: round(t) for s, t in targets.items()}
    sent: list[dict] = [dict.fromkeys(names, 0) for _, names in patterns]
    holders: dict = {}
    for p, (_, names) in enumerate(patterns):
        for s in names:
            holders.setdefault(s, []).append(p)
    for _ in range(most_copies):
        for start, (supply, _) in enumerate(patterns):
            while supply and (path := _path(start, sent, holders, room)):
                amount = min(supply, room[path[-1][1]], *(sent[p][back] for p, _, back in path if back is not NONE), supply)
                for p, s, back in path:
                    sent[p][s] += amount
                    if back is not NONE:
                        sent[p][back] -= amount
                room[path[-1][1]] -= amount
                supply -= amount
    return [sum(s.values()) for s in sent]


def _path(start: int, sent: list[dict], holders: dict, room: dict) -> list[tuple] | None:
    """The shortest way from a pattern to a source with room: steps (pattern, source it sends to, source it takes that from)."""
    came: dict = {}
    waiting = deque([(start, NONE)])
    seen = {start}
    while waiting:
        p, back = waiting.popleft()
        for s in sent[p]:
            if s in came:
                continue
            came[s] = (p, back)
            if room[s] > 0:
                path, at = [], s
                while at is not NONE:
                    p, back = came[at]
                    path.append((p, at, back))
                    at = back
                return path[::-1]
            for q in holders[s]:
                if q not in seen and sent[q][s] > 0:
                    seen.add(q)
                    waiting.append((q, s))
    return None


def _last_drawn(narrow: DataFrame, whole: DataFrame) -> DataFrame:
    """``whole`` with the range and the last hash up to which documents are taken once more, so that they come near ``rest`` words."""
    ranges = narrow.groupBy("pattern", "range").agg(F.sum("size").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("pattern").orderBy("range"))
    border = (
        ranges.withColumn("after", up_to).join(whole, "pattern")
        .where((F.col("after") - F.col("n") <= F.col("rest")) & (F.col("rest") < F.col("after")))
        .select("pattern", "range", (F.col("rest") - F.col("after") + F.col("n")).alias("rest"))
    )
    in_order = Window.partitionBy("pattern", "range").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        narrow.join(border, ["pattern", "range"]).withColumn("after", F.sum("size").over(in_order))
        .where(F.col("after") - F.col("size") / 2 <= F.col("rest")).groupBy("pattern").agg(F.max("draw").alias("last"))
    )
    return whole.join(border.drop("rest"), "pattern", "left").join(last, "pattern", "left")
