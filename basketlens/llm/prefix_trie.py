"""The trie of conversations: every sequence of turns that conversations begin with, and what sharing it would save.

Conversations are sorted by their turns, so those with a common beginning stand together.  How many turns
each shares with the one before it says where they part: a prefix of d turns belongs to the conversations
around it up to the next places where fewer than d turns are shared.  A sparse table of minima over powers of two
gives both ends by binary search, for each prefix on its own.  All else about a node is a sum or minimum over that stretch.

The sorted conversations are cut into blocks, one Arrow batch each.  Nodes inside a block are finished there.  A
node that goes on over a border is added up from its parts: the same search over the smallest value of each block
finds the block where it begins.  Of a block, only the turns shared at its border and that smallest value reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import materialize

#: Ids that stand together in one piece of the list of a node's ends.
PIECE = 400
BLOCKS = ("part int, at int, conv_ids array<bigint>, depths array<int>, shared array<int>, chars array<int>, "
          "first array<bigint>, last array<bigint>, least int")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("block int, depth bigint, crossing boolean, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
         "parent_conv_id bigint, parent_block int, part int, ends array<string>")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class RangeMinimum:
    """Minima of all stretches whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-width], self.levels[-1][width:]))
            width *= 2

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value from ``start`` to before ``end``, which is larger."""
        level = np.frexp(end - start)[1] - 1
        found = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << k)])
        return found

    def next_below(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on with a value below ``bound``; without one, the number of values."""
        place, n = start.copy(), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            fits = place + (1 << k) <= n
            fits[fits] = self.levels[k][place[fits]] >= bound[fits]
            place[fits] += 1 << k
        return place

    def last_below(self, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place up to ``end`` with a value below ``bound``; without one, -1."""
        place = end.copy()
        for k in reversed(range(len(self.levels))):
            fits = place - (1 << k) >= -1
            fits[fits] = self.levels[k][place[fits] - (1 << k) + 1] >= bound[fits]
            place[fits] -= 1 << k
        return place


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as empty ones.  A conversation's turns follow
    by ``turn``, null first, and those with the same number in an order that depends on their content alone, so that
    repeated rows stay.  Rows without conv_id are of no conversation and left out.  ``conversations`` may name, in
    its column conv_id, more conversations: those without turns.  Other columns are not looked at.

    A node has the smallest conv_id of its members (the conversations that begin with it) and of its parent's, its depth in turns, the numbers of members, of children and of childless
    nodes below it or at it, the characters that its members would save by keeping each shared turn once, from this
    node on, and the SHA-256 of the ids of the conversations that end here, in ascending order with commas between.
    Without a conversation there is no node.  A conversation takes 24 bytes a turn and is one row; its texts are only hashed.
    """
    blocks = materialize(spark, _sorted(turns, conversations).mapInArrow(_blocks, BLOCKS), "conversation-blocks")
    sizes = sorted((r["part"], r["n"]) for r in blocks.groupBy("part").agg(F.count("*").alias("n")).collect())
    if not sizes:
        return spark.createDataFrame([], ", ".join(f"{c} {'string' if c == COLUMNS[-1] else 'bigint'}" for c in COLUMNS))
    number, so_far = {}, 0
    for part, n in sizes:
        number[part] = so_far
        so_far += n
    border, lowest = _borders(spark, blocks, number, so_far)
    parts = materialize(spark, blocks.select("part", "at", "conv_ids", "depths", "shared", "chars").mapInArrow(_nodes(number, border, lowest), NODES), "trie-nodes")
    inside = parts.where("not crossing").select(*COLUMNS[:-1], "parent_block", F.sha2(F.array_join("ends", ","), 256).alias(COLUMNS[-1]))
    across = _added_up(parts)
    nodes = inside.unionByName(across.drop("block"))
    parents = across.select(F.col("block").alias("of_block"), (F.col("depth") + 1).alias("of_depth"), F.col("conv_id").alias("of_conv_id"))
    from_parts = nodes.where("parent_block is not null").join(parents, F.expr("parent_block = of_block and depth = of_depth"))
    return nodes.where("parent_block is null").select(*COLUMNS).union(from_parts.withColumn("parent_conv_id", F.col("of_conv_id")).select(*COLUMNS))


def _sorted(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (two hashes a turn) and chars of every conversation, sorted by path and id."""
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    of_turn = F.struct(turns["turn"].alias("turn"), F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit("2"), role, text).alias("two"), F.length(text).alias("chars"))
    rows = turns.select(turns["conv_id"].alias("conv_id"), of_turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = whole.select("conv_id", F.expr("flatten(transform(t, x -> array(x.one, x.two)))").alias("path"), F.col("t.chars").alias("chars"))
    return paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, and the lists' lengths."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch, with the turns that each conversation shares with the one before it."""
    for at, batch in enumerate(b for b in batches if len(b)):
        path, size = _flat(batch.column("path"))
        chars, depth = _flat(batch.column("chars"))
        shared = np.append(0, shared_turns(path.reshape(-1, 2), depth))
        columns = [TaskContext.get().partitionId(), at, batch.column("conv_id").to_numpy(), depth, shared, chars, path[:size[0]], path[len(path) - size[-1]:],
                   int(shared[1:].min(initial=np.iinfo(np.int32).max))]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3, *[pa.list_(pa.int64())] * 2, pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds, strict=True)],
                                         ["part", "at", "conv_ids", "depths", "shared", "chars", "first", "last", "least"])


def shared_turns(path: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """How many first turns each conversation but the first has in common with the one before."""
    shared = np.minimum(depth[:-1], depth[1:]).astype(np.int32)
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    start = np.cumsum(depth) - depth
    other = (path[start[pair] + turn] != path[start[pair + 1] + turn]).any(axis=1)
    np.minimum.at(shared, pair[other], turn[other].astype(np.int32))
    return shared


def _borders(spark: SparkSession, blocks: DataFrame, number: dict[int, int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each block: the turns that its first conversation shares with the one before (-1: there is none), and the fewest shared in it, its start included."""
    first = spark.createDataFrame(list(number.items()), "part int, number int")
    placed = blocks.select("part", "at", "first", "last", "least").join(first, "part").withColumn("number", F.col("number") + F.col("at"))
    before = placed.select((F.col("number") + 1).alias("number"), F.col("last").alias("before"))
    different = F.expr("array_position(zip_with(before, first, (a, b) -> coalesce(a <> b, true)), true)")
    same = F.when(different > 0, F.floor((different - 1) / 2)).otherwise(F.size("first") / 2)
    found = placed.join(before, "number", "left").select("number", "least", F.when(F.col("before").isNotNull(), same).otherwise(-1).cast("int").alias("same")).toArrow()
    border, least = np.full(n, -1, np.int32), np.zeros(n, np.int32)
    border[found["number"].to_numpy()] = found["same"].to_numpy()
    least[found["number"].to_numpy()] = found["least"].to_numpy()
    return border, np.minimum(border, least)


def _nodes(number: dict[int, int], border: np.ndarray, lowest: np.ndarray):
    """A function for ``mapInArrow`` that makes the nodes of each block, or their parts in it."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = RangeMinimum(lowest)
        for batch in batches:
            for row in range(len(batch)):
                part, at = batch.column("part")[row].as_py(), batch.column("at")[row].as_py()
                block = number[part] + at
                ids, depth, shared, chars = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("conv_ids", "depths", "shared", "chars"))
                yield nodes_of_block(block, ids, depth, shared, chars, border, blocks)
    return made


def nodes_of_block(block: int, ids: np.ndarray, depth: np.ndarray, shared: np.ndarray, chars: np.ndarray, border: np.ndarray,
                   blocks: RangeMinimum) -> pa.RecordBatch:
    """All prefixes that are new in the block, and those that its first conversation shares with the block before."""
    n = len(ids)
    shared = np.append(border[block], shared[1:]).astype(np.int64)
    after = int(border[block + 1]) if block + 1 < len(border) else -1
    parting, smallest = RangeMinimum(shared), RangeMinimum(ids)

    # Candidates: a conversation and a number of its first turns
    new = np.append(0, shared[1:] + 1)
    member = np.repeat(np.arange(n), depth - new + 1)
    turns = np.arange(len(member)) - np.repeat(np.cumsum(depth - new + 1) - (depth - new + 1) - new, depth - new + 1)
    begins, start, end, across = _extent(parting, member, turns, after)

    # Characters of a conversation's first d turns, at place[conversation] + d
    place = np.cumsum(depth + 1) - depth - 1
    upto = np.zeros(len(chars) + n, np.int64)
    upto[np.delete(np.arange(len(upto)), place)] = chars
    upto = np.cumsum(upto)
    upto -= np.repeat(upto[place], depth + 1)
    copied = upto[place + np.maximum(shared, 0)]
    copied_before = np.append(0, np.cumsum(copied))
    above = upto[place[member] + np.maximum(turns - 1, 0)]
    repeats = start + begins
    saved = copied_before[end] - copied_before[repeats] - (end - repeats) * above

    # A conversation that goes on where it parts from the one before makes a child there; others go on from a new node
    goes_on = np.flatnonzero(depth > shared)
    children = np.sort(shared[goes_on] * n + goes_on)
    n_children = np.searchsorted(children, turns * n + end) - np.searchsorted(children, turns * n + start + 1)
    n_children += (shared[member] <= turns) & (turns < depth[member])
    leaves = np.append(0, np.cumsum(np.append(shared[1:], after) < depth))

    # The parent's stretch has ends of its own
    up = np.maximum(turns - 1, 0)
    parent_begins, parent_start, parent_end, parent_across = _extent(parting, member, up, after)
    parent = smallest.least(parent_start, parent_end)
    owner = np.where(begins, block, blocks.last_below(np.full(len(member), block - 1), turns)) if block else np.full(len(member), block)
    parent_block = np.where(parent_begins, block, blocks.last_below(np.full(len(member), block - 1), up)) if block else owner
    has_parent = (turns > 0) & begins

    # Copies of a conversation stand together and end at the same node
    copy = np.append(False, (shared[1:] == depth[1:]) & (depth[1:] == depth[:-1]))
    copies_end = np.append(np.flatnonzero(~copy), n)
    last_copy = copies_end[np.searchsorted(copies_end, np.arange(n), "right")]
    ends: list[list[str]] = [[] for _ in member]
    for at in np.flatnonzero(turns == depth[member]):
        ended = ids[member[at]:last_copy[member[at]]].tolist()
        ends[at] = [",".join(map(str, ended[i:i + PIECE])) for i in range(0, len(ended), PIECE)]
    columns = {
        "block": owner.astype(np.int32), "depth": turns, "crossing": across, "conv_id": smallest.least(start, end), "n_convs": end - start,
        "n_children": n_children, "n_leaves": leaves[end] - leaves[start], "saved_tokens": saved,
        "parent_conv_id": pa.array(parent, mask=~has_parent | parent_across),
        "parent_block": pa.array(parent_block.astype(np.int32), mask=~has_parent | ~parent_across),
        "part": np.full(len(member), block, np.int32), "ends": pa.array(ends, pa.list_(pa.string())),
    }
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def _extent(parting: RangeMinimum, member: np.ndarray, turns: np.ndarray, after: int) -> tuple[np.ndarray, ...]:
    """Of each conversation's first ``turns``: whether this prefix begins in the block, its first member there, the end of its members, and whether it crosses a border."""
    left = parting.last_below(member, turns)
    end = parting.next_below(member + 1, turns)
    return left >= 0, np.maximum(left, 0), end, (left < 0) | ((end == len(parting.levels[0])) & (after >= turns))


def _added_up(parts: DataFrame) -> DataFrame:
    """The nodes that cross borders, from their parts in all blocks."""
    crossing = parts.where("crossing")
    sums = crossing.groupBy("block", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS],
                                                  F.max("parent_conv_id").alias("parent_conv_id"), F.max("parent_block").alias("parent_block"))
    pieces = crossing.select("block", "depth", "part", F.posexplode("ends").alias("at", "ids"))
    ordered = pieces.repartition("block", "depth").sortWithinPartitions("block", "depth", "part", "at")
    digests = ordered.mapInArrow(_digests, "of_block int, of_depth bigint, digest string")
    joined = sums.join(digests, F.expr("block = of_block and depth = of_depth"), "left")
    return joined.select("block", *COLUMNS[:-1], "parent_block", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias(COLUMNS[-1]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's pieces with commas between, however many they are."""
    names = ["of_block", "of_depth", "digest"]
    node, digest = None, None
    for batch in batches:
        done = []
        for block, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("block", "depth", "ids")), strict=True):
            if (block, depth) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (block, depth), hashlib.sha256(ids.encode())
        if done:
            yield _digest_rows(done, names)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())], names)


def _digest_rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.string()), strict=True)], names)
