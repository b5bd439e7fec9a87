"""Lines that repeat or resemble an earlier line, by an exact set-similarity join with prefix, positional and length filters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.rows import packed, same_document, table, with_text
from basketlens.llm.words import BETWEEN_SPACES, Words, hash_filter, passes, text_slices, words_of
from basketlens.session import materialize

#: Words are counted by the last bits of their hash: that orders them by rarity well enough, in a table of fixed size.
COUNT_BITS = 20
EPSILON = 1e-9
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What is known of a set wherever one of its words is listed.
POSTING = np.dtype([("word", "i4"), ("size", "i4"), ("place", "i4"), ("asked", "?"), ("class", "i8"), ("parity", "u8"), ("more_parity", "u8")])
#: Pairs looked at in one step; sets with more possible partners for a word than WIDE are first compared with one of them.
PAIRS, WIDE = 1 << 18, 1 << 12
#: A set that resembles none of its nearest partners is compared with this many times as many.
MORE = 1000


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat or resemble a line of an earlier document or place."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = joined_lines(spark, docs)
    text = _kept_text("text", "kept")
    return found.select("doc_id", text.alias("text"), _n_lines("text").alias("n_lines"),
                        (_n_lines("text") - _n_lines(text)).alias("n_removed"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without repeated lines; documents that had words and keep none go, others stay."""
    found = joined_lines(spark, docs, similarity).withColumn("new", _kept_text("text", "kept"))
    has_words = r"[^\x20\x09-\x0D]"
    stays = ~F.coalesce(F.col("text").rlike(has_words), F.lit(False)) | F.col("new").rlike(has_words)
    return with_text(found.where(stays), docs.columns, F.col("new"))


def joined_lines(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The packed documents with ``kept``: the numbers of their lines that no earlier line resembles, null for none.

    Lines are compared as sets of lower-cased words by their Jaccard similarity.  Earlier means a smaller doc_id (null
    last), then a smaller digest of the text, then a smaller line number.  A line goes if any earlier one is similar
    enough, whether or not that one stays.  Lines without words are never listed.  Rows repeated exactly count as one
    document, and each of them keeps the same lines.
    """
    rows = packed(docs)
    texts = rows.select("doc_id", "digest", "text")
    with _short_lived_shuffles(spark):
        counts = spark.sparkContext.broadcast(_word_counts(texts))
        classes = materialize(spark, _classes(texts, counts, similarity), "lines")
        similar, asked, most = classes.select("class").where("false"), None, 1
        while asked is None or not asked.isEmpty():
            near = materialize(spark, _near(spark, classes, similarity, most, asked), "near")
            similar = similar.union(_similar(spark, texts, classes, near.select("class", "class2").distinct(), similarity))
            asked, most = near.where("more").select("class").distinct().join(similar, "class", "left_anti"), most * MORE

    kept = classes.join(similar, "class", "left_anti").groupBy("at.doc_id", "at.digest").agg(F.collect_list("at.line").alias("kept"))
    return rows.join(kept, same_document(rows, kept), "left").select(rows["row"], rows["doc_id"], rows["text"], "kept")


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each query started within has its shuffle files deleted as it ends, not whenever the driver collects garbage."""
    earlier = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, earlier)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, a number of its line that grows through the batch, and the line's number in its text."""
    breaks = np.flatnonzero(words.data == 10)
    before = np.searchsorted(breaks, words.start)
    return before + words.row, before - np.searchsorted(breaks, words.offsets[words.row])


def _sets(words: Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct words of each line, the rarest first: their index in ``words``, where lines begin, digests and parities.

    Parities have 128 bits in two halves; every word of the set flips one.  They differ in no more bits than sets in words.
    """
    line, _ = _lines(words)
    hashes = words.hash.view(np.uint64)
    order = np.argsort((line.astype(np.uint64) << np.uint64(40)) | (rarity[words.hash & ((1 << COUNT_BITS) - 1)] << np.uint64(32)) | hashes >> np.uint64(32), kind="stable")
    line, hashes = line[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    order, line, hashes = order[new], line[new], hashes[new]
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    flips = np.uint64(1) << (mixed >> np.uint64(58))
    upper = (mixed >> np.uint64(57) & np.uint64(1)).astype(bool)
    digests, *parities = (f.reduceat(x, begins).view(np.int64) if len(begins) else np.zeros(0, np.int64) for f, x in (
        (np.add, mixed ^ mixed >> np.uint64(29)), (np.bitwise_xor, flips * upper), (np.bitwise_xor, flips * ~upper)))
    return order, begins, digests, parities


def _word_counts(texts: DataFrame) -> np.ndarray:
    """For each of a fixed number of groups of words, the logarithm of how often they occur."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                found = words_of(part.column("text"), BETWEEN_SPACES).hash
                n += np.bincount(found & (len(n) - 1), minlength=len(n))
        slices = n.reshape(-1, 1 << COUNT_BITS // 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(slices))), pa.array([x.tobytes() for x in slices])], ["part", "n"])

    def add(slices: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in slices["n"])
        return pa.table({"part": slices["part"][:1], "n": [total.tobytes()]})

    schema = "part bigint, n binary"
    found = texts.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).toArrow().sort_by("part")
    n = np.frombuffer(b"".join(found["n"].to_pylist()) or bytes(8 << COUNT_BITS), np.int64)
    return np.where(n > 0, np.minimum(255, 1 + 6 * np.log2(np.maximum(n, 1))), 0).astype(np.uint64)


def _classes(texts: DataFrame, counts, similarity: float) -> DataFrame:
    """A row for each distinct set of words that is a line: its first place ``at``, its size, parities and rarest words.

    ``class`` numbers the sets in the order of their first places.  Two similar sets share one of the words in ``prefix``.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = words_of(part.column("text"), BETWEEN_SPACES)
                order, begins, digests, parities = _sets(words, counts.value)
                size = np.diff(begins, append=len(order))
                length = size - np.ceil(similarity * size - EPSILON).astype(np.int64) + 1
                place = np.arange(len(order)) - np.repeat(begins, size)
                in_prefix = place < np.repeat(length, size)
                prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()),
                                                  pa.array((words.hash[order[in_prefix]] >> 32).astype(np.int32)))
                row, line = words.row[order[begins]], _lines(words)[1][order[begins]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), part.column("digest").take(pa.array(row)), pa.array(line.astype(np.int32)),
                     pa.array(digests), pa.array(size.astype(np.int32)), *map(pa.array, parities), prefix],
                    ["doc_id", "digest", "line", "words", "size", "parity", "more_parity", "prefix"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    lines = texts.mapInArrow(find, f"doc_id {kind}, digest bigint, line int, words bigint, size int, parity bigint, more_parity bigint, prefix array<int>")
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest", "line")
    first = lines.groupBy("words").agg(F.min(F.struct(place.alias("at"), "size", "parity", "more_parity", "prefix")).alias("first"))
    return first.select("words", "first.*").orderBy("at").withColumn("class", F.monotonically_increasing_id())


def _near(spark: SparkSession, classes: DataFrame, similarity: float, most: int, asked: DataFrame | None) -> DataFrame:
    """For each set and word of its prefix, up to ``most`` earlier sets (``class2``) that list the word and can be similar.

    Those with the nearest parities come first; ``more`` tells that others may be left.  With ``asked``, only these sets,
    and a few others, are compared with earlier ones.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = None
    if asked is not None:
        sets = materialize(spark, classes.join(asked, "class").select("words", "prefix"), "asked")
        listed = sets.select(F.explode("prefix").alias("word")).select(F.col("word").cast("long").alias("word"))
        bits = hash_filter(sets.select("words")), hash_filter(listed)
    bits = spark.sparkContext.broadcast(bits)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.list_value_length(batch.column("prefix")).to_numpy()
            row = np.repeat(np.arange(len(batch)), length)
            listed = np.empty(len(row), POSTING)
            listed["word"], listed["asked"] = batch.column("prefix").flatten().to_numpy(), True
            listed["place"] = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            for c in ("class", "size", "parity", "more_parity"):
                listed[c] = batch.column(c).to_numpy()[row].astype(POSTING[c])
            if bits.value:
                listed["asked"] = passes(bits.value[0], batch.column("words").to_numpy())[row]
                listed = listed[passes(bits.value[1], listed["word"].astype(np.int64))]
            part = listed["word"] % parts
            used, n = np.unique(part, return_counts=True)
            ends = np.append(0, np.cumsum(n) * POSTING.itemsize).astype(np.int32)
            data = listed[np.argsort(part, kind="stable")].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.Array.from_buffers(
                pa.binary(), len(used), [None, pa.py_buffer(ends), pa.py_buffer(data)])], ["part", "listed"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = [np.frombuffer(x.as_buffer(), POSTING) for batch in batches for x in batch.column("listed")]
        for found in _partners(np.concatenate(listed), similarity, most) if listed else ():
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["class", "class2", "more"])

    dealt = classes.select("words", "class", "size", "parity", "more_parity", "prefix").mapInArrow(deal, "part int, listed binary")
    return dealt.repartitionById(parts, "part").mapInArrow(find, "class bigint, class2 bigint, more boolean")


def _partners(listed: np.ndarray, similarity: float, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``class``, ``class2`` and ``more`` as in ``_near``, for all sets that list some words."""
    listed = listed[np.lexsort((listed["class"], listed["size"], listed["word"]))]
    word, size, place, asked, number, *parities = (np.ascontiguousarray(listed[c]) for c in POSTING.names)
    key = word.astype(np.int64) << 32 | size
    low = np.searchsorted(key, word.astype(np.int64) << 32 | np.ceil(similarity * size - EPSILON).astype(np.int64))
    high = np.searchsorted(key, word.astype(np.int64) << 32 | np.floor(size / similarity + EPSILON).astype(np.int64), "right")

    def possible(later: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs that can be similar, and in how many bits their parities differ."""
        ordered = number[earlier] < number[later]
        later, earlier = later[ordered], earlier[ordered]
        # Sets differ in at most this share of their words, and in at least as many as their parities in bits.
        both = size[later] + size[earlier]
        bits = sum(np.bitwise_count(p[later] ^ p[earlier]).astype(np.int64) for p in parities)
        near = bits <= (1 - similarity) / (1 + similarity) * both + EPSILON
        later, earlier, both, bits = later[near], earlier[near], both[near], bits[near]
        in_common = np.minimum(size[later] - place[later], size[earlier] - place[earlier]) + np.minimum(place[later], place[earlier])
        enough = in_common >= similarity / (1 + similarity) * both - EPSILON
        return later[enough], earlier[enough], bits[enough]

    rows = np.flatnonzero(asked & (high - low > 1))
    if most == 1:
        # In large groups of similar sets, the first one of the same size settles most others.
        wide = rows[high[rows] - low[rows] > WIDE]
        later, earlier, _ = possible(wide, np.searchsorted(key, key[wide]))
        yield number[later], number[earlier], np.ones(len(later), bool)
        rows = np.setdiff1d(rows, later, assume_unique=True)
    ends = np.cumsum(high[rows] - low[rows])
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, "right")))
        some = rows[start:stop]
        n = high[some] - low[some]
        later, earlier, bits = possible(np.repeat(some, n), np.arange(n.sum()) + np.repeat(low[some] - np.cumsum(n) + n, n))
        order = np.lexsort((earlier, bits, later))
        later, earlier = later[order], earlier[order]
        first = np.searchsorted(later, later)
        keep = np.arange(len(later)) - first < most
        more = np.searchsorted(later, later, "right") - first > most
        yield number[later[keep]], number[earlier[keep]], more[keep]
        start = stop


def _similar(spark: SparkSession, texts: DataFrame, classes: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """The ``class`` of candidates whose whole sets are similar; the texts are read again for these sets."""
    candidates = materialize(spark, candidates, "candidates")
    wanted = candidates.select("class").union(candidates.select("class2")).distinct()
    wanted = materialize(spark, classes.select("class", "words", "at.digest").join(wanted, "class"), "wanted")
    bits = spark.sparkContext.broadcast((hash_filter(wanted.select("digest")), hash_filter(wanted.select("words"))))
    even = np.zeros(1 << COUNT_BITS, np.uint64)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_texts, in_lines = bits.value
        for batch in batches:
            for part in text_slices(batch.filter(pa.array(passes(in_texts, batch.column("digest").to_numpy())))):
                words = words_of(part.column("text"), BETWEEN_SPACES)
                order, begins, digests, _ = _sets(words, even)
                size, keep = np.diff(begins, append=len(order)), passes(in_lines, digests)
                ends = pa.array(np.append(0, np.cumsum(size[keep])), pa.int32())
                sets = pa.ListArray.from_arrays(ends, pa.array(words.hash[order[np.repeat(keep, size)]]))
                once = np.unique(digests[keep], return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(digests[keep][once]), sets.take(pa.array(once))], ["words", "set"])

    sets = texts.select("digest", "text").mapInArrow(find, "words bigint, set array<bigint>").groupBy("words").agg(F.first("set").alias("set"))
    sets = materialize(spark, wanted.join(sets, "words").select("class", "set"), "sets")
    both = candidates.join(sets, "class").join(sets.select(F.col("class").alias("class2"), F.col("set").alias("set2")), "class2")
    common = F.size(F.array_intersect("set", "set2"))
    enough = common >= similarity * (F.size("set") + F.size("set2") - common) - EPSILON
    return materialize(spark, both.where(enough).select("class").distinct(), "similar")


def _n_lines(text: str | Column) -> Column:
    """Lines that have words."""
    return F.coalesce(F.regexp_count(text, F.lit(r"(?m)^[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D]")), F.lit(0))


def _kept_text(text: str, kept: str) -> Column:
    @F.arrow_udf("string")
    def keep(texts: pa.Array, kept: pa.Array) -> pa.Array:
        def one(text: str | None, lines: list[int] | None) -> str | None:
            if text is None:
                return None
            stay = set(lines or ())
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i in stay or not line.strip(" \t\v\f\r"))
        return pa.array([one(t.as_py(), k.as_py()) for t, k in zip(texts, kept, strict=True)], pa.string())

    return keep(text, kept)
