"""Benchmark passages in training documents, by a positional inverted index over the benchmark's words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.rows import packed, same_document, table, unpacked
from basketlens.llm.words import LETTERS_DIGITS, hash_filter, passes, text_slices, words_of
from basketlens.session import materialize

WINDOW = 10
#: An item is near a document where this many of its rarest words lie within SPAN words of one another.
RARE, SPAN = 4, 20


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten-word passages of benchmark items, and of how many items.

    ``n_near_items`` counts items whose rarest words occur close together, in any order.
    """
    found = matches(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size(F.coalesce("near_items", F.array().cast("array<string>"))).cast("long").alias("n_near_items"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no passage of ``window`` words of an item occurs."""
    found = matches(spark, docs, items, window)
    hit = materialize(spark, found.where("n_hit > 0").select("doc_id", "digest").distinct(), "contaminated")
    rows = packed(docs)
    return unpacked(rows.join(hit, same_document(rows, hit), "left_anti"), docs.columns)


def matches(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``digest``, ``n_words``, ``n_hit`` (words inside exact matches), and the
    sorted ids of the items with exact matches (``items``) and with near ones (``near_items``), null if there are none.

    A match is the sequence of ``window`` consecutive words of an item, or of all its words if it has fewer.  Words are
    lower-cased letters and digits.  Null texts have no words; items without words or id match nothing.
    """
    terms = materialize(spark, _item_terms(items), "items")
    windows = materialize(spark, terms.select(
        F.explode(F.expr(f"transform(sequence(1, greatest(1, size(terms) - {window - 1})), i -> slice(terms, i, {window}))")).alias("terms"),
        "item_id").distinct(), "windows")
    words = terms.select("item_id", F.explode("terms").alias("term")).distinct()
    vocabulary = spark.sparkContext.broadcast(hash_filter(words.select("term")))
    counts = materialize(spark, _counts(docs, vocabulary).groupBy("term").agg(F.sum("n").alias("n")), "counts")
    by_rarity = Window.partitionBy("item_id").orderBy("n", "term")
    rare = words.join(counts, "term").withColumn("rank", F.row_number().over(by_rarity)).where(F.col("rank") <= RARE)
    rare = materialize(spark, rare.select("item_id", "term", "rank"), "rare")
    always = spark.sparkContext.broadcast(hash_filter(rare.select("term")))
    shortest = windows.agg(F.min(F.size("terms"))).first()[0] or window
    index = materialize(spark, _index(docs, vocabulary, always, shortest), "index")
    postings = index.select("row", F.explode(F.arrays_zip("positions", "terms")).alias("p")).select(
        "row", F.col("p.terms").alias("term"), F.col("p.positions").alias("position"))
    exact = materialize(spark, _phrases(windows.select("terms").distinct(), counts, postings), "phrases")
    hit = exact.groupBy("row").agg(F.size(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("start", F.col("start") + F.size("terms") - 1))))).cast("long").alias("n_hit"))
    result = index.select("row", "doc_id", "digest", "n_words").join(hit, "row", "left")
    result = result.join(_ids(exact.join(windows, "terms"), "items"), "row", "left")
    result = result.join(_ids(_close(rare, postings), "near_items"), "row", "left")
    return result.withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long"))).drop("row")


def _ids(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias(name))


def _item_terms(items: DataFrame) -> DataFrame:
    kind = items.schema["item_id"].dataType.simpleString()

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column("text"), LETTERS_DIGITS)
            ends = np.searchsorted(words.row, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.hash))], ["item_id", "terms"])

    return items.select("item_id", "text").where("item_id is not null").mapInArrow(split, f"item_id {kind}, terms array<bigint>").where("size(terms) > 0")


def _counts(docs: DataFrame, vocabulary) -> DataFrame:
    """How often the benchmark's words occur, summed in each task first."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = words_of(part.column("text"), LETTERS_DIGITS).hash
                terms, n = np.unique(found[passes(vocabulary.value, found)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term bigint, n bigint")


def _index(docs: DataFrame, vocabulary, always, shortest: int) -> DataFrame:
    """A row for each document with the words that can be part of a match, and their positions.

    An exact match is a run of benchmark words, so that words in shorter runs than the shortest window are left out,
    but for the rarest words of items.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = words_of(part.column("text"), LETTERS_DIGITS)
                ends = np.searchsorted(words.row, np.arange(len(part) + 1))
                known = passes(vocabulary.value, words.hash)
                # A run ends at an unknown word and where the next document begins.
                begins = np.flatnonzero(np.diff(known.astype(np.int8), prepend=0) | np.diff(words.row, prepend=-1))
                length = np.diff(begins, append=len(known))
                keep = known & np.repeat(length >= shortest, length) | passes(always.value, words.hash)
                at = np.flatnonzero(keep)
                limits = pa.array(np.searchsorted(at, ends), pa.int32())
                position = (at - ends[words.row[at]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(limits, pa.array(position)), pa.ListArray.from_arrays(limits, pa.array(words.hash[at]))],
                    ["doc_id", "digest", "n_words", "positions", "terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        find, f"doc_id {kind}, digest bigint, n_words bigint, positions array<int>, terms array<bigint>")
    return found.withColumn("row", F.monotonically_increasing_id())


def _phrases(windows: DataFrame, counts: DataFrame, postings: DataFrame) -> DataFrame:
    """``row``, ``start`` and ``terms`` of exact matches.

    The list of each window's rarest word gives possible starts, the next one's thins them out, and the rest confirm.
    """
    word = F.expr("transform(terms, (term, i) -> struct(i, term))")
    ranked = (
        windows.select("terms", F.explode(word).alias("w")).select("terms", "w.i", "w.term").join(counts, "term")
        .groupBy("terms").agg(F.array_sort(F.collect_list(F.struct("n", "i", "term"))).alias("by_rarity"))
        .where("size(by_rarity) = size(terms)")
    )
    first = ranked.select("terms", "by_rarity", F.col("by_rarity")[0].alias("w"))
    starts = first.join(postings, F.col("w.term") == postings["term"]).select(
        "terms", "by_rarity", "row", (F.col("position") - F.col("w.i")).alias("start")).where("start >= 0")
    second = starts.where("size(terms) > 1").select("*", F.col("by_rarity")[1].alias("w"))
    starts = _at(second, postings).select("terms", "by_rarity", "row", "start").union(starts.where("size(terms) = 1"))
    rest = starts.where("size(terms) > 2").select("terms", "row", "start", F.explode(F.expr("slice(by_rarity, 3, size(terms))")).alias("w"))
    whole = _at(rest, postings).groupBy("terms", "row", "start").agg(F.count("*").alias("n")).where("n = size(terms) - 2")
    return whole.select("terms", "row", "start").union(starts.where("size(terms) <= 2").select("terms", "row", "start"))


def _at(starts: DataFrame, postings: DataFrame) -> DataFrame:
    """The starts that have the word ``w`` in its place."""
    other = postings.select(F.col("row").alias("other"), "term", "position")
    in_place: Column = (F.col("row") == F.col("other")) & (F.col("w.term") == F.col("term")) & (F.col("start") + F.col("w.i") == F.col("position"))
    return starts.join(other, in_place)


def _close(rare: DataFrame, postings: DataFrame) -> DataFrame:
    """``row`` and ``item_id`` where all the item's rarest words lie within SPAN words before or after the rarest one."""
    placed = rare.join(postings, "term").select("item_id", "row", "rank", "position")
    needed = rare.groupBy("item_id").agg(F.count("*").alias("needed"))
    rarest = placed.where("rank = 1").select("item_id", "row", F.col("position").alias("centre"))
    around = placed.join(rarest, ["item_id", "row"]).where(F.abs(F.col("position") - F.col("centre")) <= SPAN)
    return (
        around.groupBy("item_id", "row", "centre").agg(F.count_distinct("rank").alias("n"))
        .join(needed, "item_id").where(f"n = needed and needed = {RARE}").select("item_id", "row").distinct()
    )
