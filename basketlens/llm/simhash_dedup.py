"""Near-duplicate documents by SimHash and fuzzy hashing with the binary Golay code.

The [23, 12] Golay code is perfect: every 23-bit word lies within 3 bits of exactly one codeword.
A word has as keys all codewords within 4 bits, which are one or six; two words that differ in up to
2 bits always share a key, because the codeword nearest to the point between them is within 4 bits of both.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.near_links import links_in_buckets, print_groups
from basketlens.llm.rows import packed, same_document, table, unpacked
from basketlens.session import materialize

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b110001110101
#: Lowest bit and width of the segments of a fingerprint; each is padded with zeros to 23 bits.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK = 1 << 20


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash over three-word shingles differs in two bits or fewer."""
    return near_duplicates(spark, table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in ``max_bits`` (0 to 2) or fewer; component_id is the
    smallest doc_id that links lead to.  A null text counts as an empty one: its fingerprint is zero, and it is
    linked like any other.  Rows without doc_id belong to groups but never name them.
    """
    prints = materialize(spark, fingerprints(docs.select("doc_id", "text"), shingle), "prints")
    groups = print_groups(spark, prints, near_links(prints.select("print").distinct(), max_bits))
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The documents without near duplicates of an earlier one: of each group the row with the smallest doc_id stays."""
    rows = packed(docs)
    prints = materialize(spark, fingerprints(rows.select("doc_id", "text", "digest"), shingle), "prints")
    groups = print_groups(spark, prints.select("doc_id", "print"), near_links(prints.select("print").distinct(), max_bits))
    # Rows without an id come last, so that one stays where a group has no other.
    kept = prints.join(groups, "print").groupBy(F.coalesce("component_id", "print").alias("group"), F.isnull("component_id")).agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")).select("first.doc_id", "first.digest")
    kept = materialize(spark, kept, "kept")
    again = Window.partitionBy("doc_id", "digest").orderBy("digest")
    stay = rows.join(kept, same_document(rows, kept), "left_semi").withColumn("again", F.row_number().over(again)).where("again = 1")
    return unpacked(stay, docs.columns)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with ``print``, a signed 64-bit SimHash, in place of ``text``."""
    kept = [c for c in docs.columns if c != "text"]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((simhash(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(prints)], [*kept, "print"])

    fields = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(add, f"{fields}, print bigint")


def simhash(text: bytes, shingle: int) -> int:
    """The bits set in over half of the XXH64 values (seed 42) of the text's shingles of lower-cased words.

    Text of fewer words is one shingle; without words, the fingerprint is 0.
    """
    votes, total, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        gap = SPACE.search(text, start + BLOCK)
        end = gap.start() if gap else len(text)
        words = words[max(0, len(words) - shingle + 1):] + text[start:end].lower().split()
        start = end
        if len(words) < shingle:
            if start < len(text) or total or not words:
                continue
            runs = [tuple(words)]
        else:
            runs = zip(*(words[i:] for i in range(shingle)), strict=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``print`` differing in ``max_bits`` or fewer.

    Of three segments, one holds no differing bit and the next one 2 at most: the first as it is and a Golay key of
    the next make a bucket that both fingerprints are in.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2: three segments and the Golay code allow no more")

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, remainders = golay_tables()
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            parts = [((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
            for i, exact in enumerate(parts):
                fuzzy = parts[(i + 1) % len(parts)]
                errors = patterns[remainders[0][fuzzy & 4095] ^ remainders[1][fuzzy >> 12]]
                words = np.where(errors < 0, -1, (fuzzy[:, None] ^ errors) >> 11)
                row, at = np.nonzero(words >= 0)
                key = (i << 34) | (exact[row] << 12) | words[row, at]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints.view(np.int64)[row])], ["key", "print"])

    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where("false")
    return links_in_buckets(prints.mapInArrow(keys, "key bigint, print bigint"), max_bits)


def golay_tables() -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """For each remainder, the differences (-1: none) to the codewords within 4 bits; the remainders of the low 12 and the high 11 bits."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    bits = [remainder(1 << i) for i in range(23)]
    patterns, used = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for chosen in combinations(range(23), weight):
            at = 0
            for i in chosen:
                at ^= bits[i]
            patterns[at, used[at]] = sum(1 << i for i in chosen)
            used[at] += 1
    low = np.array([remainder(i) for i in range(4096)])
    return patterns, (low, np.array([remainder(i << 12) for i in range(2048)]))
