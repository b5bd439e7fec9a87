"""SimHash fingerprints of texts, and all fingerprints within a few bits of one another, with built-in functions only."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.near_links import links_in_buckets, print_groups

#: A fingerprint has four blocks of 16 bits; of two that differ in 2 bits, at least two blocks are equal.
BLOCKS = 4
SHINGLE = 2


def fingerprints(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with ``print``, a signed 64-bit SimHash, in place of the column ``text``; other columns tell rows apart.

    Terms are pairs of neighbouring lower-cased words.  Each votes, with the length of its first word as its weight, for
    the bits that are set in its hash and against the others.  Null, empty and blank texts have fingerprint 0.  Rows
    equal in all other columns become one.
    """
    keys = [c for c in texts.columns if c != text]
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    after = ", ".join(f"get(words, i + {k})" for k in range(1, SHINGLE))
    terms = F.expr(f"transform(words, (w, i) -> named_struct('hash', xxhash64(w, {after}), 'weight', length(w)))")
    row = F.struct(*[texts[c] for c in keys]).alias("row")
    votes = texts.select(row, words.alias("words")).select("row", F.explode(terms).alias("term")).select("row", "term.hash", "term.weight")
    # One sum holds the votes for two bits, in its lower and its upper half.
    pair = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(pair) * F.col("weight")).alias(f"bits{i}") for i in range(32)]
    counted = votes.groupBy("row").agg(F.sum("weight").alias("total"), *sums)
    bits = []
    for i in range(32):
        lower, upper = F.col(f"bits{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"bits{i}", 32)
        bits += [_bit(lower, i), _bit(upper, i + 32)]
    return counted.select(*[F.col("row").getField(c).alias(c) for c in keys], reduce(Column.bitwiseOR, bits).alias("print"))


def _bit(votes: Column, place: int) -> Column:
    return F.shiftleft((2 * votes > F.col("total")).cast("long"), place)


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, about a half for unrelated ones."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / 64


def hexadecimal(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def near_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``print`` differing in ``max_bits`` (1 or 2) or fewer.

    There is a table for each choice of blocks that may be equal: the fingerprints keyed by these blocks.
    """
    def block(i: int) -> Column:
        return F.shiftrightunsigned("print", 16 * i).bitwiseAND(F.lit(0xFFFF))

    tables = [F.struct(F.lit(n).alias("table"), F.shiftleft(block(i), 16).bitwiseOR(block(j)).alias("blocks"))
              for n, (i, j) in enumerate(combinations(range(BLOCKS), BLOCKS - max(2, max_bits)))]
    return links_in_buckets(prints.select(F.explode(F.array(*tables)).alias("key"), "print"), max_bits)


def near_groups(spark: SparkSession, prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``print`` and ``component_id`` for the rows ``doc_id``, ``print``: the smallest doc_id that links lead to."""
    return print_groups(spark, prints, near_prints(prints.select("print").distinct(), max_bits))
