"""Passages that repeat an earlier one, found by content-defined chunks of a gear rolling hash."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.rows import packed, same_document, table
from basketlens.llm.words import text_slices
from basketlens.session import materialize

#: The rolling hash covers 16 bytes.  A chunk ends where it is higher than at REACH places before and after.
ROLL, REACH = 16, 20
#: Repeated chunks are removed if those next to one another have at least this many bytes.
SHORTEST = 140
GEAR = np.random.default_rng(20).integers(1, 1 << 32, 256, np.uint32)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or place has too."""
    return without_repeats(spark, table(spark, data_dir, "documents").select("doc_id", "text"))


def without_repeats(spark: SparkSession, docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_removed`` bytes, and ``repeats``: where passages of at least
    ``shortest`` bytes were (first byte and length in UTF-8) and the doc_id that has them first.

    Chunk borders depend on the bytes around them only, so a passage has the same chunks wherever it stands.  The first
    of equal chunks stays: that of the smallest doc_id (null last), then by place.  Rows with the same doc_id and text
    count as one document, and all of them keep what it keeps.  Null texts stay null.  Chunks are compared by 64-bit digests.
    """
    rows = packed(docs)
    document = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest").alias("document")
    index = materialize(spark, _chunks(rows.select("doc_id", "digest", "text")).select(document, "ends", "chunks"), "chunks")
    chunks = index.select("document", F.posexplode("chunks").alias("i", "chunk"))
    first = chunks.groupBy("chunk").agg(F.count("*").alias("n"), F.min(F.struct("document", "i")).alias("first")).where("n > 1").select("chunk", "first")
    again = chunks.join(first, "chunk").where("document != first.document or i != first.i")
    again = again.groupBy("document").agg(F.sort_array(F.collect_set(F.struct("i", F.col("first.document.doc_id").alias("of")))).alias("again"))
    again = index.drop("chunks").join(again, "document").dropDuplicates(["document"])
    again = materialize(spark, again.select("document.doc_id", "document.digest", "ends", "again"), "repeated")
    cut = _cut(docs.schema["doc_id"].dataType.simpleString(), shortest)
    found = rows.join(again, same_document(rows, again), "left").select(rows["doc_id"], cut("text", "ends", "again").alias("cut"))
    return found.select("doc_id", "cut.*")


def borders(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, where its chunks end: always between two characters."""
    gap = bytes(ROLL + REACH)
    data = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    start = len(gap) + np.append(0, np.cumsum(sizes + len(gap)))[:-1]
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, start, 1)
    np.add.at(inside, start + sizes, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    value = GEAR[data] * inside
    for width in (1, 2, 4, 8):
        value[width:] += value[:-width] << np.uint32(width)
    value *= inside
    highest = value.copy()
    for width in (1, 2, 4, 8):
        highest[width:] = np.maximum(highest[width:], highest[:-width])
    highest[REACH - 16:] = np.maximum(highest[REACH - 16:], highest[:-(REACH - 16)])
    # highest[i] now covers the REACH places that end at i.
    peak = np.zeros(len(data), bool)
    peak[REACH:-REACH] = (value[REACH:-REACH] > highest[REACH - 1:-REACH - 1]) & (value[REACH:-REACH] > highest[2 * REACH:])
    at = np.flatnonzero(peak)
    for _ in range(3):
        # a character of up to four bytes stays whole
        at += data[at + 1] & 0xC0 == 0x80
    low, high = np.searchsorted(at, start), np.searchsorted(at, start + sizes)
    return [np.append(at[a:b] - s + 1, n)[: b - a + 1 - (b > a and at[b - 1] - s + 1 == n)] if n else at[:0] for a, b, s, n in zip(low, high, start, sizes, strict=True)]


def _chunks(texts: DataFrame) -> DataFrame:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1 << 21):
                texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
                ends = borders(texts)
                digests = [xxhash.xxh3_64_intdigest(t[a:b]) for t, e in zip(texts, ends, strict=True) for a, b in zip(np.append(0, e).tolist(), e.tolist())]
                limits = pa.array(np.append(0, np.cumsum([len(e) for e in ends])), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), pa.ListArray.from_arrays(limits, pa.array(np.concatenate(ends).astype(np.int32))),
                     pa.ListArray.from_arrays(limits, pa.array(np.array(digests, np.uint64).view(np.int64)))], ["doc_id", "digest", "ends", "chunks"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {kind}, digest bigint, ends array<int>, chunks array<bigint>")


def _cut(kind: str, shortest: int):
    @F.pandas_udf(f"text string, n_removed long, repeats array<struct<start: int, length: int, doc_id: {kind}>>")
    def cut(texts: pd.Series, ends: pd.Series, again: pd.Series) -> pd.DataFrame:
        out = []
        for text, borders_, repeated in zip(texts, ends, again, strict=True):
            spans: list[list] = []
            for r in repeated if repeated is not None else ():
                start, end = borders_[r["i"] - 1] if r["i"] else 0, borders_[r["i"]]
                if spans and spans[-1][1] == start:
                    spans[-1][1] = end
                else:
                    spans.append([start, end, r["of"]])
            spans = [s for s in spans if s[1] - s[0] >= shortest]
            if spans:
                data, at, kept = text.encode(), 0, []
                for start, end, _ in spans:
                    kept.append(data[at:start])
                    at = end
                text = b"".join([*kept, data[at:]]).decode()
            out.append((text, sum(b - a for a, b, _ in spans), [{"start": int(a), "length": int(b - a), "doc_id": d} for a, b, d in spans]))
        return pd.DataFrame(out, columns=["text", "n_removed", "repeats"])

    return cut
