"""The languages of documents: expectation-maximisation estimates how much of a text each one explains."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.rows import table
from basketlens.llm.words import LETTERS_DIGITS, LOWER, text_slices
from basketlens.session import materialize

#: Three-byte sequences are counted in this many groups.
GROUPS = 1 << 16
#: A text is a mixture of stretches of this many bytes, each in one language.
STRETCH = 48
STEPS = 12
#: What another language must add to a text's log-likelihood, in proportion to the logarithm of its length.
PENALTY = 3.0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    apart = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = languages(spark, docs.select("doc_id", apart.alias("held_out"), "text"), docs.where(~apart))
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def languages(spark: SparkSession, docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred``, its share of the text (``score``) and the shares of all ``languages`` found.

    The languages are those in the column lang of ``examples``, all of which are counted.  ``und`` with score 0 stands for
    null texts, texts without letters, and all texts if there is nothing to learn from.
    """
    names, likelihoods = _learn(spark, examples)
    model = spark.sparkContext.broadcast(likelihoods)
    kept = [c for c in docs.columns if c != "text"]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                letters = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(names)
                shares = _shares(part.column("text"), model.value) if names else np.zeros((len(part), 1))
                best = shares.argmax(1)
                lang = [names[b] if ok else "und" for b, ok in zip(best, letters, strict=True)]
                found = [[(names[i], float(s[i])) for i in np.flatnonzero(s)] if ok else [] for s, ok in zip(shares, letters, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(lang, pa.string()), pa.array(np.where(letters, shares.max(1), 0.0)),
                     pa.array(found, pa.map_(pa.string(), pa.float64()))], [*kept, "lang_pred", "score", "languages"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(
        find, f"{schema}, lang_pred string, score double, languages map<string, double>")


def _groups(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the group of the three bytes from there on; what is no letter or beyond the text's end counts as a space."""
    low = LOWER[data]
    low = np.where(LETTERS_DIGITS[low] & ((low < 48) | (low > 57)), low, np.uint8(32)).astype(np.uint32)
    second, third = np.roll(low, -1), np.roll(low, -2)
    ends = offsets[1:][np.diff(offsets) > 0]
    second[ends - 1] = third[ends - 1] = third[ends - 2] = 32
    three = low | second << 8 | third << 16
    return (three * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _learn(spark: SparkSession, examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and, for each group of sequences, its log-probability in each of them."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = _buffer(part.column("text"))
                groups = _groups(data, offsets)
                for i, lang in enumerate(part.column("lang").to_pylist()):
                    if len(found := groups[offsets[i]:offsets[i + 1]]):
                        n = counts.setdefault(lang, np.zeros(GROUPS, np.int64))
                        if len(found) < 1000:
                            np.add.at(n, found, 1)
                        else:
                            n += np.bincount(found, minlength=GROUPS)
        for lang, n in counts.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])], ["lang", "part", "n"])

    known = examples.where("lang is not null and text is not null").select("text", "lang")
    found = known.mapInArrow(count, "lang string, part long, n long").groupBy("lang", "part").agg(F.sum("n").alias("n"))
    found = materialize(spark, found, "sequences").toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    counts = np.full((GROUPS, len(names)), 0.5)
    column = np.searchsorted(np.array(names, object), found["lang"].to_numpy().astype(object)) if names else []
    counts[found["part"].to_numpy(), column] += found["n"].to_numpy()
    return names, np.log(counts / counts.sum(0)).astype(np.float32)


def _shares(texts: pa.Array, likelihoods: np.ndarray) -> np.ndarray:
    """For each text, the share of each language; languages that add too little are left out.

    Sets of the one, two, three ... languages that have the largest shares are compared by penalised likelihood.
    """
    data, offsets = _buffer(texts)
    n = len(offsets) - 1
    size = np.diff(offsets)
    per_text = -(-size // STRETCH)
    row = np.repeat(np.arange(n), per_text)
    first = np.append(0, np.cumsum(per_text))
    starts = offsets[row] + STRETCH * (np.arange(len(row)) - first[row])
    shares = np.zeros((n, likelihoods.shape[1]))
    if not len(row):
        return shares
    # Neighbouring sequences overlap, so each counts a third.
    fit = np.add.reduceat(likelihoods[_groups(data, offsets)], starts, 0, np.float64) / 3
    top = fit.max(1, keepdims=True)
    fit = np.exp(fit - top)
    used = np.flatnonzero(per_text)
    begins = first[used]
    place = np.repeat(np.arange(len(used)), per_text[used])

    def mixture(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = allowed / allowed.sum(1, keepdims=True)
        for _ in range(STEPS):
            part = fit * share[place] + 1e-300 * allowed[place]
            share = np.add.reduceat(part / part.sum(1, keepdims=True), begins, 0) / per_text[used][:, None]
        likelihood = np.add.reduceat(np.log((fit * share[place]).sum(1) + 1e-300), begins)
        return share, likelihood

    full, _ = mixture(np.ones((len(used), likelihoods.shape[1])))
    rank = np.argsort(np.argsort(-full, 1, "stable"), 1)
    best, highest = np.zeros_like(full), np.full(len(used), -np.inf)
    for k in range(1, full.shape[1] + 1):
        share, likelihood = mixture((rank < k).astype(float))
        likelihood -= PENALTY * k * np.log(1 + per_text[used])
        better = likelihood > highest
        best[better], highest[better] = share[better], likelihood[better]
    shares[used] = np.where(best < 1e-6, 0, best)
    return shares
