"""Document quality by co-training: a classifier of the words and one of the page's metadata teach each other."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.rows import table
from basketlens.llm.words import LETTERS_DIGITS, Words, text_slices, words_of

#: Most labelled documents the classifiers are fitted on.
LABELLED = 5000
ROUNDS, CONFIDENT = 2, 0.97
#: Features are counted in this many slots: words and their beginnings, or facts about the page.
SLOTS = 1 << 17
STEM_BYTES = 4
#: Texts are looked at in slices of about so many bytes, which keeps the workers small.
SLICE = 1 << 18


class Features(NamedTuple):
    """Of each document, the slots of its features: those from ``ends[i]`` to ``ends[i + 1]``."""
    slots: np.ndarray
    ends: np.ndarray


class Model(NamedTuple):
    """Weights of both views, and slope and offset that make each score a log-odds; then how much each view counts."""
    weights: tuple[np.ndarray, np.ndarray]
    scales: tuple[np.ndarray, np.ndarray]
    mixture: np.ndarray


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good and not toxic, by its words, by its metadata and by both."""
    scored = score(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("doc_id", "text_score", "page_score", "score", "keep")


def good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifiers do not reject."""
    scored = score(spark, docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[docs[c] for c in FACTS]), labels)
    return scored.where("keep").select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


FACTS = ("doc_id", "text", "source", "lang")


def score(spark: SparkSession, docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """``docs`` without ``text``, with ``text_score``, ``page_score``, ``score`` (0 to 1) and ``keep``.

    A document is good if all its labels say quality 1 and toxic 0.  Both classifiers are fitted on up to ``labelled``
    labelled documents, drawn by a hash of doc_id, and exchange confident labels for all other documents; a quarter
    of the drawn ones only serve to calibrate and combine them.  All documents are scored.  Null and empty texts have no
    words and are judged by their metadata; without labels of both kinds, scores are null and every document is kept.
    Columns of ``docs`` with the names of new ones are replaced.  A task needs memory of about 40 times its longest text.
    """
    drawn = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(F.when(F.coalesce("toxic", F.lit(0)) == 0, F.col("quality")).otherwise(0)).alias("good"))
    some = known.orderBy(drawn, "doc_id").limit(labelled)
    others = docs.select(*FACTS).join(F.broadcast(some), "doc_id", "left_anti")

    def exchange(model: Model) -> np.ndarray:
        shared = spark.sparkContext.broadcast(model)
        found = others.mapInArrow(_confident(shared), "place long, n long, n_good long")
        found = found.groupBy("place").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).toArrow()
        shared.destroy()
        sums = np.zeros((2, 2 * (SLOTS + 1)))
        sums[:, found["place"].to_numpy()] = found["n"].to_numpy(), found["n_good"].to_numpy()
        return sums.reshape(2, 2, -1).swapaxes(0, 1)

    sample = docs.select(*FACTS).join(F.broadcast(some), "doc_id")
    sample = sample.mapInArrow(_featurised, "doc_id long, good int, words array<int>, page array<int>").toArrow()
    model = spark.sparkContext.broadcast(_fit(sample, exchange))
    names = ("text_score", "page_score", "score", "keep")
    kept = [docs[c] for c in docs.columns if c not in ("text", *names)]
    judged = docs.select(*kept, _judge(model)(docs["text"], docs["source"], docs["lang"]).alias("_judged"))
    return judged.select(*[judged[c] for c in judged.columns[:-1]], *[F.col("_judged")[c].alias(c) for c in names])


def _judge(model: Broadcast[Model | None]):
    """Scores by words, by page and by both, and whether to keep the document.  Only what is judged goes to Python, not the whole row."""
    fields = [*((c, pa.float64()) for c in ("text_score", "page_score", "score")), ("keep", pa.bool_())]

    @F.arrow_udf("text_score double, page_score double, score double, keep boolean")
    def judge(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        found = [np.zeros((4, 0))]
        for part in text_slices(pa.record_batch({"text": text, "source": source, "lang": lang}), SLICE) if model.value else ():
            by_view, both = _scores(model.value, _views(part))
            found.append(np.stack([*map(_probability, (*by_view, both)), both >= 0]))
        if not model.value:
            columns = [*[pa.nulls(len(text), pa.float64())] * 3, pa.array(np.ones(len(text), bool))]
        else:
            *scores, keep = np.concatenate(found, axis=1)
            columns = [*map(pa.array, scores), pa.array(keep.astype(bool))]
        return pa.StructArray.from_arrays(columns, fields=[pa.field(*f) for f in fields])

    return judge


def _featurised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, SLICE):
            lists = [pa.ListArray.from_arrays(pa.array(f.ends, pa.int32()), pa.array(f.slots.astype(np.int32))) for f in _views(part)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("good"), *lists], ["doc_id", "good", "words", "page"])


def _confident(model: Broadcast[Model]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, for each view, the features of documents that the other view is sure about, and of those it finds good.

    The last place of each view counts the documents themselves, so the result has a fixed size.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2, SLOTS + 1), np.int64)
        for batch in batches:
            for part in text_slices(batch, SLICE):
                views = _views(part)
                by_view, _ = _scores(model.value, views)
                for i, view in enumerate(views):
                    p = _probability(by_view[1 - i])
                    for total, sure in zip(sums[i], ((p >= CONFIDENT) | (p <= 1 - CONFIDENT), p >= CONFIDENT), strict=True):
                        total[:-1] += np.bincount(view.slots[np.repeat(sure, np.diff(view.ends))], minlength=SLOTS)
                        total[-1] += sure.sum()
        n, n_good = sums.swapaxes(0, 1).reshape(2, -1)
        place = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n[place]), pa.array(n_good[place])], ["place", "n", "n_good"])

    return count


def _views(batch: pa.RecordBatch) -> tuple[Features, Features]:
    words = words_of(batch.column("text"), LETTERS_DIGITS)
    return _words(words), _page(words, batch)


def _words(words: Words) -> Features:
    """Which words a text has, and which beginnings of words, so that unseen forms of a word count too."""
    stem, going = np.zeros(len(words.start), np.int64), np.ones(len(words.start), bool)
    for i in range(STEM_BYTES):
        at = np.minimum(words.start + i, len(words.data) - 1)
        byte = words.data[at] | (words.data[at] < 128) * np.uint8(32)
        going &= LETTERS_DIGITS[byte] & (words.start + i < words.offsets[words.row + 1])
        stem = stem * 257 + going * (byte.astype(np.int64) + 1)
    half = SLOTS // 2
    slots = np.concatenate([words.hash & (half - 1), half + (stem * 0x9E3779B1 >> 15 & (half - 1))])
    found = np.unique(np.concatenate([words.row, words.row]) * SLOTS + slots)
    return Features(found % SLOTS, np.searchsorted(found, np.arange(len(words.offsets)) * SLOTS))


def _page(words: Words, batch: pa.RecordBatch) -> Features:
    """What is known of the page without its words: source, language, size and typography."""
    data, offsets = words.data, words.offsets
    size, n = np.diff(offsets), len(batch)

    def share(first: int, last: int, *more: tuple[int, int]) -> np.ndarray:
        """The share of each text's bytes that lie in one of the ranges."""
        inside = np.zeros(256, bool)
        for a, b in ((first, last), *more):
            inside[a:b + 1] = True
        of_kind = inside[data]
        return np.array([np.count_nonzero(of_kind[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]) / np.maximum(size, 1)

    n_words = np.bincount(words.row, minlength=n)
    distinct = np.bincount(words.row[np.unique(words.row * 0x9E3779B1 ^ words.hash, return_index=True)[1]], minlength=n)
    steps = [
        np.log2(size + 1), np.log2(share(10, 10) * size + 1), 20 * share(65, 90), 40 * share(48, 57), 40 * share(33, 47, (58, 64), (91, 96), (123, 126)),
        10 * distinct / np.maximum(n_words, 1), size / np.maximum(n_words, 1),
    ]
    facts = [np.minimum(x.astype(np.int64), 63) + 64 * i for i, x in enumerate(steps)]
    for i, name in enumerate(("source", "lang")):
        facts.append(1024 * (i + 1) + np.array([crc32(str(v).encode()) & 1023 for v in batch.column(name).to_pylist()], np.int64))
    return Features(np.stack(facts, 1).ravel(), np.arange(n + 1) * len(facts))


def _fit(sample: pa.Table, exchange: Callable[[Model], np.ndarray]) -> Model | None:
    """Co-train the two classifiers; calibrate and combine them on labelled documents that neither has seen.

    ``exchange`` tells what each view learns from the other about documents without a label, as ``_confident`` counts it.
    """
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    sample = sample.take(pa.array(order))
    good = sample["good"].to_numpy().astype(float)
    views = []
    for name in ("words", "page"):
        lists = sample[name].combine_chunks()
        lists = lists if isinstance(lists, pa.ListArray) else lists.chunk(0)
        views.append(Features(lists.flatten().to_numpy(), np.append(0, np.cumsum(np.diff(lists.offsets.to_numpy())))))
    apart = np.arange(len(good)) % 4 == 0
    if any(len(np.unique(good[part])) < 2 for part in (apart, ~apart)):
        return None
    taught = np.zeros((2, 2, SLOTS + 1))
    for left in range(ROUNDS, -1, -1):
        weights = tuple(_logistic(view, np.where(apart, np.nan, good), sums) for view, sums in zip(views, taught, strict=True))
        scales = tuple(_line(np.stack([_sums(view, weight)[apart]], 1), good[apart]) for view, weight in zip(views, weights, strict=True))
        if left:
            taught = exchange(Model(weights, scales, np.zeros(4)))
    by_view, _ = _scores(Model(weights, scales, np.zeros(4)), views)
    return Model(weights, scales, _line(_with_lower(by_view)[apart], good[apart]))


def _sums(features: Features, weights: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(weights[features.slots]))[features.ends]) + weights[-1]


def _scores(model: Model, views: Iterable[Features]) -> tuple[list[np.ndarray], np.ndarray]:
    by_view = [np.clip(a * _sums(view, weight) + b, -30, 30) for view, weight, (a, b) in zip(views, model.weights, model.scales, strict=True)]
    return by_view, _with_lower(by_view) @ model.mixture[:-1] + model.mixture[-1]


def _with_lower(by_view: list[np.ndarray]) -> np.ndarray:
    """Both scores and the lower one: a document is good only if neither view finds fault with it."""
    return np.stack([*by_view, np.minimum(*by_view)], 1)


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _logistic(features: Features, labels: np.ndarray, taught: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression on features scaled by their log-odds ratio; the last one is the constant.

    The ratios are those of the labelled documents and of the ``taught`` ones, which together weigh no more than the
    labelled ones.  All features start from one common weight, and those of taught documents only keep it.  Features of
    fewer than four documents are left out, and those that tell the two kinds no better than chance.
    """
    row = np.repeat(np.arange(len(labels)), np.diff(features.ends))
    use = ~np.isnan(labels[row])
    row, slots = row[use], features.slots[use]
    target = np.nan_to_num(labels)
    seen = ~np.isnan(labels)
    n_labelled = np.bincount(slots, minlength=SLOTS)
    more = taught * min(1, seen.sum() / max(1, taught[0, -1]))
    n = n_labelled + more[0, :-1]
    n_good = np.bincount(slots, weights=target[row], minlength=SLOTS) + more[1, :-1]
    rate = (target[seen].sum() + more[1, -1]) / (seen.sum() + more[0, -1])
    ratio = np.log((n_good + rate) / rate) - np.log((n - n_good + 1 - rate) / (1 - rate))
    ratio[(n < 4) | (np.abs(n_good - n * rate) < 2 * np.sqrt(n * rate * (1 - rate)))] = 0
    keep = ratio[slots] != 0
    row, slots = row[keep], slots[keep]
    names = np.flatnonzero(ratio)
    slots = np.searchsorted(names, slots)
    value = ratio[names][slots]
    common, constant = _line(np.bincount(row, weights=value, minlength=len(labels))[seen, None], target[seen])
    weight, speed = np.full(len(names), common), np.zeros(len(names))
    rate_of_change = 4 / max(1e-9, np.bincount(row, weights=value * value).max() if len(row) else 1)
    for _ in range(steps):
        ahead = weight + 0.9 * speed
        error = seen * (target - _probability(np.bincount(row, weights=ahead[slots] * value, minlength=len(labels)) + constant))
        change = np.bincount(slots, weights=error[row] * value, minlength=len(names)) / np.sqrt(np.maximum(n_labelled[names], 1)) - 1e-3 * (ahead - common)
        speed = 0.9 * speed + rate_of_change * change
        weight = weight + speed
        constant += error.sum() / seen.sum()
    weights = np.zeros(SLOTS + 1)
    weights[names] = weight * ratio[names]
    weights[-1] = constant
    return weights


def _line(scores: np.ndarray, good: np.ndarray, steps: int = 30) -> np.ndarray:
    """Slopes and offset that turn scores into log-odds, by Newton's method with a small penalty."""
    scores = np.column_stack([scores, np.ones(len(scores))])
    weight = np.zeros(scores.shape[1])
    for _ in range(steps):
        p = _probability(scores @ weight)
        hessian = (scores * (p * (1 - p))[:, None]).T @ scores + 0.1 * np.eye(len(weight))
        step = np.linalg.solve(hessian, scores.T @ (good - p) - 0.1 * weight)
        weight += step * min(1, 5 / max(1e-9, np.abs(step).max()))
    return weight
