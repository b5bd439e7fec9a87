"""Periodic runs of words: places where a text says the same few words, or the same passage, over and over.

A run is a stretch of words that are equal ``period`` words apart, for the smallest such period, and that
no neighbouring word continues.  Runs of at least ``LEAST_WORDS`` words and three periods are found.

Every word of such a run occurs in it three times or more.  So a word that occurs less often in a segment
of a text is in no run, and splits the segment.  The parts are split again, by their own counts, until
all words of a segment are frequent in it.  Most texts are used up by then.  What is left is scanned
for lags at which words are equal: short lags one by one, longer ones by hashes of 8, 16, 32, ... words,
each compared with those that start one to two lengths later.  Every lag found is followed word by word,
so a hash decides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import AS_WRITTEN, BETWEEN_SPACES, Words, text_slices, words_of

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Lags below it are scanned one by one; a hash is of as many words at least.
SHORT = 8
SPACE = 32


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods, the first is named, then that of the shortest period; without a run, its columns are null.
    """
    runs = F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))")
    # length/period as an exact fraction: a / b > c / d if a * d > c * b
    most = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) ->
        if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    return with_runs(docs.select("doc_id", "text")).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(runs, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def with_runs(docs: DataFrame) -> DataFrame:
    """The documents with ``runs`` (start, length, period; in this order) and ``collapsed``; own columns of these names are replaced.

    Words stand between white space and are numbered from 0.  ``collapsed`` is the text with each run's first
    period only, its words joined by one space.  A null or empty text has no run, and an empty ``collapsed``.
    Every row is treated by its text alone, so repeated rows stay and get the same.  A text is read whole; a
    task needs memory of about 30 times its longest text.
    """
    return docs.withColumn("_found", _found(F.col("text"))).withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def _found(text: Column) -> Column:
    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_of_texts(part.column("text")) for part in text_slices(pa.record_batch({"text": texts}))]
            yield pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    return found(text)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def _of_texts(texts: pa.Array) -> pa.Array:
    words = words_of(texts, BETWEEN_SPACES, AS_WRITTEN)
    bounds = np.searchsorted(words.row, np.arange(len(texts) + 1))
    start, length, period = find_runs(words.hash, bounds)
    text = np.searchsorted(bounds, start, "right") - 1
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(start - bounds[text]), pa.array(length), pa.array(period)], fields=list(RUN))
    repeated = np.zeros(len(words.hash) + 1, np.int32)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    collapsed = pa.array(_without(words, np.flatnonzero(np.cumsum(repeated[:-1]) > 0)), pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), runs), collapsed], fields=list(RESULT))


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start, then period; text i has the words from ``bounds[i]`` to ``bounds[i + 1]``."""
    words = np.unique(words, return_inverse=True)[1]
    low, high = frequent_segments(words, bounds[:-1], bounds[1:])
    # The segments one after the other, each followed by a number that occurs nowhere else
    size = high - low + 1
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first - low, size)
    joined = words[np.minimum(place, len(words) - 1)] if len(words) else words
    joined[first + size - 1] = -1 - np.arange(len(size))
    runs = np.array(sorted(lag_scan(joined, int(size.max(initial=0)))), np.int64).reshape(-1, 3)
    # Of one stretch, by start and end, the smallest period counts
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return place[runs[:, 0]], runs[:, 1], runs[:, 2]


def frequent_segments(words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of the segments from ``low`` to ``high`` whose words each occur often enough in their part, in order."""
    settled: list[np.ndarray] = []
    kinds = int(words.max(initial=0)) + 1
    while True:
        long = high - low >= LEAST_WORDS
        low, high = low[long], high[long]
        if not len(low):
            break
        size = high - low
        segment = np.repeat(np.arange(len(low)), size)
        place = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        _, which, count = np.unique(segment * kinds + words[place], return_inverse=True, return_counts=True)
        rare = count[which] < LEAST_PERIODS
        split = np.zeros(len(low), bool)
        split[segment[rare]] = True
        settled.append(np.stack([low[~split], high[~split]]))
        # Parts begin after a rare word or a segment's start, and end before the next rare word or at its end
        cuts = place[rare]
        low, high = np.sort(np.append(low[split], cuts + 1)), np.sort(np.append(high[split], cuts))
    both = np.concatenate(settled, axis=1) if settled else np.zeros((2, 0), np.int64)
    return tuple(both[:, np.argsort(both[0])])


def lag_scan(words: np.ndarray, longest: int) -> set[tuple[int, int, int]]:
    """All maximal stretches (start, length, lag) of words equal ``lag`` words apart that are long enough for a run.

    Lags that are multiples of a shorter period of the same stretch may be among them.  ``longest``: no run is longer.
    """
    found = set()
    for lag in range(1, min(SHORT, len(words))):
        equal = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        start, end = np.flatnonzero(equal[1:] & ~equal[:-1]), np.flatnonzero(equal[:-1] & ~equal[1:])
        long = end - start + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag)
        found |= {(int(a), int(b - a + lag), lag) for a, b in zip(start[long], end[long], strict=True)}
    # Of the longest run over each word: its end and period
    reach, period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    _cover(reach, period, found)
    hashes, width = words.astype(np.uint64), 1
    while LEAST_PERIODS * width <= longest:
        if width >= SHORT:
            new = _stretches(words, hashes, width, reach, period)
            _cover(reach, period, new)
            found |= new
        hashes = _wider(hashes, width)
        width *= 2
    return found


def _wider(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice as many words."""
    hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(29)


def _cover(reach: np.ndarray, period: np.ndarray, runs: set[tuple[int, int, int]]) -> None:
    for lag, start, length in sorted((lag, start, length) for start, length, lag in runs):
        further = reach[start:start + length] < start + length
        reach[start:start + length][further] = start + length
        period[start:start + length][further] = lag


def _stretches(words: np.ndarray, hashes: np.ndarray, width: int, reach: np.ndarray, period: np.ndarray) -> set[tuple[int, int, int]]:
    """Long enough stretches with lags from ``width`` to twice that; ``hashes`` are of ``width`` words.

    Every run has a multiple of ``width`` among its first ``width`` places.  From there, ``width`` words occur
    again one lag later, and so do those that end ``2 * lag - width`` words on.
    """
    later = np.flatnonzero(hashes[width:] == np.repeat(hashes[::width], width)[:max(len(hashes) - width, 0)]) + width
    at = (later // width - 1) * width
    lag = later - at
    second = at + 2 * (lag - width)
    inside = second + lag < len(hashes)
    at, lag, second = at[inside], lag[inside], second[inside]
    likely = hashes[second] == hashes[second + lag]
    # Within a run, multiples of its period say nothing new
    known = (at + lag + width <= reach[at]) & (lag % period[at] == 0)
    at, lag = at[likely & ~known], lag[likely & ~known]
    found, end, before = set(), 0, 0
    for lag_now, start in sorted(zip(lag.tolist(), at.tolist(), strict=True)):
        if lag_now == before and start + lag_now < end:
            continue
        right = _equal(words[start:], words[start + lag_now:])
        left = _equal(words[:start][::-1], words[:start + lag_now][::-1])
        end, before = start + lag_now + right, lag_now
        if left + right + lag_now >= max(LEAST_WORDS, LEAST_PERIODS * lag_now):
            found.add((start - left, left + right + lag_now, lag_now))
    return found


def _equal(one: np.ndarray, other: np.ndarray) -> int:
    """With how many equal elements both begin."""
    most, done, step = min(len(one), len(other)), 0, 64
    while done < most:
        different = np.flatnonzero(one[done:min(done + step, most)] != other[done:min(done + step, most)])
        if len(different):
            return done + int(different[0])
        done, step = done + step, step * 2
    return most


def _without(words: Words, dropped: np.ndarray) -> list[bytes]:
    """Each text without some of its words, the others joined by one space."""
    offsets, data = words.offsets, words.data
    # A dropped word and what follows it, up to the next word, count as white space
    gone = np.zeros(len(data) + 1, np.int8)
    following = np.append(words.start, len(data))[dropped + 1]
    np.add.at(gone, words.start[dropped], 1)
    np.add.at(gone, np.minimum(following, offsets[words.row[dropped] + 1]), -1)
    word = BETWEEN_SPACES[data] & (np.cumsum(gone[:-1], dtype=np.int8) == 0)
    kept = word.copy()
    kept[1:] |= word[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    kept[starts] = word[starts]
    spaced = np.where(word, data, np.uint8(SPACE))
    return [spaced[a:b][kept[a:b]].tobytes().removesuffix(b" ") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
