"""Words of many texts at once, as 64-bit hashes, and filters of fixed size for sets of hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Upper-case ASCII letters become lower-case ones, other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)
#: Words between white space; words of digits, letters and bytes above ASCII.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True
FACTOR = 0x9E3779B97F4A7C15
LONG = 4096
#: Texts are split in blocks of about this many bytes, whose working arrays fit in a processor's cache.
BLOCK = 1 << 16
POWERS = np.cumprod(np.full(BLOCK + LONG, FACTOR, np.uint64))
#: Odd numbers have an inverse modulo 2^64, so that powers counted from the start of a block become powers counted from that of a word.
INVERSES = np.cumprod(np.append(np.uint64(1), np.full(BLOCK + LONG - 1, pow(FACTOR, -1, 1 << 64), np.uint64)))
#: Bits of a filter; its 2 MB do not grow with the set.
FILTER_BITS = 24


class Words(NamedTuple):
    """A row for each word: the text it is in, its first byte in the buffer and its hash; ``offsets`` bound the texts."""
    row: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def text_slices(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of text; a longer text is a slice of its own."""
    ends = np.cumsum(np.array(pc.binary_length(batch.column("text")).fill_null(0), np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array, inside: np.ndarray, case: np.ndarray = LOWER) -> Words:
    """The words of lower-cased texts (null: none); ``inside`` tells which bytes belong to words, ``case`` what each byte counts as."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    in_words, codes = inside[case].tobytes(), (case * inside[case]).tobytes()
    starts, hashes, low = [], [], 0
    while low < len(data):
        high = _end_of_word(data, offsets, inside, low + BLOCK)
        block = data[low:high].tobytes()
        word = np.frombuffer(block.translate(in_words), bool)
        first = word.copy()
        first[1:] &= ~word[:-1]
        borders = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        first[borders] = word[borders]
        at = np.flatnonzero(first)
        if len(at):
            value = _sums(np.add(np.frombuffer(block.translate(codes), np.uint8), word, dtype=np.uint64), at)
            value ^= value >> np.uint64(32)
            value *= np.uint64(0xD6E8FEB86659FD93)
            hashes.append(value ^ value >> np.uint64(29))
            starts.append(at + low)
        low = high
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    found = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return Words(np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))), start, found.view(np.int64), offsets, data)


def _sums(value: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each word that begins in ``at``, the sum of its bytes' values times powers of their places in the word."""
    length = np.diff(at, append=len(value))
    if len(value) <= len(POWERS) and length.max() <= LONG:
        value *= POWERS[:len(value)]
        return np.diff(np.cumsum(value, out=value)[np.append(at[1:], len(value)) - 1], prepend=np.uint64(0)) * INVERSES[at]
    place = np.arange(at[0], len(value)) - np.repeat(at, length)
    value = value[at[0]:] * POWERS[place & (LONG - 1)] * ((place // LONG) * 2 + 1).astype(np.uint64)
    return np.add.reduceat(value, at - at[0])


def _end_of_word(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word goes on."""
    border = offsets[np.searchsorted(offsets, at)] if at < len(data) else len(data)
    while at < border:
        gaps = np.flatnonzero(~inside[LOWER[data[at:at + 4096]]])
        if len(gaps):
            return min(at + int(gaps[0]), int(border))
        at += 4096
    return int(border)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap over the single bigint column of ``hashes``; unlike the set, it has a fixed size.

    Other hashes may seem to be in it, so what passes is to be joined with the set afterwards.
    """
    column = F.col(hashes.columns[0])
    place = column.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = hashes.select(F.shiftright(place, 6).alias("part"), F.expr("shiftleft(1L, cast({} & 63 as int))".format(f"`{hashes.columns[0]}`")).alias("bit"))
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    found = parts.groupBy("part").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits[found["part"].to_numpy()] = found["bits"].to_numpy()
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & ((1 << FILTER_BITS) - 1)
    return (bits[place >> 6] >> (place & 63) & 1).astype(bool)
