"""Token counts of documents; huge texts are encoded in overlapping pieces that are joined where both agree."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.rows import table
from basketlens.session import materialize

#: Texts of more characters are cut into pieces of this many, each with an overlap into the next one.
PIECE, OVERLAP = 1 << 16, 512
#: A boundary counts only this far from the ends of a piece: no special token or look-ahead reaches further.
MARGIN = 32
LIMIT = 1024
#: A space at either end of a text or next to other white space.
SPACES = re.compile(r"^ |\s | \s| $")
#: Words whose counts a task keeps in memory.
MOST_KNOWN = 400_000


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 1,024 tokens.

    ``tokenizer`` is the path of a byte-level BPE file, by default byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark, table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, piece: int = PIECE, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row, exactly as encoding whole texts gives them; null counts as empty."""
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    whole = docs.where(F.length("text") <= piece).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text").mapInArrow(
        _whole_texts(vocabulary), f"doc_id {kind}, n_bytes long, n_tokens long")
    huge = docs.where(F.length("text") > piece).withColumn("row", F.monotonically_increasing_id())
    return whole.union(_huge_texts(spark, materialize(spark, huge, "huge"), vocabulary, piece, overlap))


def _tokenizer(vocabulary):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary.value)


def _whole_texts(vocabulary):
    """Count the tokens of texts, encoding each word once.

    The tokenizer always begins a new word at a single space between two other characters, so a text can be cut there
    and the counts of its parts add up.  Texts with other white space next to a space are encoded whole.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(vocabulary).encode_batch_fast
        known: dict[str, int] = {}
        for batch in batches:
            texts, counts = batch.column("text").to_pylist(), []
            for i in range(0, len(texts), 64):
                parts = [text.split(" ") for text in texts[i:i + 64]]
                parts = [[first, *(" " + p for p in rest)] if "" not in rest and first and not SPACES.search(text) else [text]
                         for text, (first, *rest) in zip(texts[i:i + 64], parts, strict=True)]
                if len(known) > MOST_KNOWN:
                    known.clear()
                new = list({p for part in parts for p in part if p not in known})
                for j in range(0, len(new), 4096):
                    known.update(zip(new[j:j + 4096], map(len, encode(new[j:j + 4096], add_special_tokens=False)), strict=False))
                counts += [sum(map(known.__getitem__, part)) for part in parts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return count


def _huge_texts(spark: SparkSession, huge: DataFrame, vocabulary, piece: int, overlap: int) -> DataFrame:
    """Join the pieces of each text; where two pieces have no boundary in common, encode the text again with wider overlaps."""
    counted, open_ = [], huge
    longest = huge.agg(F.max(F.length("text"))).first()[0] or 0
    while True:
        starts = F.expr(f"sequence(0, length(text) - 1, {piece})")
        pieces = open_.select("row", "text", F.explode(starts).alias("start")).select(
            "row", "start", F.expr(f"substring(text, start + 1, {piece + overlap})").alias("text"))
        cuts = pieces.repartition("row", "start").mapInArrow(
            _boundaries(vocabulary, piece, overlap), "row long, start int, n_tokens long, head map<int, long>, tail map<int, long>")
        cuts = materialize(spark, cuts, "pieces")
        in_order = Window.partitionBy("row").orderBy("start")
        common = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys(F.lead("head").over(in_order))))
        spliced = cuts.withColumn("last", F.isnull(F.lead("start").over(in_order))).withColumn("cut", common)
        spliced = spliced.withColumn("entry", F.lag("cut").over(in_order))
        until = F.when(F.col("last"), F.col("n_tokens")).otherwise(F.col("tail")[F.col("cut")])
        since = F.when(F.col("start") == 0, F.lit(0)).otherwise(F.col("head")[F.col("entry")])
        sums = spliced.groupBy("row").agg(F.sum(until - since).alias("n_tokens"), F.bool_and(F.col("last") | F.isnotnull("cut")).alias("whole"))
        sums = materialize(spark, sums, "spliced")
        counted.append(huge.join(sums.where("whole"), "row").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens"))
        if sums.where("not whole").isEmpty():
            break
        open_ = huge.join(sums.where("not whole"), "row", "left_semi")
        overlap *= 8
        if overlap >= piece:
            piece = min(longest, 8 * piece)
    result = counted[0]
    for more in counted[1:]:
        result = result.union(more)
    return result


def _boundaries(vocabulary, piece: int, overlap: int):
    """Where in its overlaps with its neighbours a piece has a boundary between words, and how many tokens come before.

    The tokenizer splits a text into words from left to right and looks at what follows only.  So from a boundary that a
    piece shares with the whole text, all its later ones are shared too, up to the margin at its end; and one that two
    neighbouring pieces have in common is such a boundary.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(vocabulary).encode
        for batch in batches:
            for row, start, text in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "text")), strict=True):
                found = encode(text, add_special_tokens=False)
                words = np.array([-1 if w is None else w for w in found.word_ids])
                first = np.flatnonzero((words != np.roll(words, 1)) | (words < 0))[1:]
                at = np.array([o[0] for o in found.offsets], np.int64)[first] if len(first) else first
                once = np.flatnonzero(np.diff(at, prepend=-1) > 0)
                at, first = at[once], first[once]
                head = (at >= MARGIN) & (at <= overlap - MARGIN)
                tail = (at >= piece + MARGIN) & (at <= piece + overlap - MARGIN)
                maps = [pa.array([list(zip((at[m] + start).tolist(), first[m].tolist(), strict=True))], pa.map_(pa.int32(), pa.int64())) for m in (head, tail)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row]), pa.array([start], pa.int32()), pa.array([len(found)]), *maps], ["row", "start", "n_tokens", "head", "tail"])

    return find
