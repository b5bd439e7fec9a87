import random

import pytest
import xxhash

from basketlens.llm.near_links import PAIRWISE
from basketlens.llm.simhash_dedup import near_duplicates, near_links, one_of_each_group, simhash

SCHEMA = "doc_id bigint, text string, row string"


def plain_simhash(text, size):
    words = (text or "").encode().lower().split()
    runs = [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    values = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(v >> i & 1 for v in values) > len(values))


def plain_groups(prints, max_bits):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_of_odd_texts():
    rng = random.Random(1)
    words = " ".join(rng.choice(["The", "of", "é", "A1", "ñu"]) + rng.choice([" ", "\n", "\t "]) for _ in range(400))
    for text in ["", " \n", "one", "One  two", "a b c", words, "x" * 3_000_000 + " y " * 3]:
        assert simhash(text.encode(), 3) == plain_simhash(text, 3)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_groups_equal_brute_force(spark, max_bits):
    rng = random.Random(max_bits)
    # Made-up fingerprints: chains, a dense ball larger than a bucket that is compared pairwise, and lone ones.
    prints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(60):
        prints.append(rng.choice(prints) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    centre = rng.getrandbits(64)
    prints += [centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(3 * PAIRWISE)]
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "print bigint").repartition(5), max_bits).collect()
    at, group = {p: i for i, p in enumerate(signed)}, list(range(len(prints)))
    for a, b in links:
        assert (a ^ b) & ((1 << 64) - 1) and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits
        old, new = max(group[at[a]], group[at[b]]), min(group[at[a]], group[at[b]])
        group = [new if g == old else g for g in group]
    assert group == plain_groups(prints, max_bits)


def test_documents_with_nulls_repeats_and_other_columns(spark):
    text = "it was a bright cold day in april and the clocks were striking"
    rows = [(5, text, "a"), (3, text.upper(), "b"), (3, text.upper(), "b"), (None, text, "c"), (7, None, "d"), (8, "", "e"),
            (9, "other words that nobody else has written", None), (None, "lone", "f"), (None, "lone", "f")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(near_duplicates(spark, docs, 3, 2).collect(), key=str)
    by_id = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert len(got) == len(rows) and by_id == {5: 3, 3: 3, 7: 7, 8: 7, 9: 9}
    assert {r.fingerprint for r in got if r.doc_id in (7, 8)} == {"0" * 16}
    kept = one_of_each_group(spark, docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(3, text.upper(), "b"), (7, None, "d"), (9, rows[6][1], None), (None, "lone", "f")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(spark, docs, 3, 2).count() == 0
    assert one_of_each_group(spark, docs, 3, 2).count() == 0
