"""The other corpus operators against plain versions, on small made-up rows with nulls, repeats and clashing columns."""

import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.llm import chunk_dedup, cotraining, decontaminate, fingerprints, language_mix, line_dedup, mixing, pseudonyms, token_counts, words

WORDS = "the of and river stone quiet lamp under seven Kühe grün laufen über morning letter paper old house winter field".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "er"]) for _ in range(n))


def documents(spark, texts, **more):
    rows = [(i, t, *more.values()) for i, t in texts]
    extra = "".join(f", {c} string" for c in more)
    return spark.createDataFrame(rows, f"doc_id bigint, text string{extra}")


def test_lines_equal_brute_force(spark):
    rng = random.Random(4)
    lines = [sentence(rng, rng.choice([1, 2, 4, 5, 9, 12, 30])) for _ in range(60)]
    for _ in range(120):
        words = rng.choice(lines).split()
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        lines.append(" ".join(words))
    texts = [(i if i % 9 else None, "\n".join(rng.choice(lines + ["", " \t"]) for _ in range(rng.randrange(9)))) for i in range(60)] + [(70, None), (71, "")]
    docs = documents(spark, texts, kept="x", row="y", line="z")
    digest = {(r.doc_id, r.text): r.digest for r in docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).collect()}
    rows = line_dedup.joined_lines(spark, docs).select("doc_id", "text", line_dedup._kept_text("text", "kept").alias("new")).collect()
    got = {(r.doc_id, r.text): r.new for r in rows}
    strict = {}
    seen = []
    for doc in sorted(set(texts), key=lambda d: (d[0] is None, d[0] or 0, digest[d])):
        left = []
        for line in (doc[1] or "").split("\n"):
            words = set(line.lower().split())
            if not words or not any(len(words & s) * 9 >= 4 * (len(words) + len(s)) for s in seen):
                left.append(line)
            seen += [words] if words else []
        strict[doc] = None if doc[1] is None else "\n".join(left)
    assert len(rows) == len(texts) and got == strict
    kept = line_dedup.remove_repeated_lines(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(strict[t] or "" for t in texts if not (t[1] or "").split() or (strict[t] or "").split())


def edited_lines(rng, n):
    """Made-up lines that differ from one line of 30 words in 3 to 5 words, so that many pairs are just similar enough or just not."""
    base = [f"word{i}" for i in range(30)]
    return [" ".join(f"new{rng.randrange(40)}" if i in out else w for i, w in enumerate(base))
            for out in (set(rng.sample(range(30), rng.choice([3, 4, 5]))) for _ in range(n))]


def test_lines_just_similar_enough_equal_brute_force(spark):
    lines = edited_lines(random.Random(8), 150)
    found = line_dedup.joined_lines(spark, documents(spark, list(enumerate(lines)))).select("doc_id", "kept").collect()
    sets = [set(line.split()) for line in lines]
    first = [i for i, s in enumerate(sets) if not any(len(s & t) * 9 >= 4 * (len(s) + len(t)) for t in sets[:i])]
    assert sorted(r.doc_id for r in found if r.kept) == first


def test_similar_lines_are_not_listed_pair_by_pair():
    n, shared = 6000, 3
    listed = np.zeros(n * shared, line_dedup.POSTING)
    listed["word"], listed["class"] = np.divmod(np.arange(n * shared), n)
    listed["size"], listed["asked"] = 30, True
    found = list(line_dedup._partners(listed, 0.8, 1))
    assert sum(len(later) for later, _, _ in found) == (n - 1) * shared
    every = list(line_dedup._partners(listed[:200], 0.8, 1000))
    assert sum(len(later) for later, _, _ in every) == 200 * 199 / 2 and not any(more.any() for _, _, more in every)


def test_words_of_a_batch_take_little_memory():
    text = pa.array(["some words of a line\n" * 50_000])
    tracemalloc.start()
    try:
        found = words.words_of(text, words.BETWEEN_SPACES)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found.hash) == 250_000 and len(np.unique(found.hash)) == 5
    assert peak < 20e6


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, n)) for i, n in enumerate([25, 14, 10, 3, 1, 12])] + [(6, None), (7, " . "), (None, "old house"), (1, sentence(rng, 11))]
    texts = [(i, sentence(rng, rng.randrange(60))) for i in range(60)] + [(None, None), (61, ""), (62, items[0][1].upper()), (62, items[0][1].upper())]
    for i in range(8):
        words = items[i % 3][1].split()
        texts.append((70 + i, sentence(rng, 5) + " - " + ", ".join(words[:rng.randrange(8, len(words) + 1)]) + "! " + sentence(rng, 5)))
    pattern, windows = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {}

    def words_of(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - 9)) if words and item is not None else []:
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    expected = []
    for i, text in texts:
        words, hit, found = words_of(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected.append((i, len(words), len(hit), sorted(found) or None))
    docs = documents(spark, texts, row="x", terms="y")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate.matches(spark, docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    clean = decontaminate.without_benchmark_text(spark, docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not e[2] for e in expected)
    assert decontaminate.matches(spark, docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_words_close_together_are_near_matches(spark):
    rng = random.Random(6)
    item = "zebra quartz vortex jungle " + " ".join(WORDS)
    texts = [(1, "vortex of the zebra and a jungle with quartz"), (2, "zebra quartz " + sentence(rng, 60) + " vortex jungle"), (3, sentence(rng, 2000))]
    found = decontaminate.matches(spark, documents(spark, texts), spark.createDataFrame([(5, item)], "item_id int, text string"))
    assert {r.doc_id: r.near_items for r in found.collect()} == {1: ["5"], 2: None, 3: None}


def test_mixture_meets_targets_and_is_repeatable(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, rng.choice([1, 5, 40])), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(None, None, "a"), (5, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("size", F.lit("x"))
    mixed, sources = mixing.mix(spark, docs, F.array("source"))
    targets = {r.name: r for r in sources.collect()}
    got = mixed.select("doc_id", "source", "size", "copies").collect()
    assert len(got) == len(rows) and max(r.copies for r in got) <= 2
    assert math.isclose(sum(t.target for t in targets.values()), 1.5 * sum(r.size for r in got), rel_tol=1e-9)
    for name, t in targets.items():
        assert abs(sum(r.size * r.copies for r in got if r.source == name) - t.target) <= 41
        assert t.target <= 2 * t.source_size
    again = mixing.mix(spark, docs.repartition(3), F.array("source"))[0].select("doc_id", "source", "size", "copies").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.taken_documents(spark, docs.limit(0)).count() == 0


def test_flow_over_shared_documents():
    # 100 words belong to both sources: the cheapest full flow uses all documents once before any is repeated.
    assert mixing.route([(100, ["a", "b"]), (50, ["a"]), (30, ["b"])], {"a": 90, "b": 90}, 2) == [100, 50, 30]
    assert sum(mixing.route([(10, ["a"]), (10, ["a", "b"]), (5, ["b"])], {"a": 30, "b": 15}, 2)) == 45
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}, 210, (3, 1, 2), 1, 2) == {"a": 20, "b": 190 / 3, None: 380 / 3}


def test_fingerprints(spark):
    rng = random.Random(8)
    long = sentence(rng, 300)
    texts = [(1, long), (2, long), (3, long.upper()), (4, long[: len(long) // 2] + sentence(rng, 150)), (5, sentence(rng, 300)), (6, None), (7, ""), (8, " "), (9, "one")]
    got = {r.doc_id: r.print for r in fingerprints.fingerprints(documents(spark, texts, term="x"), "text").collect()}
    assert got[1] == got[2] == got[3] and got[6] == got[7] == got[8] == 0 != got[9]

    def bits(a, b):
        return ((got[a] ^ got[b]) & ((1 << 64) - 1)).bit_count()
    assert 0 < bits(1, 4) < bits(1, 5)
    prints = [rng.getrandbits(63) for _ in range(40)]
    prints += [p ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for p in prints[:30] for _ in range(3)]
    prints = sorted(set(prints))
    links = fingerprints.near_prints(spark.createDataFrame([(p,) for p in prints], "print bigint"), 2).collect()
    assert {(a, b) for a, b in links} == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}


def test_token_counts_of_pieces_equal_whole_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(9)
    glue = [" ", " ", " ", "  ", "\n", " \n ", "\t", "'re ", "<|endoftext|>", "...", "é", "漢字", " 12", " "]
    texts = [(i, "".join(rng.choice(WORDS) + rng.choice(glue) for _ in range(rng.choice([0, 3, 50, 900])))) for i in range(60)]
    texts += [(None, None), (61, ""), (62, "x" * 5000), (63, " " * 3000 + "a"), (63, " " * 3000 + "a"), (64, "ab" * 900 + " end" * 400), (65, " a b"), (66, "a b ")]
    whole = tokenizers.Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in texts]
    got = token_counts.count_tokens(spark, documents(spark, texts, row="x"), path, piece=400, overlap=120).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_languages(spark):
    rng = random.Random(10)
    made = {"en": "the of and river stone quiet lamp morning".split(), "de": "über grün Kühe laufen schön und nicht zwölf".split()}
    texts = [(i, " ".join(rng.choice(made[lang]) for _ in range(80)), lang) for i in range(40) for lang in made]
    examples = spark.createDataFrame([*texts, (1, None, "fr"), (2, "x", None)], "doc_id int, text string, lang string")
    both = " ".join(rng.choice(made["en"]) for _ in range(120)) + " " + " ".join(rng.choice(made["de"]) for _ in range(60))
    asked = [(1, texts[0][1]), (2, texts[1][1]), (3, None), (4, "12 !"), (5, ""), (6, both), (None, "river")]
    docs = documents(spark, asked, lang="xx", score="y").drop("score")
    got = {r.doc_id: r for r in language_mix.languages(spark, docs, examples).collect()}
    assert [got[i].lang_pred for i, _ in asked] == ["en", "de", "und", "und", "und", "en", "en"]
    assert set(got[6].languages) == {"en", "de"} and 0.55 < got[6].score < 0.8 and set(got[1].languages) == {"en"}
    assert {r.lang_pred for r in language_mix.languages(spark, docs, examples.limit(0)).collect()} == {"und"}


def test_languages_do_not_depend_on_neighbours():
    rng = np.random.default_rng(10)
    likelihoods = rng.normal(-9, 3, (language_mix.GROUPS, 4)).astype(np.float32)
    texts = [*"abcdefghijklmnopqrst", "", "uv", "w"]
    together = language_mix._shares(pa.array(texts), likelihoods)
    assert all((language_mix._shares(pa.array([t]), likelihoods)[0] == s).all() for t, s in zip(texts, together, strict=True))
    # The second language explains no more than the first, but the third does.
    likelihoods = np.full((language_mix.GROUPS, 3), -9, np.float32)
    a, c = (language_mix._groups(np.frombuffer(t, np.uint8), np.array([0, 3]))[0] for t in (b"aaa", b"ccc"))
    likelihoods[a], likelihoods[c] = (-1, -1.001, -9), (-9, -9, -1)
    assert language_mix._shares(pa.array(["a" * 480 + "c" * 96]), likelihoods)[0, 2] > 0.1


def test_repeated_passages(spark):
    rng = random.Random(11)
    passage = sentence(rng, 60)
    fresh = [" ".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(60)) for _ in range(6)]
    texts = [(3, fresh[0] + " " + passage + " " + fresh[1]), (9, fresh[2] + "é " + passage + fresh[3]), (4, fresh[4]), (5, None), (6, ""), (None, fresh[5]), (None, fresh[5])]
    got = chunk_dedup.without_repeats(spark, documents(spark, texts, ends="x")).collect()
    by_id = {r.doc_id: r for r in got if r.doc_id}
    assert len(got) == len(texts) and by_id[3].text == texts[0][1] and by_id[4].text == fresh[4] and by_id[5].text is None
    assert by_id[9].n_removed > 150 and {r.doc_id for r in by_id[9].repeats} == {3} and fresh[2] in by_id[9].text
    for r in by_id[9].repeats:
        assert texts[1][1].encode()[r.start:r.start + r.length].decode() in texts[0][1]
    assert [r.text for r in got if r.doc_id is None] == [fresh[5]] * 2
    twice = chunk_dedup.without_repeats(spark, documents(spark, texts + texts)).collect()
    assert sorted(map(str, twice)) == sorted(map(str, got + got))
    data = passage.encode()
    alone, moved = chunk_dedup.borders([data])[0], chunk_dedup.borders([b"", b"x" * 101 + data + b"y"])[1] - 101
    assert set(alone[(alone > 40) & (alone < len(data) - 40)]) == set(moved[(moved > 40) & (moved < len(data) - 40)])


def test_only_whole_characters_are_cut(spark):
    rng = random.Random(31)
    letters = "абвгдежзийклмнопрстуфхцчшщыэюя€😀"

    def phrase(n):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(n))

    passages = [phrase(60) for _ in range(5)]
    texts = [(i, " ".join([phrase(20), rng.choice(passages), phrase(20)])) for i in range(80)]
    cut = 0
    for r in chunk_dedup.without_repeats(spark, documents(spark, texts)).collect():
        data, at, kept = texts[r.doc_id][1].encode(), 0, []
        for span in r.repeats:
            kept.append(data[at:span.start].decode())
            at = span.start + span.length
        assert r.text == "".join([*kept, data[at:].decode()])
        cut += r.n_removed > 0
    assert cut == 75


def test_pseudonyms_keep_formats_and_links(spark):
    key = b"made up for this test"
    samples = {"card": "4111 1111 1111 1111", "phone": "+1 (988) 555-2485", "date": "2021-02-28", "ip": "10.2.3.254", "email": "jo.doe7@mail.example.com", "ssn": "123-45-6789"}
    for kind, value in samples.items():
        (text, n), (other, _) = pseudonyms.replaced(f"see {value}, then", key), pseudonyms.replaced(f"({value})", key)
        new = text[4:-6]
        assert n == 1 and new != value and other == f"({new})", kind
        assert re.sub(r"\d", "9", re.sub("[a-z]", "a", new)) == re.sub(r"\d", "9", re.sub("[a-z]", "a", value)) or kind == "ip"
        assert pseudonyms.replaced(f"see {value}, then", b"other key")[0] != text
    assert pseudonyms.luhn(re.sub(r"\D", "", pseudonyms.replaced(samples["card"], key)[0]))
    for text in ["version 2021-02-30", "1999 was 12.5 times", "no data", "call 12", "order 4111111111111112", "order 4111 1111 1111 1112."]:
        assert pseudonyms.replaced(text, key) == (text, 0)
    for text in ["size 1920 1080 2160 px", "v 1.2.3.4", "version 10.2.3.254", "call 12 34", "since 123-456-7890", "rooms 20 30 4000 and 50.100.2000"]:
        assert pseudonyms.replaced(text, key) == (text, 0)
    for text in ["Tel. 030 1234 567", "(212) 555-0187", "212-555-0187", "+44 20 7946 0018", "3782 822463 10005", "+1 (826) 555-4081 190.137.223.204"]:
        new, n = pseudonyms.replaced(text, key)
        assert n == 1 + text.endswith("204") and new != text and re.sub(r"\d+", "9", new) == re.sub(r"\d+", "9", text)
    card = pseudonyms.replaced(samples["card"], key)[0]
    assert pseudonyms.replaced(f"order 2345 {samples['card']}, 2021-02-30", key) == (f"order 2345 {card}, 2021-02-30", 1)
    assert sorted(pseudonyms.permuted(i, 100, key, "x") for i in range(100)) == list(range(100))
    # A secret made up for this test.
    (small, n), (capital, m) = pseudonyms.replaced("token = 00c0ffee00c0ffee00", key), pseudonyms.replaced("TOKEN = 00C0FFEE00C0FFEE00", key)
    assert n == m == 1 and small != "token = 00c0ffee00c0ffee00" and capital == small.upper()
    docs = documents(spark, [(1, "a 4111111111111111"), (2, None), (None, ""), (1, "a 4111111111111111")], row="r", new="s")
    got = pseudonyms.pseudonymised(docs, key).collect()
    assert [r.n_replaced for r in got] == [1, 0, 0, 1] and got[0] == got[3] and got[1].text is None and got[0].new == "s"


def test_quality_of_held_out_documents(spark):
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(900):
        kind = i % 3  # good, shouted, rude
        text = sentence(rng, 60)
        text = text.upper() if kind == 1 else text + " " + rng.choice(["grumble", "grumbling", "grumbler"]) if kind == 2 else text
        rows.append((i, text, "s" + str(i % 4), "en", "x"))
        labels += [(i, int(kind != 1), int(kind == 2))] if i < 700 else []
    rows += [(None, None, None, None, None), (901, "", None, "en", "x"), (3, "again", "s1", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, slots string")
    labels = spark.createDataFrame([*labels, (5, None, None), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    got = cotraining.score(spark, docs, labels).collect()
    unseen = [r.keep == (r.doc_id % 3 == 0) for r in got if r.doc_id and 700 <= r.doc_id < 900]
    assert len(got) == len(rows) and sum(unseen) / len(unseen) >= 0.95
    kept = cotraining.good_documents(spark, docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() == len(rows)


def test_every_document_without_a_label_teaches_the_classifiers(spark):
    rng = random.Random(13)
    rows = [(i, sentence(rng, 9) + (" clear" if i % 2 else " murky"), "ab"[i % 2], "en") for i in range(12000)]
    labels = [(i, i % 2, 0) for i in range(11976)]
    rows = [(i, text + " zonk" if i >= len(labels) and i % 2 == 0 else text, *page) for i, text, *page in rows]
    docs = spark.createDataFrame([*rows, (20001, "river zonk", None, None), (20002, "river plum", None, None)], "doc_id bigint, text string, source string, lang string")
    scored = cotraining.score(spark, docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    scores = {r.doc_id: r.text_score for r in scored.where("doc_id > 20000").collect()}
    assert scores[20001] < scores[20002]
