"""Periodic runs against a scan of every lag."""

import random

from basketlens.llm.periodic_runs import run_report, with_runs


def plain_runs(words: list[str]) -> list[tuple]:
    found, n = {}, len(words)
    for lag in range(1, n // 3 + 1):
        i = 0
        while i + lag < n:
            j = i
            while j + lag < n and words[j] == words[j + lag]:
                j += 1
            if j - i + lag >= max(24, 3 * lag):
                found.setdefault((i, j - i + lag), lag)
            i = max(j, i + 1)
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str]) -> str:
    dropped = {i for s, length, p in plain_runs(words) for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def some_words(rng: random.Random) -> list[str]:
    """Words from few or many kinds, with passages that repeat at once or later."""
    kinds, words = rng.choice([1, 2, 3, 30]), []
    while len(words) < 300:
        passage = [f"é{rng.randrange(kinds)}" for _ in range(rng.choice([1, 2, 5, 9, 17, 40]))] if rng.random() < 0.7 else words[:rng.randrange(60)]
        words += (passage * rng.choice([1, 3, 4, 9]))[:rng.randrange(1, 200)]
    return words


def test_equals_a_scan_of_every_lag(spark):
    rng = random.Random(11)
    texts = [some_words(rng) for _ in range(60)]
    docs = spark.createDataFrame([(i, rng.choice([" ", "\n \t", "\r\n"]).join(w), "x") for i, w in enumerate(texts)], "doc_id int, text string, runs string")
    found = {r.doc_id: r for r in with_runs(docs).collect()}
    for i, words in enumerate(texts):
        assert [tuple(r) for r in found[i].runs] == plain_runs(words)
        assert found[i].collapsed == collapsed(words)


def test_odd_texts(spark):
    phrase = "please try again later " * 7
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, " A" + " a" * 30, phrase, phrase, "w\u00a0x " * 24 + "end", "v " * 300_000]
    docs = spark.createDataFrame([(None if i == 3 else i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    runs = [([tuple(x) for x in r.runs], r.collapsed) for r in with_runs(docs).collect()]
    one = [(0, 28, 4)], "please try again later"
    assert runs == [([], ""), ([], ""), ([], ""), ([], "one"), ([], " ".join("a" * 23)), ([(0, 24, 1)], "a"), ([(1, 30, 1)], "A a"), one, one,
                    ([(0, 24, 1)], "w\u00a0x end"), ([(0, 300_000, 1)], "v")]
    assert run_report(docs).count() == len(texts)
    assert with_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    text = " ".join(["a b c d"] * 8 + ["x"] + ["e f"] * 16 + ["y"] + ["g h"] * 16)
    row = run_report(spark.createDataFrame([(1, text), (2, "plain")], "doc_id int, text string")).collect()
    assert tuple(row[0])[1:6] == (3, 33, 32, 2, 16000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
