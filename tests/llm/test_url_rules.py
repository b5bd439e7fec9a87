"""Verdicts on URLs: hand-kept rules, mined rules and their index."""

from itertools import combinations

import pytest

from basketlens.llm.url_rules import HandRule, MinedRule, inverted_index, judge_urls, mine_rules, pruned, sureness, surest

RULES = (HandRule("org", "/", "allow"), HandRule("example.org", "/es/", "block"), HandRule("com", "/de/", "block"))


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://org", "org", "", None, "allow"),
    ("https://x.com/de/a://b.org/", "x.com", "/de/a://b.org/", "com/de/", "block"),
    ("//example.org/es/", "", "", None, "allow"),
    ("x://h?q/es", "h", "", None, "allow"),
    ("x://é.ORG/\n/z", "é.org", "/\n/z", "org/", "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_hand_kept_rules(spark, url, host, path, rule, verdict):
    rows = spark.createDataFrame([(url, "own")], "url string, judged string")
    found = judge_urls(rows, RULES).collect()
    assert [(r.judged.host, r.judged.path, r.judged.rule, r.judged.verdict) for r in found] == [(host, path, rule, verdict)]


def test_rules_are_learned_from_the_decided_urls(spark):
    decided = [f"http://s{i}.com/de/{i}" for i in range(40)] + [f"http://s{i}.org/fr/{i}" for i in range(40)]
    rows = spark.createDataFrame([(u,) for u in [*decided, "http://new.net/de/7", "http://new.net/fr/7", "http://new.net/other", None]], "url string")
    verdicts = {r.url: (r.judged.verdict, r.judged.mined_rule) for r in judge_urls(rows, RULES).collect()}
    assert verdicts["http://new.net/de/7"] == ("block", "path1:de")
    assert verdicts["http://new.net/fr/7"] == ("allow", "path1:fr")
    assert verdicts["http://new.net/other"] == verdicts[None] == ("allow", None)
    assert judge_urls(rows.limit(0), RULES).count() == 0


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    rows = [([t for j, t in enumerate("abcde") if i >> j & 1], "block" if i & 3 == 3 else "allow") for i in range(32)] * 5
    n, expected = len(rows), []
    for size in range(1, 6):
        for tokens in combinations("abcde", size):
            of = [v for has, v in rows if set(tokens) <= set(has)]
            for verdict in ("allow", "block"):
                agreeing = of.count(verdict)
                if agreeing / n >= 0.05 and sureness(agreeing, agreeing / len(of)) >= 0.8:
                    expected.append(MinedRule(frozenset(tokens), verdict, round(sureness(agreeing, agreeing / len(of)), 9), agreeing / n))
    found = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.8)
    assert {r._replace(confidence=round(r.confidence, 9)) for r in found} == set(pruned(expected))
    assert (frozenset("ab"), "block") in {r[:2] for r in found}


def test_tokens_of_long_urls_are_combined_too(spark):
    # "a" and "b" are in both verdicts' URLs, together only in blocked ones; each of the many others alone tells more about the verdict
    extra = [f"t{i:02}" for i in range(40)]
    rows = [(["a", "b", *extra], "block")] * 40 + [(["a"], "allow")] * 30 + [(["b"], "allow")] * 30 + [(extra, "allow")] * 10
    found = {r.tokens: r for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.9)}
    assert found[frozenset("ab")].verdict == "block"
    assert {frozenset(["a", t]) for t in extra} <= found.keys()
    assert max(map(len, found)) == 2


def test_index_finds_the_surest_rule():
    rules = [MinedRule(frozenset("ab"), "block", 0.95, 0.2), MinedRule(frozenset("b"), "allow", 0.9, 0.5), MinedRule(frozenset("cb"), "block", 0.99, 0.1)]
    index = inverted_index(rules)
    assert surest(index, ["a", "b"]).text == "a + b"
    assert surest(index, ["b", "x"]).verdict == "allow"
    assert surest(index, ["a", "b", "c", "b"]).text == "b + c"
    assert surest(index, ["a", "c"]) is None
