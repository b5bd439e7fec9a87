"""Verdicts on URLs: rules kept by hand decide first, rules mined from their decisions judge the rest.

Hand-kept rules name a host, with its subdomains, and the start of a path.  The URLs that they
decide are labels: Spark's FP-growth finds the combinations of URL tokens that go with one
verdict.  Combinations that are common and sure enough become rules of their own, unless a part
of the combination says the same at least as surely.  To judge a URL, its tokens are looked up
in an inverted index of these rules.

Tokens are the ends of the host (``host:example.org``), its labels (``name:blog``), the path's
segments with digits left out (``path1:en``, ``path:item-#.html``) and the query's keys.  Only tokens
of at least ``min_support`` of the labelled URLs can be in a rule, so the number of rules does not grow
with the data.  However many tokens a URL has, all of them count: left out are only combinations that
cannot be surer than a part of them.  The search can take long where labelled URLs share dozens of tokens
that come in ever other selections and with both verdicts, since each frequent selection is then looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.rows import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9


class HandRule(NamedTuple):
    """A verdict on a host, its subdomains included, and all paths that start with ``path``."""
    host: str
    path: str
    verdict: str


class MinedRule(NamedTuple):
    """A verdict on URLs with all these tokens."""
    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float

    @property
    def text(self) -> str:
        return " + ".join(sorted(self.tokens))


HAND_RULES = (
    HandRule("org", "/", "allow"),
    HandRule("example.org", "/es/", "block"),
    HandRule("example.org", "/en/1", "block"),
    HandRule("com", "/fr/", "allow"),
    HandRule("com", "/de/", "block"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict, with the hand-kept rule or the mined one that gave it."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, HAND_RULES)
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.mined_rule")


def judge_urls(rows: DataFrame, rules: Sequence[HandRule], min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, otherwise: str = "allow") -> DataFrame:
    """``rows`` and a struct ``judged``: host, path, rule, verdict, mined_rule; an own column ``judged`` is replaced.

    Of several hand-kept rules that fit, the longest decides.  A URL that none fits gets the verdict of the
    surest mined rule (then the most common one), or else ``otherwise``.  A null URL and one without ``://``
    have an empty host and path, which no rule fits.  Every row is judged by its URL alone: repeated rows
    stay and get the same verdict.  Without a labelled URL nothing is mined.
    """
    named = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.coalesce(rows["url"], F.lit("")).alias("url"))
    parts = named.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    seen = parts.withColumns({"by_hand": longest_fitting(rules, F.col("host"), F.col("path")), "tokens": url_tokens()})
    labelled = seen.where("by_hand is not null").select("tokens", "by_hand.verdict")
    mined = mine_rules(labelled, min_support, min_confidence)
    by_rule = lookup(mined, otherwise)(F.when(F.col("by_hand").isNull(), F.col("tokens")))
    judged = F.struct("host", "path", F.col("by_hand.rule").alias("rule"),
                      F.coalesce("by_hand.verdict", "by_tokens.verdict").alias("verdict"), F.col("by_tokens.mined_rule").alias("mined_rule"))
    return seen.withColumn("by_tokens", by_rule).select(*[F.col("row").getField(c).alias(c) for c in rows.columns if c != "judged"],
                                                         judged.alias("judged"))


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_fitting(rules: Sequence[HandRule], host: Column, path: Column) -> Column:
    """Rule (host and path) and verdict of the longest rule that fits, else null; of equal lengths, the one with more host."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens() -> Column:
    """The distinct tokens of the columns ``host``, ``path`` and ``url``."""
    return F.expr(r"""array_distinct(concat(
        transform(filter(split(host, '[.]'), x -> x != ''), x -> concat('name:', x)),
        transform(filter(array(regexp_extract(host, '[^.]+$', 0), regexp_extract(host, '[^.]+[.][^.]+$', 0)), x -> x != ''), x -> concat('host:', x)),
        transform(filter(split(path, '/'), x -> x != ''),
                  (x, i) -> concat(if(i = 0, 'path1:', 'path:'), regexp_replace(x, '[0-9]+', '#'))),
        transform(regexp_extract_all(url, '[?&]([^=&#?]+)=', 1), x -> concat('query:', x))))""")


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> list[MinedRule]:
    """Rules from ``tokens`` and ``verdict``.

    The rows that come to the driver are frequent tokens and combinations: their number depends on the
    support asked for, not on the number of URLs.
    """
    verdicts = {r["verdict"]: r["n"] for r in labelled.groupBy("verdict").agg(F.count("*").alias("n")).collect()}
    n = sum(verdicts.values())
    if not n:
        return []
    kinds = sorted(verdicts)
    # Tokens of the same URLs have the same sum of hashes.
    tokens = labelled.select("verdict", F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(20)").alias("url"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("n"), F.sum("url").alias("urls"), *[
        F.count_if(F.col("verdict") == v).alias(f"n{i}") for i, v in enumerate(kinds)]).where(F.col("n") >= min_support * n).collect()
    rules, together = [], defaultdict(list)
    for row in counts:
        agreeing = {v: row[f"n{i}"] for i, v in enumerate(kinds)}
        if row["n"] in (n, *agreeing.values()):
            # A token of one verdict only is as sure alone as in any combination; one that all URLs have adds nothing to any.
            rules += [MinedRule(frozenset([row["token"]]), v, sureness(a, a / row["n"]), a / n) for v, a in agreeing.items() if a and a >= min_support * n]
        else:
            together[row["n"], row["urls"]].append(row["token"])
    rules += combined(labelled, {min(same): same for same in together.values()}, n, min_support, min_confidence)
    return [r for r in rules if r.confidence >= min_confidence]


def combined(labelled: DataFrame, together: dict[str, list[str]], n: int, min_support: float, min_confidence: float) -> list[MinedRule]:
    """Rules of one token or more from ``together``: tokens that always come together, under one of them.

    That one stands for all in the search, since two of them say no more than one.
    """
    if not together:
        return []
    known = F.array_intersect("tokens", F.array(*map(F.lit, sorted(together))))
    items = labelled.select(F.concat(known, F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).collect()
    rules = [MinedRule(frozenset(r["antecedent"]), r["consequent"][0].removeprefix("verdict:"), sureness(r["support"] * n, r["confidence"]), r["support"])
             for r in found]
    return [r._replace(tokens=frozenset(each)) for r in pruned([r for r in rules if r.confidence >= min_confidence])
            for each in product(*[together[t] for t in r.tokens])]


def sureness(agreeing: float, confidence: float) -> float:
    """Confidence as if one more URL had agreed and one had not, so that a few URLs alone make no rule."""
    return (agreeing + 1) / (agreeing / confidence + 2)


def pruned(rules: list[MinedRule]) -> list[MinedRule]:
    """The rules without those that a part of their tokens makes needless: same verdict, as sure."""
    kept: dict[tuple, list[MinedRule]] = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (len(r.tokens), sorted(r.tokens))):
        parts = (part for t in rule.tokens for part in kept.get((t, rule.verdict), ()) if part.tokens < rule.tokens)
        if all(part.confidence < rule.confidence for part in parts):
            kept[min(rule.tokens), rule.verdict].append(rule)
    return [rule for of_token in kept.values() for rule in of_token]


def inverted_index(rules: list[MinedRule]) -> dict[str, list[MinedRule]]:
    """Every rule under the one of its tokens that fewest rules have."""
    uses = reduce(lambda n, t: n | {t: n.get(t, 0) + 1}, (t for r in rules for t in r.tokens), {})
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (uses[t], t))].append(rule)
    return dict(index)


def surest(index: dict[str, list[MinedRule]], tokens) -> MinedRule | None:
    """The rule to apply to a URL with these tokens."""
    has = set(tokens)
    fitting = [r for t in has for r in index.get(t, ()) if r.tokens <= has]
    return max(fitting, key=lambda r: (r.confidence, r.support, r.text), default=None)


def lookup(rules: list[MinedRule], otherwise: str):
    """A function of a column of tokens: verdict and mined rule, nulls for null tokens."""
    index = inverted_index(rules)

    @F.pandas_udf("verdict string, mined_rule string")
    def judge(tokens: pd.Series) -> pd.DataFrame:
        found = [None if t is None else surest(index, t) for t in tokens]
        verdict = [None if t is None else r.verdict if r else otherwise for t, r in zip(tokens, found, strict=True)]
        return pd.DataFrame({"verdict": verdict, "mined_rule": [r.text if r else None for r in found]}, dtype=object)

    return judge
