"""URL filters: many pattern rules, of which each URL meets only a few.

Every rule is indexed by its rarest literal token. The tokens of a URL fetch the
rules indexed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import column

TOKEN = re.compile(r"[A-Za-z0-9]+")


class Rule(NamedTuple):
    """A regular expression searched for in ``host + path``; ``tokens`` are words that every match contains whole."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int = 0


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host, its subdomains and all paths starting with ``path``; the longest such rule wins."""
    pattern = rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    # The last word of a path may go on in the URL, so it isn't a whole token there.
    whole = path if not path or not path[-1].isalnum() else path[: TOKEN.search(path[::-1]).end() * -1]
    return Rule(host + path, verdict, pattern, tuple(t.lower() for t in TOKEN.findall(f"{host} {whole}")), len(host + path))


def word_rule(verdict: str, *words: str) -> Rule:
    """A rule for URLs holding the given words side by side, in either case."""
    return Rule("-".join(words), verdict, r"(?i)(?<![a-z0-9])" + r"[^a-z0-9]+".join(words) + r"(?![a-z0-9])", words)


# Words of link farms, shops for pills, casinos and adult sites, and of pages that are no content.
SPAM_RULES = tuple(
    word_rule("block", *words.split())
    for words in (
        "spam farm", "link farm", "cheap pills", "online pharmacy", "buy viagra", "viagra", "cialis", "casino",
        "poker", "free slots", "betting", "payday loans", "porn", "xxx", "adult dating", "escorts", "replica watches",
        "click here", "win prizes", "free ringtones", "torrent", "warez", "keygen", "wp login", "wp admin", "cgi bin",
    )
)


class RuleIndex:
    """Rules under their rarest token; rules without a token are always tried."""

    def __init__(self, rules: Sequence[Rule], counts: dict[str, int]):
        self.always = [i for i, r in enumerate(rules) if not r.tokens]
        self.under = defaultdict(list)
        for i, rule in enumerate(rules):
            if rule.tokens:
                self.under[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(i)
        self.rules, self.patterns = rules, [re.compile(r.pattern, re.S) for r in rules]

    def best(self, url: str) -> Rule | None:
        """The matching rule of most weight; of equals the one given first."""
        found = {*self.always}
        for token in TOKEN.findall(url.lower()):
            found.update(self.under.get(token, ()))
        fits = [i for i in found if self.patterns[i].search(url)]
        return self.rules[min(fits, key=lambda i: (-self.rules[i].weight, i))] if fits else None


def token_counts(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens stands: one count per token of the rules at most."""
    wanted = sorted({t for r in rules for t in r.tokens})
    words = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    counted = urls.select(F.explode(words).alias("t")).where(F.col("t").isin(wanted)).groupBy("t").count()
    return Counter({row["t"]: row["count"] for row in counted.collect()})


def judge_urls(pages: DataFrame, site_rules: Sequence[Rule], *, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge each URL: page_id, host, path, rule, verdict, pattern_rule.

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z lower-cased; the path goes on to ``?``, ``#`` or the end. The
    longest matching site rule decides and is named in ``rule``. Else the verdict is
    that of the first matching spam rule (in ``pattern_rule``), or allow. A null or
    relative URL has an empty host and path, matches no rule and is allowed.
    Repeated rows are judged alike.
    """
    raw = F.coalesce(column(pages, url).cast("string"), F.lit(""))
    rest = F.regexp_extract("url", r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(
        F.regexp_extract("rest", r"\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    parts = (
        pages.select(column(pages, page_id).alias("page_id"), raw.alias("url"))
        .select("page_id", rest.alias("rest"))
        .select("page_id", host.alias("host"), F.regexp_extract("rest", r"\A[^/?#]*([^?#]*)", 1).alias("path"))
    )
    rules = [*site_rules, *(r._replace(weight=-1) for r in SPAM_RULES)]
    index = RuleIndex(rules, token_counts(parts, rules))
    sites = {r.name for r in site_rules}

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = [index.best(h + p) for h, p in zip(frame["host"], frame["path"], strict=True)]
            frame["rule"] = [r.name if r and r.weight >= 0 else None for r in best]
            frame["verdict"] = [r.verdict if r else "allow" for r in best]
            frame["pattern_rule"] = [r.name if r and r.weight < 0 else None for r in best]
            yield frame

    assert len(sites) == len(site_rules), "site rules must differ"
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInPandas(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string, pattern_rule string"
    )
