"""Filter URLs by many pattern rules, of which each URL tries only the few that can match."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import read_table

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs whose host is ``host`` or a subdomain and whose path starts with ``path``.

    With ``word`` set instead, the rule is for URLs with that word in their host.
    """

    verdict: str
    host: str = ""
    path: str = ""
    word: str = ""

    @property
    def regex(self) -> str:
        """Pattern for a URL's host and path, written together."""
        if self.word:
            return rf"[^/]*(?<![a-z0-9]){re.escape(self.word)}(?![a-z0-9])"
        return rf"(?:[^/]*\.)?{re.escape(self.host)}(?=/|\Z){re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every matching URL has; the last one of an open-ended path may go on, so it doesn't count."""
        text = (self.word or self.host + self.path).lower()
        ends = len(text) if not self.path else len(text.rstrip("abcdefghijklmnopqrstuvwxyz0123456789"))
        return re.findall(TOKEN, text[:ends])


#: Site and section rules of the crawl.
SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

#: Words in a host that mark advertising, tracking, gambling and adult sites.
BLOCKED_HOST_WORDS = ("ad", "ads", "adserver", "banner", "casino", "poker", "porn", "track", "tracker", "xxx")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def rule_index(urls: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, list[UrlRule]]:
    """The rules by the one of their tokens that the fewest URLs of the table have; ``""`` holds those without any.

    The tokens are counted over all URLs in one pass; a count for each rule
    token is all that reaches the driver.
    """
    words = sorted({token for rule in rules for token in rule.tokens})
    counts = defaultdict(int)
    if words:
        own = F.array_intersect(F.regexp_extract_all(F.lower("url"), F.lit(f"({TOKEN})")), F.lit(words))
        for row in urls.select(F.explode(own).alias("token")).groupBy("token").count().collect():
            counts[row.token] = row["count"]
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts[t], t), default="")].append(rule)
    return dict(index)


def judged_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = SITE_RULES,
    blocked_words: tuple[str, ...] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """``pages`` with ``host, path, rule`` and ``verdict`` (``allow`` or ``block``) of each ``url``.

    The longest site rule that fits decides and is named in ``rule``.  Without
    one, ``rule`` is null and a URL is blocked if its host has a blocked word,
    else allowed.  A null URL, or one without ``://``, has an empty host and path
    and is allowed.  Columns of these names are replaced; all rows are kept.

    A URL's tokens fetch the rules indexed under them, and only those run their
    regular expressions.
    """
    index = rule_index(pages, (*rules, *(UrlRule("block", word=word) for word in blocked_words)))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        compiled = {token: [(re.compile(r.regex), r) for r in found] for token, found in index.items()}

        def one(url: str | None) -> tuple[str, str, str | None, str]:
            host, path = split_url(url)
            where = host + path
            tokens = {"", *re.findall(TOKEN, where.lower())}
            fits = [rule for t in tokens for regex, rule in compiled.get(t, ()) if regex.match(where)]
            sites = [rule for rule in fits if not rule.word]
            if sites:
                best = max(sites, key=lambda r: (len(r.host + r.path), r.host, r.verdict))
                return host, path, best.host + best.path, best.verdict
            return host, path, None, "block" if fits else "allow"

        return pd.DataFrame([one(url) for url in urls], columns=["host", "path", "rule", "verdict"])

    others = [pages[c] for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.select(*others, judge("url").alias("judged")).select(*others, "judged.*")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block the URL of every row of ``pages``."""
    return judged_urls(read_table(spark, root, "pages").select("page_id", "url")).drop("url")
