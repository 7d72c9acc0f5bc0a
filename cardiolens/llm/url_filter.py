"""URL filter: host rules first, then a weighted vocabulary counted with Aho-Corasick.

A strict term rejects a URL by itself; soft terms reject it when several
different ones occur. A term counts only as a whole word of the URL, so
"essex" or "assassin" are not hits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One of these words rejects a URL.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "xvideos", "camgirls", "milf", "blowjob", "escorts", "spam")
#: Two different ones of these reject a URL.
SOFT_TERMS = (
    "adult", "sex", "nude", "casino", "poker", "betting", "jackpot", "viagra", "cialis", "warez", "torrent", "crack",
    "keygen", "dating", "bet", "bets", "free", "win", "cheap", "pills", "pharmacy", "loans", "ads", "track", "tracker",
)
SOFT_LIMIT = 2


class UrlVocabulary:
    """Counts strict and soft terms that stand between boundaries (anything but a letter or digit)."""

    def __init__(self, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS):
        self.automaton = ahocorasick.Automaton()
        for is_strict, terms in ((False, soft), (True, strict)):
            for term in terms:
                self.automaton.add_word(term.lower(), (term.lower(), is_strict))
        self.automaton.make_automaton()

    def hits(self, url: str | None) -> tuple[set[str], set[str]]:
        """The different strict and soft terms of a URL; none for null."""
        text = (url or "").lower()
        found: tuple[set[str], set[str]] = (set(), set())
        for end, (term, is_strict) in self.automaton.iter(text):
            begin = end + 1 - len(term)
            if not text[max(0, begin - 1) : begin].isalnum() and not text[end + 1 : end + 2].isalnum():
                found[0 if is_strict else 1].add(term)
        return found


def url_parts(url) -> tuple:
    """Host (A-Z lower-cased) and path of a URL column; both empty for null or a URL without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Judge every row's url.

    rules: (verdict, "host/path") pairs. A rule fits its host and all subdomains
    when the URL's path starts with the rule's path; the longest fitting rule
    decides. Without one, the vocabulary does: block on one strict or
    soft_limit different soft terms, else allow. Null and malformed URLs have
    an empty host and path, fit no rule, and are allowed unless terms occur.

    Result: page_id, host, path, rule, verdict, strict_hits, soft_hits.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = UrlVocabulary(strict, soft)
        for batch in batches:
            found = [vocabulary.hits(url) for url in batch["url"]]
            yield batch[["page_id", "host", "path"]].assign(strict_hits=[len(s) for s, _ in found], soft_hits=[len(s) for _, s in found])

    host, path = url_parts(F.col("url"))
    counted = pages.select("page_id", "url", host.alias("host"), path.alias("path")).mapInPandas(count, "page_id long, host string, path string, strict_hits int, soft_hits int")
    rule, verdict = F.lit(None).cast("string"), F.when((F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_limit), "block").otherwise("allow")
    for decision, pattern in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = pattern.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith("/" + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return counted.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "strict_hits", "soft_hits")
