"""Judge URLs by host and path rules, and by a weighted vocabulary of suspect terms.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over host and path. A
term counts only between boundaries, that is, where no letter or digit touches it. One strict
term rejects a URL; soft terms reject it when enough different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.lake import table_scan

# Terms that mark adult, gambling, drug or spam sites on their own.
STRICT = ("adult", "blackjack", "camgirls", "casino", "escorts", "hentai", "hookup", "milf", "nude", "phishing", "porn",
          "porno", "roulette", "sex", "slots", "spam", "viagra", "warez", "xxx")
# Terms that ordinary sites use too; several together mark such a site.
SOFT = ("ads", "bet", "bets", "betting", "bonus", "cheap", "clicks", "crack", "discount", "download", "farm", "free",
        "girls", "hot", "jackpot", "keygen", "loan", "loans", "pharmacy", "pills", "poker", "popup", "replica", "serial",
        "singles", "torrent", "track", "tracker", "win", "winner")
SOFT_NEEDED = 2

# Host with its subdomains, start of the path, verdict.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def vocabulary(strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, weight in ((soft, 1), (strict, SOFT_NEEDED)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def suspect_weight(terms: ahocorasick.Automaton, text: str) -> int:
    """Total weight of the different terms that stand in ``text`` as words of their own."""
    found = {}
    for end, (term, weight) in terms.iter(text):
        start = end - len(term) + 1
        if not (text[start - 1:start].isalnum() or text[end + 1:end + 2].isalnum()):
            found[term] = weight
    return sum(found.values())


def _parts(url: Column) -> tuple[Column, Column]:
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def filter_urls(pages: DataFrame, url_col: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES,
                strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``weight`` of suspect terms.

    The longest rule that fits decides; without one, ``block`` if the terms weigh 2 or more. The
    vocabulary applies to host and path in lower case. A null URL, or one without ``://``, has an
    empty host and path and is allowed. Input columns named like a result are replaced.
    """
    host, path = _parts(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path})
    rule = verdict = F.lit(None).cast("string")
    for name, start, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)

    @F.pandas_udf("int")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = vocabulary(strict, soft)
        for part in texts:
            yield part.map(lambda text: suspect_weight(terms, text)).astype("int32")

    judged = pages.withColumns({"rule": rule, "weight": weigh(F.lower(F.concat("host", "path")))})
    return judged.withColumn("verdict", F.coalesce(verdict, F.when(F.col("weight") >= SOFT_NEEDED, "block").otherwise("allow")))


def url_filter_table(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on each page's URL."""
    pages = table_scan(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "weight")
