"""Judge page addresses by host and path rules, then by a weighted vocabulary.

Strict terms reject an address alone; soft terms only when several different ones occur.
One Aho-Corasick pass finds all terms; a term counts only where no letter or digit touches it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that mark adult, gambling and piracy addresses on their own.
STRICT_TERMS = ("casino", "porn", "porno", "xxx", "sportsbook", "camgirls", "escorts", "warez", "viagra", "cialis")
# Terms that are harmless alone and telling in company.
SOFT_TERMS = (
    "adult", "bet", "bets", "betting", "bonus", "cheap", "crack", "dating", "free", "jackpot", "keygen",
    "loan", "loans", "pills", "poker", "sex", "sexy", "slots", "torrent", "win",
)


# Text of a vocabulary that every task can hold as an automaton.
VOCABULARY_BYTES = 16 << 20


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def read_vocabulary(terms: DataFrame, term_col: str = "term", strict_col: str = "strict") -> tuple[list[str], list[str]]:
    """Strict and soft terms of a maintained table, for ``judge_urls``.

    Terms are trimmed, lower-cased and counted once; one that is listed as both is strict, null
    strictness is soft, and empty or null terms are left out. Every task holds the whole
    vocabulary, so one of over ``VOCABULARY_BYTES`` is refused.
    """
    term = F.lower(F.trim(F.col(term_col)))
    rows = terms.groupBy(term.alias("term")).agg(F.max(F.coalesce(F.col(strict_col), F.lit(False))).alias("strict")).where("term != ''")
    held = rows.agg(F.coalesce(F.sum(F.octet_length("term")), F.lit(0))).first()[0]
    if held > VOCABULARY_BYTES:
        raise ValueError(f"the vocabulary holds {held} bytes of terms; tasks can hold {VOCABULARY_BYTES}")
    listed = sorted(tuple(r) for r in rows.collect())
    return [t for t, strict in listed if strict], [t for t, strict in listed if not strict]


def term_finder(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        found.add_word(term.lower(), (term.lower(), True))
    found.make_automaton()
    return found


def terms_in(finder: ahocorasick.Automaton, url: str) -> tuple[set[str], set[str]]:
    """Different strict and soft terms of ``url`` that no letter or digit touches."""
    strict: set[str] = set()
    soft: set[str] = set()
    low = url.lower()
    for end, (term, is_strict) in finder.iter(low) if len(finder) else ():
        start = end - len(term)
        if (start < 0 or not low[start].isalnum()) and (end + 1 == len(low) or not low[end + 1].isalnum()):
            (strict if is_strict else soft).add(term)
    return strict, soft


def longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Struct (size, text, verdict) of the longest rule that fits, or null; rules are a short, fixed list."""
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.text)).alias("size"), F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    nothing = F.lit(None).cast("struct<size:int,text:string,verdict:string>")
    return F.array_max(F.array(nothing, *fits))


def judge_urls(
    pages: DataFrame,
    url_col: str = "url",
    rules: Iterable[Rule] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms`` and ``soft_terms`` to ``pages``.

    The longest fitting rule decides; without one, an address is blocked for one strict term
    or for ``soft_limit`` different soft ones. Null and malformed addresses have an empty host
    and path, fit no rule and are judged by their terms, so a null one is allowed. Columns of
    the names above are replaced.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("strict array<string>, soft array<string>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = term_finder(strict, soft)
        for urls in batches:
            hits = [terms_in(finder, u or "") for u in urls]
            yield pd.DataFrame({"strict": [sorted(a) for a, _ in hits], "soft": [sorted(b) for _, b in hits]})

    by_terms = F.when((F.size("strict_terms") > 0) | (F.size("soft_terms") >= soft_limit), "block").otherwise("allow")
    return (
        pages.withColumn("strict_terms", terms(F.col(url_col)))
        .withColumn("soft_terms", F.col("strict_terms.soft"))
        .withColumn("strict_terms", F.col("strict_terms.strict"))
        .withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("verdict", F.coalesce(F.col("rule.verdict"), by_terms))
        .withColumn("rule", F.col("rule.text"))
    )
