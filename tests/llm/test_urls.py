"""Verdicts on page addresses against a plain version that tries every rule and term."""

import random
import re

import pytest

from coldledger.llm import url_filter
from coldledger.llm.url_filter import Rule, judge_urls, read_vocabulary

RULES = (Rule("allow", "org"), Rule("block", "shop.org", "/en/"), Rule("allow", "www.shop.org", "/en/"), Rule("block", "net", "/a"))
STRICT, SOFT = ("casino", "warez"), ("free", "win", "bonus")
ODD_URLS = [
    None, "", "://", "no address", "http://", "casino", "HTTP://WWW.Shop.ORG/en/x?free#win", "http://org/", "http://xorg/en/",
    "http://shop.org/en", "http://shop.org?/en/", "a://b://casino.net/a", "http://x.net#/a", "http://x.de/free/free", "http://x.de/\n/win-free",
    "http://x.de/" + "abc/" * 50_000 + "casino",
]


def plain(url):
    _, _, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = host.lower()
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.text), default=None)
    words = set(re.split("[^a-z0-9]+", (url or "").lower()))
    bad = words & set(STRICT) or len(words & set(SOFT)) >= 2
    return host, path, rule and rule.text, rule.verdict if rule else "block" if bad else "allow"


def test_verdicts(spark):
    draw = random.Random(4)
    parts = ["http://", "www.", "shop.", "org", "net", "/", "/en/", "/a", "?", "#", "-", "casino", "free", "win", "bonus", "x"]
    urls = [*ODD_URLS, *["http://" + "".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(600)]]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    judged = judge_urls(pages, rules=RULES, strict=STRICT, soft=SOFT)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("false"), rules=RULES).count() == 0


def test_vocabulary_from_a_table(spark, monkeypatch):
    rows = [("Casino ", True), ("win", None), ("free", False), ("free", True), ("", True), (None, True), ("win", False)]
    terms = spark.createDataFrame(rows, "term string, strict boolean")
    assert read_vocabulary(terms) == (["casino", "free"], ["win"])
    assert read_vocabulary(terms.where("false")) == ([], [])
    monkeypatch.setattr(url_filter, "VOCABULARY_BYTES", 5)
    with pytest.raises(ValueError, match="vocabulary"):
        read_vocabulary(terms)
