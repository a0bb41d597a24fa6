"""Filtering of web pages by their URL: host and path rules, then a weighted vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aircast.session import ensure_package_on_executors
from aircast.sources.tables import read_table

# Terms that reject a URL on their own.
STRICT_TERMS = ("adult", "casino", "casinos", "escort", "escorts", "gambling", "hentai", "malware", "milf", "nude", "nudes", "phishing",
                "poker", "porn", "porno", "sex", "sexcam", "viagra", "warez", "webcamgirls", "xxx")

# Terms that reject a URL only together.
SOFT_TERMS = ("ads", "affiliate", "banner", "bet", "bets", "betting", "bonus", "cheap", "cialis", "click", "coupon", "crack", "dating",
              "deal", "deals", "discount", "download", "farm", "free", "girls", "hot", "jackpot", "keygen", "loan", "loans", "lottery",
              "pharmacy", "pills", "popup", "promo", "replica", "seo", "slots", "spam", "torrent", "track", "tracker", "traffic", "win")

# Distinct soft terms that reject a URL.
SOFT_LIMIT = 2

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without a scheme."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleTable:
    """Rules (verdict, host, path start), found by the host's parent domains."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        self._paths: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, host, path in rules:
            self._paths.setdefault(host, []).append((path, host + path, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict."""
        best, at = None, 0
        while at >= 0:
            for start, rule, verdict in self._paths.get(host[at:], ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            at = host.find(".", at) + 1 or -1
        return best


@lru_cache(maxsize=8)
def _vocabulary(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            automaton.add_word(term, (term, is_strict))
    automaton.make_automaton()
    return automaton


def count_terms(url: str, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> tuple[int, int]:
    """Numbers of distinct strict and soft terms in a URL.

    A term counts only as a whole: no letter may stand before or after it.
    """
    lowered = url.translate(_LOWER)
    found = set()
    for last, (term, is_strict) in _vocabulary(strict, soft).iter(lowered):
        before = last - len(term)
        if (before < 0 or not lowered[before].isalpha()) and not lowered[last + 1:last + 2].isalpha():
            found.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in found)
    return n_strict, len(found) - n_strict


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Judge each row of ``pages`` by its ``url``.

    Adds ``host``, ``path``, ``rule`` (the longest of ``rules`` that fits the host
    or a parent domain and the start of the path, else null), ``n_strict`` and
    ``n_soft`` (distinct terms in host, path and the rest of the URL) and
    ``verdict``: the rule's, else ``block`` for one strict or ``soft_limit`` soft
    terms, else ``allow``.  A null URL, or one without a scheme, has an empty
    host and path; no rule fits it, and its terms decide (none for null).
    """
    ensure_package_on_executors(pages.sparkSession)
    added = ("host", "path", "rule", "verdict", "n_strict", "n_soft")
    kept = [f for f in pages.schema.fields if f.name not in added]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + ["host string", "path string", "rule string", "verdict string", "n_strict int", "n_soft int"])
    terms = tuple(strict), tuple(soft)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = RuleTable(rules)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, verdict = (host and table.find(host, path)) or (None, None)
                n_strict, n_soft = count_terms(url or "", *terms)
                if verdict is None:
                    verdict = "block" if n_strict or n_soft >= soft_limit else "allow"
                rows.append((host, path, rule, verdict, n_strict, n_soft))
            types = [pa.string()] * 4 + [pa.int32()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + columns, names=[*(f.name for f in kept), *added])

    return pages.select(*[f.name for f in kept]).mapInArrow(run, schema)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of all pages by the site rules and the vocabulary."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES)
