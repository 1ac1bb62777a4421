"""Allow or block pages by their URLs, with a trie of rules over reversed host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import ship_package
from riverbed.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: Verdict, host and path of each rule for crawled pages.
PAGE_RULES = ((BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"), (ALLOW, "org", "/fr/"))

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

#: A URL's host and path.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: A path segment with the slash that ends it, or what follows the last slash.
SEGMENT = re.compile(r"[^/]*/|[^/]+")


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, in lower case (A-Z only); empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What lies between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


class Node:
    """A place in the trie: where each next label or segment leads, and the rules that end here.

    Segments end in a slash and labels hold none, so both share one table. A rule's path may end
    within a segment; that rest is kept by length, so that a lookup slices a segment once per length.
    """
    __slots__ = ("next", "rules")

    def __init__(self):
        self.next: dict[str, Node] = {}
        self.rules: dict[int, dict[str, tuple[str, str]]] = {}


class RuleTrie:
    """Rules by host labels from the last to the first, then by path segments.

    A rule fits its host and all subdomains where the path starts with the rule's path. Of the rules
    that fit, the longest wins (host and path together; at equal length that of the longer host). Of
    two rules with one host and path, the one that blocks wins.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = Node()
        # a later rule replaces an earlier one, so those that block come last
        for verdict, host, path in sorted(rules, key=lambda rule: rule[0] == BLOCK):
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a rule can allow or block, not {verdict!r}")
            host = host.translate(LOWER)
            segments = SEGMENT.findall(path)
            rest = segments.pop() if segments and not path.endswith("/") else ""
            node = self.root
            for step in [*labels(host), *segments]:
                node = node.next.setdefault(step, Node())
            node.rules.setdefault(len(rest), {})[rest] = (verdict, host + path)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and text of the rule that wins, or nothing if none fits."""
        best, node = None, self.root
        for label in [*labels(host), None]:
            for rule in self._along(node, path):
                if best is None or len(rule[1]) >= len(best[1]):
                    best = rule
            node = node.next.get(label)
            if node is None:
                break
        return best

    @staticmethod
    def _along(node: Node | None, path: str) -> Iterator[tuple[str, str]]:
        """Rules of one host that a path starts with."""
        segments = SEGMENT.finditer(path)
        while node is not None:
            found = next(segments, None)
            segment = found[0] if found else ""
            for length, rules in node.rules.items():
                if segment[:length] in rules:
                    yield rules[segment[:length]]
            node = node.next.get(segment) if segment.endswith("/") else None


def labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = ALLOW) -> DataFrame:
    """``page, host, path, rule, verdict``: the winning rule for the ``url`` of every row of ``pages``.

    ``page`` holds the row as it came. ``rules`` are ``(verdict, host, path)``. Every executor gets the
    trie once; it takes about a kilobyte a rule, and the rules come from the caller's memory. Where no
    rule fits, ``rule`` is null and the verdict is ``otherwise``. A null URL, or one without ``://``,
    has an empty host and path, which only a rule without either fits.
    """
    spark = pages.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("verdict string, rule string")
    def find(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) or (None, None) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["verdict", "rule"], dtype=object)

    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
                         host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return (parts.withColumn("found", find("host", "path"))
            .select("page", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")))


def without_blocked(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = ALLOW) -> DataFrame:
    """The rows of ``pages`` whose URL is allowed, with the columns they came with."""
    return judge(pages, rules, otherwise).where(F.col("verdict") == ALLOW).select("page.*")


def page_verdict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages``."""
    return judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), PAGE_RULES).select(
        "page.page_id", "host", "path", "rule", "verdict")


#: The same verdicts for rules that end in a slash, spelt out.
PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages),
rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/'))
SELECT p.page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.page_id, p.host, p.path
"""
