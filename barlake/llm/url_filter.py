"""Allow and block lists for urls, looked up in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.tables import read_table

MAX_RULE_CHARS = 64_000_000
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DEFAULT_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
                 ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


class UrlTrie:
    """Rules by reversed host labels, then by path segments.

    A rule fits its host and every subdomain when the url's path starts with
    the rule's path. Of the fitting rules the one with the most characters
    wins; between equally long ones the longer host, then ``block``.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.hosts: dict = {}
        for host, path, verdict in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {verdict!r}")
            host = (host or "").translate(LOWER)
            path = path or ""
            if path and not path.startswith("/"):
                raise ValueError(f"a rule's path starts with a slash: {path!r}")
            node = self.hosts
            for label in reversed(host.split(".")) if host else ():
                node = node.setdefault(label, {})
            # The last segment of a rule may end inside a segment of the url, so it is kept apart as a prefix.
            *whole, tail = path.split("/")[1:] or [None]
            node = node.setdefault("/", {})
            for segment in whole:
                node = node.setdefault("/" + segment, {})
            tails = node.setdefault("", {})
            entry = (len(host) + len(path), len(host), verdict == "block", host + path, verdict)
            tails[tail] = max(entry, tails.get(tail, entry))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule's text and verdict, or None."""
        best = None
        segments = path.split("/")[1:]
        node = self.hosts
        labels = host.split(".")[::-1]
        for depth in range(len(labels) + 1):
            if "/" in node:
                best = self._walk(node["/"], segments, best)
            if depth == len(labels) or labels[depth] not in node:
                break
            node = node[labels[depth]]
        return best and best[3:]

    @staticmethod
    def _walk(node: dict, segments: list[str], best: tuple | None) -> tuple | None:
        for depth in range(len(segments) + 1):
            tails = node.get("", {})
            if depth < len(segments):
                segment = segments[depth]
                fits = [tails[segment[:n]] for n in {len(t) for t in tails if t is not None} if segment[:n] in tails]
            else:
                fits = []
            if None in tails:
                fits.append(tails[None])
            best = max([*fits, *([best] if best else [])], default=None)
            if depth == len(segments) or "/" + segments[depth] not in node:
                break
            node = node["/" + segments[depth]]
        return best


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and the path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    cut = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    rest = rest[:cut]
    slash = rest.find("/")
    host, path = (rest, "") if slash < 0 else (rest[:slash], rest[slash:])
    return host.translate(LOWER), path


def judge_urls(rows: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` are (host, path, ``allow`` or ``block``). The trie is broadcast,
    so the rule list may hold at most ``MAX_RULE_CHARS`` characters. Null urls
    and urls without ``://`` have an empty host and path; without a fitting
    rule ``rule`` is null and the verdict is ``default``. Columns of these four
    names that ``rows`` already has are replaced.
    """
    rules = list(rules)
    if sum(len(host or "") + len(path or "") for host, path, _ in rules) > MAX_RULE_CHARS:
        raise ValueError(f"the rule list exceeds {MAX_RULE_CHARS} characters")
    trie = rows.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            out = []
            for address in urls:
                host, path = split_url(address)
                out.append((host, path, *(trie.value.find(host, path) or (None, default))))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])

    judged = judge(F.col(url))
    names = ["host", "path", "rule", "verdict"]
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in names]
    return rows.select(*kept, judged.alias("_judged")).select(
        *kept, *[F.col(f"_judged.{n}").alias(n) for n in names])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the default rule list."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, DEFAULT_RULES).select("page_id", "host", "path", "rule", "verdict")
