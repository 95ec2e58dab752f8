"""Allow and block lists for web pages, by host and path prefix.

The rules form a trie over reversed host labels; every host node holds a second trie
over path segments. The trie is as large as the rule list, which the caller already
holds in memory, and is broadcast once. A url costs one walk down its own labels and
segments, however many rules there are.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


CRAWL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Keys of trie nodes that are not labels or segments.
_PATHS, _RULE, _PARTS = 0, 1, 2


def _segments(path: str) -> list[str]:
    """``/a/b`` -> ``['/', 'a/', 'b']``: closed segments keep their slash."""
    return re.findall(r"[^/]*/|[^/]+", path)


def build_trie(rules) -> dict:
    """Nested dictionaries; of an allow and a block rule with equal host and path, block holds."""
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        segments = _segments(rule.path)
        open_end = segments.pop() if segments and not segments[-1].endswith("/") else None
        for segment in segments:
            node = node.setdefault(segment, {})
        if open_end is not None:  # the rule ends inside a segment: any continuation fits
            node = node.setdefault(_PARTS, {}).setdefault(open_end, {})
        if node.get(_RULE, ("", ALLOW))[1] != BLOCK:
            node[_RULE] = (rule.host + rule.path, rule.verdict)
    return root


def _longest_path(node: dict, segments: list[str]):
    best = node.get(_RULE)
    for segment in segments:
        parts = node.get(_PARTS)
        if parts:
            ends = [part for part in parts if segment.startswith(part)]
            best = parts[max(ends, key=len)][_RULE] if ends else best
        node = node.get(segment)
        if node is None:
            break
        best = node.get(_RULE, best)
    return best


def match(trie: dict, host: str, path: str):
    """(rule text, verdict) of the longest fitting rule, or None.

    A longer host goes before a longer path.
    """
    best, node, segments = None, trie, _segments(path)
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            best = _longest_path(node[_PATHS], segments) or best
    return best


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(rows: DataFrame, rules, url: str = "url", default: str = ALLOW) -> DataFrame:
    """``rows`` with host, path, rule and verdict (columns of these names are replaced).

    A null url or one without ``://`` has an empty host and path and gets the default
    verdict, as does any url that no rule fits; its rule is null. Repeated rows are
    judged one by one; an empty table gives an empty result.
    """
    trie = rows.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [match(trie.value, h, p) or (None, default) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    judged = rows.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.drop("rule", "verdict").withColumn("_found", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every stored page's url under the crawl rules."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url"])
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
