"""Allow and block lists for web addresses.

The rules form one trie: first the labels of the host from the right, then the segments of the
path. It is sent to every task once; its size is that of the rule list, which is checked.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """``host`` and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, text: str) -> Rule:
        """A rule written like ``example.org/en/``; the path begins at the first slash."""
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, not {verdict!r}")
        host, slash, rest = text.partition("/")
        return cls(verdict, host, slash + rest)


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nodes are dictionaries: a host label, or ``/`` and a path segment, leads to the next node.

    The key ``None`` holds the rules that end at a node, as (start of the next segment, rule).
    Of two rules for the same place, the blocking one is kept.
    """
    root: dict = {}
    for count, rule in enumerate(sorted(set(rules), key=lambda r: r.verdict), 1):
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules are too many to send to every task")
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.setdefault(label, {})
        *segments, start = rule.path.split("/")
        for segment in segments:
            node = node.setdefault("/" + segment, {})
        node.setdefault(None, {})[start] = rule
    return root


def longest_match(trie: dict, host: str, path: str) -> Rule | None:
    """The rule with the most host labels that fits, and of those the one with the longest path."""
    found = None
    node = trie
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        at = node
        for segment in path.split("/"):
            fitting = [s for s in at.get(None, ()) if segment.startswith(s)]
            if fitting:
                found_here = at[None][max(fitting, key=len)]
                if found is None or (len(found_here.host), len(found_here.path)) > (
                        len(found.host), len(found.path)):
                    found = found_here
            if (at := at.get("/" + segment)) is None:
                break
    return found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rule`` is the longest rule that fits, written as host and path; where none fits it is NULL
    and the verdict is ``default``. A NULL address or one without ``://`` has an empty host and
    path. Columns that have the new names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie.value, h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [r and r.host + r.path for r in found],
                             "verdict": [r.verdict if r else default for r in found]})

    address = F.col(url)
    judged = pages.withColumns({"host": host_of(address), "path": path_of(address)})
    return (judged.withColumn("_judged", judge("host", "path"))
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")})
            .drop("_judged"))
