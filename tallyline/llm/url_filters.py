"""Allow and block rules for URLs, looked up in a trie.

A rule is a host and a path prefix. The trie descends the host's labels from the last one
(``org``, ``example``), and below each host the segments of its path, so a lookup costs the
length of the URL and not the number of rules. The longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.texts import read_table

ALLOW, BLOCK = "allow", "block"
#: The trie is held by every task; a rule takes about 500 bytes there.
MAX_RULES = 1_000_000

#: Verdict, host and path prefix of the default rules.
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


@dataclass
class PathNode:
    """Rules below one run of whole segments: ``ends`` maps the start of the next segment to a rule.

    ``lengths`` are those of such starts, so a long segment is tried at these alone.
    """

    below: dict[str, PathNode] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)


@dataclass
class HostNode:
    below: dict[str, HostNode] = field(default_factory=dict)
    paths: PathNode | None = None


def build_trie(rules: Iterable[tuple[str, str, str]]) -> HostNode:
    """The trie of (verdict, host, path) rules. If a rule is given twice, a block wins."""
    root = HostNode()
    for n, (verdict, host, path) in enumerate(rules):
        if n == MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} URL rules")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.below.setdefault(label, HostNode())
        node.paths = step = node.paths or PathNode()
        *whole, start = path.split("/")
        for segment in whole:
            step = step.below.setdefault(segment, PathNode())
        if step.ends.get(start, ("", ""))[1] != BLOCK:
            step.ends[start] = (host.lower() + path, verdict)
            step.lengths.add(len(start))
    return root


def _fitting(paths: PathNode, segments: list[str]) -> Iterator[tuple[str, str]]:
    for segment in segments:
        yield from (paths.ends[segment[:n]] for n in paths.lengths if n <= len(segment) and segment[:n] in paths.ends)
        if (paths := paths.below.get(segment)) is None:
            return


def longest_rule(trie: HostNode, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule for a URL and its verdict, or two None; of equally long ones a block."""
    best, node, segments = ("", ""), trie, path.split("/")
    for label in reversed(host.split(".")):
        if (node := node.below.get(label)) is None:
            break
        if node.paths:
            best = max([best, *_fitting(node.paths, segments)], key=lambda r: (len(r[0]), r[1] == BLOCK, r[0]))
    return best if best[0] else (None, None)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, otherwise: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Every row with a column ``judged``: host, path, deciding rule and verdict of its URL.

    A null URL and one without ``://`` have an empty host and path and fit no rule; then
    ``otherwise`` is the verdict. Repeated rows stay. The time for a URL is in proportion to its length.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [longest_rule(trie.value, h, p) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    host, path = url_host(F.col(url)), url_path(F.col(url))
    found = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path"), look_up(host, path).alias("rule")))
    return found.withColumn("judged", F.struct(
        "judged.host", "judged.path", "judged.rule.rule",
        F.coalesce("judged.rule.verdict", F.lit(otherwise)).alias("verdict"),
    ))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL, with the rule behind it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "judged.*")
