"""Allow and block decisions for page addresses by host and path rules.

Rules such as ``example.net/en/`` are kept in a trie: host labels from the last to
the first, then path segments.  An address walks down once, whatever the number of
rules, and the longest rule on its way decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The trie is sent to every executor; longer lists are refused.
MOST_RULES = 2_000_000
#: Where a node of the trie keeps the lengths of the segments' parts at which rules end.
_SIZES = ("sizes", "")
#: Verdict of addresses that no rule fits, also null and malformed ones.
OTHERWISE = "allow"

#: Default rules: host and path to verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def address_parts(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


class RuleTrie:
    """Host and path rules; a rule fits its host and all subdomains, where the path starts with the rule's."""

    def __init__(self, rules: Mapping[str, str]) -> None:
        if len(rules) > MOST_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} fit on every executor")
        self.root: dict = {}
        for rule, verdict in rules.items():
            if verdict not in ("allow", "block"):
                raise ValueError(f"rule {rule!r} has the verdict {verdict!r}")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, last = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            node[("end", last)] = (rule, verdict)
            node[_SIZES] = sorted({*node.get(_SIZES, ()), len(last)})

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict; of equally long ones that of the longer host."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            below = node
            for segment in segments:
                # A rule may end within a segment; only the lengths at which some rule does are tried.
                for size in below.get(_SIZES, ()):
                    found = below.get(("end", segment[:size]))
                    if found and (best is None or len(found[0]) >= len(best[0])):
                        best = found
                below = below.get(("path", segment))
                if below is None:
                    break
        return best


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, otherwise: str = OTHERWISE) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; rule is null where none fits."""
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [address_parts(url) for url in batch.column("url").to_pylist()]
            found = [trie.value.match(*p) or (None, otherwise) for p in parts]
            columns = [[p[0] for p in parts], [p[1] for p in parts], [r for r, _ in found], [v for _, v in found]]
            yield pa.record_batch([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                                  ["page_id", "host", "path", "rule", "verdict"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
            .mapInArrow(run, "page_id long, host string, path string, rule string, verdict string"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
