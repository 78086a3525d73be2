"""What each filter of a filtering pipeline removes, in every order of the filters.

Each document gets a mask of the filters that it fails, and documents are counted by
part and mask.  A part's counts are then held as a decision diagram: one level for each
filter, a branch for passing and one for failing, and counts at the leaves.  The path of
passing branches gives the steps of the order that the levels stand in.  Swapping two
neighbouring levels gives the diagram of the next order, so that all orders follow
from one count without going back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

#: Letters of the filters, in the order of the mask's bits.
FILTERS = "ABCDE"
#: A: words that a text must have.
LEAST_WORDS = 100
#: B: percentage of distinct words that a text must have.
LEAST_DISTINCT = 80
#: C: percentage of characters that may be capitals (A-Z).
MOST_CAPITALS = 10
#: D: characters that a text must not hold.
MARKS = "[#$%&*|]"
#: E: texts must not repeat that of a document with a lower id.
REPEATED = 1 << FILTERS.index("E")

COUNTS = ["docs", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def _text_failures() -> Column:
    """The mask of the filters that look at one text alone; needs text and words."""
    n, chars = F.size("words"), F.length("text")
    failures = [n < LEAST_WORDS, 100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT * n,
                100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > MOST_CAPITALS * chars, F.col("text").rlike(MARKS)]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): documents by the filters that they fail, and how
    many of them are labelled as good or as toxic.

    A null text is empty and a null lang is the part ''.  Of documents with equal texts only the
    one with the lowest id passes the last filter; an id that is null comes after all others, and of
    rows that repeat the lowest id one passes.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "filter-masks")
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    worded = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    (worded.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_id"), _text_failures().alias("mask"))
     .join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).write.parquet(path))
    judged = spark.read.parquet(path)

    # Every document is counted as a repeated one, and the first of each text is then moved: no text's copies meet in one task.
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "part", "mask", "good", "toxic")
    first = judged.groupBy("text_id").agg(F.min(place).alias("first")).select("first.*").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    everyone = judged.groupBy("part", "mask").agg(F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    repeated = (F.col("mask") + REPEATED).alias("mask")
    moved = first.select("part", repeated, *[(-F.col(c)).alias(c) for c in COUNTS])
    return (everyone.select("part", repeated, *COUNTS).union(moved).union(first)
            .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS]))


@dataclass
class Diagram:
    """A decision diagram with one level for each filter, whose equal parts are stored once.

    A node is a number; ``branches`` has its passing and failing branch (none for
    leaves) and ``counts`` the documents below it.
    """

    branches: list[tuple[int, int] | None] = field(default_factory=list)
    counts: list[tuple[int, ...]] = field(default_factory=list)
    known: dict[tuple, int] = field(default_factory=dict)

    def _node(self, key: tuple, branches: tuple[int, int] | None, counts: tuple[int, ...]) -> int:
        if key not in self.known:
            self.known[key] = len(self.counts)
            self.branches.append(branches)
            self.counts.append(counts)
        return self.known[key]

    def leaf(self, counts: tuple[int, ...]) -> int:
        return self._node(("leaf", *counts), None, counts)

    def join(self, passing: int, failing: int) -> int:
        counts = tuple(a + b for a, b in zip(self.counts[passing], self.counts[failing], strict=True))
        return self._node((passing, failing), (passing, failing), counts)

    def build(self, masks: dict[int, tuple[int, ...]], levels: int, level: int = 0, mask: int = 0) -> int:
        """The root for counts by mask; a mask's lowest bit is the first level."""
        if level == levels:
            return self.leaf(masks.get(mask, (0,) * len(COUNTS)))
        return self.join(self.build(masks, levels, level + 1, mask), self.build(masks, levels, level + 1, mask | 1 << level))

    def swap(self, node: int, level: int) -> int:
        """The root after the levels ``level`` and ``level + 1`` below ``node`` changed places."""
        passing, failing = self.branches[node]
        if level:
            return self.join(self.swap(passing, level - 1), self.swap(failing, level - 1))
        (both, second), (first, neither) = self.branches[passing], self.branches[failing]
        return self.join(self.join(both, first), self.join(second, neither))

    def steps(self, node: int) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Counts kept and removed at each level of the path of passing branches."""
        while self.branches[node]:
            node, failing = self.branches[node]
            yield self.counts[node], self.counts[failing]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, one after another, to see all orders of n things."""
    if n < 2:
        return
    others, down = neighbour_swaps(n - 1), True
    while True:
        yield from reversed(range(n - 1)) if down else range(n - 1)  # the last thing walks past the others
        place = next(others, None)
        if place is None:
            return
        yield place + down
        down = not down


def order_steps(masks: dict[int, tuple[int, ...]], filters: str = FILTERS) -> list[tuple]:
    """(filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley) for every order of the filters, from counts by mask."""
    diagram, order, paths = Diagram(), list(filters), {}
    root = diagram.build(masks, len(order))
    paths[filters] = list(diagram.steps(root))
    for place in neighbour_swaps(len(order)):
        order[place:place + 2] = reversed(order[place:place + 2])
        root = diagram.swap(root, place)
        paths["".join(order)] = list(diagram.steps(root))
    alone, last, total = {}, {}, dict.fromkeys(filters, 0)
    for names, path in paths.items():
        alone[names[0]], last[names[-1]] = path[0][1][0], path[-1][1][0]  # all that fail it; those that fail nothing else
        for name, (_, removed) in zip(names, path, strict=True):
            total[name] += removed[0]
    return [(names, i + 1, kept[0], removed[0], alone[name] - removed[0], last[name], removed[1], removed[2], total[name])
            for names, path in sorted(paths.items()) for i, (name, (kept, removed)) in enumerate(zip(names, path, strict=True))]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter keeps and removes, for each part and order of the filters.

    One row per part, filter_order and step, also where nothing is removed.  removed
    are the documents that this step takes away, redundant those that fail its filter but were gone
    before, unique_fails those that fail no other filter, good_lost and toxic_lost the labelled
    ones removed here, and shapley the filter's removed documents summed over all orders.
    Without documents there are no rows.
    """
    def run(part: pd.DataFrame) -> pd.DataFrame:
        masks = {int(r.mask): (int(r.docs), int(r.good), int(r.toxic)) for r in part.itertuples()}
        return pd.DataFrame([(part["part"].iloc[0], *row) for row in order_steps(masks)], columns=[c.split()[0] for c in STEPS.split(", ")])

    # At most 32 rows a part, whatever its size.
    return failure_masks(docs, labels).groupBy("part").applyInPandas(run, STEPS)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from the documents, for each language and order of the filters."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
