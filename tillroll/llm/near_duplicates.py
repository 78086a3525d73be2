"""Similarity join of documents on five-word shingles.

Texts are joined where the Jaccard likeness of their shingle sets is ``SIMILARITY``
or more.  Candidates come from a MinHash LSH forest: each of its ``TREES`` tries holds a
signature of ``DEPTH`` min-hashes of every text, in sorted order, so that texts with
a common prefix stand side by side.  Texts meet where they share a whole signature.  The
links found there tell how many others were missed; while that is more than the
target allows, prefixes are shortened by one min-hash and the texts that meet anew are compared.

Texts that meet are compared by their whole sets of shingles, as 32-bit hashes.  Copies with
equal words are one text throughout.  Texts that meet are gathered under the lowest text of
their meeting place, so that a family found by many tries is gathered few times, and
large gatherings are compared in blocks.  Comparisons yield counts and one link per
text instead of pairs, so that a family of thousands stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.words import by_size, mix, shingle_hashes
from tillroll.session import new_work_dir

SIMILARITY = 0.8
#: Tries of the forest, and min-hashes of a signature in each.
TREES, DEPTH = 24, 6
#: Share of the links to find.
RECALL = 0.9999
#: Bytes of a path in a trie: its number, then two for each min-hash.
PATH = 1 + 2 * DEPTH
#: Texts of a gathering that are compared with each other in one go.
BLOCK = 500


def missed_share(likeness: float | np.ndarray, length: int) -> float | np.ndarray:
    """How many pairs of a likeness have no prefix of this length in common in any trie."""
    return (1 - likeness**length) ** TREES


def shortest_prefix() -> int:
    """The length at which even pairs at the threshold are found as often as wanted."""
    return next((n for n in range(DEPTH, 1, -1) if 1 - missed_share(SIMILARITY, n) >= RECALL), 1)


def _text_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of all shingles in order for each text that has some."""
    counts = np.diff(first)
    starts = first[:-1][counts > 0]
    place = np.arange(len(hashes)) - np.repeat(starts, counts[counts > 0])
    return mix(np.add.reduceat(mix(hashes + place.astype(np.uint64)), starts)) if len(starts) else np.zeros(0, np.uint64)


def text_signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, signature): a hash of each document's words, and its paths in
    all tries, one after the other.  Both are null for a text without words."""
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            hashes, first = shingle_hashes(batch.column("text"))
            full = np.flatnonzero(np.diff(first))
            paths = np.zeros((len(full), TREES, PATH), np.uint8)
            paths[:, :, 0] = np.arange(TREES)
            for i, factor in enumerate(factors if len(full) else []):
                lowest = mix(np.minimum.reduceat(hashes * factor, first[:-1][full])).astype("<u2")
                at = 1 + 2 * (i % DEPTH)
                paths[:, i // DEPTH, at:at + 2] = lowest.view(np.uint8).reshape(-1, 2)
            where = np.full(len(batch), -1)
            where[full] = np.arange(len(full))
            take = pa.array(where, mask=where < 0)
            ids = pa.array(_text_ids(hashes, first).view(np.int64))
            signatures = pa.array([p.tobytes() for p in paths], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), ids.take(take), signatures.take(take)], ["doc_id", "text_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, text_id long, signature binary")


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted paths that share a prefix with the one before or after them, and its length.

    What stands beyond the ends of a batch is unknown, so the rows there are kept.
    """
    shortest = shortest_prefix()
    for batch in batches:
        if not len(batch):
            continue
        paths = np.frombuffer(b"".join(batch.column("path").to_pylist()), np.uint8).reshape(-1, PATH)
        differ = np.ones((len(paths) - 1, PATH + 1), bool)
        differ[:, :PATH] = paths[1:] != paths[:-1]
        common = (differ.argmax(axis=1) - 1) // 2
        shared = np.maximum(np.append(common, DEPTH), np.insert(common, 0, DEPTH)).astype(np.int32)
        kept = pa.record_batch([batch.column("path"), batch.column("text_id"), pa.array(shared)], ["path", "text_id", "shared"])
        yield kept.filter(pa.array(shared >= shortest))


def forest(texts: DataFrame) -> DataFrame:
    """(path, text_id, shared) of the texts that have company in a trie, in sorted order.

    shared is the longest prefix, in min-hashes, that a path has in common with another.
    Equal paths are sorted by text, so that a large family is spread over many tasks.
    """
    path = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda i: F.substr("signature", i * PATH + 1, F.lit(PATH))))
    return (texts.select(path.alias("path"), "text_id").repartitionByRange("path", "text_id").sortWithinPartitions("path", "text_id")
            .mapInArrow(_with_neighbours, "path binary, text_id long, shared int"))


def gatherings(tries: DataFrame, length: int, placed: DataFrame | None = None) -> DataFrame:
    """(text_id, places) of texts that meet others at prefixes of a length.

    places lists the gatherings of each text: the prefix length at which it came about (as
    ``step``, counted from ``DEPTH`` down), its lowest text, and the number of blocks that it is cut into.
    ``placed`` has the places at longer prefixes.  They stay in the list, and a prefix whose
    texts have all met there is passed over.
    """
    def prefix(n: int) -> F.Column:
        return F.substr("path", F.lit(1), F.lit(1 + 2 * n))

    inside = tries.where(F.col("shared") >= length).select(prefix(length).alias("prefix"), prefix(length + 1).alias("longer"), "text_id")
    new = F.count("*") > 1
    if placed is not None:
        home = placed.select("text_id", F.col("places")[0]["lowest"].alias("home"))
        inside = inside.join(home, "text_id", "left").withColumn("home", F.coalesce("home", "text_id"))
        new = (F.min("longer") < F.max("longer")) & (F.min("home") < F.max("home"))
    shared = inside.groupBy("prefix").agg(new.alias("new"), F.min("text_id").alias("lowest")).where("new").drop("new")
    members = inside.join(shared, "prefix").select("text_id", "lowest").distinct()
    sizes = members.groupBy("lowest").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    place = F.struct(F.lit(DEPTH - length).alias("step"), "lowest", "blocks")
    places = members.join(sizes, "lowest").groupBy("text_id").agg(F.array_sort(F.collect_list(place)).alias("places"))
    if placed is None:
        return places
    none = F.array().cast(places.schema["places"].dataType)
    return placed.withColumnRenamed("places", "before").join(places, "text_id", "full").select(
        "text_id", F.concat(F.coalesce("before", none), F.coalesce("places", none)).alias("places"))


_SETS = "text_id long, copies long, places array<struct<step:int,lowest:long,blocks:int>>, shingles binary"


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of texts; rows whose text is another one under the same doc_id are left out."""
    for batch in by_size(batches):
        hashes, first = shingle_hashes(batch.column("text"))
        ids = np.zeros(len(batch), np.int64)
        ids[np.diff(first) > 0] = _text_ids(hashes, first).view(np.int64)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        sets = [np.unique(short[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        found = pa.record_batch([*(batch.column(c) for c in ("text_id", "copies", "places")), pa.array(sets, pa.binary())],
                                ["text_id", "copies", "places", "shingles"])
        yield found.filter(pa.array((ids == batch.column("text_id").to_numpy()) & (np.diff(first) > 0)))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets have in common."""
    if len(sets) == 2:
        n = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        table = np.zeros((len(sets), width), np.float32)
        table[row[a:b], column[a:b] - at] = 1
        total += table @ table.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def compare_gathering(step: int, lowest: int, one: int, other: int, members: list[dict]) -> list[tuple[int, int, int, list[float]]]:
    """(text_id, root, links, missed) of the texts that are alike to others between two blocks of a gathering.

    Pairs that also meet in an earlier gathering, or one with a lower text, are left to that one.
    root is the lowest text that links lead to; links counts documents.  missed tells for
    each prefix length, from ``DEPTH`` down, what share of links so alike has no such prefix in common.
    """
    sets = [np.frombuffer(m["shingles"], np.uint32) for m in members]
    both, sizes = _common(sets), np.array([len(s) for s in sets])
    either = sizes[:, None] + sizes[None, :] - both
    alike = both >= SIMILARITY * either - 1e-6
    np.fill_diagonal(alike, False)
    if one != other:
        block = np.array([m["block"] for m in members])
        alike &= block[:, None] != block[None, :]
    if not alike.any():
        return []
    lower = [[at for p in m["places"] if (at := (p["step"], p["lowest"])) < (step, lowest)] for m in members]
    if known := {x: i for i, x in enumerate(sorted({x for own in lower for x in own}))}:
        table = np.zeros((len(members), len(known)), np.float32)
        for i, own in enumerate(lower):
            table[i, [known[x] for x in own]] = 1
        alike &= table @ table.T == 0
        if not alike.any():
            return []
    ids, copies = np.array([m["text_id"] for m in members]), np.array([m["copies"] for m in members])
    root = ids.copy()
    while True:
        reached = np.minimum(root, np.where(alike, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == root).all():
            break
        root = reached
    links = alike @ copies
    row, column = np.nonzero(alike)
    likeness = both[row, column] / either[row, column]
    missed = np.stack([np.bincount(row, missed_share(likeness, n), len(ids)) for n in range(DEPTH, shortest_prefix() - 1, -1)], axis=1)
    missed /= np.maximum(alike.sum(axis=1), 1)[:, None]
    return [(int(i), int(r), int(n), m.tolist()) for i, r, n, m in zip(ids, root, links, missed, strict=True) if n]


_LINKS = pa.schema([("text_id", pa.int64()), ("root", pa.int64()), ("links", pa.int64()), ("missed", pa.list_(pa.float64()))])


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by gathering and pair of blocks."""
    key, members, found = None, {}, []

    def result() -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[i] for row in found], field.type) for i, field in enumerate(_LINKS)], schema=_LINKS)

    for batch in by_size(batches, "shingles"):
        for row in batch.to_pylist():
            if (place := (row["step"], row["lowest"], row["one"], row["other"])) != key:
                if len(members) > 1:
                    found += compare_gathering(*key, list(members.values()))
                key, members = place, {}
            members[row["text_id"]] = row
        if len(found) > 10_000:
            yield result()
            found.clear()
    if len(members) > 1:
        found += compare_gathering(*key, list(members.values()))
    yield result()


def similar_texts(docs: DataFrame, met: DataFrame, step: int) -> DataFrame:
    """(text_id, root, links, missed) from the exact comparison of all texts that meet at a step.

    The texts are fetched by a sort-merge join whatever the sizes, so that the plan
    that small inputs test is the one that large inputs get.
    """
    first = met.where(F.col("places")[F.size("places") - 1]["step"] == step).withColumnRenamed("first_doc", "doc_id")
    sets = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(first.hint("merge"), "doc_id") \
        .select("text_id", "copies", "places", "text").mapInArrow(_with_shingles, _SETS)
    placed = sets.select("*", F.explode("places").alias("place")).where(F.col("place.step") == step).select("*", "place.*") \
        .withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
    dealt = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "step", "lowest", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "text_id", "copies", "places", "shingles")
    key = ["lowest", "one", "other"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare_sorted, "text_id long, root long, links long, missed array<double>")


def find_links(docs: DataFrame, texts: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """The links of all texts, and the prefix length at which the target recall was reached.

    A shorter prefix is tried while the links found so far are of a likeness at which more
    than the allowed share is missed, or while there are none to tell.
    """
    spark, placed, found = docs.sparkSession, None, []
    forest(texts).write.parquet(f"{folder}/forest")
    tries = spark.read.parquet(f"{folder}/forest")
    for step, length in enumerate(range(DEPTH, shortest_prefix() - 1, -1)):
        gatherings(tries, length, placed).write.parquet(f"{folder}/places-{step}")
        placed = spark.read.parquet(f"{folder}/places-{step}")
        found.append(f"{folder}/links-{step}")
        similar_texts(docs, texts.drop("signature").join(placed, "text_id"), step).write.parquet(found[-1])
        links = spark.read.parquet(*found)
        missed = links.agg(F.avg(F.col("missed")[step])).first()[0]
        if missed is not None and 1 - missed >= RECALL:
            break
    return links, length


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) of every document.

    A class holds documents that links lead between; class_id is its lowest doc_id.
    n_links counts the other documents with equal words or a likeness of ``SIMILARITY``
    or more.  A document whose text is null or has no words is alone.  A text of fewer
    than five words is one shingle.  Texts that only rows without an id have are compared
    for equal words alone.  Each text is expected under one id; if ids repeat, rows
    of one id and different texts are classed separately.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    text_signatures(docs).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    texts = signed.where("text_id is not null").groupBy("text_id").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    links, _ = find_links(docs, texts, folder)

    roots = components(links.select("text_id", "root")).withColumnRenamed("node", "text_id")
    counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    rooted = (texts.select("text_id", "first_doc", "copies").join(roots, "text_id", "left").join(counts, "text_id", "left")
              .withColumn("root", F.coalesce("root", "text_id")))
    lowest = rooted.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    classed = rooted.join(lowest, "root").select("text_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_id").join(classed, "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have the lowest id of their class.
    Rows without an id stay, and rows that repeat one stay or go together."""
    others = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
