"""Benchmark passages in training documents, found with a positional inverted index.

A passage is a window of ten consecutive words of a benchmark item.  It can only
occur where its rarest words do, so the index stores the places of these words
alone, each with the words around it.  Aligning a place in a document with the same
word's place in an item gives the run of equal words through both; a run of ten or
more is made of whole passages.  Frequent words are never looked up unless an item
has no others.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.native_words import words_and_end
from tillroll.session import new_work_dir

#: Words of a passage; an item of fewer words is one passage.
WINDOW = 10
#: Words in common, within ``WINDOW`` - 1 on either side of a shared rare word, that make a near match.
NEAR = 10
#: Different words by which a passage is looked up.  One finds every exact passage;
#: the second finds near matches in which the rarest word was altered.
LOOKUPS = 2
#: Look-up words are sent to all executors in blocks of so many, about 64 MB.
BLOCK_WORDS = 1_000_000


def _blocks(words: DataFrame) -> list[DataFrame]:
    """A one-column table of distinct words, cut into parts that are small enough to broadcast."""
    n = ceil(words.count() / BLOCK_WORDS)
    return [F.broadcast(words.where(F.pmod(F.xxhash64("word"), F.lit(n)) == i)) for i in range(n)]


def _around(words: str, at: Column) -> Column:
    """The words up to ``WINDOW`` - 1 places before and after a place (from 0)."""
    start = F.greatest(at - (WINDOW - 1), F.lit(0))
    return F.slice(words, start + 1, at - start + WINDOW)


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, words, start): each passage of each item that has words."""
    parts = items.select(F.col("item_id").cast("string"), words_and_end(F.col("text")).alias("w")).distinct()
    parts = parts.select("item_id", F.slice("w", F.lit(1), F.size("w") - 1).alias("words")).where(F.size("words") > 0)
    return parts.select("item_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))).alias("start"))


def rare_places(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """The places in items (item_id, word, item_at, item_near, n_item) by which their passages are looked up.

    A passage's places are those of its ``LOOKUPS`` different words with the fewest
    occurrences in all documents.  Words that no document has are left out.
    """
    spark = docs.sparkSession
    item_windows(items).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    text = docs.select(F.explode(words_and_end(F.col("text"))).alias("word"))
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    for block in _blocks(vocabulary):
        text.join(block, "word").groupBy("word").count().write.mode("append").parquet(f"{folder}/counts")
    if vocabulary.isEmpty():
        return windows.select("item_id", F.lit("").alias("word"), F.col("start").alias("item_at"), F.col("words").alias("item_near"), F.lit(0).alias("n_item"))
    passages = windows.withColumn("passage", F.slice("words", F.col("start") + 1, F.lit(WINDOW)))
    placed = (passages.select("item_id", "words", "start", "passage", F.posexplode("passage").alias("i", "word"))
              .where(F.array_position("passage", F.col("word")) == F.col("i") + 1))
    place = F.struct(F.col("count").alias("n"), F.col("word"), (F.col("start") + F.col("i")).alias("at"))
    rarest = placed.join(spark.read.parquet(f"{folder}/counts"), "word").groupBy("item_id", "words", "start").agg(
        F.slice(F.array_sort(F.collect_list(place)), 1, LOOKUPS).alias("rarest"))
    return (rarest.select("item_id", "words", F.explode("rarest").alias("place"))
            .select("item_id", "words", F.col("place.word").alias("word"), F.col("place.at").alias("item_at")).distinct()
            .select("item_id", "word", "item_at", _around("words", F.col("item_at")).alias("item_near"), F.size("words").alias("n_item")))


def positional_index(docs: DataFrame, words: DataFrame, path: str) -> None:
    """Store where the given words stand: (doc_id, text_hash, word, at, near).

    Each document also has a row with an empty word, whose place is its number of words.
    """
    spark = docs.sparkSession
    split = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), words_and_end(F.col("text")).alias("words"))
    placed = split.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
    ends = spark.range(1).select(F.lit("").alias("word"))
    for block in _blocks(words.select("word").distinct().union(ends)):
        near = F.when(F.col("word") != "", _around("words", F.col("at")))
        placed.join(block, "word").select("doc_id", "text_hash", "word", "at", near.alias("near")).write.mode("append").parquet(path)


def _equal_words(step: int) -> Column:
    """How many words in a row agree, going from the shared word in steps of 1 or -1."""
    here, there = F.least("at", F.lit(WINDOW - 1)), F.least("item_at", F.lit(WINDOW - 1))
    agree = F.transform(F.sequence(F.lit(1), F.lit(WINDOW - 1)), lambda k: F.coalesce(
        F.get("near", here + k * step) == F.get("item_near", there + k * step), F.lit(False)))
    differs = F.array_position(agree, False)
    return F.when(differs == 0, WINDOW - 1).otherwise(differs - 1).cast("int")


def find_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents (doc_id, text_hash, n_words), and the benchmark matches in them:
    (doc_id, text_hash, item_id, first_word, last_word, exact).

    An exact match is a run of words made of whole passages; runs may overlap.  A near
    match has ``NEAR`` different words in common around a shared rare word.
    """
    folder = new_work_dir(docs.sparkSession, "benchmark-index")
    rare_places(docs, items, folder).write.parquet(f"{folder}/places")
    places = docs.sparkSession.read.parquet(f"{folder}/places")
    positional_index(docs, places, f"{folder}/index")
    index = docs.sparkSession.read.parquet(f"{folder}/index")
    aligned = index.where("word != ''").join(places, "word").withColumns({"left": _equal_words(-1), "right": _equal_words(1)})
    matches = aligned.select(
        "doc_id", "text_hash", "item_id", (F.col("at") - F.col("left")).alias("first_word"), (F.col("at") + F.col("right")).alias("last_word"),
        (F.col("left") + F.col("right") + 1 >= F.least("n_item", F.lit(WINDOW))).alias("exact"),
        F.size(F.array_intersect("near", "item_near")).alias("common"),
    ).where(F.col("exact") | (F.col("common") >= NEAR)).drop("common")
    return index.where("word = ''").select("doc_id", "text_hash", F.col("at").cast("long").alias("n_words")), matches


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document stands in benchmark passages.

    n_hit counts the words inside any passage, n_items the items with such passages;
    items_sha256 digests their ids, sorted as text and comma-joined; n_near_items
    counts items with near matches only.  A null text has no words; rows that repeat
    an id are judged by their own texts.
    """
    documents, matches = find_passages(docs, items)
    row = ["doc_id", "text_hash"]
    words = (matches.where("exact").select(*row, F.explode(F.sequence("first_word", "last_word")).alias("at")).distinct()
             .groupBy(*row).agg(F.count("*").alias("n_hit")))
    found = matches.groupBy(*row).agg(F.collect_set(F.when(F.col("exact"), F.coalesce("item_id", F.lit("")))).alias("ids"),
                                      F.collect_set(F.coalesce("item_id", F.lit(""))).alias("near"))
    for part in (words, found):
        part = part.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
        documents = documents.join(part, documents["doc_id"].eqNullSafe(part["id"]) & (documents["text_hash"] == part["hash"]), "left").drop("id", "hash")
    none = F.array().cast("array<string>")
    ids = F.coalesce("ids", none)
    return documents.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(ids), ","), 256).alias("items_sha256"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.size(F.array_except(F.coalesce("near", none), ids)).cast("long").alias("n_near_items"), "text_hash",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have no benchmark passage."""
    found = contamination(docs, items).where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    return docs.join(found.hint("merge"), same, "left_anti")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(docs, items).drop("text_hash")
