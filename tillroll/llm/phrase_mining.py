"""Collocations: the phrases of each language whose words belong together.

Phrases grow from their first word, one word at a time.  A phrase that starts with a word
seen f times can't score more than 1000 n / f, whatever follows, so first words are
taken by this bound: the most promising ones first, and others only if their bound reaches
the score that the language's last place needs by then.  The scores of phrases of two words tell how far the
first round should go, so that a second one is rarely needed.

Every count is exact and covers all documents.  Tasks count phrases under 64-bit hashes;
Spark adds the counts up and keeps the frequent ones.  What a task must know of
earlier counts, namely which phrases may grow, comes as a bitmap of fixed size.  A
bitmap can only let too much pass, and joins with the exact counts sort that out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import by_size, mix, text_bytes
from tillroll.session import new_work_dir

LEAST_COUNT = 100
TOP = 2000
LONGEST = 5
#: The first round goes as far as the pair of words at this place needs, as a multiple of the wanted phrases.
FIRST_ROUND = 2
NO_LANGUAGE = "und"

#: Size of a bitmap: 8 MB.  Spark builds it in buckets of 2**15 bits.
BITMAP_BITS, BUCKET_BITS = 26, 15
#: Words hashed at once, phrases looked at at once, and phrases counted before they are passed on.
BLOCK_WORDS, SLICE_WORDS, HELD = 1 << 18, 1 << 20, 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD, _SPACE, _STOP = 0, 1, 2


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _WORD, np.uint8)
    kinds[[0x20, 0x09]] = _SPACE
    kinds[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _STOP
    return kinds


def _byte_keys() -> np.ndarray:
    """A number for each byte, the same for both cases of A-Z, and 0 for what stands between words."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return np.where(_KINDS == _WORD, mix((lower + np.uint64(1)) * _STEP), np.uint64(0))


_KINDS = _byte_kinds()
_KEYS = _byte_keys()


class Words:
    """The words of some texts: hashes, bounds in the bytes, texts, and the words up to the end of their piece."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, bounds = text_bytes(texts)
        kinds = _KINDS[self.data]
        cut = np.ones(len(kinds) + 1, bool)  # no word spans this place
        cut[1:-1] = (kinds[1:] != _WORD) | (kinds[:-1] != _WORD)
        cut[bounds] = True
        self.first = np.flatnonzero((kinds == _WORD) & cut[:-1])
        self.last = np.flatnonzero((kinds == _WORD) & cut[1:]) + 1
        n = len(self.first)
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.first, bounds)))
        stops = np.cumsum(kinds == _STOP, dtype=np.int32)[self.first] + self.text  # grows from piece to piece
        ends = np.append(np.flatnonzero(np.diff(stops)) + 1, n)
        self.left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *(self._hash(i, i + BLOCK_WORDS) for i in range(0, len(self.first), BLOCK_WORDS))])

    def _hash(self, start: int, end: int) -> np.ndarray:
        first, last = self.first[start:end], self.last[start:end]
        at = first - first[0]
        size = np.diff(np.append(at, last[-1] - first[0]))
        powers = np.full(int((last - first).max()) + 1, _STEP)
        powers[0] = 1
        place = np.minimum(np.arange(size.sum()) - np.repeat(at, size), len(powers) - 1)
        keys = _KEYS[self.data[first[0]:last[-1]]]
        return mix(np.add.reduceat(keys * np.cumprod(powers, dtype=np.uint64)[place], at))

    def phrase(self, start: int, size: int) -> str:
        """The words of a phrase with A-Z in lower case, with a space between."""
        words = [self.data[a:b].tobytes().lower() for a, b in zip(self.first[start:start + size], self.last[start:start + size], strict=True)]
        return b" ".join(words).decode()


def _longer_key(key: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The key of a phrase that goes on with another word, from both keys."""
    return mix(key * _STEP + last)


def _phrase_keys(words: Words, langs: np.ndarray, longest: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Slices of the words: their start, for each size the keys of the phrases that start at each word,
    and how many words each piece has left.  Keys depend on the language."""
    for start in range(0, len(words.hashes), SLICE_WORDS):
        n = min(SLICE_WORDS + longest, len(words.hashes) - start)
        own = slice(start, start + n)
        keys = [mix(words.hashes[own] + langs[words.text[own]])]
        following = np.append(keys[0], np.zeros(longest, np.uint64))
        for size in range(1, longest):
            keys.append(_longer_key(keys[-1], following[size:size + n]))
        yield start, keys, words.left[own]


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """The bitmap of a table's ``key`` column, built in Spark; its size doesn't depend on the table's."""
    place = F.col("key").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)) + 1
    buckets = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    width = 1 << BUCKET_BITS - 3
    for row in buckets.collect():
        found[(row["bucket"] - 1) * width:row["bucket"] * width] = np.frombuffer(row["bits"], np.uint8)
    return found


#: Finds phrases in a slice: one or two columns of keys to count by.
Finder = Callable[[list[np.ndarray], np.ndarray], Iterator[list[np.ndarray]]]


def _counted(docs: DataFrame, longest: int, columns: list[str], find: Finder) -> DataFrame:
    """How often ``find`` finds each combination of keys in all documents."""
    def count(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        together = [np.concatenate(c) for c in zip(*found, strict=True)]
        _, at, n = np.unique(together[0] if len(columns) == 1 else mix(together[0]) + together[1], return_index=True, return_counts=True)
        return pa.record_batch([*(pa.array(c[at].view(np.int64)) for c in together), pa.array(n)], [*columns, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in by_size(batches):
            langs = batch.column("lang_id").to_numpy().view(np.uint64)
            for _, keys, left in _phrase_keys(Words(batch.column("text")), langs, longest):
                for keys_found in find(keys, left):
                    found.append(keys_found)
                    held += len(keys_found[0])
                if held > HELD:
                    yield count(found)
                    found, held = [], 0
        if found:
            yield count(found)

    return docs.mapInArrow(run, ", ".join(f"{c} long" for c in [*columns, "n"])).groupBy(*columns).agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame) -> DataFrame:
    """(key, lang_id, n) of every word of every language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=1 << 23):
            langs = batch.column("lang_id").to_numpy()
            words = Words(batch.column("text"))
            keys = mix(words.hashes + langs.view(np.uint64)[words.text])
            found, at, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(langs[words.text[at]]), pa.array(n)], ["key", "lang_id", "n"])

    return docs.mapInArrow(run, "key long, lang_id long, n long").groupBy("key", "lang_id").agg(F.sum("n").alias("n"))


def count_longer(docs: DataFrame, size: int, growing: Broadcast, frequent: Broadcast) -> DataFrame:
    """(parent, last, n) of phrases of ``size`` words: those whose words but the last, the parent,
    are in ``growing`` and whose last word is in ``frequent``."""
    def find(keys: list[np.ndarray], left: np.ndarray) -> Iterator[list[np.ndarray]]:
        at = np.flatnonzero(left[:SLICE_WORDS] >= size)
        at = at[_in_bitmap(frequent.value, keys[0][at + size - 1])]
        at = at[_in_bitmap(growing.value, keys[size - 2][at])]
        yield [keys[size - 2][at], keys[0][at + size - 1]]

    return _counted(docs, size, ["parent", "last"], find)


_PHRASES = "key long, parent long, lang_id long, a long, starts array<long>, ends array<long>"


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give grown phrases their key and the keys of their last 1, 2, ... words."""
    for batch in (b for b in batches if len(b)):
        parent, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("parent", "last"))
        before = batch.column("ends").flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)  # the parent's, the same number for all
        ends = np.column_stack([last, _longer_key(before, last[:, None])])
        lists = pa.FixedSizeListArray.from_arrays(pa.array(ends.view(np.int64).ravel()), ends.shape[1]).cast(pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(_longer_key(parent, last).view(np.int64)), *(batch.column(c) for c in ("parent", "lang_id", "a", "starts")), lists],
                              ["key", "parent", "lang_id", "a", "starts", "ends"])


def count_ends(docs: DataFrame, longest: int, wanted: Broadcast) -> DataFrame:
    """(key, n) of the phrases in ``wanted``, which are shorter than ``longest``."""
    def find(keys: list[np.ndarray], left: np.ndarray) -> Iterator[list[np.ndarray]]:
        for size in range(2, longest):
            at = np.flatnonzero(left[:SLICE_WORDS] >= size)
            yield [keys[size - 1][at[_in_bitmap(wanted.value, keys[size - 1][at])]]]

    return _counted(docs, longest, ["key"], find)


def count_before(docs: DataFrame, longest: int, wanted: Broadcast, frequent: Broadcast) -> DataFrame:
    """(key, of, n) of the phrases that have one word of ``frequent`` before a phrase in ``wanted``, ``of``."""
    def find(keys: list[np.ndarray], left: np.ndarray) -> Iterator[list[np.ndarray]]:
        for size in range(2, longest):
            before = np.flatnonzero(left[:SLICE_WORDS] > size)
            before = before[_in_bitmap(frequent.value, keys[0][before])]
            before = before[_in_bitmap(wanted.value, keys[size - 1][before + 1])]
            yield [keys[size][before], keys[size - 1][before + 1]]

    return _counted(docs, longest, ["key", "of"], find)


def spell(docs: DataFrame, longest: int, wanted: Broadcast) -> DataFrame:
    """(key, phrase) of the phrases in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in by_size(batches):
            words = Words(batch.column("text"))
            for start, keys, left in _phrase_keys(words, batch.column("lang_id").to_numpy().view(np.uint64), longest):
                for size in range(2, longest + 1):
                    at = np.flatnonzero(left[:SLICE_WORDS] >= size)
                    at = at[_in_bitmap(wanted.value, keys[size - 1][at])]
                    new, first = np.unique(keys[size - 1][at], return_index=True)
                    fresh = ~np.isin(new, known)
                    if not fresh.any():
                        continue
                    known = np.union1d(known, new[fresh])
                    yield pa.record_batch([pa.array(new[fresh].view(np.int64)), pa.array([words.phrase(start + i, size) for i in at[first[fresh]].tolist()], pa.string())],
                                          ["key", "phrase"])

    return docs.mapInArrow(run, "key long, phrase string").groupBy("key").agg(F.min("phrase").alias("phrase"))


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 a n / (l r), rounded down; products may pass 64 bits."""
    a, n, left, right = (c.cast("decimal(18,0)") for c in (a, n, left, right))
    above, below = (a * n * 1000).cast("decimal(38,0)"), left * right
    return ((above - above % below) / below).cast("long")


class PhraseMiner:
    """The steps of the search over one table of documents."""

    def __init__(self, docs: DataFrame, least: int, longest: int) -> None:
        self.spark, self.folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
        self.least, self.longest, self.steps = least, longest, 0
        lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
        self.docs = docs.select(F.xxhash64(lang).alias("lang_id"), F.col("text").cast("string").alias("text"))
        names = self.keep(docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_id")).distinct())
        words = self.keep(count_words(self.docs))
        self.totals = self.keep(words.groupBy("lang_id").agg(F.sum("n").alias("total")).join(names, "lang_id"))
        self.words = self.keep(words.where(F.col("n") >= least))
        self.frequent = self.spark.sparkContext.broadcast(bitmap_of(self.words))

    def keep(self, table: DataFrame) -> DataFrame:
        """The table, written to the shared folder."""
        self.steps += 1
        table.write.parquet(f"{self.folder}/{self.steps}")
        return self.spark.read.parquet(f"{self.folder}/{self.steps}")

    def keep_among(self, keys: DataFrame, table: Callable[[Broadcast], DataFrame]) -> DataFrame:
        """A table made with the bitmap of some keys, written to the shared folder; the bitmap is freed."""
        bitmap = self.spark.sparkContext.broadcast(bitmap_of(keys))
        kept = self.keep(table(bitmap))
        bitmap.destroy()
        return kept

    def longer(self, grown: DataFrame, size: int) -> DataFrame:
        """(key, parent, lang_id, a, starts, ends) of the frequent phrases that are one word longer than ``grown``:
        the counts of their first 1, 2, ... words, and the keys of their last ones."""
        parents = grown.select(F.col("key").alias("parent"), "lang_id", F.concat("starts", F.array("a")).alias("starts"), "ends")
        return self.keep_among(grown, lambda b: count_longer(self.docs, size, b, self.frequent).where(F.col("n") >= self.least)
                               .withColumnRenamed("n", "a").join(parents, "parent").mapInArrow(_with_keys, _PHRASES))

    def pairs(self) -> DataFrame:
        """All frequent phrases of two words."""
        nothing = F.array().cast("array<long>")
        return self.longer(self.words.select("key", "lang_id", F.col("n").alias("a"), nothing.alias("starts"), nothing.alias("ends")), 2)

    def reach(self, pairs: DataFrame, place: int) -> dict[int, int]:
        """For each language the count up to which first words can lead to the score of its pair at
        ``place``; languages with fewer pairs are left out."""
        last = self.words.select(F.col("key").alias("last"), F.col("n").alias("r"))
        scored = pairs.withColumn("last", F.col("ends")[0]).join(last, "last").join(self.totals.select("lang_id", "total"), "lang_id").select(
            "lang_id", "total", _score(F.col("a"), F.col("total"), F.col("starts")[0], F.col("r")).alias("score"))
        placed = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang_id").orderBy(F.desc("score")))).where(F.col("place") == place)
        return {r["lang_id"]: 1000 * r["total"] // r["score"] for r in placed.where("score > 0").collect()}

    def settle(self, pairs: DataFrame) -> DataFrame:
        """(key, lang_id, a, l, r, total, score) of all phrases that start with some pairs and that no longer phrase stands for."""
        levels = [pairs]
        for size in range(3, self.longest + 1):
            levels.append(self.longer(levels[-1], size))
        grown = reduce(DataFrame.union, levels)
        shorter = reduce(DataFrame.union, levels[:-1]) if self.longest > 2 else pairs.limit(0)
        before = self.keep_among(shorter, lambda b: count_before(self.docs, self.longest, b, self.frequent)
                                 .groupBy(F.col("of").alias("key")).agg(F.max("n").alias("n")))
        longer = grown.select(F.col("parent").alias("key"), F.col("a").alias("n")).union(before).groupBy("key").agg(F.max("n").alias("longer"))

        # Ends that start with a word of another round are still to be counted.
        counts = grown.select("key", F.col("a").alias("n")).union(self.words.select("key", "n"))
        ends = self.keep(grown.select(F.explode("ends").alias("key")).distinct().join(counts, "key", "left_anti"))
        if not ends.isEmpty():
            counts = counts.union(self.keep_among(ends, lambda b: count_ends(self.docs, self.longest, b).join(ends, "key")))
        cuts = grown.select("key", "lang_id", "a", F.posexplode(F.arrays_zip(F.col("starts").alias("l"), F.reverse("ends").alias("end"))).alias("k", "cut"))
        cuts = (cuts.select("key", "lang_id", "a", "k", "cut.l", "cut.end").join(counts.select(F.col("key").alias("end"), F.col("n").alias("r")), "end")
                .join(self.totals.select("lang_id", "total"), "lang_id"))
        scored = cuts.withColumn("cut", F.struct(_score(F.col("a"), F.col("total"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
        best = scored.groupBy("key", "lang_id", "a", "total").agg(F.min("cut").alias("cut"))
        return self.keep(best.join(longer, "key", "left").where("longer is null or longer < a")
                         .select("key", "lang_id", "a", "cut.l", "cut.r", "total", "cut.score"))

    def spelled(self, phrases: DataFrame) -> DataFrame:
        """Phrases with their text as ``phrase``, found in the documents."""
        return phrases.join(self.keep_among(phrases, lambda b: spell(self.docs, self.longest, b)), "key")


def _between(low: Mapping[int, int], high: Mapping[int, int]) -> Column:
    """Whether the count of a phrase's first word lies above its language's low and not above its high."""
    first = F.col("starts")[0]
    ranges = [(F.col("lang_id") == lang) & (first > low[lang]) & (first <= high[lang]) for lang in high]
    return reduce(Column.__or__, ranges, F.lit(False))


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, longest: int = LONGEST, first_round: int | None = None) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of each language.

    Texts are split into pieces at marks and line ends, and pieces into words at spaces and
    tabs; A-Z count as lower case.  A phrase has 2 to ``longest`` words of one piece, and a, the number of
    its places, is ``least`` or more.  Its score compares a with what its parts' counts l and r and the language's n words
    would give by chance, at the cut where that is lowest.  A phrase that stands in a longer one wherever it
    occurs is left out.  Ties go to the higher a, then to the lower phrase.

    A null text is empty, and a null lang is ``und``.  Rows that repeat count again.  The result
    is empty without frequent phrases.  ``first_round`` is the place of the pair of words that says how far the
    first round goes; it changes the work, not the result.
    """
    miner = PhraseMiner(docs, least, longest)
    totals = {r["lang_id"]: r["total"] for r in miner.totals.collect()}  # one row a language
    largest = {r["lang_id"]: r["n"] for r in miner.words.groupBy("lang_id").agg(F.max("n").alias("n")).collect()}
    pairs = miner.pairs()
    low, high = dict.fromkeys(largest, 0), largest | miner.reach(pairs, first_round or FIRST_ROUND * top)
    best_first, rounds = Window.partitionBy("lang_id").orderBy(F.desc("score"), F.desc("a")), []
    while high:
        rounds.append(miner.settle(miner.keep(pairs.where(_between(low, high)))))
        found = reduce(DataFrame.union, rounds)
        places = found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") == top)
        needed = {r["lang_id"]: r["score"] for r in places.select("lang_id", "score").collect()}
        low |= high
        # A first word can still matter if its bound reaches the score of the last place.
        reach = {lang: 1000 * totals[lang] // needed[lang] if needed.get(lang) else largest[lang] for lang in high}
        high = {lang: n for lang, n in reach.items() if low[lang] < min(n, largest[lang])}
    if not rounds:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    # Ties for the last place stay until the phrases are spelled.
    ahead = miner.keep(found.withColumn("place", F.rank().over(best_first)).where(F.col("place") <= top).drop("place"))
    order = Window.partitionBy("lang_id").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = miner.spelled(ahead).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(miner.totals.select("lang_id", "lang"), "lang_id").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The collocations of each language in the documents."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
