"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are compared: one of target
text (documents labelled as good), one of all raw text.  A document's importance is
the ratio of its probabilities under the two, and documents are drawn without
replacement in proportion to it, by adding Gumbel noise to the logarithm and taking
the highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import by_size, mix
from tillroll.session import new_work_dir

BUCKETS = 1 << 14
#: The target model is fitted to so many good documents at most, those with the lowest hashed ids.
TARGET_DOCS = 20_000
#: Share of all documents that is drawn.
KEEP = 0.85
SEED = 17


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each text's words, runs of marks and neighbouring pairs of them, in
    lower case, and the index of each text's first bucket."""
    plain = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    plain = pc.replace_substring_regex(pc.replace_substring_regex(plain, r"([\pP\pS]+)", r" \1 "), r"[\s\pC]+", " ")
    tokens = pc.split_pattern(pc.utf8_trim(plain, " "), " ")
    coded = pc.list_flatten(tokens).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(t) for t in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]
    n = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    follows = np.roll(hashes, -1)
    pairs = mix(hashes * np.uint64(3) + follows)
    both = np.stack([hashes, pairs], axis=1)
    keep = np.ones(both.shape, bool)
    keep[np.cumsum(n) - 1, 1] = False  # the last word of a text has no pair
    return (both[keep] % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([[0], np.cumsum(2 * n - 1)])


def importance_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """For each bucket the logarithm of its share in target text over that in all text.

    Raw counts cover every document; ``target_ids`` (doc_id) are sampled up to ``TARGET_DOCS``.
    """
    sample = target_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCS)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample.withColumn("target", F.lit(True))), "doc_id", "left").select("text", "target")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in by_size(batches):
            buckets, first = gram_buckets(batch.column("text"))
            raw += np.bincount(buckets, minlength=BUCKETS)
            good = np.repeat(pc.fill_null(batch.column("target"), False).to_numpy(zero_copy_only=False), np.diff(first))
            target += np.bincount(buckets[good], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])

    counts = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, n, good in counts:
        raw[bucket] += n
        target[bucket] += good
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def score_importance(docs: DataFrame, ratios: np.ndarray, seed: int = SEED) -> DataFrame:
    """(doc_id, n_grams, log_weight, draw) of every document; draw is the weight with Gumbel noise
    that depends on the seed and the id alone.  A text without words has weight 0."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            buckets, first = gram_buckets(batch.column("text"))
            total = np.concatenate([[0.0], np.cumsum(sent.value[buckets])])
            weights = total[first[1:]] - total[first[:-1]]
            noise = -np.log(-np.log(batch.column("uniform").to_numpy()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(first)), pa.array(weights), pa.array(weights + noise)],
                                  ["doc_id", "n_grams", "log_weight", "draw"])

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + F.lit(0.5)) / F.lit(2.0**52)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), uniform.alias("uniform"))
            .mapInArrow(run, "doc_id long, n_grams long, log_weight double, draw double"))


def kth_highest(rows: DataFrame, column: str, k: int, most: int = 10_000) -> float:
    """The k-th highest value of a column, found by narrowing histograms until at most
    ``most`` values, or only equal ones, are left."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above, value = 0, F.col(column)
    while low < high:
        step = (high - low) / 1000
        if low + step == low:
            break
        place = F.least(F.floor((value - low) / step), F.lit(999))
        counts = {r[0]: r[1:] for r in rows.where(value.between(low, high)).groupBy(place).agg(F.count("*"), F.min(column), F.max(column)).collect()}
        for b in sorted(counts, reverse=True):
            if above + counts[b][0] >= k:
                n, low, high = counts[b]
                break
            above += counts[b][0]
        if n <= most:
            return sorted((r[0] for r in rows.where(value.between(low, high)).select(column).collect()), reverse=True)[k - above - 1]
    return high


def resample(docs: DataFrame, target_ids: DataFrame, keep: float = KEEP) -> DataFrame:
    """Every document with its weight, and selected: whether it is among the share ``keep``
    of all rows with the highest draws (rows with equal draws at the end are all taken)."""
    path = new_work_dir(docs.sparkSession, "importance")
    score_importance(docs, importance_ratios(docs, target_ids)).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    k = round(keep * scored.count())
    return scored.withColumn("selected", F.col("draw") >= kth_highest(scored, "draw", k) if k else F.lit(False))


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance of every document for text like that labelled as good, and whether it is drawn."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return resample(docs, labels.where("quality = 1"))
