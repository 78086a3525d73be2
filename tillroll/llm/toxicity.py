"""Toxicity scores from subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelling that was never seen shares most of its vector with the known form.
Word vectors are averaged over passages of ``PASSAGE`` words, a linear softmax
rates each passage, and the worst passage rates the text: one insult counts the
same in a short text and in a long one.  Vectors and softmax are trained together
in numpy, from labels of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.language_id import held_out
from tillroll.llm.words import by_size, mix

#: Labelled documents that the model is trained on, at most so many of each label.
SAMPLE_DOCS = 2500
PASSAGE = 10
BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 120
_GRAMS = (3, 4, 5)


def word_indices(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts in lower case, each place's word among them,
    and the index of each text's first place."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), r"[\s\pP\pS\pC]+", " ")
    words = pc.split_pattern(plain, " ")
    coded = pc.list_flatten(words).dictionary_encode()
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
    return coded.dictionary, coded.indices.to_numpy(), first


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of some words, marked at both ends, as (word number, bucket) pairs."""
    marked = pa.array([f"<{w}>" if w else "" for w in words.to_pylist()], pa.large_string())
    ends = np.cumsum(pc.binary_length(marked).to_numpy(), dtype=np.int64)
    data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)[:ends[-1] if len(ends) else 0].astype(np.uint64)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    owners, buckets = [], []
    for n in _GRAMS:
        if len(data) < n:
            continue
        size = len(data) - n + 1
        h = np.full(size, n, np.uint64)
        for j in range(n):
            h = h * np.uint64(0x100000001B3) + data[j:size + j]
        whole = owner[:size] == owner[n - 1:]
        owners.append(owner[:size][whole])
        buckets.append((mix(h[whole]) % np.uint64(BUCKETS)).astype(np.int64))
    return (np.concatenate(owners), np.concatenate(buckets)) if owners else (np.zeros(0, np.int64),) * 2


def _mean(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, values, n) / np.maximum(np.bincount(owner, minlength=n), 1)


def worst_passages(ratings: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest mean of ``PASSAGE`` neighbouring word ratings of each text, and the
    place where that passage starts.  A shorter text is filled up with zeros."""
    n = np.diff(first)
    total = np.concatenate([[0.0], np.cumsum(ratings)])
    counts = np.maximum(n - PASSAGE + 1, 1)
    runs = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(runs[-1]) + np.repeat(first[:-1] - runs[:-1], counts)
    means = (total[np.minimum(start + PASSAGE, np.repeat(first[1:], counts))] - total[start]) / PASSAGE
    best = np.maximum.reduceat(means, runs[:-1]) if len(n) else np.zeros(0)
    at = np.flatnonzero(means == np.repeat(best, counts))
    return best, start[at[np.searchsorted(at, runs[:-1])]]


@dataclass
class ToxicityModel:
    """Each n-gram's share in the softmax margin of the toxic class, and the bias."""

    ratings: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words, places, first = word_indices(texts)
        owner, bucket = subwords(words)
        best, _ = worst_passages(_mean(owner, self.ratings[bucket], len(words))[places], first)
        return 1 / (1 + np.exp(-np.clip(best + self.bias, -50, 50)))


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit n-gram vectors and the softmax to documents labelled as a whole.

    For the first third of the epochs a text is the mean of all its words; then its
    worst passage stands for it.  Both labels weigh the same.  Without both labels
    every text is rated by the label that there is, or 0 without any.
    """
    y = np.array(toxic, float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 5.0 if y.sum() else -5.0)
    words, places, first = word_indices(pa.array(texts, pa.large_string()))
    owner, bucket = subwords(words)
    grams = np.maximum(np.bincount(owner, minlength=len(words)), 1)
    used, bucket = np.unique(bucket, return_inverse=True)
    rng = np.random.default_rng(7)
    vectors = np.zeros((len(used), DIMENSIONS))
    weights = rng.normal(0, 1, (DIMENSIONS, 2))
    bias, rate = 0.0, 0.5
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    squares, weight_squares, bias_squares = np.zeros(vectors.shape), np.zeros(weights.shape), 0.0
    text_of, lengths = np.repeat(np.arange(len(y)), np.diff(first)), np.maximum(np.diff(first), 1)
    for epoch in range(EPOCHS):
        margin = weights[:, 1] - weights[:, 0]
        ratings = _mean(owner, (vectors @ margin)[bucket], len(words))[places]
        if epoch < EPOCHS // 3:
            found = np.bincount(text_of, ratings, len(y)) / lengths
            text, place, part = text_of, places, 1 / lengths
        else:
            found, start = worst_passages(ratings, first)
            counts = np.minimum(first[1:] - start, PASSAGE)
            ends = np.cumsum(counts)
            text = np.repeat(np.arange(len(y)), counts)
            place, part = places[np.arange(ends[-1]) + np.repeat(start - ends + counts, counts)], np.full(len(y), 1 / PASSAGE)
        error = (1 / (1 + np.exp(-np.clip(found + bias, -50, 50))) - y) * share
        by_word = np.bincount(place, (error * part)[text], len(words)) / grams
        by_gram = np.bincount(bucket, by_word[owner], len(used))
        down = by_gram[:, None] * margin + 1e-7 * vectors
        toward = (vectors * by_gram[:, None]).sum(0)[:, None] * np.array([-1.0, 1.0])
        squares += down**2
        weight_squares += toward**2
        bias_squares += error.sum()**2
        # Without a floor, n-grams of a single text would learn as fast as common ones.
        vectors -= rate * down / (np.sqrt(squares) + 0.01 * np.sqrt(squares.max()) + 1e-9)
        weights -= 0.1 * rate * toward / (np.sqrt(weight_squares) + 1e-6)
        bias -= rate * error.sum() / (np.sqrt(bias_squares) + 1e-6)
    ratings = np.zeros(BUCKETS, np.float32)
    ratings[used] = vectors @ (weights[:, 1] - weights[:, 0])
    return ToxicityModel(ratings, float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of labelled documents: of each label the
    ``SAMPLE_DOCS`` with the lowest hashed ids.  Null texts and labels are left out."""
    chosen = reduce(DataFrame.union, [labels.where(F.col("toxic") == label).select("doc_id", F.lit(label).alias("toxic"))
                                      .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for label in (0, 1)])
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").collect()
    rows = sorted(map(tuple, rows))
    return train([r[2] for r in rows], [r[1] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every document, from its text alone; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            scores = sent.value(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
