"""Language identification by compression.

Each language has a zstandard dictionary of raw text in that language.  The words
of a text, in lower case, are compressed with every dictionary, and the one that
makes them smallest names its language.  A text without letters has no language, and where the best two sizes
are close the text is marked as unsure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import by_size

#: Documents that a language's dictionary is made of, at most.
SAMPLE_DOCS = 150
#: Bytes of a dictionary, at most.
DICTIONARY_BYTES = 1 << 17
#: Characters compressed at once: beyond them a text would teach the compressor its own language.
PIECE = 2000
#: Share of its size that the second best language must add for a text to be sure.
MARGIN = 0.01
UNKNOWN = "und"
#: Compressed with every piece: without something that is sure to shrink, the
#: compressor stores a few words as they are, and all languages get the same size.
_FILLER = "." * 64 + " "
_LEVEL = 3
_NO_LETTERS = re.compile(r"[\W\d_]+")


def plain_words(text: str) -> str:
    """The letters of a text in lower case, with one space between words and no word twice in a row."""
    return " ".join(word for word, _ in groupby(_NO_LETTERS.sub(" ", text.lower()).split()))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """One dictionary for each language of (doc_id, text, lang), from a bounded sample.

    Of each language the ``SAMPLE_DOCS`` documents with the lowest hashed ids are
    taken, and their lines dealt in turn until ``DICTIONARY_BYTES`` are full.
    """
    ids = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS).select("doc_id", "n")
    rows = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "n", "text").where("lang is not null and text is not null").collect()
    lines: dict[str, list[tuple]] = {}
    for lang, n, text in sorted({tuple(r) for r in rows}):
        lines.setdefault(lang, []).extend((i, n, line) for i, line in enumerate(map(plain_words, text.split("\n"))) if line)
    found = {}
    for lang, own in lines.items():
        distinct = dict.fromkeys(line for _, _, line in sorted(own))
        found[lang] = "\n".join(distinct).encode()[:DICTIONARY_BYTES]
    return {lang: data for lang, data in sorted(found.items()) if len(data) >= 8}


class LanguageSizes:
    """Compressed sizes of texts under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.langs, self.compressors = list(dictionaries), []
        for data in dictionaries.values():
            content = zstd.ZstdCompressionDict(data, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=_LEVEL)
            self.compressors.append(zstd.ZstdCompressor(level=_LEVEL, dict_data=content, write_content_size=False))
        self.filler = self._sizes("") - 1

    def _sizes(self, words: str) -> np.ndarray:
        data = (_FILLER + words).encode()
        return np.array([len(c.compress(data)) for c in self.compressors], float)

    def __call__(self, words: str) -> np.ndarray:
        return sum(np.maximum(self._sizes(words[at:at + PIECE]) - self.filler, 1) for at in range(0, len(words), PIECE))

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the margin is clear."""
        if text is None or not self.langs or not any(map(str.isalpha, words := plain_words(text))):
            return UNKNOWN, 0.0, False
        sizes = self(words)
        best = int(np.argmin(sizes))
        rest = np.delete(sizes, best)
        margin = 1 - sizes[best] / rest.min() if len(rest) else 1.0
        return self.langs[best], float(1 - np.exp(-margin / (4 * MARGIN))), bool(margin >= MARGIN)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score, sure) of every document.

    lang_pred is a learned language, or ``und`` for a text that is null or has no
    letter (and for all texts if nothing was learned).  score, from 0 to 1, grows
    with the margin between the best two languages; sure says that the margin
    reaches ``MARGIN``.  Equal sizes go to the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = LanguageSizes(sent.value)
        for batch in by_size(batches):
            found = [sizes.judge(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "sure"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, sure boolean"))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The documents, with all their columns, whose language is sure."""
    sent = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = LanguageSizes(sent.value)
        for batch in by_size(batches):
            yield batch.filter(pa.array([sizes.judge(text)[2] for text in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "sure")
