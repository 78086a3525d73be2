"""Token-id files: documents tokenised in order and stored as packed blocks.

A file set is a Parquet folder with one row per segment, a run of whole
documents in ascending doc_id.  ``part`` and ``segment`` order the rows;
``doc_ids`` and ``doc_tokens`` say what the segment holds, ``blocks`` its ids as
packed blocks and ``block_starts`` the byte where each block starts.  Spark's own
writer commits the files, so lost executors leave no partial output, and any store
that Spark reaches will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.ordering import id_key, id_range, id_splits
from tillroll.llm.packing import pack, unpack
from tillroll.llm.words import by_size
from tillroll.session import new_work_dir

#: A segment ends after the document with which it reaches so many ids.
SEGMENT_TOKENS = 1 << 18
#: Distinct pieces of text whose ids a worker remembers.
REMEMBERED = 800_000
#: Left out are letters that a tokenizer may take apart into a letter and a mark: İ, and some from the Hebrew block on.
_MARKS_AFTER_WORD = r"([^\PL\x{130}\x{590}-\x{10ffff}]|\pN)([!-/:;=?@]+) "


class PieceTokenizer:
    """Tokenises texts by way of their distinct pieces between spaces and line ends.

    Right for tokenizers whose tokens neither contain white space nor span a word and
    the marks after it: the ids of a text are then those of its pieces in a row, and
    each distinct piece is given to the tokenizers library once.  If the tokenizer lowers
    letters itself, pieces that differ only in the case of A-Z count as one.
    """

    def __init__(self, file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        # Found in a text before its letters are lowered.
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        found = [e.ids for i in range(0, len(pieces), 4096)
                 for e in self.tokenizer.encode_batch_fast(pieces[i:i + 4096], add_special_tokens=False)]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.ids = np.concatenate([self.ids, *(np.array(x, np.uint32) for x in found)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (null: none), and the number of ids of each."""
        flat = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        if self.lowers:
            lowered = pc.ascii_lower(flat)
            if not any(pc.any(pc.match_substring(lowered, token)).as_py() for token in self.added):
                flat = lowered
        flat = pc.replace_substring_regex(flat, _MARKS_AFTER_WORD, r"\1 \2 ")  # one piece for "word", "word," and "word?!"
        pieces = pc.split_pattern(flat, " ")
        coded = pc.list_flatten(pieces).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED:
            self._forget()
        places = [self.known.get(p, -1) for p in distinct]
        if -1 in places:
            self._learn([p for p, place in zip(distinct, places, strict=True) if place < 0])
            places = [self.known[p] for p in distinct]
        which = np.array(places, np.int64)[coded.indices.to_numpy()]
        counts = self.ends[which + 1] - self.ends[which]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.ends[which] - total[:-1], counts)]
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])
        return ids, np.diff(total[bounds])


@cache
def piece_tokenizer(file: str) -> PieceTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return PieceTokenizer(file)


_SEGMENTS = "part int, segment int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, block_starts array<int>, blocks binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise every whole text, append ``end_id`` to each document, and write the ids
    in ascending doc_id (null first; equal ids by text) to a new folder.  A null text
    counts as empty.  Text is shuffled once, into ranges of ids."""
    splits = id_splits(docs)
    dealt = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), id_range(splits).cast("int").alias("part"),
                         id_key().alias("key"))
             .repartitionById(len(splits), F.col("part")).sortWithinPartitions("key", F.xxhash64("text"), "text").drop("key"))
    dealt.mapInArrow(_segment_writer(tokenizer_file, end_id), _SEGMENTS).write.parquet(path)


def _segment_writer(tokenizer_file: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, segment, first = None, 0, 0
        ids, docs, counts, part = [], [], [], 0

        def done() -> pa.RecordBatch:
            packed, starts = pack(np.concatenate(ids))
            row = [part, segment, first, sum(map(len, ids)), np.concatenate(docs).tolist(), np.concatenate(counts), starts, packed]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)],
                                   ["part", "segment", "first", "n_tokens", "doc_ids", "doc_tokens", "block_starts", "blocks"])

        for batch in by_size(batches, most=SEGMENT_TOKENS * 8):
            tokenizer = tokenizer or piece_tokenizer(tokenizer_file)
            part = batch.column("part")[0].as_py()
            found, n = tokenizer.encode(batch.column("text"))
            ids.append(np.insert(found, np.cumsum(n), end_id))
            docs.append(np.array(batch.column("doc_id").to_pylist(), object))
            counts.append(n + 1)
            if sum(map(len, ids)) >= SEGMENT_TOKENS:
                yield done()
                first, segment = first + sum(map(len, ids)), segment + 1
                ids, docs, counts = [], [], []
        if ids:
            yield done()

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (the ids of all documents
    before it), n_tokens (with the end id) and its ids."""
    return _read(spark, path, "ids array<long>", lambda ids: pa.array(ids, pa.list_(pa.int64())))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, but with the CRC-32 of the ids, taken as little-endian
    unsigned 32-bit numbers, in place of the ids."""
    return _read(spark, path, "ids_crc32 long", lambda ids: pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()))


def _read(spark: SparkSession, path: str, last: str, column: Callable[[list[np.ndarray]], pa.Array]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                counts = row.column("doc_tokens")[0].values.to_numpy()
                ids = unpack(row.column("blocks")[0].as_py(), row.column("block_starts")[0].values.to_numpy(), int(counts.sum()))
                ends = np.cumsum(counts)
                yield pa.record_batch([row.column("doc_ids")[0].values, pa.array(row.column("first")[0].as_py() + ends - counts),
                                       pa.array(counts), column(np.split(ids, ends[:-1]))],
                                      ["doc_id", "start", "n_tokens", last.split()[0]])

    segments = spark.read.parquet(path)
    # One row for each written part, of which there are as many as shuffle partitions: the ids in all parts before it.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (segments.join(F.broadcast(before), "part")
            .select("doc_ids", "doc_tokens", "block_starts", "blocks", (F.col("first") + F.col("before")).alias("first"))
            .mapInArrow(run, f"doc_id long, start long, n_tokens long, {last}"))


def token_id_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write documents as token-id files in the shared work folder and return what the files hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_digests(spark, path)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start, length and checksum of every document in the token-id files written from all documents."""
    return token_id_files(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
