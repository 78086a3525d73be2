"""Document fingerprints that scale with the text.

A fingerprint keeps every hash of a five-word shingle that lies below a fixed
fraction of the hash range, so that texts of very different lengths stay
comparable: the share of a short text inside a long one can be estimated, and
the fingerprint of joined texts follows from theirs.  A short text, which would
have few hashes below the threshold, keeps its ``LEAST`` smallest ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.ordering import id_key, id_range, id_splits
from tillroll.llm.words import by_size, shingle_hashes

#: One hash in so many is kept.
SCALE = 16
#: Hashes that every text keeps, if it has as many.
LEAST = 64
_THRESHOLD = 2**32 // SCALE


def _trim(hashes: np.ndarray) -> np.ndarray:
    return hashes[:max(LEAST, int(np.searchsorted(hashes, _THRESHOLD)))]


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The kept hashes of each text, ascending; none for a text without words."""
    hashes, first = shingle_hashes(texts)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return [_trim(np.unique(short[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles taken together."""
    return _trim(np.union1d(a, b))


def _reach(sketch: np.ndarray) -> int:
    """Up to this hash the sketch holds all shingles of its text."""
    return 2**32 if len(sketch) < LEAST else max(_THRESHOLD - 1, int(sketch[-1]))


def compare(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Estimates of the Jaccard likeness of two texts and of the share of a's shingles
    that b has.  Two texts without words are alike; a text without words is unlike others."""
    if not len(a) or not len(b):
        return (1.0, 1.0) if len(a) == len(b) else (0.0, 0.0)
    reach = min(_reach(a), _reach(b))
    a, b = a[:np.searchsorted(a, reach, side="right")], b[:np.searchsorted(b, reach, side="right")]
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both), both / max(len(a), 1)


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_size(batches):
            yield pa.record_batch([b.column("doc_id"), pa.array([encode(s) for s in sketches(b.column("text"))], pa.string())],
                                  ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint string")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited form of it and the next document, and compare them.

    "Next" goes by descending doc_id, and from the last document to the first.
    The edited form has the second half of the characters replaced by as many
    from the start of the next document.  Rows of equal or null doc_id (null
    comes last) follow each other in a fixed order.  A null text counts as empty.
    """
    splits = id_splits(docs)
    n = len(splits)
    own, highest = F.col("part"), F.element_at(F.array(*[F.lit(s) for s in splits]), F.col("part") + 1)
    # The highest document of a range follows the lowest one of the range above.
    dealt = (
        docs.select(id_key().alias("key"), F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .withColumn("part", id_range(splits).cast("int"))
        .withColumn("to", F.explode(F.when(F.col("key") == highest, F.array(
            F.struct(own.alias("part"), F.lit(False).alias("guest")),
            F.struct(((own + 1) % n).alias("part"), F.lit(True).alias("guest")),
        )).otherwise(F.array(F.struct(own.alias("part"), F.lit(False).alias("guest"))))))
        .select("doc_id", "text", "key", F.col("to.part").alias("part"), F.col("to.guest").alias("guest"))
        .repartitionById(n, F.col("part"))
        .sortWithinPartitions("guest", F.desc("key"), F.xxhash64("text"), "text")
        .select("doc_id", "text", "guest")
    )
    return dealt.mapInArrow(_compare_in_order, _SCHEMA)


_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, share_in_edited double, share_in_next double")
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), *((c, pa.float64()) for c in ("near_edited", "near_next", "share_in_edited", "share_in_next"))])


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order, then the document that follows the last of them (marked guest)."""
    ids, texts = [], []
    for b in by_size(batches):
        guest = b.column("guest").to_pylist()
        end = guest.index(True) + 1 if True in guest else len(guest)
        ids += b.column("doc_id").to_pylist()[:end]
        texts += b.column("text").to_pylist()[:end]
        if len(texts) > 1:
            yield _compared(ids[:-1], texts)
            ids, texts = ids[-1:], texts[-1:]
        if end < len(guest) or True in guest:
            return


def _compared(ids: list, texts: list[str]) -> pa.RecordBatch:
    halves = [len(t) // 2 for t in texts]
    edited = [t[:len(t) - h] + follows[:h] for t, h, follows in zip(texts[:-1], halves, texts[1:], strict=False)]
    own, changed = sketches(pa.array(texts, pa.large_string())), sketches(pa.array(edited, pa.large_string()))
    to_edited = [compare(a, b) for a, b in zip(own, changed, strict=False)]
    to_next = [compare(a, b) for a, b in zip(own, own[1:], strict=False)]
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((
        ids, [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        [encode(s) for s in own[:-1]], [encode(s) for s in changed],
        [x[0] for x in to_edited], [x[0] for x in to_next], [x[1] for x in to_edited], [x[1] for x in to_next],
    ), _ARROW, strict=True)], schema=_ARROW)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and with the next document."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
