"""Web pages written as WARC archives and read back record by record.

An archive is a ``.warc.gz`` file with one gzip member for each record, so that any
record can be read on its own.  A payload that several pages share is stored once, as
a response; the other pages get a revisit record that names it and keeps the HTTP header with
the payload's length.  Archives are written by Spark tasks straight to the shared
folder.  A task's archive counts only once it stands in the manifest, which Spark
commits, so that lost or repeated tasks leave no records behind.

The reader takes an archive in pieces: it decompresses a member incrementally, finds the block by
its content length, and checks the digests of block and payload as the bytes go by.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import by_size
from tillroll.session import new_work_dir

#: Payloads from this size on are stored once, however many pages have them.
LEAST_SHARED = 0
#: The date of all records: pages come without the time at which they were fetched.
FETCHED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 20
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


class DamagedArchive(ValueError):
    """An archive whose framing or digests are wrong."""


def digest_text(digest: bytes) -> str:
    """A SHA-1 digest as archives state it: upper-case base32."""
    return base64.b32encode(digest).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit of ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": FETCHED,
        "WARC-Target-URI": quote(url or "", safe=";/?:@&=+$,#%[]!'()*~"), "WARC-Payload-Digest": "sha1:" + digest_text(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": "sha1:" + digest_text(hashlib.sha1(block).digest()), "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{original}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return b"".join([packer.compress(b"WARC/1.1\r\n" + head.encode()), packer.compress(block), packer.compress(b"\r\n\r\n"), packer.flush()])


class _Member:
    """The bytes of one gzip member, decompressed as they are asked for."""

    def __init__(self, file: BinaryIO, ahead: bytes) -> None:
        self.file, self.ahead, self.ready = file, ahead, b""
        self.unpacker = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.unpacker.eof:
            return False
        self.ahead = self.ahead or self.file.read(PIECE)
        found = self.unpacker.decompress(self.ahead, PIECE)
        if not self.ahead and not found and not self.unpacker.eof:
            raise DamagedArchive("the archive ends within a record")
        self.ready += found
        self.ahead = self.unpacker.unconsumed_tail or self.unpacker.unused_data
        return True

    def line(self) -> str:
        while b"\r\n" not in self.ready:
            if not self._more():
                raise DamagedArchive("a record ends within its header")
        line, self.ready = self.ready.split(b"\r\n", 1)
        return line.decode()

    def fields(self) -> dict[str, str]:
        """Header fields up to the empty line; names in lower case."""
        found = {}
        while line := self.line():
            name, _, value = line.partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.ready and not self._more():
                raise DamagedArchive("a record is shorter than its content length")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def rest(self) -> bytes:
        while self._more():
            pass
        return self.ready


@dataclass
class Record:
    """A record of an archive; ``payload`` is empty unless it was asked for and the record holds it."""

    fields: dict[str, str]
    payload_bytes: int
    payload: bytes | None


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(file: BinaryIO, with_payload: bool = False) -> Iterator[Record]:
    """The records of an archive in order, with their digests checked.

    Memory stays at a few pieces of the archive unless payloads are asked for.
    """
    ahead = file.read(PIECE)
    while ahead:
        member = _Member(file, ahead)
        if not member.line().startswith("WARC/"):
            raise DamagedArchive("a record does not start with its version")
        fields = member.fields()
        whole, inner, kept, http, size = hashlib.sha1(), hashlib.sha1(), [], b"", 0
        in_payload = False
        for piece in member.take(int(fields["content-length"])):
            whole.update(piece)
            if not in_payload:
                http += piece
                head, in_payload, piece = http.partition(b"\r\n\r\n")
                if not in_payload:
                    continue
                http = head
            inner.update(piece)
            size += len(piece)
            if with_payload:
                kept.append(piece)
        stated = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        is_revisit = fields["warc-type"] == "revisit"
        if (digest := digest_text(whole.digest())) != fields["warc-block-digest"].removeprefix("sha1:"):
            raise DamagedArchive(f"record {fields['warc-record-id']} has the block digest {digest}")
        if not is_revisit and (size != stated or digest_text(inner.digest()) != fields["warc-payload-digest"].removeprefix("sha1:")):
            raise DamagedArchive(f"record {fields['warc-record-id']} has another payload than its header states")
        if member.rest() != b"\r\n\r\n":
            raise DamagedArchive(f"record {fields['warc-record-id']} is longer than its content length")
        yield Record(fields, stated, b"".join(kept) if with_payload and not is_revisit else None)
        ahead = member.ahead or file.read(PIECE)


def _payload() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit(""))


def originals(pages: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """(page_id, check, original) of the pages whose payload is stored with a page of a higher
    id; ``check`` is a hash of the payload.

    Only ids and digests are shuffled; a payload that very many pages share is
    reduced to its highest id before the shuffle.
    """
    spark, path = pages.sparkSession, new_work_dir(pages.sparkSession, "payload-digests")
    # Payloads can be made to share a SHA-1; the second hash keeps those apart.
    (pages.where(F.octet_length(_payload()) >= least_shared)
     .select(F.col("page_id").cast("long"), F.unhex(F.sha1(_payload())).alias("digest"), F.xxhash64(_payload()).alias("check")).write.parquet(f"{path}/all"))
    known = spark.read.parquet(f"{path}/all")
    shared = known.groupBy("digest", "check").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    known.join(shared, ["digest", "check"]).where("page_id < original").select("page_id", "check", "original").distinct().write.parquet(f"{path}/revisits")
    return spark.read.parquet(f"{path}/revisits")


def write_archives(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED) -> None:
    """Write a record for every page (page_id, url, html) to archives under ``path``, a new folder.

    The payload is the html in UTF-8, of a null html an empty one.  Of pages with equal
    payloads the one with the highest page_id is the response; rows that repeat this id are
    responses too, and so are rows without an id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = by_size(batches, "html")
        if (first := next(pieces, None)) is None:
            return
        store, folder = FileSystem.from_uri(path)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{folder}/archives/{name}", compression=None) as out:
            for piece in chain([first], pieces):
                for row in piece.to_pylist():
                    out.write(record_bytes(row["page_id"], row["url"], (row["html"] or "").encode(), row["original"], row["original"] is not None))
                    n += 1
        yield pa.record_batch([pa.array([name]), pa.array([n], pa.int64())], ["archive", "records"])

    store, folder = FileSystem.from_uri(path)
    store.create_dir(f"{folder}/archives", recursive=True)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), F.xxhash64(_payload()).alias("check"))
    # The revisits are a written table, so Spark knows their size before it decides whether pages are shuffled for them.
    (rows.join(originals(pages, least_shared), ["page_id", "check"], "left").drop("check")
     .mapInArrow(run, "archive string, records long").write.parquet(f"{path}/manifest"))


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row for every record of the archives under ``path``; revisits have no payload
    of their own, but its length and digest.  Archives are dealt to tasks one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)
        for name in (name for batch in batches for name in batch.column("archive").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{folder}/archives/{name}", compression=None) as file:
                for r in read_records(file, with_payload):
                    f = r.fields
                    rows.append((_page(f["warc-record-id"]), f["warc-target-uri"], f["warc-type"], _page(f.get("warc-refers-to")),
                                 r.payload_bytes, f["warc-payload-digest"].removeprefix("sha1:"), r.payload))
                    held += len(r.payload or b"") + 200
                    if held > 1 << 22:
                        yield _record_batch(rows)
                        rows, held = [], 0
            yield _record_batch(rows)

    archives = spark.read.parquet(f"{path}/manifest").select("archive")
    return archives.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "archive").mapInArrow(run, RECORDS)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], [c.split()[0] for c in RECORDS.split(", ")])


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and return what the archives hold of each."""
    path = new_work_dir(spark, "web-archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
