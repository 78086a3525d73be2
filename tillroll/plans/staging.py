"""Staged cleaning: write each cleaner's flagged rows and clean table once.

The four cleaners feed many outputs (clean tables, quarantine, counts,
KPIs).  Written once to shared storage, the flagged tables cut the lineage
at every layer: later plans stay small, nothing is cleaned twice, and a lost
executor recomputes from the staged files, not from the raw exports.
Children are cleaned against the staged parents.  A table is staged when it is
first asked for, with its parents alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tillroll.operators.cleaning import Cleaned, clean_customers, clean_products, finish_cleaning, flag_orders, \
    flag_returns

STAGED_TABLES = ("customers", "products", "orders", "returns")


def is_readable(spark: SparkSession, path: str) -> bool:
    """Whether a staged table is still there (work folders can be emptied)."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


class StagedCleaning(Mapping[str, Cleaned]):
    """The cleaned forms of the raw tables, written under ``folder`` on first use."""

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame], folder: str):
        self.spark = spark
        self.raw = raw
        self.folder = folder.rstrip("/")
        self._staged: dict[str, Cleaned] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(STAGED_TABLES)

    def __len__(self) -> int:
        return len(STAGED_TABLES)

    def __getitem__(self, table: str) -> Cleaned:
        if table not in STAGED_TABLES:
            raise KeyError(table)
        if table not in self._staged or not self._readable(table):
            self._staged[table] = self._stage(table)
        return self._staged[table]

    def _readable(self, table: str) -> bool:
        return all(is_readable(self.spark, f"{self.folder}/{table}/{part}") for part in ("flagged", "clean"))

    def _flagged(self, table: str) -> DataFrame:
        if table == "customers":
            return clean_customers(self.raw[table]).flagged
        if table == "products":
            return clean_products(self.raw[table]).flagged
        if table == "orders":
            return flag_orders(self.raw[table], self["customers"].clean, self["products"].clean)
        return flag_returns(self.raw[table], self["orders"].clean)

    def _stage(self, table: str) -> Cleaned:
        base = f"{self.folder}/{table}"
        self._flagged(table).write.mode("overwrite").parquet(f"{base}/flagged")
        cleaned = finish_cleaning(table, self.spark.read.parquet(f"{base}/flagged"), stored=table in ("orders", "returns"))
        # The clean table feeds nearly every later query: write it once too, so
        # they read it without repeating the de-duplication shuffle.
        cleaned.clean.write.mode("overwrite").parquet(f"{base}/clean")
        return Cleaned(table, cleaned.key, cleaned.flagged, self.spark.read.parquet(f"{base}/clean"), cleaned.issues)


def input_signature(frames: Mapping[str, DataFrame]) -> str:
    """Identity of the files behind some scans, by path, size and modification time, so
    that a changed input is staged again.  Spark lists the files; no row is read."""
    spark = next(iter(frames.values())).sparkSession
    files = {name: [unquote(f) for f in frames[name].inputFiles()] for name in sorted(frames)}
    paths = sorted({f for found in files.values() for f in found})
    listed = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime").collect() if paths else []
    lines = [repr(files), *sorted(repr(tuple(r)) for r in listed)]
    return sha256("\n".join(lines).encode()).hexdigest()
