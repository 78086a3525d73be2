"""Documents dealt to partitions in order of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(2**63)


def id_key() -> Column:
    """doc_id as a sort key; null comes before every number."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST))


def id_splits(docs: DataFrame) -> list[int]:
    """Ascending ids that cut the documents into ranges of about equal row counts.

    Each is the highest id of its range.  There is at most one range for each
    shuffle partition of the session; only the id column is read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit((i + 1) / parts) for i in range(parts)])
    found = docs.agg(F.percentile_approx(id_key(), shares, 100 * parts).alias("s")).first()["s"]
    return sorted(set(found or [LOWEST]))


def id_range(splits: list[int]) -> Column:
    """The number of the range that an id falls into, from 0."""
    return F.size(F.filter(F.array(*[F.lit(s) for s in splits[:-1]]).cast("array<long>"), lambda s: s < id_key()))
