"""Joins of many rows to the parents they name.

A few parents, such as the account of counter sales, can be named by a tenth of all
rows.  A join by the parent's key alone gives all of these rows to one task, so rows
of frequent keys are dealt out and their parents repeated for each share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys of more than this part of the rows are frequent, so there are at most 200 of them.
FREQUENT = 0.005
#: Tasks among which the rows of a frequent key are dealt out.
SHARES = 32
SHARE = "_share"


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys of a large part of the rows, and maybe a few others, found in one pass."""
    found = rows.select(F.col(key).alias("key")).stat.freqItems(["key"], FREQUENT)
    return found.select(F.explode("key_freqItems").alias(key)).where(F.col(key).isNotNull()).withColumn("_frequent", F.lit(True))


def dealt_out(rows: DataFrame, parents: DataFrame, key: str, by: Sequence[str | Column],
              frequent: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join by ``key`` with a share to join by as well: ``[key, SHARE]``.

    Rows of a frequent key, and those without one, are dealt out by the columns ``by``.
    ``frequent`` saves a look at ``rows`` where these come from a long plan.
    """
    known = F.broadcast(frequent_keys(rows, key) if frequent is None else frequent)
    share = F.pmod(F.xxhash64(*by), F.lit(SHARES)).cast("int")
    dealt = rows.join(known, key, "left").withColumn(
        SHARE, F.when(F.col("_frequent") | F.col(key).isNull(), share).otherwise(0)).drop("_frequent")
    shares = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    repeated = parents.join(known, key, "left").withColumn(SHARE, F.explode(shares)).drop("_frequent")
    return dealt, repeated
