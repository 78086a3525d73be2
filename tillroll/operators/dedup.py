"""Ordered de-duplication.

"First" always means lowest by an explicit ordering column (the export's line
position), never whatever row a shuffle happens to deliver first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.lookup import frequent_keys

_RANK = "_rank_in_key"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key by ``order_by``; null keys form one group.

    ``row_number() == 1`` lets Spark run a partial group limit on the map side
    before the shuffle, so a key holding a large share of the rows is cut to
    one row per input partition before it is moved.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def keep_first_stored(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """``keep_first`` for a stored table of almost unique keys; it is read three times.

    The limit before the shuffle sorts all that a task reads, which can be millions of rows.  Here it
    is left to the few frequent keys and to rows without a key; all others are sorted after the shuffle alone.
    """
    marked = df.join(F.broadcast(frequent_keys(df, key)), key, "left")
    frequent = F.col("_frequent").isNotNull() | F.col(key).isNull()
    # Spark puts a limit before the shuffle for a row number, but not for a count.
    place = F.count("*").over(Window.partitionBy(key).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0))
    rare = marked.where(~frequent).withColumn(_RANK, place).where(F.col(_RANK) == 1).drop(_RANK)
    return keep_first(marked.where(frequent), [key], order_by).unionByName(rare).drop("_frequent")


def later_duplicates(df: DataFrame, key: Column, order_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose ``key`` value already occurred at a lower
    ``order_col``, among rows that are equal in ``within``.  ``order_col`` must be unique within ``df``.

    The first row per key is found with a map-side-limited window; the later
    rows are then the anti-join on the unique ordering column, which spreads
    evenly over partitions however skewed the key is.
    """
    firsts = keep_first(df.select(key.alias("_dup_key"), order_col, *within), ["_dup_key", *within], [order_col])
    return df.join(firsts.select(order_col), order_col, "left_anti")


def row_reference(id_col: Column, order_cols: Sequence[str]) -> Column:
    """Reference to a row in issue logs: its id, or its ordering position as
    text when the id is null."""
    position = F.concat_ws(":", *[F.col(c).cast("string") for c in order_cols])
    return F.coalesce(id_col, position)
