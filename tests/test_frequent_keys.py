"""Keys that a large part of the rows have: no task gets all of their rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import flag_orders
from tillroll.operators.dedup import keep_first_stored
from tillroll.operators.economics import amounts_fit


@pytest.fixture
def shuffled_joins(spark):
    """Joins as for tables that are too large to broadcast or to merge small partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _largest_share(df) -> float:
    parts = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(parts) / sum(parts)


def _parents(spark):
    customers = spark.range(20).select(F.concat(F.lit("C"), "id").alias("customer_id"), *[F.lit("x").alias(c) for c in ("customer_name", "segment", "country", "city")])
    products = spark.range(20).select(F.concat(F.lit("P"), "id").alias("product_id"), F.lit("x").alias("product_name"), F.lit("y").alias("category"),
                                      F.lit(1).cast("decimal(14,4)").alias("unit_cost"))
    return customers, products


def test_orders_without_or_with_one_customer_are_dealt_out(spark, shuffled_joins):
    raw = spark.range(4000).select(
        F.concat(F.lit("O"), "id").alias("order_id"), F.lit("2025-01-02").alias("order_date"), F.when(F.col("id") % 2 == 0, "C1").alias("customer_id"),
        F.lit("P1").alias("product_id"), F.lit("1").alias("quantity"), F.lit("0").alias("discount"), F.lit("2").alias("unit_price"),
        F.lit("Completed").alias("status"), F.col("id").alias("line_seq"))
    flagged = flag_orders(raw, *_parents(spark))
    assert {r["_reject"]: r["count"] for r in flagged.groupBy("_reject").count().collect()} == {None: 2000, "invalid_order_or_missing_dimension": 2000}
    assert _largest_share(flagged) < 0.8


def test_first_stored_row_per_key(spark):
    rows = [("often", 3000 - i) for i in range(1000)] + [(None, 5000 - i) for i in range(500)] + [(f"k{i // 2}", 9000 - i) for i in range(2000)]
    rows += [("k1", 8996), ("k1", 8996)]
    df = spark.createDataFrame(rows, "k string, line_seq int")
    kept = [(r.k, r.line_seq) for r in keep_first_stored(df, "k", ["line_seq"]).select("k", "line_seq").collect()]
    first = {}
    for k, n in rows:
        first[k] = min(n, first.get(k, n))
    assert len(kept) == len(first) and dict(kept) == first


def test_amounts_at_the_limit_of_their_type(spark):
    rows = [("1", "2", "0", "1", True), ("100000000", "999999", "0", "1", True), ("100000000", "1000000", "0", "1", False),
            ("100000000", "1", "0", "1000000", False), ("100000000", "-600000", "0", "600000", False), ("1", None, "0", "1", False)]
    df = spark.createDataFrame([tuple(v if v is None or isinstance(v, bool) else Decimal(v) for v in r) for r in rows],
                               "q decimal(12,3), p decimal(14,4), d decimal(8,4), c decimal(14,4), fits boolean")
    assert df.where(~amounts_fit(*map(F.col, "qpdc")).eqNullSafe(F.col("fits"))).collect() == []
