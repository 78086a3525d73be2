"""Estimates from summaries that are kept and extended instead of rereading orders.

Summaries are Spark's own sketches: of fixed size, and merged by adding the rows of new
loads to the table that holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 2**16 registers, 64 KB a month: a standard error of 0.4%.
BUYER_BITS = 16
#: Rank error of about 0.15%.
VALUE_ITEMS = 2000
SHARES = {"median": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_buyers(orders: DataFrame) -> DataFrame:
    """(order_month, buyers): a summary of each month's customers."""
    return orders.groupBy("order_month").agg(F.hll_sketch_agg("customer_id", F.lit(BUYER_BITS)).alias("buyers"))


def active_customers(summaries: DataFrame) -> DataFrame:
    """How many different customers bought in any span of months.

    ``summaries`` has rows of ``monthly_buyers``, one or more for each month.  A span
    that ends a month later adds one summary to the span before it.
    """
    months = summaries.groupBy("order_month").agg(F.hll_union_agg("buyers").alias("buyers"))
    spans = months.select(F.col("order_month").alias("first_month")).join(months, F.col("first_month") <= F.col("order_month"))
    so_far = Window.partitionBy("first_month").orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("first_month", F.col("order_month").alias("last_month"),
                        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).cast("double").alias("customers"))


def order_value_summaries(lines: DataFrame) -> DataFrame:
    """(category, country, orders, revenues): a summary of the order values of each
    product category and country; revenues are held in ten-thousandths."""
    exact = (F.col("revenue") * 10000).cast("bigint")
    return lines.groupBy("category", "country").agg(F.count("*").alias("orders"), F.kll_sketch_agg_bigint(exact, F.lit(VALUE_ITEMS)).alias("revenues"))


def order_value_quantiles(summaries: DataFrame) -> DataFrame:
    """Typical and exceptional order values per category and country, with totals per category,
    per country and overall (null where all are taken together).

    ``summaries`` has rows of ``order_value_summaries``, one or more for each pair.  Each
    value is that of an order.
    """
    levels = F.explode(F.array(*[F.struct(F.when(F.lit(a), F.col("category")).alias("category"), F.when(F.lit(b), F.col("country")).alias("country"),
                                          F.lit(2 * a + b).alias("level")) for a in (True, False) for b in (True, False)]))
    merged = (summaries.select(levels.alias("row"), "orders", "revenues").groupBy("row")
              .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("revenues", F.lit(VALUE_ITEMS)).alias("revenues")))

    def value(share: float) -> Column:
        return (F.kll_sketch_get_quantile_bigint("revenues", F.lit(share)).cast("decimal(22,0)") / 10000).cast("decimal(18,4)")

    return merged.select("row.category", "row.country", "orders", *[value(share).alias(name) for name, share in SHARES.items()])
