"""What changed between months, deliveries and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import half_up_ratio, money
from tillroll.operators.cleaning import REJECT, flag_orders
from tillroll.operators.dedup import keep_first
from tillroll.operators.economics import with_order_economics
from tillroll.sources.feed import ARRIVAL_ORDER

RATE = "decimal(38,4)"
# Order columns a later delivery can change, in the order in which changes are named.
SENT_COLUMNS = ("order_date", "customer_id", "product_id", "quantity", "discount", "unit_price", "status")


def revenue_change_drivers(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Why revenue changed against the nearest earlier month with orders.

    ``order_count`` is what the change in orders brought at the earlier month's average
    order value, ``order_value`` the rest; ``category`` and ``segment`` give the
    change of each product category and customer segment.  All windows run over one row
    per month.
    """
    in_order = Window.orderBy("order_month")
    months = orders.groupBy("order_month").agg(F.sum("revenue").alias("now"), F.count("*").alias("n_now")).select(
        "*", F.lag("now").over(in_order).alias("then"), F.lag("n_now").over(in_order).alias("n_then"),
        F.lead("order_month").over(in_order).alias("next_month"))
    now, n_now, then, n_then = map(F.col, ("now", "n_now", "then", "n_then"))
    whole = months.where(n_then.isNotNull()).select("order_month", F.inline(F.array(
        F.struct(F.lit("order_count").alias("driver"), F.lit("all").alias("value"),
                 half_up_ratio((n_now - n_then) * then, n_then, 2).alias("change")),
        F.struct(F.lit("order_value").alias("driver"), F.lit("all").alias("value"),
                 half_up_ratio(now * n_then - then * n_now, n_then, 2).alias("change")))))

    def changes(driver: str, dimension: DataFrame, key: str) -> DataFrame:
        # Orders are summed per key before the join; each sum counts for its month and against the next one.
        sums = (orders.groupBy("order_month", key).agg(F.sum("revenue").alias("revenue"))
                .join(dimension.select(key, F.col(driver).alias("value")), key)
                .groupBy("order_month", "value").agg(F.sum("revenue").cast(RATE).alias("revenue")))
        moved = sums.join(months.select("order_month", "next_month", "n_then"), "order_month").select("value", F.inline(F.array(
            F.struct(F.when(n_then.isNotNull(), F.col("order_month")).alias("order_month"), F.col("revenue")),
            F.struct(F.col("next_month").alias("order_month"), (-F.col("revenue")).alias("revenue")))))
        return (moved.where(F.col("order_month").isNotNull()).groupBy("order_month", "value")
                .agg(money(F.sum("revenue")).alias("change"))
                .select("order_month", F.lit(driver).alias("driver"), "value", "change"))

    return (whole.unionByName(changes("category", products, "product_id"))
            .unionByName(changes("segment", customers, "customer_id")).orderBy("order_month", "driver", "value"))


def stale_orders(stored: DataFrame, feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Stored orders whose last valid delivery differs from what is stored.

    Loading never updates a known order, so these show how far the warehouse has
    drifted from its source.  Rows that cleaning would reject are no delivery.
    """
    valid = flag_orders(feed, customers, products, ARRIVAL_ORDER).where(F.col(REJECT).isNull())
    latest = with_order_economics(keep_first(valid, ["order_id"], [F.desc(c) for c in ARRIVAL_ORDER]))
    both = stored.alias("s").join(latest.alias("l"), "order_id")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}")), c) for c in SENT_COLUMNS]))
    return both.select(
        "order_id", changed.alias("changed_columns"), F.col("s.status").alias("stored_status"),
        F.col("l.status").alias("latest_status"), (F.col("l.revenue") - F.col("s.revenue")).cast(RATE).alias("revenue_change"),
        F.col("l.arrived_at").cast("timestamp").alias("last_sent_at")).where(F.size("changed_columns") > 0)


def issue_trend(history: DataFrame) -> DataFrame:
    """Issue counts and rates per run, table and issue type, with the change of the rate
    since the run before.

    ``history`` has (run_id, landed_on, table_name, rows_read, issue_type, issue_count);
    a table without issues has one row with a null type.  A type found in any run has a row
    in every run that reports on its table.  The history holds a few rows per run.
    """
    numbered = history.withColumn("run_no", (F.dense_rank().over(Window.orderBy("run_id")) - 1).cast("bigint"))
    found = numbered.where(F.col("issue_type").isNotNull())
    grid = numbered.select("run_no", "landed_on", "table_name", "rows_read").distinct().join(
        found.select("table_name", "issue_type").distinct(), "table_name")
    counts = grid.join(found.select("run_no", "table_name", "issue_type", "issue_count"),
                       ["run_no", "table_name", "issue_type"], "left").fillna(0, ["issue_count"])
    rate = F.coalesce(half_up_ratio(F.col("issue_count"), F.col("rows_read"), 4), F.lit(0)).cast(RATE)
    before = F.lag("issue_rate").over(Window.partitionBy("table_name", "issue_type").orderBy("run_no"))
    return (counts.withColumn("issue_rate", rate)
            .select("run_no", "landed_on", "table_name", "issue_type", "issue_count", "rows_read", "issue_rate",
                    (F.col("issue_rate") - before).cast(RATE).alias("rate_change"))
            .orderBy("run_no", "table_name", "issue_type"))
