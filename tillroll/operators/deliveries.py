"""What later deliveries say about orders: their history, and quarantined orders put right."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.cleaning import REJECT, flag_orders
from tillroll.operators.dedup import keep_first
from tillroll.operators.economics import economics_columns, with_order_economics
from tillroll.operators.trend import SENT_COLUMNS
from tillroll.sources.feed import ARRIVAL_ORDER

HISTORY_COLUMNS = ("order_id", "version", "valid_from", "valid_to", "order_date", "customer_id", "product_id", "quantity", "discount",
                   "unit_price", "revenue", "status")


def valid_deliveries(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Landed order rows that cleaning accepts, with their economics and arrival."""
    return with_order_economics(flag_orders(feed, customers, products, ARRIVAL_ORDER).where(F.col(REJECT).isNull()))


def order_history(loaded: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of each order, from ``valid_from`` until just before ``valid_to``.

    ``loaded`` are the orders of the full load, whose versions are valid from the start (null).
    A valid delivery starts a new version if it changes what was sent before; of several that
    arrive at one moment the last counts.  The latest version has no ``valid_to``.
    """
    values = ["order_id", *SENT_COLUMNS, "revenue"]
    last_at_once = keep_first(deliveries, ["order_id", "arrived_at"], [F.desc("feed_file"), F.desc("line_no")])
    sent = loaded.select(F.lit(None).cast("timestamp").alias("valid_from"), *values).unionByName(
        last_at_once.select(F.col("arrived_at").cast("timestamp").alias("valid_from"), *values))
    by_order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("valid_from"))
    content = F.struct(*SENT_COLUMNS)
    changed = (sent.withColumn("_n", F.row_number().over(by_order)).withColumn("_same", content.eqNullSafe(F.lag(content).over(by_order)))
               .where("_n = 1 or not _same"))
    return changed.select("*", F.row_number().over(by_order).cast("bigint").alias("version"),
                          F.lead("valid_from").over(by_order).alias("valid_to")).select(*HISTORY_COLUMNS)


def orders_as_known(history: DataFrame, moment: datetime) -> DataFrame:
    """The versions that were valid at a moment."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def revenue_as_known(history: DataFrame, moment: datetime) -> DataFrame:
    """Each month's revenue and orders as a report of that moment showed them."""
    return (orders_as_known(history, moment).groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
            .agg(money(F.sum("revenue")).alias("revenue"), F.count("*").alias("orders")).orderBy("order_month"))


def quarantine_followup(flagged: DataFrame, orders: DataFrame, customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders that cleaning rejected altogether: rows, what is wrong with them, and when a
    later delivery put them right, with its revenue.

    ``flagged`` are the standardised order rows with their rejection, ``orders`` the clean ones.
    """
    rejected = flagged.where(F.col("order_id").isNotNull()).join(orders.select("order_id"), "order_id", "left_anti")
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    measures = economics_columns(*map(F.col, ("quantity", "unit_price", "discount", "unit_cost", "order_date")))
    wrong = {
        "order_date": F.col("order_date").isNull(),
        "quantity": F.col("quantity").isNull() | (F.col("quantity") <= 0),
        "unit_price": F.col("unit_price").isNull(),
        "customer_id": F.col("_known").isNull(),
        "product_id": F.col("unit_cost").isNull(),  # no clean product lacks a cost
    }
    checked = rejected.join(known, "customer_id", "left").withColumns(wrong | {
        f"_{c}": measures[c].isNull() for c in ("revenue", "cost", "gross_profit")})
    others = F.greatest(*wrong)
    checked = checked.withColumn("amount", ~others & F.greatest("_revenue", "_cost", "_gross_profit"))
    causes = F.array_compact(F.array(*[F.when(F.bool_or(c), c) for c in (*wrong, "amount")]))
    found = checked.groupBy("order_id").agg(F.count("*").alias("rejected_rows"), causes.alias("causes"))
    first = keep_first(deliveries, ["order_id"], list(ARRIVAL_ORDER)).select(
        "order_id", F.col("arrived_at").cast("timestamp").alias("recovered_at"), F.col("revenue").alias("recovered_revenue"))
    return found.join(first, "order_id", "left")
