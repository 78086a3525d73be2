"""Monthly revenue kept current while order files land, with corrections.

A valid row of a landed file adds its order or replaces what was known of it, whatever the sequence
in which files are read: the last row by arrival counts.  An order's latest
values are kept for good, since a correction can come at any time.  Each
micro-batch writes the orders that it changed and the monthly table after it, both under its number,
so that a batch that is repeated after a failure replaces its own output and nothing is counted twice.

Layout of a stream's folder::

    root/orders/batch=<n>      latest known values of the orders that batch n changed, Parquet
    root/months/batch=<n>      sums per month after batch n, Parquet
    root/checkpoint            which files have been read

Batch -1 holds what was known at the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import half_up_ratio, money
from tillroll.operators.deliveries import valid_deliveries
from tillroll.session import new_work_dir, remove_work_dirs
from tillroll.sources.feed import ARRIVAL_ORDER
from tillroll.streaming.order_feed import FEED_SCHEMA

SUM_TYPE = "decimal(28,4)"


def _latest(rows: DataFrame) -> DataFrame:
    """The last row of each order by arrival; what was known at the start comes first."""
    return rows.groupBy("order_id").agg(F.max(F.struct(*ARRIVAL_ORDER, "order_month", "revenue")).alias("r")).select("order_id", "r.*")


def _month_sums(revenue: Column, orders: Column) -> list[Column]:
    return [F.sum(revenue).cast(SUM_TYPE).alias("rev"), F.sum(orders).cast("bigint").alias("orders")]


class MonthlyRevenueStream:
    """The stream's state in ``root``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, products: DataFrame) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.customers, self.products = customers, products

    def start(self, orders: DataFrame) -> None:
        """Note the orders known before the first file."""
        unknown = [F.lit(None).cast(t).alias(c) for c, t in zip(ARRIVAL_ORDER, ("timestamp", "string", "int"), strict=True)]
        orders.select("order_id", *unknown, "order_month", F.col("revenue").cast(SUM_TYPE)).write.parquet(f"{self.root}/orders/batch=-1")
        months = self.spark.read.parquet(f"{self.root}/orders/batch=-1").groupBy("order_month").agg(*_month_sums(F.col("revenue"), F.lit(1)))
        months.withColumn("rev_at_start", F.col("rev")).write.parquet(f"{self.root}/months/batch=-1")

    def _before(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}").where(F.col("batch") < batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of landed rows."""
        folder = new_work_dir(self.spark, "landed-orders")
        _latest(valid_deliveries(batch, self.customers, self.products).select(
            "order_id", F.col("arrived_at").cast("timestamp").alias("arrived_at"), "feed_file", "line_no", "order_month", F.col("revenue").cast(SUM_TYPE).alias("revenue"))).write.parquet(folder)
        sent = self.spark.read.parquet(folder)
        # Of the orders known so far, only those sent again are looked at.
        known = _latest(self._before("orders", batch_id).join(sent.select("order_id"), "order_id", "left_semi"))
        old = [F.col(f"k.{c}").alias(f"old_{c}") for c in ("order_month", "revenue")]
        arrival, known_arrival = (F.struct(*[F.col(f"{side}.{c}") for c in ARRIVAL_ORDER]) for side in "sk")
        changed = sent.alias("s").join(known.alias("k"), "order_id", "left").where(F.col("k.order_month").isNull() | (arrival > known_arrival))
        path = f"{self.root}/orders/batch={batch_id}"
        changed.select("order_id", *[f"s.{c}" for c in (*ARRIVAL_ORDER, "order_month", "revenue")], *old).write.mode("overwrite").parquet(path)
        remove_work_dirs(self.spark, folder)  # a stream takes in batches without end

        orders = self.spark.read.parquet(path)
        added = orders.select("order_month", F.col("revenue").alias("rev"), F.lit(1).alias("orders"))
        removed = orders.where("old_order_month is not null").select("old_order_month", -F.col("old_revenue"), F.lit(-1))
        changes = added.union(removed).withColumn("rev_at_start", F.lit(0).cast(SUM_TYPE))
        last = self._before("months", batch_id).agg(F.max("batch")).first()[0]
        months = self.spark.read.parquet(f"{self.root}/months/batch={last}").select("order_month", "rev", "orders", "rev_at_start").union(changes)
        (months.groupBy("order_month").agg(*_month_sums(F.col("rev"), F.col("orders")), F.sum("rev_at_start").cast(SUM_TYPE).alias("rev_at_start"))
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/months/batch={batch_id}"))

    def run(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process every landed file that was not read yet, then return."""
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        (reader.parquet(landing_dir).writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.root}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def monthly_revenue(self) -> DataFrame:
        """Revenue, orders, average order value and the change of revenue since the start, per month with orders."""
        months = self.spark.read.parquet(f"{self.root}/months")
        last = months.agg(F.max("batch")).first()[0]
        return months.where((F.col("batch") == last) & (F.col("orders") > 0)).select(
            "order_month", money(F.col("rev")).alias("revenue"), "orders", half_up_ratio(F.col("rev"), F.col("orders"), 2).alias("average_order_value"),
            money(F.col("rev") - F.col("rev_at_start")).alias("revenue_change")).orderBy("order_month")
