"""Audits of the loaded orders and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def refund_audit(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders whose refunds and returns do not fit them, one row per order and finding.

    ``refund_above_revenue``: its returns refund more than its revenue.
    ``return_without_status``: it has returns but is not marked as returned.
    ``status_without_return``: it is marked as returned but has no returns.
    """
    refunds = returns.groupBy("order_id").agg(F.count("*").alias("returns"), F.sum("refunded_amount").alias("refunded_amount"))
    marked = F.col("status") == "Returned"
    audited = orders.select("order_id", "status", "revenue").join(refunds, "order_id", "left").select(
        "order_id", "revenue", marked.alias("marked"), F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce("refunded_amount", F.lit(0)).cast("decimal(38,4)").alias("refunded_amount"))
    has = F.col("returns") > 0
    findings = F.array_compact(F.array(
        F.when(has & (F.col("refunded_amount") > F.col("revenue")), "refund_above_revenue"),
        F.when(has & ~F.col("marked"), "return_without_status"),
        F.when(~has & F.col("marked"), "status_without_return"),
    ))
    return audited.select("order_id", F.explode(findings).alias("finding"), "revenue", "returns", "refunded_amount")
