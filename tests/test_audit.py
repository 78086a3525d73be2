"""Refund audit on made-up orders and returns."""

from __future__ import annotations

from tillroll.operators.audit import refund_audit


def test_refund_audit(spark):
    orders = spark.createDataFrame([("O1", "Returned", 10), ("O2", "Completed", 10), ("O3", "Returned", 5), ("O4", "Completed", 1), ("O5", "Returned", 7)],
                                   "order_id string, status string, revenue int").selectExpr("order_id", "status", "cast(revenue as decimal(18,4)) revenue")
    returns = spark.createDataFrame([("O1", 10), ("O2", 6), ("O2", 5), ("O5", 8)], "order_id string, refunded_amount int").selectExpr(
        "order_id", "cast(refunded_amount as decimal(18,4)) refunded_amount")
    found = sorted((r.order_id, r.finding, r.returns, int(r.refunded_amount)) for r in refund_audit(orders, returns).collect())
    assert found == [("O2", "refund_above_revenue", 2, 11), ("O2", "return_without_status", 2, 11), ("O3", "status_without_return", 0, 0),
                     ("O5", "refund_above_revenue", 1, 8)]
