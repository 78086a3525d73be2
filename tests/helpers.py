"""Builders of small raw tables for tests (all values are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_COLS = ["customer_id", "customer_name", "segment", "country", "city", "signup_date"]
PRODUCT_COLS = ["product_id", "product_name", "category", "unit_cost", "unit_price"]
ORDER_COLS = ["order_id", "order_date", "customer_id", "product_id", "quantity", "discount", "unit_price", "status"]
RETURN_COLS = ["return_id", "order_id", "return_date", "reason", "refunded_amount"]


def raw_table(spark: SparkSession, cols: list[str], rows: list[tuple]) -> DataFrame:
    """Rows as text columns plus line_seq = 1-based position."""
    schema = ", ".join(f"{c} string" for c in cols) + ", line_seq bigint"
    return spark.createDataFrame([tuple(r) + (i + 1,) for i, r in enumerate(rows)], schema)


def retail_tables(spark: SparkSession, customers=None, products=None, orders=None, returns=None) -> dict:
    return {
        "customers": raw_table(spark, CUSTOMER_COLS, customers or []),
        "products": raw_table(spark, PRODUCT_COLS, products or []),
        "orders": raw_table(spark, ORDER_COLS, orders or []),
        "returns": raw_table(spark, RETURN_COLS, returns or []),
    }


def base_tables(spark: SparkSession, orders=None, returns=None, customers=None, products=None) -> dict:
    """Two customers, two products and the given orders and returns."""
    customers = customers if customers is not None else [
        ("C-00000001", "ana", "consumer", "portugal", "lisbon", "2021-01-01"),
        ("C-00000002", "bo", "Corporate", "Kenya", None, "2022-02-02"),
    ]
    products = products if products is not None else [
        ("P-000001", "kettle", "kitchen", "40.00", "100.00"),
        ("P-000002", "kite", "TOYS", "5.00", "10.00"),
    ]
    return retail_tables(spark, customers, products, orders or [], returns or [])
