"""Raw retail exports as Parquet tables.

Every value column is text exactly as exported; ``line_seq`` is the row's
position in its export and defines "first" for de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Logical table name -> stored raw table name.
RAW_TABLE_NAMES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "orders": "raw_orders",
    "returns": "raw_returns",
}
LOGICAL_TABLES = tuple(RAW_TABLE_NAMES)
ORDER_FEED = "order_feed"
CONTRACT_RULES = "contract_rules"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four raw exports under their logical names, as plain scans."""
    return {logical: read_table(spark, base_dir, stored) for logical, stored in RAW_TABLE_NAMES.items()}


def read_contract_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CONTRACT_RULES)


def read_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_FEED)
