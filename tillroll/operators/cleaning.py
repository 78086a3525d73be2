"""Cleaning with quarantine.

Each cleaner standardises its raw table, flags rows it cannot accept, keeps
the first accepted row per key and returns three views of one flagged plan:

* ``clean``: the dimension or fact table, one row per key;
* ``issues``: one cleaning issue per rejected row (the quarantine);
* ``flagged``: every standardised row with its rejection reason, for callers
  that want to persist the flagged rows once and derive both outputs.

Because rejection happens before de-duplication, a later valid copy of a key
wins over an earlier invalid one.  Children are checked against the *clean*
parents, so an order of a rejected customer is rejected too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import keep_first, keep_first_stored, row_reference
from tillroll.operators.economics import amounts_fit, with_order_economics
from tillroll.operators.lookup import SHARE, dealt_out, frequent_keys
from tillroll.operators.standardize import (
    standardized_customers,
    standardized_orders,
    standardized_products,
    standardized_returns,
)

REJECT = "_reject"
ISSUE_COLUMNS = ("table_name", "issue_type", "row_reference", "column_name", "issue_detail", "issue_source")
DEFAULT_ORDER = ("line_seq",)

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment", "country", "city", "signup_date")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_cost", "unit_price")
ORDER_COLUMNS = ("order_id", "order_date", "order_month", "customer_id", "product_id", "quantity", "discount",
                 "unit_price", "revenue", "cost", "gross_profit", "margin", "status")
RETURN_COLUMNS = ("return_id", "order_id", "return_date", "reason", "refunded_amount")

MISSING_KEY = "missing_key"

# Logical table -> (primary key, clean columns).
TABLE_SHAPES = {
    "customers": ("customer_id", CUSTOMER_COLUMNS),
    "products": ("product_id", PRODUCT_COLUMNS),
    "orders": ("order_id", ORDER_COLUMNS),
    "returns": ("return_id", RETURN_COLUMNS),
}


@dataclass(frozen=True)
class Cleaned:
    """The outputs of one cleaner."""

    table_name: str
    key: str
    flagged: DataFrame
    clean: DataFrame
    issues: DataFrame


def _reject_reason(key: str, invalid: Column, issue_type: str) -> Column:
    # Null-safe: a row is either rejected with a reason or accepted, never lost.
    return (F.when(F.col(key).isNull(), F.lit(MISSING_KEY))
            .when(F.coalesce(invalid, F.lit(True)), F.lit(issue_type)))


def finish_cleaning(table_name: str, flagged: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER,
                    stored: bool = False) -> Cleaned:
    """Clean table and quarantine from an already flagged table of one of
    the four logical tables; ``stored`` if it is read back from staging."""
    key, columns = TABLE_SHAPES[table_name]
    enrich = with_order_economics if table_name == "orders" else None
    return _finish(table_name, key, flagged, columns, order_by, enrich, stored)


def _finish(table_name: str, key: str, flagged: DataFrame, columns: Sequence[str],
            order_by: Sequence[str], enrich=None, stored: bool = False) -> Cleaned:
    accepted = flagged.filter(F.col(REJECT).isNull())
    accepted = keep_first_stored(accepted, key, order_by) if stored else keep_first(accepted, [key], list(order_by))
    if enrich is not None:
        accepted = enrich(accepted)
    clean = accepted.select(*columns)
    issues = issues_from_flagged(table_name, key, flagged, order_by)
    return Cleaned(table_name, key, flagged, clean, issues)


def issues_from_flagged(table_name: str, key: str, flagged: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """One cleaning issue per rejected row of a flagged table."""
    return flagged.filter(F.col(REJECT).isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        F.col(REJECT).alias("issue_type"),
        row_reference(F.col(key), order_by).alias("row_reference"),
        F.lit("").alias("column_name"),
        F.lit("").alias("issue_detail"),
        F.lit("cleaning").alias("issue_source"),
    )


def clean_customers(raw: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> Cleaned:
    """Reject rows without an id or a usable signup date; keep the first
    accepted row per customer_id."""
    std = standardized_customers(raw, order_by)
    flagged = std.withColumn(REJECT, _reject_reason("customer_id", F.col("signup_date").isNull(),
                                                    "invalid_signup_date"))
    return _finish("customers", "customer_id", flagged, CUSTOMER_COLUMNS, order_by)


def clean_products(raw: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> Cleaned:
    """Reject rows with a missing cost, a missing price or a price <= 0.  A
    cost of zero or below is kept (contracts report it)."""
    std = standardized_products(raw, order_by)
    invalid = F.col("unit_cost").isNull() | F.col("unit_price").isNull() | (F.col("unit_price") <= 0)
    flagged = std.withColumn(REJECT, _reject_reason("product_id", invalid, "invalid_price_or_cost"))
    return _finish("products", "product_id", flagged, PRODUCT_COLUMNS, order_by)


def flag_orders(raw: DataFrame, customers: DataFrame, products: DataFrame,
                order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Standardised order rows with the matched product's unit_cost and a
    rejection reason.  ``customers`` needs ``customer_id``; ``products`` needs
    ``product_id`` and ``unit_cost``; both must be unique per key."""
    std = standardized_orders(raw, order_by)
    known_customers = customers.select("customer_id", F.lit(True).alias("_customer_found"))
    known_products = products.select("product_id", F.col("unit_cost"), F.lit(True).alias("_product_found"))
    dealt, known_customers = dealt_out(std, known_customers, "customer_id", order_by)
    placed = dealt.join(known_customers, ["customer_id", SHARE], "left").drop(SHARE)
    dealt, known_products = dealt_out(placed, known_products, "product_id", order_by, frequent_keys(std, "product_id"))
    joined = dealt.join(known_products, ["product_id", SHARE], "left").drop(SHARE)
    invalid = (
        F.col("order_date").isNull()
        | F.col("quantity").isNull()
        | (F.col("quantity") <= 0)
        | F.col("unit_price").isNull()
        | F.col("_customer_found").isNull()
        | F.col("_product_found").isNull()
        # Mistyped figures can exceed the stored amounts; such a row would stop every load.
        | ~amounts_fit(*map(F.col, ("quantity", "unit_price", "discount", "unit_cost")))
    )
    return (joined.withColumn(REJECT, _reject_reason("order_id", invalid, "invalid_order_or_missing_dimension"))
            .drop("_customer_found", "_product_found"))


def clean_orders(raw: DataFrame, customers: DataFrame, products: DataFrame,
                 order_by: Sequence[str] = DEFAULT_ORDER) -> Cleaned:
    """Reject rows without id, date, positive quantity or price, or whose
    customer or product is not clean; keep the first accepted row per
    order_id and add its economics."""
    flagged = flag_orders(raw, customers, products, order_by)
    return _finish("orders", "order_id", flagged, ORDER_COLUMNS, order_by, enrich=with_order_economics)


def flag_returns(raw: DataFrame, orders: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Standardised return rows with a rejection reason; ``orders`` needs
    ``order_id``, unique per key."""
    std = standardized_returns(raw, order_by)
    known_orders = orders.select("order_id", F.lit(True).alias("_order_found"))
    joined = std.join(known_orders, "order_id", "left")
    invalid = (F.col("return_date").isNull() | F.col("refunded_amount").isNull()
               | F.col("_order_found").isNull())
    return (joined.withColumn(REJECT, _reject_reason("return_id", invalid, "invalid_return_or_missing_order"))
            .drop("_order_found"))


def clean_returns(raw: DataFrame, orders: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> Cleaned:
    """Reject rows without id, date or refund, or whose order is not a clean
    order; keep the first accepted row per return_id."""
    return _finish("returns", "return_id", flag_returns(raw, orders, order_by), RETURN_COLUMNS, order_by)


def clean_all(raw: Mapping[str, DataFrame], order_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, Cleaned]:
    """Clean the four logical tables in dependency order: customers and
    products, then orders against them, then returns against clean orders."""
    order_by = order_by or {}
    customers = clean_customers(raw["customers"], order_by.get("customers", DEFAULT_ORDER))
    products = clean_products(raw["products"], order_by.get("products", DEFAULT_ORDER))
    orders = clean_orders(raw["orders"], customers.clean, products.clean, order_by.get("orders", DEFAULT_ORDER))
    returns = clean_returns(raw["returns"], orders.clean, order_by.get("returns", DEFAULT_ORDER))
    return {"customers": customers, "products": products, "orders": orders, "returns": returns}


def quarantine_rows(cleaned: Mapping[str, Cleaned]) -> DataFrame:
    """Every rejected row of every cleaner, one cleaning issue each."""
    frames = [c.issues for c in cleaned.values()]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
