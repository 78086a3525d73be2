"""Standardisation jobs: raw text tables in, typed and tidied tables out.

Every raw column arrives as text exactly as exported.  These jobs normalise
identifiers, parse dates and numbers and tidy labels with built-in
expressions only; nothing is removed here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import clean_label, normalize_id, parse_date, parse_decimal, strip_ws

QUANTITY_TYPE = "decimal(12,3)"
DISCOUNT_TYPE = "decimal(8,4)"
PRICE_TYPE = "decimal(14,4)"
AMOUNT_TYPE = "decimal(18,4)"

# Fallback labels used when a text value is null or blank.
UNKNOWN = "Unknown"
UNKNOWN_CUSTOMER = "Unknown Customer"
UNKNOWN_PRODUCT = "Unknown Product"
UNCATEGORIZED = "Uncategorized"
DEFAULT_STATUS = "Completed"

ORDER_TEXT_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "discount", "unit_price",
                      "status")


def _text(name: str) -> Column:
    """A raw column as text, whatever type it was read with."""
    return F.col(name).cast("string")


def normalize_ids(df: DataFrame, id_columns: Sequence[str], keep: Sequence[str] = ("line_seq",)) -> DataFrame:
    """Replace each id column with its stripped, upper-cased value."""
    return df.select(*keep, *[normalize_id(_text(c)).alias(c) for c in id_columns])


def standardize_dates(df: DataFrame, column: str, keep: Sequence[str] = ("line_seq",)) -> DataFrame:
    """Parse one mixed-format date column; ``raw_date`` keeps the input text."""
    return df.select(*keep, _text(column).alias("raw_date"), parse_date(_text(column)).alias(column))


def standardize_text(df: DataFrame, fallbacks: dict[str, str], keep: Sequence[str] = ("line_seq",)) -> DataFrame:
    """Strip, default and title-case label columns (column -> fallback)."""
    return df.select(*keep, *[clean_label(_text(c), fb).alias(c) for c, fb in fallbacks.items()])


def coerce_numerics(df: DataFrame, types: dict[str, str], defaults: dict[str, str] | None = None,
                    keep: Sequence[str] = ("line_seq",)) -> DataFrame:
    """Parse numeric text columns into decimals (column -> type), null when
    not a number; ``defaults`` fills nulls afterwards (column -> literal)."""
    defaults = defaults or {}
    cols = []
    for c, dtype in types.items():
        parsed = parse_decimal(_text(c), dtype)
        if c in defaults:
            parsed = F.coalesce(parsed, F.lit(defaults[c]).cast(dtype))
        cols.append(parsed.alias(c))
    return df.select(*keep, *cols)


def _stripped(raw: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """First projection: every text column stripped once, so later parsing
    expressions reuse the stripped value instead of re-running the regex."""
    return raw.select(*[strip_ws(_text(c)).alias(c) for c in columns], *keep)


def standardized_customers(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    s = _stripped(raw, ["customer_id", "customer_name", "segment", "country", "city", "signup_date"], keep)
    return s.select(
        normalize_id("customer_id", stripped=True).alias("customer_id"),
        clean_label("customer_name", UNKNOWN_CUSTOMER, stripped=True).alias("customer_name"),
        clean_label("segment", UNKNOWN, stripped=True).alias("segment"),
        clean_label("country", UNKNOWN, stripped=True).alias("country"),
        clean_label("city", UNKNOWN, stripped=True).alias("city"),
        parse_date("signup_date", stripped=True).alias("signup_date"),
        *keep,
    )


def standardized_products(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    s = _stripped(raw, ["product_id", "product_name", "category", "unit_cost", "unit_price"], keep)
    return s.select(
        normalize_id("product_id", stripped=True).alias("product_id"),
        clean_label("product_name", UNKNOWN_PRODUCT, stripped=True).alias("product_name"),
        clean_label("category", UNCATEGORIZED, stripped=True).alias("category"),
        parse_decimal("unit_cost", PRICE_TYPE, stripped=True).alias("unit_cost"),
        parse_decimal("unit_price", PRICE_TYPE, stripped=True).alias("unit_price"),
        *keep,
    )


def standardized_orders(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Order rows with ids, date, numbers and status standardised.  A null
    discount becomes 0 and a blank status ``Completed``."""
    s = _stripped(raw, ORDER_TEXT_COLUMNS, keep)
    return s.select(
        normalize_id("order_id", stripped=True).alias("order_id"),
        parse_date("order_date", stripped=True).alias("order_date"),
        normalize_id("customer_id", stripped=True).alias("customer_id"),
        normalize_id("product_id", stripped=True).alias("product_id"),
        parse_decimal("quantity", QUANTITY_TYPE, stripped=True).alias("quantity"),
        F.coalesce(parse_decimal("discount", DISCOUNT_TYPE, stripped=True),
                   F.lit(0).cast(DISCOUNT_TYPE)).alias("discount"),
        parse_decimal("unit_price", PRICE_TYPE, stripped=True).alias("unit_price"),
        clean_label("status", DEFAULT_STATUS, stripped=True).alias("status"),
        *keep,
    )


def standardized_returns(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    s = _stripped(raw, ["return_id", "order_id", "return_date", "reason", "refunded_amount"], keep)
    return s.select(
        normalize_id("return_id", stripped=True).alias("return_id"),
        normalize_id("order_id", stripped=True).alias("order_id"),
        parse_date("return_date", stripped=True).alias("return_date"),
        clean_label("reason", UNKNOWN, stripped=True).alias("reason"),
        parse_decimal("refunded_amount", AMOUNT_TYPE, stripped=True).alias("refunded_amount"),
        *keep,
    )
