"""Order economics: cost, revenue, profit, margin and month per order row.

All measures are computed exactly in decimals (quantity 12,3 x price 14,4 x
(1 - discount 8,4) is an exact decimal(37,11)) and rounded half-up to four
places only at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import half_up_ratio

MEASURE_TYPE = "decimal(18,4)"


def _measure(c: Column) -> Column:
    # Rounded to 4 places; a value beyond the stored type becomes null.
    return F.round(c, 4).try_cast(MEASURE_TYPE)


def economics_columns(quantity: Column, unit_price: Column, discount: Column, unit_cost: Column,
                      order_date: Column) -> dict[str, Column]:
    """The five derived order columns, keyed by name."""
    revenue = quantity * unit_price * (F.lit(Decimal(1)) - discount)
    cost = unit_cost * quantity
    profit = revenue - cost
    # Narrow the exact values before dividing so the ratio keeps full scale.
    margin = half_up_ratio(profit.try_cast("decimal(31,11)"), revenue.try_cast("decimal(30,11)"), 4)
    return {
        "order_month": F.date_format(order_date, "yyyy-MM"),
        "revenue": _measure(revenue),
        "cost": _measure(cost),
        "gross_profit": _measure(profit),
        "margin": margin.try_cast(MEASURE_TYPE),
    }


def amounts_fit(quantity: Column, unit_price: Column, discount: Column, unit_cost: Column) -> Column:
    """Whether revenue, cost and profit are known and fit their stored type.

    Amounts that are far below the limit as doubles fit; only others are computed exactly.
    """
    q = quantity.cast("double")
    revenue = q * unit_price.cast("double") * (F.lit(1.0) - discount.cast("double"))
    small = (F.abs(revenue) < 1e13) & (F.abs(q * unit_cost.cast("double")) < 1e13)
    exact = economics_columns(quantity, unit_price, discount, unit_cost, F.lit(None).cast("date"))
    fits = [exact[c].isNotNull() for c in ("revenue", "cost", "gross_profit")]
    return F.when(small, F.lit(True)).otherwise(fits[0] & fits[1] & fits[2])


def with_order_economics(orders: DataFrame) -> DataFrame:
    """Add order_month, revenue, cost, gross_profit and margin to rows that
    carry quantity, unit_price, discount, unit_cost and order_date.  Margin
    is null when revenue is zero."""
    cols = economics_columns(F.col("quantity"), F.col("unit_price"), F.col("discount"), F.col("unit_cost"),
                             F.col("order_date"))
    return orders.withColumns(cols)
