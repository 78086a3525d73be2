"""The five KPI tables over the warehouse, plus monthly extremes.

Money is rounded half-up to 2 places and ratios to 4, always from exact
unrounded sums of the stored 4-place measures.  Fact-side aggregation runs
before any dimension join (dimension keys are unique, so this is valid), so
the join moves one row per product or customer instead of one per order, and
partial aggregation on the map side absorbs hot keys such as a counter
account.  Order counts use ``count`` of order_id: the warehouse keeps
order_id unique (load constraints), so it equals the distinct count without
the extra shuffle a distinct aggregate needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import half_up_ratio, money

RATIO = 4


def executive_overview(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """One row: revenue, orders, buying customers, AOV, profit, margin,
    refunds and return rate (return rows per order)."""
    o = orders.agg(
        F.sum("revenue").alias("rev"),
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("gross_profit").alias("gp"),
    )
    r = returns.agg(F.sum("refunded_amount").alias("refund"), F.count(F.lit(1)).alias("return_rows"))
    return overview_of(o, r)


def overview_of(o: DataFrame, r: DataFrame) -> DataFrame:
    """The overview from one row of order totals (rev, total_orders, total_customers, gp) and one of
    returns (refund, return_rows)."""
    return o.crossJoin(r).select(
        money(F.coalesce(F.col("rev"), F.lit(0))).alias("total_revenue"),
        F.col("total_orders"),
        F.col("total_customers"),
        half_up_ratio(F.col("rev"), F.col("total_orders"), 2).alias("average_order_value"),
        money(F.coalesce(F.col("gp"), F.lit(0))).alias("gross_profit"),
        half_up_ratio(F.col("gp"), F.col("rev"), RATIO).alias("gross_margin"),
        money(F.coalesce(F.col("refund"), F.lit(0))).alias("refunded_amount"),
        half_up_ratio(F.col("return_rows"), F.col("total_orders"), RATIO).alias("return_rate"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Per order_month: revenue, orders, AOV and growth against the previous
    month present.  The growth window runs after aggregation, over one row
    per month, so its single partition stays tiny."""
    return monthly_revenue_of(orders.groupBy("order_month").agg(F.sum("revenue").alias("rev"), F.count("order_id").alias("orders")))


def monthly_revenue_of(by_month: DataFrame) -> DataFrame:
    """Monthly revenue from sums per month (rev, orders)."""
    prev = F.lag("rev").over(Window.orderBy("order_month"))
    return by_month.select(
        "order_month",
        money(F.col("rev")).alias("revenue"),
        F.col("orders"),
        half_up_ratio(F.col("rev"), F.col("orders"), 2).alias("average_order_value"),
        half_up_ratio(F.col("rev") - prev, prev, RATIO).alias("monthly_growth"),
    ).orderBy("order_month")


def _product_measures(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("rev"), F.sum("gross_profit").alias("gp"))


def product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``product_figures``, largest revenue first, ties by product_id."""
    return product_figures(orders, products).orderBy(F.desc("revenue"), "product_id")


def product_figures(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: units, revenue, profit and margin, in no order."""
    return product_figures_of(_product_measures(orders), products)


def product_figures_of(measures: DataFrame, products: DataFrame) -> DataFrame:
    """Product figures from sums per product (units, rev, gp)."""
    return (measures.join(products.select("product_id", "product_name", "category"), "product_id", "inner")
            .select(
                "product_id", "product_name", "category",
                F.col("units").cast("decimal(38,3)").alias("units_sold"),
                money(F.col("rev")).alias("revenue"),
                money(F.col("gp")).alias("gross_profit"),
                half_up_ratio(F.col("gp"), F.col("rev"), RATIO).alias("gross_margin"),
            ))


def customer_analysis(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_figures``, largest revenue first, ties by customer_id."""
    return customer_figures(orders, customers).orderBy(F.desc("revenue"), "customer_id")


def customer_figures(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying customer: orders, revenue, AOV and a repeat flag, in no order."""
    return customer_figures_of(orders.groupBy("customer_id").agg(F.count("order_id").alias("orders"), F.sum("revenue").alias("rev")), customers)


def customer_figures_of(measures: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer figures from sums per customer (orders, rev)."""
    attrs = customers.select("customer_id", "customer_name", "segment", "country", "city")
    return (measures.join(attrs, "customer_id", "inner")
            .select(
                "customer_id", "customer_name", "segment", "country", "city",
                F.col("orders"),
                money(F.col("rev")).alias("revenue"),
                half_up_ratio(F.col("rev"), F.col("orders"), 2).alias("average_order_value"),
                F.when(F.col("orders") > 1, 1).otherwise(0).cast("int").alias("repeat_customer"),
            ))


def returns_quality(returns: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category, reason): return rows and refunds, largest refund first.

    Returns are joined to orders on order_id (both sides spread evenly) and
    pre-aggregated per (product_id, reason) before the product lookup."""
    per_product = (returns.select("order_id", "reason", "refunded_amount")
                   .join(orders.select("order_id", "product_id"), "order_id", "inner")
                   .groupBy("product_id", "reason")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("refunded_amount").alias("refund")))
    return (per_product.join(products.select("product_id", "category"), "product_id", "inner")
            .groupBy("category", "reason")
            .agg(F.sum("n").alias("returns"), F.sum("refund").alias("refund"))
            .select("category", "reason", F.col("returns").cast("bigint").alias("returns"),
                    money(F.col("refund")).alias("refunded_amount"))
            .orderBy(F.desc("refunded_amount"), "category", "reason"))


def monthly_extremes(monthly: DataFrame) -> DataFrame:
    """Strongest month, weakest month and largest positive growth, from the
    monthly revenue rows; ties go to the earliest month."""
    value_type = "decimal(38,4)"
    strongest = monthly.orderBy(F.desc("revenue"), "order_month").limit(1).select(
        F.lit("strongest_month").alias("measure"), "order_month", F.col("revenue").cast(value_type).alias("value"))
    weakest = monthly.orderBy(F.asc("revenue"), "order_month").limit(1).select(
        F.lit("weakest_month").alias("measure"), "order_month", F.col("revenue").cast(value_type).alias("value"))
    growth = (monthly.filter(F.col("monthly_growth").isNotNull() & (F.col("monthly_growth") > 0))
              .orderBy(F.desc("monthly_growth"), "order_month").limit(1)
              .select(F.lit("largest_growth").alias("measure"), "order_month",
                      F.col("monthly_growth").cast(value_type).alias("value")))
    return strongest.unionByName(weakest).unionByName(growth)


def refund_rate_by_month(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order month: orders, returns of those orders, refunds, return rate
    (return rows per order) and the refunds' share of revenue.  Returns are
    attributed to the month of the order they return.  Both sides are reduced
    to one row per month before they meet."""
    by_month = orders.groupBy("order_month").agg(F.count("order_id").alias("orders"), F.sum("revenue").alias("rev"))
    returned = (returns.select("order_id", "refunded_amount")
                .join(orders.select("order_id", "order_month"), "order_id", "inner")
                .groupBy("order_month")
                .agg(F.count(F.lit(1)).alias("returns"), F.sum("refunded_amount").alias("refund")))
    joined = by_month.join(returned, "order_month", "left")
    returns_n = F.coalesce(F.col("returns"), F.lit(0))
    refund = F.coalesce(F.col("refund"), F.lit(0).cast("decimal(28,4)"))
    return joined.select(
        "order_month",
        F.col("orders").cast("bigint"),
        returns_n.cast("bigint").alias("returns"),
        money(refund).alias("refunded_amount"),
        half_up_ratio(returns_n, F.col("orders"), RATIO).alias("return_rate"),
        half_up_ratio(refund, F.col("rev"), RATIO).alias("refund_share"),
    ).orderBy("order_month")
