"""Dashboard and BI queries over the exported KPI tables and order lines.

These read the already rounded KPI tables, as a dashboard would, so totals
here are sums of rounded figures.  Widget selections are parameters; ``None``
means all values.  Sorts break ties by key so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import half_up_ratio, money


def _in(col: str, values: Sequence[str] | None) -> Column:
    return F.lit(True) if values is None else F.col(col).isin(list(values))


def _sum2(c: str) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def revenue_by_category(products: DataFrame) -> DataFrame:
    return (products.groupBy("category").agg(_sum2("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), "category"))


def best_month(monthly: DataFrame) -> DataFrame:
    return monthly.orderBy(F.desc("revenue"), "order_month").limit(1).select("order_month", "revenue")


def latest_month(monthly: DataFrame) -> DataFrame:
    return (monthly.orderBy(F.desc("order_month")).limit(1)
            .select("order_month", "revenue", "monthly_growth", "orders"))


def growth_series(monthly: DataFrame) -> DataFrame:
    return (monthly.filter(F.col("monthly_growth").isNotNull())
            .select("order_month", "revenue", "monthly_growth",
                    (F.col("monthly_growth") * F.lit(100)).cast("decimal(38,2)").alias("monthly_growth_pct"))
            .orderBy("order_month"))


def filter_options(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct categories, segments and countries offered as filters."""
    def values(df: DataFrame, *names: str) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).alias("value"))
                                            for n in names]))).distinct()

    return values(products, "category").unionByName(values(customers, "segment", "country")).orderBy("dimension", "value")


def product_slice_metrics(products: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    sel = products.filter(_in("category", categories))
    return sel.agg(_sum2("revenue").alias("revenue"), F.sum("units_sold").cast("decimal(38,3)").alias("units_sold"),
                   F.avg(F.col("gross_margin").cast("double")).alias("average_gross_margin"))


def top_products(products: DataFrame, categories: Sequence[str] | None = None, n: int = 12) -> DataFrame:
    """The ``n`` selected products with the highest revenue, ranked 1..n."""
    top = products.filter(_in("category", categories)).orderBy(F.desc("revenue"), "product_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), "product_id")))
    return ranked.select(F.col("rank").cast("int"), "product_id", "product_name", "category", "units_sold",
                         "revenue", "gross_profit", "gross_margin").orderBy("rank")


def margin_by_category(products: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    return (products.filter(_in("category", categories)).groupBy("category")
            .agg(F.avg(F.col("gross_margin").cast("double")).alias("average_gross_margin"))
            .orderBy(F.desc_nulls_last("average_gross_margin"), "category"))


def _customers_in(customers: DataFrame, segments: Sequence[str] | None, countries: Sequence[str] | None) -> DataFrame:
    return customers.filter(_in("segment", segments) & _in("country", countries))


def customer_slice_metrics(customers: DataFrame, segments: Sequence[str] | None = None,
                           countries: Sequence[str] | None = None) -> DataFrame:
    sel = _customers_in(customers, segments, countries)
    return sel.agg(F.count_distinct("customer_id").cast("bigint").alias("customers"), _sum2("revenue").alias("revenue"),
                   F.sum("repeat_customer").cast("bigint").alias("repeat_customers"),
                   F.avg(F.col("average_order_value").cast("double")).alias("average_order_value"))


def revenue_by_segment(customers: DataFrame, segments: Sequence[str] | None = None,
                       countries: Sequence[str] | None = None) -> DataFrame:
    return (_customers_in(customers, segments, countries).groupBy("segment").agg(_sum2("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), "segment"))


def top_customers(customers: DataFrame, segments: Sequence[str] | None = None,
                  countries: Sequence[str] | None = None, n: int = 12) -> DataFrame:
    top = _customers_in(customers, segments, countries).orderBy(F.desc("revenue"), "customer_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), "customer_id")))
    return ranked.select(F.col("rank").cast("int"), "customer_id", "customer_name", "segment", "country", "city",
                         "orders", "revenue", "repeat_customer").orderBy("rank")


def refunds_by_reason(returns_quality: DataFrame) -> DataFrame:
    return (returns_quality.groupBy("reason").agg(_sum2("refunded_amount").alias("refunded_amount"))
            .orderBy(F.desc("refunded_amount"), "reason"))


def product_ranking(products: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` products by revenue; equal revenues share a rank."""
    top = products.orderBy(F.desc("revenue"), "product_id").limit(n)
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(F.desc("revenue"))))
    return ranked.select(F.col("rank").cast("int"), "product_id", "product_name", "category", "revenue",
                         "gross_margin").orderBy("rank", "product_id")


def repeat_vs_one_time(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("repeat_customer")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum("orders").cast("bigint").alias("orders"),
                 _sum2("revenue").alias("revenue"))
            .orderBy("repeat_customer"))


def revenue_by_geography(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("country", "city")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"), _sum2("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), "country", "city"))


def refunds_by_category(returns_quality: DataFrame) -> DataFrame:
    return (returns_quality.groupBy("category")
            .agg(F.sum("returns").cast("bigint").alias("returns"), _sum2("refunded_amount").alias("refunded_amount"))
            .orderBy(F.desc("refunded_amount"), "category"))


def top_return_reasons(returns_quality: DataFrame, n: int | None = None) -> DataFrame:
    out = (returns_quality.groupBy("reason")
           .agg(F.sum("returns").cast("bigint").alias("returns"), _sum2("refunded_amount").alias("refunded_amount"))
           .orderBy(F.desc("returns"), "reason"))
    return out.limit(n) if n is not None else out


def _sums_with(orders: DataFrame, dimension: DataFrame, key: str, *columns: str) -> DataFrame:
    """Revenue, profit and orders per ``key`` with columns of its dimension.  Summed
    before the join, so that it moves one row per key, however many orders a key has."""
    sums = orders.groupBy(key).agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
                                   F.count("order_id").alias("orders"))
    return sums.join(dimension.select(key, *columns), key)


def profit_ratio_by_place(orders: DataFrame, customers: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Profit ratio per country, and per city within the chosen countries
    (city rows by ratio ascending)."""
    places = _sums_with(orders, customers, "customer_id", "country", "city")

    def measures(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("revenue").alias("rev"), F.sum("gross_profit").alias("gp"))

    def shape(df: DataFrame, level: str, city: Column, order: int) -> DataFrame:
        return df.select(F.lit(level).alias("level"), "country", city.alias("city"),
                         money(F.col("rev")).alias("revenue"), money(F.col("gp")).alias("gross_profit"),
                         half_up_ratio(F.col("gp"), F.col("rev"), 4).alias("profit_ratio"),
                         F.lit(order).alias("_level_order"))

    by_country = shape(measures(places, ["country"]), "country", F.lit(None).cast("string"), 0)
    by_city = shape(measures(places.filter(_in("country", countries)), ["country", "city"]), "city", F.col("city"), 1)
    return (by_country.unionByName(by_city)
            .orderBy("_level_order", F.when(F.col("level") == "country", F.col("country")),
                     F.asc_nulls_first("profit_ratio"), "city", "country")
            .drop("_level_order"))


# Drill paths: name -> (level1 column, level2 column).
DRILL_PATHS = {"location": ("country", "city"), "product": ("category", "product_id")}


def hierarchy_drilldown(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue subtotals along each drill path as rollups: grand total,
    level1 and (level1, level2)."""
    summed = {"location": _sums_with(orders, customers, "customer_id", "country", "city"),
              "product": _sums_with(orders, products, "product_id", "category")}
    frames = []
    for path, (l1, l2) in DRILL_PATHS.items():
        rolled = (summed[path].rollup(F.col(l1).alias("level1"), F.col(l2).alias("level2"))
                  .agg(F.sum("revenue").alias("rev"), F.sum("gross_profit").alias("gp"),
                       F.sum("orders").alias("orders"), F.grouping_id().alias("_gid")))
        frames.append(rolled.select(
            F.lit(path).alias("path"),
            # grouping_id: 0 for (level1, level2), 1 for level1 alone, 3 for the total.
            F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int").alias("depth"),
            "level1", "level2", money(F.col("rev")).alias("revenue"), money(F.col("gp")).alias("gross_profit"),
            F.col("orders").cast("bigint")))
    out = frames[0].unionByName(frames[1])
    return out.orderBy("path", "depth", "level1", "level2")
