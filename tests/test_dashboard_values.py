"""Values and order of the dashboard and BI views, from a few made-up KPI rows with ties."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tillroll.operators import dashboard as db
from tillroll.operators import kpis
from tillroll.plans.batch_job import EXPORT_SCHEMAS


def frame(spark, name, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMAS[name])


@pytest.fixture(scope="module")
def monthly(spark):
    return frame(spark, "monthly_revenue", [("2025-03", D("50.00"), 2, D("25.00"), D("0.2500")), ("2025-01", D("50.00"), 1, D("50.00"), None),
                                            ("2025-02", D("40.00"), 4, D("10.00"), D("-0.2000")), ("2025-04", D("0.00"), 1, D("0.00"), D("-1.0000"))])


@pytest.fixture(scope="module")
def products(spark):
    return frame(spark, "product_performance", [("P-3", "c", "Toys", D(1), D("10.00"), D("1.00"), D("0.1000")), ("P-1", "a", "Toys", D(2), D("30.00"), D("3.00"), D("0.1000")),
                                                ("P-2", "b", "Audio", D(3), D("30.00"), D("6.00"), D("0.2000")), ("P-4", "d", "Garden", D(4), D("40.00"), D("0.00"), None)])


@pytest.fixture(scope="module")
def customers(spark):
    return frame(spark, "customer_analysis", [("C-2", "b", "Corporate", "Kenya", "Nairobi", 1, D("20.00"), D("20.00"), 0), ("C-1", "a", "Consumer", "Kenya", "Nairobi", 2, D("20.00"), D("10.00"), 1),
                                              ("C-3", "c", "Consumer", "Chile", "Arica", 3, D("40.00"), D("13.33"), 1), ("C-4", "d", "Other", "Chile", "Talca", 1, D("5.00"), D("5.00"), 0)])


@pytest.fixture(scope="module")
def returned(spark):
    return frame(spark, "returns_quality", [("Toys", "Late", 1, D("9.00")), ("Audio", "Late", 2, D("1.00")), ("Toys", "Broken", 3, D("10.00")), ("Audio", "Wrong", 1, D("18.00"))])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_months(monthly):
    assert rows(db.best_month(monthly)) == [("2025-01", D("50.00"))]
    assert rows(db.latest_month(monthly)) == [("2025-04", D("0.00"), D("-1.0000"), 1)]
    assert [(r[0], r[3]) for r in rows(db.growth_series(monthly))] == [("2025-02", D("-20.00")), ("2025-03", D("25.00")), ("2025-04", D("-100.00"))]
    assert {r[0]: r[1:] for r in rows(kpis.monthly_extremes(monthly))} == {
        "strongest_month": ("2025-01", D(50)), "weakest_month": ("2025-04", D(0)), "largest_growth": ("2025-03", D("0.25"))}


def test_products(products):
    assert rows(db.revenue_by_category(products)) == [("Garden", D("40.00")), ("Toys", D("40.00")), ("Audio", D("30.00"))]
    assert [r[:2] for r in rows(db.top_products(products, ["Toys", "Audio"], 2))] == [(1, "P-1"), (2, "P-2")]
    assert [r[:2] for r in rows(db.product_ranking(products, 3))] == [(1, "P-4"), (2, "P-1"), (2, "P-2")]
    assert rows(db.margin_by_category(products)) == [("Audio", 0.2), ("Toys", 0.1), ("Garden", None)]


def test_customers(products, customers):
    assert rows(db.filter_options(products, customers)) == [
        ("category", "Audio"), ("category", "Garden"), ("category", "Toys"), ("country", "Chile"), ("country", "Kenya"),
        ("segment", "Consumer"), ("segment", "Corporate"), ("segment", "Other")]
    assert rows(db.revenue_by_segment(customers, ["Consumer", "Corporate"], ["Kenya"])) == [("Consumer", D("20.00")), ("Corporate", D("20.00"))]
    assert [r[:2] for r in rows(db.top_customers(customers, None, None, 3))] == [(1, "C-3"), (2, "C-1"), (3, "C-2")]
    assert rows(db.repeat_vs_one_time(customers)) == [(0, 2, 2, D("25.00")), (1, 2, 5, D("60.00"))]
    assert rows(db.revenue_by_geography(customers)) == [("Chile", "Arica", 1, D("40.00")), ("Kenya", "Nairobi", 2, D("40.00")), ("Chile", "Talca", 1, D("5.00"))]


def test_returns(returned):
    assert rows(db.refunds_by_reason(returned)) == [("Wrong", D("18.00")), ("Broken", D("10.00")), ("Late", D("10.00"))]
    assert rows(db.refunds_by_category(returned)) == [("Audio", 3, D("19.00")), ("Toys", 4, D("19.00"))]
    assert rows(db.top_return_reasons(returned)) == [("Broken", 3, D("10.00")), ("Late", 3, D("10.00")), ("Wrong", 1, D("18.00"))]


def test_profit_ratio_by_place(spark):
    orders = spark.createDataFrame([("O-1", "C-1", D(10), D(5)), ("O-2", "C-2", D(10), D(1)), ("O-3", "C-3", D(10), D(3)), ("O-4", "C-4", D(0), D(0))],
                                   "order_id string, customer_id string, revenue decimal(18,4), gross_profit decimal(18,4)")
    places = spark.createDataFrame([("C-1", "Kenya", "Nairobi"), ("C-2", "Kenya", "Kisumu"), ("C-3", "Chile", "Arica"), ("C-4", "Kenya", "Lamu")], "customer_id string, country string, city string")
    found = [(r["level"], r["country"], r["city"], r["profit_ratio"]) for r in db.profit_ratio_by_place(orders, places, ["Kenya"]).collect()]
    assert found == [("country", "Chile", None, D("0.3")), ("country", "Kenya", None, D("0.3")), ("city", "Kenya", "Lamu", None),
                     ("city", "Kenya", "Kisumu", D("0.1")), ("city", "Kenya", "Nairobi", D("0.5"))]
