"""Cleaning, quarantine and de-duplication on small made-up tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import base_tables, raw_table, CUSTOMER_COLS
from tillroll.operators.cleaning import clean_all, clean_customers, clean_products, quarantine_rows
from tillroll.operators.dedup import keep_first
from tillroll.plans.retail import RetailData


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_mixed_dates_and_duplicate_customer(spark):
    raw = raw_table(spark, CUSTOMER_COLS, [
        (" c-001 ", "ana", "Consumer", "Portugal", "Lisbon", "2025-01-15"),
        ("C-001", "ana again", "Consumer", "Portugal", "Lisbon", "20/02/2025"),
        ("C-002", "bo", "Consumer", "Portugal", "Porto", "2025/03/10"),
    ])
    c = clean_customers(raw)
    assert _rows(c.clean, "customer_id", "customer_name", "signup_date") == [
        ("C-001", "Ana", date(2025, 1, 15)), ("C-002", "Bo", date(2025, 3, 10))]
    assert c.issues.count() == 0


def test_later_valid_copy_wins_over_invalid_first(spark):
    raw = raw_table(spark, CUSTOMER_COLS, [
        ("C-001", "first", "Consumer", "Portugal", "Lisbon", "not a date"),
        ("c-001", "second", "Consumer", "Portugal", "Lisbon", "2025-01-01"),
        (None, "nameless", "Consumer", "Portugal", "Lisbon", "2025-01-01"),
    ])
    c = clean_customers(raw)
    assert _rows(c.clean, "customer_id", "customer_name") == [("C-001", "Second")]
    assert _rows(c.issues, "issue_type", "row_reference") == [("invalid_signup_date", "C-001"),
                                                              ("missing_key", "3")]


def test_order_measures_and_rejections(spark):
    tables = base_tables(spark, orders=[
        ("O-1", "2025-01-05", "C-00000001", "P-000001", "2", "0.1", "100", "completed"),
        ("O-2", "2025-01-05", "C-99999999", "P-000001", "1", "0", "100", "Completed"),
        ("O-3", "2025-01-05", "C-00000001", "P-000001", "-1", "0", "100", "Completed"),
        ("O-4", "2025-01-05", "C-00000001", "P-000002", "0", "0", "10", "Completed"),
        ("O-5", "2025-01-06", "C-00000001", "P-000002", "1", "1", "10", None),
        ("O-6", "2025-01-06", "C-00000001", "P-000002", "1", "0.8", "10", "Cancelled"),
    ])
    cleaned = clean_all(tables)
    orders = {r.order_id: r for r in cleaned["orders"].clean.collect()}
    assert set(orders) == {"O-1", "O-5", "O-6"}
    o1 = orders["O-1"]
    assert (o1.revenue, o1.cost, o1.gross_profit, o1.margin) == (
        Decimal("180.0000"), Decimal("80.0000"), Decimal("100.0000"), Decimal("0.5556"))
    assert o1.status == "Completed" and o1.order_month == "2025-01"
    # Zero revenue: kept, with a null margin; blank status defaults.
    assert orders["O-5"].revenue == 0 and orders["O-5"].margin is None and orders["O-5"].status == "Completed"
    assert orders["O-6"].status == "Cancelled"
    assert _rows(cleaned["orders"].issues, "row_reference") == [("O-2",), ("O-3",), ("O-4",)]


def test_cascade_rejects_children_of_rejected_parents(spark):
    tables = base_tables(
        spark,
        customers=[("C-00000001", "ana", "Consumer", "Portugal", "Lisbon", "31/02/2025")],
        orders=[("O-1", "2025-01-05", "C-00000001", "P-000001", "1", "0", "100", "Completed")],
        returns=[("R-1", "o-1", "2025-01-20", "broken", "100.00")],
    )
    q = quarantine_rows(clean_all(tables))
    assert _rows(q, "table_name", "issue_type") == [
        ("customers", "invalid_signup_date"), ("orders", "invalid_order_or_missing_dimension"),
        ("returns", "invalid_return_or_missing_order")]


def test_products_keep_first_listing_and_title_case(spark):
    tables = base_tables(spark, products=[
        ("p-001", "kettle", "ELECTRONICS", "40", "100"),
        ("P-001", "kettle", "electronics ", "40", "107"),
        ("P-002", "x", None, "abc", "10"),
        ("P-003", "y", "toys", "1", "0"),
        ("P-004", "z", "toys", "-1", "5"),
    ])
    p = clean_products(tables["products"])
    assert _rows(p.clean, "product_id", "category", "unit_price") == [
        ("P-001", "Electronics", Decimal("100.0000")), ("P-004", "Toys", Decimal("5.0000"))]
    assert _rows(p.issues, "row_reference") == [("P-002",), ("P-003",)]


def test_raw_equals_clean_plus_quarantine_plus_duplicates(spark, odd_dir):
    d = RetailData.from_dir(spark, odd_dir)
    for table, c in d.cleaned.items():
        raw = d.raw[table].count()
        clean = c.clean.count()
        rejected = c.issues.count()
        accepted = c.flagged.filter(F.col("_reject").isNull()).count()
        assert raw == accepted + rejected
        assert clean <= accepted
        key = c.key
        assert c.clean.select(key).distinct().count() == clean
        assert c.clean.filter(F.col(key).isNull()).count() == 0


def test_results_do_not_depend_on_partitioning(spark, tiny_dir):
    d = RetailData.from_dir(spark, tiny_dir)
    shuffled = {k: v.repartition(7) for k, v in d.raw.items()}
    again = clean_all(shuffled)
    for table in ("customers", "orders", "returns"):
        a = d.cleaned[table].clean
        b = again[table].clean
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keep_first_groups_null_keys(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 5)], "k string, line_seq bigint")
    assert _rows(keep_first(df, ["k"], ["line_seq"]), "line_seq") == [(1,), (2,)]
