"""Contract checks on small made-up tables and their laws on real data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import base_tables
from tillroll.functions import normalize_id_or_empty
from tillroll.operators import contracts as ct
from tillroll.plans.retail import RetailData


def _rules(spark, tiny_dir):
    return ct.load_rules(spark.read.parquet(f"{tiny_dir}/contract_rules.parquet"))


def _issues(df):
    return sorted((r.table_name, r.issue_type, r.row_reference, r.column_name) for r in df.collect())


def test_required_columns_report_and_raise(spark, tiny_dir):
    rules = _rules(spark, tiny_dir)
    tables = base_tables(spark)
    tables["returns"] = tables["returns"].drop("refunded_amount")
    missing = ct.check_required_columns(spark, tables, rules).collect()
    assert [(r.table_name, r.column_name) for r in missing] == [("returns", "refunded_amount")]
    with pytest.raises(ct.MissingColumnsError, match="returns: refunded_amount"):
        ct.validate_contracts(tables, rules)
    assert ct.check_required_columns(spark, base_tables(spark), rules).count() == 0


def test_row_rules_on_edge_values(spark, tiny_dir):
    rules = _rules(spark, tiny_dir)
    tables = base_tables(spark, orders=[
        (" o-0000000001 ", "2025-01-05", "C-00000001", "P-000001", "0", "0.8", "10", "completed"),
        ("X-0000000002", "2024-12-31", "c-00000001 ", "p-000001", "1", "0.80", "10", " RETURNED "),
        ("O-0000000003", "31/02/2025", "C-99999999", "P-000001", "two", "0.90", "0", "Cancelled"),
        (None, "2026-01-01", None, "P-000009", "-1", None, "1,299.99", ""),
    ])
    got = _issues(ct.contract_issues(tables, rules))
    orders = [i for i in got if i[0] == "orders"]
    assert ("orders", "invalid_id_format", "X-0000000002", "order_id") in orders
    assert ("orders", "invalid_id_format", "4", "order_id") in orders          # null id: line position
    assert ("orders", "numeric_below_min", " o-0000000001 ", "quantity") in orders
    assert ("orders", "date_below_min", "X-0000000002", "order_date") in orders
    assert ("orders", "date_above_max", "4", "order_date") in orders
    assert ("orders", "invalid_date", "O-0000000003", "order_date") in orders
    assert ("orders", "invalid_numeric", "O-0000000003", "quantity") in orders
    assert ("orders", "numeric_above_max", "O-0000000003", "discount") in orders
    assert ("orders", "numeric_below_min", "O-0000000003", "unit_price") in orders
    assert ("orders", "invalid_allowed_value", "O-0000000003", "status") in orders
    assert ("orders", "invalid_allowed_value", "4", "status") in orders
    assert ("orders", "missing_foreign_key", "O-0000000003", "customer_id") in orders
    assert ("orders", "missing_foreign_key", "4", "customer_id") in orders
    assert ("orders", "missing_foreign_key", "4", "product_id") in orders
    assert ("orders", "invalid_numeric", "4", "discount") in orders
    assert ("orders", "invalid_numeric", "4", "unit_price") in orders
    # Bounds pass: discount 0.8 and 0.80, statuses in any case and padding.
    assert not [i for i in orders if i[2] in (" o-0000000001 ", "X-0000000002") and i[3] in ("discount", "status")]
    details = {(r.issue_type, r.column_name): r.issue_detail for r in ct.contract_issues(tables, rules).collect()}
    assert details[("numeric_above_max", "discount")] == "Maximum 0.8"
    assert details[("numeric_below_min", "quantity")] == "Minimum 0.0"
    assert details[("date_below_min", "order_date")] == "Date before 2025-01-01"
    assert details[("missing_foreign_key", "customer_id")] == "Missing customers.customer_id"
    assert details[("invalid_allowed_value", "status")] == "Allowed: Completed, Returned"


def test_duplicate_key_law(spark, odd_dir):
    d = RetailData.from_dir(spark, odd_dir, staged=False)
    rules = ct.load_rules(d.rules)
    dups = ct.contract_issues(d.raw, rules, ["duplicate_key"])
    keyed = {r.table_name: r.column_name for r in rules if r.rule_type == ct.UNIQUE_KEY and r.column_name}
    # A unique-key rule without a column checks nothing.
    for table in set(d.raw) - set(keyed):
        assert dups.filter(F.col("table_name") == table).count() == 0
    assert keyed
    for table, key in keyed.items():
        raw = d.raw[table]
        distinct = raw.select(normalize_id_or_empty(F.col(key))).distinct().count()
        assert dups.filter(F.col("table_name") == table).count() == raw.count() - distinct


def test_validate_is_the_union_of_checks(spark, tiny_dir):
    d = RetailData.from_dir(spark, tiny_dir, staged=False)
    rules = ct.load_rules(d.rules)
    whole = ct.validate_contracts(d.raw, rules)
    parts = None
    for check in ct.ALL_CHECKS:
        part = ct.contract_issues(d.raw, rules, [check])
        parts = part if parts is None else parts.unionByName(part)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_foreign_key_uses_raw_parents(spark, tiny_dir):
    rules = _rules(spark, tiny_dir)
    # The customer exists in the raw table but would be rejected by cleaning.
    tables = base_tables(
        spark,
        customers=[(" c-00000001 ", "ana", "Consumer", "Portugal", "Lisbon", "not a date")],
        orders=[("O-0000000001", "2025-01-05", "C-00000001", "P-000001", "1", "0", "10", "Completed")])
    fk = ct.contract_issues(tables, rules, ["foreign_key"])
    assert fk.count() == 0
