"""Warehouse loads, constraints, run log and CSV round trips."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import base_tables
from tillroll.operators.cleaning import clean_all
from tillroll.operators.observability import run_summary, table_counts
from tillroll.session import new_work_dir
from tillroll.sources.warehouse import ConstraintViolation, Warehouse, constraint_violations

ORDERS = [
    ("O-1", "2025-01-05", "C-00000001", "P-000001", "2", "0.1", "100", "Completed"),
    ("O-2", "2025-02-05", "C-00000002", "P-000002", "1", None, "10", "Returned"),
]


def _clean(spark, orders):
    return {t: c.clean for t, c in clean_all(base_tables(spark, orders=orders)).items()}


def test_full_then_incremental_rerun_loads_nothing(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh"))
    clean = _clean(spark, ORDERS)
    loaded = {r.table_name: r.loaded_rows for r in wh.load_full(clean).collect()}
    assert loaded == {"customers": 2, "products": 2, "orders": 2, "returns": 0}
    again = {r.table_name: r.loaded_rows for r in wh.load_incremental(clean).collect()}
    assert set(again.values()) == {0}
    assert wh.read("orders").count() == 2


def test_incremental_adds_only_new_keys_and_never_updates(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh"))
    wh.load_full(_clean(spark, ORDERS))
    changed = ORDERS + [("O-3", "2025-03-05", "C-00000001", "P-000001", "1", "0", "100", "Completed")]
    changed[0] = ("O-1", "2025-01-05", "C-00000001", "P-000001", "5", "0", "100", "Returned")
    loaded = {r.table_name: r.loaded_rows for r in wh.load_incremental(_clean(spark, changed)).collect()}
    assert loaded["orders"] == 1
    stored = {r.order_id: r for r in wh.read("orders").collect()}
    assert set(stored) == {"O-1", "O-2", "O-3"}
    assert stored["O-1"].status == "Completed" and stored["O-1"].quantity == 2


def test_incremental_creates_absent_tables(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh"))
    loaded = {r.table_name: r.loaded_rows for r in wh.load_incremental(_clean(spark, ORDERS)).collect()}
    assert loaded["orders"] == 2 and wh.exists("returns")


def test_constraints_refuse_bad_loads(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh"))
    clean = _clean(spark, ORDERS)
    clean["orders"] = clean["orders"].unionByName(clean["orders"].limit(1))
    with pytest.raises(ConstraintViolation, match="primary_key"):
        wh.load_full(clean)
    bad = clean["customers"].withColumn("city", F.lit(None).cast("string"))
    rows = constraint_violations("customers", bad).collect()
    assert [(r.constraint_name, r.column_name, r.violations) for r in rows] == [("not_null", "city", 2)]
    with pytest.raises(ValueError):
        wh.load(clean, "sideways")


def test_run_log_keeps_latest_record_and_full_load_erases_it(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh"))
    raw = base_tables(spark, orders=ORDERS)
    cleaned = clean_all(raw)
    clean = {t: c.clean for t, c in cleaned.items()}
    loaded = wh.load_full(clean)
    counts = table_counts(raw, clean, loaded)
    issues = spark.createDataFrame([], "table_name string")
    start = datetime(2026, 2, 1, 6, 0, 0, 123456, tzinfo=timezone.utc)
    record = run_summary(spark, "full", start, datetime(2026, 2, 1, 6, 7, 30, 500000, tzinfo=timezone.utc),
                         counts, issues)
    r = record.first()
    assert (r.run_id, r.duration_seconds, r.rows_read, r.rows_cleaned, r.loaded_rows) == (
        "20260201T060000123456Z", 450.377, 6, 6, 6)
    wh.upsert_run(record)
    wh.upsert_run(record.withColumn("status", F.lit("failed")))
    log = wh.run_log().collect()
    assert [(x.run_id, x.status) for x in log] == [("20260201T060000123456Z", "failed")]
    wh.load_full(clean)
    assert wh.run_log().count() == 0
