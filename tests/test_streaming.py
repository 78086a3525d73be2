"""Streaming load of landed order files: restart, replay and batch equality."""

from __future__ import annotations

from datetime import datetime

from helpers import base_tables
from tillroll.operators.cleaning import clean_all
from tillroll.session import new_work_dir
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.order_feed import FEED_SCHEMA, run_order_stream

# Made-up landed order lines: (file, line, landed at, id, customer, product, quantity, status).
LINES = [
    ("f1", 1, datetime(2026, 1, 2, 8), "O-10", "C-00000001", "P-000001", "1", "Completed"),
    ("f1", 2, datetime(2026, 1, 2, 8), "O-11", "C-00000002", "P-000002", "x", "Completed"),
    ("f2", 1, datetime(2026, 1, 3, 8), "O-11", "C-00000002", "P-000002", "2", "Completed"),
    ("f2", 2, datetime(2026, 1, 3, 8), "O-1", "C-00000001", "P-000001", "9", "Returned"),
    ("f3", 1, datetime(2026, 1, 4, 8), "o-10 ", "C-00000001", "P-000001", "5", "Returned"),
    ("f3", 2, datetime(2026, 1, 4, 8), "O-12", "C-99999999", "P-000001", "1", "Completed"),
]


def _land(spark, folder, lines):
    rows = [(oid, "2025-12-20", cust, prod, qty, "0", "10", status, f, n, at)
            for f, n, at, oid, cust, prod, qty, status in lines]
    for f in sorted({r[8] for r in rows}):
        spark.createDataFrame([r for r in rows if r[8] == f], FEED_SCHEMA).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{f}")


def test_stream_loads_first_valid_unseen_rows_across_restarts(spark):
    root = new_work_dir(spark, "test-stream")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    warehouse.load_full({t: c.clean for t, c in clean_all(base_tables(spark, orders=[
        ("O-1", "2025-01-05", "C-00000001", "P-000001", "2", "0.1", "100", "Completed")])).items()})
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    _land(spark, landing, LINES[:2])
    run_order_stream(spark, f"{landing}/*", warehouse.path, checkpoint, files_per_batch=1)
    _land(spark, landing, LINES[2:])
    run_order_stream(spark, f"{landing}/*", warehouse.path, checkpoint, files_per_batch=1)
    run_order_stream(spark, f"{landing}/*", warehouse.path, checkpoint, files_per_batch=1)
    orders = {r.order_id: r for r in warehouse.read("orders").collect()}
    assert set(orders) == {"O-1", "O-10", "O-11"}
    assert orders["O-1"].quantity == 2 and orders["O-10"].quantity == 1 and orders["O-11"].quantity == 2
