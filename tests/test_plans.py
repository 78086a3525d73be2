"""The batch job end to end on the smallest data set."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from tillroll.plans import batch_job
from tillroll.plans.retail import RetailData
from tillroll.session import new_work_dir
from tillroll.sources.warehouse import Warehouse

START = datetime(2026, 2, 1, 6, 0, 0, 123456, tzinfo=timezone.utc)
END = datetime(2026, 2, 1, 6, 7, 30, 500000, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def full(spark, tiny_dir):
    d = RetailData.from_dir(spark, tiny_dir)
    root = new_work_dir(spark, "test-full-run")
    record = batch_job.full_run(spark, d.raw, d.rules, root, START, END).first()
    return d, root, record


def test_full_run_writes_everything(spark, full):
    d, root, record = full
    layout = batch_job.JobLayout(root)
    assert record.run_id == "20260201T060000123456Z" and record.status == "success"
    assert record.rows_read == sum(t.count() for t in d.raw.values())
    for name in batch_job.EXPORT_NAMES:
        assert batch_job.export_exists(spark, layout, name), name
    overview = batch_job.read_export(spark, layout, "executive_overview").first()
    assert overview.total_orders == d.orders.count()
    warehouse = Warehouse(spark, layout.warehouse)
    assert warehouse.read("orders").count() == d.orders.count()
    assert [r.status for r in warehouse.run_log().collect()] == ["success"]
    assert batch_job.health_failures(spark, layout).count() == 0


def test_incremental_rerun_loads_nothing(spark, full):
    d, root, _ = full
    counts = batch_job.incremental_run(spark, d.raw, d.rules, root,
                                       datetime(2026, 2, 2, tzinfo=timezone.utc),
                                       datetime(2026, 2, 2, 0, 1, tzinfo=timezone.utc)).collect()
    assert all(r.loaded_rows == 0 for r in counts)
    assert {r.table_name: r.warehouse_rows for r in counts}["orders"] == d.orders.count()
    modes = [r.mode for r in Warehouse(spark, batch_job.JobLayout(root).warehouse).run_log().collect()]
    assert modes == ["full", "incremental"]
