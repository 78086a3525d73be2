"""Revenue drivers, stale orders, runs from CSV, refreshed KPIs and the issue history (all rows are made up)."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from helpers import ORDER_COLS, base_tables
from pyspark.sql import functions as F

from tillroll.operators import trend
from tillroll.operators.cleaning import clean_all
from tillroll.operators.contracts import contract_issues, load_rules
from tillroll.plans import batch_job, jobs
from tillroll.plans.retail import RetailData
from tillroll.session import new_work_dir
from tillroll.sources.warehouse import Warehouse

START = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _order(n: int, day: str, product: int, quantity: str, price: str, customer: int = 1, status: str = "Completed") -> tuple:
    return f"O-{n:010}", day, f"C-{customer:08}", f"P-{product:06}", quantity, "0", price, status


def test_revenue_change_drivers(spark):
    orders = [_order(1, "2025-01-02", 1, "1", "10"), _order(2, "2025-01-03", 1, "1", "20"), _order(3, "2025-01-04", 2, "1", "3"),
              _order(4, "2025-03-01", 1, "1", "50", customer=2)]
    clean = {t: c.clean for t, c in clean_all(base_tables(spark, orders)).items()}
    rows = trend.revenue_change_drivers(clean["orders"], clean["customers"], clean["products"]).collect()
    # From 33 with three orders to 50 with one: two orders fewer at 11 each, the rest from larger orders.
    assert [(r.order_month, r.driver, r.value, r.change) for r in rows] == [
        ("2025-03", "category", "Kitchen", Decimal(20)), ("2025-03", "category", "Toys", Decimal(-3)),
        ("2025-03", "order_count", "all", Decimal(-22)), ("2025-03", "order_value", "all", Decimal(39)),
        ("2025-03", "segment", "Consumer", Decimal(-33)), ("2025-03", "segment", "Corporate", Decimal(50))]


def test_stale_orders(spark):
    raw = base_tables(spark, [_order(n, "2025-01-02", 1, "1", "10") for n in (1, 2, 3, 4)])
    clean = {t: c.clean for t, c in clean_all(raw).items()}
    at = [START + timedelta(days=i) for i in range(3)]
    sent = [(*_order(1, "2025-01-02", 1, "2", "10", status=" returned "), "a", 1, at[0]),
            (*_order(2, "2025-01-02", 1, "5", "10"), "a", 2, at[0]), (*_order(2, "2025-01-02", 1, "1", "10"), "b", 1, at[1]),  # back as stored
            (*_order(3, "2025-01-02", 1, "9", "10"), "a", 3, at[0]), (*_order(3, "2025-01-02", 1, "none", "10"), "c", 1, at[2])]
    feed = spark.createDataFrame(sent * 2, ", ".join(f"{c} string" for c in ORDER_COLS) + ", feed_file string, line_no int, arrived_at timestamp")
    rows = trend.stale_orders(clean["orders"], feed, clean["customers"], clean["products"]).orderBy("order_id").collect()
    assert [(r.order_id[-1], r.changed_columns, r.stored_status, r.latest_status, r.revenue_change) for r in rows] == [
        ("1", ["quantity", "status"], "Completed", "Returned", Decimal(10)), ("3", ["quantity"], "Completed", "Completed", Decimal(80))]


def test_refreshed_kpis_cover_appended_orders(spark, tiny_dir):
    rows = {r.export_name: r for r in jobs.refresh_kpis(spark, tiny_dir).collect()}
    orders = jobs.clean_orders(spark, tiny_dir).select("revenue").unionByName(jobs.load_incremental(spark, tiny_dir).select("revenue"))
    assert rows["executive_overview"].amount == orders.agg(F.round(F.sum("revenue"), 2)).first()[0]
    assert len(rows) == 5 and rows["executive_overview"].row_count == 1


def test_issue_trend(spark, tiny_dir):
    rows = jobs.issue_trend(spark, tiny_dir).collect()
    feed = spark.read.parquet(f"{tiny_dir}/order_feed.parquet")
    days = {r.day: r.n for r in feed.groupBy(F.to_date("arrived_at").alias("day")).agg(F.count("*").alias("n")).collect()}
    assert {r.landed_on: r.rows_read for r in rows if r.run_no} == days
    assert all(r.table_name == "orders" for r in rows if r.run_no) and {r.rate_change for r in rows if not r.run_no} == {None}
    log = {(r.table_name, r.issue_type): r["count"] for r in jobs.issue_log(spark, tiny_dir).groupBy("table_name", "issue_type").count().collect()}
    assert {(r.table_name, r.issue_type): r.issue_count for r in rows if not r.run_no and r.issue_count} == log
    repeated = sum(n for n in days.values()) - sum(
        feed.where(F.to_date("arrived_at") == F.lit(d)).select(F.upper(F.trim(F.coalesce("order_id", F.lit(""))))).distinct().count() for d in days)
    assert sum(r.issue_count for r in rows if r.run_no and r.issue_type == "duplicate_key") == repeated


def test_a_repeated_run_replaces_its_own_counts(spark):
    layout = batch_job.JobLayout(new_work_dir(spark, "test-history"))
    read = spark.createDataFrame([("orders", 4)], "table_name string, rows_read bigint")
    none = spark.createDataFrame([], "table_name string, issue_type string")
    one = spark.createDataFrame([("orders", "invalid_date")], none.schema)
    for run, issues in (("1", one), ("2", one), ("2", none)):
        batch_job.keep_issue_counts(layout, run, read, issues, date(2026, 1, int(run)))
    rows = trend.issue_trend(batch_job.issue_history(spark, layout)).collect()
    assert [(r.run_no, r.issue_count, r.issue_rate, r.rate_change) for r in rows] == [
        (0, 1, Decimal("0.25"), None), (1, 0, Decimal(0), Decimal("-0.25"))]


def test_deliveries_checked_together_count_as_checked_alone(spark, tiny_dir):
    d = RetailData.from_dir(spark, tiny_dir)
    sent = [[_order(1, "2025-01-02", 1, "1", "10"), _order(1, "none", 1, "1", "10")], [_order(1, "2025-01-02", 1, "0", "10"), _order(2, "2025-01-02", 1, "1", "10", customer=99_999_999)], []]
    runs = [batch_job.Delivery(START + timedelta(days=i), START + timedelta(days=i), date(2026, 2, 1 + i)) for i in range(3)]
    rows = [(*o, n * 10 + i, run.run_id) for n, (run, orders) in enumerate(zip(runs, sent, strict=True)) for i, o in enumerate(orders)]
    together = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ORDER_COLS) + ", line_seq bigint, run_id string")
    found = []
    for each in (False, True):
        root = new_work_dir(spark, "test-deliveries")
        Warehouse(spark, f"{root}/warehouse").load_full({t: c.clean for t, c in clean_all(base_tables(spark)).items()})
        if each:
            for run in runs:
                batch_job.check_delivery(spark, together.where(F.col("run_id") == run.run_id).drop("run_id"), d.raw, d.rules, root, run.started_at, run.finished_at, run.landed_on)
        else:
            batch_job.check_deliveries(spark, together, d.raw, d.rules, root, runs)
        history = {tuple(r) for r in batch_job.issue_history(spark, batch_job.JobLayout(root)).collect()}
        found.append((history, Warehouse(spark, f"{root}/warehouse").run_log().collect()))
    assert found[0] == found[1] and [r.rows_read for r in found[0][1]] == [2, 2, 0]
    assert {(r[0], r[5]) for r in found[0][0] if r[4] == "duplicate_key"} == {(runs[0].run_id, 1)}  # the second day repeats no key of its own


def test_numbers_next_to_a_bound(spark, tiny_dir):
    rules = load_rules(RetailData.from_dir(spark, tiny_dir).rules)
    orders = [(*_order(1, "2025-01-02", 1, "1e-19", "10")[:5], "0.8000000000000000001", "10", "Completed")]
    found = contract_issues(base_tables(spark, orders), rules, ("numeric_range",)).collect()
    assert [(r.issue_type, r.column_name) for r in found] == [("numeric_above_max", "discount")]
