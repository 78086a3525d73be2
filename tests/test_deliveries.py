"""Order history, follow-up of quarantined orders and monthly revenue against a replay of all deliveries (made-up orders)."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from helpers import base_tables
from pyspark.sql import functions as F

from tillroll.operators import deliveries as dl
from tillroll.operators.cleaning import clean_all
from tillroll.session import new_work_dir
from tillroll.streaming import monthly_revenue
from tillroll.streaming.monthly_revenue import MonthlyRevenueStream
from tillroll.streaming.order_feed import FEED_SCHEMA

START = datetime(2026, 1, 2)


def order(n, month=1, quantity="1", price="10", status="Completed", customer="C-00000001", product="P-000001", day=None):
    return f"O-{n:010}", day or f"2025-{month:02}-03", customer, product, quantity, "0", price, status


@pytest.fixture(scope="module")
def sent():
    """Landed rows: new orders, corrections, rejected rows, and one file delivered twice."""
    rng, rows = random.Random(5), []
    for file in range(12):
        own = [order(rng.randint(1, 25), rng.randint(1, 4), rng.choice(["1", "2", "two", "0"]), rng.choice(["10", "20"]), rng.choice(["Completed", " returned"]),
                     rng.choice(["C-00000001", "c-00000002 ", "C-99999999"])) for _ in range(6)]
        # Two files land at the same moment.
        rows += [(*o, f"f{file:02}", line, START + timedelta(days=file // 2)) for line, o in enumerate(own, 1)]
    return rows + [r for r in rows if r[8] == "f03"]


@pytest.fixture(scope="module")
def loaded(spark):
    raw = base_tables(spark, [order(n, 1 + n % 3) for n in range(1, 11)] + [
        order(11, day="soon"), order(12, quantity="0", customer="C-9"), order(12, product="P-9"), order(13, price="x", day="?"), order(14, quantity="99999999", price="9999999999")])
    return clean_all(raw)


@pytest.fixture(scope="module")
def feed(spark, sent):
    return spark.createDataFrame(sent, FEED_SCHEMA)


@pytest.fixture(scope="module")
def valid(feed, loaded):
    return dl.valid_deliveries(feed, loaded["customers"].clean, loaded["products"].clean)


def replay(loaded, sent, until):
    """order_id -> (month, revenue, status) after all deliveries up to a moment."""
    known = {r["order_id"]: (r["order_month"], r["revenue"], r["status"]) for r in loaded["orders"].clean.collect()}
    for r in sorted(sent, key=lambda r: (r[10], r[8], r[9])):
        if r[10] <= until and r[4] in ("1", "2") and "99999999" not in r[2]:
            known[r[0]] = (r[1][:7], Decimal(r[4]) * Decimal(r[6]), r[7].strip().title())
    return known


def test_versions_equal_a_replay_at_any_moment(loaded, valid, sent):
    history = dl.order_history(loaded["orders"].clean, valid).persist()
    assert history.groupBy("order_id", "version").count().where("count > 1").count() == 0
    for moment in [START - timedelta(1), *(START + timedelta(days=i, hours=h) for i in (0, 3, 5) for h in (0, 1))]:
        found = {r["order_id"]: (str(r["order_date"])[:7], r["revenue"], r["status"]) for r in dl.orders_as_known(history, moment).collect()}
        assert found == replay(loaded, sent, moment)
    months = defaultdict(Decimal)
    for month, revenue, _ in replay(loaded, sent, moment).values():
        months[month] += revenue
    assert {r["order_month"]: r["revenue"] for r in dl.revenue_as_known(history, moment).collect()} == months


@pytest.mark.parametrize("files_per_batch", [1, 5])
def test_stream_equals_the_replay_however_it_is_cut(spark, feed, loaded, sent, files_per_batch):
    root = new_work_dir(spark, "test-months")
    stream = MonthlyRevenueStream(spark, f"{root}/state", loaded["customers"].clean, loaded["products"].clean)
    stream.start(loaded["orders"].clean)
    names = sorted({r[8] for r in sent}, reverse=True)  # files are read in another sequence than they arrived
    for half in (names[:5], names[5:]):
        for name in half:
            feed.where(f"feed_file = '{name}'").coalesce(1).write.parquet(f"{root}/landing/{name}-{len(half)}")
        stream.run(f"{root}/landing/*", files_per_batch)
    stream.add(feed.where("feed_file = 'f07'"), 10_000)  # delivered again
    now, before = replay(loaded, sent, datetime.max), replay(loaded, [], START)
    expected = {}
    for month in {m for m, _, _ in now.values()}:
        own, old = ([r for m, r, _ in orders.values() if m == month] for orders in (now, before))
        expected[month] = (sum(own), len(own), sum(own) - sum(old))
    assert {r["order_month"]: (r["revenue"], r["orders"], r["revenue_change"]) for r in stream.monthly_revenue().collect()} == expected


def test_quarantined_orders_name_every_cause(spark, loaded, valid, sent):
    found = {r["order_id"][-2:]: r for r in dl.quarantine_followup(
        loaded["orders"].flagged, loaded["orders"].clean, loaded["customers"].clean, valid).collect()}
    assert {k: (r["rejected_rows"], r["causes"]) for k, r in found.items()} == {
        "11": (1, ["order_date"]), "12": (2, ["quantity", "customer_id", "product_id"]), "13": (1, ["order_date", "unit_price"]), "14": (1, ["amount"])}
    for k, r in found.items():
        good = [s for s in sorted(sent, key=lambda s: (s[10], s[8], s[9])) if s[0].endswith(k) and s[4] in ("1", "2") and "99999999" not in s[2]]
        assert (r["recovered_at"], r["recovered_revenue"]) == ((good[0][10], Decimal(good[0][4]) * Decimal(good[0][6])) if good else (None, None))


def test_a_batch_looks_only_at_known_orders_that_it_sends_again(spark, feed, loaded, monkeypatch):
    seen, latest = [], monthly_revenue._latest
    monkeypatch.setattr(monthly_revenue, "_latest", lambda rows: seen.append(rows.count()) or latest(rows))
    stream = MonthlyRevenueStream(spark, new_work_dir(spark, "test-known"), loaded["customers"].clean, loaded["products"].clean)
    orders = loaded["orders"].clean
    stream.start(orders)
    one = orders.agg(F.min("order_id")).first()[0]
    stream.add(feed.limit(1).withColumns({"order_id": F.lit(one), "quantity": F.lit("1"), "customer_id": F.lit("C-00000001")}), 0)
    assert orders.count() > 1 and seen == [1, 1]
