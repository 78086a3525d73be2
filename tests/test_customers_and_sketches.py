"""Repurchase curves, duplicate accounts, proposed rules and sketches against brute force (made-up customers and orders)."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from helpers import base_tables

from tillroll.operators import customers as cs
from tillroll.operators import proposals, sketches
from tillroll.session import new_work_dir


def test_repurchase_curve_by_hand(spark):
    day = date(2025, 1, 1)
    bought = {"a": [0, 0, 2, 7], "b": [0, 2], "c": [5], "d": [0, 5, 7]}  # days; two orders of a on the first
    orders = spark.createDataFrame([(c, day + timedelta(days=d)) for c, days in bought.items() for d in days], "customer_id string, order_date date")
    people = spark.createDataFrame([(c, "Other" if c == "d" else "Consumer") for c in bought], "customer_id string, segment string")
    rows = [tuple(r) for r in cs.repurchase_curve(orders, people).orderBy("segment", "days").collect()]
    # Consumer waits: 2, 5, open 0 (a); 2, open 5 (b); open 2 (c).  Other: 5, 2, open 0.
    assert [r[:4] for r in rows] == [("Consumer", 2, 5, 2), ("Consumer", 5, 2, 1), ("Other", 2, 2, 1), ("Other", 5, 1, 1)]
    assert [r[4] for r in rows] == pytest.approx([0.6, 0.3, 0.5, 0.0])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_duplicate_accounts_equal_all_pairs(spark):
    rng = random.Random(6)
    names = ["Ana Sousa", "Łucja Kø", "A", "", "Unknown Customer", "x" * 300, "漢字 漢字"]
    for _ in range(150):
        name = list(rng.choice(names[:3] + names[5:] + ["".join(rng.choices("abc ", k=rng.randint(1, 9)))]))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(name))
            name[at:at + rng.randint(0, 1)] = rng.choice([[], ["z"], ["é"]])
        names.append("".join(name))
    rows = [(f"C-{i:03}", n, rng.choice(["Kenya", "Chile"]), date(2025, 1, rng.randint(1, 2))) for i, n in enumerate(names + names[:20])]
    found = {r["customer_id"]: (r["person_id"], r["accounts"]) for r in cs.duplicate_accounts(
        spark.createDataFrame(rows, "customer_id string, customer_name string, country string, signup_date date")).collect()}
    person = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if a < b and a[2:] == b[2:] and "Unknown Customer" not in (a[1], b[1]) and edits(a[1], b[1]) <= 2:
                low, high = sorted((person[a[0]], person[b[0]]))
                person = {k: low if v == high else v for k, v in person.items()}
    sizes = Counter(person.values())
    assert found == {k: (v, sizes[v]) for k, v in person.items() if sizes[v] > 1}


def test_pieces_of_names_are_never_broadcast(spark):
    folder = new_work_dir(spark, "test-names")
    spark.createDataFrame([("Kenya", date(2025, 1, 1), n, f"C-{i}") for i, n in enumerate(["Ana Sousa", "Ana Susa", "Bo"])],
                          "country string, signup_date date, customer_name string, first_id string").write.parquet(folder)
    close = cs._close_names(spark.read.parquet(folder))
    assert {tuple(r) for r in close.collect()} == {("C-1", "C-0")}  # the shorter name is met by the longer one
    assert "Broadcast" not in close._jdf.queryExecution().executedPlan().toString()


def test_buyers_of_any_span_from_monthly_summaries(spark):
    rng = random.Random(7)
    orders = [(f"C-{min(int(rng.paretovariate(0.5)), 20_000)}", f"2025-{rng.randint(1, 5):02}") for _ in range(30_000)]
    frame, folder = spark.createDataFrame(orders, "customer_id string, order_month string"), new_work_dir(spark, "test-buyers")
    for part in ("order_month < '2025-04'", "order_month >= '2025-04'"):  # later months extend the summaries
        sketches.monthly_buyers(frame.where(part)).write.mode("append").parquet(folder)
    rows = sketches.active_customers(spark.read.parquet(folder)).collect()
    assert len(rows) == 15
    for r in rows:
        exact = len({c for c, m in orders if r["first_month"] <= m <= r["last_month"]})
        assert r["customers"] == pytest.approx(exact, rel=0.03)


def test_order_values_stay_within_their_rank_error(spark):
    rng, folder = random.Random(8), new_work_dir(spark, "test-values")
    lines = [(rng.choice("ab"), rng.choice("xyz"), Decimal(round(rng.gauss(5, 40) * 10_000)).scaleb(-4)) for _ in range(20_000)] + [("c", "x", Decimal("0.5"))]
    for part in (lines[:15_000], lines[15_000:]):  # a later load extends the summaries
        frame = spark.createDataFrame(part, "category string, country string, revenue decimal(18,4)")
        sketches.order_value_summaries(frame).write.mode("append").parquet(folder)
    own = defaultdict(list)
    for category, country, revenue in lines:
        for key in ((category, country), (category, None), (None, country), (None, None)):
            own[key].append(revenue)
    rows = sketches.order_value_quantiles(spark.read.parquet(folder)).collect()
    assert {(r["category"], r["country"]): r["orders"] for r in rows} == {k: len(v) for k, v in own.items()}
    for r in rows:
        values = own[r["category"], r["country"]]
        for name, q in sketches.SHARES.items():
            assert r[name] in values
            assert sum(v < r[name] for v in values) <= (q + 0.01) * len(values) and sum(v <= r[name] for v in values) >= (q - 0.01) * len(values)


def test_known_keys_and_references_are_proposed(spark):
    orders = [(f" o-{i:010}", "2025-01-02", f"c-{1 + i % 2:08} " if i else "C-9", None, "1", "0", "10", "Completed") for i in range(100)]
    raw = base_tables(spark, orders + orders[:2])
    rules = spark.createDataFrame([("orders", "foreign_key", "customer_id", "customers", "customer_id"), ("orders", "unique_key", "status", None, None)],
                                  "table_name string, rule_type string, column_name string, ref_table string, ref_column string")
    folder = new_work_dir(spark, "test-values")
    proposals.column_values(raw).write.parquet(folder)
    found = {tuple(r) for r in proposals.propose_rules(spark.read.parquet(folder), rules).collect()}
    assert ("orders", "unique_key", "order_id", None, None, 102, 2, False) in found
    assert ("orders", "foreign_key", "customer_id", "customers", "customer_id", 102, 2, True) in found
    assert not [f for f in found if f[2] in ("status", "product_id") and f[0] == "orders"]
