"""KPI tables on hand-made warehouses and against a brute-force computation."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tillroll.operators import kpis
from tillroll.plans.retail import RetailData

ORDER_SCHEMA = ("order_id string, order_date date, order_month string, customer_id string, product_id string, "
                "quantity decimal(12,3), discount decimal(8,4), unit_price decimal(14,4), revenue decimal(18,4), "
                "cost decimal(18,4), gross_profit decimal(18,4), margin decimal(18,4), status string")
RETURN_SCHEMA = "return_id string, order_id string, return_date date, reason string, refunded_amount decimal(18,4)"


def _order(oid, month, cust, revenue, profit="0", product="P-1"):
    # A made-up warehouse order row.
    rev = Decimal(revenue)
    gp = Decimal(profit)
    return (oid, date.fromisoformat(f"{month}-01"), month, cust, product, Decimal(1), Decimal(0), rev, rev, rev - gp,
            gp, None, "Completed")


def _q(x, places):
    return Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_growth_compares_with_previous_month_present(spark):
    orders = spark.createDataFrame([_order("O1", "2025-01", "C1", "100"), _order("O2", "2025-03", "C1", "150"),
                                    _order("O3", "2025-04", "C2", "0"), _order("O4", "2025-05", "C2", "10")],
                                   ORDER_SCHEMA)
    rows = {r.order_month: r for r in kpis.monthly_revenue(orders).collect()}
    assert rows["2025-01"].monthly_growth is None
    assert rows["2025-03"].monthly_growth == Decimal("0.5000")
    assert rows["2025-04"].monthly_growth == Decimal("-1.0000")
    assert rows["2025-05"].monthly_growth is None        # previous revenue 0


def test_overview_without_returns_and_with_double_returns(spark):
    orders = spark.createDataFrame([_order("O1", "2025-01", "C1", "100", "40"), _order("O2", "2025-01", "C1", "50")],
                                   ORDER_SCHEMA)
    empty = spark.createDataFrame([], RETURN_SCHEMA)
    r = kpis.executive_overview(orders, empty).first()
    assert (r.refunded_amount, r.return_rate, r.total_customers, r.average_order_value) == (
        Decimal("0.00"), Decimal("0.0000"), 1, Decimal("75.00"))
    two = spark.createDataFrame([("R1", "O1", date(2025, 2, 1), "Broken", Decimal("10")),
                                 ("R2", "O1", date(2025, 2, 2), "Broken", Decimal("5"))], RETURN_SCHEMA)
    r = kpis.executive_overview(orders, two).first()
    assert (r.refunded_amount, r.return_rate) == (Decimal("15.00"), Decimal("1.0000"))


def test_repeat_flag(spark):
    orders = spark.createDataFrame([_order("O1", "2025-01", "C1", "10"), _order("O2", "2025-01", "C1", "10"),
                                    _order("O3", "2025-01", "C2", "10")], ORDER_SCHEMA)
    customers = spark.createDataFrame([("C1", "A", "Consumer", "Kenya", "Nairobi", date(2021, 1, 1)),
                                       ("C2", "B", "Consumer", "Kenya", "Nairobi", date(2021, 1, 1))],
                                      "customer_id string, customer_name string, segment string, country string, "
                                      "city string, signup_date date")
    flags = {r.customer_id: r.repeat_customer for r in kpis.customer_analysis(orders, customers).collect()}
    assert flags == {"C1": 1, "C2": 0}


def test_kpis_match_brute_force(spark, tiny_dir):
    d = RetailData.from_dir(spark, tiny_dir)
    orders = d.orders.toPandas()
    returns = d.returns.toPandas()
    products = d.products.toPandas().set_index("product_id")
    overview = kpis.executive_overview(d.orders, d.returns).first()
    rev = sum(orders.revenue, Decimal(0))
    gp = sum(orders.gross_profit, Decimal(0))
    assert overview.total_revenue == _q(rev, 2)
    assert overview.total_orders == len(orders)
    assert overview.total_customers == orders.customer_id.nunique()
    assert overview.average_order_value == _q(rev / len(orders), 2)
    assert overview.gross_margin == _q(gp / rev, 4)
    assert overview.refunded_amount == _q(sum(returns.refunded_amount, Decimal(0)), 2)
    assert overview.return_rate == _q(Decimal(len(returns)) / len(orders), 4)

    perf = {r.product_id: r for r in kpis.product_performance(d.orders, d.products).collect()}
    for pid, grp in orders.groupby("product_id"):
        r = perf[pid]
        prev, pgp = sum(grp.revenue, Decimal(0)), sum(grp.gross_profit, Decimal(0))
        assert r.revenue == _q(prev, 2) and r.units_sold == sum(grp.quantity, Decimal(0))
        assert r.gross_margin == (None if prev == 0 else _q(pgp / prev, 4))
        assert r.category == products.loc[pid, "category"]

    monthly = kpis.monthly_revenue(d.orders).collect()
    months = sorted(orders.order_month.unique())
    assert [r.order_month for r in monthly] == months
    sums = {m: sum(orders[orders.order_month == m].revenue, Decimal(0)) for m in months}
    for prev_m, r in zip([None] + months[:-1], monthly):
        assert r.revenue == _q(sums[r.order_month], 2)
        if prev_m is None or sums[prev_m] == 0:
            assert r.monthly_growth is None
        else:
            assert r.monthly_growth == _q((sums[r.order_month] - sums[prev_m]) / sums[prev_m], 4)

    merged = returns.merge(orders[["order_id", "product_id"]], on="order_id")
    merged["category"] = merged.product_id.map(products["category"])
    rq = {(r.category, r.reason): r for r in kpis.returns_quality(d.returns, d.orders, d.products).collect()}
    for (cat, reason), grp in merged.groupby(["category", "reason"]):
        assert rq[(cat, reason)].returns == len(grp)
        assert rq[(cat, reason)].refunded_amount == _q(sum(grp.refunded_amount, Decimal(0)), 2)


def test_refund_rate_by_month_counts_returns_in_the_order_month(spark):
    orders = spark.createDataFrame([_order("O1", "2025-01", "C1", "100"), _order("O2", "2025-01", "C1", "100"),
                                    _order("O3", "2025-02", "C2", "50")], ORDER_SCHEMA)
    returns = spark.createDataFrame([("R1", "O1", date(2025, 2, 3), "Broken", Decimal("30")),
                                     ("R2", "O1", date(2025, 2, 4), "Broken", Decimal("10"))], RETURN_SCHEMA)
    rows = {r.order_month: r for r in kpis.refund_rate_by_month(orders, returns).collect()}
    jan, feb = rows["2025-01"], rows["2025-02"]
    assert (jan.orders, jan.returns, jan.refunded_amount, jan.return_rate, jan.refund_share) == (
        2, 2, Decimal("40.00"), Decimal("1.0000"), Decimal("0.2000"))
    assert (feb.returns, feb.refunded_amount, feb.return_rate) == (0, Decimal("0.00"), Decimal("0.0000"))
