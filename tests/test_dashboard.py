"""Dashboard queries that average doubles, against a pandas brute force."""

from __future__ import annotations

import math

from tillroll.operators import dashboard as db
from tillroll.operators import kpis
from tillroll.plans.jobs import CATEGORIES, COUNTRIES, SEGMENTS
from tillroll.plans.retail import RetailData


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


def test_slices_match_pandas(spark, tiny_dir):
    d = RetailData.from_dir(spark, tiny_dir)
    products = kpis.product_performance(d.orders, d.products)
    customers = kpis.customer_analysis(d.orders, d.customers)
    p = products.toPandas()
    c = customers.toPandas()

    sel = p[p.category.isin(CATEGORIES)]
    got = db.product_slice_metrics(products, CATEGORIES).first()
    margins = [float(x) for x in sel.gross_margin if x is not None]
    assert got.revenue == sum(sel.revenue) and got.units_sold == sum(sel.units_sold)
    assert _close(got.average_gross_margin, sum(margins) / len(margins) if margins else None)

    by_cat = {r.category: r.average_gross_margin for r in db.margin_by_category(products, CATEGORIES).collect()}
    for cat, grp in sel.groupby("category"):
        vals = [float(x) for x in grp.gross_margin if x is not None]
        assert _close(by_cat[cat], sum(vals) / len(vals) if vals else None)

    chosen = c[c.segment.isin(SEGMENTS) & c.country.isin(COUNTRIES)]
    got = db.customer_slice_metrics(customers, SEGMENTS, COUNTRIES).first()
    assert got.customers == chosen.customer_id.nunique()
    assert got.repeat_customers == int(chosen.repeat_customer.sum())
    aov = [float(x) for x in chosen.average_order_value]
    assert _close(got.average_order_value, sum(aov) / len(aov) if aov else None)

    nothing = db.product_slice_metrics(products, ["No Such Category"]).first()
    assert nothing.revenue is None and nothing.units_sold is None and nothing.average_gross_margin is None
