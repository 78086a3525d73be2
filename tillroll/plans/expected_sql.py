"""DuckDB SQL stating what some jobs return, used to test them.

Each statement reads the raw tables as views under their stored names
(``raw_customers``, ``raw_products``, ``raw_orders``, ``raw_returns``,
``contract_rules``) and
restates the rules independently of the Spark code: the same white-space
set, date layouts, numeric syntax and half-up rounding.  DuckDB divides
decimals as doubles, so ratios are computed on unscaled integers
(``floor((2|n|·10^k + |d|) / (2|d|))``) and turned back into decimals.
"""

from __future__ import annotations

from tillroll.functions.text import WHITESPACE_CHARS

_TIME = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?"
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _strip(c: str) -> str:
    return f"trim({c}, '{WHITESPACE_CHARS}')"


def _nid(c: str) -> str:
    return f"upper(nullif({_strip(c)}, ''))"


def _label(c: str, fallback: str) -> str:
    v = f"coalesce(nullif({_strip(c)}, ''), '{fallback}')"
    return (f"array_to_string(list_transform(regexp_extract_all({v}, '{_CASED}'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def _ymd(y: str, m: str, d: str) -> str:
    return (f"CASE WHEN CAST({y} AS INTEGER) > 0 THEN "
            f"TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END")


def _date(c: str) -> str:
    s = _strip(c)
    parts = []
    for regex, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3)), (r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3)),
                         (r"(\d{4})(\d{2})(\d{2})", (1, 2, 3)), (r"(\d{4})-(\d{2})-(\d{2})[T ]" + _TIME, (1, 2, 3)),
                         (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 1, 2)), (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1))):
        g = [f"regexp_extract({s}, '^{regex}$', {i})" for i in order]
        parts.append(f"CASE WHEN regexp_full_match({s}, '{regex}') THEN {_ymd(*g)} END")
    return "coalesce(" + ", ".join(parts) + ")"


def _dec(c: str, dtype: str) -> str:
    s = _strip(c)
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS {dtype}) END"


def _unscaled(expr: str) -> str:
    # A decimal printed with its full scale, without the point, is its unscaled integer.
    return f"CAST(replace(CAST({expr} AS VARCHAR), '.', '') AS HUGEINT)"


def _ratio(n: str, d: str, places: int, n_scale: int, d_scale: int) -> str:
    """Half-up n/d to ``places`` for decimals of the given scales (0 for integers)."""
    top = _unscaled(n) if n_scale else f"CAST({n} AS HUGEINT)"
    bottom = _unscaled(d) if d_scale else f"CAST({d} AS HUGEINT)"
    # Bring both to the same scale.
    if n_scale < d_scale:
        top = f"({top} * {10 ** (d_scale - n_scale)})"
    elif d_scale < n_scale:
        bottom = f"({bottom} * {10 ** (n_scale - d_scale)})"
    q = f"((2 * abs({top}) * {10 ** places} + abs({bottom})) // (2 * abs({bottom})))"
    signed = f"(CASE WHEN ({top} < 0) <> ({bottom} < 0) THEN -{q} ELSE {q} END)"
    unit = "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN {bottom} = 0 OR {bottom} IS NULL THEN NULL ELSE "
            f"CAST(CAST({signed} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({places},{places})) "
            f"AS DECIMAL(38,{places})) END)")


def _keep_first(source: str, key: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY line_seq) AS rn "
            f"FROM {source} WHERE reject IS NULL) WHERE rn = 1")


def clean_tables_sql() -> str:
    """A WITH clause defining c_flag, p_flag, o_flag, r_flag and the four
    clean tables, with the orders economics computed exactly."""
    revenue = "(o.quantity * o.unit_price * CAST(1 - o.discount AS DECIMAL(9,4)))"
    cost = "(o.unit_cost * o.quantity)"
    return f"""
WITH c_std AS (
  SELECT {_nid('customer_id')} AS customer_id, {_label('customer_name', 'Unknown Customer')} AS customer_name,
         {_label('segment', 'Unknown')} AS segment, {_label('country', 'Unknown')} AS country,
         {_label('city', 'Unknown')} AS city, {_date('signup_date')} AS signup_date, line_seq
  FROM raw_customers),
c_flag AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_key' WHEN signup_date IS NULL THEN 'invalid_signup_date' END
         AS reject FROM c_std),
clean_customers AS (SELECT customer_id, customer_name, segment, country, city, signup_date
                    FROM ({_keep_first('c_flag', 'customer_id')})),
p_std AS (
  SELECT {_nid('product_id')} AS product_id, {_label('product_name', 'Unknown Product')} AS product_name,
         {_label('category', 'Uncategorized')} AS category, {_dec('unit_cost', 'DECIMAL(14,4)')} AS unit_cost,
         {_dec('unit_price', 'DECIMAL(14,4)')} AS unit_price, line_seq
  FROM raw_products),
p_flag AS (
  SELECT *, CASE WHEN product_id IS NULL THEN 'missing_key'
                 WHEN unit_cost IS NULL OR unit_price IS NULL OR unit_price <= 0 THEN 'invalid_price_or_cost' END
         AS reject FROM p_std),
clean_products AS (SELECT product_id, product_name, category, unit_cost, unit_price
                   FROM ({_keep_first('p_flag', 'product_id')})),
o_std AS (
  SELECT {_nid('order_id')} AS order_id, {_date('order_date')} AS order_date, {_nid('customer_id')} AS customer_id,
         {_nid('product_id')} AS product_id, {_dec('quantity', 'DECIMAL(12,3)')} AS quantity,
         coalesce({_dec('discount', 'DECIMAL(8,4)')}, CAST(0 AS DECIMAL(8,4))) AS discount,
         {_dec('unit_price', 'DECIMAL(14,4)')} AS unit_price, {_label('status', 'Completed')} AS status, line_seq
  FROM raw_orders),
o_flag AS (
  SELECT o.*, p.unit_cost,
         CASE WHEN o.order_id IS NULL THEN 'missing_key'
              WHEN o.order_date IS NULL OR o.quantity IS NULL OR o.quantity <= 0 OR o.unit_price IS NULL
                   OR c.customer_id IS NULL OR p.product_id IS NULL THEN 'invalid_order_or_missing_dimension' END
         AS reject
  FROM o_std o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
               LEFT JOIN clean_products p ON o.product_id = p.product_id),
o_econ AS (
  SELECT o.*, strftime(o.order_date, '%Y-%m') AS order_month,
         CAST(round({revenue}, 4) AS DECIMAL(18,4)) AS revenue, CAST(round({cost}, 4) AS DECIMAL(18,4)) AS cost,
         CAST(round({revenue} - {cost}, 4) AS DECIMAL(18,4)) AS gross_profit,
         CAST({_ratio(f'CAST({revenue} - {cost} AS DECIMAL(38,11))', f'CAST({revenue} AS DECIMAL(38,11))', 4, 11, 11)}
              AS DECIMAL(18,4)) AS margin
  FROM o_flag o),
clean_orders AS (
  SELECT order_id, order_date, order_month, customer_id, product_id, quantity, discount, unit_price, revenue, cost,
         gross_profit, margin, status
  FROM ({_keep_first('o_econ', 'order_id')})),
r_std AS (
  SELECT {_nid('return_id')} AS return_id, {_nid('order_id')} AS order_id, {_date('return_date')} AS return_date,
         {_label('reason', 'Unknown')} AS reason, {_dec('refunded_amount', 'DECIMAL(18,4)')} AS refunded_amount,
         line_seq
  FROM raw_returns),
r_flag AS (
  SELECT r.*, CASE WHEN r.return_id IS NULL THEN 'missing_key'
                   WHEN r.return_date IS NULL OR r.refunded_amount IS NULL OR o.order_id IS NULL
                        THEN 'invalid_return_or_missing_order' END AS reject
  FROM r_std r LEFT JOIN (SELECT order_id FROM clean_orders) o ON r.order_id = o.order_id),
clean_returns AS (SELECT return_id, order_id, return_date, reason, refunded_amount
                  FROM ({_keep_first('r_flag', 'return_id')}))
"""


def _money(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


EXECUTIVE_OVERVIEW = """
SELECT {rev} AS total_revenue, o.n AS total_orders, o.customers AS total_customers,
       {aov} AS average_order_value, {gp} AS gross_profit, {margin} AS gross_margin,
       {refund} AS refunded_amount, {rate} AS return_rate
FROM (SELECT sum(revenue) AS rev, CAST(count(order_id) AS BIGINT) AS n,
             CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, sum(gross_profit) AS gp FROM clean_orders) o,
     (SELECT sum(refunded_amount) AS refund, CAST(count(*) AS BIGINT) AS n FROM clean_returns) r
""".format(rev=_money("coalesce(o.rev, 0)"), aov=_ratio("o.rev", "o.n", 2, 4, 0),
           gp=_money("coalesce(o.gp, 0)"), margin=_ratio("o.gp", "o.rev", 4, 4, 4),
           refund=_money("coalesce(r.refund, 0)"), rate=_ratio("r.n", "o.n", 4, 0, 0))

MONTHLY_REVENUE = """
SELECT order_month, {rev} AS revenue, n AS orders, {aov} AS average_order_value, {growth} AS monthly_growth
FROM (SELECT order_month, sum(revenue) AS rev, CAST(count(*) AS BIGINT) AS n,
             lag(sum(revenue)) OVER (ORDER BY order_month) AS prev
      FROM clean_orders GROUP BY order_month)
ORDER BY order_month
""".format(rev=_money("rev"), aov=_ratio("rev", "n", 2, 4, 0), growth=_ratio("rev - prev", "prev", 4, 4, 4))

PRODUCT_PERFORMANCE = """
SELECT p.product_id, p.product_name, p.category, CAST(m.units AS DECIMAL(38,3)) AS units_sold,
       {rev} AS revenue, {gp} AS gross_profit, {margin} AS gross_margin
FROM (SELECT product_id, sum(quantity) AS units, sum(revenue) AS rev, sum(gross_profit) AS gp
      FROM clean_orders GROUP BY product_id) m
JOIN clean_products p ON m.product_id = p.product_id
ORDER BY revenue DESC, product_id
""".format(rev=_money("m.rev"), gp=_money("m.gp"), margin=_ratio("m.gp", "m.rev", 4, 4, 4))

CUSTOMER_ANALYSIS = """
SELECT c.customer_id, c.customer_name, c.segment, c.country, c.city, m.n AS orders, {rev} AS revenue,
       {aov} AS average_order_value, CAST(CASE WHEN m.n > 1 THEN 1 ELSE 0 END AS INTEGER) AS repeat_customer
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS n, sum(revenue) AS rev FROM clean_orders GROUP BY customer_id) m
JOIN clean_customers c ON m.customer_id = c.customer_id
ORDER BY revenue DESC, customer_id
""".format(rev=_money("m.rev"), aov=_ratio("m.rev", "m.n", 2, 4, 0))

RETURNS_QUALITY = """
SELECT p.category, r.reason, CAST(count(*) AS BIGINT) AS returns, {refund} AS refunded_amount
FROM clean_returns r JOIN clean_orders o ON r.order_id = o.order_id JOIN clean_products p ON o.product_id = p.product_id
GROUP BY p.category, r.reason
ORDER BY refunded_amount DESC, category, reason
""".format(refund=_money("sum(r.refunded_amount)"))

REFUND_RATE_BY_MONTH = """
SELECT m.order_month, m.n AS orders, CAST(coalesce(r.n, 0) AS BIGINT) AS returns,
       {refund} AS refunded_amount, {rate} AS return_rate, {share} AS refund_share
FROM (SELECT order_month, CAST(count(*) AS BIGINT) AS n, sum(revenue) AS rev FROM clean_orders GROUP BY order_month) m
LEFT JOIN (SELECT o.order_month, count(*) AS n, sum(r.refunded_amount) AS refund
           FROM clean_returns r JOIN clean_orders o ON r.order_id = o.order_id GROUP BY o.order_month) r
  ON m.order_month = r.order_month
""".format(refund=_money("coalesce(r.refund, 0)"), rate=_ratio("coalesce(r.n, 0)", "m.n", 4, 0, 0),
           share=_ratio("CAST(coalesce(r.refund, 0) AS DECIMAL(38,4))", "m.rev", 4, 4, 4))

QUARANTINE_ROWS = """
SELECT table_name, reject AS issue_type, coalesce(key, CAST(line_seq AS VARCHAR)) AS row_reference,
       '' AS column_name, '' AS issue_detail, 'cleaning' AS issue_source
FROM (SELECT 'customers' AS table_name, reject, customer_id AS key, line_seq FROM c_flag
      UNION ALL SELECT 'products', reject, product_id, line_seq FROM p_flag
      UNION ALL SELECT 'orders', reject, order_id, line_seq FROM o_flag
      UNION ALL SELECT 'returns', reject, return_id, line_seq FROM r_flag)
WHERE reject IS NOT NULL
"""

ORDER_ECONOMICS = """
SELECT line_seq, order_month, revenue, cost, gross_profit, margin
FROM o_econ WHERE unit_cost IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
"""

INT_ORDER_LINES = """
SELECT o.*, c.customer_name, c.segment, c.country, c.city, p.product_name, p.category
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_products p ON o.product_id = p.product_id
"""

MART_CUSTOMER_SEGMENTS = """
SELECT segment, country, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {rev} AS revenue, {rpc} AS revenue_per_customer
FROM ({lines}) GROUP BY segment, country
""".format(rev=_money("sum(revenue)"), rpc=_ratio("sum(revenue)", "count(DISTINCT customer_id)", 2, 4, 0),
           lines=INT_ORDER_LINES)

# Queries over raw rows only (no cleaning chain needed).
NORMALIZE_IDS = f"""
SELECT line_seq, {_nid('order_id')} AS order_id, {_nid('customer_id')} AS customer_id,
       {_nid('product_id')} AS product_id FROM raw_orders
"""

STANDARDIZE_DATES = f"SELECT line_seq, order_date AS raw_date, {_date('order_date')} AS order_date FROM raw_orders"

STANDARDIZE_TEXT = f"""
SELECT line_seq, {_label('customer_name', 'Unknown Customer')} AS customer_name, {_label('segment', 'Unknown')} AS segment,
       {_label('country', 'Unknown')} AS country, {_label('city', 'Unknown')} AS city FROM raw_customers
"""

COERCE_NUMERICS = f"""
SELECT line_seq, {_dec('quantity', 'DECIMAL(12,3)')} AS quantity,
       coalesce({_dec('discount', 'DECIMAL(8,4)')}, CAST(0 AS DECIMAL(8,4))) AS discount,
       {_dec('unit_price', 'DECIMAL(14,4)')} AS unit_price FROM raw_orders
"""

DEDUP_KEEP_FIRST = f"""
SELECT line_seq, customer_id, customer_name, segment, country, city, signup_date
FROM (SELECT * REPLACE ({_nid('customer_id')} AS customer_id),
             row_number() OVER (PARTITION BY {_nid('customer_id')} ORDER BY line_seq) AS rn FROM raw_customers)
WHERE rn = 1
"""

STG_ORDERS = "SELECT * FROM clean_orders"
MART_MONTHLY_REVENUE = """
SELECT order_month, {rev} AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, {aov} AS average_order_value, {margin} AS gross_margin
FROM ({lines}) GROUP BY order_month
""".format(rev=_money("sum(revenue)"), aov=_ratio("sum(revenue)", "count(DISTINCT order_id)", 2, 4, 0),
           margin=_ratio("sum(gross_profit)", "sum(revenue)", 4, 4, 4), lines=INT_ORDER_LINES)
MART_PRODUCT_PERFORMANCE = """
SELECT product_id, product_name, category, CAST(sum(quantity) AS DECIMAL(38,3)) AS units_sold, {rev} AS revenue,
       {gp} AS gross_profit, {margin} AS gross_margin
FROM ({lines}) GROUP BY product_id, product_name, category
""".format(rev=_money("sum(revenue)"), gp=_money("sum(gross_profit)"),
           margin=_ratio("sum(gross_profit)", "sum(revenue)", 4, 4, 4), lines=INT_ORDER_LINES)
PROFIT_RATIO_BY_PLACE = """
SELECT 'country' AS level, country, CAST(NULL AS VARCHAR) AS city, {rev} AS revenue, {gp} AS gross_profit,
       {ratio} AS profit_ratio FROM ({lines}) GROUP BY country
UNION ALL
SELECT 'city', country, city, {rev}, {gp}, {ratio} FROM ({lines}) WHERE country IN ('Portugal', 'Poland')
GROUP BY country, city
""".format(rev=_money("sum(revenue)"), gp=_money("sum(gross_profit)"),
           ratio=_ratio("sum(gross_profit)", "sum(revenue)", 4, 4, 4), lines=INT_ORDER_LINES)
HIERARCHY_DRILLDOWN = """
SELECT 'location' AS path, CAST(2 - grouping(country) - grouping(city) AS INTEGER) AS depth, country AS level1,
       city AS level2, {rev} AS revenue, {gp} AS gross_profit, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM ({lines}) GROUP BY ROLLUP (country, city)
UNION ALL
SELECT 'product', CAST(2 - grouping(category) - grouping(product_id) AS INTEGER), category, product_id, {rev}, {gp},
       CAST(count(DISTINCT order_id) AS BIGINT)
FROM ({lines}) GROUP BY ROLLUP (category, product_id)
""".format(rev=_money("sum(revenue)"), gp=_money("sum(gross_profit)"), lines=INT_ORDER_LINES)

_DASHBOARD = {
    "revenue_by_category": ("product_performance",
                            "SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM {k} GROUP BY category"),
    "best_month": ("monthly_revenue",
                   "SELECT order_month, revenue FROM {k} ORDER BY revenue DESC, order_month LIMIT 1"),
    "latest_month": ("monthly_revenue",
                     "SELECT order_month, revenue, monthly_growth, orders FROM {k} ORDER BY order_month DESC LIMIT 1"),
    "growth_series": ("monthly_revenue",
                      "SELECT order_month, revenue, monthly_growth, CAST(monthly_growth * 100 AS DECIMAL(38,2)) "
                      "AS monthly_growth_pct FROM {k} WHERE monthly_growth IS NOT NULL"),
    "top_products": ("product_performance",
                     "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, * FROM "
                     "(SELECT * FROM {k} WHERE category IN ('Audio', 'Kitchen', 'Toys', 'Uncategorized') "
                     "ORDER BY revenue DESC, product_id LIMIT 12)"),
    "product_ranking": ("product_performance",
                        "SELECT CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank, product_id, product_name, "
                        "category, revenue, gross_margin FROM (SELECT * FROM {k} ORDER BY revenue DESC, product_id "
                        "LIMIT 10)"),
    "revenue_by_segment": ("customer_analysis",
                           "SELECT segment, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM {k} "
                           "WHERE segment IN ('Consumer', 'Corporate') AND country IN ('Portugal', 'Kenya') "
                           "GROUP BY segment"),
    "top_customers": ("customer_analysis",
                      "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, "
                      "customer_id, customer_name, segment, country, city, orders, revenue, repeat_customer FROM "
                      "(SELECT * FROM {k} WHERE segment IN ('Consumer', 'Corporate') AND country IN ('Portugal', "
                      "'Kenya') ORDER BY revenue DESC, customer_id LIMIT 12)"),
    "repeat_vs_one_time": ("customer_analysis",
                           "SELECT repeat_customer, CAST(count(*) AS BIGINT) AS customers, "
                           "CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue "
                           "FROM {k} GROUP BY repeat_customer"),
    "revenue_by_geography": ("customer_analysis",
                             "SELECT country, city, CAST(count(*) AS BIGINT) AS customers, "
                             "CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM {k} GROUP BY country, city"),
    "filter_options": ("product_performance",
                       "SELECT DISTINCT 'category' AS dimension, category AS value FROM {k} UNION "
                       "SELECT 'segment', segment FROM ({ca}) UNION SELECT 'country', country FROM ({ca})"),
    "refunds_by_reason": ("returns_quality",
                          "SELECT reason, CAST(sum(refunded_amount) AS DECIMAL(38,2)) AS refunded_amount FROM {k} "
                          "GROUP BY reason"),
    "refunds_by_category": ("returns_quality",
                            "SELECT category, CAST(sum(returns) AS BIGINT) AS returns, "
                            "CAST(sum(refunded_amount) AS DECIMAL(38,2)) AS refunded_amount FROM {k} GROUP BY category"),
    "top_return_reasons": ("returns_quality",
                           "SELECT reason, CAST(sum(returns) AS BIGINT) AS returns, "
                           "CAST(sum(refunded_amount) AS DECIMAL(38,2)) AS refunded_amount FROM {k} GROUP BY reason"),
    "monthly_extremes": ("monthly_revenue",
                         "(SELECT 'strongest_month' AS measure, order_month, CAST(revenue AS DECIMAL(38,4)) AS value "
                         "FROM {k} ORDER BY revenue DESC, order_month LIMIT 1) UNION ALL "
                         "(SELECT 'weakest_month', order_month, CAST(revenue AS DECIMAL(38,4)) FROM {k} "
                         "ORDER BY revenue, order_month LIMIT 1) UNION ALL "
                         "(SELECT 'largest_growth', order_month, CAST(monthly_growth AS DECIMAL(38,4)) FROM {k} "
                         "WHERE monthly_growth > 0 ORDER BY monthly_growth DESC, order_month LIMIT 1)"),
}

_OVER_CLEAN = {
    "clean_customers": "SELECT * FROM clean_customers",
    "clean_products": "SELECT * FROM clean_products",
    "clean_orders": "SELECT * FROM clean_orders",
    "clean_returns": "SELECT * FROM clean_returns",
    "quarantine_rows": QUARANTINE_ROWS,
    "order_economics": ORDER_ECONOMICS,
    "executive_overview": EXECUTIVE_OVERVIEW,
    "monthly_revenue": MONTHLY_REVENUE,
    "product_performance": PRODUCT_PERFORMANCE,
    "customer_analysis": CUSTOMER_ANALYSIS,
    "returns_quality": RETURNS_QUALITY,
    "refund_rate_by_month": REFUND_RATE_BY_MONTH,
    "int_order_lines": INT_ORDER_LINES,
    "mart_customer_segments": MART_CUSTOMER_SEGMENTS,
    "mart_monthly_revenue": MART_MONTHLY_REVENUE,
    "mart_product_performance": MART_PRODUCT_PERFORMANCE,
    "profit_ratio_by_place": PROFIT_RATIO_BY_PLACE,
    "hierarchy_drilldown": HIERARCHY_DRILLDOWN,
    "stg_customers": "SELECT * FROM clean_customers",
    "stg_products": "SELECT * FROM clean_products",
    "stg_orders": STG_ORDERS,
    "stg_returns": "SELECT * FROM clean_returns",
}
_OVER_CLEAN_BASE = dict(_OVER_CLEAN)
for _name, (_base, _body) in _DASHBOARD.items():
    _OVER_CLEAN[_name] = _body.replace("{k}", f"({_OVER_CLEAN_BASE[_base]}) k").replace(
        "{ca}", _OVER_CLEAN_BASE["customer_analysis"])
_OVER_RAW = {
    "normalize_ids": NORMALIZE_IDS,
    "standardize_dates": STANDARDIZE_DATES,
    "standardize_text": STANDARDIZE_TEXT,
    "coerce_numerics": COERCE_NUMERICS,
    "dedup_keep_first": DEDUP_KEEP_FIRST,
}


# -- contract checks, driven by contract_rules ----------------------------------------------------------------

# Every raw value as (table_name, line_seq, column_name, val), nulls kept.
_LONG = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, line_seq, col AS column_name, CAST(val AS VARCHAR) AS val FROM "
    f"raw_{t} UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (line_seq))))"
    for t in ("customers", "products", "orders", "returns"))

# The rules' \s means any Unicode white space; RE2's \s is ASCII only.
_UNICODE_SPACE = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _key(expr: str) -> str:
    return f"upper({_strip(f'coalesce({expr}, {chr(39)}{chr(39)})')})"


def contract_checks_sql(checks: tuple[str, ...]) -> str:
    """Issues of the selected checks, with rules read from contract_rules."""
    parts = []
    if "id_pattern" in checks:
        parts.append(f"""
SELECT r.table_name, 'invalid_id_format' AS issue_type, f.row_reference, r.column_name,
       'Expected pattern ' || r.pattern AS issue_detail
FROM contract_rules r JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
JOIN refs f ON f.table_name = l.table_name AND f.line_seq = l.line_seq
WHERE r.rule_type = 'id_pattern' AND r.pattern IS NOT NULL
  AND NOT coalesce(regexp_matches(l.val, '^(?:' || replace(r.pattern, '\\s', '{_UNICODE_SPACE}') || ')', 'i'), false)""")
    if "duplicate_key" in checks:
        parts.append(f"""
SELECT table_name, 'duplicate_key', row_reference, column_name, 'Duplicate key removed during cleaning'
FROM (SELECT r.table_name, r.column_name, coalesce(l.val, CAST(l.line_seq AS VARCHAR)) AS row_reference,
             row_number() OVER (PARTITION BY r.rule_id, {_key('l.val')} ORDER BY l.line_seq) AS rn
      FROM contract_rules r JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
      WHERE r.rule_type = 'unique_key')
WHERE rn > 1""")
    if "date_parse" in checks or "date_range" in checks:
        date_rows = f"""(SELECT r.*, f.row_reference, {_date('l.val')} AS d
      FROM contract_rules r JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
      JOIN refs f ON f.table_name = l.table_name AND f.line_seq = l.line_seq WHERE r.rule_type = 'date_range')"""
        if "date_parse" in checks:
            parts.append(f"""
SELECT table_name, 'invalid_date', row_reference, column_name, 'Date could not be parsed' FROM {date_rows}
WHERE d IS NULL""")
        if "date_range" in checks:
            parts.append(f"""
SELECT table_name, 'date_below_min', row_reference, column_name, 'Date before ' || min_value FROM {date_rows}
WHERE d < CAST(min_value AS DATE)
UNION ALL
SELECT table_name, 'date_above_max', row_reference, column_name, 'Date after ' || max_value FROM {date_rows}
WHERE d > CAST(max_value AS DATE)""")
    if "numeric_parse" in checks or "numeric_range" in checks:
        s = _strip("l.val")
        num_rows = f"""(SELECT r.*, f.row_reference,
             CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN {s} END AS t
      FROM contract_rules r JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
      JOIN refs f ON f.table_name = l.table_name AND f.line_seq = l.line_seq WHERE r.rule_type = 'numeric_range')"""
        if "numeric_parse" in checks:
            parts.append(f"""
SELECT table_name, 'invalid_numeric', row_reference, column_name, 'Value is not numeric' FROM {num_rows}
WHERE t IS NULL""")
        if "numeric_range" in checks:
            def outside(op_incl, op_excl, bound, flag):
                exact = (f"CASE WHEN coalesce({flag}, true) THEN TRY_CAST(t AS DECIMAL(38,18)) {op_incl} "
                         f"CAST({bound} AS DECIMAL(38,18)) ELSE TRY_CAST(t AS DECIMAL(38,18)) {op_excl} "
                         f"CAST({bound} AS DECIMAL(38,18)) END")
                approx = (f"CASE WHEN coalesce({flag}, true) THEN CAST(t AS DOUBLE) {op_incl} CAST({bound} AS DOUBLE) "
                          f"ELSE CAST(t AS DOUBLE) {op_excl} CAST({bound} AS DOUBLE) END")
                return (f"t IS NOT NULL AND {bound} IS NOT NULL AND coalesce(CASE WHEN TRY_CAST(t AS DECIMAL(38,18)) "
                        f"IS NOT NULL THEN {exact} ELSE {approx} END, false)")
            parts.append(f"""
SELECT table_name, 'numeric_below_min', row_reference, column_name,
       'Minimum ' || CAST(CAST(min_value AS DOUBLE) AS VARCHAR) FROM {num_rows}
WHERE {outside('<', '<=', 'min_value', 'inclusive_min')}
UNION ALL
SELECT table_name, 'numeric_above_max', row_reference, column_name,
       'Maximum ' || CAST(CAST(max_value AS DOUBLE) AS VARCHAR) FROM {num_rows}
WHERE {outside('>', '>=', 'max_value', 'inclusive_max')}""")
    if "allowed_values" in checks:
        parts.append(f"""
SELECT r.table_name, 'invalid_allowed_value', f.row_reference, r.column_name,
       'Allowed: ' || array_to_string(r.value_list, ', ')
FROM contract_rules r JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
JOIN refs f ON f.table_name = l.table_name AND f.line_seq = l.line_seq
WHERE r.rule_type = 'allowed_values' AND r.value_list IS NOT NULL
  AND NOT list_contains(list_transform(r.value_list, lambda x: lower(x)), lower({_strip("coalesce(l.val, '')")}))""")
    if "foreign_key" in checks:
        child = f"CASE WHEN coalesce(r.normalize, false) THEN {_key('l.val')} ELSE l.val END"
        parent = f"CASE WHEN coalesce(r.normalize, false) THEN {_key('p.val')} ELSE p.val END"
        parts.append(f"""
SELECT c.table_name, 'missing_foreign_key', c.row_reference, c.column_name, c.detail
FROM (SELECT r.rule_id, r.table_name, f.row_reference, r.column_name,
             'Missing ' || r.ref_table || '.' || r.ref_column AS detail, {child} AS k
      FROM contract_rules r JOIN long l ON l.table_name = r.table_name AND l.column_name = r.column_name
      JOIN refs f ON f.table_name = l.table_name AND f.line_seq = l.line_seq
      WHERE r.rule_type = 'foreign_key'
        AND r.ref_table IN (SELECT DISTINCT table_name FROM long)
        AND r.ref_column IN (SELECT DISTINCT column_name FROM long q WHERE q.table_name = r.ref_table)) c
ANTI JOIN (SELECT DISTINCT r.rule_id, {parent} AS k
           FROM contract_rules r JOIN long p ON p.table_name = r.ref_table AND p.column_name = r.ref_column
           WHERE r.rule_type = 'foreign_key') pk
  ON pk.rule_id = c.rule_id AND pk.k IS NOT DISTINCT FROM c.k""")
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH long AS ({_LONG}),
idcol AS (SELECT table_name, arg_min(column_name, CASE WHEN rule_type = 'id_pattern' THEN 0 ELSE 1 END * 100000 + rule_id)
                 AS id_col
          FROM contract_rules WHERE rule_type IN ('id_pattern', 'unique_key') AND column_name IS NOT NULL
          GROUP BY table_name),
rows_ AS (SELECT DISTINCT table_name, line_seq FROM long),
refs AS (SELECT w.table_name, w.line_seq, coalesce(v.val, CAST(w.line_seq AS VARCHAR)) AS row_reference
         FROM rows_ w LEFT JOIN idcol i ON i.table_name = w.table_name
         LEFT JOIN long v ON v.table_name = w.table_name AND v.line_seq = w.line_seq AND v.column_name = i.id_col)
SELECT * FROM ({body})
"""


_CHECK_QUERIES = {
    "check_id_pattern": ("id_pattern",),
    "check_duplicate_key": ("duplicate_key",),
    "check_date_parse": ("date_parse",),
    "check_date_range": ("date_range",),
    "check_numeric_parse": ("numeric_parse",),
    "check_numeric_range": ("numeric_range",),
    "check_allowed_values": ("allowed_values",),
    "check_foreign_key": ("foreign_key",),
    "validate_contracts": ("id_pattern", "duplicate_key", "date_parse", "date_range", "numeric_parse",
                           "numeric_range", "allowed_values", "foreign_key"),
}


# -- quality figures built on the issue log ------------------------------------------------------------------

_ALL_CHECKS = _CHECK_QUERIES["validate_contracts"]


def _issue_log_sql() -> str:
    return (f"SELECT table_name, issue_type, row_reference, column_name, issue_detail, 'contract' AS issue_source "
            f"FROM ({contract_checks_sql(_ALL_CHECKS)}) UNION ALL SELECT * FROM ({clean_tables_sql()} {QUARANTINE_ROWS})")


def _summary_sql() -> str:
    raw = " UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n FROM raw_{t}"
                             for t in ("customers", "products", "orders", "returns"))
    clean = " UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n FROM clean_{t}"
                               for t in ("customers", "products", "orders", "returns"))
    issue_rate = f"coalesce({_ratio('coalesce(i.n, 0)', 'r.n', 4, 0, 0)}, CAST(0 AS DECIMAL(38,4)))"
    return f"""
SELECT r.table_name, r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS rejected_rows,
       r.n - c.n AS removed_or_flagged_rows, CAST(coalesce(i.n, 0) AS BIGINT) AS validation_issues,
       coalesce({_ratio('c.n', 'r.n', 4, 0, 0)}, CAST(0 AS DECIMAL(38,4))) AS clean_rate,
       {issue_rate} AS issue_rate,
       CAST(greatest(CAST(0 AS DECIMAL(38,4)), CAST(1 AS DECIMAL(38,4)) - {issue_rate}) AS DECIMAL(38,4))
         AS quality_score
FROM ({raw}) r
JOIN ({clean_tables_sql()} {clean}) c ON r.table_name = c.table_name
LEFT JOIN (SELECT table_name, count(*) AS n FROM ({_issue_log_sql()}) GROUP BY table_name) i
  ON r.table_name = i.table_name
"""


def _quality_queries() -> dict[str, str]:
    log = _issue_log_sql()
    summary = _summary_sql()
    return {
        "issue_log": log,
        "quality_summary": summary,
        "overall_quality_score": f"""
SELECT CAST(coalesce({_ratio('sum(quality_score) * 100', 'count(*)', 1, 4, 0)}, 0) AS DECIMAL(38,1))
       AS overall_quality_score FROM ({summary})""",
        "issue_breakdown": f"""
SELECT CASE WHEN grouping(issue_source) = 1 THEN 'table_type'
            WHEN grouping(column_name) = 1 THEN 'source_table_type'
            ELSE 'table_source_type_column' END AS grain,
       table_name, issue_source, issue_type, column_name, CAST(count(*) AS BIGINT) AS issue_count
FROM ({log})
GROUP BY GROUPING SETS ((table_name, issue_source, issue_type, column_name), (issue_source, table_name, issue_type),
                        (table_name, issue_type))""",
        "highest_risk_table": f"""
SELECT coalesce((SELECT table_name FROM ({summary}) ORDER BY quality_score, validation_issues DESC, table_name
                 LIMIT 1), 'none') AS highest_risk_table,
       CAST(coalesce((SELECT sum(validation_issues) FROM ({summary})), 0) AS BIGINT) AS total_issues""",
        "quality_threshold": f"""
SELECT table_name, quality_score, CAST(0.99 AS DECIMAL(38,4)) AS minimum_quality_score FROM ({summary})
WHERE quality_score < 0.99""",
        "contract_validation_run": f"""
SELECT table_name, issue_type, CAST(count(*) AS BIGINT) AS issue_count FROM ({contract_checks_sql(_ALL_CHECKS)})
GROUP BY table_name, issue_type""",
    }


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of its expected result."""
    prefix = clean_tables_sql()
    out = {name: prefix + body for name, body in _OVER_CLEAN.items()}
    out.update(_OVER_RAW)
    out.update({name: contract_checks_sql(checks) for name, checks in _CHECK_QUERIES.items()})
    out.update(_quality_queries())
    return out
