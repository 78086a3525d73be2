"""Ready-made jobs over a folder of raw exports.

Each function takes a session and the folder holding the raw tables
(``raw_customers``, ``raw_products``, ``raw_orders``, ``raw_returns``,
``order_feed`` and ``contract_rules`` as Parquet) and returns a DataFrame.
Jobs that write (loads, exports, runs) use a fresh folder under the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import normalize_id
from tillroll.operators import contracts as ct
from tillroll.operators import customers, deliveries, kpis, proposals, sketches
from tillroll.operators import dashboard as db
from tillroll.operators import models as md
from tillroll.operators import quality as ql
from tillroll.operators import trend
from tillroll.operators.cleaning import finish_cleaning, flag_orders
from tillroll.operators.audit import refund_audit as audit_refunds
from tillroll.operators.dedup import keep_first
from tillroll.operators.economics import with_order_economics
from tillroll.operators.health import quality_threshold as threshold_failures
from tillroll.operators.observability import run_summary as run_record
from tillroll.operators.observability import table_counts as count_tables
from tillroll.operators.standardize import (
    DISCOUNT_TYPE,
    PRICE_TYPE,
    QUANTITY_TYPE,
    UNKNOWN,
    UNKNOWN_CUSTOMER,
    standardized_orders,
)
from tillroll.operators.standardize import coerce_numerics as coerce
from tillroll.operators.standardize import normalize_ids as normalize
from tillroll.operators.standardize import standardize_dates as parse_dates
from tillroll.operators.standardize import standardize_text as tidy_text
from tillroll.plans import batch_job, daily
from tillroll.plans.retail import RetailData
from tillroll.session import new_work_dir
from tillroll.sources.csv import read_csv_export, write_csv
from tillroll.sources.feed import append_feed, feed_as_export, number_by_day
from tillroll.sources.raw import read_order_feed, read_table
from tillroll.sources.warehouse import Warehouse, constraint_violations, not_null_columns, schema_of

# The fixed clock of the standard full and incremental runs, so run records are reproducible.
RUN_STARTED = datetime(2026, 2, 1, 6, 0, 0, 123456, tzinfo=timezone.utc)
RUN_FINISHED = datetime(2026, 2, 1, 6, 7, 30, 500000, tzinfo=timezone.utc)
INCREMENTAL_STARTED = datetime(2026, 2, 2, 6, 0, 0, tzinfo=timezone.utc)
INCREMENTAL_FINISHED = datetime(2026, 2, 2, 6, 5, 0, tzinfo=timezone.utc)

# Default dashboard selections of the standard views.
CATEGORIES = ["Audio", "Kitchen", "Toys", "Uncategorized"]
SEGMENTS = ["Consumer", "Corporate"]
COUNTRIES = ["Portugal", "Kenya"]
DRILL_COUNTRIES = ["Portugal", "Poland"]


def _data(spark: SparkSession, sf_dir: str) -> RetailData:
    return RetailData.from_dir(spark, sf_dir)


def _raw(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


def _rules(data: RetailData) -> list[ct.Rule]:
    return ct.load_rules(data.rules)


# -- standardisation and cleaning ------------------------------------------------------------------------------

def normalize_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order, customer and product ids of every raw order row, normalised."""
    return normalize(_raw(spark, sf_dir, "raw_orders"), ["order_id", "customer_id", "product_id"])


def standardize_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw order dates parsed from their mixed layouts."""
    return parse_dates(_raw(spark, sf_dir, "raw_orders"), "order_date")


def standardize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer labels stripped, defaulted and title-cased."""
    return tidy_text(_raw(spark, sf_dir, "raw_customers"),
                     {"customer_name": UNKNOWN_CUSTOMER, "segment": UNKNOWN, "country": UNKNOWN, "city": UNKNOWN})


def coerce_numerics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw order quantity, discount and price as decimals; discount defaults to 0."""
    return coerce(_raw(spark, sf_dir, "raw_orders"),
                  {"quantity": QUANTITY_TYPE, "discount": DISCOUNT_TYPE, "unit_price": PRICE_TYPE}, {"discount": "0"})


def order_economics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Economics of every raw order row with a clean product and a parsed
    quantity and price (no other rejection, no de-duplication)."""
    d = _data(spark, sf_dir)
    std = standardized_orders(d.raw["orders"], ["line_seq"])
    priced = std.join(d.products.select("product_id", "unit_cost"), "product_id", "inner").filter(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    return with_order_economics(priced).select("line_seq", "order_month", "revenue", "cost", "gross_profit", "margin")


def dedup_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The earliest raw customer row per normalised customer id."""
    raw = _raw(spark, sf_dir, "raw_customers")
    keyed = raw.withColumn("customer_id", normalize_id(F.col("customer_id")))
    return keep_first(keyed, ["customer_id"], ["line_seq"]).select(
        "line_seq", "customer_id", "customer_name", "segment", "country", "city", "signup_date")


def quarantine_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _data(spark, sf_dir).quarantine()


def clean_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _data(spark, sf_dir).customers


def clean_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _data(spark, sf_dir).products


def clean_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _data(spark, sf_dir).orders


def clean_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _data(spark, sf_dir).returns


# -- contracts -----------------------------------------------------------------------------------------------------

def _check(names: tuple[str, ...]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        d = _data(spark, sf_dir)
        return ct.contract_issues(d.raw, _rules(d), names)
    return run


check_id_pattern = _check(("id_pattern",))
check_duplicate_key = _check(("duplicate_key",))
check_date_parse = _check(("date_parse",))
check_date_range = _check(("date_range",))
check_numeric_parse = _check(("numeric_parse",))
check_numeric_range = _check(("numeric_range",))
check_allowed_values = _check(("allowed_values",))
check_foreign_key = _check(("foreign_key",))
check_id_pattern.__doc__ = "Raw rows whose id does not match the contract pattern."
check_duplicate_key.__doc__ = "Raw rows whose normalised key occurred earlier in the export."
check_date_parse.__doc__ = "Raw rows whose contracted date cannot be parsed."
check_date_range.__doc__ = "Raw rows whose parsed date lies outside the contracted range."
check_numeric_parse.__doc__ = "Raw rows whose contracted number is missing or not a number."
check_numeric_range.__doc__ = "Raw rows whose number lies outside the contracted bounds."
check_allowed_values.__doc__ = "Raw rows whose value is not in the contracted list."
check_foreign_key.__doc__ = "Raw child rows whose reference is absent from the raw parent."


def check_required_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Required columns the raw tables lack (empty when all are present)."""
    d = _data(spark, sf_dir)
    return ct.check_required_columns(spark, d.raw, _rules(d))


def validate_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return ct.validate_contracts(d.raw, _rules(d))


def contract_validation_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return batch_job.contract_validation_run(d.raw, _rules(d))


# -- quality -------------------------------------------------------------------------------------------------------

def _issue_log(d: RetailData) -> DataFrame:
    return d.issue_log()


def issue_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _issue_log(_data(spark, sf_dir))


def _summary(d: RetailData) -> DataFrame:
    return ql.quality_summary(d.raw, d.clean_tables(), _issue_log(d))


def quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _summary(_data(spark, sf_dir))


def overall_quality_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ql.overall_quality_score(_summary(_data(spark, sf_dir)))


def issue_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ql.issue_breakdown(_issue_log(_data(spark, sf_dir)))


def quality_diagnosis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ql.quality_diagnosis(_issue_log(_data(spark, sf_dir)))


def highest_risk_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ql.highest_risk_table(_summary(_data(spark, sf_dir)))


def remediation_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ql.remediation_backlog(spark, ql.highest_risk_table(_summary(_data(spark, sf_dir))))


def quality_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tables scoring strictly below the strict minimum 0.99."""
    return threshold_failures(_summary(_data(spark, sf_dir)), Decimal("0.99"))


def _full_load(spark: SparkSession, d: RetailData, purpose: str) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, new_work_dir(spark, purpose))
    loaded = warehouse.load_full(d.clean_tables())
    return warehouse, loaded


def table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw, clean, rejected and loaded rows per table after a full load."""
    d = _data(spark, sf_dir)
    _, loaded = _full_load(spark, d, "table-counts")
    return count_tables(d.raw, d.clean_tables(), loaded)


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The run record of a full load with the standard clock."""
    d = _data(spark, sf_dir)
    _, loaded = _full_load(spark, d, "run-summary")
    counts = count_tables(d.raw, d.clean_tables(), loaded)
    return run_record(spark, "full", RUN_STARTED, RUN_FINISHED, counts, _issue_log(d))


# -- KPIs ----------------------------------------------------------------------------------------------------------

def executive_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return kpis.executive_overview(d.orders, d.returns)


def monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kpis.monthly_revenue(_data(spark, sf_dir).orders)


def product_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return kpis.product_performance(d.orders, d.products)


def customer_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return kpis.customer_analysis(d.orders, d.customers)


def returns_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return kpis.returns_quality(d.returns, d.orders, d.products)


def refund_rate_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Returns, refunds, return rate and refund share of revenue per order month."""
    d = _data(spark, sf_dir)
    return kpis.refund_rate_by_month(d.orders, d.returns)


def monthly_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kpis.monthly_extremes(monthly_revenue(spark, sf_dir))


# -- models --------------------------------------------------------------------------------------------------------

def _models(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return md.build_models(_data(spark, sf_dir).clean_tables(), register=False)


def stg_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return md.stg_customers(_data(spark, sf_dir).customers)


def stg_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return md.stg_products(_data(spark, sf_dir).products)


def stg_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return md.stg_orders(_data(spark, sf_dir).orders)


def stg_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return md.stg_returns(_data(spark, sf_dir).returns)


def int_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _models(spark, sf_dir)["int_order_lines"]


def mart_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _models(spark, sf_dir)["mart_monthly_revenue"]


def mart_product_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _models(spark, sf_dir)["mart_product_performance"]


def mart_customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _models(spark, sf_dir)["mart_customer_segments"]


def build_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and register the eight models over a fully loaded warehouse and
    report their row counts."""
    warehouse, _ = _full_load(spark, _data(spark, sf_dir), "models")
    return md.model_row_counts(md.build_models(warehouse.tables()))


def model_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return md.model_tests(_models(spark, sf_dir))


def warehouse_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ad hoc SQL over the warehouse tables and models, registered by name."""
    warehouse, _ = _full_load(spark, _data(spark, sf_dir), "warehouse-sql")
    tables = warehouse.tables()
    for name, df in tables.items():
        md.register_view(df, name)
    md.build_models(tables)
    return spark.sql("SELECT order_month, COUNT(*) AS orders, SUM(revenue) AS revenue FROM orders "
                     "GROUP BY order_month")


# -- dashboard and BI views ----------------------------------------------------------------------------------------

def _product_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return kpis.product_figures(d.orders, d.products)


def _customer_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return kpis.customer_figures(d.orders, d.customers)


def revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.revenue_by_category(_product_figures(spark, sf_dir))


def best_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.best_month(monthly_revenue(spark, sf_dir))


def latest_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.latest_month(monthly_revenue(spark, sf_dir))


def growth_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.growth_series(monthly_revenue(spark, sf_dir))


def filter_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.filter_options(_product_figures(spark, sf_dir), _customer_figures(spark, sf_dir))


def product_slice_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.product_slice_metrics(_product_figures(spark, sf_dir), CATEGORIES)


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.top_products(_product_figures(spark, sf_dir), CATEGORIES, 12)


def margin_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.margin_by_category(_product_figures(spark, sf_dir), CATEGORIES)


def customer_slice_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.customer_slice_metrics(_customer_figures(spark, sf_dir), SEGMENTS, COUNTRIES)


def revenue_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.revenue_by_segment(_customer_figures(spark, sf_dir), SEGMENTS, COUNTRIES)


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.top_customers(_customer_figures(spark, sf_dir), SEGMENTS, COUNTRIES, 12)


def refunds_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.refunds_by_reason(returns_quality(spark, sf_dir))


def product_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.product_ranking(_product_figures(spark, sf_dir), 10)


def repeat_vs_one_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.repeat_vs_one_time(_customer_figures(spark, sf_dir))


def revenue_by_geography(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.revenue_by_geography(_customer_figures(spark, sf_dir))


def refunds_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.refunds_by_category(returns_quality(spark, sf_dir))


def top_return_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    return db.top_return_reasons(returns_quality(spark, sf_dir))


def profit_ratio_by_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return db.profit_ratio_by_place(d.orders, d.customers, DRILL_COUNTRIES)


def hierarchy_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = _data(spark, sf_dir)
    return db.hierarchy_drilldown(d.orders, d.customers, d.products)


# -- loading, exports and runs ---------------------------------------------------------------------------------

def load_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows written per warehouse table by a full load."""
    _, loaded = _full_load(spark, _data(spark, sf_dir), "load-full")
    return loaded


def clean_feed(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Landed order rows cleaned like orders against the given dimensions,
    the first valid row per order_id in arrival order."""
    return finish_cleaning("orders", flag_orders(feed_as_export(feed), customers, products)).clean


def load_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the clean, unseen order_feed orders to a fully loaded warehouse
    and return the appended rows."""
    d = _data(spark, sf_dir)
    warehouse, _ = _full_load(spark, d, "load-incremental")
    return warehouse.append_new("orders", clean_feed(read_order_feed(spark, sf_dir), d.customers, d.products))


def refund_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean orders whose refunds exceed their revenue or whose status and returns disagree."""
    d = _data(spark, sf_dir)
    return audit_refunds(d.orders, d.returns)


def revenue_change_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each month's revenue change came from."""
    d = _data(spark, sf_dir)
    return trend.revenue_change_drivers(d.orders, d.customers, d.products)


def _load_feed(spark: SparkSession, sf_dir: str, d: RetailData, warehouse: Warehouse) -> None:
    warehouse.load_incremental({"orders": clean_feed(read_order_feed(spark, sf_dir), d.customers, d.products)})


def stale_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders of the loaded warehouse that later deliveries changed."""
    d = _data(spark, sf_dir)
    warehouse, _ = _full_load(spark, d, "stale-orders")
    _load_feed(spark, sf_dir, d, warehouse)
    return trend.stale_orders(warehouse.read("orders"), read_order_feed(spark, sf_dir), d.customers, d.products)


def refresh_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the KPIs of a full load, append the landed orders, and export them again."""
    d = _data(spark, sf_dir)
    root = new_work_dir(spark, "refresh-kpis")
    warehouse = Warehouse(spark, batch_job.JobLayout(root).warehouse)
    warehouse.load_full(d.clean_tables())
    batch_job.refresh_kpis(spark, root)
    _load_feed(spark, sf_dir, d, warehouse)
    return batch_job.refresh_kpis(spark, root)


def _check_days(spark: SparkSession, sf_dir: str, d: RetailData, root: str) -> tuple[list[batch_job.Delivery], DataFrame]:
    """Check the landed orders, each day as a run of its own after the full run; the days and their run records."""
    landed = f"{root}/landed"
    number_by_day(read_order_feed(spark, sf_dir)).write.parquet(landed)
    orders = spark.read.parquet(landed)
    dates = [r.landed_on for r in orders.select("landed_on").distinct().orderBy("landed_on").collect()]
    days = [batch_job.Delivery(RUN_STARTED + timedelta(days=i), RUN_FINISHED + timedelta(days=i), day) for i, day in enumerate(dates, 1)]
    runs = spark.createDataFrame([(day.landed_on, day.run_id) for day in days], "landed_on date, run_id string")
    return days, batch_job.check_deliveries(spark, orders.join(F.broadcast(runs), "landed_on").drop("landed_on"), d.raw, d.rules, root, days)


def issue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Issues of a full run and of each day's landed orders after it, run by run."""
    d = _data(spark, sf_dir)
    root = new_work_dir(spark, "issue-trend")
    batch_job.full_run(spark, d.raw, d.rules, root, RUN_STARTED, RUN_FINISHED, raise_on_failure=False)
    _check_days(spark, sf_dir, d, root)
    return trend.issue_trend(batch_job.issue_history(spark, batch_job.JobLayout(root)))


def _deliveries(spark: SparkSession, sf_dir: str, d: RetailData) -> DataFrame:
    return deliveries.valid_deliveries(read_order_feed(spark, sf_dir), d.customers, d.products)


def order_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each order, from the full load and all landed files."""
    d = _data(spark, sf_dir)
    return deliveries.order_history(d.orders, _deliveries(spark, sf_dir, d))


def quarantine_followup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is wrong with quarantined orders, and which of them a landed file has put right."""
    d = _data(spark, sf_dir)
    return deliveries.quarantine_followup(d.cleaned["orders"].flagged, d.orders, d.customers, _deliveries(spark, sf_dir, d))


def repurchase_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long customers of each segment wait until they buy again."""
    d = _data(spark, sf_dir)
    return customers.repurchase_curve(d.orders, d.customers)


def active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Different buyers in any span of months, from one stored summary a month."""
    folder = new_work_dir(spark, "monthly-buyers")
    sketches.monthly_buyers(_data(spark, sf_dir).orders).write.parquet(folder)
    return sketches.active_customers(spark.read.parquet(folder))


def order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typical and exceptional order values per category and country, from stored summaries."""
    folder = new_work_dir(spark, "order-values")
    sketches.order_value_summaries(int_order_lines(spark, sf_dir)).write.parquet(folder)
    return sketches.order_value_quantiles(spark.read.parquet(folder))


def propose_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key and reference rules that the raw exports suggest."""
    d, folder = _data(spark, sf_dir), new_work_dir(spark, "column-values")
    proposals.column_values(d.raw).write.parquet(folder)
    return proposals.propose_rules(spark.read.parquet(folder), d.rules)


def daily_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A full run, then one load for each day on which order files landed; the figures after every load."""
    d = _data(spark, sf_dir)
    root = new_work_dir(spark, "daily-loads")
    batch_job.full_run(spark, d.raw, d.rules, root, RUN_STARTED, RUN_FINISHED, raise_on_failure=False)
    daily.start_sums(spark, root)
    days, records = _check_days(spark, sf_dir, d, root)
    rows = [daily.load_checked(spark, root, records.where(F.col("run_id") == day.run_id), day.landed_on) for day in days]
    daily.report_models(spark, root)
    daily.diagnose_exports(spark, root)
    return spark.createDataFrame(rows, "landed_on date, rows_read bigint, validation_issues bigint, loaded_orders bigint, "
                                 + batch_job.EXPORT_SCHEMAS["executive_overview"])


def load_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key and not-null violations of raw orders standardised only."""
    candidate = standardized_orders(_raw(spark, sf_dir, "raw_orders"), [])
    return constraint_violations("orders", candidate, [c for c in not_null_columns("orders")
                                                       if c in candidate.columns])


def csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write clean orders as a CSV export twice to one place and read it back."""
    orders = _data(spark, sf_dir).orders
    path = f"{new_work_dir(spark, 'csv-export')}/orders"
    write_csv(orders, path)
    write_csv(orders, path)
    return read_csv_export(spark, path, schema_of("orders"))


def kpi_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the eight exports after a full load; rows read back per export."""
    d = _data(spark, sf_dir)
    warehouse, loaded = _full_load(spark, d, "kpi-export")
    layout = batch_job.JobLayout(warehouse.path)
    issues = _issue_log(d)
    summary = ql.quality_summary(d.raw, d.clean_tables(), issues)
    counts = count_tables(d.raw, d.clean_tables(), loaded)
    record = run_record(spark, "full", RUN_STARTED, RUN_FINISHED, counts, issues)
    return batch_job.write_kpi_exports(spark, layout, warehouse.tables(), issues, summary, record)


def full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole batch job in full mode with the standard clock; a run that fails the
    health gate is logged and returned as failed."""
    d = _data(spark, sf_dir)
    return batch_job.full_run(spark, d.raw, d.rules, new_work_dir(spark, "full-run"), RUN_STARTED, RUN_FINISHED,
                              raise_on_failure=False)


def incremental_batch(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The raw exports with the landed order files appended to the orders
    export in arrival order."""
    d = _data(spark, sf_dir)
    batch = dict(d.raw)
    batch["orders"] = append_feed(d.raw["orders"], read_order_feed(spark, sf_dir), new_work_dir(spark, "order-batch"))
    return batch


def incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A full run, then an incremental run over the raw exports plus the
    landed order files; per-table counts of the incremental run.

    Re-sent order ids in the feed count as duplicate-key issues of the
    batch, so its orders score can fall below the gate's minimum.  A run that
    fails the gate is logged as failed; its rows stay and the counts are returned.
    """
    d = _data(spark, sf_dir)
    root = new_work_dir(spark, "incremental-run")
    batch_job.full_run(spark, d.raw, d.rules, root, RUN_STARTED, RUN_FINISHED, raise_on_failure=False)
    return batch_job.incremental_run(spark, incremental_batch(spark, sf_dir), d.rules, root, INCREMENTAL_STARTED,
                                     INCREMENTAL_FINISHED, raise_on_failure=False)
