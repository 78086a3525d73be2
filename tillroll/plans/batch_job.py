"""The batch job: validate, clean, load, export, score, log and gate.

Layout of a job folder (``root``, on shared storage)::

    root/warehouse/{customers,products,orders,returns,pipeline_runs}   Parquet
    root/clean/{customers,...}                                          CSV exports of the batch
    root/exports/{executive_overview,...}                               eight CSV exports
    root/reports/{quality_diagnosis,remediation_backlog}                CSV
    root/staging/<run id>/{customers,...}                               flagged rows, Parquet
    root/staging/delivered_orders/run_id=<run id>                       flagged rows of checked deliveries, Parquet
    root/issue_history                                                  issue counts of every run, Parquet
    root/kpi_sums/{months,products,customers}                           sums that new orders are added to, Parquet

Each cleaner's flagged rows are written once to staging; the clean tables and
the quarantine are both read from there, and children are cleaned against the
staged parents.  This cuts the lineage at every layer, so a lost executor
recomputes at most one layer, and nothing is recomputed for the two outputs.
KPIs are computed from the written warehouse, never from the cleaning plan.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tillroll.operators import kpis
from tillroll.operators.cleaning import REJECT, Cleaned, finish_cleaning, flag_orders, quarantine_rows
from tillroll.operators.contracts import assert_required_columns, contract_issues, load_rules
from tillroll.operators.health import (
    DEFAULT_MINIMUM_SCORE,
    HealthCheckFailed,
    failures_table,
    kpi_reconciliation,
    quality_threshold,
)
from tillroll.operators.observability import RUN_SCHEMA, duration_seconds, run_id_for, run_summary, table_counts, utc
from tillroll.operators.quality import highest_risk_table, issue_log, quality_diagnosis, quality_summary, remediation_backlog
from tillroll.plans.staging import StagedCleaning
from tillroll.sources.csv import read_csv_export, scan_csv, scan_large_csv, write_csv
from tillroll.sources.warehouse import TABLE_SCHEMAS, Warehouse, schema_of

EXPORT_NAMES = ("executive_overview", "monthly_revenue", "product_performance", "customer_analysis",
                "returns_quality", "data_quality_issues", "data_quality_summary", "pipeline_run_summary")
EXPORT_SCHEMAS = {
    "executive_overview": "total_revenue decimal(38,2), total_orders bigint, total_customers bigint, "
                          "average_order_value decimal(38,2), gross_profit decimal(38,2), "
                          "gross_margin decimal(38,4), refunded_amount decimal(38,2), return_rate decimal(38,4)",
    "monthly_revenue": "order_month string, revenue decimal(38,2), orders bigint, "
                       "average_order_value decimal(38,2), monthly_growth decimal(38,4)",
    "product_performance": "product_id string, product_name string, category string, units_sold decimal(38,3), "
                           "revenue decimal(38,2), gross_profit decimal(38,2), gross_margin decimal(38,4)",
    "customer_analysis": "customer_id string, customer_name string, segment string, country string, city string, "
                         "orders bigint, revenue decimal(38,2), average_order_value decimal(38,2), "
                         "repeat_customer int",
    "returns_quality": "category string, reason string, returns bigint, refunded_amount decimal(38,2)",
    "data_quality_issues": "table_name string, issue_type string, row_reference string, column_name string, "
                           "issue_detail string, issue_source string",
    "data_quality_summary": "table_name string, raw_rows bigint, clean_rows bigint, rejected_rows bigint, "
                            "removed_or_flagged_rows bigint, validation_issues bigint, clean_rate decimal(38,4), "
                            "issue_rate decimal(38,4), quality_score decimal(38,4)",
    "pipeline_run_summary": RUN_SCHEMA,
}


@dataclass(frozen=True)
class JobLayout:
    root: str

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    def export(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def clean_export(self, table: str) -> str:
        return f"{self.root}/clean/{table}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def kpi_sums(self, name: str) -> str:
        return f"{self.root}/kpi_sums/{name}"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/staging/delivered_orders"

    @property
    def issue_history(self) -> str:
        return f"{self.root}/issue_history"


def read_export(spark: SparkSession, layout: JobLayout, name: str) -> DataFrame:
    return read_csv_export(spark, layout.export(name), StructType.fromDDL(EXPORT_SCHEMAS[name]))


def export_exists(spark: SparkSession, layout: JobLayout, name: str) -> bool:
    try:
        spark.read.text(layout.export(name)).schema
        return True
    except AnalysisException:
        return False


def _staged(spark: SparkSession, raw: Mapping[str, DataFrame], layout: JobLayout, run_id: str) -> Mapping[str, Cleaned]:
    return StagedCleaning(spark, raw, f"{layout.root}/staging/{run_id}")


def kpi_tables(warehouse: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five KPI tables over the whole warehouse."""
    o, c, p, r = (warehouse[t] for t in ("orders", "customers", "products", "returns"))
    return {
        "executive_overview": kpis.executive_overview(o, r),
        "monthly_revenue": kpis.monthly_revenue(o),
        "product_performance": kpis.product_performance(o, p),
        "customer_analysis": kpis.customer_analysis(o, c),
        "returns_quality": kpis.returns_quality(r, o, p),
    }


def health_failures(spark: SparkSession, layout: JobLayout,
                    minimum: Decimal | float | str = DEFAULT_MINIMUM_SCORE) -> DataFrame:
    """Failures of a finished run's outputs as (check, subject)."""
    missing = [n for n in EXPORT_NAMES if not export_exists(spark, layout, n)]
    threshold = None
    if "data_quality_summary" not in missing:
        threshold = quality_threshold(read_export(spark, layout, "data_quality_summary"), minimum)
    reconciliation = None
    if "executive_overview" not in missing:
        orders = Warehouse(spark, layout.warehouse).read("orders")
        reconciliation = kpi_reconciliation(read_export(spark, layout, "executive_overview"), orders)
    return failures_table(spark, missing, threshold, reconciliation)


HISTORY_SCHEMA = ("run_id string, landed_on date, table_name string, rows_read bigint, issue_type string, issue_count bigint, "
                  "recorded_at_ns bigint")


def keep_issue_counts(layout: JobLayout, run_id: str, rows_read: DataFrame, issues: DataFrame,
                      landed_on: date | None = None) -> None:
    """Add a run's issue counts to the history; ``rows_read`` has (table_name, rows_read)."""
    found = issues.groupBy("table_name", "issue_type").agg(F.count("*").alias("issue_count"))
    (rows_read.join(found, "table_name", "left")
     .select(F.lit(run_id).alias("run_id"), F.lit(landed_on).cast("date").alias("landed_on"), "table_name", "rows_read",
             "issue_type", "issue_count", F.lit(time.time_ns()).alias("recorded_at_ns"))
     .write.mode("append").parquet(layout.issue_history))


def issue_history(spark: SparkSession, layout: JobLayout) -> DataFrame:
    """Issue counts of every run; a repeated run counts as it was last recorded."""
    last = F.max("recorded_at_ns").over(Window.partitionBy("run_id"))
    return (spark.read.parquet(layout.issue_history).withColumn("last", last)
            .where("recorded_at_ns = last").drop("recorded_at_ns", "last"))


# Standardised order rows with their rejection.
DELIVERY_SCHEMA = ("order_id string, order_date date, customer_id string, product_id string, quantity decimal(12,3), discount decimal(8,4), "
                   "unit_price decimal(14,4), status string, line_seq bigint, unit_cost decimal(14,4), _reject string, run_id string")


def staged_delivery(spark: SparkSession, layout: JobLayout, run_id: str) -> Cleaned:
    """The cleaned forms of a delivery that was checked."""
    flagged = spark.read.schema(DELIVERY_SCHEMA).parquet(layout.deliveries)
    return finish_cleaning("orders", flagged.where(F.col("run_id") == run_id))


@dataclass(frozen=True)
class Delivery:
    """When one delivery of orders is checked, and the date it landed."""

    started_at: datetime
    finished_at: datetime | None = None
    landed_on: date | None = None

    @property
    def run_id(self) -> str:
        return run_id_for(self.started_at)


def check_deliveries(spark: SparkSession, orders: DataFrame, raw: Mapping[str, DataFrame], rules, root: str,
                     deliveries: Sequence[Delivery]) -> DataFrame:
    """Validate and clean deliveries of orders without loading them: log a run for each, keep
    its issue counts, and return the run records.

    ``orders`` has the rows of all deliveries with their ``run_id``, numbered throughout.  All are checked in one pass, each on
    its own; references are checked against the raw tables and the warehouse.
    """
    rule_list = [r for r in load_rules(rules) if r.table_name == "orders"]
    layout, within = JobLayout(root.rstrip("/")), ["run_id"]
    warehouse = Warehouse(spark, layout.warehouse)
    (flag_orders(orders, warehouse.read("customers"), warehouse.read("products"), ["line_seq", *within])
     .withColumn("line_seq", F.col("line_seq").cast("bigint")).repartition("run_id", F.col("line_seq") % 8)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(layout.deliveries))
    flagged = spark.read.schema(DELIVERY_SCHEMA).parquet(layout.deliveries).join(F.broadcast(orders.select("run_id").distinct()), "run_id", "left_semi")
    rows = flagged.groupBy("run_id").agg(F.count("*").alias("rows_read"), F.count_distinct(F.when(F.col(REJECT).isNull(), F.col("order_id"))).alias("clean"))
    found = (contract_issues({**raw, "orders": orders}, rule_list, within=within).select("run_id", "issue_type")
             .unionByName(flagged.where(F.col(REJECT).isNotNull()).select("run_id", F.col(REJECT).alias("issue_type")))
             .groupBy("run_id", "issue_type").agg(F.count("*").alias("n")))
    # A few rows for each delivery from here on.
    read = {r.run_id: r for r in rows.collect()}
    issues = {d.run_id: {} for d in deliveries}
    for r in found.collect():
        issues[r.run_id][r.issue_type] = r.n
    now, history, records = time.time_ns(), [], []
    for d in deliveries:
        n, clean = (read[d.run_id].rows_read, read[d.run_id].clean) if d.run_id in read else (0, 0)
        history += [(d.run_id, d.landed_on, "orders", n, kind, count, now) for kind, count in (issues[d.run_id] or {None: None}).items()]
        finished = d.finished_at or _now()
        records.append((d.run_id, "check", utc(d.started_at), utc(finished), duration_seconds(d.started_at, finished), "success", n, clean, n - clean,
                        sum(issues[d.run_id].values()), 0))
    spark.createDataFrame(history, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(layout.issue_history)
    result = spark.createDataFrame(records, RUN_SCHEMA)
    warehouse.upsert_run(result.coalesce(1))
    return result


def check_delivery(spark: SparkSession, orders: DataFrame, raw: Mapping[str, DataFrame], rules, root: str,
                   started_at: datetime, finished_at: datetime | None = None, landed_on: date | None = None) -> DataFrame:
    """``check_deliveries`` for a single one; returns its run record."""
    delivery = Delivery(started_at, finished_at, landed_on)
    return check_deliveries(spark, orders.withColumn("run_id", F.lit(delivery.run_id)), raw, rules, root, [delivery])


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _record(spark: SparkSession, record: DataFrame, status: str | None = None) -> DataFrame:
    # The run record is one row; materialise it once so every write agrees.
    row = record.first()
    values = row.asDict()
    if status is not None:
        values["status"] = status
    return spark.createDataFrame([tuple(values[f] for f in record.columns)], RUN_SCHEMA)


def _score_and_log(spark: SparkSession, layout: JobLayout, mode: str, raw: Mapping[str, DataFrame],
                   cleaned: Mapping[str, Cleaned], contract: DataFrame, loaded: DataFrame, warehouse: Warehouse,
                   started_at: datetime, finished_at: datetime | None, minimum,
                   raise_on_failure: bool = True) -> DataFrame:
    clean = {t: c.clean for t, c in cleaned.items()}
    for name, df in kpi_tables(warehouse.tables()).items():
        write_csv(df, layout.export(name))
    write_csv(issue_log(contract, quarantine_rows(cleaned)), layout.export("data_quality_issues"))
    issues = read_export(spark, layout, "data_quality_issues")
    summary = quality_summary(raw, clean, issues)
    write_csv(summary, layout.export("data_quality_summary"))
    summary = read_export(spark, layout, "data_quality_summary")
    write_csv(quality_diagnosis(issues), layout.report("quality_diagnosis"))
    write_csv(remediation_backlog(spark, highest_risk_table(summary)), layout.report("remediation_backlog"))
    keep_issue_counts(layout, run_id_for(started_at), summary.select("table_name", F.col("raw_rows").alias("rows_read")), issues)
    counts = table_counts(raw, clean, loaded)
    record = _record(spark, run_summary(spark, mode, started_at, finished_at or _now(), counts, issues))
    write_csv(record, layout.export("pipeline_run_summary"))
    warehouse.upsert_run(record)
    failures = health_failures(spark, layout, minimum).collect()
    if failures:
        failed = _record(spark, record, "failed")
        warehouse.upsert_run(failed)
        write_csv(failed, layout.export("pipeline_run_summary"))
        if not raise_on_failure:
            return failed
        raise HealthCheckFailed("Health checks failed: " + ", ".join(f"{r.check}:{r.subject}" for r in failures))
    return record


def full_run(spark: SparkSession, raw: Mapping[str, DataFrame], rules, root: str, started_at: datetime,
             finished_at: datetime | None = None, minimum=DEFAULT_MINIMUM_SCORE,
             raise_on_failure: bool = True) -> DataFrame:
    """Full mode: replace the warehouse with this data and return the run record.
    A failed health gate records the run as failed and raises, unless
    ``raise_on_failure`` is false."""
    rule_list = load_rules(rules)
    assert_required_columns(raw, rule_list)
    layout = JobLayout(root.rstrip("/"))
    contract = contract_issues(raw, rule_list)
    cleaned = _staged(spark, raw, layout, run_id_for(started_at))
    warehouse = Warehouse(spark, layout.warehouse)
    loaded = warehouse.load_full({t: c.clean for t, c in cleaned.items()})
    # After a full load the warehouse holds exactly the clean tables: export
    # them from there instead of de-duplicating the staged rows again.
    for table, df in warehouse.tables().items():
        write_csv(df, layout.clean_export(table))
    return _score_and_log(spark, layout, "full", raw, cleaned, contract, loaded, warehouse, started_at, finished_at,
                          minimum, raise_on_failure)


# What the control total of a loaded table sums; customers have no amount.
CONTROL_AMOUNTS = {"customers": None, "products": "unit_price", "orders": "revenue", "returns": "refunded_amount"}


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table of the last full run: rows read, clean and loaded, issues and a control
    total of the loaded amounts, to compare with the source system."""
    layout = JobLayout(root.rstrip("/"))
    loaded = reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("loaded_rows"),
               (F.sum(CONTROL_AMOUNTS[t]) if CONTROL_AMOUNTS[t] else F.lit(None)).cast("decimal(38,4)").alias("control_total"))
        .withColumn("table_name", F.lit(t)) for t, df in Warehouse(spark, layout.warehouse).tables().items()])
    return read_export(spark, layout, "data_quality_summary").join(loaded, "table_name").select(
        "table_name", "raw_rows", "clean_rows", "loaded_rows", "validation_issues", "control_total")


def full_run_from_csv(spark: SparkSession, exports: Mapping[str, str], rules, root: str, started_at: datetime,
                      finished_at: datetime | None = None, minimum=DEFAULT_MINIMUM_SCORE,
                      raise_on_failure: bool = True) -> DataFrame:
    """``full_run`` over headered CSV exports (table name -> path); a row's position in its
    export decides which copy of a key comes first."""
    assert_required_columns({t: scan_csv(spark, path) for t, path in exports.items()}, load_rules(rules))
    folder = f"{root.rstrip('/')}/staging/{run_id_for(started_at)}-csv-{time.time_ns()}"
    raw = {t: scan_large_csv(spark, path, f"{folder}/{t}") for t, path in exports.items()}
    return full_run(spark, raw, rules, root, started_at, finished_at, minimum, raise_on_failure)


# The amount that each KPI export can be checked by.
KPI_AMOUNTS = {"executive_overview": "total_revenue", "monthly_revenue": "revenue", "product_performance": "revenue",
               "customer_analysis": "revenue", "returns_quality": "refunded_amount"}


def refresh_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the five KPI exports from the warehouse alone; the other exports stay.
    Returns rows and total amount read back from each."""
    layout = JobLayout(root.rstrip("/"))
    for name, df in kpi_tables(Warehouse(spark, layout.warehouse).tables()).items():
        write_csv(df, layout.export(name))
    return reduce(DataFrame.unionByName, [
        read_export(spark, layout, name).agg(F.count("*").alias("row_count"), F.sum(amount).cast("decimal(38,2)").alias("amount"))
        .select(F.lit(name).alias("export_name"), "row_count", "amount") for name, amount in KPI_AMOUNTS.items()])


def incremental_run(spark: SparkSession, batch: Mapping[str, DataFrame], rules, root: str, started_at: datetime,
                    finished_at: datetime | None = None, minimum=DEFAULT_MINIMUM_SCORE,
                    raise_on_failure: bool = True) -> DataFrame:
    """Incremental mode: append only clean batch rows with unseen keys.

    The batch is validated and cleaned on its own (children against the
    batch's clean parents); KPI exports cover the whole warehouse, quality
    metrics the batch.  Returns per table: raw_rows, clean_rows, loaded_rows
    and warehouse_rows after the run.  A failed health gate records the run
    as failed and raises, unless ``raise_on_failure`` is false.
    """
    rule_list = load_rules(rules)
    assert_required_columns(batch, rule_list)
    layout = JobLayout(root.rstrip("/"))
    contract = contract_issues(batch, rule_list)
    cleaned = _staged(spark, batch, layout, run_id_for(started_at))
    for table, c in cleaned.items():
        write_csv(c.clean, layout.clean_export(table))
    warehouse = Warehouse(spark, layout.warehouse)
    loaded = warehouse.load_incremental({t: c.clean for t, c in cleaned.items()})
    _score_and_log(spark, layout, "incremental", batch, cleaned, contract, loaded, warehouse, started_at,
                   finished_at, minimum, raise_on_failure)
    counts = table_counts(batch, {t: c.clean for t, c in cleaned.items()}, loaded)
    stored = [warehouse.read(t).agg(F.count(F.lit(1)).alias("warehouse_rows"))
              .select(F.lit(t).alias("table_name"), "warehouse_rows") for t in TABLE_SCHEMAS]
    sizes = stored[0]
    for s in stored[1:]:
        sizes = sizes.unionByName(s)
    return counts.join(sizes, "table_name", "left").select(
        "table_name", "raw_rows", "clean_rows", "loaded_rows", F.col("warehouse_rows").cast("bigint"))


def contract_validation_run(raw: Mapping[str, DataFrame], rules) -> DataFrame:
    """Validate raw exports and count issues per (table_name, issue_type);
    issues never fail the job, a missing required column does."""
    rule_list = load_rules(rules)
    assert_required_columns(raw, rule_list)
    issues = contract_issues(raw, rule_list)
    return (issues.groupBy("table_name", "issue_type").agg(F.count(F.lit(1)).cast("bigint").alias("issue_count"))
            .orderBy("table_name", "issue_type"))


def write_kpi_exports(spark: SparkSession, layout: JobLayout, warehouse: Mapping[str, DataFrame],
                      issues: DataFrame, summary: DataFrame, record: DataFrame) -> DataFrame:
    """Write the eight exports and report rows read back from each."""
    frames = dict(kpi_tables(warehouse))
    frames.update({"data_quality_issues": issues, "data_quality_summary": summary, "pipeline_run_summary": record})
    for name in EXPORT_NAMES:
        write_csv(frames[name], layout.export(name))
    counts = [read_export(spark, layout, n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("export_name"), F.col("row_count").cast("bigint")) for n in EXPORT_NAMES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


__all__ = ["EXPORT_NAMES", "Delivery", "JobLayout", "check_deliveries", "check_delivery", "contract_validation_run", "full_run", "full_run_from_csv",
           "health_failures", "incremental_run", "issue_history", "kpi_tables", "load_report", "read_export",
           "refresh_kpis", "schema_of", "write_kpi_exports"]
