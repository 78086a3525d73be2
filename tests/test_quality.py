"""Quality scores, breakdown, diagnosis, backlog and health checks."""

from __future__ import annotations

from decimal import Decimal

from helpers import base_tables
from tillroll.operators import quality as ql

ISSUE_SCHEMA = "table_name string, issue_type string, row_reference string, column_name string, issue_detail string"


def _issues(spark, rows):
    # Made-up issue rows for the tests.
    return spark.createDataFrame(rows, ISSUE_SCHEMA)


def test_summary_scores_empty_tables_and_overflowing_issues(spark):
    tables = base_tables(spark)
    clean = {k: v for k, v in tables.items()}
    issues = ql.issue_log(_issues(spark, [("customers", "x", "1", "c", "d")] * 5),
                          spark.createDataFrame([], "table_name string, issue_type string"))
    rows = {r.table_name: r for r in ql.quality_summary(tables, clean, issues).collect()}
    assert rows["orders"].quality_score == Decimal("1.0000") and rows["orders"].issue_rate == 0
    assert rows["customers"].issue_rate == Decimal("2.5000") and rows["customers"].quality_score == 0
    overall = ql.overall_quality_score(ql.quality_summary(tables, clean, issues)).first()[0]
    assert overall == Decimal("75.0")


def test_issue_log_marks_sources_and_keeps_repeats(spark):
    contract = _issues(spark, [("orders", "duplicate_key", "O-1", "order_id", "x")] * 2)
    cleaning = spark.createDataFrame([("orders", "missing_key", "7", "", "", "cleaning")],
                                     ISSUE_SCHEMA + ", issue_source string")
    log = ql.issue_log(contract, cleaning)
    assert sorted((r.issue_source, r.issue_type) for r in log.collect()) == [
        ("cleaning", "missing_key"), ("contract", "duplicate_key"), ("contract", "duplicate_key")]
    breakdown = ql.issue_breakdown(log).collect()
    for grain in ql.BREAKDOWN_GRAINS:
        assert sum(r.issue_count for r in breakdown if r.grain == grain) == 3
    by_grain = {r.grain: r for r in breakdown if r.issue_type == "missing_key"}
    assert by_grain["table_type"].issue_source is None and by_grain["table_type"].column_name is None
    assert by_grain["table_source_type_column"].column_name == ""


def test_diagnosis_order_and_backlog(spark):
    log = ql.issue_log(_issues(spark, [("orders", "invalid_allowed_value", "1", "status", "")] * 3
                              + [("orders", "missing_foreign_key", "2", "customer_id", "")]
                              + [("returns", "numeric_below_min", "3", "refunded_amount", "")] * 2),
                       spark.createDataFrame([], "table_name string"))
    diag = ql.quality_diagnosis(log).collect()
    assert [(r.severity, r.issue_type) for r in diag] == [
        ("High", "numeric_below_min"), ("High", "missing_foreign_key"), ("Medium", "invalid_allowed_value")]
    assert all(r.root_cause and r.remediation for r in diag)
    summary = spark.createDataFrame([("orders", 4, Decimal("0.5")), ("returns", 2, Decimal("0.5"))],
                                    "table_name string, validation_issues bigint, quality_score decimal(38,4)")
    risk = ql.highest_risk_table(summary).first()
    assert (risk.highest_risk_table, risk.total_issues) == ("orders", 6)
    backlog = ql.remediation_backlog(spark, ql.highest_risk_table(summary)).collect()
    assert [r.priority for r in backlog] == ["P1", "P1", "P2", "P3"] and "orders" in backlog[0].action
    empty = summary.limit(0)
    assert ql.highest_risk_table(empty).first().highest_risk_table == "none"
    assert ql.remediation_backlog(spark, ql.highest_risk_table(empty)).count() == 0
