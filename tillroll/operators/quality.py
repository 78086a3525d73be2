"""Issue log, quality scores, diagnosis and remediation backlog.

Scores count issues, not bad rows: a row failing three rules counts three
times.  Every table here is an aggregate of the issue log or of row counts,
so results are tiny even when the issue log is huge.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import half_up_ratio
from tillroll.operators.cleaning import ISSUE_COLUMNS

RATE = "decimal(38,4)"


def issue_log(contract_issues: DataFrame, cleaning_issues: DataFrame) -> DataFrame:
    """Contract and cleaning issues in one log, each marked with its source.
    Missing columns are filled with ``''``; nothing is de-duplicated."""
    def normalise(df: DataFrame, source: str) -> DataFrame:
        cols = []
        for c in ISSUE_COLUMNS:
            value = F.col(c).cast("string") if c in df.columns else F.lit("")
            if c == "issue_source":
                value = F.coalesce(F.nullif(value, F.lit("")), F.lit(source))
            else:
                value = F.coalesce(value, F.lit(""))
            cols.append(value.alias(c))
        return df.select(*cols)

    return normalise(contract_issues, "contract").unionByName(normalise(cleaning_issues, "cleaning"))


def row_counts(tables: Mapping[str, DataFrame], column: str = "rows") -> DataFrame:
    """Row count per table as (table_name, ``column``), one aggregate each."""
    frames = [df.select(F.lit(name).alias("table_name")).groupBy("table_name").agg(F.count(F.lit(1)).alias(column))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _zero_counts(tables: Mapping[str, DataFrame], counts: DataFrame, column: str) -> DataFrame:
    # Tables with no rows have no aggregate row; give them an explicit zero.
    spark = counts.sparkSession
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column))


def quality_summary(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame], issues: DataFrame) -> DataFrame:
    """Per table: raw, clean and rejected rows, issues, clean and issue rates
    (4 places, half-up) and quality_score = max(0, 1 - issue_rate)."""
    raw_rows = _zero_counts(raw, row_counts(raw, "raw_rows"), "raw_rows")
    clean_rows = _zero_counts(raw, row_counts({k: clean[k] for k in raw if k in clean}, "clean_rows"), "clean_rows")
    issue_rows = issues.groupBy("table_name").agg(F.count(F.lit(1)).alias("validation_issues"))
    joined = (raw_rows.join(clean_rows, "table_name", "left").join(issue_rows, "table_name", "left")
              .fillna(0, ["clean_rows", "validation_issues"]))
    issue_rate = F.coalesce(half_up_ratio(F.col("validation_issues"), F.col("raw_rows"), 4), F.lit(0).cast(RATE))
    return joined.select(
        "table_name",
        F.col("raw_rows").cast("bigint"),
        F.col("clean_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("bigint").alias("rejected_rows"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("bigint").alias("removed_or_flagged_rows"),
        F.col("validation_issues").cast("bigint"),
        F.coalesce(half_up_ratio(F.col("clean_rows"), F.col("raw_rows"), 4), F.lit(0).cast(RATE)).cast(RATE)
        .alias("clean_rate"),
        issue_rate.cast(RATE).alias("issue_rate"),
        F.greatest(F.lit(0).cast(RATE), (F.lit(1).cast(RATE) - issue_rate)).cast(RATE).alias("quality_score"),
    ).orderBy("table_name")


def overall_quality_score(summary: DataFrame) -> DataFrame:
    """Unweighted mean of the table scores x 100, 1 place; 0 with no tables."""
    agg = summary.agg(F.sum("quality_score").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.coalesce(half_up_ratio(F.col("s") * F.lit(100), F.col("n"), 1), F.lit(0))
                      .cast("decimal(38,1)").alias("overall_quality_score"))


# Grains of the issue breakdown: name -> grouping columns.
BREAKDOWN_GRAINS = {
    "table_source_type_column": ("table_name", "issue_source", "issue_type", "column_name"),
    "source_table_type": ("issue_source", "table_name", "issue_type"),
    "table_type": ("table_name", "issue_type"),
}
_BREAKDOWN_COLUMNS = ("table_name", "issue_source", "issue_type", "column_name")


def issue_breakdown(issues: DataFrame) -> DataFrame:
    """Issue counts at three grains in one grouping-sets aggregate; columns
    outside a row's grain are null."""
    sets = [[F.col(c) for c in cols] for cols in BREAKDOWN_GRAINS.values()]
    grouped = issues.groupingSets(sets, *[F.col(c) for c in _BREAKDOWN_COLUMNS])
    counted = grouped.agg(F.count(F.lit(1)).alias("issue_count"), F.grouping_id().alias("_gid"))
    # grouping_id bit i (from the left, most significant first) is 1 when
    # column i is not grouped.
    def gid(cols: tuple[str, ...]) -> int:
        bits = "".join("0" if c in cols else "1" for c in _BREAKDOWN_COLUMNS)
        return int(bits, 2)

    grain = F.lit(None).cast("string")
    for name, cols in BREAKDOWN_GRAINS.items():
        grain = F.when(F.col("_gid") == gid(cols), F.lit(name)).otherwise(grain)
    return counted.select(grain.alias("grain"), *_BREAKDOWN_COLUMNS, F.col("issue_count").cast("bigint"))


HIGH_SEVERITY_TYPES = ("missing_foreign_key", "numeric_below_min", "invalid_order_or_missing_dimension")

# Likely root cause and remediation per issue type, and the default pair.
DIAGNOSIS_RULES = {
    "missing_foreign_key": (
        "Child rows point at parent records that the source extract did not include.",
        "Extract parent tables together with their children and reject orphan rows at the source.",
    ),
    "invalid_order_or_missing_dimension": (
        "Orders lack a usable date, quantity or price, or reference a customer or product that failed cleaning.",
        "Fix the order entry validation and repair the rejected customer and product records first.",
    ),
    "numeric_below_min": (
        "Quantities, prices or amounts at or below zero were keyed in or exported as placeholders.",
        "Enforce positive values in the source system and route corrections through a reviewed adjustment.",
    ),
    "duplicate_key": (
        "The same business key was exported more than once, as a resend or with a changed attribute.",
        "Deduplicate the extract on its key and publish changes as updates rather than new rows.",
    ),
    "invalid_date": (
        "Dates arrive in free text or impossible values that no accepted layout can read.",
        "Export dates as ISO yyyy-MM-dd and validate them at entry.",
    ),
}
DIAGNOSIS_RULES |= {
    "invalid_return_or_missing_order": (
        "Returns lack a readable date or refund, or belong to an order that cleaning rejected.",
        "Repair the rejected orders first, then complete the remaining returns.",
    ),
    "missing_key": (
        "Rows arrive without the id that identifies them.",
        "Make the id mandatory in the system that exports the table.",
    ),
    "invalid_signup_date": (
        "The signup date is empty or no calendar date.",
        "Fill in the date from the account's first activity and require it for new accounts.",
    ),
}
DEFAULT_DIAGNOSIS = (
    "Values break a data contract rule for this table.",
    "Review the rule with the source owner and correct the feeding process.",
)


def quality_diagnosis(issues: DataFrame) -> DataFrame:
    """One row per (table, issue type) with count, severity, likely root
    cause and remediation; High first, then largest count."""
    spark = issues.sparkSession
    rules = spark.createDataFrame([(k, rc, fix) for k, (rc, fix) in DIAGNOSIS_RULES.items()],
                                  "issue_type string, root_cause string, remediation string")
    counts = issues.groupBy("table_name", "issue_type").agg(F.count(F.lit(1)).alias("issue_count"))
    severity = F.when(F.col("issue_type").isin(*HIGH_SEVERITY_TYPES), "High").otherwise("Medium")
    return (counts.join(F.broadcast(rules), "issue_type", "left")
            .select(severity.alias("severity"), "table_name", "issue_type", F.col("issue_count").cast("bigint"),
                    F.coalesce("root_cause", F.lit(DEFAULT_DIAGNOSIS[0])).alias("root_cause"),
                    F.coalesce("remediation", F.lit(DEFAULT_DIAGNOSIS[1])).alias("remediation"))
            .orderBy("severity", F.desc("issue_count"), "table_name", "issue_type"))


def highest_risk_table(summary: DataFrame) -> DataFrame:
    """The table with the lowest score (ties: most issues, then name) and the
    total issue count; ``none`` for an empty summary."""
    order_key = F.struct(F.col("quality_score"), -F.col("validation_issues"), F.col("table_name"))
    return summary.agg(F.min_by("table_name", order_key).alias("t"), F.sum("validation_issues").alias("n")).select(
        F.coalesce("t", F.lit("none")).alias("highest_risk_table"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_issues"))


# What to do next, most urgent first: priority, owner, action, success check.
# ``{table}`` is replaced by the highest-risk table.
BACKLOG_TEMPLATE = (
    ("P1", "Operator of the nightly batch",
     "Quarantine the invalid rows of {table} before any KPI export is written.",
     "The quality score of {table} is 0.99 or more in the next summary."),
    ("P1", "Owners of the order and return systems",
     "Correct orders and returns that name unknown records, and quantities that are not positive numbers.",
     "The issue breakdown has no missing_foreign_key and no numeric_below_min rows."),
    ("P2", "Maintainer of the dashboard tables",
     "Compare each table behind a dashboard with warehouse totals (KPI reconciliation) whenever it is refreshed.",
     "A refresh with a wrong total is recorded as a failed run."),
    ("P3", "Approver of the contract rules",
     "Go through the data contracts every three months and drop, add or tighten rules.",
     "Each rule has a confirmation that is less than three months old."),
)


def remediation_backlog(spark: SparkSession, risk: DataFrame) -> DataFrame:
    """The four-item backlog aimed at the highest-risk table; empty when the
    issue log is empty."""
    template = spark.createDataFrame([(i, *row) for i, row in enumerate(BACKLOG_TEMPLATE)],
                                     "_pos int, priority string, owner string, action string, success_check string")
    target = risk.filter(F.col("total_issues") > 0).select("highest_risk_table", F.lit(1).alias("_one"))

    def fill(c: str):
        return F.replace(F.col(c), F.lit("{table}"), F.col("highest_risk_table"))

    # ``risk`` is a single aggregate row, so this join yields at most four rows.
    return (template.withColumn("_one", F.lit(1)).join(target, "_one", "inner")
            .select("_pos", "priority", "owner", fill("action").alias("action"),
                    fill("success_check").alias("success_check"))
            .orderBy("_pos").drop("_pos"))
