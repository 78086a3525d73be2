"""Declarative data contracts over raw tables.

A contract is a list of rules per logical table (required columns, id
pattern, unique key, date range, numeric range, allowed values, foreign key).
Checks report issues and never remove or change rows; only a missing required
column is fatal.

Row-level rules of one table are fused into a single projection that emits an
array of issue structs per row and explodes it, so a table is scanned once for
all of them.  The duplicate-key and foreign-key rules need a shuffle and run
as their own branches.  Issues can outnumber input rows, so they stay a
DataFrame and are never collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import normalize_id_or_empty, numeric_text, parse_date, strip_ws
from tillroll.functions.numbers import EXACT_DECIMAL, FINE_DECIMAL
from tillroll.operators.dedup import later_duplicates, row_reference

CONTRACT_ISSUE_COLUMNS = ("table_name", "issue_type", "row_reference", "column_name", "issue_detail")

REQUIRED_COLUMNS = "required_columns"
ID_PATTERN = "id_pattern"
UNIQUE_KEY = "unique_key"
DATE_RANGE = "date_range"
NUMERIC_RANGE = "numeric_range"
ALLOWED_VALUES = "allowed_values"
FOREIGN_KEY = "foreign_key"

# Check names and the rule type each one evaluates.
CHECKS = {
    "id_pattern": ID_PATTERN,
    "duplicate_key": UNIQUE_KEY,
    "date_parse": DATE_RANGE,
    "date_range": DATE_RANGE,
    "numeric_parse": NUMERIC_RANGE,
    "numeric_range": NUMERIC_RANGE,
    "allowed_values": ALLOWED_VALUES,
    "foreign_key": FOREIGN_KEY,
}
ALL_CHECKS = tuple(CHECKS)

# Fixed issue details.
DUPLICATE_DETAIL = "Duplicate key removed during cleaning"
DATE_PARSE_DETAIL = "Date could not be parsed"
NUMERIC_PARSE_DETAIL = "Value is not numeric"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    rule_type: str
    column_name: str | None = None
    pattern: str | None = None
    min_value: str | None = None
    max_value: str | None = None
    inclusive_min: bool | None = None
    inclusive_max: bool | None = None
    value_list: tuple[str, ...] | None = None
    ref_table: str | None = None
    ref_column: str | None = None
    normalize: bool | None = None


class MissingColumnsError(ValueError):
    """A raw table lacks columns that its contract requires."""


def load_rules(rules: DataFrame | Iterable[Rule]) -> list[Rule]:
    """Rules from a rules table or an iterable of ``Rule``.

    A contract is configuration of a few dozen rows, so reading it to the
    driver is bounded; it shapes the plan, it is not data being processed.
    """
    if not isinstance(rules, DataFrame):
        return sorted(rules, key=lambda r: r.rule_id)
    fields = Rule.__dataclass_fields__
    out = []
    for row in rules.orderBy("rule_id").collect():
        d = {k: row[k] for k in row.asDict() if k in fields}
        if d.get("value_list") is not None:
            d["value_list"] = tuple(d["value_list"])
        out.append(Rule(**d))
    return out


def rules_for(rules: Sequence[Rule], table: str, rule_type: str | None = None) -> list[Rule]:
    return [r for r in rules if r.table_name == table and (rule_type is None or r.rule_type == rule_type)]


def id_column(rules: Sequence[Rule], table: str) -> str | None:
    """The column that identifies a table's rows in issue references."""
    for rule_type in (ID_PATTERN, UNIQUE_KEY):
        for r in rules_for(rules, table, rule_type):
            if r.column_name:
                return r.column_name
    return None


# -- required columns ------------------------------------------------------------------------------------------

def missing_required_columns(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> list[tuple[str, str]]:
    """(table, column) for every required column a table lacks, by exact name."""
    missing = []
    for table, df in tables.items():
        present = set(df.columns)
        for r in rules_for(rules, table, REQUIRED_COLUMNS):
            for name in sorted({v for v in (r.value_list or ()) if v is not None} - present):
                missing.append((table, name))
    return sorted(set(missing))


def check_required_columns(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Missing required columns as a (table_name, column_name) table."""
    rows = missing_required_columns(tables, rules)
    return spark.createDataFrame(rows, "table_name string, column_name string")


def assert_required_columns(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> None:
    """Raise ``MissingColumnsError`` naming each table and its sorted missing columns."""
    missing = missing_required_columns(tables, rules)
    if missing:
        by_table: dict[str, list[str]] = {}
        for table, col in missing:
            by_table.setdefault(table, []).append(col)
        detail = "; ".join(f"{t}: {', '.join(sorted(cols))}" for t, cols in sorted(by_table.items()))
        raise MissingColumnsError(f"Missing required columns: {detail}")


# -- row-level rules ---------------------------------------------------------------------------------------------

def _float_text(value: str) -> str:
    # Bounds are reported the way a float prints: 0 -> "0.0", 0.8 -> "0.8".
    return repr(float(value))


def _outside(value: Column, bound: Column, inclusive: bool, below: bool) -> Column:
    if below:
        return value < bound if inclusive else value <= bound
    return value > bound if inclusive else value >= bound


def _row_rule_issues(rule: Rule, checks: set[str], prepared: dict[str, Column]
                     ) -> list[tuple[str, str, str, Column]]:
    """(issue_type, column_name, detail, condition) for the row-level checks
    of one rule.  Parsed values are registered in ``prepared`` (name ->
    expression) and referenced by name, so each is computed once per row."""
    c = rule.column_name
    raw = F.col(c).cast("string")

    def value(kind: str, expr: Column) -> Column:
        name = f"_{kind}_{rule.rule_id}"
        prepared[name] = expr
        return F.col(name)

    out: list[tuple[str, str, str, Column]] = []
    if rule.rule_type == ID_PATTERN and "id_pattern" in checks and rule.pattern is not None:
        matches = raw.rlike(f"(?iU)^(?:{rule.pattern})")
        out.append(("invalid_id_format", c, f"Expected pattern {rule.pattern}", ~F.coalesce(matches, F.lit(False))))
    elif rule.rule_type == DATE_RANGE and checks & {"date_parse", "date_range"}:
        parsed = value("date", parse_date(raw))
        if "date_parse" in checks:
            out.append(("invalid_date", c, DATE_PARSE_DETAIL, parsed.isNull()))
        if "date_range" in checks:
            if rule.min_value is not None:
                lo = F.lit(date.fromisoformat(rule.min_value))
                out.append(("date_below_min", c, f"Date before {rule.min_value}", F.coalesce(parsed < lo, F.lit(False))))
            if rule.max_value is not None:
                hi = F.lit(date.fromisoformat(rule.max_value))
                out.append(("date_above_max", c, f"Date after {rule.max_value}", F.coalesce(parsed > hi, F.lit(False))))
    elif rule.rule_type == NUMERIC_RANGE and checks & {"numeric_parse", "numeric_range"}:
        text = value("num", numeric_text(raw))
        if "numeric_parse" in checks:
            out.append(("invalid_numeric", c, NUMERIC_PARSE_DETAIL, text.isNull()))
        if "numeric_range" in checks and (rule.min_value is not None or rule.max_value is not None):
            exact = value("exact", text.try_cast(EXACT_DECIMAL))
            approx = value("approx", text.try_cast("double"))
            for bound, inclusive, issue, word, below in (
                (rule.min_value, rule.inclusive_min, "numeric_below_min", "Minimum", True),
                (rule.max_value, rule.inclusive_max, "numeric_above_max", "Maximum", False),
            ):
                if bound is None:
                    continue
                inclusive = True if inclusive is None else inclusive
                # Exact comparison; a number too large for the exact type falls
                # back to a double comparison, which is exact at that magnitude.
                limit, rough = F.lit(bound).cast(EXACT_DECIMAL), _outside(approx, F.lit(float(bound)), inclusive, below)
                # More than 18 decimals can round onto the bound: more digits decide, or against 0 the double's sign.
                fine = _outside(text.try_cast(FINE_DECIMAL), F.lit(bound).try_cast(FINE_DECIMAL), inclusive, below)
                at_bound = rough if float(bound) == 0 else F.coalesce(fine, _outside(exact, limit, inclusive, below))
                cond = (F.when(exact.isNull(), rough).when(exact == limit, at_bound)
                        .otherwise(_outside(exact, limit, inclusive, below)))
                out.append((issue, c, f"{word} {_float_text(bound)}", F.coalesce(cond, F.lit(False))))
    elif rule.rule_type == ALLOWED_VALUES and "allowed_values" in checks and rule.value_list is not None:
        allowed = [v.lower() for v in rule.value_list if v is not None]
        normalised = F.lower(strip_ws(F.coalesce(raw, F.lit(""))))
        detail = "Allowed: " + ", ".join(v for v in rule.value_list if v is not None)
        out.append(("invalid_allowed_value", c, detail, ~normalised.isin(allowed)))
    return out


def row_level_issues(table: str, df: DataFrame, rules: Sequence[Rule], checks: Iterable[str] = ALL_CHECKS,
                     order_col: str = "line_seq", within: Sequence[str] = ()) -> DataFrame | None:
    """All row-level issues of one table in a single pass, or None when the
    table has no applicable rule."""
    checks = set(checks)
    present = set(df.columns)
    specs = []
    prepared: dict[str, Column] = {}
    for rule in rules_for(rules, table):
        if rule.column_name is None or rule.column_name not in present:
            continue
        specs.extend(_row_rule_issues(rule, checks, prepared))
    if not specs:
        return None
    ref_col = id_column(rules, table)
    ref = row_reference(F.col(ref_col).cast("string") if ref_col in present else F.lit(None).cast("string"),
                        [order_col])
    # First projection: parsed values, each once; then the issue array over them.
    parsed = df.select(ref.alias("row_reference"), *[F.col(c) for c in present if c != order_col],
                       *[expr.alias(name) for name, expr in prepared.items() if not name.startswith(("_exact", "_approx"))])
    parsed = parsed.select("*", *[expr.alias(name) for name, expr in prepared.items()
                                  if name.startswith(("_exact", "_approx"))])
    candidates = [
        F.when(cond, F.struct(F.lit(issue).alias("issue_type"), F.lit(column).alias("column_name"),
                              F.lit(detail).alias("issue_detail")))
        for issue, column, detail, cond in specs
    ]
    # One struct per rule, null when the row passes; rows are exploded and the
    # passes dropped after the generator, so no filter on the parsed values is
    # pushed below the projections (where it would re-run every parse).
    return (parsed.select(*within, "row_reference", F.inline(F.array(*candidates)))
            .filter(F.col("issue_type").isNotNull())
            .select(F.lit(table).alias("table_name"), "issue_type", "row_reference", "column_name", "issue_detail", *within))


# -- rules that need a shuffle -----------------------------------------------------------------------------------

def duplicate_key_issues(table: str, df: DataFrame, rules: Sequence[Rule], order_col: str = "line_seq",
                         within: Sequence[str] = ()) -> list[DataFrame]:
    """Every occurrence of a normalised key after its first, in export order."""
    out = []
    for rule in rules_for(rules, table, UNIQUE_KEY):
        c = rule.column_name
        if c is None or c not in df.columns:
            continue
        dups = later_duplicates(df.select(c, order_col, *within), normalize_id_or_empty(F.col(c).cast("string")), order_col, within)
        out.append(dups.select(
            F.lit(table).alias("table_name"),
            F.lit("duplicate_key").alias("issue_type"),
            row_reference(F.col(c).cast("string"), [order_col]).alias("row_reference"),
            F.lit(c).alias("column_name"),
            F.lit(DUPLICATE_DETAIL).alias("issue_detail"),
            *within,
        ))
    return out


def foreign_key_issues(table: str, df: DataFrame, tables: Mapping[str, DataFrame], rules: Sequence[Rule],
                       order_col: str = "line_seq", within: Sequence[str] = ()) -> list[DataFrame]:
    """Child rows whose reference is absent from the raw parent table.

    The parent side is reduced to its distinct keys first (partial
    aggregation), and the anti-join is left to adaptive execution, which
    broadcasts a small key set and splits skewed child partitions otherwise.
    """
    out = []
    ref_col = id_column(rules, table)
    for rule in rules_for(rules, table, FOREIGN_KEY):
        c = rule.column_name
        parent = tables.get(rule.ref_table or "")
        if c is None or c not in df.columns or parent is None or rule.ref_column not in parent.columns:
            continue

        def key(col: Column) -> Column:
            return normalize_id_or_empty(col) if rule.normalize else col

        parent_keys = parent.select(key(F.col(rule.ref_column).cast("string")).alias("_parent_key")).distinct()
        child_cols = [c, order_col] + ([ref_col] if ref_col and ref_col != c and ref_col in df.columns else []) + list(within)
        child = df.select(*child_cols).withColumn("_child_key", key(F.col(c).cast("string")))
        missing = child.join(parent_keys, child["_child_key"].eqNullSafe(parent_keys["_parent_key"]), "left_anti")
        ref = F.col(ref_col).cast("string") if ref_col in child_cols else F.lit(None).cast("string")
        out.append(missing.select(
            F.lit(table).alias("table_name"),
            F.lit("missing_foreign_key").alias("issue_type"),
            row_reference(ref, [order_col]).alias("row_reference"),
            F.lit(c).alias("column_name"),
            F.lit(f"Missing {rule.ref_table}.{rule.ref_column}").alias("issue_detail"),
            *within,
        ))
    return out


# -- whole contract ------------------------------------------------------------------------------------------------

def contract_issues(tables: Mapping[str, DataFrame], rules: Sequence[Rule], checks: Iterable[str] = ALL_CHECKS,
                    order_col: str = "line_seq", within: Sequence[str] = ()) -> DataFrame:
    """Issues of the selected checks over every table, as one DataFrame.

    ``within`` names columns of the checked tables that tell several deliveries apart: keys are
    unique within each, and the issues have these columns too.
    """
    checks = set(checks)
    frames: list[DataFrame] = []
    for table, df in tables.items():
        row_level = row_level_issues(table, df, rules, checks, order_col, within)
        if row_level is not None:
            frames.append(row_level)
        if "duplicate_key" in checks:
            frames.extend(duplicate_key_issues(table, df, rules, order_col, within))
        if "foreign_key" in checks:
            frames.extend(foreign_key_issues(table, df, tables, rules, order_col, within))
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in (*CONTRACT_ISSUE_COLUMNS, *within)))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def validate_contracts(tables: Mapping[str, DataFrame], rules: DataFrame | Sequence[Rule],
                       order_col: str = "line_seq") -> DataFrame:
    """Fail on missing required columns, then return every contract issue."""
    rule_list = load_rules(rules)
    assert_required_columns(tables, rule_list)
    return contract_issues(tables, rule_list, ALL_CHECKS, order_col)


def issue_counts(issues: DataFrame) -> DataFrame:
    """Issues per (table_name, issue_type)."""
    return (issues.groupBy("table_name", "issue_type").agg(F.count(F.lit(1)).alias("issue_count"))
            .orderBy("table_name", "issue_type"))
