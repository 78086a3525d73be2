"""The Parquet warehouse: four tables and a run log.

* Full load replaces every table (parents before children) and erases the
  run log.  Incremental load appends only rows whose primary key the table
  does not hold yet, so a rerun appends nothing and a retried write is safe.
  Known keys are never updated or deleted.
* Before rows are written they are checked against the table's key and
  not-null constraints; a violating load is refused.
* Loaded rows are written on their own before they are appended (afterwards
  their keys are no longer new), and counted there.
* The run log is append-only; a later record of the same run id replaces the
  earlier one when the log is read.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tillroll.operators.observability import RUN_COLUMNS, RUN_SCHEMA
from tillroll.session import new_work_dir, remove_work_dirs

# Tables in load order: parents before children.
TABLE_SCHEMAS = {
    "customers": "customer_id string, customer_name string, segment string, country string, city string, "
                 "signup_date date",
    "products": "product_id string, product_name string, category string, unit_cost decimal(14,4), "
                "unit_price decimal(14,4)",
    "orders": "order_id string, order_date date, order_month string, customer_id string, product_id string, "
              "quantity decimal(12,3), discount decimal(8,4), unit_price decimal(14,4), revenue decimal(18,4), "
              "cost decimal(18,4), gross_profit decimal(18,4), margin decimal(18,4), status string",
    "returns": "return_id string, order_id string, return_date date, reason string, refunded_amount decimal(18,4)",
}
PRIMARY_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "returns": "return_id"}
# Every column is NOT NULL except the order margin, which is undefined at zero revenue.
NULLABLE = {"orders": ("margin",)}
LOAD_MODES = ("full", "incremental")
RUN_LOG = "pipeline_runs"


class ConstraintViolation(RuntimeError):
    """A load would break a key or not-null constraint."""


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def not_null_columns(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields if f.name not in NULLABLE.get(table, ())]


def constraint_violations(table: str, df: DataFrame, not_null: list[str] | None = None,
                          key: str | None = None) -> DataFrame:
    """Violated constraints of a candidate load as (table_name,
    constraint_name, column_name, violations), one aggregate pass.

    primary_key counts non-null key rows beyond the first per key; not_null
    counts nulls per column.  Constraints without violations give no row.
    """
    key = key or PRIMARY_KEYS[table]
    not_null = not_null if not_null is not None else not_null_columns(table)
    aggs = [(F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("_pk")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_nn_{i}") for i, c in enumerate(not_null)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit("primary_key").alias("constraint_name"), F.lit(key).alias("column_name"),
                        F.col("_pk").cast("bigint").alias("violations"))]
    entries += [F.struct(F.lit("not_null").alias("constraint_name"), F.lit(c).alias("column_name"),
                         F.col(f"_nn_{i}").cast("bigint").alias("violations")) for i, c in enumerate(not_null)]
    return (counts.select(F.inline(F.array(*entries)))
            .filter(F.col("violations") > 0)
            .select(F.lit(table).alias("table_name"), "constraint_name", "column_name", "violations"))


class Warehouse:
    """A warehouse rooted at ``path`` (any Hadoop-compatible folder)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.table_path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in TABLE_SCHEMAS}

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])

    def _check(self, table: str, df: DataFrame) -> None:
        bad = constraint_violations(table, df).collect()
        if bad:
            detail = ", ".join(f"{r.constraint_name}({r.column_name})={r.violations}" for r in bad)
            raise ConstraintViolation(f"Load of {table} refused: {detail}")

    def _write(self, table: str, df: DataFrame, mode: str) -> int:
        obs = Observation(f"load_{table}_{time.time_ns()}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(self.table_path(table))
        return int(obs.get["rows"])

    def create_missing(self) -> None:
        """Create empty tables for any that are absent."""
        for table in TABLE_SCHEMAS:
            if not self.exists(table):
                self.spark.createDataFrame([], schema_of(table)).write.mode("append").parquet(self.table_path(table))

    def load(self, tables: Mapping[str, DataFrame], mode: str) -> DataFrame:
        """Load clean tables in ``mode`` ('full' or 'incremental'); returns
        (table_name, loaded_rows) in load order."""
        if mode not in LOAD_MODES:
            raise ValueError(f"Unknown load mode {mode!r}; expected one of {LOAD_MODES}")
        return self.load_full(tables) if mode == "full" else self.load_incremental(tables)

    def load_full(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Replace every table with the given clean tables and erase the run log.  If one
        of them breaks a constraint, nothing is replaced."""
        conformed = {table: self._conform(table, tables[table]) for table in TABLE_SCHEMAS}
        for table, df in conformed.items():
            self._check(table, df)
        counts = [(table, self._write(table, df, "overwrite")) for table, df in conformed.items()]
        self.erase_run_log()
        return self.spark.createDataFrame(counts, "table_name string, loaded_rows bigint")

    def new_rows(self, table: str, batch: DataFrame) -> DataFrame:
        """Batch rows whose key the table does not hold yet.

        The keys that both have are found first, on the side of the table, so a small
        batch is broadcast and the stored rows are not shuffled for it."""
        key, rows = PRIMARY_KEYS[table], self._conform(table, batch)
        known = self.read(table).select(key).join(rows.select(key), key, "left_semi")
        return rows.join(known, key, "left_anti")

    def append_new(self, table: str, batch: DataFrame) -> DataFrame:
        """Append the batch's rows with unseen keys and return them.

        The batch is written before it is compared with the table, so that it is computed once,
        and so are the new rows, which are checked, appended and returned.
        """
        return self._append_new(table, batch, new_work_dir(self.spark, f"new-{table}"))

    def _append_new(self, table: str, batch: DataFrame, folder: str) -> DataFrame:
        self._conform(table, batch).write.parquet(f"{folder}/batch")
        self.new_rows(table, self.spark.read.parquet(f"{folder}/batch")).write.parquet(f"{folder}/new")
        fresh = self.spark.read.parquet(f"{folder}/new")
        self._check(table, fresh)
        fresh.write.mode("append").parquet(self.table_path(table))
        return fresh

    def load_incremental(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Append only rows with unseen keys; create absent tables first."""
        self.create_missing()
        counts = []
        for table in (t for t in TABLE_SCHEMAS if t in tables):
            folder = new_work_dir(self.spark, f"new-{table}")
            counts.append((table, self._append_new(table, tables[table], folder).count()))
            remove_work_dirs(self.spark, folder)  # a stream loads batches without end
        return self.spark.createDataFrame(counts, "table_name string, loaded_rows bigint")

    # -- run log --------------------------------------------------------------------------------------------------

    def erase_run_log(self) -> None:
        empty = self.spark.createDataFrame([], RUN_SCHEMA + ", recorded_at_ns bigint")
        empty.write.mode("overwrite").parquet(self.table_path(RUN_LOG))

    def upsert_run(self, record: DataFrame) -> None:
        """Append a run record; it replaces any earlier record of its run_id."""
        stamped = record.select(*RUN_COLUMNS).withColumn("recorded_at_ns", F.lit(time.time_ns()).cast("bigint"))
        stamped.write.mode("append").parquet(self.table_path(RUN_LOG))

    def run_log(self) -> DataFrame:
        """One row per run id: its latest record."""
        if not self.exists(RUN_LOG):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        latest = Window.partitionBy("run_id").orderBy(F.desc("recorded_at_ns"))
        return (self.read(RUN_LOG).withColumn("_n", F.row_number().over(latest)).filter("_n = 1")
                .select(*RUN_COLUMNS).orderBy("started_at_utc", "run_id"))
