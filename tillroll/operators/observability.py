"""Run metrics: per-table row counts and the one-row run record."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import row_counts

RUN_COLUMNS = ("run_id", "mode", "started_at_utc", "finished_at_utc", "duration_seconds", "status", "rows_read",
               "rows_cleaned", "rows_rejected", "validation_issues", "loaded_rows")
RUN_SCHEMA = ("run_id string, mode string, started_at_utc timestamp, finished_at_utc timestamp, "
              "duration_seconds double, status string, rows_read bigint, rows_cleaned bigint, rows_rejected bigint, "
              "validation_issues bigint, loaded_rows bigint")


def table_counts(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame],
                 loaded: DataFrame | None = None) -> DataFrame:
    """Per table: raw_rows, clean_rows, rejected_rows and loaded_rows (0 for
    a table that was not loaded).  ``loaded`` has (table_name, loaded_rows)."""
    spark = next(iter(raw.values())).sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(raw)], "table_name string, _pos int")
    raw_rows = row_counts(raw, "raw_rows")
    clean_rows = row_counts({k: clean[k] for k in raw if k in clean}, "clean_rows")
    if loaded is None:
        loaded = spark.createDataFrame([], "table_name string, loaded_rows bigint")
    return (names.join(raw_rows, "table_name", "left").join(clean_rows, "table_name", "left")
            .join(loaded, "table_name", "left")
            .select("_pos", "table_name",
                    F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
                    F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
                    (F.coalesce("raw_rows", F.lit(0)) - F.coalesce("clean_rows", F.lit(0))).cast("bigint")
                    .alias("rejected_rows"),
                    F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"))
            .orderBy("_pos").drop("_pos"))


def utc(ts: datetime) -> datetime:
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def run_id_for(started_at: datetime) -> str:
    """Run id from the start time to the microsecond, e.g. 20260201T060000123456Z."""
    s = utc(started_at)
    return s.strftime("%Y%m%dT%H%M%S") + f"{s.microsecond:06d}Z"


def duration_seconds(started_at: datetime, finished_at: datetime) -> float:
    delta = utc(finished_at) - utc(started_at)
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return float((Decimal(micros) / Decimal(1_000_000)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def run_summary(spark: SparkSession, mode: str, started_at: datetime, finished_at: datetime, counts: DataFrame,
                issues: DataFrame, status: str = "success") -> DataFrame:
    """The one-row run record.  The clock is a parameter, so the record is
    reproducible; counts and the issue total are aggregated in Spark."""
    totals = counts.agg(F.sum("raw_rows").alias("rows_read"), F.sum("clean_rows").alias("rows_cleaned"),
                        F.sum("loaded_rows").alias("loaded_rows"))
    n_issues = issues.agg(F.count(F.lit(1)).alias("validation_issues"))
    return (totals.withColumn("_one", F.lit(1)).join(n_issues.withColumn("_one", F.lit(1)), "_one")
            .select(
                F.lit(run_id_for(started_at)).alias("run_id"),
                F.lit(mode).alias("mode"),
                F.lit(utc(started_at)).cast("timestamp").alias("started_at_utc"),
                F.lit(utc(finished_at)).cast("timestamp").alias("finished_at_utc"),
                F.lit(duration_seconds(started_at, finished_at)).cast("double").alias("duration_seconds"),
                F.lit(status).alias("status"),
                F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                F.coalesce("rows_cleaned", F.lit(0)).cast("bigint").alias("rows_cleaned"),
                (F.coalesce("rows_read", F.lit(0)) - F.coalesce("rows_cleaned", F.lit(0))).cast("bigint")
                .alias("rows_rejected"),
                F.col("validation_issues").cast("bigint"),
                F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
            ))
