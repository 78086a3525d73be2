"""Key and reference rules that the exports themselves suggest for the data contract."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import normalize_id

#: Percentage of a column's values that may break a proposed rule.
MOST_EXCEPTIONS = 2
POSITION = "line_seq"


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, n): how often each column holds each value, as ids are compared.

    Values are counted per table before anything else, so that a value that fills a column is one row.
    """
    def values(name: str, df: DataFrame) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), normalize_id(F.col(c).cast("string")).alias("value")) for c in df.columns if c != POSITION])
        return (df.select(F.inline(cells)).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
                .select(F.lit(name).alias("table_name"), "column_name", "value", "n"))

    return reduce(DataFrame.unionByName, [values(name, df) for name, df in tables.items()])


def propose_rules(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Columns that are nearly unique, and columns whose values nearly all occur in such a column of another table.

    ``values`` is a written table of ``column_values``.  Every proposal has the number of its exceptions and
    says whether ``rules`` has it already.
    """
    few = F.col("exceptions") * 100 <= F.col("checked_values") * MOST_EXCEPTIONS
    columns = values.groupBy("table_name", "column_name").agg(F.sum("n").alias("checked_values"), F.count("*").alias("distinct"))
    keys = columns.withColumn("exceptions", F.col("checked_values") - F.col("distinct")).where(few)
    # A value leads to the keys that hold it, and these to the columns that refer to them.
    held = values.join(F.broadcast(keys.select("table_name", "column_name")), ["table_name", "column_name"]).select(
        F.col("table_name").alias("ref_table"), F.col("column_name").alias("ref_column"), "value")
    matched = values.join(held, "value").where("table_name <> ref_table").groupBy("table_name", "column_name", "ref_table", "ref_column").agg(F.sum("n").alias("found"))
    references = matched.join(columns, ["table_name", "column_name"]).withColumn("exceptions", F.col("checked_values") - F.col("found")).where(few)
    shape = ["table_name", "rule_type", "column_name", "ref_table", "ref_column"]
    nothing = F.lit(None).cast("string")
    proposed = keys.select("table_name", F.lit("unique_key").alias("rule_type"), "column_name", nothing.alias("ref_table"), nothing.alias("ref_column"),
                           "checked_values", "exceptions").unionByName(references.select(
                               "table_name", F.lit("foreign_key").alias("rule_type"), "column_name", "ref_table", "ref_column", "checked_values", "exceptions"))
    known = rules.select(*[F.col(c).alias(f"_{c}") for c in shape]).distinct().withColumn("_known", F.lit(True))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in shape])
    return proposed.join(F.broadcast(known), same, "left").select(*shape, "checked_values", "exceptions", F.coalesce("_known", F.lit(False)).alias("in_contract"))
