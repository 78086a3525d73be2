"""Mixing documents to target weights by iterative proportional fitting.

The corpus is summed up by source, language and topic.  The token weights of these
cells are scaled to each target in turn (how much of the whole each source, each
language and each topic should have) until all hold at once.  A document is then
drawn with a probability in proportion to its cell's factor, at a scale that fills a
token budget.  Cells too small for their share of the budget are kept whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

#: Target share of each value: its present share to this power, scaled to sum to 1.
#: Below 1 large values shrink and small ones grow.
TEMPERS = {"source": 0.7, "lang": 0.9, "topic": 1.0}
#: Largest relative distance from a target that is left.
TOLERANCE = 1e-4
#: Rounds of scaling before the weights are written and measured, and in all.
ROUNDS, MOST_ROUNDS = 4, 40
#: Tokens of the drawn mix for each token of the corpus.
BUDGET = 0.85
SEED = 29


def topic(text: Column) -> Column:
    """A coarse topic by what a text carries: licence notices, contact data, tables, or prose."""
    return (F.when(text.contains("icensed under") | text.contains("under the"), "legal").when(text.contains("@"), "contact")
            .when(text.contains(" | "), "tables").otherwise("prose"))


def estimated_tokens(text: Column) -> Column:
    """A token for every four characters, one at least."""
    return F.greatest(F.ceil(F.coalesce(F.length(text), F.lit(0)) / 4), F.lit(1)).cast("double")


def described(docs: DataFrame, topics: Column | None = None) -> DataFrame:
    """doc_id, source, lang, topic, tokens and a uniform draw for each document, with its columns as ``row``."""
    text = F.col("text").cast("string")
    named = F.coalesce(topic(text), F.lit("prose")) if topics is None else topics.cast("string")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 11) / F.lit(2.0**53)
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                       named.alias("topic"), estimated_tokens(text).alias("tokens"), draw.alias("draw"), F.struct("*").alias("row"))


def tempered_targets(cells: DataFrame, tempers: Mapping[str, float], targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Cells with a column ``to_<margin>`` for each margin: the share that its value should have.

    ``targets`` states shares for some values of a margin.  Its other values, null among them,
    divide what is left by their tempered size.  Shares of values that do not occur go to all others.
    """
    for name, power in tempers.items():
        sums = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
        if stated := (targets or {}).get(name):
            share = F.try_element_at(F.create_map(*[F.lit(x) for value, part in stated.items() for x in (value, float(part))]), F.col(name))
            others = sums.where(share.isNull()).agg(F.sum("raised")).first()[0] or 1.0
            left = max(0.0, 1 - sum(stated.values()))
            sums = sums.withColumn("raised", F.coalesce(share, F.col("raised") * F.lit(left / others)))
        total = sums.agg(F.sum("raised")).first()[0] or 1.0
        sums = sums.select(F.col(name).alias("value"), (F.col("raised") / total).alias(f"to_{name}"))
        cells = cells.join(sums, cells[name].eqNullSafe(sums["value"]), "left").drop("value")
    return cells


def rake(cells: DataFrame, margins: list[str]) -> DataFrame:
    """Scale the weights of cells to the target shares in their ``to_<margin>`` columns.

    Returns the cells with ``weight``, which sums to 1.  Targets that contradict each
    other are met as far as ``MOST_ROUNDS`` rounds bring them.  A null value is a value.
    """
    spark, folder = cells.sparkSession, new_work_dir(cells.sparkSession, "mixing")
    weighted = cells.withColumn("weight", F.col("tokens"))
    for done in range(0, MOST_ROUNDS, ROUNDS):
        for name in margins * ROUNDS:
            held = F.sum("weight").over(Window.partitionBy(name))
            weighted = weighted.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"to_{name}") / held).otherwise(0.0))
        weighted.write.parquet(f"{folder}/{done}")
        weighted = spark.read.parquet(f"{folder}/{done}")
        off = [weighted.groupBy(name).agg(F.abs(F.try_divide(F.sum("weight"), F.first(f"to_{name}")) - 1).alias("off")) for name in margins[:-1]]
        if all((table.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE for table in off):
            break
    return weighted


def budget_scale(cells: DataFrame, budget: float) -> float:
    """The scale at which min(1, scale * factor) of each cell's tokens are ``budget`` of all tokens.

    Cells that reach 1 are set aside whole and the others share the rest of the budget,
    until no further cell reaches 1.  The scale only rises, and never beyond the right one.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    if budget >= 1 or not total:
        return float("inf")
    scale = 0.0
    while True:
        whole = F.col("factor") * scale >= 1
        kept, shared = cells.agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0.0)), F.sum(F.when(whole, 0.0).otherwise(F.col("weight")))).first()
        raised = (budget * total - kept) / shared if shared else scale
        if raised <= scale * (1 + 1e-9):
            return scale
        scale = raised


def mix_documents(docs: DataFrame, tempers: Mapping[str, float] = TEMPERS, budget: float | None = None,
                  topics: Column | None = None, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Every document with its probability and whether it is drawn.

    ``budget`` is the expected size of the mix, in tokens for each token of ``docs``.
    Cells with too few tokens for their share of it are kept whole, and the others fill
    the budget in proportion to their factors.  Without a budget the mix is the largest
    that meets all targets exactly, which a single small source can make very small.
    The draw depends on the id alone, so documents with one id are drawn or left together
    if their cells agree.  The columns of ``docs`` stand in the struct ``row``.

    ``topics`` names each document's topic; without it, a few marks in the text do.
    ``targets`` states wanted shares, such as ``{"topic": {"law": 0.1}}``; a share of 0 leaves a value out.
    A null text counts as one token.
    """
    margins = list(tempers)
    known = described(docs, topics)
    cells = known.groupBy(*margins).agg(F.sum("tokens").alias("tokens"))
    folder = new_work_dir(docs.sparkSession, "mixing-cells")
    cells.write.parquet(folder)
    raked = rake(tempered_targets(docs.sparkSession.read.parquet(folder), tempers, targets), margins).withColumn("factor", F.col("weight") / F.col("tokens"))
    scale = 1 / (raked.agg(F.max("factor")).first()[0] or 1.0) if budget is None else budget_scale(raked, budget)
    factors = raked.select(*[F.col(m).alias(f"of_{m}") for m in margins], "factor")
    same = [known[m].eqNullSafe(factors[f"of_{m}"]) for m in margins]
    return (known.join(factors, same).withColumn("probability", F.least(F.col("factor") * scale, F.lit(1.0)))
            .withColumn("selected", F.col("draw") < F.col("probability")).drop("factor", "draw", *[f"of_{m}" for m in margins]))


def draw_mix(docs: DataFrame, tempers: Mapping[str, float] = TEMPERS, budget: float = BUDGET,
             topics: Column | None = None, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """The drawn documents with all their columns; the arguments are those of ``mix_documents``."""
    return mix_documents(docs, tempers, budget, topics, targets).where("selected").select("row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under the target mix, and whether it is drawn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix_documents(docs, budget=BUDGET).drop("row")
