"""Customers who buy again, and customers who hold several accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.standardize import UNKNOWN_CUSTOMER
from tillroll.session import new_work_dir

#: Names of one person may differ by so many inserted, removed or replaced characters.
MOST_EDITS = 2


def repurchase_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment, the share of customers still waiting for their next purchase after so many days.

    Each day on which a customer bought starts a wait until the next such day.  The last one is still open; it
    counts as long as it has lasted by the latest order date (the Kaplan-Meier estimate).
    """
    days = orders.select("customer_id", "order_date").distinct()
    latest = days.agg(F.max("order_date").alias("latest"))
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = days.withColumn("next", following).crossJoin(F.broadcast(latest)).select(
        "customer_id", F.date_diff(F.coalesce("next", "latest"), "order_date").alias("days"), F.col("next").isNotNull().cast("bigint").alias("ended"))
    counts = (waits.groupBy("customer_id", "days").agg(F.count("*").alias("n"), F.sum("ended").alias("ended"))
              .join(customers.select("customer_id", "segment"), "customer_id")
              .groupBy("segment", "days").agg(F.sum("n").alias("n"), F.sum("ended").alias("purchases")))
    # One row a segment and number of days from here on.
    at_least = Window.partitionBy("segment").orderBy(F.desc("days"))
    so_far = Window.partitionBy("segment").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risky = counts.withColumn("at_risk", F.sum("n").over(at_least)).where("purchases > 0")
    return risky.select("segment", F.col("days").cast("int"), F.col("at_risk").cast("bigint"), F.col("purchases").cast("bigint"),
                        F.product(1 - F.col("purchases") / F.col("at_risk")).over(so_far).alias("still_waiting"))


def _piece_keys(text: Column, fewer: int, moves: dict[int, range]) -> list[Column]:
    """Keys under which a name meets names that are ``fewer`` characters shorter and close to it.

    The shorter name is cut into one piece more than edits are allowed; ``moves`` has the
    places by which each piece can be moved in the longer one.
    """
    pieces, size = MOST_EDITS + 1, F.length(text) - fewer

    def key(i: int, move: int) -> Column:
        start, end = F.floor(size * i / pieces), F.floor(size * (i + 1) / pieces)
        piece = F.substring(text, (start + move + 1).cast("int"), (end - start).cast("int"))
        return F.when((start + move >= 0) & (end + move <= F.length(text)), F.struct(size.cast("int").alias("size"), F.lit(i).alias("i"), piece.alias("piece")))

    return [key(i, m) for i, places in moves.items() for m in places]


def _moves(fewer: int) -> dict[int, range]:
    """Places by which each piece of a close name can be moved in a name with ``fewer`` characters more.

    Some piece i is unchanged with at most i edits before it and at most MOST_EDITS - i after it.
    """
    return {i: range(max(-i, fewer - (MOST_EDITS - i)), min(i, fewer + MOST_EDITS - i) + 1) for i in range(MOST_EDITS + 1)}


def _close_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of names (``first_id``, ``customer_name``) of one country and signup date that are at most ``MOST_EDITS`` edits apart.

    The pieces are many times larger than the stored names that Spark judges them by, so they are
    always shuffled, never sent whole to every executor.
    """
    name = F.col("customer_name")
    own = _piece_keys(name, 0, {i: range(1) for i in range(MOST_EDITS + 1)})
    met = [k for fewer in range(MOST_EDITS + 1) for k in _piece_keys(name, fewer, _moves(fewer))]
    stored = names.select("country", "signup_date", F.col("first_id").alias("a"), name.alias("name_a"), F.explode(F.array(*own)).alias("key"))
    sought = names.select("country", "signup_date", F.col("first_id").alias("b"), name.alias("name_b"), F.explode(F.array_compact(F.array(*met))).alias("key"))
    return stored.hint("merge").join(sought, ["country", "signup_date", "key"]).where("a <> b").where(
        F.levenshtein("name_a", "name_b", MOST_EDITS).between(0, MOST_EDITS)).select("a", "b").distinct()


def _groups(links: DataFrame) -> DataFrame:
    """(node, group) of every node of some links (a, b): the lowest node that links lead to."""
    spark, folder, before, n = links.sparkSession, new_work_dir(links.sparkSession, "account-groups"), None, 0
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    nodes = both.select(F.col("a").alias("node")).distinct().withColumn("group", F.col("node"))
    while True:
        nodes.write.parquet(f"{folder}/{n}")
        nodes = spark.read.parquet(f"{folder}/{n}")
        state = tuple(nodes.agg(F.count("*"), F.sum(F.xxhash64("node", "group").cast("decimal(38,0)"))).first())
        if state == before:
            return nodes
        before, n = state, n + 1
        around = both.join(nodes.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("group").alias("lowest"))
        nearer = nodes.join(around, F.col("node") == F.col("a")).select("node", F.least("group", "lowest").alias("group"))
        # Follow the group's own group too, which halves long chains each time.
        up = nearer.select(F.col("node").alias("group"), F.col("group").alias("above"))
        nodes = nearer.join(up, "group").select("node", F.col("above").alias("group"))


def duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Accounts of people who hold several: those of one country and signup date whose
    names are at most ``MOST_EDITS`` edits apart, or that others link that way.

    Equal names are one name throughout, and only names that share an unchanged piece are
    compared, so that a country and date with very many accounts needs no comparison of all pairs.
    Accounts without a name match none.
    """
    place = ["country", "signup_date", "customer_name"]
    spark, folder = customers.sparkSession, new_work_dir(customers.sparkSession, "account-names")
    customers.where(F.col("customer_name") != UNKNOWN_CUSTOMER).groupBy(*place).agg(F.min("customer_id").alias("first_id")).write.parquet(folder)
    names = spark.read.parquet(folder)
    named = customers.join(names.hint("merge"), place).join(_groups(_close_names(names)), F.col("first_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("group", "first_id").alias("person_id"))
    people = named.groupBy("person_id").agg(F.count("*").alias("accounts")).where("accounts > 1")
    return named.join(people, "person_id").select("customer_id", "person_id", "accounts")
