"""Prepares a document corpus for language-model training.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and returns
the documents that it keeps, with their columns; the last one writes token files and
returns what they hold.  ``run`` applies them to the documents of a folder and writes
each result as Parquet in the shared work folder, so that a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.language_id import held_out, keep_identified, learn_dictionaries
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.source_mixing import draw_mix
from tillroll.llm.token_files import token_id_files
from tillroll.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised with a clear margin."""
    return keep_identified(docs, learn_dictionaries(docs.where(~held_out())))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the lowest id, of each class of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target weights."""
    return draw_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token-id files; returns where each stands in them."""
    return token_id_files(spark, docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("benchmark text", remove_benchmark_text),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the result of the last."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
