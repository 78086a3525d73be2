"""Every corpus operator on odd rows and on an empty table (all texts are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import decontamination, fingerprints, language_id, license_scan, near_duplicates, quality_sampling, source_mixing, \
    token_files, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, part int, words string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old tree "
ROWS = [
    (1, PROSE * 3, "en", "a"), (2, PROSE * 3, "en", "a"), (2, PROSE * 3, "en", "a"), (3, None, None, None), (4, "", "en", "b"),
    (None, "no id here but some words", None, "b"), (5, "!!! ???", "en", None), (6, "x" * 50_000 + " " + PROSE * 500, "en", "a"),
    (7, "7", None, "b"), (8, "ein kleiner Hund schläft unter dem Tisch und träumt von der Wurst", "de", "b"), (9, "Ünïcode ßtraße 漢字", "de", "b"),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark, tmp_path_factory):
    rows = [(*r, len(r[1] or ""), 0.5, 1, "w") for r in ROWS] if request.param == "odd" else []
    path = str(tmp_path_factory.mktemp("docs") / request.param)
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "seven wise owls watch from an old tree the quick brown fox"), (2, None), (None, "7"), (3, "")], "item_id long, text string")


def ids(frame):
    return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=lambda i: (i is not None, i))


def test_every_row_gets_a_result(spark, docs, items):
    labels = spark.createDataFrame([(1, 1, 0), (8, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int")
    results = [
        near_duplicates.near_duplicate_classes(docs), license_scan.scan_licences(docs), decontamination.contamination(docs, items),
        fingerprints.fingerprint_texts(docs), fingerprints.compare_with_edits(docs), source_mixing.mix_documents(docs),
        language_id.identify_languages(docs, language_id.learn_dictionaries(docs)),
        toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)), quality_sampling.resample(docs, labels.where("quality = 1")),
        token_files.token_id_files(spark, docs),
    ]
    for result in results:
        assert ids(result) == ids(docs)


def test_stages_keep_columns(spark, docs, items, tmp_path):
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count()


def test_near_duplicates_of_odd_rows(spark, docs):
    found = {(r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    if found:
        assert {(1, 1, 3), (2, 1, 3), (6, 1, 3), (3, 3, 0), (4, 4, 0), (None, None, 0)} <= found


def test_short_items_are_found_whole(docs, items):
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in decontamination.contamination(docs, items).collect()}
    if found:
        assert found[7] == (1, 1, 1) and found[3] == (0, 0, 0) and found[1][1] > 10


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/en", "net", None, "https://x.org/fr/#a", "http://notexample.com/de/", "http://b.example.com/de/", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert found == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/en", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("x.org", "/fr/", "org/fr/", "allow"), ("notexample.com", "/de/", None, "allow"), ("b.example.com", "/de/", "example.com/de/", "block"), ("net", "", None, "allow"),
    ]


def test_mix_meets_targets(spark):
    rows = [(i, "x" * 400, ("en", "de")[i % 3 == 0], ("big", "small")[i % 10 == 0]) for i in range(3000)]
    mixed = source_mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), {"source": 0.5, "lang": 1.0})
    for column, want in (("source", 300**0.5 / (300**0.5 + 2700**0.5)), ("lang", 1 / 3)):
        small = F.col(column).isin("small", "de")
        got = mixed.agg(F.sum(F.when(small, F.col("probability") * F.col("tokens"))) / F.sum(F.col("probability") * F.col("tokens"))).first()[0]
        assert abs(got - want) < 1e-3


def test_stated_shares_of_own_topics(spark):
    rows = [(i, "x" * 400, "en", "web", ("law", "news", "spam", None)[i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, subject string")
    mixed = source_mixing.mix_documents(docs, topics=F.col("subject"), targets={"topic": {"law": 0.6, "spam": 0.0, "absent": 0.0}})
    held = {r["topic"]: r["held"] for r in mixed.groupBy("topic").agg(F.sum(F.col("probability") * F.col("tokens")).alias("held")).collect()}
    total = sum(held.values())
    assert {k: round(v / total, 3) for k, v in held.items()} == {"law": 0.6, "news": 0.2, "spam": 0.0, None: 0.2}


def test_a_tiny_source_leaves_the_mix_its_size(spark):
    rows = [(i, "x" * 400, "en", "alone" if i == 0 else ("big", "small")[i % 10 == 0]) for i in range(3001)]
    drawn = source_mixing.draw_mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    held = {r["source"]: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert held["alone"] == 1 and held["small"] == 300
    assert abs(sum(held.values()) - source_mixing.BUDGET * 3001) < 100
