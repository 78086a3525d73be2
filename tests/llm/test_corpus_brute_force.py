"""Benchmark windows, edited texts, mixing, resampling and the whole pipeline against brute force (all texts are made up for the tests)."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import decontamination, fingerprints, quality_sampling, source_mixing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = [f"word{i}" for i in range(40)] + ["Ünd", "THE", "the"]


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def test_benchmark_windows_equal_brute_force(spark):
    rng = random.Random(9)
    items = {i: " ".join(rng.choices(VOCABULARY, k=rng.choice([0, 1, 4, 10, 11, 25]))) for i in range(30)} | {30: None}
    texts = []
    for _ in range(80):
        parts = rng.choices(VOCABULARY, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            passage = (items[rng.randrange(30)] or "").split()
            start = rng.randint(0, max(0, len(passage) - 10))
            at = rng.randint(0, len(parts))
            parts[at:at] = passage[start:start + rng.randint(8, 25)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    texts.append(None)
    found = decontamination.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    windows = {}
    for item, text in items.items():
        words = WORD.findall(lower(text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    assert len(found) == len(texts)
    for row in found:
        words, hit, own = WORD.findall(lower(texts[row["doc_id"]] or "")), set(), set()
        for window, holders in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    own |= holders
        listed = ",".join(sorted(map(str, own)))
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(own))
        assert row["items_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_near_match_is_found_whichever_word_was_altered(spark):
    item = [f"term{i:02}" for i in range(15)]
    texts = {i: " ".join([*item[:i], "changed", *item[i + 1:]]) for i in range(5, 10)}  # no ten words in a row are left
    docs = spark.createDataFrame([*texts.items(), (20, "term01 of another text")], "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"]: (r["n_items"], r["n_near_items"]) for r in found.collect()} == {i: (0, 1) for i in texts} | {20: (0, 0)}


def test_mixing_probabilities_equal_plain_fitting(spark):
    rng = random.Random(12)
    docs = [(i, "x" * rng.choice([40, 400, 4000]), rng.choices(["web", "books", None], [8, 2, 1])[0], rng.choice(["en", "de"]), rng.choice(["law", "news"]))
            for i in range(300)]
    tempers, wanted = {"source": 0.7, "lang": 0.9, "topic": 1.0}, {"law": 0.3, "news": 0.7}
    tokens = Counter()
    for _, text, *cell in docs:
        tokens[tuple(cell)] += len(text) / 4
    targets = []
    for m, power in enumerate(tempers.values()):
        sums = Counter()
        for cell, n in tokens.items():
            sums[cell[m]] += n
        raised = wanted if m == 2 else {value: n ** power for value, n in sums.items()}
        targets.append({value: n / sum(raised.values()) for value, n in raised.items()})
    weights = dict(tokens)
    for _ in range(500):
        for m, target in enumerate(targets):
            held = Counter()
            for cell, w in weights.items():
                held[cell[m]] += w
            weights = {cell: w * target[cell[m]] / held[cell[m]] for cell, w in weights.items()}
    low, high = 0.0, 1e12
    for _ in range(200):  # the scale at which the drawn tokens fill the budget
        scale = (low + high) / 2
        drawn = sum(n * min(1, scale * weights[cell] / n) for cell, n in tokens.items())
        low, high = (scale, high) if drawn < 0.6 * sum(tokens.values()) else (low, scale)
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, subject string")
    found = source_mixing.mix_documents(table, tempers, 0.6, F.col("subject"), {"topic": wanted}).collect()
    assert len(found) == len(docs)
    for row in found:
        cell = (row["source"], row["lang"], row["topic"])
        assert row["probability"] == pytest.approx(min(1, low * weights[cell] / tokens[cell]), rel=2e-3)


def test_importance_equals_plain_counts_and_highest_draws_are_taken(spark):
    rng = random.Random(13)
    texts = {i: " ".join(rng.choices("abcde", [5, 1, 1, 1, 1] if i % 3 else [1, 1, 1, 1, 5], k=rng.randint(1, 40))) for i in range(2000)}
    good = [i for i in texts if i % 3 == 0][:200]

    def grams(text):
        parts = text.split()
        return Counter(parts) + Counter(zip(parts, parts[1:]))

    raw, target = sum(map(grams, texts.values()), Counter()), sum((grams(texts[i]) for i in good), Counter())
    smoothed = quality_sampling.BUCKETS  # one is added to every bucket of hashed words
    ratio = {g: math.log((target[g] + 1) / (target.total() + smoothed) / ((n + 1) / (raw.total() + smoothed))) for g, n in raw.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = quality_sampling.resample(docs, spark.createDataFrame([(i,) for i in good], "doc_id long"), keep=0.3).collect()
    for row in found:
        assert row["log_weight"] == pytest.approx(sum(ratio[g] * n for g, n in grams(texts[row["doc_id"]]).items()), abs=1e-6)
    highest = sorted(found, key=lambda r: -r["draw"])[:600]
    assert {r["doc_id"] for r in found if r["selected"]} == {r["doc_id"] for r in highest}
    noise = [r["draw"] - r["log_weight"] for r in found]
    assert sum(noise) / len(noise) == pytest.approx(0.5772, abs=0.1)  # the mean of Gumbel noise


def test_edited_texts_and_likeness(spark):
    rng = random.Random(10)
    texts = ["", None, "a", "漢字é"] + [" ".join(rng.choices(VOCABULARY, k=rng.choice([3, 50, 2000]))) for _ in range(30)]
    texts += texts[-3:]
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""  # descending ids; after the lowest comes the highest
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i]["near_next"] <= 1 and 0 <= found[i]["near_edited"] <= 1
        assert found[i]["near_edited"] == 1 or edited != own
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(text or "", set()).add(found[i]["fingerprint"])
    assert all(len(prints) == 1 for prints in same.values())


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """English and German documents, with one near copy and one benchmark passage."""
    rng, folder = random.Random(11), tmp_path_factory.mktemp("corpus")
    known = {"en": "the and of to with from house river morning people walked slowly under old trees while children were playing near water".split(),
             "de": "der und die das mit aus Haus Fluss Morgen Menschen gingen langsam unter alten Bäumen während Kinder spielten nahe Wasser".split()}
    rows = [(i, " ".join(rng.choices(known[lang], k=120)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    rows.append((100, rows[0][1] + " again", "en"))
    leaked = " ".join(rng.choices(known["en"], k=30))
    rows.append((101, rows[2][1][:300] + " " + leaked, "en"))
    spark.createDataFrame([(i, t, lang, "web", len(t)) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_filtering_stages_drop_copies_and_benchmark_text_alone(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, corpus)
    assert sorted(r["doc_id"] for r in docs.select("doc_id").collect()) == list(range(80))


def test_pipeline_writes_the_drawn_documents_in_order(spark, corpus):
    held = corpus_pipeline.run(spark, corpus).orderBy("start").collect()
    ids = [r["doc_id"] for r in held]
    assert ids == sorted(set(ids)) and set(ids) <= set(range(80)) and len(ids) > 40  # the mix draws a share of the text
    assert [r["start"] for r in held] == [sum(r["n_tokens"] for r in held[:i]) for i in range(len(held))]
