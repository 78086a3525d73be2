"""Licence notices found through a positional index of their rarest words.

The words that licence notices are made of are indexed with their places in each
document.  A notice is looked up by its rarest word first (by the documents that
have each word): the places of its words, less their positions in the notice, are
intersected from the rarest to the commonest, which leaves the places where its key
phrase stands whole.  Most documents lack the rarest word and are done at once.  A
licence has several notices, since its header, title and body are worded differently.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.native_words import words_and_end
from tillroll.session import new_work_dir


@dataclass(frozen=True)
class Notice:
    """One wording of a licence: the key phrase that must stand whole, and the usual words around it, if any."""

    label: str
    key: str
    wording: str = ""
    base: bool = False

    @property
    def words(self) -> list[str]:
        """The usual wording, which holds the key phrase."""
        return (self.wording or self.key).split()


#: Each licence by its short notices and file header, its title, and a passage of its body that no other licence has.
NOTICES = (
    Notice("mit", "under the mit license", "released under the mit license", base=True),
    Notice("mit", "spdx license identifier mit"),
    Notice("mit", "the mit license mit"),
    Notice("mit", "mit license copyright"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0", base=True),
    Notice("apache-2", "spdx license identifier apache 2 0"),
    Notice("apache-2", "under the apache 2 0 license"),
    Notice("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0", base=True),
    Notice("cc-by-nc", "creativecommons org licenses by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Notice("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("gpl-2", "spdx license identifier gpl 2 0"),
    Notice("gpl-2", "gnu general public license as published by the free software foundation version 2"),
    Notice("gpl-2", "gnu general public license as published by the free software foundation either version 2",
           "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    Notice("gpl-2", "gnu general public license is intended to guarantee your freedom to share and change free software"),
    Notice("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("gpl-3", "spdx license identifier gpl 3 0"),
    Notice("gpl-3", "gnu general public license as published by the free software foundation version 3"),
    Notice("gpl-3", "gnu general public license as published by the free software foundation either version 3",
           "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    Notice("gpl-3", "gnu general public license is a free copyleft license for software"),
    Notice("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    Notice("lgpl", "gnu library general public license"),
    Notice("lgpl", "spdx license identifier lgpl"),
    Notice("mpl-2", "mozilla public license version 2", "subject to the terms of the mozilla public license version 2 0"),
    Notice("mpl-2", "mozilla public license v 2 0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("mpl-2", "spdx license identifier mpl 2 0"),
    Notice("mpl-2", "that creates contributes to the creation of or owns covered software"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("bsd", "governed by a bsd style license", "use of this source code is governed by a bsd style license that can be found in the license file"),
    Notice("bsd", "under the bsd license"),
    Notice("bsd", "bsd 2 clause"),
    Notice("bsd", "bsd 3 clause"),
)


def licence_word_index(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(row, doc_id, n_words, found, present): the notices' words in each document, with their places from 0, and each word once."""
    vocabulary = sorted({w for n in notices for w in n.words})
    placed = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), words_and_end(F.col("text")).alias("words"))
            .select("row", "doc_id", (F.size("words") - 1).cast("long").alias("n_words"),
                    F.filter(placed, lambda p: p["word"].isin(vocabulary)).alias("found"))
            .withColumn("present", F.array_distinct("found.word")))


_WORDS = "array<struct<word:string,shift:int,weight:double>>"
_TEMPLATES = f"array<struct<label:string,base:boolean,needed:array<string>,key:{_WORDS},wording:{_WORDS}>>"


def _templates(notices: tuple[Notice, ...], idf: dict[str, float]) -> Column:
    """The notices as one array: the words of each key phrase from the rarest to the commonest, and
    those of the usual wording, with their places from the start of the phrase and their share of the weight."""
    def template(notice: Notice) -> dict:
        key, words = notice.key.split(), notice.words if notice.wording else []
        before, total = len(notice.wording.partition(notice.key)[0].split()), sum(idf[w] for w in words)
        return {"label": notice.label, "base": notice.base, "needed": sorted(set(key)),
                "key": [{"word": key[i], "shift": i, "weight": 0.0} for i in sorted(range(len(key)), key=lambda i: (-idf[key[i]], i))],
                "wording": [{"word": w, "shift": i - before, "weight": idf[w] / total} for i, w in enumerate(words)]}

    return F.from_json(F.lit(json.dumps([template(n) for n in notices])), _TEMPLATES)


def _starts(word: Column) -> Column:
    """The places of a template's word, less its place in the phrase."""
    return F.transform(F.filter("found", lambda p: p["word"] == word["word"]), lambda p: p["at"] - word["shift"])


def _likeness() -> Column:
    """The highest share of a notice's wording, weighted by rarity, that surrounds a place of its key phrase.

    The shares that each word adds are sorted by place and summed in one walk, so that
    texts with very many notices take no longer per notice than others.
    """
    there = F.flatten(F.transform("notice.wording", lambda w: F.transform(
        F.array_intersect("places", _starts(w)), lambda s: F.struct(s.alias("at"), w["weight"].alias("weight")))))
    none = F.struct(F.lit(None).cast("int").alias("at"), F.lit(0.0).alias("share"), F.lit(0.0).alias("best"))

    def add(so_far: Column, word: Column) -> Column:
        share = F.when(so_far["at"] == word["at"], so_far["share"]).otherwise(0.0) + word["weight"]
        return F.struct(word["at"].alias("at"), share.alias("share"), F.greatest(so_far["best"], share).alias("best"))

    best = F.least(F.aggregate(F.array_sort(there), none, add)["best"], F.lit(1.0))
    return F.when(F.size("notice.wording") == 0, 1.0).otherwise(best)


def notice_places(index: DataFrame, notices: tuple[Notice, ...], idf: dict[str, float]) -> DataFrame:
    """(row, label, base, places, score) of every notice whose key phrase stands in a document.

    Only documents with all words of a phrase are looked at more closely.
    """
    whole = F.filter(_templates(notices, idf), lambda n: F.size(F.array_except(n["needed"], F.col("present"))) == 0)
    rarest = F.element_at("notice.key", 1)
    others = F.slice("notice.key", 2, F.greatest(F.size("notice.key") - 1, F.lit(0)))
    return (index.select("row", "found", F.explode(whole).alias("notice"))
            .withColumn("places", F.aggregate(others, _starts(rarest), lambda at, w: F.array_intersect(at, _starts(w))))
            .where(F.size("places") > 0)
            .select("row", "notice.label", "notice.base", "places", _likeness().alias("score")))


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The licence notices of every document.

    n_base counts the places of the base notices' key phrases, first_word and last_word
    are their lowest and highest place (null without any), base_labels and labels name
    the base and all notices found, sorted and comma-joined, and score is the highest
    likeness to a notice's usual wording, 0 without notices.  A null text has no words.
    """
    path = new_work_dir(docs.sparkSession, "licence-words")
    licence_word_index(docs, notices).write.parquet(path)
    index = docs.sparkSession.read.parquet(path)
    having = index.select(F.explode("present").alias("word")).groupBy("word").count().collect()
    n, known = index.count(), {r["word"]: r["count"] for r in having}
    idf = {w: log((n + 2) / (known.get(w, 0) + 1)) for x in notices for w in x.words}

    base = F.when(F.col("base"), F.col("places"))
    found = notice_places(index, notices, idf).groupBy("row").agg(
        F.sum(F.size(base)).alias("n_base"), F.min(F.array_min(base)).alias("first_word"), F.max(F.array_max(base)).alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"), F.max("score").alias("score"))
    named = [F.coalesce(F.array_join(F.array_sort(c), ","), F.lit("")).alias(c) for c in ("base_labels", "labels")]
    return index.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), *named, F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
