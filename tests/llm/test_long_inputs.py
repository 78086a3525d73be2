"""Licence notices and address rules on very long input and against brute force (all texts and addresses are made up)."""

from __future__ import annotations

import random
import re
import time

from tillroll.llm import license_scan, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_text_with_thousands_of_notices(spark):
    text = "Released under the MIT License. Licensed under the Apache License, Version 2.0. cc by nc " * 7000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    row = license_scan.scan_licences(docs).first()
    assert (row["n_base"], row["first_word"], row["last_word"]) == (21_000, 1, 111_997)
    assert time.monotonic() - started < 60


def test_licence_places_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["under", "the", "mit", "license", "apache", "version", "2", "cc", "by", "nc", "of", "text"]
    texts = [" ".join(rng.choices(words[:rng.choice([4, 10, 12])], k=rng.randint(0, 300))) + rng.choice(["", " Under the MIT-License!", " CC-BY-NC"]) for _ in range(80)]
    found = license_scan.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    base = {n.key: n.label for n in license_scan.NOTICES if n.base}
    for row in found:
        own = WORD.findall(texts[row["doc_id"]].lower())
        places = [(i, label) for key, label in base.items() for i in range(len(own)) if own[i:i + len(key.split())] == key.split()]
        labels = {n.label for n in license_scan.NOTICES if f" {n.key} " in f" {' '.join(own)} "}
        assert (row["n_words"], row["n_base"]) == (len(own), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places})) and row["labels"] == ",".join(sorted(labels))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(labels)


def test_address_of_a_million_characters():
    rules = url_filter.RuleTrie(url_filter.RULES)
    started = time.monotonic()
    assert rules.match("a.example.net", "/" + "x" * 1_000_000) == ("net/", "block")
    assert rules.match("a.example.net", "/en/" + "x/" * 500_000) == ("example.net/en/", "allow")
    assert time.monotonic() - started < 5


def test_rules_equal_brute_force():
    rng = random.Random(4)

    def path():
        return "/" + "/".join("".join(rng.choices("ab", k=rng.randint(0, 3))) for _ in range(rng.randint(1, 3)))

    hosts = ["net", "b.net", "a.b.net", "org", "xb.net"]
    rules = {rng.choice(hosts) + path(): rng.choice(["allow", "block"]) for _ in range(40)}
    trie = url_filter.RuleTrie(rules)
    for _ in range(2000):
        host, own = rng.choice(hosts), path()
        fits = [r for r in rules if (host == (h := r.partition("/")[0]) or host.endswith("." + h)) and own.startswith(r[len(h):])]
        found = trie.match(host, own)
        assert (found is None) == (not fits)
        if fits:
            longest = max(map(len, fits))
            assert len(found[0]) == longest and found[0] in fits
