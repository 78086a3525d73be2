"""Corpus operators against brute force, round trips and held-out texts (all texts but the standard licence headers are made up for the tests)."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import components, fingerprints, language_id, license_scan, near_duplicates, packing, quality_sampling, token_files, toxicity, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text: str) -> set[tuple]:
    found = WORD.findall(text.lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def invented(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def test_word_hashes_do_not_depend_on_chunks(monkeypatch):
    texts = pa.array(["a B c", "", None, "Ünd a-b 9", "x" * 3000 + " yy", "one, two"])
    whole, first = words.word_hashes(texts)
    monkeypatch.setattr(words, "CHUNK_BYTES", 50)
    cut, again = words.word_hashes(texts)
    assert (whole == cut).all() and (first == again).all()
    assert np.diff(first).tolist() == [3, 0, 0, 4, 2, 2]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize("most", [1, 3, 50_000, 2**32])
def test_packing_round_trip(n, most):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, most, n, dtype=np.uint64).astype(np.uint32)
    ids[rng.random(n) < 0.05] = 2**32 - 1
    data, starts = packing.pack(ids)
    assert (packing.unpack(data, starts, n) == ids).all()
    if n > 256:  # any block can be read alone
        assert (packing.unpack(data, starts[1:2], min(256, n - 256)) == ids[256:512]).all()


def test_token_files_hold_the_tokenizer_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello  world!\nIt's 2024", None, "É é x", "tab\tand <|endoftext|> mark", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/tokens", file, end_id=2)
    found, at = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect(), 0
    for row, text in zip(found, texts, strict=True):
        assert row["ids"] == Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids + [2]
        assert row["start"] == at
        at += row["n_tokens"]


def test_pieces_that_differ_in_case_or_marks_are_tokenised_once():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = token_files.PieceTokenizer(file)

    def same_as_whole(texts: list[str | None]) -> None:
        ids, n = tokenizer.encode(pa.array(texts))
        whole = [tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert ids.tolist() == [i for x in whole for i in x] and n.tolist() == [len(x) for x in whole]

    same_as_whole(["Kettle kettle KETTLE kettle, kettle?! %%% end", "Kettle%%% end", None])
    assert sorted(tokenizer.known) == ["", "%%%", ",", "?!", "end", "kettle"]
    # Added tokens count only as they are written; marks can belong to the letter s or to a letter with an accent.
    same_as_whole(["A <|ENDOFTEXT|> B", "A <|endoftext|> B<|endoftext|>! ", "IT'S it's' 'S s'' ", "E\u0301!! e\u0301 \u0130!? \u03a3\u03a3: \u212a= 5%% x-= a@b@ "])


def test_join_finds_what_brute_force_finds(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)  # large families are compared in blocks
    rng = random.Random(3)
    texts = [" ".join(invented(rng, 60)) for _ in range(40)]
    for i in range(60):  # edits of one text, some of them close to each other
        edited = texts[0].split()
        edited[rng.randrange(60)] = f"new{i % 25}"
        texts.append(" ".join(edited))
    sets = [shingles(t) for t in texts]
    links = [[j for j in range(len(sets)) if j != i and len(a & sets[j]) >= 0.8 * len(a | sets[j])] for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i]["n_links"] for i in range(len(texts))] == [len(x) for x in links]
    assert all(found[i]["class_id"] == (0 if x else i) for i, x in enumerate(links))


@pytest.mark.parametrize("n_words, edited, length", [(60, 6, 5), (400, 1, 6)])
def test_prefixes_shorten_only_while_links_are_missed(spark, tmp_path, n_words, edited, length):
    rng, texts = random.Random(4), []
    for i in range(150):  # pairs that differ in their last words: 0.81 or 0.99 alike
        words = invented(rng, n_words)
        texts += [" ".join(words), " ".join(words[:-edited] + [f"new{i}x{j}" for j in range(edited)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = near_duplicates.text_signatures(docs).selectExpr("text_id", "doc_id AS first_doc", "1L AS copies", "signature")
    links, reached = near_duplicates.find_links(docs, signed, str(tmp_path))
    assert reached == length
    assert links.count() == links.select("text_id").distinct().count() == len(texts)


def test_repeated_rows_are_not_compared_with_themselves(spark):
    words = invented(random.Random(5), 80)
    text, near, other = " ".join(words), " ".join([*words[:-1], "changed"]), " ".join(invented(random.Random(6), 80))
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (2, near)], "doc_id long, text string")
    found = sorted(tuple(r) for r in near_duplicates.near_duplicate_classes(docs).collect())
    assert found == [(1, 1, 0), (1, 1, 2), (1, 1, 2), (2, 1, 2)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 110)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 110)}}


def test_fingerprints_merge_and_estimate():
    rng = random.Random(5)
    a, b = invented(rng, 6000), invented(rng, 3000)
    one, two, both = fingerprints.sketches(pa.array([" ".join(a), " ".join(a[:1500] + b), " ".join(a) + " . " + " ".join(b)]))
    merged = fingerprints.merge(one, fingerprints.sketches(pa.array([" ".join(b)]))[0])
    assert len(np.setxor1d(merged, both)) <= 4  # only shingles across the seam differ
    assert abs(fingerprints.compare(one, two)[0] - 1500 / 9000) < 0.06
    assert abs(fingerprints.compare(two, one)[1] - 1500 / 4500) < 0.08
    assert (fingerprints.decode(fingerprints.encode(one)) == one).all()


def test_licence_notices(spark):
    texts = ["Released under the MIT License.", "Apache License, Version 2.0; CC BY-NC 4.0", "the GNU General Public License, version 3", "mit under license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in license_scan.scan_licences(docs).orderBy("doc_id").collect()]
    assert found == [(1, 1, 1, "mit", "mit"), (2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (0, None, None, "", "gpl-3"), (0, None, None, "", "")]


def test_standard_licence_headers(spark):
    headers = {
        "gpl-2": """# This program is free software; you can redistribute it and/or modify
            # it under the terms of the GNU General Public License as published by
            # the Free Software Foundation; either version 2 of the License, or
            # (at your option) any later version.""",
        "gpl-3": """it under the terms of the GNU General Public License as published by
            the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
        "mpl-2": """/* This Source Code Form is subject to the terms of the Mozilla Public
            * License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one */""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
            of this software and associated documentation files (the "Software"), to deal in the Software without restriction""",
        "bsd": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "apache-2": "SPDX-License-Identifier: Apache-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(headers.values())), "doc_id long, text string")
    found = license_scan.scan_licences(docs).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == list(headers)
    assert all(r["score"] > 0.9 and r["n_base"] == 0 for r in found)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    known = [invented(rng, 50), invented(rng, 50)]
    rows = [(i, " ".join(rng.choices(known[i % 2], k=40)), ("aa", "mm")[i % 2]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs.where("doc_id >= 60"), language_id.learn_dictionaries(docs.where("doc_id < 60"))).collect()
    assert all(r["lang_pred"] == ("aa", "mm")[r["doc_id"] % 2] for r in found)


def test_texts_without_letters_have_no_language():
    sizes = language_id.LanguageSizes({"aa": b"some words of one language", "mm": b"jene Worte der anderen"})
    assert [sizes.judge(t)[0] for t in (None, "", "12 ...", "\u00b2 \u00bd")] == ["und"] * 4
    assert sizes.judge("words")[0] == "aa"


def test_misspelt_insults_are_toxic():
    rng = random.Random(2)
    clean = [" ".join(invented(rng, 50)) for _ in range(600)]
    bad = [f"{' '.join(invented(rng, 30))} wretchedfool {' '.join(invented(rng, 20))}" for _ in range(600)]
    model = toxicity.train(clean + bad, [0] * 600 + [1] * 600)
    unseen = [" ".join(invented(rng, 50)) for _ in range(40)]
    plain, known, misspelt = (model(pa.array([f"{t} {extra}" for t in unseen])) for extra in ("", "wretchedfool", "wretchedfooool"))
    assert (known > 0.5).mean() > 0.9 and plain.mean() < 0.5
    assert (misspelt > plain).mean() > 0.9


def test_kth_highest_is_exact(spark):
    values = [float(i % 1000) ** 3 for i in range(5000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 2500, 5000):
        assert quality_sampling.kth_highest(rows, "v", k, most=10) == sorted(values, reverse=True)[k - 1]
