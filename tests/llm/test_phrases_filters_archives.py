"""Phrase mining, the filter audit and web archives against brute force and round trips (all texts are made up for the tests)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import filter_audit, phrase_mining, web_archive

LOWER = {c: c + 32 for c in range(65, 91)}


def phrases_by_hand(rows, least, top, longest=5):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    out = []
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        frequent = {p: v for p, v in f.items() if len(p) > 1 and v >= least}
        inside = {p[i:j] for p, v in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and v >= f[p[i:j]]}
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def prose(rng, n):
    """Words of a skewed made-up vocabulary with set phrases, marks and line ends between them."""
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünd", "été", "x" * 300]
    phrases = ["New York City", "as Well  as", "port of spain", "ha ha ha ha ha ha", "a\tb"]
    parts = [rng.choice(phrases) if rng.random() < 0.15 else vocabulary[min(int(rng.paretovariate(0.7)) - 1, len(vocabulary) - 1)] for _ in range(n)]
    return "".join(p + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "! "]) for p in parts)


@pytest.mark.parametrize("first_round", [None, 3])
def test_phrases_equal_brute_force(spark, first_round):
    rng = random.Random(1)
    rows = [(rng.choice(["en", "de", None]), prose(rng, rng.randint(0, 400))) for _ in range(120)] + [("en", None), ("fr", ""), ("en", "once")]
    docs = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], "doc_id long, lang string, text string, key string")
    found = sorted(tuple(r) for r in phrase_mining.mine_phrases(docs, least=8, top=12, first_round=first_round).collect())
    assert found == phrases_by_hand(rows, 8, 12) and len(found) == 36


def test_phrases_across_slices_of_a_long_text(spark):
    n = (phrase_mining.SLICE_WORDS + 10) // 2
    docs = spark.createDataFrame([("en", "a b " * n)], "lang string, text string")
    found = {r["phrase"]: r["a"] for r in phrase_mining.mine_phrases(docs, top=5).collect()}
    assert found["a b a b a"] == n - 2 and found["b a b a b"] == n - 2


def test_no_phrases_without_documents(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_word_hashes_ignore_case_of_ascii_alone():
    words = phrase_mining.Words(pa.array(["Ab aB É", None, "é ab"]))
    h = words.hashes
    assert h[0] == h[1] == h[4] and h[2] != h[3]
    assert words.left.tolist() == [3, 2, 1, 2, 1] and words.text.tolist() == [0, 0, 0, 2, 2]
    assert len(np.unique(h)) == 3


def steps_by_hand(docs, labels):
    """Every order applied one filter after another."""
    seen, rows = set(), []
    for doc_id, lang, text in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        rows.append((lang or "", {f for f, failed in fails.items() if failed}, *labels.get(doc_id, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        own, total = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for i, f in enumerate(order):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                total[f] += len(gone)
                out[part, "".join(order), i + 1] = [len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == {f} for r in own),
                                                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
        for (p, order, i), row in out.items():
            if p == part:
                row.append(total[order[i - 1]])
    return out


def test_filter_audit_equals_all_orders_by_hand(spark):
    rng = random.Random(2)
    made = [" ".join(rng.choices([f"word{i}" for i in range(rng.choice([30, 5000]))], k=rng.choice([20, 99, 100, 150]))) for _ in range(25)]
    texts = [t.upper() if rng.random() < 0.2 else t + rng.choice(["", " #1"]) for t in made] + [None, "", "  \x0b", "AB" + "c" * 18, "A" + "c" * 9]
    docs = [(i, rng.choice(["en", "de", None]), rng.choice(texts)) for i in range(150)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    result = filter_audit.audit_filters(spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, lang string, text string, mask int"),
                                        spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int"))
    assert {(r[0], r[1], r[2]): list(r)[3:] for r in result.collect()} == steps_by_hand(docs, labels)


def test_filter_audit_of_repeated_rows_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "en", "same"), (1, "en", "same"), (None, "en", "same")], "doc_id long, lang string, text string")
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 2)
    assert filter_audit.audit_filters(docs.where("false"), labels).collect() == []


@pytest.mark.parametrize("n", range(6))
def test_neighbour_swaps_see_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for place in filter_audit.neighbour_swaps(n):
        order[place:place + 2] = reversed(order[place:place + 2])
        seen.append(tuple(order))
    assert sorted(seen) == sorted(permutations(range(n)))


PAGES = [(1, "https://a.example/x?q=1", "<p>one</p>"), (2, "https://a.example/é\r\nWARC-Type: x", "<p>one</p>"), (3, None, None), (4, "u", ""), (5, "v", "\r\n\r\nWARC/1.1\r\n"),
         (6, "w", "é" * 300_000), (7, "w", "<p>one</p>"), (7, "w", "<p>one</p>"), (None, "w", "<p>one</p>"), (8, "w", "two")]


def test_archives_hold_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, check string")
    web_archive.write_archives(pages, str(tmp_path / "a"))
    found = web_archive.read_archives(spark, str(tmp_path / "a"), with_payload=True).collect()
    originals = {1: 7, 2: 7, 3: 4}
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        kept = None if page_id in originals else payload
        expected.append((page_id, "revisit" if page_id in originals else "response", originals.get(page_id), len(payload),
                         base64.b32encode(hashlib.sha1(payload).digest()).decode(), kept))
    rows = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"]) or (None if r["payload"] is None else b"")) for r in found]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def test_small_payloads_can_be_kept_with_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "short"), (2, "u", "short"), (3, "u", "long " * 9), (4, "u", "long " * 9)], "page_id long, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "a"), least_shared=10)
    assert {r["page_id"]: r["refers_to"] for r in web_archive.read_archives(spark, str(tmp_path / "a")).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages_give_an_empty_archive(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert web_archive.read_archives(spark, str(tmp_path / "a")).collect() == []


def test_each_record_is_a_gzip_member_and_damage_is_found():
    one, two = (web_archive.record_bytes(i, "u", text, None, False) for i, text in enumerate([b"first", b"x" * 3_000_000]))
    assert gzip.decompress(two).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert [r.payload_bytes for r in web_archive.read_records(io.BytesIO(one + two))] == [5, 3_000_000]
    wrong = gzip.compress(gzip.decompress(one).replace(b"first", b"worst"))
    for damaged in (wrong, one + two[:-20], gzip.compress(b"something else\r\n")):
        with pytest.raises(web_archive.DamagedArchive):
            list(web_archive.read_records(io.BytesIO(damaged)))
