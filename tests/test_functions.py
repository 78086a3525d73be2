"""Column functions against brute-force Python references."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    clean_label,
    half_up_ratio,
    normalize_id,
    parse_date,
    parse_decimal,
    strip_ws,
    title_case,
)
from tillroll.functions.text import WHITESPACE_CHARS


def py_strip(s):
    return None if s is None else s.strip(WHITESPACE_CHARS)


def py_title(s):
    out, prev_cased = [], False
    for ch in s:
        cased = ch.isupper() or ch.islower() or ch.istitle()
        out.append((ch.lower() if prev_cased else ch.upper()) if cased else ch)
        prev_cased = cased
    return "".join(out)


def py_date(text):
    """Brute-force parser: try each layout in order with explicit checks."""
    if text is None:
        return None
    s = py_strip(text)
    time_re = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?"
    attempts = []
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s, re.ASCII)
    if m:
        attempts.append((m[1], m[2], m[3]))
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", s, re.ASCII)
    if m:
        attempts.append((m[1], m[2], m[3]))
    m = re.fullmatch(r"(\d{4})(\d{2})(\d{2})", s, re.ASCII)
    if m:
        attempts.append((m[1], m[2], m[3]))
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ]" + time_re, s, re.ASCII)
    if m:
        attempts.append((m[1], m[2], m[3]))
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s, re.ASCII)
    if m:
        attempts.append((m[3], m[1], m[2]))
        attempts.append((m[3], m[2], m[1]))
    for y, mo, d in attempts:
        try:
            return date(int(y), int(mo), int(d))
        except ValueError:
            continue
    return None


def py_decimal(text, places):
    if text is None:
        return None
    s = py_strip(text)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s, re.ASCII):
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        try:
            return Decimal(s).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None


# Made-up odd values for the tests.
ODD_TEXT = [None, "", " ", "\t", " x ", " c-00000001 ", "o'neil", "müller-straub", "VILA NOVA DE GAIA",
            "中a bc", "ŁUCJA øvergaard", "new-york", "abc123def", "x" * 400]
ODD_DATES = ["03/04/2025", "13/04/2025", "31/02/2025", "2025-02-30", "00/00/0000", "0000-01-01", "2025-1-5",
             "20250101", "2025-03-12T22:17:07", "2025-03-12 22:17", "2025-03-12T25:00:00", "2025/11/24", " 2025-01-01 ",
             "12345-01-01", "TBD", "not a date", "", None, "1/2/2025", "2025-13-01"]
ODD_NUMBERS = ["3", " 3 ", "3.", "+3", ".5", "1e3", "1E-2", "1.5", "-1", "-0.05", "0.90", "1,299.99", "10%", "two",
               "N/A", "none", "inf", "nan", "", None, "0.00005", "-0.00005", "12345678901234567890", "1e400", "."]


def _column_values(data_root, table, column):
    values = pq.read_table(f"{data_root}/sf0.01/{table}.parquet", columns=[column]).column(0).to_pylist()
    return sorted({v for v in values}, key=lambda v: (v is None, v or ""))


def test_strip_and_ids(spark):
    df = spark.createDataFrame([(v,) for v in ODD_TEXT], "s string")
    got = df.select("s", strip_ws("s").alias("t"), normalize_id("s").alias("i")).collect()
    for r in got:
        assert r.t == py_strip(r.s)
        expected_id = None if r.s is None or py_strip(r.s) == "" else py_strip(r.s).upper()
        assert r.i == expected_id


def test_title_case_matches_python(spark):
    df = spark.createDataFrame([(v,) for v in ODD_TEXT if v is not None], "s string")
    for r in df.select("s", title_case("s").alias("t")).collect():
        assert r.t == py_title(r.s), r.s
    assert df.select(clean_label(F.lit("\t"), "Unknown").alias("x")).first().x == "Unknown"


def test_title_case_on_all_customer_names(spark, data_root):
    names = [v for v in _column_values(data_root, "raw_customers", "customer_name") if v is not None]
    df = spark.createDataFrame([(v,) for v in names], "s string")
    bad = [(r.s, r.t) for r in df.select("s", title_case(strip_ws("s")).alias("t")).collect()
           if r.t != py_title(py_strip(r.s))]
    assert not bad[:5]


@pytest.mark.parametrize("table,column", [("raw_orders", "order_date"), ("raw_customers", "signup_date"),
                                          ("raw_returns", "return_date")])
def test_dates_match_brute_force(spark, data_root, table, column):
    values = _column_values(data_root, table, column) + ODD_DATES
    df = spark.createDataFrame([(v,) for v in values], "s string")
    bad = [(r.s, r.d, py_date(r.s)) for r in df.select("s", parse_date("s").alias("d")).collect()
           if r.d != py_date(r.s)]
    assert not bad[:5]


def test_month_first_for_ambiguous_dates(spark):
    df = spark.createDataFrame([("03/04/2025",), ("13/04/2025",)], "s string")
    assert [r.d for r in df.select(parse_date("s").alias("d")).collect()] == [date(2025, 3, 4), date(2025, 4, 13)]


@pytest.mark.parametrize("dtype,places", [("decimal(12,3)", 3), ("decimal(8,4)", 4), ("decimal(14,4)", 4)])
def test_decimals_match_brute_force(spark, data_root, dtype, places):
    values = set(ODD_NUMBERS)
    for col in ("quantity", "discount", "unit_price"):
        values |= set(_column_values(data_root, "raw_orders", col))
    precision = int(dtype.split("(")[1].split(",")[0])
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", parse_decimal("s", dtype).alias("d")).collect():
        expected = py_decimal(r.s, places)
        if expected is not None and len(expected.as_tuple().digits) > precision and expected != 0:
            expected = None
        assert r.d == expected, r.s


def test_half_up_ratio_is_exact(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        n = Decimal(rng.randint(-10**12, 10**12)).scaleb(-4)
        d = Decimal(rng.randint(-10**9, 10**9)).scaleb(-4)
        if i % 5 == 0:
            d = Decimal(2000)
            n = Decimal(rng.randint(0, 10**6)) + Decimal("0.1")
        rows.append((n, d))
    rows += [(Decimal(1), Decimal(0)), (Decimal(0), Decimal(5)), (Decimal(-1), Decimal(8)), (Decimal(5), Decimal(100000))]
    df = spark.createDataFrame(rows, "n decimal(28,4), d decimal(28,4)")
    with localcontext() as ctx:
        ctx.prec = 80
        for r in df.select("n", "d", half_up_ratio(F.col("n"), F.col("d"), 4).alias("q")).collect():
            expected = None if r.d == 0 else (r.n / r.d).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            assert r.q == expected, (r.n, r.d)


def test_plain_values_take_short_ways_with_equal_results(spark):
    edges = ["", " ", "\t", "\u00a0", "\u2003", "\u3000", "\x7f", "\x00", "a", "~", "é"]
    texts = [a + m + b for a in edges for m in ("", "x y") for b in edges]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws("t").alias("s")).collect()
    assert all(r.s == py_strip(r.t) for r in rows)
    labels = ["Portugal", "Small Business", "A B", "Small  Business", "small Business", "SMall", "Ab\n", "Ab1c"]
    titled = spark.createDataFrame([(t,) for t in labels], "t string").select("t", title_case("t").alias("s")).collect()
    assert all(r.s == py_title(r.t) for r in titled)
    # Plain ISO dates are cast, and only values with odd ends are trimmed.
    plan = spark.createDataFrame([], "t string").select(parse_date("t", stripped=True))._jdf.queryExecution().analyzed().toString()
    assert "try_cast(t" in plan.lower()
    trimmed = spark.createDataFrame([], "t string").select(strip_ws("t"))._jdf.queryExecution().analyzed().toString()
    assert "CASE WHEN" in trimmed


def test_ratio_beside_a_half_and_beyond_doubles(spark):
    pairs = [("0.5", "1"), ("1.5", "-1"), ("0.49999999999", "1"), ("0.50000000001", "1"), ("1", "3"), ("-2", "3"),
             ("99999999.4", "1"), ("100000000.5", "1"), ("12345678901234567.5", "1"), ("0", "7"), ("3", "0"), (None, "1")]
    rows = spark.createDataFrame([(Decimal(n) if n else None, Decimal(d)) for n, d in pairs], "n decimal(31,11), d decimal(31,11)")
    for (n, d), row in zip(pairs, rows.select(half_up_ratio(F.col("n"), F.col("d"), 0).alias("q")).collect(), strict=True):
        want = (Decimal(n) / Decimal(d)).quantize(Decimal(1), ROUND_HALF_UP) if n and Decimal(d) else None
        assert row.q == want, (n, d)
