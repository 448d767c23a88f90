"""Column rules on small literal inputs, odd values included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyforge.functions import (
    figure_units,
    fiscal_year_token,
    is_figure,
    key_date_text,
    leading_fiscal_year,
    normalize_fiscal_year,
    normalize_title,
    parse_iso_date,
    repair_glyphs,
    report_date_from_name,
    sale_key,
    strip_ws,
    text_lines,
    utc_date,
)


def one(spark, expr, value, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "name,want",
    [
        ("220807_yields.pdf", "2022-08-07"),
        ("000229_leap.pdf", "2000-02-29"),
        ("690101_a.pdf", "1969-01-01"),
        ("681231_a.pdf", "2068-12-31"),
        ("991301_a.pdf", None),
        ("210230_a.pdf", None),
        ("1902.pdf", None),
        ("x190203.pdf", None),
        ("1902 3.pdf", None),
    ],
)
def test_report_date_from_name(spark, name, want):
    assert one(spark, report_date_from_name, name) == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("HHHHaaaarrrrbbbb", "Harb"),
        ("plain text", "plain text"),
        ("", ""),
        (None, ""),
        ("10000", "10"),
        ("aaaaa", "aa"),
        ("aaaaaaaa", "aa"),
        ("\n\n\n\n\n", "\n\n\n\n\n"),
    ],
)
def test_repair_glyphs(spark, text, want):
    assert one(spark, repair_glyphs, text) == want


def column_of(spark, fn, values):
    """What a column function gives for each of many texts."""
    rows = spark.createDataFrame(list(enumerate(values)), "k int, v string").select("k", fn(F.col("v")).alias("out"))
    return [r.out for r in rows.orderBy("k").collect()]


def drawn(alphabet, seed, count=500, longest=7):
    """Texts put together at random from parts that a rule looks at, and a missing one."""
    rng = random.Random(seed)
    return [None, *("".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count))]


def year_at(text, start):
    """The fiscal-year token that begins at a place: 'FY' and digits, and a slash with digits if they follow."""
    take = lambda k: len(text[k:]) - len(text[k:].lstrip("0123456789"))
    if not text.startswith("FY", start) or not (size := take(start + 2)):
        return None
    end = start + 2 + size
    return text[start : end + 1 + take(end + 1)] if text[end : end + 1] == "/" and take(end + 1) else text[start:end]


def test_fiscal_years_on_drawn_labels(spark):
    labels = drawn(["FY", "FY", "y", "/", "1", "08"], seed=31, count=3000)
    first = [next((y for k in range(len(t or "")) if (y := year_at(t, k))), None) for t in labels]
    assert column_of(spark, fiscal_year_token, labels) == first
    assert column_of(spark, leading_fiscal_year, labels) == [t if t is None else year_at(t, 0) or t for t in labels]
    assert len(set(first)) > 20


def test_figures_on_drawn_tokens(spark):
    tokens = drawn(["7", "06", ",", ".", "-", "x"], seed=32, longest=4)
    printed = lambda t: t == "-" or bool(t) and not t.strip("0123456789,")
    assert column_of(spark, is_figure, tokens) == [printed(t) for t in tokens]


def test_units_are_ten_thousand_times_the_whole_part(spark):
    rng = random.Random(33)
    wholes = [0, 8, 64_207, *(rng.randrange(10 ** rng.randint(1, 8)) for _ in range(60))]
    endings = ["", ".", ".04", ".96", "." + "9" * 17, "." + "3" * 25]
    figures = [(f"{n:,}{end}", 10_000 * n) for n in wholes for end in endings]
    figures += [(bad, 0) for bad in (None, " ", "none", "8 8", "8d", "0x8", "--")]
    assert column_of(spark, figure_units, [f for f, _ in figures]) == [units for _, units in figures]


def test_only_one_century_is_cut_from_fiscal_years(spark):
    years = [f"FY{month}/{year}" for month in (3, 9, 12) for year in (1998, 2016, 2031)] + ["FY3/20", None]
    assert column_of(spark, normalize_fiscal_year, years) == [y and y.replace("FY3/20", "FY") for y in years]


def test_titles_on_drawn_texts(spark):
    def cleaned(raw):
        text = raw.lower().translate({0x2019: "'", 0x2BC: "'", 0x2013: None}).replace("/", " / ")
        return " ".join(word[0].upper() + word[1:] for word in text.split())

    raws = drawn(["fern", "GULL", "4x", "’s", "ʼ", "–", "-", "/", " ", "  ", "\t", "\u00a0", "(b)"], seed=34)[1:]
    assert column_of(spark, normalize_title, raws) == [cleaned(r) for r in raws]


def test_normalize_title_is_idempotent_and_case_blind(spark):
    rows = [("Turbo  KART/fiesta’s",), ("turbo kart / FIESTA's",)]
    df = spark.createDataFrame(rows, "v string").select(normalize_title(F.col("v")).alias("t"))
    once = [r.t for r in df.collect()]
    twice = [r.t for r in df.select(normalize_title(F.col("t")).alias("t")).collect()]
    assert once == twice == ["Turbo Kart / Fiesta's", "Turbo Kart / Fiesta's"]


def test_strip_and_lines(spark):
    assert one(spark, strip_ws, " \t x y  \x1c") == "x y"
    lines = one(spark, text_lines, " a \r\nb   c\x0b\n\n")
    assert lines == ["a", "b", "c"]


@pytest.mark.parametrize("text,want", [("2024-03-31", dt.date(2024, 3, 31)), ("2019/10/31", None), ("not-a-date", None), ("2021-02-30", None), ("+12345-01-01", None), ("2021-2-3", None)])
def test_parse_iso_date(spark, text, want):
    assert one(spark, parse_iso_date, text) == want


def test_sale_key_hashes_midnight_text_and_propagates_null(spark):
    df = spark.createDataFrame(
        [("Moss", "Desk", dt.date(2024, 3, 31)), ("Moss", None, dt.date(2024, 3, 31))],
        "t string, p string, d date",
    )
    got = [r.k for r in df.select(sale_key(F.col("t"), F.col("p"), F.col("d")).alias("k")).collect()]
    import hashlib

    assert got[0] == hashlib.md5("MossDesk2024-03-31 00:00:00".encode()).hexdigest()
    assert got[1] is None
    assert one(spark, key_date_text, dt.date(2024, 3, 31), "date") == "2024-03-31 00:00:00"


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert one(spark, utc_date, ts, "timestamp") == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_title_laws_on_random_text(spark):
    rng = random.Random(7)
    alphabet = list("abcXYZ09") + [" ", "  ", "\t", " ", "/", "’", "ʼ", "–", "-", "'", "\x1c"]
    raws = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(r, r.upper(), " " + r.replace(" ", "   ") + "\t") for r in raws], "a string, b string, c string")
    out = df.select(
        normalize_title(F.col("a")).alias("t"),
        normalize_title(F.col("b")).alias("upper"),
        normalize_title(F.col("c")).alias("spaced"),
    ).select("t", "upper", "spaced", normalize_title(F.col("t")).alias("twice"))
    for r in out.collect():
        assert r.t == r.upper == r.spaced == r.twice
