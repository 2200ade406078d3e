"""Single-value cleansing rules and the amount/price repairs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    decode_codes, fill_nulls, null_future_dates, parse_int_date, prefer_source, remove_separator,
    repair_amount, repair_price, split_composite_key, standardize_values, strip_prefix, trim_spaces,
    whole_years_between,
)
from starloom.schemas import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, UNKNOWN,
)

AS_OF = dt.datetime(2025, 1, 1)


def _apply(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# amount, quantity, price -> repaired amount, repaired price (both read the raw values)
MEASURE_CASES = [
    (5, 100_000, 100_000, None, 100_000), (7, 1, -2 ** 31, None, 7),
    (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (0, 2, 10, 20, 10), (25, 2, 10, 20, 10),
    (20, 2, None, 20, 10), (25, 2, None, 25, 12), (20, 2, -10, 20, 10), (30, 2, -10, 20, 15),
    (None, 2, -10, 20, None), (-20, 2, -10, 20, -10), (20, 2, 0, 0, 10), (-7, 2, None, None, -3),
    (None, 2, None, None, None), (20, 0, None, 20, None), (20, 0, 10, 0, 10), (20, None, 10, 20, 10),
]


def test_measure_repairs_read_raw_values(spark):
    df = spark.createDataFrame([c[:3] for c in MEASURE_CASES], "a int, q int, p int")
    got = df.select(repair_amount("a", "q", "p").alias("a2"), repair_price("a", "q", "p").alias("p2"))
    assert [(r.a2, r.p2) for r in got.collect()] == [(c[3], c[4]) for c in MEASURE_CASES]


@pytest.mark.parametrize("mapping,values,expected", [
    (MARITAL_STATUS, [" m ", "S", "X", "", None], ["Married", "Single", UNKNOWN, UNKNOWN, UNKNOWN]),
    (CRM_GENDER, ["f", "Male", "M"], ["Female", UNKNOWN, "Male"]),
    (PRODUCT_LINE, ["R ", "s", "Z", " t", "m"], ["Road", "Other Sales", UNKNOWN, "Touring", "Mountain"]),
    (ERP_GENDER, [" female ", "M", None, "MALE", "x", ""], ["Female", "Male", UNKNOWN, "Male", UNKNOWN, UNKNOWN]),
])
def test_decode_codes(spark, mapping, values, expected):
    assert _apply(spark, values, lambda c: decode_codes(c, mapping, UNKNOWN)) == expected


def test_standardize_country(spark):
    values = [" DE ", "US", "USA", "  ", None, " Peru ", "de", "usa", "Germany"]
    expected = ["Germany", "United States", "United States", UNKNOWN, UNKNOWN, "Peru", "Germany",
                "United States", "Germany"]
    assert _apply(spark, values, lambda c: standardize_values(c, COUNTRY_ALIASES, UNKNOWN)) == expected


def test_trim_only_ascii_spaces(spark):
    values = ["  a b  ", "\tx\t", " y ", None]
    assert _apply(spark, values, trim_spaces) == ["a b", "\tx\t", " y ", None]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("AA-BB-P-1",), ("abc",), (None,)], "k string")
    head, tail = split_composite_key("k")
    assert [tuple(r) for r in df.select(head, tail).collect()] == [("AA_BB", "P-1"), ("abc", ""), (None, None)]


def test_fill_nulls(spark):
    assert _apply(spark, [None, -5, 3], lambda c: fill_nulls(c, 0), "v int") == [0, -5, 3]


def test_parse_int_date(spark):
    values = [20230105, 18991231, 0, 2023011, None, 20230231, -2023011, 20241301]
    expected = [dt.date(2023, 1, 5), dt.date(1899, 12, 31), None, None, None, None, None, None]
    assert _apply(spark, values, parse_int_date, "v int") == expected


def test_parse_int_date_strict_raises(spark):
    df = spark.createDataFrame([(20230231,)], "v int")
    with pytest.raises(Exception):
        df.select(parse_int_date("v", strict=True)).collect()


def test_strip_prefix(spark):
    values = ["NASCU1", "NASNAS1", "NAS", "XNAS1", "nasCU2", None]
    assert _apply(spark, values, lambda c: strip_prefix(c, "NAS")) == ["CU1", "NAS1", "", "XNAS1", "CU2", None]


def test_remove_separator(spark):
    assert _apply(spark, ["CU-0-1", None], lambda c: remove_separator(c, "-")) == ["CU01", None]


def test_null_future_dates(spark):
    values = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1910, 1, 1), None]
    got = _apply(spark, values, lambda c: null_future_dates(c, AS_OF), "v date")
    assert got == [None, dt.date(2025, 1, 1), dt.date(1910, 1, 1), None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), (None, "Male"), ("n/a", None)],
                               "a string, b string")
    got = [r[0] for r in df.select(prefer_source("a", "b", UNKNOWN)).collect()]
    assert got == ["Male", "Female", "Male", "n/a"]


def test_whole_years(spark):
    values = [dt.date(2005, 1, 1), dt.date(2005, 1, 2), dt.date(1960, 12, 31), dt.date(2000, 2, 29), None]
    got = _apply(spark, values, lambda c: whole_years_between(c, AS_OF), "v date")
    assert got == [20, 19, 64, 24, None]


def _reference_repair(a, q, p):
    """The repair rules in plain Python; both read the raw values."""
    expected = None if q is None or p is None else q * abs(p)
    amount_bad = a is None or a <= 0 or (expected is not None and a != expected)
    amount = expected if amount_bad else a
    if p is None or p <= 0:
        if a is None or q is None or q == 0:
            price = None
        else:
            price = int(a / q) if a * q >= 0 else -int(abs(a) / abs(q))
    else:
        price = p
    return amount, price


def test_repairs_match_plain_rules_on_random_triples(spark):
    import random

    rnd = random.Random(5)
    pick = lambda lo, hi: None if rnd.random() < 0.1 else rnd.randint(lo, hi)
    triples = [(pick(-50, 500), pick(-2, 9), pick(-60, 60)) for _ in range(3000)]
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(triples)], "i int, a int, q int, p int")
    got = {r.i: (r.a2, r.p2) for r in df.select(
        "i", repair_amount("a", "q", "p").alias("a2"), repair_price("a", "q", "p").alias("p2")).collect()}
    assert got == {i: _reference_repair(*t) for i, t in enumerate(triples)}
