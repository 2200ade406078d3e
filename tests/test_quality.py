"""Each quality rule reports dirty rows and stays silent on clean ones."""

from __future__ import annotations

import datetime as dt


from starloom.operators import (
    check_date_order, check_date_range, check_int_date, check_measures, check_non_negative,
    check_primary_key, check_references, check_whitespace, distinct_values, duplicate_keys,
    sort_rows,
)


def test_primary_key_reports_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id bigint")
    got = {tuple(r) for r in check_primary_key(df, ["id"]).collect()}
    assert got == {(1, 2), (None, 1)}
    assert check_primary_key(spark.createDataFrame([(1,), (2,)], "id bigint"), ["id"]).count() == 0


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k bigint")
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [(1, 2)]


def test_whitespace_reports_leading_and_trailing(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("\ta",)], "s string")
    assert sorted(r.s for r in check_whitespace(df, ["s"]).collect()) == [" a", "a "]


def test_non_negative(spark):
    df = spark.createDataFrame([(0,), (-1,), (None,), (5,)], "c int")
    assert sorted(check_non_negative(df, "c").collect(), key=str) == sorted(
        spark.createDataFrame([(-1,), (None,)], "c int").collect(), key=str)


def test_date_order(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2020, 1, 2), d(2020, 1, 1)), (d(2020, 1, 1), d(2020, 1, 1)),
                                (None, d(2020, 1, 1))], "a date, b date")
    assert check_date_order(df, [("a", "b")]).count() == 1


def test_int_date_plausibility(spark):
    df = spark.createDataFrame([(0,), (20500102,), (20500101,), (20230231,), (None,), (1234,), (-20230101,)],
                               "d int")
    got = sorted((r.d for r in check_int_date(df, "d").collect()), key=lambda v: (v is not None, v))
    assert got == [None, -20230101, 1234, 20500102]


def test_measures_distinct_and_sorted(spark):
    df = spark.createDataFrame([(20, 2, 10), (25, 2, 10), (25, 2, 10), (None, 1, 1), (0, 0, 0)],
                               "a int, q int, p int")
    got = [tuple(r) for r in check_measures(df, "a", "q", "p").collect()]
    assert got == [(None, 1, 1), (0, 0, 0), (25, 2, 10)]


def test_date_range(spark):
    d = dt.date
    df = spark.createDataFrame([(d(1923, 12, 31),), (d(1924, 1, 1),), (None,), (d(1923, 12, 31),)], "b date")
    got = [r.b for r in check_date_range(df, "b", d(1924, 1, 1), d(2025, 1, 1)).collect()]
    assert got == [d(1923, 12, 31)]


def test_distinct_values_counts_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), (None,)], "v string")
    assert sorted(distinct_values(df, ["v"]).collect(), key=str) == sorted(
        spark.createDataFrame([("a",), (None,)], "v string").collect(), key=str)


def test_sort_rows_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "v string")
    assert [r.v for r in sort_rows(df, ["v"]).collect()] == [None, "a", "b"]


def test_references_report_either_missing_dimension(spark):
    fact = spark.createDataFrame([(1, 1), (2, None), (9, 1)], "pk bigint, ck bigint")
    products = spark.createDataFrame([(1, "p1"), (2, "p2")], "pk bigint, name string")
    customers = spark.createDataFrame([(1, "c1")], "ck bigint, name string")
    out = check_references(fact, [(customers, "ck", "c_"), (products, "pk", "p_")])
    got = sorted((r.pk, r.ck, r.c_name, r.p_name) for r in out.collect())
    assert got == [(2, None, None, "p2"), (9, 1, "c1", None)]
    assert out.columns == ["pk", "ck", "c_ck", "c_name", "p_pk", "p_name"]
