"""Data-quality operators.

Each returns the offending rows (or values), so an empty result means
clean data.  A comparison with NULL is not a violation unless the rule
tests for NULL explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleanse import trim_spaces


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "duplicate_count") -> DataFrame:
    """Key values on more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def check_primary_key(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key values that are duplicated or NULL; all NULL keys form one group."""
    null_key = _any([F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter((F.col(count_name) > 1) | null_key))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of the columns; NULL counts as a value."""
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sort ascending on the columns, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def check_whitespace(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any column has a leading or trailing ASCII space."""
    return df.filter(_any([F.col(c) != trim_spaces(c) for c in cols]))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or negative; zero passes."""
    return df.filter(F.col(col).isNull() | (F.col(col) < 0))


def check_date_order(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows where any (earlier, later) pair is reversed; equal dates pass.

    Pairs sharing an earlier column are tested as ``earlier > least(later,
    ...)``: ``least`` skips NULLs, so this is true exactly when the earlier
    date follows some non-NULL later date -- the same as the OR of the
    comparisons -- while the earlier column's expression appears once.
    That keeps the generated filter small when the dates are computed
    columns that Catalyst inlines into the filter.
    """
    laters: dict[str, list[str]] = {}
    for a, b in pairs:
        laters.setdefault(a, []).append(b)
    conds = [F.col(a) > (F.col(bs[0]) if len(bs) == 1 else F.least(*[F.col(b) for b in bs]))
             for a, bs in laters.items()]
    return df.filter(_any(conds))


def implausible_int_date(c: Column, lo: int = 19000101, hi: int = 20500101) -> Column:
    """A raw ``yyyyMMdd`` value that is not positive, not 8 digits long, or outside
    ``lo..hi``.  Calendar validity is not tested; NULL is not implausible."""
    return (c <= 0) | (F.length(c.cast("string")) != 8) | (c < lo) | (c > hi)


def check_int_date(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Implausible raw integer dates, one row per offending row, 0 shown as NULL."""
    c = F.col(col)
    return df.filter(implausible_int_date(c, lo, hi)).select(F.nullif(c, F.lit(0)).alias(col))


def broken_measures(amount: str, qty: str, price: str) -> Column:
    """Amount differs from quantity times price, or any of the three is NULL or not positive."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return (a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
            | (a.cast("long") != q.cast("long") * p.cast("long")))


def check_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that break the rule, sorted."""
    return sort_rows(df.filter(broken_measures(amount, qty, price))
                     .select(amount, qty, price).distinct(), [amount, qty, price])


def check_date_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; NULL passes."""
    c = F.col(col)
    return df.filter((c < F.lit(lo)) | (c > F.lit(hi))).select(col).distinct()


def check_references(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Fact rows that miss any dimension, with every dimension's columns.

    ``dims`` holds ``(dimension, key, prefix)``: the fact's ``key`` column is
    looked up in the dimension's column of the same name, and the
    dimension's columns come back renamed with ``prefix``.
    """
    from starloom.operators.joins import lookup_join

    out = fact
    missing = []
    for dim, key, prefix in dims:
        renamed = dim.select(*[F.col(c).alias(prefix + c) for c in dim.columns])
        out = lookup_join(out, renamed, [(key, prefix + key)], "left")
        missing.append(F.col(prefix + key).isNull())
    return out.filter(_any(missing))
