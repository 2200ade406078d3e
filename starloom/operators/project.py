"""Projection helpers: rename and order columns, drop rows with missing keys,
trim text columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleanse import trim_spaces


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Discard rows where any key column is NULL (pushed down to the scan)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove ASCII spaces at both ends of the given columns; NULL stays NULL."""
    return df.withColumns({c: trim_spaces(c) for c in cols})
