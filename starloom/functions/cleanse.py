"""String cleansing rules.

All functions take and return ``Column`` objects so they compose inside a
single ``select`` and stay within whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove ASCII spaces (U+0020) at both ends; tabs and no-break spaces stay.

    NULL stays NULL.  This is Spark's ``trim``, which only strips U+0020.
    """
    return F.trim(_col(c))


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    """Map trimmed, upper-cased codes to labels, many codes to one label.

    Anything not in ``mapping`` -- NULL, blank, full words not listed --
    decodes to ``default``.
    """
    code = F.upper(trim_spaces(c))
    by_label: dict[str, list[str]] = {}
    for key, label in mapping.items():
        by_label.setdefault(label, []).append(key)
    expr = None
    for label, keys in by_label.items():
        cond = code.isin(keys)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def standardize_values(c: ColumnOrName, aliases: Mapping[str, str], blank: str) -> Column:
    """Expand known aliases and pass other values through trimmed.

    Aliases match the trimmed value without regard to case.  NULL, or a
    value that is empty after trimming, gives ``blank``.  Unlike
    :func:`decode_codes`, unknown values are kept (trimmed, case unchanged).
    """
    trimmed = trim_spaces(c)
    code = F.upper(trimmed)
    expr = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(blank))
    by_label: dict[str, list[str]] = {}
    for key, label in aliases.items():
        by_label.setdefault(label, []).append(key)
    for label, keys in by_label.items():
        expr = expr.when(code.isin(keys), F.lit(label))
    return expr.otherwise(trimmed)


def split_composite_key(c: ColumnOrName, head_length: int = 5, sep: str = "-",
                        head_sep: str = "_") -> tuple[Column, Column]:
    """Cut a fixed-position key into (category, product).

    Characters ``1..head_length`` are the category, with every ``sep``
    replaced by ``head_sep``; the character after it is dropped; the rest
    (empty when the key is shorter) is the product.  NULL gives (NULL, NULL).
    """
    col = _col(c)
    head = F.replace(F.substring(col, 1, head_length), F.lit(sep), F.lit(head_sep))
    tail = F.substr(col, F.lit(head_length + 2))
    return head, tail


def fill_nulls(c: ColumnOrName, default) -> Column:
    """NULL becomes ``default``; every other value, negative ones included, is kept."""
    return F.coalesce(_col(c), F.lit(default))


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched without regard to case."""
    col = _col(c)
    return (F.when(F.upper(col).startswith(prefix.upper()), F.substr(col, F.lit(len(prefix) + 1)))
            .otherwise(col))


def remove_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, unknown: str) -> Column:
    """The primary value unless it is ``unknown`` or NULL, then the fallback, then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
