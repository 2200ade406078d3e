"""Lookup joins that survive skew.

A fact table joins a lookup (dimension, version table, aggregate) on
equality keys.  Strategy, decided per join:

* the lookup side is measured; when it holds at most ``broadcast_max_bytes``
  it is broadcast, so the fact side is never shuffled and a hot key costs
  nothing;
* otherwise both sides shuffle on the keys plus a salt.  Keys that a small
  sample of the fact side shows to be hot are spread over as many tasks as
  bring each below ``hot_fraction`` of the rows, with the matching lookup
  rows copied to each; fact rows with a NULL key (which can never match) are
  spread the same way instead of landing in the one partition that NULL
  hashes to.  The salt is a hash of the row, so a task that runs again after
  a lost executor deals its rows out as before.

The hot-key list is bounded by ``1 / hot_fraction`` entries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest lookup, in bytes, that is broadcast; the session setting
# ``starloom.lookup.broadcastMaxBytes`` overrides it.  Lookups are projected to
# their key and the few attributes a join needs before they are measured.
DEFAULT_BROADCAST_BYTES = 128 << 20
BROADCAST_BYTES_SETTING = "starloom.lookup.broadcastMaxBytes"
_SALT = "__sl_salt"


def _pairs(on) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    return [(p, p) if isinstance(p, str) else (p[0], p[1]) for p in on]


def table_bytes(df: DataFrame, rows: int | None = None) -> int:
    """Size of a table in memory: 8 bytes a column and 16 a row, plus texts and nested values.

    With the number of ``rows`` known, a table of plain numbers and dates
    needs no job.
    """
    sizes = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.octet_length(df[field.name]))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(F.octet_length(F.to_json(F.struct(df[field.name]))))
    if rows is None or sizes:
        texts = F.sum(sum((F.coalesce(s, F.lit(0)).cast("long") for s in sizes), F.lit(0)))
        rows, extra = df.agg(F.count(F.lit(1)), F.coalesce(texts, F.lit(0))).first()
    else:
        extra = 0
    return rows * (16 + 8 * len(df.columns)) + extra


def hot_keys(df: DataFrame, keys: Sequence[str], hot_fraction: float = 0.01,
             sample_fraction: float = 0.01, seed: int = 17) -> list[tuple]:
    """Key values holding at least ``hot_fraction`` of a sample of ``df``.

    At most ``1 / hot_fraction`` values qualify, so the result is small.
    """
    shares = _hot_shares(df, keys, hot_fraction, sample_fraction, seed)
    return [key for key in shares if None not in key]


def _hot_shares(df: DataFrame, keys: Sequence[str], hot_fraction: float,
                sample_fraction: float = 0.01, seed: int = 17) -> dict[tuple, float]:
    """The hot keys' shares of a sample's rows, those with a NULL included."""
    sample = df.select(*keys).sample(fraction=sample_fraction, seed=seed)
    total = sample.count()
    if total == 0:
        return {}
    rows = sample.groupBy(*keys).count().filter(F.col("count") >= total * hot_fraction).collect()
    return {tuple(r)[:-1]: r["count"] / total for r in rows}


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                condition: Column | None = None, *,
                broadcast_max_bytes: int | None = None,
                small_rows: int | None = None,
                hot_fraction: float = 0.01,
                collation: str | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` (names, or (big, small) name pairs).

    Column names of the two sides must not clash except where a key has
    the same name on both sides, in which case the big side's copy is kept.
    ``condition`` adds a non-equality predicate over both sides' columns.
    ``how`` is ``left`` or ``inner``.  Keys compare byte for byte unless a
    ``collation`` is given, such as ``UTF8_LCASE_RTRIM`` to ignore case and
    trailing spaces; a collated key still plans as a hash join.
    """
    pairs = _pairs(on)
    same_named = [b for b, s in pairs if b == s]
    renamed = small
    for b in same_named:
        renamed = renamed.withColumnRenamed(b, f"__sl_r_{b}")
    rpairs = [(b, f"__sl_r_{b}" if b == s else s) for b, s in pairs]

    if broadcast_max_bytes is None:
        setting = big.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        broadcast_max_bytes = int(setting) if setting else DEFAULT_BROADCAST_BYTES

    def key(c: str) -> Column:
        return F.collate(F.col(c), collation) if collation else F.col(c)

    if table_bytes(small, small_rows) <= broadcast_max_bytes:
        cond = [key(b) == key(s) for b, s in rpairs]
        if condition is not None:
            cond.append(_rebind(condition, same_named))
        out = big.join(F.broadcast(renamed), _and(cond), how)
        return out.drop(*[s for b, s in rpairs if s.startswith("__sl_r_")])

    keys = [b for b, _ in rpairs]
    shares = _hot_shares(big, keys, hot_fraction)
    hot = [k for k in shares if None not in k]
    salt_buckets = math.ceil(max(shares.values(), default=hot_fraction) / hot_fraction)
    any_null = _or([F.col(k).isNull() for k in keys])
    if hot and not collation:
        is_hot_big = _or([_and([F.col(k) == F.lit(v) for k, v in zip(keys, vals)]) for vals in hot])
        is_hot_small = _or([_and([F.col(s) == F.lit(v) for (_, s), v in zip(rpairs, vals)])
                            for vals in hot])
    else:
        is_hot_big = is_hot_small = F.lit(False)
    spread = F.pmod(F.xxhash64(*[big[c] for c in big.columns]), F.lit(salt_buckets))
    salted_big = big.withColumn(_SALT, F.when(any_null | is_hot_big, spread).otherwise(F.lit(0)).cast("int"))
    salts = F.when(is_hot_small, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = renamed.withColumn(_SALT + "_r", F.explode(salts))
    cond = [key(b) == key(s) for b, s in rpairs] + [F.col(_SALT) == F.col(_SALT + "_r")]
    if condition is not None:
        cond.append(_rebind(condition, same_named))
    out = salted_big.join(salted_small, _and(cond), how)
    return out.drop(_SALT, _SALT + "_r", *[s for b, s in rpairs if s.startswith("__sl_r_")])


def _rebind(condition: Column, same_named: list[str]) -> Column:
    if same_named:
        raise ValueError("a join condition may only reference distinctly named columns")
    return condition


def _and(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def _or(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def enrich(df: DataFrame, lookups: list[tuple[DataFrame, object]], **kwargs) -> DataFrame:
    """Add attributes from each lookup with a left join, keeping unmatched rows.

    Each entry is ``(lookup, on)``.  Duplicate lookup keys multiply rows.
    """
    out = df
    for lookup, on in lookups:
        out = lookup_join(out, lookup, on, "left", **kwargs)
    return out


def resolve_keys(fact: DataFrame, dim: DataFrame, on: tuple[str, str], surrogate: str,
                 **kwargs) -> DataFrame:
    """Swap a business key for the dimension's surrogate key.

    ``on`` is ``(fact business key, dimension natural key)``.  No match gives
    a NULL key; a NULL business key never matches; duplicate natural keys
    multiply the fact row.  The business key column is kept for the caller
    to drop or project away.
    """
    fact_key, dim_key = on
    lookup = dim.select(F.col(dim_key).alias("__sl_nk"), F.col(surrogate))
    return lookup_join(fact, lookup, [(fact_key, "__sl_nk")], "left", **kwargs).drop("__sl_nk")
