"""Latest record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], newest: str | Column,
                   tiebreak: list[str | Column]) -> DataFrame:
    """Keep the whole newest row per key.

    ``newest`` sorts descending with NULL losing to any value; ``tiebreak``
    columns sort ascending, NULLs first, so the choice is deterministic.
    Filtering on ``row_number() == 1`` lets Spark insert a partial
    per-key limit before the shuffle, so a key holding a third of all rows
    still sends only one row per map task across the network.
    """
    newest_col = F.col(newest) if isinstance(newest, str) else newest
    ties = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(newest_col.desc_nulls_last(), *ties)
    rn = "__sl_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
