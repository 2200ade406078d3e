"""Gap-free global numbering at scale.

``row_number()`` over a window with no partition sends every row to one
task.  Instead rows are range-partitioned on the order, sorted within each
partition and tagged with their partition and position; that result is
written once as Parquet to the shared folder so the sampled range bounds
are fixed (and later lookups read only the columns they need), and the
per-partition counts (one small row per partition) give each partition
its offset.  The numbering then needs no further shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import new_work_dir

_PART = "__sl_part"
_POS = "__sl_pos"
_TIE = "__sl_tie"


@dataclass(frozen=True)
class Numbered:
    """A numbered, materialized DataFrame and its exact row count."""

    df: DataFrame
    rows: int


def _as_order(cols) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def ordinal_positions(df: DataFrame, order, name: str, start: int = 0,
                      num_partitions: int | None = None) -> Numbered:
    """Number all rows ``start .. start+N-1`` in ``order``, without gaps.

    ``order`` holds column names (ascending, NULLs first) or sort
    expressions.  Rows equal on every order column are told apart by a hash
    of all their columns, so a key shared by a third of all rows still splits
    over several range partitions.  The hash follows from the row alone: a
    task that runs again after a lost executor deals its rows out as before.
    """
    spark = df.sparkSession
    ordered = _as_order(order) + [F.col(_TIE).asc()]
    path = new_work_dir(spark, "numbered")
    tagged = df.withColumn(_TIE, F.xxhash64(*[df[c] for c in df.columns]))
    # Without an explicit count, adaptive execution may merge neighbouring
    # range partitions to its advisory size; merging keeps the order.
    ranged = (tagged.repartitionByRange(num_partitions, *ordered) if num_partitions
              else tagged.repartitionByRange(*ordered))
    (ranged
     .sortWithinPartitions(*ordered)
     .withColumn(_PART, F.spark_partition_id())
     .withColumn(_POS, F.monotonically_increasing_id())
     .write.parquet(path))
    stored = spark.read.parquet(path)
    # One row per partition: a bounded result, safe to bring to the driver.
    counts = {r[0]: r[1] for r in stored.groupBy(_PART).count().collect()}
    size = (max(counts) + 1) if counts else 1
    offsets, running = [], start
    for part in range(size):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = (stored.withColumn(name, (offset + local).cast("long"))
                .drop(_TIE, _PART, _POS))
    return Numbered(numbered, running - start)


def surrogate_keys(df: DataFrame, order, name: str) -> Numbered:
    """Add ``name`` numbering all rows 1..N in ``order`` (a global row number)."""
    numbered = ordinal_positions(df, order, name, start=1)
    return Numbered(numbered.df.select(name, *df.columns), numbered.rows)
