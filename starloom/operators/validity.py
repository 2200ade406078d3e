"""Validity intervals of versioned rows, and values of neighbouring rows.

Neighbour values (the next or previous row of the same key in a given
order) are what ``lead`` and ``lag`` compute over a window partitioned by
the key, which holds a key's whole group in one task.  Here the rows are
range-partitioned by key and order instead, so a group of any size splits
over several tasks, and each partition is handed the rows just outside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_work_dir

_PART = "__nb_part"


def with_neighbours(df: DataFrame, keys: list[str], order: list[str],
                    take: dict[str, tuple[str, int]]) -> DataFrame:
    """Add columns holding values of neighbouring rows within each key group.

    ``take`` maps a new column name to ``(source column, offset)``: offset
    +1 is the next row, -1 the previous one, in ``order`` (ascending, NULLs
    first), which should tell the rows of a key apart.  Rows without such a
    neighbour get NULL.
    """
    if any(offset not in (1, -1) for _, offset in take.values()):
        raise ValueError("a neighbour's offset is 1 or -1")
    spark = df.sparkSession
    ordered = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    path = new_work_dir(spark, "neighbours")
    df.repartitionByRange(*ordered).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    row = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
                   *[F.col(c).alias(f"v{i}") for i, (c, _) in enumerate(take.values())])
    place = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate([*keys, *order])])
    # One row per partition: its outermost rows, handed to the partitions beside it.
    ends = stored.groupBy(_PART).agg(F.min_by(row, place).alias("first"), F.max_by(row, place).alias("last"))
    parts = sorted(r[0] for r in ends.select(_PART).collect())
    beside = spark.createDataFrame(list(zip(parts, [*parts[1:], None], [None, *parts[:-1]])),
                                   f"{_PART} int, after int, before int")
    edges = (beside.join(ends.select(F.col(_PART).alias("after"), F.col("first").alias("__nb_after")), "after", "left")
             .join(ends.select(F.col(_PART).alias("before"), F.col("last").alias("__nb_before")), "before", "left")
             .drop("after", "before"))
    within = Window.partitionBy(_PART).orderBy(*ordered)
    out = (stored.join(F.broadcast(edges), _PART)
           .withColumn("__nb_after", F.coalesce(F.lead(row).over(within), "__nb_after"))
           .withColumn("__nb_before", F.coalesce(F.lag(row).over(within), "__nb_before")))
    found = []
    for i, (name, (_, offset)) in enumerate(take.items()):
        other = F.col("__nb_after" if offset > 0 else "__nb_before")
        same_key = F.lit(True)
        for j, k in enumerate(keys):
            same_key = same_key & F.col(k).eqNullSafe(other[f"k{j}"])
        found.append(F.when(same_key, other[f"v{i}"]).alias(name))
    return out.select(*df.columns, *found)


def close_validity(df: DataFrame, keys: list[str], start: str, tiebreak: list[str],
                   end: str) -> DataFrame:
    """Set ``end`` to the day before the next version's start.

    Versions of one key are ordered by ``start`` ascending (NULLs first),
    then ``tiebreak``.  The last version, or one followed by a NULL start,
    stays open (NULL end).  The result is a date.
    """
    out = with_neighbours(df, keys, [start, *tiebreak], {"__next_start": (start, 1)})
    return (out.withColumn(end, F.date_sub(F.col("__next_start").cast("date"), 1))
            .drop("__next_start"))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows whose validity is still open."""
    return df.filter(F.col(end).isNull())


def valid_on(date: Column, start: Column, end: Column) -> Column:
    """``date`` lies in the closed range [start, end]; a NULL end is open.

    NULL dates or starts never match.
    """
    return (date >= start) & (end.isNull() | (date <= end))
