"""Ranks without a single-partition window.

``rank()`` over an unpartitioned window sorts every row in one task.  Two
scalable forms are used instead:

* top-k with ties: each partition keeps its own best k distinct values
  (Spark's take-ordered), at most k values survive, and rows are matched
  against that bounded list with a broadcast join;
* full ranks: the counts per distinct value are range-partitioned by value,
  added up within each partition, and each partition's total is carried
  over to the partitions after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.session import new_work_dir


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str,
                    descending: bool = True) -> DataFrame:
    """Rows whose competition rank on ``value`` is at most ``k``.

    rank = 1 + number of rows with a strictly better value (larger when
    ``descending``).  Rows with a NULL value are not ranked.  Ties share a
    rank and are all kept, so more than k rows can come back.
    """
    ranked = df.filter(F.col(value).isNotNull())
    order = F.col(value).desc() if descending else F.col(value).asc()
    # At most k distinct values can have a rank <= k; their counts give the ranks.
    best = ranked.groupBy(value).agg(F.count(F.lit(1)).alias("__sl_n")).orderBy(order).limit(k)
    before = F.sum("__sl_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    cut = (best.withColumn(rank_name, (F.coalesce(before, F.lit(0)) + 1).cast("int"))
           .filter(F.col(rank_name) <= k)
           .select(F.col(value).alias("__sl_v"), rank_name))
    return (lookup_join(ranked, cut, [(value, "__sl_v")], "inner", small_rows=k)
            .drop("__sl_v"))


def count_strictly_before(df: DataFrame, value: str, name: str,
                          descending: bool = False) -> tuple[DataFrame, int]:
    """Add ``name`` = number of rows whose ``value`` sorts strictly before this row's.

    Ascending order counts smaller values; ``descending`` counts larger ones.
    Returns the DataFrame and the number of ranked (non-NULL) rows; rows
    with a NULL value are not ranked and get NULL.
    """
    hist = (df.filter(F.col(value).isNotNull())
            .groupBy(F.col(value).alias("__sl_v")).agg(F.count(F.lit(1)).alias("__sl_n")))
    order = F.col("__sl_v").desc() if descending else F.col("__sl_v").asc()
    stored, earlier, within, total = _running(hist, [order], "__sl_n", F.sum, lambda a, b: a + b)
    before = F.coalesce(earlier, F.lit(0)) + F.coalesce(within, F.lit(0))
    firsts = stored.select("__sl_v", before.cast("long").alias(name))
    return lookup_join(df, firsts, [(value, "__sl_v")], "left").drop("__sl_v"), int(total or 0)


def running_max_before(df: DataFrame, order: list[str], value: str, name: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the largest ``value`` over all rows strictly before this
    row in ``order`` (which must be unique per row); NULL for the first row."""
    cols = [F.col(c).asc_nulls_first() for c in order]
    stored, earlier, within, _ = _running(df, cols, value, F.max, max, num_partitions)
    return stored.withColumn(name, F.greatest(earlier, within)).drop("__sl_part")


def _running(df: DataFrame, order: list[Column], value: str, aggregate, combine, num_partitions: int | None = None):
    """A running aggregate over the whole table, computed without a single task.

    Rows are range-partitioned on ``order`` -- balanced by sampling, whatever
    the values -- and written once to the shared folder.  Returns the stored
    rows, the aggregate of all partitions before a row's own, that of the
    rows before it within its partition, and the aggregate of all rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "running")
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged.withColumn("__sl_part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    # One value per partition.
    totals = {r[0]: r[1] for r in stored.groupBy("__sl_part").agg(aggregate(value)).collect()}
    carried, running = [], None
    for part in range((max(totals) + 1) if totals else 1):
        carried.append(running)
        own = totals.get(part)
        if own is not None:
            running = own if running is None else combine(running, own)
    value_type = stored.schema[value].dataType
    earlier = F.element_at(F.array(*[F.lit(v).cast(value_type) for v in carried]), F.col("__sl_part") + 1)
    within = aggregate(value).over(Window.partitionBy("__sl_part").orderBy(*order)
                                   .rowsBetween(Window.unboundedPreceding, -1))
    # By ranges, each partition gets a task of its own; hashing its number could send several large ones to one task.
    return stored.repartitionByRange("__sl_part"), earlier, within, running
