"""The last known record at a row's time.

Rows and records are sorted together by key and time over range partitions,
and each row takes the last record before it.  What a partition begins with
is carried over from the partitions before, so the rows of one key may fill
any number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_work_dir


def last_known(df: DataFrame, records: DataFrame, on: tuple[str, str], at: tuple[str, str], name: str) -> DataFrame:
    """Add ``name``, the latest record of the row's key at or before the row's time, as a struct.

    ``on`` and ``at`` name the key and the time, in the rows and in the
    records, which have one row for each key and time.  Rows without such a
    record, or with a NULL key or time, get NULL; no row is lost or doubled.
    """
    spark = df.sparkSession
    known = records.where(F.col(on[1]).isNotNull() & F.col(at[1]).isNotNull())
    record, row = F.struct(*[records[c] for c in records.columns]), F.struct(*[df[c] for c in df.columns])
    kinds = {kind.name: kind.dataType for kind in df.select(row.alias("row")).schema.fields + known.select(record.alias("record")).schema.fields}
    events = known.select(F.col(on[1]).alias("key"), F.col(at[1]).alias("at"), F.lit(0).alias("late"), F.lit(0).cast("long").alias("tie"),
                          F.lit(None).cast(kinds["row"]).alias("row"), record.alias("record")).union(
        # Equal rows may be told apart by nothing; a hash spreads the different ones of one key and time.
        df.select(F.col(on[0]), F.col(at[0]), F.lit(1), F.xxhash64(*df.columns), row, F.lit(None).cast(kinds["record"])))
    order, path = ["key", "at", "late", "tie"], new_work_dir(spark, "last-known")
    events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    # One row per partition that has a record: its last one, for the partitions up to the next such.
    last = stored.where("late = 0").groupBy("part").agg(F.max_by("record", F.struct("key", "at")).alias("carried"))
    filled = sorted(r["part"] for r in last.select("part").collect())
    parts = sorted(r["part"] for r in stored.select("part").distinct().collect())
    before = spark.createDataFrame([(p, max((f for f in filled if f < p), default=None)) for p in parts], "part int, source int")
    carried = before.join(last.withColumnRenamed("part", "source"), "source", "left").select("part", "carried")
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (stored.join(F.broadcast(carried), "part")
             .withColumn("found", F.coalesce(F.last("record", ignorenulls=True).over(within), "carried")).where("late = 1"))
    same = (F.col("key") == F.col("found")[on[1]]) & F.col("at").isNotNull()
    return found.select("row.*", F.when(same, F.col("found")).alias(name))
