"""The history of customer records as dated versions.

Each load is compared with the open versions, one row a customer.  Versions
that it ends are appended as a part of their own and never read again by
later loads, whose cost so depends on the customers, not on the history.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.schemas import SILVER
from starloom.session import new_work_dir
from starloom.sources.layers import LayerStore

HISTORY, OPEN = "customer_history", "open"
KEY = "cst_id"
#: A change in any of these opens a new version.
TRACKED = [c for c in SILVER["silver_customers"].names if c not in (KEY, "dwh_create_date")]


def read_customer_history(store: LayerStore) -> DataFrame:
    """All versions: the customer's columns, valid_from, and valid_to, which is NULL while the version is open."""
    return store.read("silver", HISTORY)


def merge_customers(store: LayerStore, customers: DataFrame, load_date: _dt.date) -> bool:
    """Merge a load of cleaned customers, one row each, into the history; return whether it changed.

    A version opens when a customer is new, has returned or has changed, and
    closes on the day before a load that changes or lacks the customer.
    NULL equals NULL.  Loads come in the order of their dates; one that is
    corrected on its own date replaces the versions that it opened.
    """
    spark, day = store.spark, F.lit(load_date).cast("date")
    fields = [KEY, *TRACKED]
    new = customers.select(F.struct(*fields).alias("new"))
    path = store.parts("silver", HISTORY).get(OPEN)
    old = (spark.read.parquet(path) if path else
           new.select("new.*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")).limit(0)).select(F.struct("*").alias("old"))
    both = old.join(new, F.col(f"old.{KEY}") == F.col(f"new.{KEY}"), "full")
    same = F.col("new").isNotNull() & F.col("old").isNotNull()
    for c in TRACKED:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))

    def version(source: str, start, end):
        return F.struct(*[F.col(f"{source}.{c}").alias(c) for c in fields], start.alias("valid_from"), end.cast("date").alias("valid_to"))

    kept = F.when(same, version("old", F.col("old.valid_from"), F.lit(None)))
    closed = F.when(~same & (F.col("old.valid_from") < day), version("old", F.col("old.valid_from"), F.date_sub(day, 1)))
    opened = F.when(~same & F.col("new").isNotNull(), version("new", day, F.lit(None)))
    work = new_work_dir(spark, "history")
    # A version that is taken back leaves a row without one, which still counts as a change.
    (both.select(~same, F.explode_outer(F.array_compact(F.array(kept, closed, opened))).alias("v"), F.col("old.valid_from").alias("before"))
     .toDF("changed", "v", "before").write.parquet(work))
    merged = spark.read.parquet(work)
    changed, ended, latest = merged.agg(F.count_if("changed"), F.count("v.valid_to"), F.max("before")).first()
    if latest and latest > load_date:
        raise ValueError(f"the history already holds a load of {latest}, after {load_date}")
    if path and not changed:
        return False
    versions = [store.write_version("silver", HISTORY, merged.where("v IS NOT NULL AND v.valid_to IS NULL").select("v.*"), part=OPEN)]
    if ended:
        versions.append(store.write_version("silver", HISTORY, merged.where("v.valid_to IS NOT NULL").select("v.*"),
                                            part=f"closed-{load_date}-{uuid.uuid4().hex[:8]}"))
    store.publish(versions)
    return True
