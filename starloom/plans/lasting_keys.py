"""Surrogate keys that stay the same over all loads.

A dimension's own numbering starts afresh with each load.  The key map beside
it remembers the number of every business key ever seen, so that facts and
reports stored earlier keep pointing at the right rows.  A load adds a part
with its unseen keys to the map and never rewrites the rest.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import split_composite_key
from starloom.operators import lookup_join, ordinal_positions
from starloom.schemas import CUSTOMERS, PRODUCTS
from starloom.sources.layers import LayerStore


def key_map(store: LayerStore, dimension: str) -> DataFrame:
    """All business keys of a dimension (as text) with their surrogate key and the date of their first load."""
    table = f"{dimension}_keys"
    if not store.exists("gold", table):
        return store.spark.createDataFrame([], "business_key string, surrogate_key bigint, first_load date")
    return store.read("gold", table).select("business_key", "surrogate_key", "first_load")


def extend_key_map(store: LayerStore, dimension: str, keys: DataFrame, load_date: _dt.date) -> int:
    """Number the business keys in the single column of ``keys`` that the map lacks; return how many.

    They get the next free numbers in ascending order.  NULL is no key;
    strings compare exactly.  Numbers are never changed or given again.
    """
    known = key_map(store, dimension)
    key = keys.columns[0]
    unseen = (keys.where(F.col(key).isNotNull()).distinct().withColumn("business_key", F.col(key).cast("string"))
              .join(known, "business_key", "left_anti"))
    last = known.agg(F.coalesce(F.max("surrogate_key"), F.lit(0))).first()[0]
    numbered = ordinal_positions(unseen, [key], "surrogate_key", start=last + 1)
    if numbered.rows:
        rows = numbered.df.select("business_key", "surrogate_key", F.lit(load_date).cast("date").alias("first_load"))
        store.publish([store.write_version("gold", f"{dimension}_keys", rows, part=f"load-{load_date}-{uuid.uuid4().hex[:8]}")])
    return numbered.rows


def extend_dimension_keys(store: LayerStore, bronze: dict[str, DataFrame], load_date: _dt.date) -> dict[str, int]:
    """Number the new customers and products of a load: ids as numbers, product numbers byte by byte."""
    return {"customer": extend_key_map(store, "customer", bronze[CUSTOMERS].select("cst_id"), load_date),
            "product": extend_key_map(store, "product", bronze[PRODUCTS].select(split_composite_key("prd_key")[1].alias("prd_key")), load_date)}


def add_lasting_key(df: DataFrame, store: LayerStore, dimension: str, business_key: str, name: str) -> DataFrame:
    """Add the lasting surrogate key of ``business_key`` as ``name``; NULL for a key that no load held."""
    keys = key_map(store, dimension).select(F.col("business_key").alias("__business_key"), F.col("surrogate_key").alias(name))
    return (lookup_join(df.withColumn("__key_text", F.col(business_key).cast("string")), keys, [("__key_text", "__business_key")])
            .drop("__key_text", "__business_key"))
