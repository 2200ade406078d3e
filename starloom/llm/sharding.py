"""Shards of limited size by extendible hashing.

A row's place is the leading bits of a hash of its key.  The directory holds
hash prefixes: a bucket whose rows exceed the byte limit splits on one more
bit, all others stay as they are, until every bucket fits.  The result
depends only on keys and sizes, so a job that runs again writes the same
shards, and a corpus that grows splits only the buckets that overflow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

#: Bits counted beyond those that equal shards would need.
SPARE_BITS = 5
HASH_BITS = 60


def _prefix(bits: Column, depth: int | Column) -> Column:
    """The first ``depth`` of HASH_BITS bits."""
    if isinstance(depth, int):
        return F.shiftright(bits, HASH_BITS - depth)
    return F.call_function("shiftright", bits, F.lit(HASH_BITS) - depth)


def _buckets(sizes: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """Directory entries (depth, prefix, shard_bytes, shard_rows) with depths from ``low`` to ``high``.

    ``sizes`` has bytes and row counts by prefix of ``high`` bits.  An entry
    fits the limit, or holds one row, or is still too large at ``high`` bits.
    """
    depth = F.col("depth")
    every = (sizes.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
             .groupBy("depth", F.call_function("shiftright", F.col("prefix"), F.lit(high) - depth).alias("prefix"))
             .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")))
    done = every.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (depth == high))
    # A bucket's parent split, or it would itself be the entry.
    parents = done.select((depth + 1).alias("depth"), F.explode(F.array(
        F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    return done.join(parents, ["depth", "prefix"], "left_anti")


def assign_shards(df: DataFrame, key: Sequence[str], size: Column, max_bytes: int) -> DataFrame:
    """Add ``row_bytes``, ``shard`` (hash prefix in binary digits), ``shard_bytes`` and ``oversized``.

    ``key`` names the columns that tell rows apart; ``size`` is a row's size
    in bytes, null counting as 0.  A shard is over the limit, and marked
    ``oversized``, only if it holds a single larger row or rows that share
    one key.  Null keys hash like any value.  Without rows there are no
    shards.  Columns already named like the added ones are replaced.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    ensure_checkpoint_dir(df.sparkSession)
    nulls = [F.col(f"`{c}`").isNull() for c in key]
    bits = F.call_function("shiftrightunsigned", F.xxhash64(*[F.col(f"`{c}`") for c in key], *nulls), F.lit(64 - HASH_BITS))
    added = ["row_bytes", "shard", "shard_bytes", "oversized"]
    kept = [c for c in df.columns if c not in added]
    # Lower-level names would clash with a caller's columns, so its row travels as one value.
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), bits.alias("bits"),
                     F.coalesce(size, F.lit(0)).cast("long").alias("bytes"))
    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    low, high = 0, min(HASH_BITS, SPARE_BITS + math.ceil(math.log2(max(1, total / max_bytes))))
    open_rows, directory = rows.select("bits", "bytes"), None
    while True:
        sizes = (open_rows.groupBy(_prefix(F.col("bits"), high).alias("prefix"))
                 .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
        found = _buckets(sizes, low, high, max_bytes).checkpoint()
        large = found.where((F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1))
        last = high == HASH_BITS or large.isEmpty()
        ready = found if last else found.join(large.select("depth", "prefix"), ["depth", "prefix"], "left_anti")
        directory = ready if directory is None else directory.union(ready)
        if last:
            break
        # Only buckets that are still too large are counted by more bits.
        open_rows = open_rows.join(large.select(F.col("prefix").alias("large")),
                                   _prefix(F.col("bits"), high) == F.col("large"), "left_semi")
        low, high = high + 1, min(HASH_BITS, high + SPARE_BITS + 1)
    depths = [r[0] for r in directory.select("depth").distinct().collect()]
    # A row meets the directory once for each depth in use, at most one of which is there.
    places = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("bits"), d).alias("prefix")) for d in sorted(depths)])
    return _with_shard(rows, directory, places, kept, max_bytes) if depths else _without_rows(df, kept)


def _with_shard(rows: DataFrame, directory: DataFrame, places: Column, kept: list[str], max_bytes: int) -> DataFrame:
    placed = (rows.withColumn("place", F.explode(places))
              .select("row", "bytes", "place.depth", "place.prefix").join(directory, ["depth", "prefix"]))
    digits = F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.greatest(F.col("depth"), F.lit(1)), "0")
    return placed.select(
        *[F.col("row").getField(c).alias(c) for c in kept], F.col("bytes").alias("row_bytes"),
        F.when(F.col("depth") == 0, "").otherwise(digits).alias("shard"),
        "shard_bytes", (F.col("shard_bytes") > max_bytes).alias("oversized"))


def _without_rows(df: DataFrame, kept: list[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("row_bytes"), F.lit("").alias("shard"),
                     F.lit(0).cast("long").alias("shard_bytes"), F.lit(False).alias("oversized"))


#: Text bytes of a training shard.
SHARD_BYTES = 32 << 20


def document_shards(spark, source_dir: str) -> DataFrame:
    """Every document's shard, with the sizes of both."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    sized = documents.select("doc_id", F.octet_length("text").alias("text_bytes"))
    return assign_shards(sized, ["doc_id"], F.col("text_bytes"), SHARD_BYTES).drop("text_bytes")
