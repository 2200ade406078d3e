"""Near-duplicate vectors by random-hyperplane hashing and exact cosine.

Each table cuts space by a few random hyperplanes, and the signs of a
vector's products with them name its bucket.  Vectors that meet in a bucket
are compared exactly.  A pair counts in the first table that it meets in, so
links are counted once without listing pairs.  The number of hyperplanes
follows the number of vectors, and the number of tables keeps the chance of
missing a pair at the threshold below MISS_CHANCE.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import block_pairs, spanning_links
from starloom.operators.components import connected_components
from starloom.session import ensure_checkpoint_dir

MISS_CHANCE = 1e-5
#: Vectors that share a label, per bucket, if they were spread evenly.
BUCKET_ROWS = 100
#: Rows of a bucket compared with each other in one task; larger buckets are compared block by block.
BLOCK_ROWS = 1500


def hash_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes per table, and tables, for this many vectors."""
    planes = min(30, max(4, math.ceil(math.log2(max(1, rows / BUCKET_ROWS)))))
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MISS_CHANCE) / math.log(1 - meet))


def _buckets(planes: int, tables: int):
    """Each vector's bucket in every table."""
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            out: list = [None] * len(vectors)
            sizes = np.diff(vectors.offsets.to_numpy())
            values = vectors.values.to_numpy(zero_copy_only=False).astype(float)
            starts = vectors.offsets.to_numpy()[:-1]
            for size in np.unique(sizes):  # vectors of other sizes have other hyperplanes
                rows = np.flatnonzero(sizes == size)
                normals = np.random.RandomState(11 + int(size)).normal(size=(int(size), tables * planes))
                sides = values[starts[rows][:, None] + np.arange(size)] @ normals > 0
                names = sides.reshape(len(rows), tables, planes) @ (1 << np.arange(planes))
                for row, name in zip(rows, names.tolist()):
                    out[row] = name
            yield pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(find, "array<int>")


def _compare(threshold: float):
    """Links within a block, or between its two halves: how many each vector has, and one path among them."""
    def links(rows: pa.Table) -> pa.Table:
        ids, copies, half = (rows[c].to_numpy() for c in ("rep", "copies", "half"))
        table = rows["place"][0].as_py()
        x = np.array(rows["vector"].to_pylist(), float)
        names = np.array(rows["names"].to_pylist())
        length = np.sqrt((x * x).sum(axis=1))
        linked = x @ x.T / np.outer(length, length) >= threshold
        np.fill_diagonal(linked, False)
        if rows["first"][0] != rows["second"][0]:
            linked &= half[:, None] != half[None, :]
        path = spanning_links(ids, linked)
        for earlier in range(table):
            linked &= names[:, None, earlier] != names[None, :, earlier]
        counts = linked @ copies
        found = np.flatnonzero(counts)
        own = pa.table({"src": ids[found], "dst": pa.nulls(len(found), pa.int64()), "links": counts[found]})
        return pa.concat_tables([own, path.append_column("links", pa.array(np.zeros(len(path), np.int64)))])

    return links


def near_duplicates(df: DataFrame, threshold: float = 0.98, vector_id: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine, in double
    precision, reaches the threshold.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable by links,
    and ``kept`` marks the vector that has that id.  A vector that is null,
    empty, zero or holds null or non-finite components, or whose label is
    null, links with nothing.  Vectors of different sizes don't link.  Rows
    that share an id count once, as the first by label and vector.
    """
    ensure_checkpoint_dir(df.sparkSession)
    given = (df.groupBy(F.col(vector_id).alias("id"))
             .agg(F.min(F.struct(F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))).alias("v"))
             .select("id", "v.*"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = given.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + 0.0)))
    # Exact copies are one vector with a weight.
    distinct = (rows.where("vector IS NOT NULL").groupBy("label", "vector")
                .agg(F.min("id").alias("rep"), F.count("*").alias("copies")).checkpoint())
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, tables = hash_plan(most, threshold)
    hashed = distinct.withColumn("names", _buckets(planes, tables)(F.col("vector")))
    key = ["label", "place", "name"]
    in_tables = hashed.select("rep", "copies", "label", "vector", "names", F.posexplode("names").alias("place", "name"))
    large = (hashed.select("label", F.posexplode("names").alias("place", "name"))
             .groupBy(key).count().where(F.col("count") > BLOCK_ROWS)
             .select(*key, F.ceil(F.col("count") / (BLOCK_ROWS / 2)).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    blocks = (in_tables.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("pair", F.explode(block_pairs(block, F.col("blocks")))).select("*", "pair.*").drop("pair", "blocks"))
    found = (blocks.groupBy(*key, "first", "second", F.size("vector").alias("size"))
             .applyInArrow(_compare(threshold), "src long, dst long, links long").checkpoint())
    parts = connected_components(found.where("dst IS NOT NULL").select("src", "dst"))
    links = found.groupBy(F.col("src").alias("rep")).agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "rep", "left").join(parts.withColumnRenamed("id", "rep"), "rep", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component")))
    out = rows.join(classes, ["label", "vector"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(vector_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_duplicates(spark, source_dir: str) -> DataFrame:
    """Every embedding's links and component among those with its label."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
