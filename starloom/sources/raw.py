"""Access to the raw feed tables as delivered (one Parquet table per feed)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import BRONZE, FEED_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _declared(df: DataFrame, name: str) -> list[Column]:
    return [df[f.name].cast(f.dataType).alias(f.name) for f in BRONZE[name].fields]


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed table, projected to its declared bronze columns.

    Filters and column selections applied later reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*_declared(df, name))


# Rows that one task sorts and writes when a feed is put in row order.
ROWS_PER_TASK = 1_000_000
_FILE = "__file"


@dataclass(frozen=True)
class NumberedFeed:
    """A raw feed whose column ``number`` counts its rows, by file name and position in the file."""

    df: DataFrame
    number: str
    files: list[tuple[str, int, int]]  # name, number of the first row and of the row after the last

    @property
    def rows(self) -> int:
        return self.files[-1][2] - self.files[0][1] if self.files else 0

    def between(self, start: int, end: int) -> DataFrame:
        """The rows numbered from ``start`` up to but not including ``end``; files without any aren't read."""
        files = [name for name, first, after in self.files if first < end and after > start]
        return self.df.where(F.col(_FILE).isin(files) & (F.col(self.number) >= start) & (F.col(self.number) < end)).drop(_FILE)

    def in_order(self, df: DataFrame, rows: int) -> DataFrame:
        """Sort ``df``, that many rows with their number, over as many tasks as it needs."""
        return df.repartitionByRange(max(math.ceil(rows / ROWS_PER_TASK), 1), self.number).sortWithinPartitions(self.number)


def number_feed(spark: SparkSession, source_dir: str, name: str, number: str, start: int = 0) -> NumberedFeed:
    """Number the rows of a raw feed where they are: only the files' row counts are brought together."""
    df = spark.read.parquet(table_path(source_dir, name))
    file = F.col("_metadata.file_path").alias(_FILE)
    files = []
    for path, rows in sorted(tuple(r) for r in df.groupBy(file).count().collect()):  # one row a file
        files.append((path, start, start + rows))
        start += rows
    firsts = spark.createDataFrame([f[:2] for f in files], "__name string, __first bigint")
    rows = df.select(*_declared(df, name), file, F.col("_metadata.row_index").alias("__at"))
    numbered = rows.join(F.broadcast(firsts), F.col(_FILE) == F.col("__name")).withColumn(number, F.col("__first") + F.col("__at"))
    return NumberedFeed(numbered.drop("__name", "__first", "__at"), number, files)


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw feeds, keyed by table name."""
    return {name: read_feed(spark, source_dir, name) for name in FEED_TABLES}


def feeds_state(spark: SparkSession, source_dir: str) -> tuple:
    """Number of the feeds' files and a digest of their names, sizes and times, without reading them."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(source_dir, name) for name in FEED_TABLES]))
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(digest)).first())
