"""Streaming ingest of the sales feed.

New feed files landing in a folder are read as a stream with the bronze
sales schema, cleaned with the same rules as the batch silver load, and
either appended to the silver sales table or folded into a daily sales
table.  Progress lives in the checkpoint folder, so a stopped job resumes
where it left off: the file source remembers which files it has read and
the file sink commits each micro-batch exactly once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.silver import silver_sales
from starloom.schemas import BRONZE, SALES
from starloom.session import LOAD_DATE


def read_sales_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 64) -> DataFrame:
    """The raw sales feed as a stream of Parquet files arriving in ``landing_dir``."""
    return (spark.readStream.schema(BRONZE[SALES])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def start_sales_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       as_of: _dt.datetime = LOAD_DATE, files_per_batch: int = 64,
                       available_now: bool = True) -> StreamingQuery:
    """Append cleaned sales lines to the Parquet table at ``table_dir``.

    Late lines with old order dates are cleaned and appended like any
    other: the cleaning is per line and keeps no state.  With
    ``available_now`` the query processes what has landed and stops.
    """
    cleaned = silver_sales(read_sales_stream(spark, landing_dir, files_per_batch), as_of)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The silver sales table written by :func:`start_sales_ingest` (committed batches only)."""
    return spark.read.parquet(table_dir)


DAILY_SCHEMA = "order_date date, total_lines bigint, total_sales bigint, total_quantity bigint"


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Per order day: cleaned lines, revenue and quantity (NULL days left out)."""
    return (cleaned.filter(F.col("sls_order_dt").isNotNull())
            .groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.sum("sls_sales").cast("long").alias("total_sales"),
                 F.sum("sls_quantity").cast("long").alias("total_quantity")))


def _upsert_days(table_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.select("order_date", "total_lines", "total_sales", "total_quantity")
        target = f"{table_dir.rstrip('/')}/batch={batch_id:012d}"
        # Each micro-batch writes the new totals of the days it touched into
        # its own folder; re-running a batch after a failure overwrites that
        # same folder, so a retry never counts twice.
        updated.write.mode("overwrite").parquet(target)
    return apply


def start_daily_sales(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      as_of: _dt.datetime = LOAD_DATE, files_per_batch: int = 64,
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-day totals up to date as sales lines stream in.

    The running totals per day are streaming state (one row per calendar
    day, so the state stays small); without a watermark a late line
    updates its own day, never a new one.  Each micro-batch emits the new
    totals of the days it changed.
    """
    cleaned = silver_sales(read_sales_stream(spark, landing_dir, files_per_batch), as_of)
    writer = (daily_totals(cleaned).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_upsert_days(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current daily totals: for each day, the totals of the latest batch that touched it."""
    batches = spark.read.parquet(table_dir)
    latest = Window.partitionBy("order_date").orderBy(F.col("batch").desc())
    return (batches.withColumn("__rn", F.row_number().over(latest)).filter(F.col("__rn") == 1)
            .select("order_date", "total_lines", "total_sales", "total_quantity"))
