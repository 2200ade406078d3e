"""Daily sales that are closed for good while the sales stream moves on.

A day closes once a line more than ``PATIENCE_DAYS`` newer has arrived.  Its
totals are then written once and dropped from the running state; lines that
come for it later go to a table of corrections.  Whether a line is late
depends on the lines before it alone, not on how they were cut into batches,
so each batch works out the newest date before every line.

A batch writes to folders of its own, the running state last.  Readers and
later batches only count batches with a state, so a batch that is stopped
and run again leaves no trace of its first attempt.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators import running_max_before
from starloom.plans.silver import silver_sales
from starloom.schemas import BRONZE, SALES
from starloom.session import LOAD_DATE

PATIENCE_DAYS = 31
_TOTALS = "order_date date, lines bigint, sales bigint, quantity bigint"
#: The running state: a row for each open day, and one without a date that holds the newest date so far.
_STATE = f"{_TOTALS}, newest date, batch bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _last_state(spark: SparkSession, table_dir: str, before: int | None = None) -> tuple[int, DataFrame]:
    """The last finished batch (before the given one), and its state."""
    states = _read(spark, f"{table_dir}/open", _STATE)
    finished = states if before is None else states.where(F.col("batch") < before)
    last = finished.agg(F.max("batch")).first()[0]
    return (-1 if last is None else last), states.where(F.col("batch") == (-1 if last is None else last))


def _close_days(table_dir: str, as_of: _dt.datetime):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, state = _last_state(spark, table_dir, batch_id)
        newest = state.agg(F.max("newest")).first()[0]
        # Dates after the load date are errors of the source, which close no day.
        dated = batch.where("sls_order_dt IS NOT NULL").withColumn(
            "__counts", F.when(F.col("sls_order_dt") <= F.lit(as_of.date()), F.col("sls_order_dt")))
        lines = running_max_before(dated, ["__file", "__row"], "__counts", "__before")
        lines = lines.withColumn("__late", F.coalesce(F.col("sls_order_dt") < F.date_sub(
            F.greatest("__before", F.lit(newest).cast("date")), PATIENCE_DAYS), F.lit(False)))
        newest = max((d for d in (newest, lines.agg(F.max("__counts")).first()[0]) if d), default=None)

        def write(df: DataFrame, part: str) -> None:
            df.write.mode("overwrite").parquet(f"{table_dir}/{part}/batch={batch_id}")

        write(lines.where("__late").drop("__late", "__before", "__counts", "__file", "__row"), "corrections")
        totals = (lines.where("NOT __late").select(F.col("sls_order_dt").alias("order_date"), F.lit(1).alias("lines"),
                                                   F.col("sls_sales").alias("sales"), F.col("sls_quantity").alias("quantity"))
                  .union(state.where("order_date IS NOT NULL").select("order_date", "lines", "sales", "quantity"))
                  .groupBy("order_date").agg(*[F.sum(c).cast("long").alias(c) for c in ("lines", "sales", "quantity")]))
        closed = F.coalesce(F.col("order_date") < F.date_sub(F.lit(newest).cast("date"), PATIENCE_DAYS), F.lit(False))
        write(totals.where(closed), "final")
        mark = spark.createDataFrame([(None, None, None, None, newest)], f"{_TOTALS}, newest date")
        write(totals.where(~closed).withColumn("newest", F.lit(None).cast("date")).union(mark), "open")
    return apply


def start_daily_close(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      as_of: _dt.datetime = LOAD_DATE, files_per_batch: int = 64, available_now: bool = True) -> StreamingQuery:
    """Close each day's sales as lines arrive in ``landing_dir``; files arrive in the order of their names."""
    raw = (spark.readStream.schema(BRONZE[SALES]).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
           .parquet(landing_dir).select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")))
    writer = (raw.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: _close_days(table_dir.rstrip("/"), as_of)(silver_sales(batch, as_of, keep=[F.col("__file"), F.col("__row")]), batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_final_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Closed days with their final totals."""
    last, _ = _last_state(spark, table_dir)
    return _read(spark, f"{table_dir}/final", f"{_TOTALS}, batch bigint").where(F.col("batch") <= last).drop("batch")


def read_corrections(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned lines that came after their day had closed."""
    last, _ = _last_state(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/corrections").where(F.col("batch") <= last).drop("batch")


def daily_sales_with_corrections(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per day: the totals of the lines in time, final or still open, and those of the late lines."""
    _, state = _last_state(spark, table_dir)
    names = ("lines", "sales", "quantity")
    in_time = read_final_days(spark, table_dir).union(state.where("order_date IS NOT NULL").select("order_date", *names))
    late = read_corrections(spark, table_dir).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count("*").alias("late_lines"), F.sum("sls_sales").cast("long").alias("late_sales"), F.sum("sls_quantity").cast("long").alias("late_quantity"))
    return (in_time.withColumnsRenamed({n: f"final_{n}" for n in names}).join(late, "order_date", "full")
            .fillna(0, ["final_lines", "late_lines"]))
