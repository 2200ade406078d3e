"""Streaming ingest equals the batch cleaning, across a stop and restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans.silver import silver_sales
from starloom.schemas import BRONZE, SALES
from starloom.session import new_work_dir
from starloom.streaming import sales as streaming

AS_OF = dt.datetime(2025, 1, 1)


def _lines(n, start):
    # Made-up sales lines; every fifth is backdated and every seventh repeats.
    rows = []
    for i in range(start, start + n):
        day = 20200101 + (i % 28) if i % 5 else 20190105
        rows.append((f"SO{i // 3}", f"P-{i % 11}", i % 13, day, day + 3, day + 9,
                     None if i % 17 == 0 else 10 * (i % 4), i % 4, 10))
        if i % 7 == 0:
            rows.append(rows[-1])
    return rows


def _land(spark, landing, rows, files):
    spark.createDataFrame(rows, BRONZE[SALES]).repartition(files).write.mode("append").parquet(landing)


def test_ingest_and_daily_totals_survive_restart(spark):
    work = new_work_dir(spark, "stream-test")
    first, second = _lines(120, 0), _lines(90, 120)
    landing = f"{work}/landing"
    _land(spark, landing, first, 3)
    q1 = streaming.start_sales_ingest(spark, landing, f"{work}/silver", f"{work}/ck1", AS_OF, files_per_batch=1)
    q2 = streaming.start_daily_sales(spark, landing, f"{work}/daily", f"{work}/ck2", AS_OF, files_per_batch=1)
    q1.awaitTermination()
    q2.awaitTermination()
    _land(spark, landing, second, 2)
    streaming.start_sales_ingest(spark, landing, f"{work}/silver", f"{work}/ck1", AS_OF,
                                 files_per_batch=1).awaitTermination()
    streaming.start_daily_sales(spark, landing, f"{work}/daily", f"{work}/ck2", AS_OF,
                                files_per_batch=1).awaitTermination()

    batch = silver_sales(spark.createDataFrame(first + second, BRONZE[SALES]), AS_OF)
    got = streaming.read_ingested_sales(spark, f"{work}/silver")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)

    daily = streaming.read_daily_sales(spark, f"{work}/daily")
    expected = streaming.daily_totals(batch)
    assert sorted(map(tuple, daily.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    backdated = daily.filter(F.col("order_date") == F.lit(dt.date(2019, 1, 5))).collect()
    assert len(backdated) == 1
