"""Properties: results do not depend on input partitioning, keys are exactly
1..N, and integer dates parse exactly like a plain calendar parse."""

from __future__ import annotations

import datetime as dt
import random

from starloom.functions import parse_int_date
from starloom.plans.model import SalesWarehouse
from starloom.sources.raw import read_feeds

AS_OF = dt.datetime(2025, 1, 1)


def _reference_parse(v):
    if v is None or v <= 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


def test_int_dates_match_calendar_parse(spark):
    rnd = random.Random(11)
    values = [None, 0, -1, 10000000, 99999999, 20240229, 20230229, 21000229, 20000229]
    values += [rnd.randint(19000101, 20501231) for _ in range(3000)]
    values += [rnd.randint(-99999999, 999999999) for _ in range(1000)]
    values += [y * 10000 + m * 100 + d for y in (1999, 2000, 2023, 2024) for m in range(0, 14) for d in (0, 1, 28, 29, 30, 31, 32)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: r.d for r in df.select("i", parse_int_date("v").alias("d")).collect()}
    assert got == {i: _reference_parse(v) for i, v in enumerate(values)}


def test_gold_does_not_depend_on_input_partitioning(spark, sf001):
    feeds = read_feeds(spark, sf001)
    shuffled = {name: df.repartition(5) for name, df in feeds.items()}
    a = SalesWarehouse(feeds, AS_OF).gold
    b = SalesWarehouse(shuffled, AS_OF).gold
    for left, right in ((a.dim_customers.df, b.dim_customers.df), (a.dim_products.df, b.dim_products.df)):
        rows_a, rows_b = sorted(map(tuple, left.collect()), key=str), sorted(map(tuple, right.collect()), key=str)
        assert rows_a == rows_b
        assert sorted(r[0] for r in rows_a) == list(range(1, len(rows_a) + 1))
    fact = lambda g: sorted(map(tuple, g.fact_sales.collect()), key=str)
    assert fact(a) == fact(b)
