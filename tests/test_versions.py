"""Product versions, latest-record dedup and the dimension edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.plans.gold import dim_customers, dim_products, fact_sales
from starloom.plans.silver import (
    silver_categories, silver_customers, silver_demographics, silver_locations, silver_products,
    silver_sales,
)
from starloom.schemas import BRONZE, CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from starloom.sources.raw import read_feeds

AS_OF = dt.datetime(2025, 1, 1)
D = dt.datetime

# prd_id, raw key, start -> expected end (the feed's own end is ignored)
VERSION_CASES = [
    (1, "AA-BB-P-1", D(2020, 1, 1), dt.date(2020, 12, 31)),
    (2, "AA-BB-P-1", D(2021, 1, 1), None),
    (3, "AA-BB-P-2", D(2020, 1, 1), dt.date(2019, 12, 31)),
    (4, "AA-BB-P-2", D(2020, 1, 1), None),
    (5, "AA-BB-P-3", D(2020, 1, 1), None),
    (6, "CC-DD-P-3", D(2021, 6, 1, 10, 30), None),
    (7, "AA-BB-P-4", None, None),
    (8, "AA-BB-P-4", None, dt.date(2020, 2, 29)),
    (9, "AA-BB-P-4", D(2020, 3, 1), None),
]


def _products(spark):
    rows = [(i, k, f"name {i}", 10, "M", s, D(1999, 1, 1)) for i, k, s, _ in VERSION_CASES]
    return spark.createDataFrame(rows, BRONZE[PRODUCTS])


def test_version_end_dates(spark):
    got = {r.prd_id: r.prd_end_dt for r in silver_products(_products(spark), AS_OF).collect()}
    assert got == {i: e for i, _, _, e in VERSION_CASES}


def test_version_key_split_and_start_date(spark):
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_start_dt)
           for r in silver_products(_products(spark), AS_OF).collect()}
    assert got[6] == ("CC_DD", "P-3", dt.date(2021, 6, 1))
    assert got[1] == ("AA_BB", "P-1", dt.date(2020, 1, 1))


def test_product_dimension_keeps_two_current_versions(spark):
    cats = spark.createDataFrame([("AA_BB", "Bikes", "Road", "Yes")], BRONZE[CATEGORIES])
    dim = dim_products(silver_products(_products(spark), AS_OF), silver_categories(cats, AS_OF))
    rows = dim.df.orderBy("product_key").collect()
    assert [r.product_id for r in rows] == [7, 4, 5, 9, 2, 6]
    assert [r.product_key for r in rows] == list(range(1, 7))
    p3 = [r for r in rows if r.product_number == "P-3"]
    assert len(p3) == 2 and {r.category for r in p3} == {"Bikes", None}


def _customers(spark, rows):
    return spark.createDataFrame(rows, BRONZE[CUSTOMERS])


def test_latest_customer_record_wins(spark):
    rows = [(1, "CU1", "Old", "A", "M", "M", dt.date(2020, 1, 1)),
            (1, "CU1", "New", "A", "M", "M", dt.date(2021, 1, 1)),
            (1, "CU1", "Null", "A", "M", "M", None),
            (None, "CU9", "NoId", "B", "S", "F", dt.date(2022, 1, 1)),
            (2, "CU2", "Zed", "B", "S", "F", dt.date(2022, 1, 1)),
            (2, "CU2", "Amy", "B", "S", "F", dt.date(2022, 1, 1))]
    got = {r.cst_id: r.cst_firstname for r in silver_customers(_customers(spark, rows), AS_OF).collect()}
    assert got == {1: "New", 2: "Amy"}


def test_customer_dimension_joins(spark):
    customers = silver_customers(_customers(spark, [
        (1, "CU1", " Ann ", "Lee ", " m ", "n/a", dt.date(2020, 1, 1)),
        (2, "CU2", "Bo", "Ng", "S", "M", dt.date(2020, 1, 1))]), AS_OF)
    demo = silver_demographics(spark.createDataFrame(
        [("NASCU1", dt.date(1980, 5, 5), "F"), ("CU1", dt.date(1981, 5, 5), "M")], BRONZE[DEMOGRAPHICS]), AS_OF)
    loc = silver_locations(spark.createDataFrame([("CU-1", " DE ")], BRONZE[LOCATIONS]), AS_OF)
    dim = dim_customers(customers, demo, loc)
    rows = dim.df.orderBy("customer_key").collect()
    assert dim.rows == 3
    assert [(r.customer_key, r.customer_id) for r in rows] == [(1, 1), (2, 1), (3, 2)]
    ann = rows[:2]
    assert {r.birthdate for r in ann} == {dt.date(1980, 5, 5), dt.date(1981, 5, 5)}
    assert {r.gender for r in ann} == {"Female", "Male"} and {r.country for r in ann} == {"Germany"}
    assert (rows[0].first_name, rows[0].last_name, rows[0].marital_status) == ("Ann", "Lee", "Married")
    assert (rows[2].country, rows[2].birthdate, rows[2].gender) == (None, None, "Male")


def test_fact_keeps_unmatched_and_multiplies(spark):
    customers = silver_customers(_customers(spark, [(1, "CU1", "A", "B", "M", "M", dt.date(2020, 1, 1))]), AS_OF)
    empty_demo = silver_demographics(spark.createDataFrame([], BRONZE[DEMOGRAPHICS]), AS_OF)
    empty_loc = silver_locations(spark.createDataFrame([], BRONZE[LOCATIONS]), AS_OF)
    cats = silver_categories(spark.createDataFrame([], BRONZE[CATEGORIES]), AS_OF)
    dims_c = dim_customers(customers, empty_demo, empty_loc)
    dims_p = dim_products(silver_products(_products(spark), AS_OF), cats)
    sales = silver_sales(spark.createDataFrame([
        ("SO1", "P-3", 1, 20200101, 20200105, 20200110, 10, 1, 10),
        ("SO2", "P-MISSING", 1, 20200101, 20200105, 20200110, 10, 1, 10),
        ("SO3", "P-1", None, 20200101, 20200105, 20200110, 10, 1, 10),
        ("SO3", "p-1", 7, 20200101, 20200105, 20200110, 10, 1, 10)], BRONZE[SALES]), AS_OF)
    fact = fact_sales(sales, dims_p, dims_c).collect()
    by_order = {}
    for r in fact:
        by_order.setdefault(r.order_number, []).append(r)
    assert len(by_order["SO1"]) == 2
    assert by_order["SO2"][0].product_key is None and by_order["SO2"][0].customer_key == 1
    assert sorted((r.product_key is None, r.customer_key is None) for r in by_order["SO3"]) == [(False, True), (True, True)]


def test_neighbours_of_a_split_group_equal_a_window(spark):
    from starloom.operators import with_neighbours

    # A third of the rows share one key; starts repeat and some are NULL.
    rows = [(0 if i % 3 == 0 else i % 17, None if i % 11 == 0 else i % 40, i) for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint, s int, id bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_neighbours(df, ["k"], ["s", "id"], {"nxt": ("s", 1), "prev_id": ("id", -1)}).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), "id")
    expected = df.withColumn("nxt", F.lead("s").over(w)).withColumn("prev_id", F.lag("id").over(w)).collect()
    assert {r.id: tuple(r) for r in found} == {r.id: tuple(r) for r in expected}
    assert len(found) == 600


def test_dimension_reports_leave_the_sales_feed_alone(spark, sf001):
    from starloom.plans import reports
    from starloom.plans.model import SalesWarehouse

    bronze = {name: df for name, df in read_feeds(spark, sf001).items() if name != "crm_sales_details"}
    w = SalesWarehouse(bronze)
    for report in (reports.customers_by_country, reports.customers_by_gender, reports.products_by_category,
                   reports.product_cost_segments):
        assert report(w).count() > 0
