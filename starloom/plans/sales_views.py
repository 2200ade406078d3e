"""Sales joined with the past, and summed at every level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import month_start
from starloom.operators import latest_per_key, lookup_join, surrogate_keys
from starloom.operators.asof import last_known
from starloom.plans.gold import GOLD_CTES_SQL
from starloom.plans.model import SalesWarehouse
from starloom.plans.silver import CUSTOMER_TIES, SILVER_CTES_SQL, clean_customer_records
from starloom.schemas import CUSTOMERS
from starloom.session import ensure_checkpoint_dir


def sales_with_customer_of_day(w: SalesWarehouse) -> DataFrame:
    """Every sales line with the customer's record as it was on the order date.

    That is the record created last on or before the day.  Lines without one
    stay, with its columns NULL.
    """
    sales = w.silver["silver_sales"].select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"), F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"))
    dated = w.bronze[CUSTOMERS].where("cst_id IS NOT NULL AND cst_create_date IS NOT NULL")
    records = clean_customer_records(latest_per_key(dated, ["cst_id", "cst_create_date"], "cst_create_date", CUSTOMER_TIES))
    found = last_known(sales, records, ("customer_id", "cst_id"), ("order_date", "cst_create_date"), "record")
    return found.select(*sales.columns, *[F.col("record")[c].alias(name) for c, name in (
        ("cst_key", "customer_number"), ("cst_firstname", "first_name"), ("cst_lastname", "last_name"),
        ("cst_marital_status", "marital_status"), ("cst_gndr", "gender"), ("cst_create_date", "record_date"))])


def _distinct_in_groups(lines: DataFrame, key: str, above: DataFrame, name: str) -> DataFrame:
    """How many values of ``key`` each group has, from lines with the number of their ``finest`` group.

    All finest groups of a value meet in one place, which names each group above them once; so
    only pairs of value and finest group are shuffled, not a copy for every level.
    """
    met = lines.where(F.col(key).isNotNull()).select(key, "finest").distinct().repartition(key)
    return (lookup_join(met, above, ["finest"], "inner").groupBy(key)
            .agg(F.array_distinct(F.flatten(F.collect_list("groups"))).alias("groups"))
            .select(F.explode("groups").alias("group")).groupBy("group").agg(F.count("*").alias(name)))


def revenue_at_every_level(w: SalesWarehouse) -> DataFrame:
    """Sales, quantity, orders and customers for every combination of time, product and country levels.

    A column above the row's level is NULL; the level columns tell that from
    a NULL value, which is a group of its own.
    """
    ensure_checkpoint_dir(w.sales.sparkSession)
    fact = w.sales.where("order_date IS NOT NULL").select(
        "order_number", "product_key", "customer_key", month_start("order_date").alias("month"), "sales_amount", "quantity")
    products = w.products.select(F.col("product_key").alias("__product"), "category", "subcategory")
    customers = w.customers.select(F.col("customer_key").alias("__customer"), "country")
    lines = lookup_join(lookup_join(fact, products, [("product_key", "__product")]), customers, [("customer_key", "__customer")])
    levels = ["month", "category", "subcategory", "country"]
    # The finest groups are added up once and numbered; every coarser group is a set of them.
    finest = surrogate_keys(lines.groupBy(*levels).agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity")),
                            levels, "finest").df.withColumn("year", F.trunc("month", "year"))
    sets = [[*time, *product, *country] for time in ([], ["year"], ["year", "month"])
            for product in ([], ["category"], ["category", "subcategory"]) for country in ([], ["country"])]
    groups = finest.groupingSets([[F.col(c) for c in s] for s in sets], "year", *levels).agg(
        *[F.grouping(c).alias(f"no_{c}") for c in ("year", *levels)],
        F.sum("sales").cast("long").alias("total_sales"), F.sum("quantity").cast("long").alias("total_quantity"),
        (F.min("finest") * 32 + F.grouping_id()).alias("group"), F.collect_list("finest").alias("members")).checkpoint()
    above = groups.select("group", F.explode("members").alias("finest")).groupBy("finest").agg(F.collect_list("group").alias("groups"))
    numbered = finest.select("finest", *[F.col(c).alias(f"__{c}") for c in levels])
    placed = lines.join(numbered, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in levels]))
    summed = (groups.join(_distinct_in_groups(placed, "order_number", above, "total_orders"), "group", "left")
              .join(_distinct_in_groups(placed, "customer_key", above, "total_customers"), "group", "left")
              .fillna(0, ["total_orders", "total_customers"]))

    def level(wide: str, fine: str):
        return F.when(F.col(f"no_{wide}") == 1, "all").when(F.col(f"no_{fine}") == 1, wide).otherwise(fine)

    return summed.select(
        level("year", "month").alias("time_level"), level("category", "subcategory").alias("product_level"),
        F.when(F.col("no_country") == 1, "all").otherwise("country").alias("country_level"),
        F.coalesce("month", "year").alias("period_start"), "category", "subcategory", "country",
        "total_sales", "total_quantity", "total_orders", "total_customers")


SALES_WITH_CUSTOMER_OF_DAY_SQL = f"""
WITH {SILVER_CTES_SQL},
lines AS (SELECT row_number() OVER () AS line, * FROM silver_sales),
ranked AS (
  SELECT l.*, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_marital_status, c.cst_gndr, c.cst_create_date,
         row_number() OVER (PARTITION BY l.line ORDER BY c.cst_create_date DESC NULLS LAST, c.cst_key NULLS FIRST,
             c.cst_firstname NULLS FIRST, c.cst_lastname NULLS FIRST, c.cst_marital_status NULLS FIRST, c.cst_gndr NULLS FIRST) AS rank
  FROM lines l LEFT JOIN crm_cust_info c ON c.cst_id = l.sls_cust_id AND c.cst_create_date <= l.sls_order_dt)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity, cst_key,
       trim(cst_firstname, ' '), trim(cst_lastname, ' '),
       CASE WHEN cst_create_date IS NULL THEN NULL WHEN upper(trim(cst_marital_status, ' ')) = 'M' THEN 'Married'
            WHEN upper(trim(cst_marital_status, ' ')) = 'S' THEN 'Single' ELSE 'n/a' END,
       CASE WHEN cst_create_date IS NULL THEN NULL WHEN upper(trim(cst_gndr, ' ')) = 'M' THEN 'Male'
            WHEN upper(trim(cst_gndr, ' ')) = 'F' THEN 'Female' ELSE 'n/a' END,
       cst_create_date
FROM ranked WHERE rank = 1
"""


def _level_sql(time: str, product: str, country: str) -> str:
    """One combination of levels as a plain grouping."""
    period = {"all": "NULL", "year": "date_trunc('year', order_date)", "month": "date_trunc('month', order_date)"}[time]
    category = "NULL" if product == "all" else "category"
    subcategory = "subcategory" if product == "subcategory" else "NULL"
    place = "NULL" if country == "all" else "country"
    return f"""SELECT '{time}', '{product}', '{country}', CAST({period} AS DATE) AS period, {category} AS cat, {subcategory} AS sub, {place} AS place,
       CAST(sum(sales_amount) AS BIGINT), CAST(sum(quantity) AS BIGINT), count(DISTINCT order_number), count(DISTINCT customer_key)
       FROM lines GROUP BY period, cat, sub, place HAVING count(*) > 0"""


REVENUE_AT_EVERY_LEVEL_SQL = f"""
WITH {GOLD_CTES_SQL},
lines AS (SELECT f.*, p.category, p.subcategory, c.country FROM fact_sales f LEFT JOIN dim_products p USING (product_key)
          LEFT JOIN dim_customers c USING (customer_key) WHERE order_date IS NOT NULL)
""" + " UNION ALL ".join(_level_sql(t, p, c) for t in ("all", "year", "month") for p in ("all", "category", "subcategory") for c in ("all", "country"))
