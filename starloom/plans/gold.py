"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered with gap-free surrogate keys by the distributed
numbering of :mod:`starloom.operators.keys`, which materializes them in
the shared folder; the fact then looks its keys up in those same rows,
so fact and dimensions always agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import prefer_source
from starloom.operators import (
    Numbered, current_versions, enrich, project_rename, resolve_keys, surrogate_keys,
)
from starloom.plans.silver import SILVER_CTES_SQL
from starloom.schemas import GOLD, UNKNOWN

# Order of the customer dimension's surrogate key: the customer id, then the
# remaining columns in the order the dimension is described in, ascending,
# NULLs first.
CUSTOMER_KEY_ORDER = ["customer_id", "customer_number", "first_name", "last_name",
                      "marital_status", "create_date", "country", "birthdate", "gender"]
# Order of the product dimension's surrogate key.
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id"]


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD[table].fields])


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Dimension rows before numbering: each customer with ERP birth date,
    country and fallback gender.  Ids match exactly; every matching ERP row
    multiplies the customer, and a customer without one keeps NULLs."""
    demo = demographics.select(F.col("cid").alias("__demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("__loc_cid"), "cntry")
    joined = enrich(customers, [(demo, [("cst_key", "__demo_cid")]),
                                (loc, [("cst_key", "__loc_cid")])])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen", UNKNOWN).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Numbered:
    """The customer dimension with surrogate keys 1..N."""
    numbered = surrogate_keys(customer_rows(customers, demographics, locations),
                              CUSTOMER_KEY_ORDER, "customer_key")
    return Numbered(_typed(numbered.df, "dim_customers"), numbered.rows)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Dimension rows before numbering: current versions with their category."""
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    joined = enrich(current_versions(products, "prd_end_dt"), [(cats, [("cat_id", "__cat_id")])])
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def dim_products(products: DataFrame, categories: DataFrame) -> Numbered:
    """The product dimension with surrogate keys 1..N."""
    numbered = surrogate_keys(product_rows(products, categories), PRODUCT_KEY_ORDER, "product_key")
    return Numbered(_typed(numbered.df, "dim_products"), numbered.rows)


def fact_sales(sales: DataFrame, products: Numbered, customers: Numbered) -> DataFrame:
    """Sales lines with both surrogate keys.

    A line links to the current product version whatever its order date;
    no match gives a NULL key and every matching dimension row multiplies
    the line.  Dimension sizes are known exactly, so each lookup is
    broadcast only when its row count is within the broadcast limit.
    """
    with_product = resolve_keys(sales, products.df, ("sls_prd_key", "product_number"),
                                "product_key", small_rows=products.rows)
    with_both = resolve_keys(with_product, customers.df, ("sls_cust_id", "customer_id"),
                             "customer_key", small_rows=customers.rows)
    return project_rename(with_both, {
        "sls_ord_num": "order_number", "product_key": "product_key", "customer_key": "customer_key",
        "sls_order_dt": "order_date", "sls_ship_dt": "shipping_date", "sls_due_dt": "due_date",
        "sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price"})


@dataclass(frozen=True)
class StarSchema:
    """One consistent gold snapshot: both dimensions and the fact built on them."""

    dim_customers: Numbered
    dim_products: Numbered
    fact_sales: DataFrame


# Reference SQL (DuckDB dialect) for the gold tables over the raw feeds.
# ``GOLD_CTES_SQL`` defines silver and gold as common table expressions so
# report statements can be written over dim_customers, dim_products and
# fact_sales.
_CUSTOMER_KEY_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_KEY_ORDER)
_PRODUCT_KEY_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in PRODUCT_KEY_ORDER)

DIM_CUSTOMERS_BODY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_CUSTOMER_KEY_ORDER_SQL}) AS BIGINT) AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
         c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON d.cid = c.cst_key
  LEFT JOIN silver_locations l ON l.cid = c.cst_key)
"""

DIM_PRODUCTS_BODY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_PRODUCT_KEY_ORDER_SQL}) AS BIGINT) AS product_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories g ON g.id = p.cat_id
  WHERE p.prd_end_dt IS NULL)
"""

FACT_SALES_BODY_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
"""

GOLD_CTES_SQL = f"""{SILVER_CTES_SQL},
dim_customers AS ({DIM_CUSTOMERS_BODY_SQL}),
dim_products AS ({DIM_PRODUCTS_BODY_SQL}),
fact_sales AS ({FACT_SALES_BODY_SQL})
"""

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM fact_sales"
