"""Master-data jobs: one identity per customer, product numbers to repair, price drift and the data catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import remove_separator, trim_spaces
from starloom.operators import lookup_join, valid_on
from starloom.operators.components import connected_components
from starloom.plans.gold import GOLD_CTES_SQL
from starloom.plans.model import SalesWarehouse

# -- Customers ----------------------------------------------------------------

# Customer numbers and ids are both nodes of one graph.  The mark in front
# tells them apart and makes numbers sort first, so that the smallest node of
# a component is its smallest number.
_NUMBER, _ID = "0", "1"


def customer_master_index(w: SalesWarehouse) -> DataFrame:
    """The master customer of every customer record in the three feeds.

    A record's number is its key without surrounding spaces, without the
    ``NAS`` in front (demographics) and without dashes (locations); records
    without one are left out.  Records that share a number or a customer id,
    directly or over other records, are one customer.  It goes by its
    smallest number and carries its smallest id, which is NULL if no record
    has any.
    """
    crm, erp, places = (w.bronze[t] for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"))

    def numbered(feed: DataFrame, source: str, key: str, number: Column, customer_id: Column) -> DataFrame:
        return feed.select(F.lit(source).alias("source"), F.col(key).alias("source_key"),
                           number.alias("number"), customer_id.cast("long").alias("id")).where("number <> ''")

    none = F.lit(None)
    records = (numbered(crm, "crm_cust_info", "cst_key", trim_spaces("cst_key"), F.col("cst_id"))
               .union(numbered(erp, "erp_cust_az12", "cid", F.regexp_replace(trim_spaces("cid"), "^(?i:nas)", ""), none))
               .union(numbered(places, "erp_loc_a101", "cid", remove_separator(trim_spaces("cid"), "-"), none)))
    known = records.where("id IS NOT NULL").select("number", "id").distinct()
    parts = connected_components(known.select(F.concat(F.lit(_NUMBER), "number").alias("src"),
                                              F.concat(F.lit(_ID), F.col("id").cast("string")).alias("dst")))
    node = F.substr("id", F.lit(2))
    masters = parts.where(F.col("id").startswith(_NUMBER)).select(
        node.alias("linked"), F.substr("component", F.lit(2)).alias("master"))
    ids = (parts.where(F.col("id").startswith(_ID)).groupBy(F.substr("component", F.lit(2)).alias("of_master"))
           .agg(F.min(node.cast("long")).alias("customer_id")))
    keys = records.select("source", "source_key", "number").distinct()
    linked = lookup_join(keys, masters, [("number", "linked")]).withColumn(
        "master_number", F.coalesce("master", "number"))
    return lookup_join(linked, ids, [("master_number", "of_master")]).select(
        "source", "source_key", "master_number", "customer_id")


# -- Products -----------------------------------------------------------------

def orphan_product_repair(w: SalesWarehouse) -> DataFrame:
    """Product numbers on sales lines that no current product has, with their revenue and a suggested number.

    The suggestion is the current number that differs only in case and
    surrounding spaces; of several, the smallest.
    """
    current = w.silver["silver_products"].where("prd_end_dt IS NULL").select(F.col("prd_key").alias("current")).distinct()
    # One row per number before any join, so a number on a third of the lines weighs no more than others.
    totals = w.silver["silver_sales"].groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).alias("total_lines"), F.sum("sls_sales").cast("long").alias("total_sales"))
    orphans = totals.join(current, F.col("sls_prd_key") == F.col("current"), "left_anti")
    similar = current.groupBy(F.upper(trim_spaces("current")).alias("plain")).agg(F.min("current").alias("suggested_key"))
    return orphans.join(similar, F.upper(trim_spaces("sls_prd_key")) == F.col("plain"), "left").drop("plain")


def product_price_drift(w: SalesWarehouse) -> DataFrame:
    """How far sales prices stray from the list cost of the product version valid on the order date."""
    sales = w.silver["silver_sales"].where("sls_price IS NOT NULL").select("sls_prd_key", "sls_order_dt", "sls_price")
    versions = w.silver["silver_products"].select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "prd_cost")
    lines = lookup_join(sales, versions, [("sls_prd_key", "prd_key")], "inner",
                        condition=valid_on(F.col("sls_order_dt"), F.col("prd_start_dt"), F.col("prd_end_dt")))
    drift = F.col("sls_price").cast("long") - F.col("prd_cost")
    return (lines.groupBy("prd_id", "prd_key", "prd_start_dt", "prd_cost")
            .agg(F.count(F.lit(1)).alias("priced_lines"), F.avg(drift).alias("avg_drift"),
                 F.min(drift).alias("min_drift"), F.max(drift).alias("max_drift"))
            .withColumn("avg_drift_pct", F.when(F.col("prd_cost") > 0, 100 * F.col("avg_drift") / F.col("prd_cost"))))


# -- Catalog ------------------------------------------------------------------

#: What each column of the star schema means to its users.
GOLD_COLUMNS = {
    "dim_customers": {
        "customer_key": "Number of this customer row; links sales to customers",
        "customer_id": "Customer id in the CRM",
        "customer_number": "Customer number shared by CRM and ERP",
        "first_name": "First name",
        "last_name": "Last name",
        "country": "Country of residence; 'n/a' if not stated",
        "marital_status": "Single, Married or 'n/a'",
        "gender": "Male, Female or 'n/a'; the CRM's value where it has one, else the ERP's",
        "birthdate": "Date of birth",
        "create_date": "Day on which the CRM created the customer record",
    },
    "dim_products": {
        "product_key": "Number of this product row; links sales to products",
        "product_id": "Id of the product's current version in the CRM",
        "product_number": "Product number printed on orders",
        "product_name": "Product name",
        "category_id": "Id of the product's category",
        "category": "Product category, such as Bikes",
        "subcategory": "Finer grouping within the category",
        "maintenance": "Whether the product needs maintenance",
        "cost": "List cost of one piece",
        "product_line": "Product line, such as Road or Touring",
        "start_date": "First day on which this version of the product is valid",
    },
    "fact_sales": {
        "order_number": "Number of the order that the line belongs to",
        "product_key": "Product sold; empty if the number on the line is unknown",
        "customer_key": "Buying customer; empty if the id on the line is unknown",
        "order_date": "Day of the order",
        "shipping_date": "Day on which the order shipped",
        "due_date": "Day on which the order was due",
        "sales_amount": "Revenue of the line: quantity times price",
        "quantity": "Pieces sold",
        "price": "Price of one piece",
    },
}


def gold_data_catalog(w: SalesWarehouse) -> DataFrame:
    """Every column of the star schema with its type, meaning, gaps and number of distinct values.

    Rows are counted by column and value first, so frequent values are
    combined before the shuffle and no column's values meet in one task.
    """
    tables = {"dim_customers": w.customers, "dim_products": w.products, "fact_sales": w.sales}
    columns, values = [], []
    for table, meanings in GOLD_COLUMNS.items():
        df = tables[table]
        columns += [(table, i, name, df.schema[name].dataType.simpleString(), meaning)
                    for i, (name, meaning) in enumerate(meanings.items(), 1)]
        cells = F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value")) for name in meanings])
        values.append(df.select(F.lit(table).alias("table"), F.inline(cells)))
    counts = (reduce(DataFrame.union, values).groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("table", "column").agg(
                  F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                  F.count("value").alias("distinct_values")))
    catalog = w.sales.sparkSession.createDataFrame(
        columns, "table string, position int, column string, data_type string, description string")
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return catalog.join(counts, ["table", "column"], "left").select(
        "table", "position", "column", "data_type", *counted, "description")


# -- Reference SQL ------------------------------------------------------------

ORPHAN_PRODUCT_REPAIR_SQL = f"""WITH {GOLD_CTES_SQL},
live AS (SELECT prd_key FROM silver_products WHERE prd_end_dt IS NULL)
SELECT sls_prd_key, count(*) AS total_lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       (SELECT min(prd_key) FROM live WHERE upper(trim(prd_key, ' ')) = upper(trim(sls_prd_key, ' '))) AS suggested_key
FROM silver_sales
WHERE sls_prd_key IS NULL OR sls_prd_key NOT IN (SELECT prd_key FROM live WHERE prd_key IS NOT NULL)
GROUP BY sls_prd_key"""

PRODUCT_PRICE_DRIFT_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT prd_id, any_value(prd_key), any_value(prd_start_dt), any_value(prd_cost), count(*), avg(sls_price - prd_cost),
       min(sls_price - prd_cost), max(sls_price - prd_cost),
       CASE WHEN any_value(prd_cost) > 0 THEN 100 * avg(sls_price - prd_cost) / any_value(prd_cost) END
FROM silver_sales JOIN silver_products ON sls_prd_key = prd_key
WHERE sls_price IS NOT NULL AND sls_order_dt >= prd_start_dt AND (prd_end_dt IS NULL OR sls_order_dt <= prd_end_dt)
GROUP BY prd_id"""
