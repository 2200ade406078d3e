"""Silver layer: one cleaning function per bronze table.

Each function takes the bronze DataFrame and the run's load time and
returns the silver DataFrame with its declared columns.  All rules are
built-in expressions inside one projection, so each table is a single
scan-and-project (customers and products add one shuffle each for their
per-key window).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    decode_codes, fill_nulls, null_future_dates, parse_int_date, remove_separator,
    repair_amount, repair_price, split_composite_key, standardize_values, strip_prefix,
    truncate_to_date,
)
from starloom.operators import close_validity, drop_null_keys, latest_per_key, trim_columns
from starloom.schemas import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, ERP_ID_PREFIX, MARITAL_STATUS, PRODUCT_LINE, SILVER,
    UNKNOWN,
)
from starloom.session import as_of_literal


def _typed(df: DataFrame, table: str, more: Sequence[str] = ()) -> DataFrame:
    schema = SILVER[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *more)


def stamp_load_time(df: DataFrame, as_of: _dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Add the run's load time to every row."""
    return df.withColumn(name, as_of_literal(as_of))


# Of customer records with one id and date, the first by these columns counts.
CUSTOMER_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def clean_customer_records(records: DataFrame) -> DataFrame:
    """Names trimmed and codes decoded, one row for each record."""
    return trim_columns(records, ["cst_firstname", "cst_lastname"]).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        decode_codes("cst_marital_status", MARITAL_STATUS, UNKNOWN).alias("cst_marital_status"),
        decode_codes("cst_gndr", CRM_GENDER, UNKNOWN).alias("cst_gndr"),
        "cst_create_date")


def silver_customers(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Newest record per customer id, names trimmed, codes decoded.

    Rows without an id are dropped.  The newest record has the latest
    create date (NULL losing); ties go to the first by key, first name,
    last name, marital status and gender.  ``cst_key`` is kept as delivered.
    """
    latest = latest_per_key(drop_null_keys(bronze, ["cst_id"]), ["cst_id"], "cst_create_date", CUSTOMER_TIES)
    return _typed(stamp_load_time(clean_customer_records(latest), as_of), "silver_customers")


def silver_products(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Dated product versions.

    Versions are grouped by the raw key, so the end date is computed before
    the key is split; each version ends the day before the next one starts
    and the feed's own end date is ignored.
    """
    closed = close_validity(bronze, ["prd_key"], "prd_start_dt", ["prd_id"], "__end")
    cat_id, short_key = split_composite_key("prd_key")
    cleaned = closed.select(
        "prd_id", cat_id.alias("cat_id"), short_key.alias("prd_key"), "prd_nm",
        fill_nulls("prd_cost", 0).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE, UNKNOWN).alias("prd_line"),
        truncate_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("__end").alias("prd_end_dt"))
    return _typed(stamp_load_time(cleaned, as_of), "silver_products")


def silver_sales(bronze: DataFrame, as_of: _dt.datetime, keep: list[Column] | None = None) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price; no row dropped.

    ``keep`` names further columns of the lines to hand on as they are.
    """
    kept = [F.struct(*keep).alias("__kept")] if keep else []
    cleaned = bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"), *kept)
    stamped = stamp_load_time(cleaned, as_of)
    return _typed(stamped, "silver_sales", ["__kept.*"] if keep else [])


def silver_demographics(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Id prefix stripped, future birth dates cleared, gender decoded; repeats kept."""
    cleaned = bronze.select(
        strip_prefix("cid", ERP_ID_PREFIX).alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        decode_codes("gen", ERP_GENDER, UNKNOWN).alias("gen"))
    return _typed(stamp_load_time(cleaned, as_of), "silver_demographics")


def silver_locations(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Dashes removed from the id and country names standardized; repeats kept."""
    cleaned = bronze.select(
        remove_separator("cid", "-").alias("cid"),
        standardize_values("cntry", COUNTRY_ALIASES, UNKNOWN).alias("cntry"))
    return _typed(stamp_load_time(cleaned, as_of), "silver_locations")


def silver_categories(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The category list copied unchanged, with the load time."""
    return _typed(stamp_load_time(bronze.select("id", "cat", "subcat", "maintenance"), as_of),
                  "silver_categories")


# Silver table name -> cleaning function.
SILVER_BUILDERS = {
    "silver_customers": silver_customers,
    "silver_products": silver_products,
    "silver_sales": silver_sales,
    "silver_demographics": silver_demographics,
    "silver_locations": silver_locations,
    "silver_categories": silver_categories,
}


# Reference SQL (DuckDB dialect) for each silver table, over the raw feed
# tables registered under their own names.  Tests compare the DataFrame
# results with these statements.  NULL order is spelled out because DuckDB
# sorts NULLs last by default, and trim names the space explicitly because
# DuckDB's one-argument trim also strips no-break spaces.
LOAD_TIME_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                    cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key
             ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC) AS DATE) - 1 AS DATE) AS prd_end_dt,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM crm_prd_info
"""


def int_date_sql(col: str) -> str:
    """DuckDB expression parsing a yyyyMMdd integer column like :func:`parse_int_date`."""
    return (f"CASE WHEN {col} > 0 AND length(CAST({col} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {int_date_sql('sls_order_dt')} AS sls_order_dt,
       {int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {int_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS sls_price,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {LOAD_TIME_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

# All silver tables as common table expressions, for statements over silver.
SILVER_CTES_SQL = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""
